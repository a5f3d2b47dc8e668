"""Log-likelihood of texts under a subword lattice.

A word can be cut into the pieces of an existing tokenizer vocabulary in many
ways.  Its probability is the sum over all of them, found by a forward recursion
in log space.  The vocabulary's own order of pieces gives their first weights;
the corpus's words then sharpen them.  A word seen in training is one more
arc across the lattice, weighted by its discounted count, so frequent words keep
their frequency and unseen ones get what their pieces suggest.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.texts import Fingerprints, remainder, text_bytes
from keelson.sources.workspace import materialize

FOLDS = 10
HEAD_WORDS = 200_000
ROUNDS = 2
RUN_WORDS = 100_000
LOG10 = np.log(10)


class Pieces:
    """The vocabulary: fingerprints of its pieces, all single bytes among them, and their log weights."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_file=model_file)
        pieces = {bytes([b]): len(source) for b in range(256)}  # byte fallback; a line feed ends a word
        for k in sorted(range(len(source)), key=lambda k: -source.get_score(k)):
            piece = source.id_to_piece(k).replace("▁", "").encode()
            if source.is_control(k) or source.is_unknown(k) or source.is_byte(k) or piece != piece.lower() or not piece:
                continue
            pieces.setdefault(piece, k)
            pieces[piece] = min(pieces[piece], k)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        self.longest = max(map(len, pieces))
        prints = Fingerprints(data).of(np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(prints)
        self.prints = prints[order]
        first = 1 / (np.array(list(pieces.values()))[order] + 10.0)
        self.first = first / first.sum()
        self.logs = np.log(self.first)

    def arcs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(places, pieces, length): where a piece of each length begins within a word."""
        slots = 1 << 20
        table = np.full(slots, -1, np.int32)
        table[self.prints >> np.uint64(44)] = np.arange(len(self.prints))
        prints = Fingerprints(data)
        room = np.repeat(ends, ends - starts) - np.arange(len(data))
        places = np.arange(len(data))
        clash = np.bincount((self.prints >> np.uint64(44)).astype(np.int64), minlength=slots) > 1
        for size in range(1, self.longest + 1):
            places = places[room[places] >= size]
            if not len(places):
                return
            seen = prints.of(places, places + size)
            slot = (seen >> np.uint64(44)).astype(np.int64)
            piece = table[slot]
            again = np.flatnonzero(clash[slot])
            piece[again] = np.minimum(np.searchsorted(self.prints, seen[again]), len(self.prints) - 1)
            hit = (piece >= 0) & (self.prints[piece] == seen)
            yield places[hit], piece[hit], size


class Lattice:
    """All ways to cut many words into pieces; ``words`` are bytes without white space."""

    def __init__(self, pieces: Pieces, data: np.ndarray, offsets: np.ndarray):
        self.pieces, size = pieces, np.diff(offsets) + 1
        self.ends = np.cumsum(size)
        self.starts = self.ends - size
        text = np.full(self.ends[-1] if len(size) else 0, 10, np.uint8)
        text[np.arange(len(data)) + np.repeat(np.arange(len(size)), np.diff(offsets))] = data
        found = list(pieces.arcs(text, self.starts, self.ends))
        self.begin = np.concatenate([a for a, _, _ in found])
        self.piece = np.concatenate([b for _, b, _ in found])
        self.stop = self.begin + np.concatenate([np.full(len(a), n) for a, _, n in found])
        self.depth = np.arange(len(text)) - np.repeat(self.starts, size)
        self.nodes = len(text)

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """(log probability of each word, log sum over all cuts of the bytes before each place).

        Node p of a word stands before its byte p; a word's last node is kept apart, in ``whole``.
        """
        before = np.full(self.nodes + 1, -np.inf)
        before[self.starts] = 0
        whole = np.zeros(len(self.ends))
        last = np.zeros(self.nodes + 1, bool)
        last[self.ends] = True
        reach = self.stop - 1  # the byte an arc ends with
        order = np.argsort(self.depth[reach], kind="stable")
        cuts = np.searchsorted(self.depth[reach][order], np.arange(self.depth.max(initial=0) + 2))
        owner = np.searchsorted(self.ends, reach, "right")
        for a, b in zip(cuts[:-1], cuts[1:]):
            arc = order[a:b]
            arc = arc[np.argsort(reach[arc], kind="stable")]
            weight = before[self.begin[arc]] + self.pieces.logs[self.piece[arc]]
            heads = np.flatnonzero(np.append(True, reach[arc][1:] != reach[arc][:-1]))
            total = np.logaddexp.reduceat(weight, heads)
            node = reach[arc][heads] + 1
            inner = ~last[node]
            before[node[inner]] = total[inner]
            whole[owner[arc][heads][~inner]] = total[~inner]
        return whole, before

    def expected(self) -> np.ndarray:
        """How often each piece is expected in the words, over all their cuts."""
        whole, before = self.forward()
        after = np.full(self.nodes, -np.inf)  # of the bytes from each place on
        order = np.argsort(-self.depth[self.begin], kind="stable")
        depth = self.depth[self.begin][order]
        cuts = np.searchsorted(-depth, -np.arange(self.depth.max(initial=0), -2, -1))
        owner = np.searchsorted(self.ends, self.begin, "right")
        final = self.stop == self.ends[owner]
        count = np.zeros(len(self.pieces.prints))
        for a, b in zip(cuts[:-1], cuts[1:]):
            arc = order[a:b]
            arc = arc[np.argsort(self.begin[arc], kind="stable")]
            weight = self.pieces.logs[self.piece[arc]] + np.where(final[arc], 0, after[np.minimum(self.stop[arc], self.nodes - 1)])
            heads = np.flatnonzero(np.append(True, self.begin[arc][1:] != self.begin[arc][:-1]))
            after[self.begin[arc][heads]] = np.logaddexp.reduceat(weight, heads)
            count += np.bincount(self.piece[arc], np.exp(before[self.begin[arc]] + weight - whole[owner[arc]]), minlength=len(count))
        return count


def word_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for k in range(0, len(column), RUN_WORDS):
        data, offsets = text_bytes(column.slice(k, RUN_WORDS))
        yield data[offsets[0]:offsets[-1]], offsets - offsets[0]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over ``text`` of the rows with ``train``; words of other rows only have count 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[bytes, int] = defaultdict(int)
            for text, train in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                for word in (text or b"").lower().split():
                    counts[word] += train
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "count"])

    return docs.select("text", F.col("train").cast("long")).mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def sharpen(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS, trust: float = 1000.0) -> None:
    """Fit the pieces' weights to the distinct training words; ``trust`` is what the vocabulary's own weights count for.

    Every distinct word counts once, as the pieces must predict words that were never seen.
    """
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.prints))
            for batch in batches:
                for data, offsets in word_runs(batch.column(0)):
                    total += Lattice(shared.value, data, offsets).expected()
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "times"])

        seen = words.where("count > 0").select("word").mapInArrow(expect, "piece long, times double").groupBy("piece").agg(F.sum("times").alias("times")).collect()
        counts = trust * pieces.first
        for row in seen:  # one for each piece of the vocabulary at most
            counts[row["piece"]] += row["times"]
        pieces.logs = np.log(counts / counts.sum())


def score_texts(docs: DataFrame, model_file: str, head_words: int = HEAD_WORDS) -> DataFrame:
    """(doc_id, train, n_tokens, n_known, train_tokens, base_score, score) of every row; scores are log10 probabilities.

    ``docs`` has doc_id, text and a boolean ``train``, true for the rows to learn from.  A text's
    tokens are its words, lower-cased in A-Z, and one end.  ``base_score`` is that of single
    smoothed word counts.  A null text is an empty one.  The ``head_words`` most
    frequent words are scored where the documents are read; all others by a join.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"))
    words = materialize(count_words(docs), "words")
    ends = docs.where("train").count()
    s = words.agg(F.sum("count").alias("n"), F.count_if(F.col("count") > 0).alias("v"), F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")).first()
    total, distinct = (s["n"] or 0) + ends, s["v"] + (ends > 0)
    discount = min(0.95, max(0.05, s["once"] / max(1, s["once"] + 2 * s["twice"])))
    unseen = discount * distinct / total if total else 1.0
    pieces = Pieces(model_file)
    sharpen(words, pieces)
    shared = spark.sparkContext.broadcast(pieces)

    def base(count):
        return np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [Lattice(shared.value, d, o).forward()[0] for d, o in word_runs(batch.column(0))]
            lattice = np.concatenate(parts) if parts else np.zeros(0)
            count = np.asarray(batch.column(1)).astype(float)
            whole = np.log(np.maximum(count - discount, 1e-300) / max(total, 1))
            score = np.logaddexp(np.where(count > 0, whole, -np.inf), np.log(unseen) + lattice) / LOG10
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(base(count)), pa.array(score)], names=["word", "count", "base", "score"])

    scored = materialize(words.mapInArrow(score_words, "word string, count long, base double, score double"), "word-scores")
    bound, taken = total + 1, 0
    for row in scored.where("count > 0").groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).limit(head_words).collect():
        taken += row["n"]
        if taken > head_words:
            break
        bound = row["count"]
    head = scored.where(F.col("count") >= bound).collect()  # at most head_words
    known = spark.sparkContext.broadcast((
        {r["word"].encode(): k for k, r in enumerate(head)},
        np.array([(r["count"] > 0, r["base"], r["score"]) for r in head] + [(0, 0.0, 0.0)], float).reshape(-1, 3)))
    end = (float(ends > 0), float(base(ends)), float(np.log10(max(ends - discount, 1e-9) / total)) if ends else -9.0)

    def score_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, table = known.value
        for batch in batches:
            sums, tails, sizes = [], [], []
            for text in batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist():
                tokens = (text or b"").lower().split()
                at = np.fromiter(map(place.get, tokens, repeat(len(place))), np.int64, len(tokens))
                sums.append(table[at].sum(0) + end)
                tails.append([tokens[k] for k in np.flatnonzero(at == len(place))])
                sizes.append(len(tokens) + 1)
            sums = np.array(sums).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), *(pa.array(sums[:, k]) for k in range(3)), pa.array(tails, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                names=["doc_id", "train", "n_tokens", "known", "base", "score", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    heads = materialize(docs.mapInArrow(score_heads, f"doc_id {kind}, train boolean, n_tokens long, known double, base double, score double, rest array<string>")
                        .withColumn("row", F.monotonically_increasing_id()), "head-scores")
    rest = (heads.select("row", F.explode("rest").alias("word")).join(scored, "word").groupBy("row")
            .agg(F.count_if(F.col("count") > 0).alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return heads.drop("rest").join(rest, "row", "left").select(
        "doc_id", "train", "n_tokens", plus("known", "more_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("score", "more_score").alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's log-likelihood, by a model that learns from all documents outside the held-out fold."""
    fold = remainder(F.col("doc_id"), FOLDS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", (fold != 0).alias("train"))
    scored = score_texts(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

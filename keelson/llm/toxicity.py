"""Toxic documents and the sentences that make them so.

Only whole documents are labelled, so the model is a multiple-instance learner:
every sentence gets a probability from its words, a document is toxic if any of
its sentences is (noisy-or), and the weights follow from the document labels
alone.  The sentence scores then point at the offending sentences.

A word counts by its whole form and by its first 4 to 8 bytes, so unseen
endings of a known stem are recognised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.texts import Fingerprints, folded, letter_runs, remainder, runs

SIZE = 1 << 20
STEMS = (4, 5, 6, 7, 8)
SAMPLE = {1: 3000, 0: 5000}
FOLDS = 5


@dataclass
class SentenceModel:
    """Weights of hashed word features (few are not 0) and the score of a sentence without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        dense = np.zeros(SIZE, np.float32)
        dense[self.features] = self.weights
        return dense


@dataclass
class Sentences:
    """The sentences of a run of texts: features of each word, its sentence, and each sentence's row and bytes."""

    features: np.ndarray
    sentence: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def read_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    data = folded(data)
    starts, ends = letter_runs(data, offsets)
    breaks = np.isin(data, np.frombuffer(b".!?\n", np.uint8))
    number = np.cumsum(breaks, dtype=np.int64)[starts]
    row = np.searchsorted(offsets, starts, "right") - 1
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (number[1:] != number[:-1]) | (row[1:] != row[:-1])
    firsts = np.flatnonzero(fresh)
    prints = Fingerprints(data)
    features = np.zeros((len(STEMS) + 1, len(starts)), np.int32)
    features[0] = prints.of(starts, ends) >> np.uint64(44)
    for k, size in enumerate(STEMS, 1):
        longer = np.flatnonzero(ends - starts > size)
        features[k, longer] = (prints.of(starts[longer], starts[longer] + size) + np.uint64(size << 44)) >> np.uint64(44)
    lasts = np.append(firsts[1:], len(starts)) - 1 if len(firsts) else firsts
    return Sentences(features, np.cumsum(fresh) - 1, row[firsts], starts[firsts], ends[lasts])


def telling_features(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """The features, 5,000 at most, that toxic documents hold clearly more often than others."""
    held = np.zeros((2, SIZE), np.float32)
    for first, data, offsets in runs(texts):
        s = read_sentences(data, offsets)
        pairs = np.unique(s.row[s.sentence].astype(np.int64) * SIZE + s.features)
        y = toxic[first + pairs // SIZE]
        for k in (0, 1):
            held[k] += np.bincount(pairs[y == bool(k)] % SIZE, minlength=SIZE)
    n0, n1 = (~toxic).sum(), toxic.sum()
    common = np.flatnonzero(held[1] >= 3)
    common = common[common > 0]
    h0, h1 = held[:, common]
    share = (h0 + h1) / (n0 + n1)
    z = (h1 / n1 - h0 / n0) / np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1) + 1e-12)
    z[share > 0.5] = 0
    best = np.argsort(-z, kind="stable")[:5000]
    return np.sort(common[best[z[best] > 4]])


def occurrences(texts: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of the chosen features, as its place among them and its sentence, and each sentence's document."""
    place = np.full(SIZE, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    features, sentences, documents, at = [], [], [], 0
    for first, data, offsets in runs(texts):
        s = read_sentences(data, offsets)
        places = place[s.features]
        kind, word = np.nonzero(places >= 0)
        features.append(places[kind, word])
        sentences.append(s.sentence[word] + at)
        documents.append(s.row + first)
        at += len(s.row)
    return np.concatenate(features), np.concatenate(sentences), np.concatenate(documents)


def fit(texts: pa.Array, labels: np.ndarray, importance: np.ndarray, steps: int = 300) -> SentenceModel:
    """Learn the sentence model from document labels by gradient descent on the noisy-or likelihood.

    ``importance`` is the number of labelled documents that each sampled one stands for.
    Only features that toxic documents hold clearly more often than others get a weight.  The texts are
    read twice, to choose these features and to find them, so that those of all words are never held at once.
    """
    toxic = labels.astype(bool)
    if not toxic.any() or toxic.all():
        return SentenceModel(np.zeros(0, np.int64), np.zeros(0, np.float32), -20.0 if not toxic.any() else 20.0)
    chosen = telling_features(texts, toxic)
    feature, sentence, document = occurrences(texts, chosen)
    w, b = np.zeros(len(chosen)), -6.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    importance = importance / importance.mean()
    for step in range(1, steps + 1):
        score = np.bincount(sentence, w[feature], minlength=len(document)) + b
        chance = 1 / (1 + np.exp(-score))
        total = np.bincount(document, np.logaddexp(0, score), minlength=len(texts))
        pull = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0) * importance
        slope = pull[document] * chance / len(texts)
        gradient = np.append(np.bincount(feature, slope[sentence], minlength=len(w)) + 1e-4 * w, slope.sum())
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient ** 2
        move = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, b = np.maximum(w - move[:-1], 0), min(b - move[-1], -3.0)
    return SentenceModel(chosen, w.astype(np.float32), float(b))


def train(docs: DataFrame, labels: DataFrame, sample: dict[int, int] = SAMPLE) -> SentenceModel:
    """Fit on a bounded sample of the labelled documents outside the held-out fold.

    ``sample`` bounds the documents taken of each label; which ones depends on their ids alone.
    Repeated labels of a document count once, toxic if any is.
    """
    known = (labels.where((remainder(F.col("doc_id"), FOLDS) != 0) & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not counts:
        return fit(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample[k] / n))]), F.col("toxic"))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # about 8,000 ids
            .where("text is not null").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    texts, y = rows["text"].combine_chunks(), rows["toxic"].to_numpy()
    del rows
    return fit(texts, y, np.array([max(1.0, counts[k] / sample[k]) for k in y]))


def score(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """Every row's columns plus ``toxicity`` (0 to 1) and ``toxic_sentences``, those at or over ``threshold``.

    A null text or one without words scores 0.  Columns of these names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_sentences")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("toxicity", pa.float64()), ("toxic_sentences", pa.list_(pa.string()))])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, table = shared.value.bias, shared.value.table()
        for batch in batches:
            chances, found = [], []
            for _, data, offsets in runs(batch.column(batch.schema.get_field_index("text"))):
                s = read_sentences(data, offsets)
                weight = table[s.features].sum(0)
                z = np.bincount(s.sentence, weight, minlength=len(s.row)) + bias
                rows = len(offsets) - 1
                chances.append(-np.expm1(-np.bincount(s.row, np.logaddexp(0, z), minlength=rows)))
                here: list[list[str]] = [[] for _ in range(rows)]
                for k in np.flatnonzero(z >= np.log(threshold / (1 - threshold))):
                    here[s.row[k]].append(data[s.start[k]:s.end[k]].tobytes().decode("utf-8", "replace"))
                found += here
            columns = [pa.array(np.concatenate(chances) if chances else np.zeros(0)), pa.array(found, schema.field(1).type)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *schema.names])

    types = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score_batches, f"{types}, toxicity double, toxic_sentences array<string>")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(remainder(F.col("doc_id"), FOLDS) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")

"""Near-duplicate documents: a similarity join on word shingles.

A document is the set of its five-word shingles, and two documents are linked
if the Jaccard similarity of their sets is at least 0.75.  Under any order that
all documents share, two linked sets must have a token in common among the first
quarter of each.  Documents become candidates only if that holds under several
orders: one that puts the corpus's frequent shingles last and long ones first,
whose prefixes are matched by a shuffle, and hash orders, whose prefixes are
matched when the two sets meet.  What passes all of them is verified exactly.
The first order's prefixes are an eighth of a set longer than needed for one
common token, so linked sets share that many more, and documents that merely
quote the same passage are told apart before their sets are ever sent.

Documents with equal sets are one class throughout, and within a group of
documents that share a shingle, only those not yet known to be connected are
compared.  So copies by the thousand cost no more than their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.graphs import connected
from keelson.llm.texts import Fingerprints, bitmap_of, bucket_bits, deal, in_bitmap, mix, packed, portions, runs
from keelson.sources.workspace import materialize

WORDS = 5
PERCENT = 75
FREQUENT = 16
MOST_FREQUENT = 1_000_000
ROUNDS = 1
STEP = 1.05
_WHITE = np.zeros(256, bool)
_WHITE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Sets:
    """The shingle sets of a run of texts: tokens sorted by row, how many bytes the words of each have, and each row's digest."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        rows = len(offsets) - 1
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = ~_WHITE[data]
        opens, closes = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[heads] = word[1:-1][heads]
        closes[heads[heads > 0] - 1] = word[1:-1][heads[heads > 0] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        words = Fingerprints(_LOWER[data]).of(starts, ends)
        first = np.searchsorted(starts, offsets)
        count = np.diff(first)
        row = np.repeat(np.arange(rows), count)
        # A row of fewer words than a shingle is one token, made of all of them.
        size = np.minimum(count, WORDS)[row]
        last = np.arange(len(words)) + size
        begins = last <= first[1:][row]
        begins &= (count[row] >= WORDS) | (np.arange(len(words)) == first[:-1][row])
        at = np.flatnonzero(begins)
        token = size[at].astype(np.uint64)
        for k in range(WORDS):
            token = np.where(k < size[at], mix(token * np.uint64(0x9E3779B97F4A7C15) + words[np.minimum(at + k, len(words) - 1)]), token) if len(at) else token
        # Without the white space between the words, which may differ where the shingle is the same.
        letters = np.concatenate([[0], np.cumsum(ends - starts)])
        length = letters[last[at]] - letters[at]
        order = np.argsort(token)
        small = row[at].astype(np.uint16) if rows < 1 << 16 else row[at]  # 16-bit keys are sorted in linear time
        order = order[np.argsort(small[order], kind="stable")]
        row, token, length = row[at][order], token[order], length[order]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (token[1:] != token[:-1])
        self.row, self.token, self.length = row[fresh], token[fresh], length[fresh]
        self.bounds = np.searchsorted(self.row, np.arange(rows + 1))
        self.size = np.diff(self.bounds)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.token))])
        self.digest = mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + self.size.astype(np.uint64)).view(np.int64)

    def of_rows(self, chosen: np.ndarray) -> np.ndarray:
        """Which tokens belong to the rows marked in ``chosen``."""
        return chosen[self.row]


def all_sets(column: pa.Array) -> Iterator[tuple[int, Sets]]:
    for first, data, offsets in runs(column):
        yield first, Sets(data, offsets)


def first_of_each(digests: np.ndarray, seen: set[int]) -> np.ndarray:
    """Marks rows whose digest is new to this task's batch, so copies in it are sent on once."""
    new = np.zeros(len(digests), bool)
    new[np.unique(digests, return_index=True)[1]] = True
    new &= ~np.isin(digests, np.fromiter(seen, np.int64, len(seen)))
    seen.update(digests[new].tolist())
    return new


def name_of(token: np.ndarray, bits: int) -> np.ndarray:
    return token >> np.uint64(32 - bits)


def common_tokens(size):
    """How many tokens of its prefix a set of this size shares with any set that it is linked with (the lesser of the two counts)."""
    return size // 8 + 1


def common_tokens_of(size: Column) -> Column:
    return F.floor(size / 8) + 1


def possible_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """(a, b): classes of different components that may be linked.

    ``placed`` has (name, digest, size, depth, root), ``depth`` being how many tokens of the set come
    before this one.  Linked sets of sizes a and b have some number of tokens in common at least, so the
    first of these has no more than the rest of each set before it.  The closer the sizes, the earlier
    it comes.  So a token is only sent to those ranges of sizes for which it is early enough.  Edited
    copies of one text then meet by their edits, not by all they have in common with the original.
    """
    def step(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(STEP)).cast("int")

    def latest(size: Column, other: Column) -> Column:
        return size - F.ceil((size + other) * percent / (100 + percent))

    size = F.col("size")
    partners = F.sequence(step(F.greatest(F.lit(1), F.floor(size * percent / 100))) - 1, step(size * 100 / percent) + 1)
    # The least size of a range allows the latest tokens; one is taken off for rounding.
    ranges = F.filter(partners, lambda k: F.col("depth") <= latest(size, F.pow(F.lit(STEP), k) - 1))
    sent = placed.select("name", "digest", "size", "depth", "root", step(size).alias("own"), F.explode(ranges).alias("other"))
    one = sent.toDF("name", "a", "size_a", "depth_a", "root_a", "step_a", "step_b")
    two = sent.toDF("name", "b", "size_b", "depth_b", "root_b", "step_b", "step_a")
    early = (F.col("depth_a") <= latest(F.col("size_a"), F.col("size_b"))) & (F.col("depth_b") <= latest(F.col("size_b"), F.col("size_a")))
    return one.join(two, ["name", "step_a", "step_b"]).where((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")) & early).select("a", "b").distinct()


def frequent_shingles(docs: DataFrame, least: int = FREQUENT, most: int = MOST_FREQUENT) -> np.ndarray:
    """Names of the shingles in at least ``least`` different sets, at most the ``most`` most frequent, rarest first.

    They only set the order of tokens; any order gives the same links.
    """
    bits = bucket_bits(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for (tokens,) in portions((s.token[s.of_rows(first_of_each(s.digest, seen))],) for _, s in all_sets(batch.column(0))):
                names, times = np.unique(tokens >> np.uint64(32 - bits) << np.uint64(32 - bits), return_counts=True)
                yield packed(deal(names, bits, times.astype(np.uint32)), ["bucket", "names", "times"])

    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        names = np.frombuffer(b"".join(group.names), np.uint32)
        times = np.frombuffer(b"".join(group.times), np.uint32)
        order = np.argsort(names, kind="stable")
        heads = np.flatnonzero(np.append(True, names[order][1:] != names[order][:-1]))
        total = np.add.reduceat(times[order].astype(np.int64), heads)
        often = total >= least
        return pd.DataFrame({"name": (np.int64(key[0]) << 32) + names[order][heads][often], "times": total[often]})

    counted = docs.select("text").mapInArrow(count, "bucket int, names binary, times binary").groupBy("bucket").applyInPandas(add, "name long, times long")
    rows = counted.orderBy(F.desc("times"), "name").limit(most).toPandas()
    return rows.name.to_numpy(np.uint64)[::-1]


def shared_prefix_tokens(docs: DataFrame, frequent: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """(name, digest, depth): prefix tokens under the first order that at least two different sets have in their prefixes.

    ``depth`` says how many tokens of the set come before this one.
    """
    spark = docs.sparkSession
    bits = bucket_bits(spark)
    order = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((frequent[order], order.astype(np.int32)))  # at most MOST_FREQUENT names

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value

        def first_tokens(s: Sets, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            name = name_of(s.token, bits)
            place = np.minimum(np.searchsorted(known, name), max(0, len(known) - 1))
            late = np.where(known[place] == name, rank[place] + 1, 0) if len(known) else np.zeros(len(name), np.int32)
            by = np.lexsort((name, -s.length, late, s.row))
            depth = np.arange(len(by)) - s.bounds[s.row[by]]
            # Linked sets share at least percent of either, so common_tokens(size) of these, one of them early.
            spare = (s.size - -(-s.size * percent // 100))[s.row[by]]
            kept = (depth < spare + common_tokens(s.size)[s.row[by]]) & s.of_rows(marked)[by]
            return s.token[by[kept]], s.digest[s.row[by[kept]]], depth[kept].astype(np.int32)

        for batch in batches:
            seen: set[int] = set()
            for tokens, digests, depths in portions(first_tokens(s, first_of_each(s.digest, seen)) for _, s in all_sets(batch.column(0))):
                yield packed(deal(tokens, bits, digests, depths), ["bucket", "names", "digests", "depths"])

    def match(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        names = np.frombuffer(b"".join(group.names), np.uint32)
        digests = np.frombuffer(b"".join(group.digests), np.int64)
        depths = np.frombuffer(b"".join(group.depths), np.int32)
        order = np.lexsort((depths, digests, names))
        names, digests, depths = names[order], digests[order], depths[order]
        fresh = np.append(True, (names[1:] != names[:-1]) | (digests[1:] != digests[:-1]))
        names, digests, depths = names[fresh], digests[fresh], depths[fresh]
        same = names[1:] == names[:-1]
        several = np.append(False, same) | np.append(same, False)
        return pd.DataFrame({"name": (np.int64(key[0]) << 32) + names[several], "digest": digests[several], "depth": depths[several]})

    return docs.select("text").mapInArrow(prefixes, "bucket int, names binary, digests binary, depths binary").groupBy("bucket").applyInPandas(match, "name long, digest long, depth int")


def sets_of(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """(digest, tokens) of the sets in ``digests``, and of few others.

    A bitmap of fixed size says which sets to send; when it fills up, more are sent than needed.
    """
    bitmap = bitmap_of(digests, "digest")
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            seen: set[int] = set()
            for _, s in all_sets(batch.column(0)):
                wanted = in_bitmap(bitmap, s.digest) & (s.size > 0)
                wanted &= first_of_each(s.digest, seen)
                yield pa.RecordBatch.from_arrays([pa.array(s.digest[wanted]), pa.array([s.token[s.bounds[k]:s.bounds[k + 1]].tobytes() for k in np.flatnonzero(wanted)], pa.binary())], names=["digest", "tokens"])

    return docs.select("text").mapInArrow(pick, "digest long, tokens binary").dropDuplicates(["digest"])


def similar(a: np.ndarray, b: np.ndarray, percent: int, orders: int = 2) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent``.

    Sets whose prefixes under any of ``orders`` hash orders are disjoint are not compared in full.
    """
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    for k in range(orders):
        turn = np.uint64(21 * k)
        heads = []
        for s in (a, b):
            key = s if k == 0 else (s << turn) | (s >> (np.uint64(64) - turn))
            size = len(s) - -(-len(s) * percent // 100) + 1
            heads.append(key[:size] if k == 0 else np.partition(key, size - 1)[:size])
        if not len(np.intersect1d(*heads, assume_unique=True)):
            return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def verified(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (batch.column(k).to_pylist() for k in (2, 3))
            keep = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(one, two)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    own, other = sets.toDF("a", "one"), sets.toDF("b", "two")
    return pairs.join(own, "a").join(other, "b").select("a", "b", "one", "two").mapInArrow(verify, "a long, b long")


def similar_classes(docs: DataFrame, sizes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(node, root): classes of equal sets, by digest, that links connect with others; ``sizes`` has (digest, size)."""
    tokens = materialize(shared_prefix_tokens(docs, frequent_shingles(docs), percent), "prefix-tokens")
    # A partner may be smaller than the set itself, down to percent of it.
    enough = tokens.groupBy("digest").count().join(sizes, "digest").where(F.col("count") >= common_tokens_of(F.ceil(F.col("size") * percent / 100)))
    # The first token that linked sets have in common is among the first of each, whatever their sizes.
    early = F.col("depth") <= F.col("size") - F.ceil(F.col("size") * percent / 100)
    tokens = materialize(tokens.join(enough.select("digest", "size", (F.col("count") / F.col("size")).alias("central")), "digest")
                         .where(early).select("name", "digest", "size", "depth", "central"), "candidate-tokens")
    sets = materialize(sets_of(docs, tokens.select("digest").distinct()), "sets")
    # First, in a few rounds, every class is compared with one class only that it is not connected with yet.
    # Edited copies may differ from each other by more than from their original, which is the one whose
    # tokens are shared the most; so it goes first.
    placed, links, roots = tokens.withColumn("root", F.col("digest")), None, None
    for turn in range(ROUNDS):
        rank = F.struct((-F.col("central") if turn == 0 else F.xxhash64(F.lit(turn), "digest")).alias("place"), "digest", "root")
        heads = placed.groupBy("name").agg(F.min(rank).alias("head"))
        pairs = (placed.join(heads, "name").where("root <> head.root").groupBy(F.col("digest").alias("a")).agg(F.min("head").alias("head"))
                 .select("a", F.col("head.digest").alias("b")))
        found = verified(pairs, sets, percent)
        links = materialize(found if links is None else links.unionByName(found), "links")
        roots = connected(links)
        placed = materialize(open_tokens(tokens, roots), "open-tokens")
    # Then with all that share an early token and are still apart.
    rest = possible_pairs(placed, percent)
    return connected(links.unionByName(verified(rest, sets, percent)))


def open_tokens(tokens: DataFrame, roots: DataFrame) -> DataFrame:
    """(name, digest, size, depth, central, root) of the tokens that classes of different components share."""
    placed = tokens.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select("name", "digest", "size", "depth", "central", F.coalesce("root", "digest").alias("root"))
    several = placed.groupBy("name").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("name")
    return placed.join(several, "name")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the size of its set and the least id its links reach.

    A null text or one without words has no shingles and no links.  A text of fewer than five
    words is one shingle.  Null ids are passed over when the least id is sought.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, s in all_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([s.size for s in sets] or [np.zeros(0, int)])), pa.array(np.concatenate([s.digest for s in sets] or [np.zeros(0, np.int64)]))],
                names=["doc_id", "n_shingles", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = materialize(docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, n_shingles long, digest long"), "set-sizes")
    sizes = rows.groupBy("digest").agg(F.first("n_shingles").alias("size"))
    roots = similar_classes(docs, sizes, percent)
    placed = rows.where("n_shingles > 0").join(roots.withColumnRenamed("node", "digest"), "digest", "left").select("doc_id", "n_shingles", F.coalesce("root", "digest").alias("root"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root").select("doc_id", "n_shingles", "component_id").unionByName(
        rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Near duplicates by bottom-k sketches: sets of three-word shingles with a Jaccard similarity of 0.85 or more.

One hash function gives every shingle a value, and a set keeps the least values of its shingles.
Three filters follow one another:

- Inverted lists of the kept values bring sets together that have one in common.  A set keeps as many
  as it takes for linked sets to meet all but surely (one in 10^10 is missed): about a dozen.  Values that
  are frequent in the corpus count as the greatest, so a passage that everybody quotes makes no long
  lists.  Where little else is left, as in the copies of a template, a set keeps so many that it
  cannot miss.
- The least values of two sets' union estimate their similarity.  They are the least of both
  sketches, of 64 values each.
- What passes is compared in full.

Sets that are equal are one class throughout, and only classes not known to be connected are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.graphs import connected
from keelson.llm.shingles import open_tokens, possible_pairs
from keelson.llm.texts import bitmap_of, in_bitmap, mix, small_batches
from keelson.sources.workspace import materialize

WORDS = 3
PERCENT = 85
#: Values of a sketch.
SKETCH = 64
#: Minus the logarithm of the chance that linked sets have no kept value in common.
SURE = 23
FREQUENT = 16
MOST_FREQUENT = 1_000_000
#: Values counted at once.
PORTION = 1 << 20


class WordNumbers(dict):
    """A 64-bit number for every word, the same in every task."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())
        return number


def shingle_values(text: bytes, numbers: WordNumbers) -> np.ndarray:
    """The hash values of a text's shingles, sorted, each once."""
    words = text.lower().split()
    size = min(WORDS, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    values = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        values = mix(values * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + len(values)])
    return np.unique(values)


def digest_of(values: np.ndarray) -> int:
    """A 64-bit name of the set; sets of the same name count as equal."""
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values))]))[0].view(np.int64))


def different_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(digest, values) of the sets of a batch that have any, equal ones once; texts are its last column."""
    numbers, seen = WordNumbers(), set()
    for text in batch.column(batch.num_columns - 1).cast(pa.binary()):
        values = shingle_values(text.as_py() or b"", numbers)
        if len(values) and (digest := digest_of(values)) not in seen:
            seen.add(digest)
            yield digest, values


def text_name(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), signed=True)


def frequent_values(docs: DataFrame, least: int = FREQUENT, most: int = MOST_FREQUENT) -> np.ndarray:
    """The values in the most sets, rarest first, at most ``most``.

    A value counts where it occurs at least twice among a million, so those that are frequent throughout are
    found without sending the many that are not.  They only set an order; any order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values[times > 1].view(np.int64)), pa.array(times[times > 1])], names=["value", "times"])

        held, size = [], 0
        for batch in batches:
            for _, values in different_sets(batch):
                held.append(values)
                size += len(values)
                if size >= PORTION:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    times = docs.select("text").mapInArrow(count, "value long, times long").groupBy("value").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    return times.orderBy(F.desc("times"), "value").limit(most).select("value").toPandas().value.to_numpy(np.int64)[::-1].view(np.uint64)


def kept_values(values: np.ndarray, known: np.ndarray, rank: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The least values of a set, frequent ones last: as many as linked sets need to have one in common."""
    spare = len(values) - -(-len(values) * percent // 100)  # so many may be missing from a linked set
    late = np.zeros(len(values), np.int64)
    if len(known):
        place = np.minimum(np.searchsorted(known, values), len(known) - 1)
        late = np.where(known[place] == values, rank[place] + 1, 0)
    rare = values[late == 0]
    enough = spare + 1
    if len(rare) > spare > 0:
        enough = min(enough, math.ceil(SURE / math.log(len(rare) / spare)))
    return rare[:enough] if enough <= len(rare) else values[np.lexsort((values, late))[:enough]]


def sketches(docs: DataFrame, frequent: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, digest, text, kept, sketch) of every row: its set's size and digest and a name of its text.

    ``kept`` are the set's kept values in order, ``sketch`` its least 64 as bytes.  Where an equal set has just
    come before, these two are null.
    """
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))  # at most MOST_FREQUENT values
    names = ["doc_id", "n_shingles", "digest", "text", "kept", "sketch"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            numbers, seen, rows = WordNumbers(), set(), []
            for text in batch.column(1).cast(pa.binary()):
                text = text.as_py() or b""
                values = shingle_values(text, numbers)
                digest = digest_of(values)
                new = len(values) > 0 and digest not in seen
                seen.add(digest)
                rows.append((len(values), digest, text_name(text), kept_values(values, known, rank, percent).view(np.int64) if new else None, values[:SKETCH].tobytes() if new else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, digest long, text long, kept array<long>, sketch binary")


@lru_cache
def least_common(percent: int) -> int:
    """How many of their union's least values linked sets have in common, but for one pair in 10^9."""
    p, chance, common = percent / 100, 0.0, 0
    while (chance := chance + math.comb(SKETCH, common) * p ** common * (1 - p) ** (SKETCH - common)) < 1e-9:
        common += 1
    return common


def may_be_similar(one: bytes, two: bytes, percent: int = PERCENT) -> bool:
    """Whether the least values of two sets' union, as far as both sketches tell them, allow a link."""
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
    union = np.union1d(a, b)
    whole = len(union) <= SKETCH and max(len(a), len(b)) < SKETCH
    common = np.intersect1d(a, b, assume_unique=True)
    if whole:
        return 100 * len(common) >= percent * len(union)
    return np.searchsorted(common, union[min(SKETCH, len(union)) - 1], "right") >= least_common(percent)


def are_similar(one: bytes, two: bytes, percent: int = PERCENT) -> bool:
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def pairs_that(test, pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ``values`` (digest, bytes) pass ``test``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(one.as_py(), two.as_py()) for one, two in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(values.toDF("a", "one"), "a").join(values.toDF("b", "two"), "b")
            .select("a", "b", "one", "two").mapInArrow(check, "a long, b long"))


def full_sets(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(digest, values) of the sets of the texts named in ``texts``; a bitmap of fixed size lets few others pass."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(texts, "text"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array([text_name(text.as_py() or b"") for text in batch.column(0).cast(pa.binary())], np.int64)
            found = list(different_sets(batch.filter(pa.array(in_bitmap(shared.value, names)))))
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()), pa.array([v.tobytes() for _, v in found], pa.binary())], names=["digest", "values"])

    return docs.select("text").mapInArrow(pick, "digest long, values binary").dropDuplicates(["digest"])


def linked_sets(docs: DataFrame, rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(node, root) for the digests of all sets that links connect with others; ``rows`` are the documents' sketches."""
    found = materialize(rows.where("kept is not null").drop("doc_id").dropDuplicates(["digest"]), "different-sets")
    lists = found.select("digest", F.col("n_shingles").alias("size"), F.size("kept").alias("n"), F.posexplode("kept").alias("depth", "name"))
    several = lists.groupBy("name").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high").select("name")
    lists = materialize(lists.join(several, "name"), "inverted-lists")
    # Edited copies may differ from each other by more than from their original, whose values are shared the most.
    central = lists.groupBy("digest").agg((F.count("*") / F.first("n")).alias("central"))
    lists = materialize(lists.join(central, "digest").select("name", "digest", "size", "depth", "central"), "inverted-lists")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs_that(lambda one, two: may_be_similar(one, two, percent), pairs, found.select("digest", "sketch")), "estimated-pairs")
        texts = found.join(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), "digest").select("text")
        return materialize(pairs_that(lambda one, two: are_similar(one, two, percent), pairs, full_sets(docs, texts)), "links")

    # First every set is compared with the most central one that it shares a list with, then with all that are still apart.
    heads = lists.groupBy("name").agg(F.min(F.struct((-F.col("central")).alias("place"), "digest")).alias("head"))
    pairs = (lists.join(heads, "name").where("digest <> head.digest").groupBy(F.col("digest").alias("a")).agg(F.min("head").alias("head"))
             .select("a", F.col("head.digest").alias("b")))
    links = linked(pairs)
    apart = materialize(open_tokens(lists, connected(links)), "open-lists")
    return connected(links.unionByName(linked(possible_pairs(apart, percent))))


def sketch_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row: the size of its set, the least id its links reach, and whether that is its own.

    Words are parted by ASCII white space, and A to Z count as lower case.  A text of fewer words than a shingle
    is one shingle; a null text or one without words has none and no links.  Null ids are passed over when the least
    is sought, and such rows are not kept.  Repeated rows are each answered; an empty table gives an empty result, and
    other columns play no part.
    """

    small_batches(docs.sparkSession)
    rows = materialize(sketches(docs, frequent_values(docs), percent), "sketches")
    roots = linked_sets(docs, rows, percent)
    placed = rows.where("n_shingles > 0").join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = placed.join(least, "root").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_sketch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by sketches."""
    return sketch_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))

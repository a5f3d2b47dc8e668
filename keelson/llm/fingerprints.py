"""Document fingerprints that keep edit distance.

A randomised walk reads each text from left to right: at every step it looks at
the character it stands on and, by a coin that all texts share for that step and
character, either moves on or stays.  The characters seen, step by step, are an
embedding in which few edits change few places, because two walks that come
apart at an edit soon fall into step again.  A fingerprint keeps a fixed random
sample of the steps, one hexadecimal digit each.  Longer texts sample more
thinly, and thinner samples are subsets of denser ones, so fingerprints of any
two texts can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from keelson.llm.graphs import connected
from keelson.llm.texts import mix, runs, small_batches
from keelson.sources.workspace import materialize

DENSE = 7  # texts of up to 2^7 characters keep every step
BLOCK = 1 << 14
RUN_BYTES = 1 << 24


@lru_cache(maxsize=64)
def coins(block: int) -> tuple[np.ndarray, np.ndarray]:
    """For each step of a block: a multiplier whose top bit with a character is the coin, and how thin a sample keeps it."""
    rng = np.random.default_rng((23, block))
    thin = DENSE + np.minimum(rng.geometric(0.5, BLOCK) - 1, 50)
    return rng.integers(0, 1 << 63, BLOCK, dtype=np.uint64) * np.uint64(2) + np.uint64(1), thin


@lru_cache(maxsize=64)
def sampled_steps(level: int, blocks: int) -> np.ndarray:
    return np.concatenate([np.flatnonzero(coins(b)[1] >= level) + b * BLOCK for b in range(blocks)])


def level_of(length: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(np.maximum(length, 1).astype(float))[1] - 1, DENSE)


def walk(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[str]:
    """Fingerprints of many texts at once; ``chars`` holds one byte for each character."""
    order = np.argsort(-lengths, kind="stable")
    levels = level_of(lengths)
    live = order[lengths[order] > 0]
    chars = np.append(chars, np.uint8(0))
    place, end = starts[live].astype(np.int64), (starts + lengths)[live]
    owners, digits, step = [], [], 0
    wide = chars.astype(np.uint8)
    down = -levels[live]
    while len(live):
        factor, thin = coins(step // BLOCK)
        k = step % BLOCK
        seen = wide[place] * factor[k] + (factor[k] >> np.uint64(9))
        first = np.searchsorted(down, -thin[k])
        if first < len(live):
            owners.append(live[first:])
            digits.append((mix(seen[first:]) >> np.uint64(60)).astype(np.uint8))
        place += (seen >> np.uint64(63)).astype(np.int64)
        on = place < end
        if not on.all():
            live, place, end, down = live[on], place[on], end[on], down[on]
        step += 1
    owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    digit = np.concatenate(digits) if digits else np.zeros(0, np.uint8)
    digit = np.frombuffer(b"0123456789abcdef", np.uint8)[digit[np.argsort(owner, kind="stable")]].tobytes().decode()
    cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(lengths)))])
    return [f"{levels[i]:02x}{digit[cuts[i]:cuts[i + 1]]}" for i in range(len(lengths))]


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each code point, and the offsets of the rows among them."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    return (codes ^ (codes >> 8) * 29).astype(np.uint8), heads


def likeness(a: str, b: str) -> float:
    """0 for fingerprints that agree no more than by chance, 1 for equal ones."""
    if a == b:
        return 1.0
    level = max(int(a[:2], 16), int(b[:2], 16))
    kept = []
    for f in (a, b):
        digit = np.frombuffer(f[2:].encode(), np.uint8)
        own = int(f[:2], 16)
        if own < level:
            blocks = 1
            while len(sampled_steps(own, blocks)) < len(digit):
                blocks += 1
            digit = digit[np.isin(sampled_steps(own, blocks)[:len(digit)], sampled_steps(level, blocks), assume_unique=True)]
        kept.append(digit)
    shared, most = min(map(len, kept)), max(map(len, kept))
    if not shared:
        return 0.0
    return max(0.0, (float((kept[0][:shared] == kept[1][:shared]).sum()) / most - 1 / 16) * 16 / 15)


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) if x is not None and y is not None else None for x, y in zip(a, b)], dtype=float)


def fingerprint(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``texts`` maps each text column to the column that gets its fingerprint.

    A null text counts as empty.  All other columns stay; equal texts get equal fingerprints.
    """
    small_batches(docs.sparkSession, 16)  # texts are walked side by side: the fewer, the slower
    rest = [f for f in docs.schema.fields if f.name not in texts]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + [f"`{c}` string" for c in texts.values()])

    def walk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for column in texts:
                prints: list[str] = []
                for _, data, offsets in runs(batch.column(batch.schema.get_field_index(column)), RUN_BYTES):
                    chars, heads = characters(data, offsets)
                    prints += walk(chars, heads[:-1], np.diff(heads))
                found.append(pa.array(prints, pa.string()))
            kept = [batch.column(batch.schema.get_field_index(f.name)) for f in rest]
            yield pa.RecordBatch.from_arrays(kept + found, names=[*(f.name for f in rest), *texts.values()])

    return docs.mapInArrow(walk_batches, schema)


@lru_cache(maxsize=1 << 13)
def band_places(own: int, size: int, level: int, bands: int, digits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each band, which digits of a fingerprint it holds, and numbers that name their steps.

    Every digit of a band has an order of all steps to itself and is the first step in it that
    the walk took, among those sampled at ``level``.  So walks of different lengths mostly
    choose the same steps, and these lie anywhere in the walk.
    """
    blocks = 1
    while len(sampled_steps(own, blocks)) < size:
        blocks *= 2
    steps = sampled_steps(own, blocks)[:size]
    place = np.flatnonzero(np.isin(steps, sampled_steps(level, blocks), assume_unique=True))
    if not len(place):
        return np.zeros((0, digits), np.int64), np.zeros((0, digits), np.uint64)
    orders = mix(np.arange(1, bands * digits + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    turn = mix(steps[place].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + orders[:, None])
    first = turn.argmin(1)
    return place[first].reshape(bands, digits), turn[np.arange(len(turn)), first].reshape(bands, digits)


def bands_of(found: str, bands: int, digits: int) -> np.ndarray:
    """Names of the bands of a fingerprint, at its own level and at the next, where texts of up to twice the length and more have theirs."""
    own, digit = int(found[:2], 16), np.frombuffer(found[2:].encode(), np.uint8).astype(np.uint64)
    names = []
    for level in (own, own + 1):
        place, step = band_places(own, len(digit), level, bands, digits)
        names.append(mix(step + digit[place]).sum(1, dtype=np.uint64))
    return np.unique(np.concatenate(names)).view(np.int64)


def near_duplicates(docs: DataFrame, bands: int = 24, digits: int = 6, least: float = 0.75) -> DataFrame:
    """(doc_id, near_id, likeness) linking texts that few edits separate.

    Steps of the whole walk are sampled into ``bands`` of ``digits`` digits.  Texts that agree
    on a whole band are first compared with the band's smallest id alone, then with all others
    in it that links do not connect them with yet.  Texts of equal fingerprints take part as
    one, so a text that very many copies share gives one link each, not all pairs.  All links
    are verified on whole fingerprints.  Rows without an id are passed over.
    """
    @F.pandas_udf("array<long>")
    def names(prints: pd.Series) -> pd.Series:
        return prints.map(lambda p: bands_of(p, bands, digits))

    def alike(pairs: DataFrame) -> DataFrame:
        one, other = single.toDF("print", "doc_id"), single.toDF("near_print", "near_id")
        return (pairs.join(one, "doc_id").join(other, "near_id")
                .select("doc_id", "near_id", likeness_of("print", "near_print").alias("likeness")).where(F.col("likeness") >= least))

    prints = materialize(fingerprint(docs.select("doc_id", "text").where("doc_id is not null"), {"text": "print"}).where(F.length("print") > 2), "fingerprints")
    single = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("near_id")), "distinct-fingerprints")
    copies = prints.join(single, "print").where("doc_id <> near_id").select("doc_id", "near_id", F.lit(1.0).alias("likeness"))
    banded = materialize(single.select(F.col("near_id").alias("doc_id"), F.explode(names("print")).alias("b")), "bands")
    heads = banded.groupBy("b").agg(F.min("doc_id").alias("near_id"))
    links = materialize(copies.unionByName(alike(banded.join(heads, "b").where("doc_id <> near_id").select("doc_id", "near_id").distinct())), "links")
    roots = connected(links.select(F.col("doc_id").alias("a"), F.col("near_id").alias("b")))
    placed = banded.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("b", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    apart = placed.join(heads, "b").where("doc_id <> near_id").drop("near_id")  # the smallest id has been compared with all
    rest = apart.join(apart.toDF("b", "near_id", "near_root"), "b").where("doc_id > near_id and root <> near_root").select("doc_id", "near_id").distinct()
    return links.unionByName(alike(rest)).groupBy("doc_id", "near_id").agg(F.max("likeness").alias("likeness"))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, block, place, guest) laid out so that, by descending ``place`` within a block, each row's next document follows it.

    Blocks are ranges of ids.  The first document of each block is also a guest at the
    end of the block before; the first of all is a guest of the last.  Rows of equal id
    are ordered by their text, null ids come last.
    """
    spark = docs.sparkSession
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.select(F.percentile_approx("doc_id", F.array(*[F.lit(k / pieces) for k in range(1, pieces)]), 10 * pieces)).first()[0] if pieces > 1 else []
    bounds = sorted(set(bounds or []))
    block = F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b > F.col("doc_id"))), F.lit(len(bounds))) if bounds else F.lit(0)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", block.alias("block"), F.struct("doc_id", F.xxhash64("text").alias("tie")).alias("place"))
    heads = sorted(rows.groupBy("block").agg(F.max("place").alias("place")).collect())  # a row for each block
    if not heads:
        return rows.withColumn("guest", F.lit(False))
    hosts = [(heads[k - 1]["block"], h["place"]["doc_id"], h["place"]["tie"]) for k, h in enumerate(heads)]
    visits = spark.createDataFrame(hosts, f"host int, head_id {docs.schema['doc_id'].dataType.simpleString()}, head_tie long")
    guests = (rows.join(F.broadcast(visits), F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("place.tie") == F.col("head_tie")))
              .select("doc_id", "text", F.col("host").alias("block"), "place", F.lit(True).alias("guest")).dropDuplicates(["block"]))
    return rows.withColumn("guest", F.lit(False)).unionByName(guests)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half comes from the next document, and how alike they are."""
    rows = with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))
    onward = Window.partitionBy("block").orderBy("guest", F.col("place").desc())
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - int(floor(length(text) / 2)))"), F.substring(F.coalesce("next", F.lit("")), F.lit(1), half))
    printed = fingerprint(
        rows.withColumn("next", F.lead("text").over(onward))
        .select("doc_id", "block", "place", "guest", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
        .withColumn("edited_sha256", F.sha2("edited", 256)),
        {"text": "fingerprint", "edited": "edited_fingerprint"})
    return (printed.withColumn("next", F.lead("fingerprint").over(onward)).where("not guest")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness_of("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness_of("fingerprint", "next").alias("near_next")))

"""Mixing sources to target weights, counted in words.

Every source gets a budget of words.  Whole repetitions of a source are taken
as far as they fit; what is left of the budget is filled with a subset of its
documents.  Which subset is a subset-sum problem over document lengths, not over
documents: the documents are counted by exact length, most of the budget is
filled in proportion to these counts, and bounded-knapsack dynamic programming
finds counts whose lengths sum to the rest.  The documents that fill a length's
count are then drawn by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
DRAWERS = 64
#: Words of budget that are left to the dynamic programme.
REST = 20_000


def words_in(text: Column) -> Column:
    """Number of runs of bytes other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size) with ``target`` added: a share of all words by weight, at most ``most`` times the source.

    Weights go round in the order of the sources, null last.  What a capped source
    cannot take is shared among the others by weight.  Sources in order of size per
    weight are capped first, so the level all others reach is the highest one that
    any position in that order implies.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    to_share = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (weighted.withColumn("level", left / to_share).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least(F.col("weight") * F.col("level"), most * F.col("source_size").cast("double")).alias("target")))


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, rest: int = REST) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget`` or just below.

    The counts never exceed ``counts``.  The dynamic programme runs over the sums up to
    ``rest`` plus the greatest length; each sum is one bit of an integer.
    """
    taken = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return taken
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * max(0, budget - rest) / total).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    for k in np.argsort(-lengths):
        if left > rest and lengths[k] > 0:
            more = min(int(counts[k] - taken[k]), max(0, left - rest) // int(lengths[k]))
            taken[k] += more
            left -= more * int(lengths[k])
    mask, reach, trail = (1 << (left + 1)) - 1, 1, []
    for k in np.flatnonzero((lengths > 0) & (lengths <= left) & (counts > taken)):
        free, size = min(int(counts[k] - taken[k]), left // int(lengths[k])), 1
        while free and not reach >> left & 1:
            size = min(size, free)
            trail.append((k, size, reach))
            reach |= (reach << size * int(lengths[k])) & mask
            free -= size
            size *= 2
    at = reach.bit_length() - 1
    for k, size, earlier in reversed(trail):
        if not earlier >> at & 1:
            taken[k] += size
            at -= size * int(lengths[k])
    return taken


def mix(docs: DataFrame, targets: DataFrame | None = None, most: int = MOST_REPEATS, seed: int = 17, whole_rows: bool = False) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row: the words of it that the mix takes, repeats counted.

    With ``whole_rows``, a struct ``row`` of all the row's columns comes first.

    ``targets`` holds (source, source_size, target); by default the weights of this module apply.
    A null source is a source of its own; rows without words are never taken.  Equal
    rows are told apart only by their number, so reruns give the same result.
    """
    carried = ["row"] if whole_rows else []
    rows = docs.select(*[F.struct("*").alias(c) for c in carried], "doc_id", "source", words_in(F.col("text")).alias("size")).withColumn(
        "drawer", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(DRAWERS)).cast("int"))
    drawers = rows.drop(*carried).groupBy("source", "size", "drawer").agg(F.count("*").alias("n"))
    if targets is None:
        targets = source_targets(drawers.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), most=most)
    lengths = drawers.groupBy("source", "size").agg(F.sum("n").alias("n"))
    wanted = lengths.alias("l").join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source"))).select("l.source", "l.size", "n", "source_size", "target")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        full, target = int(group.source_size[0]), float(group.target[0])
        whole = min(most, int(target // full)) if full else 0
        budget = int(round(target - whole * full)) if whole < most else 0
        group["whole"] = whole
        group["extra"] = choose_counts(group["size"].to_numpy(), group.n.to_numpy(), budget)
        return group[["source", "size", "source_size", "target", "whole", "extra"]]

    source = docs.schema["source"].dataType.simpleString()
    plan = wanted.groupBy("source").applyInPandas(choose, f"source {source}, size long, source_size long, target double, whole int, extra long")
    # A length's count is dealt over the drawers of its documents, so no group of equal lengths meets in one task.
    earlier = Window.partitionBy("source", "size").orderBy("drawer").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (drawers.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("d")
              .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size")))
              .select("d.source", "d.size", "drawer", "source_size", "target", "whole", (F.col("extra") - F.col("before")).alias("quota")))
    drawn = Window.partitionBy("source", "size", "drawer").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    return (rows.withColumn("place", F.row_number().over(drawn)).alias("r")
            .join(quotas.alias("q"), F.col("r.source").eqNullSafe(F.col("q.source")) & (F.col("r.size") == F.col("q.size")) & (F.col("r.drawer") == F.col("q.drawer")))
            .select(*carried, "doc_id", "r.size", "source_size", "target",
                    (F.col("r.size") * (F.col("whole") + (F.col("place") <= F.col("quota")).cast("int"))).alias("taken")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the weighted mix takes of every document."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))

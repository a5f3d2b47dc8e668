"""Removing repeated readings.

A feed often delivers the same (vessel, time) twice: exact repeats, and now and
then a corrected row.  Which copy survives must not depend on task scheduling,
so the survivor is chosen by an explicit order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.joins import attach_small


def drop_null_keys(df: DataFrame, key) -> DataFrame:
    """Rows whose key has a null part cannot be attributed to a reading; drop them."""
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def keep_least(df: DataFrame, key, order=None, cluster_by=None, ranged: bool = False) -> DataFrame:
    """Keep one row per key: the least by ``order`` (default: all other columns in table order).

    Ascending order puts null lowest and NaN highest, which is Spark's double
    ordering.  Null key parts group together.  The key has high cardinality
    (vessel and reading time), so the hash exchange spreads a busy vessel over
    all tasks, and Spark keeps only each split's least row per key before the
    exchange, so even a key arriving a huge number of times sends at most one
    row per input split across the network.

    ``cluster_by`` (columns on ``df``) or ``ranged`` then lays the survivors out
    for what comes next: hashed by ``cluster_by`` so a following window or join
    reuses the exchange, or range-partitioned on the key so tasks stay balanced
    and a write partitioned by vessel makes about one file per task.  The
    layout step runs after the deduplication, on unique keys, so no hot group
    of copies can pile up in one task.
    """
    key = list(key)
    if order is None:
        order = [c for c in df.columns if c not in key]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    out = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    if ranged:
        return out.repartitionByRange(*[F.col(k) for k in key])
    if cluster_by is not None:
        return out.repartition(*[F.col(c) for c in cluster_by])
    return out


def split_repeated(df: DataFrame, key) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, rows whose key is repeated or has a null part).

    The repeated keys are found from the key columns alone.  Repeats are few in most feeds, so
    whatever has to compare them need not send all the wide rows through a shuffle.
    """
    key = list(key)
    whole = drop_null_keys(df, key)
    repeated = whole.groupBy(*key).agg(F.count("*").alias("_copies")).where("_copies > 1")
    several = reduce(or_, [F.col(k).isNull() for k in key], F.col("_copies").isNotNull())
    return (attach_small(whole, repeated, on=key, how="left_anti").select(*df.columns),
            attach_small(df, repeated, on=key, how="left").where(several).select(*df.columns))


def keep_least_of_repeated(df: DataFrame, key, order=None) -> DataFrame:
    """The rows that :func:`keep_least` keeps, for a wide table that is laid out anew right after; few rows are shuffled."""
    single, several = split_repeated(df, key)
    return single.unionByName(keep_least(several, key, order=order))


def keep_first_arrival(df: DataFrame, key, arrival) -> DataFrame:
    """Keep, per key, the row that arrived first according to the ``arrival`` columns."""
    return keep_least(df, key, order=arrival)

"""Windowing, pruning and aligning the engine and voyage feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson import fleet


def within_period(df: DataFrame, start=fleet.PERIOD_START, end=fleet.PERIOD_END,
                  time_col: str = fleet.TIME) -> DataFrame:
    """Keep rows strictly after ``start`` and strictly before ``end``; null times go too.

    The bounds are timezone-aware literals, so the result does not depend on the
    session time zone, and the comparison is pushed to the Parquet scan.
    """
    t = F.col(time_col)
    return df.where((t > F.lit(start)) & (t < F.lit(end)))


def for_vessels(df: DataFrame, vessels, entity: str = fleet.ENTITY, exclude: bool = False) -> DataFrame:
    """Rows of the listed vessels (or of every other vessel when ``exclude``)."""
    cond = F.col(entity).isin(list(vessels))
    return df.where(~cond if exclude else cond)


def drop_shared_channels(voyage: DataFrame, shared=fleet.SHARED_CHANNELS) -> DataFrame:
    """Drop the voyage copies of engine channels so the engine's values win after alignment."""
    return voyage.drop(*shared)


def prune_channels(df: DataFrame, unused=fleet.UNUSED_CHANNELS) -> DataFrame:
    """Drop channels the speed model never uses; key columns are never in the list."""
    return df.drop(*unused)


def align_feeds(engine: DataFrame, voyage: DataFrame, key=fleet.KEY) -> DataFrame:
    """Inner equi-join of the two feeds on the exact (vessel, time) key.

    Both inputs should already be one row per key; then the join is one-to-one.
    Output order: key, engine channels, voyage channels.  When both sides come
    straight from ``keep_least`` on the same key, they are already hash
    partitioned on it and the sort-merge join adds no exchange.
    """
    key = list(key)
    return engine.join(voyage, on=key, how="inner")


def union_fleet(frames) -> DataFrame:
    """Stack tables by column name, keeping every row (UNION ALL)."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def labelled(df: DataFrame, label: str = fleet.LABEL, low: float = 0.0, high: float = 28.0) -> DataFrame:
    """Rows whose label was measured: present and within [low, high] (a log that has no speed sends -1 or 102.3)."""
    return df.where(F.col(label).between(low, high))


def underway(df: DataFrame, label: str = fleet.LABEL, threshold: float = 10.0) -> DataFrame:
    """Rows where the vessel is under way: the label strictly above ``threshold``.

    Null labels fail the comparison; NaN compares above every number in Spark,
    so it is excluded explicitly.
    """
    c = F.col(label)
    return df.where((c > F.lit(threshold)) & ~F.isnan(c))

"""Feeds of different reading intervals on one grid of time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import channel_map, is_present


def latest_by_hour(df: DataFrame, channels, count: str, entity: str = fleet.ENTITY, time: str = fleet.TIME) -> DataFrame:
    """(vessel, hour): the number of rows under the name ``count`` and each channel's latest present value.

    One aggregation, combined before the shuffle; values never carry over into another hour.  Hours are
    those of UTC, whatever the session's time zone.  ``df`` holds one row per (vessel, time).
    """
    hour = F.timestamp_micros(F.floor(F.unix_micros(time) / 3_600_000_000) * 3_600_000_000)
    return df.groupBy(entity, hour.alias("hour")).agg(
        F.count("*").alias(count), *[F.max_by(c, F.when(is_present(c), F.col(time))).alias(c) for c in channels])


def hourly_grid(engine: DataFrame, voyage: DataFrame, engine_channels, voyage_channels, entity: str = fleet.ENTITY) -> DataFrame:
    """Both feeds by vessel and hour; an hour that only one of them has keeps the other's channels null and its count 0."""
    both = (latest_by_hour(engine, engine_channels, "engine_rows").join(
        latest_by_hour(voyage, voyage_channels, "voyage_rows"), [entity, "hour"], "full"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("engine_rows", "voyage_rows")]
    return both.select(entity, "hour", *counts, channel_map([*engine_channels, *voyage_channels]).alias("channels"))

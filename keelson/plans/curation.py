"""Ingesting the raw feeds into curated tables, and merging later deliveries into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import with_channel_map
from keelson.operators.align import within_period
from keelson.operators.dedup import drop_null_keys
from keelson.plans.tables import KEY, clean_engine, clean_voyage
from keelson.sources.curated import first_half_flag, merge_partitions, publish, read_curated
from keelson.sources.feeds import engine_feed
from keelson.sources.workspace import scratch_path, stable_path


def curate(spark: SparkSession, data_dir: str, root: str) -> dict:
    """Write the curated engine and voyage tables under ``root``; returns their paths."""
    paths = {"engine": f"{root}/engine", "voyage": f"{root}/voyage"}
    publish(clean_engine(spark, data_dir, ranged=True), paths["engine"])
    publish(clean_voyage(spark, data_dir, ranged=True), paths["voyage"])
    return paths


def curate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate both feeds, in place of what an earlier run made of them, and return the curated engine table."""
    paths = curate(spark, data_dir, stable_path(spark, "curated", data_dir))
    return with_channel_map(read_curated(spark, paths["engine"], fleet.ENGINE_SCHEMA), KEY)


def incremental_merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first half of the engine feed, then upsert the second half by key."""
    path = f"{scratch_path(spark, 'merged-engine')}/engine"
    raw = first_half_flag(engine_feed(spark, data_dir, with_arrival=True))

    def batch(first: bool) -> DataFrame:
        rows = raw.where(F.col("_first") == F.lit(first)).select(*fleet.ENGINE_SCHEMA.fieldNames())
        return within_period(drop_null_keys(rows, KEY))

    merge_partitions(spark, path, batch(True), fleet.ENGINE_SCHEMA)
    merged = merge_partitions(spark, path, batch(False), fleet.ENGINE_SCHEMA)
    return with_channel_map(merged, KEY)

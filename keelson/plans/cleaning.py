"""Cleaning and summarising engine readings: zero-fill, clipping, banks, gap filling, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import row_mean as mean_of, with_channel_map
from keelson.operators.align import prune_channels
from keelson.operators.banks import collapse_banks, select_sensor_bank
from keelson.operators.clean import clip, gap_fill, ranges_dict, zero_fill
from keelson.operators.scale import minmax_scale
from keelson.operators.align import within_period
from keelson.operators.buckets import BUCKET, ROWS_PER_BUCKET, assign_buckets, plan_buckets
from keelson.operators.dedup import drop_null_keys
from keelson.plans.tables import KEY, clean_feed
from keelson.sources.feeds import channel_ranges, engine_feed

# The channels clipped by the selective clip: two of them have no configured range.
CLIP_SELECTION = ["foInTemp", "cylExhGasOutTempNo1", "cylExhGasOutTempNo2", "rpm", "tcRPMNo4"]

# The ten main cylinder exhaust temperatures.
MAIN_EXHAUST = [f"cylExhGasOutTempNo{i}" for i in range(1, 11)]


def engine_ranges(spark: SparkSession, data_dir: str, columns) -> dict:
    """Ranges of the given columns from the channel-range table (one small row per channel)."""
    ranges = channel_ranges(spark, data_dir).where(F.col("channel").isin(list(columns)))
    return ranges_dict(ranges)


def zero_fill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw engine rows with null and NaN readings replaced by zero."""
    return with_channel_map(zero_fill(engine_feed(spark, data_dir), fleet.ENGINE_CHANNELS), KEY)


def clip_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw engine rows with every ranged channel clamped into its range."""
    engine = engine_feed(spark, data_dir)
    return with_channel_map(clip(engine, engine_ranges(spark, data_dir, engine.columns)), KEY)


def clip_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and the selected channels, each clamped when it has a range."""
    engine = engine_feed(spark, data_dir)
    ranges = engine_ranges(spark, data_dir, CLIP_SELECTION)
    return clip(engine, ranges, CLIP_SELECTION).select(*KEY, *CLIP_SELECTION)


def row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row mean of the ten main cylinder exhaust temperatures."""
    engine = engine_feed(spark, data_dir)
    return engine.select(*KEY, mean_of(MAIN_EXHAUST).alias("exh_mean"))


def collapse_banks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned engine rows with every sensor bank replaced by its mean."""
    return collapse_banks(prune_channels(engine_feed(spark, data_dir)))


def collapse_banks_skipna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned engine rows with banks summarised over present members (cooling bank: maximum)."""
    return collapse_banks(prune_channels(engine_feed(spark, data_dir)), skip_missing=True)


def select_sensor_bank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and all cylinder exhaust temperature members."""
    return select_sensor_bank(engine_feed(spark, data_dir), "cylExhGasOutTempN")


def engine_bucket_plan(spark: SparkSession, data_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET):
    """Time buckets for the engine feed, planned from its in-period key columns alone."""
    keys = within_period(drop_null_keys(engine_feed(spark, data_dir).select(*KEY), KEY))
    return plan_buckets(keys, rows_per_bucket=rows_per_bucket)


def filled_engine(spark: SparkSession, data_dir: str, columns=None,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Deduplicated in-period engine rows with gaps filled per vessel in time order.

    Buckets are planned from a key-only pass; the survivors are hashed by
    (vessel, bucket), which the gap fill's windows and joins then reuse.
    """
    columns = fleet.ENGINE_CHANNELS if columns is None else list(columns)
    buckets = engine_bucket_plan(spark, data_dir, rows_per_bucket)
    base = assign_buckets(clean_feed(engine_feed(spark, data_dir)), buckets)
    return gap_fill(base.repartition(fleet.ENTITY, BUCKET), columns, keep_bucket=True)


def gap_fill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-period engine rows, one per key, with missing readings filled per vessel."""
    return with_channel_map(filled_engine(spark, data_dir).drop(BUCKET), KEY)


def minmax_scale_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine rpm rescaled onto [-1, 1] with its fleet-wide minimum and maximum."""
    engine = engine_feed(spark, data_dir).select(*KEY, "rpm")
    return minmax_scale(engine, "rpm", "rpm_scaled")

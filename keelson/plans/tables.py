"""Building the curated, aligned tables from the raw feeds.

Every builder here takes the Spark session and a folder holding the raw tables
and returns a lazy DataFrame; nothing is collected.  The analysis period and
vessel filters are applied before the deduplication so they reach the Parquet
scan, which is equivalent because both filter on key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson import fleet
from keelson.functions.columns import with_channel_map
from keelson.operators.align import (
    align_feeds,
    drop_shared_channels,
    for_vessels,
    prune_channels,
    underway,
    within_period,
)
from keelson.operators.clean import zero_fill
from keelson.operators.dedup import drop_null_keys, keep_least
from keelson.sources.feeds import engine_feed, voyage_feed

KEY = list(fleet.KEY)


def clean_feed(df: DataFrame, vessels=None, exclude: bool = False, period: bool | tuple = True,
               cluster_by=None, order=None, ranged: bool = False) -> DataFrame:
    """Null keys dropped, optional vessel filter and analysis period, one row per key.

    Of rows sharing a key, the least by the remaining columns in table order
    survives (null lowest, NaN highest).  ``period`` is a (start, end) pair of times,
    both excluded, or says whether the fleet's analysis period applies.
    """
    df = drop_null_keys(df, KEY)
    if vessels is not None:
        df = for_vessels(df, vessels, exclude=exclude)
    if period:
        df = within_period(df) if period is True else within_period(df, *period)
    return keep_least(df, KEY, order=order, cluster_by=cluster_by, ranged=ranged)


def clean_engine(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return clean_feed(engine_feed(spark, data_dir), **kw)


def clean_voyage(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return clean_feed(voyage_feed(spark, data_dir), **kw)


def aligned_table(spark: SparkSession, data_dir: str, vessels=None, exclude: bool = False,
                  period: bool | tuple = True, prune: bool = True) -> DataFrame:
    """Deduplicated engine and voyage rows joined on (vessel, time), voyage rpm/power dropped.

    Both sides are deduplicated on the same long-typed key, so the join reuses
    their hash partitioning: two exchanges in total, one per feed.
    """
    engine = clean_engine(spark, data_dir, vessels=vessels, exclude=exclude, period=period)
    voyage = drop_shared_channels(
        clean_voyage(spark, data_dir, vessels=vessels, exclude=exclude, period=period))
    joined = align_feeds(engine, voyage)
    return prune_channels(joined) if prune else joined


def training_rows(spark: SparkSession, data_dir: str, vessels=fleet.TRAINING_VESSELS, period: bool | tuple = True) -> DataFrame:
    return aligned_table(spark, data_dir, vessels=vessels, period=period)


def scoring_rows(spark: SparkSession, data_dir: str, vessels=fleet.SCORED_VESSELS, period: bool | tuple = True) -> DataFrame:
    return aligned_table(spark, data_dir, vessels=vessels, period=period)


# Queries: wide rows are returned with their channels packed into one name -> value map.

def scan_engine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet's engine feed: declared schema, one row per key, inside the analysis period."""
    return with_channel_map(clean_engine(spark, data_dir), KEY)


def scan_voyage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet's voyage feed: declared schema, key widened, one row per key, in the period."""
    return clean_voyage(spark, data_dir)


def time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw engine rows strictly inside the analysis period, repeats kept."""
    return with_channel_map(within_period(engine_feed(spark, data_dir)), KEY)


def dedup_engine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One engine row per (vessel, time), null keys grouped together, no period."""
    return with_channel_map(keep_least(engine_feed(spark, data_dir), KEY), KEY)


def dedup_voyage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One voyage row per (vessel, time) with the key widened first, no period."""
    return keep_least(voyage_feed(spark, data_dir), KEY)


def drop_shared_channels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw voyage feed without its copies of rpm and power; key type unchanged."""
    return drop_shared_channels(voyage_feed(spark, data_dir, widen_key=False))


def prune_channels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw engine feed without the channels the speed model never uses."""
    return with_channel_map(prune_channels(engine_feed(spark, data_dir)), KEY)


def align_feeds_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's deduplicated feeds joined on exact reading time, no period, not pruned."""
    return with_channel_map(aligned_table(spark, data_dir, period=False, prune=False), KEY)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned, pruned rows of the training vessels."""
    return with_channel_map(training_rows(spark, data_dir), KEY)


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned, pruned rows of the scored vessel."""
    return with_channel_map(scoring_rows(spark, data_dir), KEY)


def aligned_fleet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vessel's aligned, pruned rows with null and NaN set to zero."""
    return with_channel_map(zero_fill(aligned_table(spark, data_dir)), KEY)


def underway_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows where the vessel is under way (speed over ground above 10 knots)."""
    return with_channel_map(underway(training_rows(spark, data_dir)), KEY)


def union_fleet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vessels' engine tables as one, every row of a known vessel kept.

    The feed arrives stacked, so one scan is enough.  Where vessels deliver files of their own,
    :func:`keelson.sources.fleet_tables.read_per_vessel` stacks them in one scan too.
    """
    engine = engine_feed(spark, data_dir)
    return with_channel_map(engine.where(engine[fleet.ENTITY].isNotNull()), KEY)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 108 model features of the training rows, in their fixed order."""
    rows = training_rows(spark, data_dir)
    return with_channel_map(rows.select(*fleet.model_features()), [])

"""What the fleet did: its voyages, and its readings on a common time grid."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keelson import fleet
from keelson.functions.columns import with_channel_map
from keelson.operators import voyages
from keelson.operators.align import drop_shared_channels
from keelson.operators.nearest import NEAREST, TOLERANCE, align_nearest, nearest_times
from keelson.operators.resample import hourly_grid
from keelson.plans.tables import KEY, aligned_table, clean_engine, clean_voyage
from keelson.sources.feeds import engine_feed, voyage_feed


def voyage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voyage of every vessel: begin and end, distance sailed, mean speed and mean fuel consumption."""
    return voyages.voyage_report(aligned_table(spark, data_dir, prune=False).select(*KEY, fleet.LABEL, "foVolConsumption"))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds hour by hour, so that vessels reading every minute and every quarter of an hour compare."""
    voyage = drop_shared_channels(clean_voyage(spark, data_dir))
    return hourly_grid(clean_engine(spark, data_dir), voyage, fleet.ENGINE_CHANNELS, [c for c in voyage.columns if c not in KEY])


def align_feeds_nearest(spark: SparkSession, data_dir: str, tolerance: timedelta = TOLERANCE) -> DataFrame:
    """Every engine reading with the vessel's nearest voyage reading, for feeds that do not read at the same instant."""
    matches = nearest_times(engine_feed(spark, data_dir), voyage_feed(spark, data_dir), tolerance)
    voyage = drop_shared_channels(clean_voyage(spark, data_dir, period=False))
    return with_channel_map(align_nearest(clean_engine(spark, data_dir, period=False), voyage, matches), [*KEY, NEAREST])

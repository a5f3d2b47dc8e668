"""Reports on the condition of hulls, engines and sensors, from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import fleet
from keelson.operators import condition
from keelson.operators.correlation import channel_correlations
from keelson.operators.frozen import longest_stretches
from keelson.plans.tables import KEY, aligned_table, clean_engine
from keelson.sources.workspace import materialize


def speed_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median shaft power and fuel flow per vessel and knot: a fouled hull needs more of both at equal speed."""
    rows = condition.speed_bands(aligned_table(spark, data_dir))
    rows = materialize(rows.select(fleet.ENTITY, "speed_band", "power", "foVolConsumption"), "speed-bands")
    return condition.exact_medians(rows, [fleet.ENTITY, "speed_band"], {"power": "median_power", "foVolConsumption": "median_fuel"})


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each cylinder or turbocharger sensor lies from its siblings, month by month."""
    return condition.sensor_drift(clean_engine(spark, data_dir))


def frozen_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each engine sensor of each vessel has stood still at most; a frozen one does for weeks."""
    return longest_stretches(clean_engine(spark, data_dir, ranged=True).sortWithinPartitions(*KEY), fleet.ENGINE_CHANNELS)


def redundant_channels(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Pairs of model features of which one could be dropped, since they rise and fall together (or against each other)."""
    pairs = channel_correlations(aligned_table(spark, data_dir), fleet.model_features())
    return pairs.where(F.abs("correlation") >= threshold)

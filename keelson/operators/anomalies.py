"""Judging model residuals by each vessel's own spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson import fleet
from keelson.operators.joins import attach_small
from keelson.operators.scale import channel_stats

#: Residuals of more than this many deviations from the vessel's mean are unusual.
DEVIATIONS = 3.0


def unusual_residuals(df: DataFrame, label: str = fleet.LABEL, prediction: str = "predictions", deviations: float = DEVIATIONS,
                      entity: str = fleet.ENTITY) -> DataFrame:
    """Add ``residual`` (label less prediction), its ``score`` in the vessel's own deviations, and ``is_anomaly``.

    A vessel that is always a knot slower than the model expects is not unusual; a sudden change is.
    The score is null, and nothing flagged, where a vessel's residuals are all equal or there is only one.
    """
    df = df.withColumn("residual", F.col(label) - F.col(prediction))
    spread = channel_stats(df, ["residual"], by=[entity]).select(entity, F.col("residual").alias("mean"), F.col("residual_stddev").alias("deviation"))
    score = F.when(F.col("deviation") > 0, (F.col("residual") - F.col("mean")) / F.col("deviation"))
    judged = attach_small(df, spread, on=[entity]).withColumn("score", score)
    return judged.withColumn("is_anomaly", F.coalesce(F.abs("score") > deviations, F.lit(False))).drop("mean", "deviation")

"""Gaps between consecutive readings of a vessel, per feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson import fleet

GAP_MINUTES = 30


def reading_gaps(engine: DataFrame, voyage: DataFrame, minutes: float = GAP_MINUTES,
                 entity: str = fleet.ENTITY, time: str = "datetime") -> DataFrame:
    """One row per gap of more than ``minutes`` in either feed, with the other feed's reading times inside it.

    Only the key columns are used, and null keys belong to no series.  Both feeds share one timeline
    that is windowed per vessel and day; what crosses midnight comes from a summary of one row per
    vessel and day, so no task holds a vessel's whole series.
    """
    feeds = (("engine", engine), ("voyage", voyage))
    keys = [df.select(F.col(entity).cast("long").alias(entity), time, *[F.lit(int(name == feed)).alias(name) for name, _ in feeds])
            for feed, df in feeds]
    timeline = (keys[0].unionByName(keys[1]).where(F.col(entity).isNotNull() & F.col(time).isNotNull())
                .groupBy(entity, time).agg(F.max("engine").alias("engine"), F.max("voyage").alias("voyage"))
                .withColumn("day", F.floor(F.unix_micros(time) / 86_400_000_000)))
    so_far = Window.partitionBy(entity, "day").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy(entity).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    gaps = []
    for feed, other in (("engine", "voyage"), ("voyage", "engine")):
        # ``seen`` counts the other feed's times up to each reading.
        last = F.struct(F.col(time).alias("at"), F.col("seen"))
        rows = timeline.withColumn("seen", F.sum(other).over(so_far))
        days = (rows.groupBy(entity, "day").agg(F.sum(other).alias("others"), F.max(F.when(F.col(feed) == 1, last)).alias("last"))
                .withColumn("offset", F.coalesce(F.sum("others").over(earlier_days), F.lit(0)))
                .withColumn("last", F.when(F.col("last").isNotNull(), F.struct("last.at", (F.col("last.seen") + F.col("offset")).alias("seen"))))
                .select(entity, "day", "offset", F.last("last", ignorenulls=True).over(earlier_days).alias("carried")))
        rows = (rows.withColumn("previous", F.last(F.when(F.col(feed) == 1, last), ignorenulls=True).over(before))
                .where(F.col(feed) == 1).join(days, [entity, "day"])
                .withColumn("start", F.coalesce("previous.at", "carried.at"))
                .withColumn("seen_at_start", F.coalesce(F.col("previous.seen") + F.col("offset"), F.col("carried.seen"))))
        length = (F.unix_micros(time) - F.unix_micros("start")) / 60_000_000
        gaps.append(rows.where(length > minutes).select(
            F.lit(feed).alias("feed"), entity, F.col("start").alias("gap_start"), F.col(time).alias("gap_end"), length.alias("gap_minutes"),
            (F.col("seen") + F.col("offset") - F.col(other) - F.col("seen_at_start")).alias("other_readings")))
    return reduce(DataFrame.unionByName, gaps)

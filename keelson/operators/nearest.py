"""Joining readings of two feeds whose clocks do not tick together."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson import fleet

TOLERANCE = timedelta(minutes=10)
NEAREST = "voyage_datetime"


def nearest_times(readings: DataFrame, others: DataFrame, tolerance: timedelta = TOLERANCE, entity: str = fleet.ENTITY,
                  time: str = fleet.TIME, out: str = NEAREST) -> DataFrame:
    """(vessel, time, ``out``): for each time in ``readings``, the vessel's nearest time in ``others``.

    It lies at most ``tolerance`` away, before or after; of two equally near, the earlier is taken, and
    times without one are left out.  Only the key columns are used; repeated keys count once and null
    keys not at all.

    Both feeds share slots of at least an hour and twice the tolerance.  Times near the border of a slot
    are also copied into the next one, so each slot finds its matches alone and a busy vessel is
    spread over as many tasks as it has slots.
    """
    reach = tolerance // timedelta(microseconds=1)
    width = max(2 * reach, 3_600_000_000)

    def slot(micros):
        return F.floor(micros / F.lit(width))

    at = F.col("at")
    here, there = (df.where(F.col(entity).isNotNull() & F.col(time).isNotNull()).select(F.col(entity).cast("long").alias(entity), F.unix_micros(time).alias("at"))
                   for df in (readings, others))
    here = here.select(entity, slot(at).alias("slot"), "at", F.lit(True).alias("wanted"), F.lit(False).alias("offered"))
    there = there.select(entity, F.explode(F.sequence(slot(at - reach), slot(at + reach))).alias("slot"), "at", F.lit(False).alias("wanted"), F.lit(True).alias("offered"))
    times = here.unionByName(there).groupBy(entity, "slot", "at").agg(F.bool_or("wanted").alias("wanted"), F.bool_or("offered").alias("offered"))

    within_slot = Window.partitionBy(entity, "slot")
    offered = F.when(F.col("offered"), at)
    times = times.withColumns({"before": F.max(offered).over(within_slot.orderBy("at")), "after": F.min(offered).over(within_slot.orderBy(F.desc("at")))})
    earlier = F.coalesce(at - F.col("before") <= F.col("after") - at, F.col("before").isNotNull())
    nearest = F.when(earlier, F.col("before")).otherwise(F.col("after"))
    return (times.where("wanted").withColumn("nearest", nearest).where(F.abs(F.col("nearest") - at) <= reach)
            .select(entity, F.timestamp_micros("at").alias(time), F.timestamp_micros("nearest").alias(out)))


def align_nearest(engine: DataFrame, voyage: DataFrame, matches: DataFrame, key=fleet.KEY, out: str = NEAREST) -> DataFrame:
    """Engine rows with the voyage row that ``matches`` (see :func:`nearest_times`) names for each.

    Both feeds hold one row per key.  The voyage rows travel to the engine's keys, so the wider engine
    rows stay where their deduplication left them.
    """
    entity, time = key
    found = matches.join(voyage.withColumnRenamed(time, out), [entity, out])
    return engine.join(found, list(key)).select(*key, out, *[c for c in engine.columns if c not in key], *[c for c in voyage.columns if c not in key])

"""Cutting a vessel's readings into voyages and summarising each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import within

#: A silence of more than this many hours ends a voyage.
SILENCE_HOURS = 6.0
SPEED_RANGE = (0.0, 28.0)
FUEL_RANGE = (0.0, 150.0)


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 3_600_000_000


def voyage_report(rows: DataFrame, silence_hours: float = SILENCE_HOURS, speed: str = fleet.LABEL, fuel: str = "foVolConsumption",
                  entity: str = fleet.ENTITY, time: str = fleet.TIME) -> DataFrame:
    """One row per voyage: its first and last reading, row count, distance in nautical miles, mean speed and mean fuel flow.

    ``rows`` holds one row per (vessel, time).  Values outside their plausible range count as missing.
    A reading's speed holds until the next one; a missing speed is the voyage's latest earlier one, or
    else its first.  So the distance follows from the readings that have a speed, each holding until
    the next of these, and the first also since the voyage began.

    Rows are only windowed within a vessel's pieces of time, at most an hour and no longer than the
    silence that ends a voyage.  Hence no voyage ends inside a piece, and voyages are put together
    from one summary row per piece, however many readings a busy vessel sends.
    """
    piece_micros = int(min(1.0, silence_hours) * 3_600_000_000)
    speed_value, fuel_value = within(speed, *SPEED_RANGE), within(fuel, *FUEL_RANGE)
    readings = rows.select(entity, F.col(time).alias("at"), F.floor(F.unix_micros(time) / piece_micros).alias("piece"), speed_value.alias("speed"), fuel_value.alias("fuel"))
    later = Window.partitionBy(entity, "piece").orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    has_speed = F.when(F.col("speed").isNotNull(), F.col("at"))
    held = F.col("speed") * hours_between(F.col("at"), F.first(has_speed, ignorenulls=True).over(later))
    pieces = readings.withColumn("miles", held).groupBy(entity, "piece").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("n"), F.sum("miles").alias("miles"),
        F.sum("speed").alias("speeds"), F.count("speed").alias("n_speeds"), F.sum("fuel").alias("fuels"), F.count("fuel").alias("n_fuels"),
        F.min(has_speed).alias("first_at"), F.min_by("speed", has_speed).alias("first_speed"), F.max(has_speed).alias("last_at"), F.max_by("speed", has_speed).alias("last_speed"))

    in_order = Window.partitionBy(entity).orderBy("piece")
    begins = F.coalesce(hours_between(F.lag("end").over(in_order), F.col("start")) > silence_hours, F.lit(True))
    pieces = pieces.withColumn("voyage", F.sum(begins.cast("int")).over(in_order))
    within_voyage = Window.partitionBy(entity, "voyage").orderBy("piece")
    next_speed = F.first("first_at", ignorenulls=True).over(within_voyage.rowsBetween(1, Window.unboundedFollowing))
    end = F.max("end").over(within_voyage.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    pieces = pieces.withColumn("onwards", F.col("last_speed") * hours_between(F.col("last_at"), F.coalesce(next_speed, end)))

    before_first = F.min_by("first_speed", "first_at") * hours_between(F.min("start"), F.min("first_at"))
    return pieces.groupBy(entity, "voyage").agg(
        F.min("start").alias("start_time"), F.max("end").alias("end_time"), F.sum("n").alias("n_rows"),
        (F.coalesce(F.sum("miles"), F.lit(0.0)) + F.sum("onwards") + before_first).alias("distance_nm"),
        F.try_divide(F.sum("speeds"), F.sum("n_speeds")).alias("mean_speed"), F.try_divide(F.sum("fuels"), F.sum("n_fuels")).alias("mean_fuel")).drop("voyage")

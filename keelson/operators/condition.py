"""Condition reports: what a vessel's power and sensors say about its hull, engine and instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import nan_to_null
from keelson.operators.banks import bank_members
from keelson.operators.joins import attach_small

FASTEST = 28


def exact_medians(df: DataFrame, keys, medians: dict) -> DataFrame:
    """Per group: ``n_rows``, and the exact median of each column in ``medians`` (column -> output name).

    Null and NaN are left out; a group without values has a null median.  A sketch of bounded size
    first says between which values the median lies.  Only those, about one in fifty and each
    distinct one once, are then put in order, so a group may hold a large part of all rows.
    ``df`` is read twice.
    """
    by = [*keys, "channel"]
    cells = F.array(*[F.struct(F.lit(c).alias("channel"), nan_to_null(c).alias("value")) for c in medians])
    values = df.select(*keys, F.inline(cells))
    groups = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_values"),
        F.percentile_approx("value", [0.49, 0.51], 10000).alias("around"))
    low, high = F.col("around")[0], F.col("around")[1]
    # Values below the range are counted together, under null, which sorts first.
    counts = (attach_small(values, groups, on=by, how="inner").where(F.col("value") <= high)
              .groupBy(*by, "n_values", F.when(F.col("value") >= low, F.col("value")).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.partitionBy(*by).orderBy("value"))
    half = F.col("n_values") / 2
    middle = counts.withColumn("upto", upto).groupBy(*by).agg(
        ((F.min(F.when(F.col("upto") >= half, F.col("value"))) + F.min(F.when(F.col("upto") > half, F.col("value")))) / 2).alias("median"))
    return groups.join(middle, by, "left").groupBy(*keys).agg(
        F.max("n_rows").alias("n_rows"),
        *[F.max(F.when(F.col("channel") == c, F.col("median"))).alias(name) for c, name in medians.items()])


def speed_bands(df: DataFrame, speed: str = fleet.LABEL, fastest: float = FASTEST) -> DataFrame:
    """Rows with a speed from 0 to ``fastest`` knots, and ``speed_band``: the speed in whole knots, rounded down."""
    return df.where(F.col(speed).between(0, fastest)).withColumn("speed_band", F.floor(speed))


def sensor_drift(df: DataFrame, prefixes=fleet.BANK_PREFIXES, entity: str = fleet.ENTITY, time: str = fleet.TIME) -> DataFrame:
    """Per vessel, month, bank and sensor: the median reading and how far it lies from the bank's median sensor.

    Months are those of UTC.  A sensor takes part in a month in which at least half of the vessel's
    rows have a value for it.  A group is one sensor's month, some 45,000 values at a reading a minute.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    members = [(p, c) for p in prefixes for c in bank_members(df.columns, p)]
    # Values travel with the number of their sensor; the names come back once there is a row per sensor and month.
    names = F.array(*[F.struct(F.lit(p).alias("bank"), F.lit(c).alias("sensor")) for p, c in members])[F.col("_member")]
    sensors = (df.select(entity, F.trunc(day, "month").alias("month"), F.posexplode(F.array(*[nan_to_null(c) for _, c in members])).alias("_member", "value"))
               .groupBy(entity, "month", "_member")
               .agg(F.count("value").alias("n_values"), F.median("value").alias("median_value"), F.count(F.lit(1)).alias("n_rows"))
               .where(F.col("n_values") * 2 >= F.col("n_rows"))
               .select(entity, "month", names["bank"].alias("bank"), names["sensor"].alias("sensor"), "n_values", "median_value"))
    siblings = Window.partitionBy(entity, "month", "bank")
    value = F.col("median_value")
    return sensors.withColumns({
        "deviation": F.round(value - F.median(value).over(siblings), 6),
        "spread": F.round(F.max(value).over(siblings) - F.min(value).over(siblings), 6)})

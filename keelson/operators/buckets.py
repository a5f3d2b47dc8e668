"""Time buckets sized to each vessel's density, with hot buckets split further.

Order-dependent operators window within (vessel, bucket) and carry values
across buckets through a small summary table.  A fixed bucket width would give
a busy vessel oversized buckets, so each vessel's width is chosen from its own
reading count and time span, aiming at ``rows_per_bucket`` rows per bucket.  A
burst far denser than the vessel's average can still overfill one bucket, so
buckets holding more than twice the target are cut again at approximate time
quantiles, into as many parts as their rows call for.  Bucket ids grow with time
within a vessel, which is all the windowing needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson import fleet
from keelson.operators.joins import attach_small

BUCKET = "_bucket"
ROWS_PER_BUCKET = 50_000


@dataclass
class BucketPlan:
    widths: DataFrame   # vessel, _origin, _width, _rows: one row per vessel
    splits: DataFrame   # vessel, _coarse, _cuts: one row per hot bucket
    parts: int = 1      # parts of the hottest bucket


def bucket_widths(keys: DataFrame, entity: str = fleet.ENTITY, time: str = fleet.TIME,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per vessel: the start of its first bucket and a bucket width in microseconds.

    ``keys`` needs only the key columns; counting raw keys (repeats included)
    overestimates density, which only makes buckets smaller.
    """
    t = F.unix_micros(F.col(time))
    stats = keys.where(F.col(time).isNotNull()).groupBy(entity).agg(
        F.count(F.lit(1)).alias("_n"), F.min(t).alias("_t0"), F.max(t).alias("_t1"))
    n_buckets = F.ceil(F.col("_n") / F.lit(rows_per_bucket))
    width = F.greatest(F.lit(1), F.ceil((F.col("_t1") - F.col("_t0") + 1) / n_buckets))
    return stats.select(entity, F.col("_t0").alias("_origin"), width.cast("long").alias("_width"),
                        F.col("_n").alias("_rows"))


def _coarse(df: DataFrame, widths: DataFrame, entity: str, time: str) -> DataFrame:
    joined = attach_small(df, widths, on=[entity], how="left")
    b = F.floor((F.unix_micros(F.col(time)) - F.col("_origin")) / F.col("_width"))
    return joined.withColumn("_coarse", F.coalesce(b, F.lit(0)).cast("long")).drop("_origin", "_width", "_rows")


def plan_buckets(keys: DataFrame, entity: str = fleet.ENTITY, time: str = fleet.TIME,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> BucketPlan:
    """Widths per vessel and quantile cut points for buckets holding over twice the target.

    Both come from the key columns alone: a count per (vessel, bucket) with
    map-side partial aggregation, then approximate quantiles of time over the
    rows of hot buckets only.  When no vessel has more than twice the target
    in total, no bucket can be hot and that pass is skipped.
    """
    keys = keys.select(entity, time).where(F.col(time).isNotNull())
    widths = bucket_widths(keys, entity, time, rows_per_bucket)
    widths = widths.persist()
    busiest = widths.agg(F.max("_rows")).first()[0]
    if busiest is None or busiest <= 2 * rows_per_bucket:
        return BucketPlan(widths, None)
    coarse = _coarse(keys, widths, entity, time)
    counts = coarse.groupBy(entity, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > F.lit(2 * rows_per_bucket)).persist()
    largest = hot.agg(F.max("_n")).first()[0]
    if largest is None:
        return BucketPlan(widths, None)
    parts = -(-largest // rows_per_bucket)
    hot_rows = attach_small(coarse, hot, on=[entity, "_coarse"], how="inner")
    probabilities = [i / parts for i in range(1, parts)]
    cuts = F.percentile_approx(F.unix_micros(F.col(time)), probabilities, max(10_000, 10 * parts))
    # A less crowded bucket takes every second cut, every third and so on.
    step = F.greatest(F.lit(1), F.floor(F.lit(parts * rows_per_bucket) / F.count(F.lit(1))))
    splits = hot_rows.groupBy(entity, "_coarse").agg(cuts.alias("_all"), step.alias("_step")).select(
        entity, "_coarse", F.filter("_all", lambda c, i: (i + 1) % F.col("_step") == 0).alias("_cuts"))
    return BucketPlan(widths, splits, parts)


def assign_buckets(df: DataFrame, plan, entity: str = fleet.ENTITY, time: str = fleet.TIME) -> DataFrame:
    """Add ``_bucket`` from a :class:`BucketPlan` (or a bare widths table, without splitting)."""
    if isinstance(plan, DataFrame):
        plan = BucketPlan(plan, None)
    out = _coarse(df, plan.widths, entity, time)
    sub = F.lit(0)
    if plan.splits is not None:
        out = attach_small(out, plan.splits, on=[entity, "_coarse"], how="left")
        t = F.unix_micros(F.col(time))
        sub = F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c <= t)), F.lit(0))
        sub = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(sub)
    bucket = F.col("_coarse") * F.lit(plan.parts) + sub
    out = out.withColumn(BUCKET, bucket.cast("long")).drop("_coarse")
    return out.drop("_cuts") if "_cuts" in out.columns else out

"""Cleaning readings: zero-fill, range clipping and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import clamp, nan_to_null, zero_if_missing
from keelson.operators.buckets import BUCKET, ROWS_PER_BUCKET, assign_buckets, plan_buckets


def zero_fill(df: DataFrame, columns=None) -> DataFrame:
    """Null and NaN become 0.0 in every listed double column (default: all double columns)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    return df.withColumns({c: zero_if_missing(c) for c in columns})


def clip(df: DataFrame, ranges: dict, columns=None) -> DataFrame:
    """Clamp each listed column that has a range; null and NaN are left alone.

    ``ranges`` maps exact column name to ``(low, high)``; columns without a range
    and columns not listed are unchanged.  Clipping twice equals clipping once.
    """
    columns = df.columns if columns is None else list(columns)
    targets = [c for c in columns if c in ranges and c in df.columns]
    return df.withColumns({c: clamp(c, *ranges[c]) for c in targets})


def ranges_dict(ranges_df: DataFrame) -> dict:
    """Collect the channel-range table (one row per channel, bounded by the schema width)."""
    return {r["channel"]: (float(r["low"]), float(r["high"])) for r in ranges_df.collect()}


def gap_fill(df: DataFrame, columns, entity: str = fleet.ENTITY, time: str = fleet.TIME,
             buckets=None, rows_per_bucket: int = ROWS_PER_BUCKET,
             keep_bucket: bool = False) -> DataFrame:
    """Fill missing readings per vessel in time order.

    A missing value (null or NaN) takes the vessel's latest earlier present value;
    a leading gap takes the vessel's first present value; a channel never present
    for a vessel stays null.  Input must hold one row per (entity, time).

    A window over a whole vessel would put a busy vessel's history into one task.
    Instead rows are windowed within (vessel, time bucket), with bucket widths
    sized per vessel (see :mod:`keelson.operators.buckets`); each bucket's last
    present value is carried across the small per-bucket summary table and
    joined back on (vessel, bucket).  An existing ``_bucket`` column is reused
    and input already hashed by (vessel, bucket) is not shuffled again;
    otherwise ``buckets`` (a bucket plan, by default one made from ``df``'s
    keys) assigns them.
    """
    columns = list(columns)
    bucket = BUCKET
    if bucket not in df.columns:
        if buckets is None:
            buckets = plan_buckets(df.select(entity, time), entity, time, rows_per_bucket)
        df = assign_buckets(df, buckets, entity, time).repartition(entity, bucket)
    df = df.withColumns({c: nan_to_null(c) for c in columns})

    # Per bucket: the last present value and the first present value of each channel.
    summary = df.groupBy(entity, bucket).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(time))).alias(f"_last_{c}") for c in columns],
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(time))).alias(f"_first_{c}") for c in columns],
    )
    across = Window.partitionBy(entity).orderBy(bucket)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(
        entity, bucket,
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
        *[F.first(f"_first_{c}", ignorenulls=True).over(whole).alias(f"_lead_{c}") for c in columns],
    )

    inside = Window.partitionBy(entity, bucket).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumns({f"_ffill_{c}": F.last(c, ignorenulls=True).over(inside) for c in columns})
    out = local.join(carry, on=[entity, bucket], how="left")
    filled = {c: F.coalesce(F.col(f"_ffill_{c}"), F.col(f"_carry_{c}"), F.col(f"_lead_{c}")) for c in columns}
    others = [c for c in df.columns if keep_bucket or c != bucket]
    return out.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in others])

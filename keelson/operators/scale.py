"""Statistics and scaling of channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import nan_to_null
from keelson.operators.joins import attach_small
from keelson.sources.workspace import materialize


def _deviation(value, deviation):
    """The deviation, exactly 0 for two or more equal values (merged partial sums can leave a trace of noise)."""
    return F.when((F.min(value) == F.max(value)) & (F.count(value) > 1), F.lit(0.0)).otherwise(deviation(value))


def channel_stats(df: DataFrame, columns, by=None) -> DataFrame:
    """Mean (named ``c``) and sample deviation (``c_stddev``) of each column, NaN counted as null.

    One aggregate pass with map-side partial aggregation.  With ``by`` the
    statistics are per group and ``n_rows`` counts each group's rows.
    """
    aggs = []
    for c in columns:
        v = nan_to_null(c)
        aggs += [F.avg(v).alias(c), _deviation(v, F.stddev_samp).alias(f"{c}_stddev")]
    if by is None:
        return df.agg(*aggs)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), *aggs)


def standardize(df: DataFrame, columns, stats: DataFrame | None = None):
    """Add ``c_norm = (c - mean) / stddev`` for each column; returns ``(df, stats)``.

    ``stats`` is the one-row output of :func:`channel_stats`; when omitted it is
    computed from ``df`` itself (training statistics).  Pass the training
    statistics to scale a hold-out table.  NaN is shown as null, and ``c_norm``
    is null where ``c`` is null or the deviation is null or zero.  The single
    statistics row is read once and applied as literals.
    """
    if stats is None:
        stats = channel_stats(df, columns)
    row = stats.first()
    out = df.withColumns({c: nan_to_null(c) for c in columns})
    norms = {}
    for c in columns:
        m, s = row[c], row[f"{c}_stddev"]
        if m is None or s is None or s == 0:
            norms[f"{c}_norm"] = F.lit(None).cast("double")
        else:
            norms[f"{c}_norm"] = (F.col(c) - F.lit(m)) / F.lit(s)
    return out.withColumns(norms), stats


def minmax_scale(df: DataFrame, column: str, out: str | None = None,
                 low: float = -1.0, high: float = 1.0) -> DataFrame:
    """Rescale ``column`` linearly onto [low, high] with its minimum and maximum over ``df``.

    Null and NaN give null and are ignored by the extremes; a constant column
    maps to ``low``.
    """
    out = out or f"{column}_scaled"
    v = nan_to_null(column)
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    if hi == lo:
        scaled = F.lit(low)
    else:
        scaled = F.lit(low) + F.lit(high - low) * (v - F.lit(lo)) / F.lit(hi - lo)
        scaled = F.least(F.greatest(scaled, F.lit(low)), F.lit(high))
    return df.withColumn(out, F.when(v.isNotNull(), scaled))


def pooled_zscore(df: DataFrame, members, entity: str = fleet.ENTITY, out: str = "z") -> DataFrame:
    """Z-score each row's array of ``members`` with one mean and population deviation per entity.

    The statistics pool every non-null cell of the entity's rows (NaN counts as
    null).  They are aggregated from the exploded cells with partial aggregation,
    then attached per entity with a size-checked broadcast.  The input is
    materialised once for the two passes.  A cell is null where it is null or
    the deviation is zero or null.
    """
    arr = F.array(*[nan_to_null(c) for c in members])
    df = materialize(df, "zscore-input")
    cells = df.select(entity, F.explode(arr).alias("_cell"))
    stats = cells.groupBy(entity).agg(F.avg("_cell").alias("mean"), _deviation(F.col("_cell"), F.stddev_pop).alias("stddev"))
    withz = df.withColumn(out, arr)
    joined = attach_small(withz, stats, on=[entity])
    s, m = F.col("stddev"), F.col("mean")
    z = F.transform(F.col(out), lambda x: F.when(s != 0, (x - m) / s))
    return joined.withColumn(out, z)

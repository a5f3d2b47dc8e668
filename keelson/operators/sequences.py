"""Ordered-series operators: series length, row positions and sliding sequence samples.

Per-vessel series are long and the fleet has few busy vessels, so nothing here
windows over a whole vessel.  Work is partitioned by (vessel, time bucket) or
(vessel, block of positions), and only small per-bucket or per-vessel summary
tables are windowed per vessel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson import fleet
from keelson.operators.buckets import BUCKET, ROWS_PER_BUCKET, assign_buckets, plan_buckets
from keelson.operators.joins import attach_small
from keelson.sources.workspace import materialize


def series_length(keys: DataFrame, entity: str = fleet.ENTITY, time: str = fleet.TIME) -> DataFrame:
    """Number of distinct reading times per entity; reads only the key columns."""
    return keys.select(entity, time).distinct().groupBy(entity).agg(F.count(F.lit(1)).alias("n_rows"))


def with_positions(df: DataFrame, entity: str = fleet.ENTITY, time: str = fleet.TIME,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_pos`` (0-based rank in time order within the entity) and ``_n`` (series length).

    Rows are numbered within (entity, time bucket); each bucket's offset is a
    running sum over the small per-bucket count table.  Input: one row per
    (entity, time).
    """
    if BUCKET not in df.columns:
        df = assign_buckets(df, plan_buckets(df.select(entity, time), entity, time, rows_per_bucket),
                            entity, time)
    counts = df.groupBy(entity, BUCKET).agg(F.count(F.lit(1)).alias("_cnt"))
    order = Window.partitionBy(entity).orderBy(BUCKET)
    offsets = counts.select(
        entity, BUCKET,
        (F.sum("_cnt").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    inside = Window.partitionBy(entity, BUCKET).orderBy(time)
    ranked = df.withColumn("_local", F.row_number().over(inside) - 1)
    out = attach_small(ranked, offsets, on=[entity, BUCKET], how="inner")
    return out.withColumn("_pos", F.col("_offset") + F.col("_local")).drop("_offset", "_local")


def sequence_samples(df: DataFrame, value: str, entity: str = fleet.ENTITY, time: str = fleet.TIME,
                     length: int = fleet.SEQUENCE_LENGTH, start: int = 0, end: int | None = None,
                     include_last: bool = False, block_rows: int = 10_000,
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Cut each entity's ``value`` series into stride-1 windows of ``length`` rows, z-scored.

    Positions run 0..n-1 in time order.  The range is [start, e) with
    e = min(end, n) (or n); window starts run from ``start`` to e-length-1, so the
    last full window is left out unless ``include_last``.  Each window gives
    ``x`` (its first length-1 values) and ``y`` (its last), both as (v - m) / s,
    where m and s are the mean and population deviation over all cells of the
    entity's windows (a row counts once per window holding it); null when s is 0.
    ``start_time`` is the time of the window's first row.  Input: one row per
    (entity, time) with ``value`` never null.

    Windows are cut inside blocks of ``block_rows`` positions; the first
    length-1 rows of each block are copied to the block before, so every window
    is complete inside one block and no task holds more than a block per vessel.
    Statistics come from per-row window counts (weights), not from the exploded
    windows, and are summed around each entity's least value, so a large value that
    hardly varies keeps its precision.  The narrow input is materialised once, since
    the offsets, statistics and windows all read it.
    """
    if block_rows < length:
        raise ValueError("block_rows must be at least the sequence length")
    L = length
    keep = [BUCKET] if BUCKET in df.columns else []
    series = materialize(df.select(entity, time, value, *keep), "sequence-input")
    pos = with_positions(series, entity, time, rows_per_bucket)
    p = F.col("_pos")
    e = F.least(F.col("_n"), F.lit(end)) if end is not None else F.col("_n")
    last_start = e - F.lit(L) + (F.lit(0) if include_last else F.lit(-1))
    first_start = F.lit(start)
    cells = pos.withColumns({"_e": e, "_b": last_start}).where((p >= first_start) & (p < F.col("_e")))

    # Number of windows holding each row: starts s in [start, b] with s <= pos <= s + L - 1.
    weight = F.greatest(F.lit(0), F.least(p, F.col("_b")) - F.greatest(first_start, p - F.lit(L - 1)) + 1)
    least = series.groupBy(entity).agg(F.min(F.col(value).cast("double")).alias("_least"))
    v = F.col(value).cast("double") - F.col("_least")
    weighted = attach_small(cells, least, on=[entity], how="inner").withColumn("_w", weight.cast("double"))
    stats = weighted.where(F.col("_w") > 0).groupBy(entity).agg(
        F.sum("_w").alias("_sw"),
        F.sum(F.col("_w") * v).alias("_swv"),
        F.sum(F.col("_w") * v * v).alias("_swvv"),
        F.min(v).alias("_vmin"),
        F.max(v).alias("_vmax"),
        F.min("_least").alias("_least"),
    )
    mean = F.col("_swv") / F.col("_sw")
    var = F.greatest(F.col("_swvv") / F.col("_sw") - mean * mean, F.lit(0.0))
    stats = stats.select(
        entity, (F.col("_least") + mean).alias("_m"),
        F.when(F.col("_vmin") == F.col("_vmax"), F.lit(0.0)).otherwise(F.sqrt(var)).alias("_s"),
    )

    # Blocks of positions; the first L-1 rows of a block are also copied into the block before.
    block = F.floor(p / F.lit(block_rows))
    copy = ((p % F.lit(block_rows)) < F.lit(L - 1)) & (block > 0)
    blocks = F.when(copy, F.array(F.struct(block.alias("blk"), F.lit(True).alias("own")),
                                  F.struct((block - 1).alias("blk"), F.lit(False).alias("own"))))\
        .otherwise(F.array(F.struct(block.alias("blk"), F.lit(True).alias("own"))))
    spread = cells.select(entity, time, value, "_pos", "_b", F.inline(blocks))
    win = Window.partitionBy(entity, "blk").orderBy("_pos").rowsBetween(0, L - 1)
    cut = spread.withColumn("_seq", F.collect_list(F.col(value).cast("double")).over(win))
    samples = cut.where(F.col("own") & (F.col("_pos") >= first_start) & (F.col("_pos") <= F.col("_b")))

    out = attach_small(samples, stats, on=[entity], how="inner")
    s, m = F.col("_s"), F.col("_m")

    def z(x):
        return F.when(s != 0, (x - m) / s)

    return out.select(
        entity,
        F.col(time).alias("start_time"),
        F.transform(F.slice("_seq", 1, L - 1), z).alias("x"),
        z(F.element_at("_seq", L)).alias("y"),
    )

"""Channels that say the same: correlations of all pairs, each over the rows that have both."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.workspace import materialize

#: What sensors send instead of a value when they have none.
FAULT_CODES = (-1.0, 9999.0, 65535.0)
ROWS_AT_ONCE = 2000


def _numbers(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Slices of a batch as a table of doubles, with NaN for every missing or faulty value."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(start, ROWS_AT_ONCE)
        values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in part.columns])
        values[~np.isfinite(values) | np.isin(values, FAULT_CODES)] = np.nan
        yield values


def channel_correlations(df: DataFrame, channels) -> DataFrame:
    """(channel_a, channel_b, n_rows, correlation) of each pair of channels that both vary.

    Pearson's coefficient over the rows in which both have a value; null, NaN, infinite values and fault
    codes are missing.  Pairs with fewer than two such rows, or with a channel constant over them, are
    left out.  ``channel_a`` comes first in code-point order.

    Each task sums up its rows as a few square tables, by matrix products around its own first values, which
    keeps the precision of channels that hardly vary.  One row per task and pair is shuffled, whatever the input.
    """
    channels = sorted(channels)
    size = len(channels)
    low_side, high_side = np.triu_indices(size, 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin = np.full(size, np.nan)
        # By (a, b), over rows that have both: rows, sum of a, of a squared, of a times b; least and greatest a.
        rows, total, squares, products = np.zeros((4, size, size))
        least, greatest = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for values in (v for batch in batches for v in _numbers(batch)):
            there = ~np.isnan(values)
            first = values[there.argmax(0), np.arange(size)]
            origin = np.where(np.isnan(origin), first, origin)
            offset = np.where(there, values - origin, 0.0)
            mask = there.astype(float)
            rows += mask.T @ mask
            total += offset.T @ mask
            squares += (offset ** 2).T @ mask
            products += offset.T @ offset
            for b in range(size):
                both = values[there[:, b]]
                if len(both):
                    least[:, b] = np.fmin(least[:, b], np.fmin.reduce(both))
                    greatest[:, b] = np.fmax(greatest[:, b], np.fmax.reduce(both))
        a, b = low_side, high_side
        n = rows[a, b]
        found = n > 0
        a, b, n = a[found], b[found], n[found]
        if len(n):
            mean_a, mean_b = total[a, b] / n, total[b, a] / n
            columns = [a, b, n.astype(np.int64), origin[a] + mean_a, origin[b] + mean_b, squares[a, b] - n * mean_a ** 2, squares[b, a] - n * mean_b ** 2,
                       products[a, b] - n * mean_a * mean_b, least[a, b], greatest[a, b], least[b, a], greatest[b, a]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["a", "b", "n", "mean_a", "mean_b", "spread_a", "spread_b", "joint", "low_a", "high_a", "low_b", "high_b"]
    parts = materialize(df.select(*channels).mapInArrow(sums, ", ".join(f"{c} {'long' if c in 'abn' else 'double'}" for c in names)), "channel-sums")
    # The means of the tasks vary too; what they add is taken around the mean of one of them.
    near = parts.groupBy("a", "b").agg(F.min("mean_a").alias("near_a"), F.min("mean_b").alias("near_b"))
    parts = parts.join(near, ["a", "b"]).withColumns({"da": F.col("mean_a") - F.col("near_a"), "db": F.col("mean_b") - F.col("near_b")})

    def merged(within: str, x: str, y: str):
        n, x, y = F.col("n"), F.col(x), F.col(y)
        return F.sum(within) + F.sum(n * x * y) - F.sum(n * x) * F.sum(n * y) / F.sum(n)

    pairs = parts.groupBy("a", "b").agg(
        F.sum("n").alias("n_rows"), merged("spread_a", "da", "da").alias("va"), merged("spread_b", "db", "db").alias("vb"), merged("joint", "da", "db").alias("joint"),
        ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("varies"))
    names_of = F.array(*map(F.lit, channels))
    correlation = F.col("joint") / F.sqrt(F.col("va") * F.col("vb"))
    return pairs.where((F.col("n_rows") > 1) & F.col("varies")).select(
        names_of[F.col("a")].alias("channel_a"), names_of[F.col("b")].alias("channel_b"), "n_rows", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)).alias("correlation"))

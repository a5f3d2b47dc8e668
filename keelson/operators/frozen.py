"""Sensors that stopped moving: the longest stretch of equal values of each channel."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson import fleet


def _stretches(entity: np.ndarray, at: np.ndarray, name: str, values: np.ndarray) -> Iterator[tuple]:
    """Of each vessel in a piece of the feed: the first, the last and the longest other stretch of a channel."""
    present = ~np.isnan(values)
    entity, at, values = entity[present], at[present], values[present]
    vessels = np.flatnonzero(np.append(True, entity[1:] != entity[:-1])[:len(entity)])
    for low, high in zip(vessels, np.append(vessels[1:], len(entity))):
        own = values[low:high]
        heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        sizes = np.diff(np.append(heads, len(own)))
        for k in sorted({0, int(sizes.argmax()), len(heads) - 1}):
            first, last = low + heads[k], low + heads[k] + sizes[k] - 1
            yield int(entity[low]), name, k == 0, len(own) if k == 0 else 0, int(sizes[k]), int(at[first]), int(at[last]), float(own[heads[k]]) + 0.0


def longest_stretches(df: DataFrame, channels, entity: str = fleet.ENTITY, time: str = fleet.TIME) -> DataFrame:
    """Per vessel and channel: the number of present values, and the longest stretch in which they never changed.

    ``df`` holds one row per (vessel, time), ranged and sorted by it.  Null and NaN neither end a stretch
    nor count in it, and pauses do not end it; the earliest of equally long stretches is taken.

    Each batch of rows is a piece of one or more vessels' series and is summed up on its own: only
    its first and last stretch can go on in a neighbouring piece, so these and the longest one are all
    that is put together afterwards, however long a vessel's series is.
    """
    channels = list(channels)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vessel, at, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            found = [s for name, v in zip(channels, values) for s in _stretches(vessel, at, name, v.astype(float))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["vessel", "channel", "opens", "n_values", "n", "start", "end", "value"])

    runs = df.select(entity, F.unix_micros(time), *channels).mapInArrow(
        pieces, "vessel long, channel string, opens boolean, n_values long, n long, start long, end long, value double")
    in_order = Window.partitionBy("vessel", "channel").orderBy("start")
    goes_on = F.col("opens") & F.coalesce(F.col("value") == F.lag("value").over(in_order), F.lit(False))
    joined = (runs.withColumn("fresh", (~goes_on).cast("long")).withColumn("stretch", F.sum("fresh").over(in_order))
              .groupBy("vessel", "channel", "stretch").agg(F.sum("n_values").alias("n_values"), F.sum("n").alias("n"), F.min("start").alias("start"),
                                                            F.max("end").alias("end"), F.first("value").alias("value")))
    longest = F.max(F.struct("n", (-F.col("start")).alias("earliest"), "end", "value"))
    return joined.groupBy("vessel", "channel").agg(F.sum("n_values").alias("n_values"), longest.alias("longest")).select(
        F.col("vessel").alias(entity), "channel", "n_values", F.col("longest.n").alias("run_values"), F.timestamp_micros(-F.col("longest.earliest")).alias("run_start"),
        F.timestamp_micros("longest.end").alias("run_end"), F.col("longest.value").alias("run_value"))

"""Column expressions shared by the operators.

All of these build JVM-side Catalyst expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def nan_to_null(c) -> Column:
    """NaN becomes null; everything else is unchanged."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def is_present(c) -> Column:
    """True when a reading is neither null nor NaN."""
    c = as_col(c)
    return c.isNotNull() & ~F.isnan(c)


def within(c, low: float, high: float) -> Column:
    """The value where it lies in [low, high]; null otherwise, for NaN too (it compares above every number)."""
    c = as_col(c)
    return F.when(c.between(low, high), c)


def zero_if_missing(c) -> Column:
    """Null and NaN become 0.0."""
    c = as_col(c)
    return F.when(is_present(c), c).otherwise(F.lit(0.0))


def clamp(c, low, high) -> Column:
    """Clamp into [low, high]; null stays null and NaN stays NaN.

    ``least(greatest(c, lo), hi)`` would turn null into ``lo`` and NaN into ``hi``,
    so the comparisons are spelled out.
    """
    c = as_col(c)
    return (
        F.when(F.isnan(c), c)
        .when(c < low, F.lit(low).cast("double"))
        .when(c > high, F.lit(high).cast("double"))
        .otherwise(c)
    )


def row_mean(cols) -> Column:
    """Arithmetic mean across columns; null if any input is null, NaN if any is NaN."""
    cols = [as_col(c) for c in cols]
    return reduce(add, cols) / F.lit(float(len(cols)))


def present_mean(cols) -> Column:
    """Mean of the present (non-null, non-NaN) inputs; null when none is present."""
    cols = list(cols)
    total = reduce(add, [zero_if_missing(c) for c in cols])
    count = reduce(add, [is_present(c).cast("int") for c in cols])
    return F.when(count > 0, total / count)


def present_max(cols) -> Column:
    """Largest present input; ``greatest`` skips nulls, so NaN is turned into null first."""
    return F.greatest(*[nan_to_null(c) for c in cols])


def channel_map(channels) -> Column:
    """Pack channels into one map column from exact channel name to value."""
    pairs = []
    for c in channels:
        pairs.extend([F.lit(c), F.col(c).cast("double")])
    return F.create_map(*pairs)


def with_channel_map(df, key_columns, name: str = "channels"):
    """Keep the key columns and pack every other column into one name → value map."""
    key_columns = list(key_columns)
    channels = [c for c in df.columns if c not in key_columns]
    return df.select(*key_columns, channel_map(channels).alias(name))

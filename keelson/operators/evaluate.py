"""Regression error measures as plain aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import is_present


def squared_error(label: str, prediction: str) -> Column:
    d = F.col(prediction) - F.col(label)
    return d * d


def rmse(df: DataFrame, label: str, prediction: str, by=None, skip_missing: bool = False) -> DataFrame:
    """``n_rows`` and root mean squared error of ``prediction`` against ``label``.

    The same value as Spark ML's RegressionEvaluator(metricName="rmse"), computed
    as one aggregate so it can be grouped (e.g. per vessel).  With
    ``skip_missing``, rows where either column is null or NaN are left out.
    """
    if skip_missing:
        df = df.where(is_present(label) & is_present(prediction))
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(squared_error(label, prediction))).alias("rmse")]
    return df.agg(*aggs) if by is None else df.groupBy(*by).agg(*aggs)

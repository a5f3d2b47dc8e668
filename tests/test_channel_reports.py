"""Frozen and redundant channels on small made-up series, dealt over many tasks and batches."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from keelson.operators.correlation import channel_correlations
from keelson.operators.frozen import longest_stretches

START = datetime(2017, 3, 1, tzinfo=timezone.utc)


def test_stretches_go_on_across_batches(spark):
    rng = random.Random(4)
    rows = [(v, START + timedelta(minutes=k), rng.choice((0.0, -0.0, 1.0, None, math.nan)), 7.0, None) for v in (1, 2) for k in range(300)]
    df = spark.createDataFrame(rows, "vessel_code long, datetime timestamp, a double, b double, c double")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        got = {(r.vessel_code, r.channel): (r.n_values, r.run_values, r.at, r.run_value)
               for r in longest_stretches(df.repartitionByRange(5, "vessel_code", "datetime").sortWithinPartitions("vessel_code", "datetime"), ["a", "b", "c"])
               .withColumn("at", F.unix_seconds("run_start")).collect()}
    finally:
        spark.conf.set(setting, before)
    want = {}
    for v in (1, 2):
        values = [(r[2], r[1]) for r in rows if r[0] == v and r[2] is not None and not math.isnan(r[2])]
        runs = [list(g) for _, g in itertools.groupby(values, lambda x: x[0])]
        longest = max(runs, key=len)
        want[v, "a"] = len(values), len(longest), int(longest[0][1].timestamp()), longest[0][0] + 0.0
        want[v, "b"] = 300, 300, int(START.timestamp()), 7.0
    assert got == want


def test_correlations_over_the_rows_that_have_both(spark):
    """``b`` follows ``a`` but for a tiny part of a large value; ``d`` is constant wherever ``a`` is present."""
    rng = np.random.default_rng(2)
    a = rng.normal(size=500)
    table = {"a": a, "b": 25_000 + a / 1000 + rng.normal(size=500) / 10_000, "c": -a + rng.normal(size=500), "d": np.full(500, 3.0)}
    table["a"] = np.where(rng.random(500) < 0.2, rng.choice([np.nan, np.inf, 9999.0, -1.0], 500), a)
    table["d"][np.flatnonzero(~np.isfinite(table["a"]) | np.isin(table["a"], (9999.0, -1.0)))[:5]] = 4.0
    df = spark.createDataFrame(list(zip(*(v.tolist() for v in table.values()))), "a double, b double, c double, d double").repartition(6)
    got = {(r.channel_a, r.channel_b): (r.n_rows, r.correlation) for r in channel_correlations(df, list("dcba")).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c"), ("b", "d"), ("c", "d")}
    for (x, y), (n, r) in got.items():
        both = np.array([np.isfinite(v) & ~np.isin(v, (9999.0, -1.0)) for v in (table[x], table[y])]).all(0)
        assert n == both.sum() and math.isclose(r, np.corrcoef(table[x][both], table[y][both])[0, 1], abs_tol=1e-7)
    assert channel_correlations(df.limit(0), ["a", "b"]).count() == 0

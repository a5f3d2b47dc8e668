"""Matching each reading with the nearest one of another feed, against a plain loop over made-up times."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from keelson.operators.nearest import nearest_times

START = datetime(2017, 3, 1, tzinfo=timezone.utc)
SCHEMA = "vessel_code long, datetime timestamp"


def by_loop(readings, others, tolerance):
    for vessel, at in {r for r in readings if None not in r}:
        near = [(abs(t - at), t) for v, t in others if v == vessel and t is not None and abs(t - at) <= tolerance]
        if near:
            yield vessel, at, min(near)[1]


@pytest.mark.parametrize("tolerance", [timedelta(0), timedelta(minutes=10), timedelta(hours=3)])
def test_equals_a_plain_loop(spark, tolerance):
    """Ties, repeated and null keys, a vessel that only one feed knows, and times on both sides of the hour."""
    rng = random.Random(8)

    def times():
        rows = [(rng.choice((1, 2)), START + timedelta(minutes=5 * rng.randrange(900), microseconds=rng.choice((0, 0, 1)))) for _ in range(250)]
        return [*rows, *rows[:9], (None, START), (1, None)]

    readings, others = [*times(), (3, START)], [*times(), (4, START)]
    found = nearest_times(spark.createDataFrame(readings, SCHEMA), spark.createDataFrame(others, SCHEMA), tolerance)
    got = sorted(tuple(r) for r in found.select("vessel_code", F.unix_micros("datetime"), F.unix_micros("voyage_datetime")).collect())

    def micros(t):
        return (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)

    assert got == sorted((v, micros(a), micros(b)) for v, a, b in by_loop(readings, others, tolerance)) and got

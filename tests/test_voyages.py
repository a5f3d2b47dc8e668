"""Voyages and the hourly grid against plain loops over made-up series."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from keelson.operators.resample import hourly_grid
from keelson.operators.voyages import voyage_report

START = datetime(2017, 3, 1, tzinfo=timezone.utc)


def series(rng):
    """(vessel, time, speed, fuel): readings minutes to hours apart, many without a plausible value."""
    for vessel in range(1, 7):
        at = START
        for _ in range(rng.choice((1, 2, 300))):
            speed = rng.choice((None, math.nan, -1.0, 102.3, 0.0, 28.0, rng.uniform(5, 20)))
            yield vessel, at, speed if vessel < 6 else None, rng.choice((None, 151.0, rng.uniform(0, 150)))
            at += timedelta(minutes=rng.choice((1, 7, 59, 61, 240, 360, 361, 2000)), microseconds=rng.choice((0, 1)))


def plausible(value, high):
    return value is not None and 0 <= value <= high


def by_loop(rows, silence_hours):
    voyages = []
    for row in sorted(rows):
        last = voyages[-1][-1] if voyages else None
        if last is None or last[0] != row[0] or (row[1] - last[1]) / timedelta(hours=1) > silence_hours:
            voyages.append([])
        voyages[-1].append(row)
    for voyage in voyages:
        speeds, fuels = [r[2] for r in voyage if plausible(r[2], 28)], [r[3] for r in voyage if plausible(r[3], 150)]
        held, miles = speeds[0] if speeds else None, 0.0
        for row, after in zip(voyage, [*voyage[1:], voyage[-1]]):
            held = row[2] if plausible(row[2], 28) else held
            miles = None if held is None else miles + held * ((after[1] - row[1]) / timedelta(hours=1))
        yield (voyage[0][0], voyage[0][1], voyage[-1][1], len(voyage), miles,
               sum(speeds) / len(speeds) if speeds else None, sum(fuels) / len(fuels) if fuels else None)


def test_voyages_equal_a_plain_loop(spark):
    rows = list(series(random.Random(5)))
    df = spark.createDataFrame(rows, "vessel_code long, datetime timestamp, speed_overground double, foVolConsumption double").repartition(4)
    for silence in (6.0, 0.5):
        got = sorted(tuple(r) for r in voyage_report(df, silence).withColumns({c: F.unix_micros(c) for c in ("start_time", "end_time")}).collect())
        want = [(v[0], *(round(t.timestamp() * 1e6) for t in v[1:3]), *v[3:]) for v in by_loop(rows, silence)]
        assert len(got) == len(want) and sum(r[3] for r in got) == len(rows)
        for a, b in zip(got, want):
            assert a[:4] == b[:4]
            assert all(x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a[4:], b[4:])), (a, b)


def test_hours_take_the_latest_present_value(spark):
    """An hour's first instant belongs to it; nothing carries over, and feeds may miss each other's hours."""
    at = [START + timedelta(minutes=m) for m in (0, 30, 59, 60, 200)]
    engine = spark.createDataFrame([(1, at[0], 1.0), (1, at[1], 2.0), (1, at[2], math.nan), (1, at[3], None)], "vessel_code long, datetime timestamp, rpm double")
    voyage = spark.createDataFrame([(1, at[2], 7.0), (1, at[4], 8.0)], "vessel_code long, datetime timestamp, stw double")
    got = {(r.vessel_code, r.at): (r.engine_rows, r.voyage_rows, r.channels) for r in hourly_grid(engine, voyage, ["rpm"], ["stw"]).withColumn("at", F.unix_seconds("hour")).collect()}
    first = int(START.timestamp())
    assert got == {(1, first): (3, 1, {"rpm": 2.0, "stw": 7.0}), (1, first + 3600): (1, 0, {"rpm": None, "stw": None}),
                   (1, first + 3 * 3600): (0, 1, {"rpm": None, "stw": 8.0})}

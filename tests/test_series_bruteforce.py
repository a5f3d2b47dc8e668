"""Gap fill and sequence samples against plain-Python versions on generated series.

The series are cut into many small buckets (a few dozen rows) and position blocks, so
the carry across buckets and the copies across blocks are exercised.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from keelson.operators.clean import gap_fill
from keelson.operators.sequences import sequence_samples

T0 = datetime(2017, 1, 1, tzinfo=timezone.utc)


def series(seed: int, vessels: int = 3, n: int = 240, missing: float = 0.4):
    rng = random.Random(seed)
    rows = []
    for v in range(vessels):
        for i in range(n + 37 * v):
            x = rng.uniform(-5, 5)
            r = rng.random()
            value = None if r < missing / 2 else (float("nan") if r < missing else x)
            rows.append((v, T0 + timedelta(minutes=7 * i + rng.randint(0, 3)), value))
    # one vessel that never reports
    rows += [(99, T0 + timedelta(minutes=i), None) for i in range(5)]
    rng.shuffle(rows)
    return rows


def brute_fill(rows):
    by = {}
    for v, t, x in rows:
        by.setdefault(v, []).append((t, x))
    out = {}
    for v, items in by.items():
        items.sort(key=lambda p: p[0])
        present = [x for _, x in items if x is not None and not math.isnan(x)]
        first = present[0] if present else None
        last = None
        for t, x in items:
            if x is not None and not math.isnan(x):
                last = x
            out[(v, t)] = last if last is not None else first
    return out


def test_gap_fill_matches_bruteforce(spark):
    rows = series(1)
    df = spark.createDataFrame(rows, "vessel_code long, datetime timestamp, a double")
    got = {(r.vessel_code, r.datetime.replace(tzinfo=timezone.utc) if r.datetime.tzinfo is None else r.datetime): r.a
           for r in gap_fill(df, ["a"], rows_per_bucket=25).collect()}
    want = brute_fill(rows)
    assert len(got) == len(want)
    for k, w in want.items():
        assert got[k] == w, k


def brute_sequences(values, L, start, end):
    n = len(values)
    e = n if end is None else min(end, n)
    starts = list(range(start, e - L))
    if not starts:
        return [], None, None
    cells = [values[i + j] for i in starts for j in range(L)]
    m = sum(cells) / len(cells)
    s = math.sqrt(sum((c - m) ** 2 for c in cells) / len(cells))
    return [values[i:i + L] for i in starts], m, s


def test_sequences_match_bruteforce(spark):
    rng = random.Random(7)
    rows, by = [], {}
    for v in range(3):
        n = 150 + 60 * v
        for i in range(n):
            t = T0 + timedelta(minutes=5 * i)
            x = float(rng.randint(0, 40))
            rows.append((v, t, x))
            by.setdefault(v, []).append(x)
    df = spark.createDataFrame(rows, "vessel_code long, datetime timestamp, v double")
    for start, end in [(0, None), (20, 170)]:
        out = sequence_samples(df, "v", length=12, start=start, end=end, block_rows=25, rows_per_bucket=30)
        got = {}
        for r in out.collect():
            got.setdefault(r.vessel_code, []).append((r.start_time, r.x, r.y))
        for v, values in by.items():
            windows, m, s = brute_sequences(values, 12, start, end)
            mine = sorted(got.get(v, []))
            assert len(mine) == len(windows)
            for (_, x, y), w in zip(mine, windows):
                want = [(c - m) / s for c in w]
                assert all(abs(a - b) < 1e-9 for a, b in zip(x, want[:-1]))
                assert abs(y - want[-1]) < 1e-9


def test_hot_bucket_is_split_and_fill_still_exact(spark):
    """A burst far denser than the vessel's average is cut into sub-buckets; results do not change."""
    from keelson.operators.buckets import BUCKET, assign_buckets, plan_buckets
    rng = random.Random(3)
    rows = [(1, T0 + timedelta(hours=h), float(h)) for h in range(0, 2000, 50)]
    burst = T0 + timedelta(hours=500)
    rows += [(1, burst + timedelta(seconds=i + 1), None if rng.random() < 0.5 else float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "vessel_code long, datetime timestamp, a double")
    plan = plan_buckets(df, rows_per_bucket=20)
    sizes = [r["count"] for r in assign_buckets(df, plan).groupBy(BUCKET).count().collect()]
    assert max(sizes) < 100
    got = {(r.vessel_code, r.datetime.replace(tzinfo=timezone.utc) if r.datetime.tzinfo is None else r.datetime): r.a
           for r in gap_fill(df, ["a"], rows_per_bucket=20).collect()}
    want = brute_fill(rows)
    assert got == want


def test_one_bucket_matches_bruteforce(spark):
    rows = series(2, vessels=2, n=60)
    df = spark.createDataFrame(rows, "vessel_code long, datetime timestamp, a double")
    got = {(r.vessel_code, r.datetime.replace(tzinfo=timezone.utc) if r.datetime.tzinfo is None else r.datetime): r.a
           for r in gap_fill(df, ["a"], rows_per_bucket=10_000).collect()}
    assert got == brute_fill(rows)


def test_samples_of_a_large_value_that_hardly_varies(spark):
    rng = random.Random(6)
    values = [25_000 + rng.gauss(0, 0.001) for _ in range(200)]
    df = spark.createDataFrame([(1, T0 + timedelta(minutes=i), v) for i, v in enumerate(values)], "vessel_code long, datetime timestamp, v double")
    got = sorted((r.start_time, r.y) for r in sequence_samples(df, "v", length=10, block_rows=50, rows_per_bucket=40).collect())
    windows, m, s = brute_sequences(values, 10, 0, None)
    shifted = [v - 25_000 for w in windows for v in w]
    mean = math.fsum(shifted) / len(shifted)
    s = math.sqrt(math.fsum((v - mean) ** 2 for v in shifted) / len(shifted))
    assert len(got) == len(windows)
    assert all(abs(y - (w[-1] - 25_000 - mean) / s) < 1e-3 * max(1.0, abs(y)) for (_, y), w in zip(got, windows))

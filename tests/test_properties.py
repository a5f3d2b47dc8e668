"""Property tests: clipping and bank summaries against plain-Python versions on generated rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.operators.banks import collapse_banks
from keelson.operators.clean import clip

reading = st.one_of(st.none(), st.just(float("nan")),
                    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False))
rows = st.lists(st.tuples(reading, reading, reading), min_size=1, max_size=30)
SCHEMA = "coolingWOutLETTempNo1 double, coolingWOutLETTempNo2 double, tcRPMNo1 double"


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


def present(x):
    return x is not None and not math.isnan(x)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, lo=st.floats(-100, 0), span=st.floats(0, 200))
def test_clip_matches_python_and_is_idempotent(spark, data, lo, span):
    hi = lo + span
    df = spark.createDataFrame(data, SCHEMA)
    ranges = {"coolingWOutLETTempNo1": (lo, hi)}
    once = clip(df, ranges).collect()
    twice = clip(clip(df, ranges), ranges).collect()
    for src, a, b in zip(data, once, twice):
        x = src[0]
        want = x if not present(x) else min(max(x, lo), hi)
        assert same(a[0], want) and same(b[0], want)
        assert same(a[1], src[1]) and same(a[2], src[2])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_missing_aware_banks_match_python(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    out = collapse_banks(df, prefixes=["coolingWOutLETTemp", "tcRPM"], skip_missing=True).collect()
    for src, r in zip(data, out):
        cooling = [x for x in src[:2] if present(x)]
        assert same(r.coolingWOutLETTemp, max(cooling) if cooling else None)
        assert same(r.tcRPM, src[2] if present(src[2]) else None)

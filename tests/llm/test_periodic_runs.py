"""Periodic runs against a brute-force search on small word lists."""

from __future__ import annotations

import hashlib
import random

import pytest

from keelson.llm import periodic


def brute_force(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n - q:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def stuck(rng):
    words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 3)):
        phrase = [rng.choice("abcxyz"[:rng.randint(1, 6)]) for _ in range(rng.randint(1, 7))]
        words += (phrase * 9)[:rng.randint(1, 9 * len(phrase))] + [rng.choice("abcdefgh") for _ in range(rng.randint(0, 9))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(3000):
        words = stuck(rng)
        assert periodic.find_runs([w.encode() for w in words]) == brute_force(words), words


def test_lags_compared_in_several_goes(monkeypatch):
    monkeypatch.setattr(periodic, "AT_ONCE", 40)
    rng = random.Random(4)
    for _ in range(200):
        words = stuck(rng)
        assert periodic.find_runs([w.encode() for w in words]) == brute_force(words), words


def test_very_long_texts():
    """A million equal words are one run; a long phrase repeats in the middle of half a million different words."""
    assert periodic.find_runs([b"x"] * 1_000_000) == [(0, 1_000_000, 1)]
    phrase = [b"%d" % k for k in range(20_000)]
    words = [b"a%d" % k for k in range(250_000)] + phrase * 5 + [b"b%d" % k for k in range(250_000)]
    assert periodic.find_runs(words) == [(250_000, 100_000, 20_000)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: stuck phrases, nulls, white space of all kinds, repeated rows, one text of more than half a megabyte."""
    rng = random.Random(9)
    rows = [(k, rng.choice((" ", "\n", "\t \r")).join(stuck(rng))) for k in range(60)]
    return [*rows, rows[3], (None, "a b " * 5), (3, "ä ö " * 8), (100, None), (101, ""), (102, " \n\x0b"), (103, "one more time " * 40_000)]


def test_report_of_every_row(spark, texts):
    docs = spark.createDataFrame([(*row, "x", 1) for row in texts], "doc_id long, text string, runs string, start int").repartition(3)
    want = []
    for doc_id, text in texts:
        words = (text or "").encode().split()
        runs = brute_force(words) if len(words) < 1000 else [(0, len(words), 3)]
        gone = {k for s, length, q in runs for k in range(s + q, s + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((doc_id, len(runs), *(best + (1000 * best[1] // best[2],) if best else (None,) * 4),
                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    got = [tuple(r) for r in periodic.run_report(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    found = periodic.run_report(spark.createDataFrame([], "doc_id long, text string"))
    assert found.collect() == []
    assert dict(found.dtypes)["start"] == "bigint"

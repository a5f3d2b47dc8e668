"""Runs of words that repeat with a fixed period, such as a phrase that a crawler or a model got stuck on.

A run is a stretch of words in which every word equals the one a period before it, at least
four periods and six words long, as long as it can be.  Each of its words occurs four times in
it, so a word that occurs less often within a segment of the text cannot belong to a run there:
the text is split at such words, and the pieces again by their own counts, until nothing changes.
In ordinary prose hardly anything survives.  What does is scanned lag by lag.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = 4
LEAST = 6
#: Places compared at once in the lag scan.
AT_ONCE = 1 << 20
#: Texts whose results are held at once.
ROWS = 500
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def segments(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Stretches that hold every run; each word of a stretch occurs in it at least ``PERIODS`` times."""
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < LEAST:
            continue
        part = words[start:end]
        rare = {word for word, times in Counter(part).items() if times < PERIODS}
        if not rare:
            yield start, end
            continue
        before = start
        for place, word in enumerate(part, start):
            if word in rare:
                if place - before >= LEAST:
                    waiting.append((before, place))
                before = place + 1
        if end - before >= LEAST:
            waiting.append((before, end))


def repeats(codes: np.ndarray) -> np.ndarray:
    """(lag, place) where three lags' worth of words from ``place`` on repeat with that lag, by lag, then place.

    A run covers three whole blocks between multiples of its period, so only those places are
    compared: all lags together take n log n steps.  Words are compared by fingerprints, which
    may also agree by chance.
    """
    n = len(codes)
    steps = np.random.default_rng(5).integers(1, 1 << 63, int(codes.max()) + 1, dtype=np.uint64)[codes]
    powers = np.full(n, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(steps * powers, dtype=np.uint64)])
    found, lag = [], 1
    while lag <= n // PERIODS:
        # As many lags as fit in one go, at least one.
        lags = np.arange(lag, min(n // PERIODS, lag + max(1, AT_ONCE * lag // n)) + 1)
        count = n // lags - 2
        each = np.repeat(lags, count)
        place = (np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)) * each
        one = (sums[place + 2 * each] - sums[place]) * powers[each]
        same = one == sums[place + 3 * each] - sums[place + each]
        found.append(np.stack([each[same], place[same]]))
        lag = int(lags[-1]) + 1
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)


def stretch(same, start: int, step: int, limit: int) -> int:
    """How far ``same(from, to)`` holds without a break from ``start`` on, in direction ``step``, at most ``limit``."""
    done, size = 0, 64
    while done < limit:
        size = min(size, limit - done)
        low = start + done if step > 0 else start - done - size + 1
        equal = same(low, low + size)[::step]
        if not equal.all():
            return done + int(np.argmin(equal))
        done, size = done + size, size * 2
    return done


def runs_within(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a segment, given a number for each of its words."""
    n, runs = len(codes), []
    lags, places = repeats(codes)
    while len(lags):
        lag, place = int(lags[0]), int(places[0])

        def same(low: int, high: int) -> np.ndarray:
            return codes[low:high] == codes[low + lag:high + lag]

        right = place + stretch(same, place, 1, n - lag - place) + lag
        left = place - stretch(same, place - 1, -1, place)
        if right - left < 3 * lag:  # equal fingerprints of different words
            lags, places = lags[1:], places[1:]
            continue
        if right - left >= max(LEAST, PERIODS * lag):
            runs.append((left, right - left, lag))
        # Multiples of the period repeat as well here, but only the smallest counts.
        known = (lags % lag == 0) & (places >= left) & (places + 3 * lags <= right)
        lags, places = lags[~known], places[~known]
    return runs


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words, by start, then period."""
    runs = []
    for start, end in segments(words):
        numbers: dict[bytes, int] = {}
        codes = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]])
        runs += [(start + s, length, period) for s, length, period in runs_within(codes)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run repeats: only its first period stays."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, int)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row: its runs, by start, then period, and the text without their repetitions.

    Words are parted by ASCII white space and numbered from 0; case counts.  ``collapsed`` joins the
    words that stay by one space.  A null text, or one without words, has no runs and collapses to an
    empty text.  Repeated rows and ids are each answered; an empty table gives an empty result, and
    other columns play no part.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for part in (batch.slice(k, ROWS) for batch in batches for k in range(0, len(batch), ROWS)):
            found, left = [], []
            for text in part.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = find_runs(words)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                left.append(b" ".join(collapse(words, runs)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind), pa.array(left, pa.binary()).view(pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest of them, and digests of all runs and of the collapsed text.

    Of runs of equal length the one that starts first counts as the longest, then the one of the
    smallest period; without a run its columns are null.  ``exponent_milli`` says how often its period
    fits into it, in thousandths.
    """
    lines = F.concat_ws("", F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    found = periodic_runs(docs).withColumn("longest", longest)
    length = -F.col("longest.less")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

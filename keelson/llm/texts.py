"""Byte-level views of text columns, shared by the corpus operators.

The operators work on the UTF-8 bytes of many texts at once.  ``runs`` cuts an
Arrow string column into runs of rows of half a megabyte, and ``Fingerprints``
gives every substring of such a run a 64-bit fingerprint from one prefix sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_BYTES = 1 << 19
BITMAP_BITS = 24
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def small_batches(spark: SparkSession, megabytes: int = 8) -> None:
    """From now on, let the session hand rows to Python so many MB at a time, not 64, unless it has a setting of its own.

    The Python workers of an executor then need little memory beside its heap.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, f"{megabytes}m")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets of its rows; a null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def runs(column: pa.Array, limit: int = RUN_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive runs of at most ``limit`` bytes and ``rows`` rows.

    A longer text is a run of its own.
    """
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Fingerprints:
    """Fingerprints of substrings: equal strings always agree, others differ but for chance."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(_powers[0]) < n:
            for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                _powers[k] = np.cumprod(steps, dtype=np.uint64)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_CODES[data] * _powers[0][:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _powers[1][start])


LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes in lower case: basic Latin, and the accented letters of western Europe."""
    low = _LOWER[data]
    if len(low) > 1:
        accented = np.flatnonzero(low[:-1] == 0xC3) + 1
        accented = accented[(low[accented] >= 0x80) & (low[accented] <= 0x9E) & (low[accented] != 0x97)]
        low[accented] += 32
    return low


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of letters); no word crosses a row."""
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = LETTERS[data]
    here = letter[1:-1]
    opens, closes = here & ~letter[:-2], here & ~letter[2:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[heads] = here[heads]
    tails = heads[heads > 0] - 1
    closes[tails] = here[tails]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def deal(names: np.ndarray, bits: int, *others: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Sort tokens into 2^bits buckets by their top bits; each bucket gets the next 32 bits and what goes with them."""
    order = np.argsort(names)
    names = names[order]
    cuts = np.searchsorted(names >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    low = (names << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    others = [x[order] for x in others]
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), [x[cuts[b]:cuts[b + 1]].tobytes() for x in (low, *others)]


def portions(parts: Iterator[tuple[np.ndarray, ...]], size: int = 1 << 18) -> Iterator[tuple[np.ndarray, ...]]:
    """Join arrays that come in small parts into portions of at least ``size`` elements, but for the last."""
    held: list[tuple[np.ndarray, ...]] = []
    for part in parts:
        held.append(part)
        if sum(len(p[0]) for p in held) >= size:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def packed(dealt: Iterator[tuple[int, list[bytes]]], names: list[str]) -> pa.RecordBatch:
    buckets, parts = [], []
    for bucket, part in dealt:
        buckets.append(bucket)
        parts.append(part)
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), *(pa.array([p[k] for p in parts], pa.binary()) for k in range(len(names) - 1))], names=names)


def bucket_bits(spark: SparkSession) -> int:
    return max(6, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())


def bitmap_place(key: str) -> tuple[Column, Column]:
    """Where the long column ``key`` has its bit: the number of a word of 64 bits, and the bit in it."""
    bit = F.shiftrightunsigned(key, 64 - BITMAP_BITS)
    return (bit / 64).cast("int"), F.expr(f"shiftleft(1L, int(shiftrightunsigned({key}, {64 - BITMAP_BITS}) % 64))")


def bitmap_words(rows: DataFrame, key: str) -> DataFrame:
    """(word, bits) of a bitmap of fixed size with a bit set for every value of the long column ``key``.

    It tells which rows may be needed later; others pass too when it fills up.
    """
    word, bit = bitmap_place(key)
    return rows.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def bitmap_of(rows: DataFrame, key: str) -> np.ndarray:
    """The bitmap of ``bitmap_words`` as one array, for ``in_bitmap``."""
    words = bitmap_words(rows, key).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[words.word.to_numpy(int)] = words.bits.to_numpy(np.int64)
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

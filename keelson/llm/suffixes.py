"""Removal of long passages that occur more than once, byte by byte.

This is a suffix sort cut off at the length that counts as a repeat, 200 bytes.
Places in each text are sampled by a difference cover: whatever the distance
between two equal passages, some place within their first 133 bytes is sampled
in both.  So the sampled suffixes are sorted by names of their first 68 bytes, a
name being a fingerprint that stands for the string, and where no sampled name
occurs twice no passage can.  The suffixes that remain, sampled or not, are then
merged: they are dealt out by the least 16-byte name within their first 200
bytes, so equal prefixes meet, sorted by the name of the whole prefix, and
neighbours compared.

Neighbouring suffixes mostly share that least name and travel as one string.
Equal strings travel once from each batch, so passages copied very often stay small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.texts import Fingerprints, bitmap_place, bitmap_words, bucket_bits, deal, mix, packed, portions, runs, small_batches
from keelson.sources.workspace import materialize

LENGTH = 200
PERIOD = 133
#: Every number is the difference of two of these modulo 133.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
DEPTH = LENGTH - PERIOD + 1
ANCHOR = 16
NAME_BITS = 27
#: A repeated name sets one bit for each of these, all in its bucket's part of the bitmap.
MARKS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
SENT_BYTES = 16 << 20
#: So many buckets go into one record batch, which is a small part of what a batch of texts sends.
SENT_BUCKETS = 64


def marked_bits(low: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The bits that names set in the part of their bucket, one of 2^``bits``; ``low`` is what follows the bucket in a name."""
    for factor in MARKS:
        yield ((low ^ low >> np.uint32(15)) * np.uint32(factor) >> np.uint32(32 - NAME_BITS + bits)).astype(np.int64)


class Texts:
    """A run of texts and its fingerprints."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.prints = data, offsets, Fingerprints(data)

    def places(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, name) of the sampled suffixes of the marked rows."""
        sampled = np.zeros(PERIOD, bool)
        sampled[list(COVER)] = True
        size = np.diff(self.offsets)
        longest = int(size.max(initial=0))
        steps = np.flatnonzero(np.resize(sampled, longest))
        found = [self.offsets[k] + steps[:np.searchsorted(steps, size[k] - DEPTH, "right")] for k in np.flatnonzero(rows & (size >= LENGTH))]
        place = np.concatenate(found) if found else np.zeros(0, np.int64)
        return place, self.prints.of(place, place + DEPTH)

    def strings(self, rows: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, least name) of strings that hold all suffixes whose first 200 bytes may occur elsewhere.

        ``repeated`` has a row for each bucket of names.
        """
        place, name = self.places(rows)
        bits = len(repeated).bit_length() - 1
        bucket = (name >> np.uint64(64 - bits)).astype(np.int64)
        low = (name << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        again = np.ones(len(place), bool)
        for bit in marked_bits(low, bits):
            again &= (repeated[bucket, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)
        place = place[again]
        if not len(place):
            return place, place, name[:0]
        # A suffix remains if one of the marked places lies in its first 133 bytes.
        edge = np.zeros(len(self.data) + 2, np.int32)
        np.add.at(edge, np.maximum(place - PERIOD + 1, 0), 1)
        np.add.at(edge, place + 1, -1)
        begin = np.flatnonzero(np.cumsum(edge)[:len(self.data)] > 0)
        row = np.searchsorted(self.offsets, begin, "right") - 1
        fits = (begin + LENGTH <= self.offsets[row + 1]) & rows[row]
        begin = begin[fits]
        if not len(begin):
            return begin, begin, name[:0]
        at = np.arange(len(self.data) - ANCHOR + 1)
        least = self.prints.of(at, at + ANCHOR)
        wide, wanted = 1, LENGTH - ANCHOR + 1
        while wide < wanted:
            step = min(wide, wanted - wide)
            least = np.minimum(least[:-step], least[step:])
            wide += step
        least = least[begin]
        fresh = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (begin[1:] != begin[:-1] + 1)))
        last = np.append(fresh[1:], len(begin)) - 1
        return begin[fresh], begin[last] + LENGTH, least[fresh]


def row_keys(prints: Fingerprints, offsets: np.ndarray) -> np.ndarray:
    """A key for each text that equal texts share."""
    return mix(prints.of(offsets[:-1], offsets[1:]) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def text_runs(column: pa.Array) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
    """(texts, marks, copies): each distinct text of a batch is marked once, with its number of copies there."""
    parts = [row_keys(Fingerprints(d), o) for _, d, o in runs(column)]
    keys = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    copies = np.zeros(len(keys), np.int64)
    copies[first] = counts
    for start, data, offsets in runs(column):
        here = copies[start:start + len(offsets) - 1]
        yield Texts(data, offsets), here > 0, here


def repeated_samples(docs: DataFrame) -> np.ndarray:
    """Sort the names of all sampled suffixes; a bitmap, with a row for each bucket, marks those that occur more than once."""
    bits = bucket_bits(docs.sparkSession)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text that comes twice sends its names twice.
            found = ((texts.places(rows)[1],) for texts, marks, copies in text_runs(batch.column(0)) for rows in (marks, copies > 1))
            for (names,) in portions(found):
                yield packed(deal(names, bits), ["bucket", "names"])

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        names = np.sort(np.frombuffer(b"".join(group.names), np.uint32))
        marks = np.zeros(1 << (NAME_BITS - bits), bool)
        for bit in marked_bits(names[1:][names[1:] == names[:-1]], bits):
            marks[bit] = True
        return pd.DataFrame({"bucket": [key[0]], "marks": [np.packbits(marks).tobytes()]})

    rows = docs.select("text").mapInArrow(name, "bucket int, names binary").groupBy("bucket").applyInPandas(compare, "bucket int, marks binary").collect()
    marks = np.zeros((1 << bits, 1 << (NAME_BITS - bits - 3)), np.uint8)  # 16 MB in all, whatever the corpus
    for row in rows:
        marks[row["bucket"]] = np.frombuffer(row["marks"], np.uint8)
    return marks


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(key, cuts): for each text, by its ``xxhash64``, the byte ranges that 200-byte strings found elsewhere cover."""
    spark = docs.sparkSession
    bits = bucket_bits(spark) + 4  # strings take more room than names
    shared = spark.sparkContext.broadcast(repeated_samples(docs))

    def remaining(column: pa.Array) -> Iterator[tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        for texts, marks, copies in text_runs(column):
            start, end, least = texts.strings(marks, shared.value)
            row = np.searchsorted(texts.offsets, start, "right") - 1
            yield texts, start, end, mix(least), row, copies[row]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent: dict[int, list] = {}
            size = 0
            for texts, start, end, least, row, copies in remaining(batch.column(0)):
                data = texts.data.tobytes()
                for d, a, b, m, c in zip(texts.prints.of(start, end).view(np.int64).tolist(), start.tolist(), end.tolist(), (least >> np.uint64(64 - bits)).tolist(), copies.tolist()):
                    if d in sent:
                        sent[d][2] += c
                    else:
                        sent[d] = [m, data[a:b], c]
                        size += b - a
                if size > SENT_BYTES:
                    yield from by_bucket(sent)
                    sent, size = {}, 0
            yield from by_bucket(sent)

    def by_bucket(sent: dict[int, list]) -> Iterator[pa.RecordBatch]:
        buckets: dict[int, list] = {}
        for d, (m, string, c) in sent.items():
            buckets.setdefault(m, []).append((d, string, c))
        numbers = list(buckets)
        for k in range(0, len(numbers), SENT_BUCKETS):
            part = [buckets[m] for m in numbers[k:k + SENT_BUCKETS]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[k:k + SENT_BUCKETS], pa.int32()), pa.array([np.array([x[0] for x in v], np.int64).tobytes() for v in part], pa.binary()),
                 pa.array([np.array([(len(x[1]), x[2]) for x in v], np.int64).tobytes() for v in part], pa.binary()),
                 pa.array([b"".join(x[1] for x in v) for v in part], pa.binary())], names=["bucket", "strings", "sizes", "data"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        strings = np.frombuffer(b"".join(group.strings), np.int64)
        size, copies = np.frombuffer(b"".join(group.sizes), np.int64).reshape(-1, 2).T
        _, first, which = np.unique(strings, return_index=True, return_inverse=True)
        many = (np.bincount(which, copies) > 1)[np.argsort(first)]
        # What several batches sent is looked at once.
        distinct = np.zeros(len(strings), bool)
        distinct[first] = True
        prints = Fingerprints(np.frombuffer(b"".join(group.data), np.uint8)[np.repeat(distinct, size)])
        string, size = strings[distinct], size[distinct]
        start, count = np.cumsum(size) - size, size - LENGTH + 1
        owner = np.repeat(np.arange(len(string)), count)
        depth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = start[owner] + depth
        name = prints.of(place, place + LENGTH)
        order = np.argsort(name)
        same = name[order][1:] == name[order][:-1]
        again = many[owner]
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        at = np.flatnonzero(again)
        fresh = np.append(True, (at[1:] != at[:-1] + 1) | (owner[at][1:] != owner[at][:-1]))[:len(at)]
        heads = np.flatnonzero(fresh)
        tails = np.append(heads[1:], len(at))[:len(heads)] - 1
        return pd.DataFrame({"string": string[owner[at[heads]]], "low": depth[at[heads]], "high": depth[at[tails]] + LENGTH})

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first = batch.column(1).to_numpy(), 0
            for texts, start, end, _, row, _ in remaining(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(texts.prints.of(start, end).view(np.int64)), pa.array(keys[first + row]), pa.array(start - texts.offsets[row])], names=["string", "key", "at"])
                first += len(texts.offsets) - 1

    texts = docs.select("text")
    found = texts.mapInArrow(send, "bucket int, strings binary, sizes binary, data binary").groupBy("bucket").applyInPandas(merge, "string long, low long, high long")
    return (docs.select("text", F.xxhash64("text")).mapInArrow(own, "string long, key long, at long").join(found, "string")
            .groupBy("key").agg(F.collect_set(F.struct((F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))).alias("cuts")))


def remove_passages(docs: DataFrame) -> DataFrame:
    """Every row's columns, ``text`` without repeated passages, and n_bytes, n_removed, n_spans, kept_sha256.

    A byte goes if a 200-byte string that covers it starts anywhere else too, in the same text or
    another; all copies go.  The counts and the digest are those of the UTF-8 bytes; where a cut
    splits a character, its other bytes are in the digest but not in ``text``.  A null text counts as empty
    and stays null.  Columns with the names of the added ones are replaced.
    """
    small_batches(docs.sparkSession)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    cuts = materialize(repeated_passages(docs), "passages")
    names = docs.columns
    types = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            kept, facts = [], []
            for text, ranges in zip(batch.column(k).cast(pa.binary()).to_pylist(), batch.column(len(names)).to_pylist()):
                whole, parts, at, spans = text or b"", [], 0, 0
                for r in sorted(ranges or [], key=lambda r: (r["low"], r["high"])):
                    if r["low"] > at or not spans:
                        parts.append(whole[at:r["low"]])
                        spans += 1
                    at = max(at, r["high"])
                parts.append(whole[at:])
                rest = b"".join(parts)
                kept.append(None if text is None else rest.decode("utf-8", "ignore") if spans else text.decode())
                facts.append((len(whole), len(whole) - len(rest), spans, hashlib.sha256(rest).hexdigest()))
            columns = [*batch.columns[:k], pa.array(kept, batch.schema.field(k).type), *batch.columns[k + 1:len(names)]]
            a, b, c, d = zip(*facts) if facts else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.int64()), pa.array(d, pa.string())],
                                             names=[*names, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    # Only texts that may have cuts are shuffled to meet them.  Spark tells them apart by itself, so a task
    # needs one Python worker, not a second one that feeds the first.
    word, bit = bitmap_place("key")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key")).withColumn("word", word)
    marked = keyed.join(F.broadcast(bitmap_words(cuts, "key")), "word", "left").withColumn("may_have_cuts", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False)))
    met = marked.where("may_have_cuts").join(cuts, "key", "left").select("row.*", "cuts")
    plain = marked.where("not may_have_cuts").select("row.*", F.lit(None).cast(cuts.schema["cuts"].dataType).alias("cuts"))
    return plain.union(met).mapInArrow(cut, f"{types}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from every document and leaves of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_passages(docs).drop("text")

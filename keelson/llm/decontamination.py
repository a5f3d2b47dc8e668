"""Benchmark items that leaked into documents, with up to a tenth of their characters edited.

By the q-gram lemma, a copy of an item with at most k edits shares all but k*q of
its q-grams with it, and all of them lie within k diagonals of each other.  So
shared q-grams are counted in overlapping diagonal bands, only bands that reach
the bound are kept, and those are verified by banded alignment.  Texts are
compared in lower case, whatever their script, with every run of characters that
are neither letters nor digits as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.texts import mix, runs

Q = 8  # shorter items occur by chance anywhere and match nothing
SHORT_Q = 5
EDITS = 0.1
BLOCK_CHARS = 8 << 20
TABLE_BITS = 24
CELLS = 1 << 18
BANDS = 128  # compared at a time, fewer if items are long
BAND_CHARS = 1 << 20


def lower_letters() -> np.ndarray:
    """What each character is compared as: letters in lower case, digits as they are, all others as a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:0x20000] = [ord(chr(c).lower()[0]) for c in range(0x20000)]  # no capitals lie beyond
    table[:48] = table[58:65] = table[91:97] = table[123:0xC0] = table[0x2000:0x2070] = 32
    return table


LOWER = lower_letters()


def normal(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(characters, offsets of the rows, place of each character in its row's text) of normalised texts.

    Every row ends in a space of its own, so no q-gram that matters crosses rows.
    """
    codes = LOWER[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    plain = codes != 32
    first = np.zeros(len(codes) + 1, bool)
    first[heads] = True
    first = first[:-1]
    keep = plain.copy()
    keep[1:] |= plain[:-1] & ~first[1:]
    kept = np.concatenate([[0], np.cumsum(keep)])[heads]
    place = np.flatnonzero(keep)
    return codes[keep], kept, place - np.repeat(heads[:-1], np.diff(kept))


def qgrams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A hash of the q characters from each place on, 5 to 8; the last q - 1 places have none."""
    h = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for step, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9), (q - 4, 0xD6E8FEB86659FD93)):
        if len(h) <= step:
            return h[:0]
        h = h[:-step] * np.uint64(factor) + h[step:]
    return mix(h)


@dataclass
class Items:
    """Benchmark items: ids, characters, edit budgets, and the places of each distinct q-gram, from its ``first`` on."""

    q: int
    ids: list
    codes: list[np.ndarray]
    budgets: np.ndarray
    least: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray


def index(ids: list, texts: list[str], edits: float = EDITS, q: int = Q) -> Items:
    """The items whose copies share q-grams for this q but not for a greater one, up to ``Q``.

    Under ``SHORT_Q`` the budget shrinks instead; with a tenth of the characters edited that is never needed.
    """
    codes = []
    for _, data, offsets in runs(pa.array(texts, pa.string())):
        c, heads, _ = normal(data, offsets)
        codes += [c[a:b - 1] if b > a and c[b - 1] == 32 else c[a:b] for a, b in zip(heads[:-1], heads[1:])]
    size = np.array([len(c) for c in codes], int)
    mine = (size >= Q) & (np.clip(size // ((edits * size).astype(int) + 1), SHORT_Q, Q) == q)
    ids, codes, size = [k for k, m in zip(ids, mine) if m], [c for c, m in zip(codes, mine) if m], size[mine]
    budgets = np.minimum((edits * size).astype(int), size // q - 1)
    grams = [qgrams(c, q) for c in codes]
    hashes = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
    item = np.repeat(np.arange(len(codes)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, int)
    order = np.argsort(hashes)
    distinct, first = np.unique(hashes[order], return_index=True)
    return Items(q, ids, codes, budgets, size - q + 1 - q * budgets, distinct, np.append(first, len(order)), item[order], place[order])


def align(item: np.ndarray, text: np.ndarray, budget: int, drift: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best copy of ``item`` in ``text`` with at most ``budget`` edits.

    ``text`` begins where the band does; place j of the text pairs with place i of the item
    only for i <= j <= i + ``drift``.  Among equally good copies the first ending wins.
    """
    wide = drift + 1
    column = np.arange(wide)
    cost = np.zeros(wide, np.int64)
    start = column.copy()
    far = len(item) + len(text)
    padded = np.full(len(item) + wide + 1, -1, np.int64)
    padded[:min(len(text), len(padded))] = text[:len(padded)]
    for i, char in enumerate(item):
        # Cell c of row i ends at text place i + c.
        swap = cost + (padded[i:i + wide] != char)
        skip = np.append(cost[1:] + 1, far)
        best = np.minimum(swap, skip)
        origin = np.where(swap <= skip, start, np.append(start[1:], 0))
        slide = best - column
        low = np.minimum.accumulate(slide)
        owner = np.maximum.accumulate(np.where(slide == low, column, 0))
        cost, start = low + column, origin[owner]
        if cost.min() > budget:
            return None
    cost = np.where(len(item) + column <= len(text), cost, far)
    c = int(cost.argmin())
    return (int(cost[c]), int(start[c]), len(item) + c) if cost[c] <= budget else None


def near(items: Items, codes: np.ndarray, heads: np.ndarray, row: np.ndarray, item: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each band can hold its item within the budget: ``align`` for many bands at once, without places.

    A band begins at place ``first`` of its row.  All are as wide as the widest, which only lets more pass.
    """
    passed = np.zeros(len(row), bool)
    size, budget = np.array([len(items.codes[k]) for k in item]), items.budgets[item]
    wide, longest = 4 * int(budget.max()) + 3, int(size.max())
    chars = np.full((len(row), longest), -2, np.int64)
    for k, c in enumerate(item):
        chars[k, :size[k]] = items.codes[c]
    place = (heads[row] + first)[:, None] + np.arange(longest + wide)
    inside = (place >= heads[row][:, None]) & (place < heads[row + 1][:, None])
    text = np.where(inside, codes[np.clip(place, 0, len(codes) - 1)], -1)
    column = np.arange(wide, dtype=np.int32)
    cost, band = np.zeros((len(row), wide), np.int32), np.arange(len(row))
    for i in range(longest):
        swap = cost + (text[:, i:i + wide] != chars[:, i:i + 1])
        np.minimum(swap[:, :-1], cost[:, 1:] + 1, out=swap[:, :-1])
        cost = np.minimum.accumulate(swap - column, axis=1) + column
        open_, ended = cost.min(1) <= budget, size == i + 1
        passed[band[open_ & ended]] = True
        if not (stay := open_ & ~ended).all():
            cost, band, text, chars, size, budget = (x[stay] for x in (cost, band, text, chars, size, budget))
            if not len(band):
                break
    return passed


def search(items: Items, table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
    """The leaked items of each row."""
    codes, heads, places = normal(data, offsets)
    found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
    grams = qgrams(codes, items.q)
    at = np.flatnonzero(table[grams >> np.uint64(64 - TABLE_BITS)])
    gram = np.minimum(np.searchsorted(items.hashes, grams[at]), max(0, len(items.hashes) - 1))
    known = items.hashes[gram] == grams[at] if len(at) else np.zeros(0, bool)
    at, gram = at[known], gram[known]
    low = items.first[gram]
    many = items.first[gram + 1] - low
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
    at = np.repeat(at, many)
    if not len(at):
        return found
    item = items.item[entry]
    row = np.repeat(np.arange(len(heads) - 1), np.diff(np.searchsorted(at, heads)))
    # Most texts share too few q-grams with an item in all to have enough in one band.
    cell = (row * len(items.ids) + item) % CELLS
    enough = np.bincount(cell, minlength=CELLS)[cell] >= items.least[item]
    at, entry, item, row = at[enough], entry[enough], item[enough], row[enough]
    if not len(at):
        return found
    budget = items.budgets[item]
    diagonal = at - heads[row] - items.place[entry] + len(codes)  # never negative
    half = budget + 1
    keys = []
    for shift in (0, 1):  # bands are two halves wide, so budget + 1 neighbouring diagonals share one of them
        band = (diagonal // half + shift) // 2 * 2 - shift
        keys.append(np.stack([row, item, band]))
    keys, counts = count_columns(np.concatenate(keys, 1))
    keys = keys[:, counts >= items.least[keys[1]]]
    keys = keys[:, np.argsort(items.budgets[keys[1]], kind="stable")]
    first = keys[2] * (items.budgets[keys[1]] + 1) - len(codes) - items.budgets[keys[1]]
    step = max(1, min(BANDS, BAND_CHARS // max(map(len, items.codes))))
    close = [near(items, codes, heads, *keys[:2, k:k + step], first[k:k + step]) for k in range(0, len(first), step)]
    keys = keys[:, np.concatenate(close)] if close else keys
    done: dict[tuple[int, int], int] = {}
    for r, k, band in sorted(keys.T.tolist()):
        budget = int(items.budgets[k])
        first = band * (budget + 1) - len(codes) - budget
        drift = 4 * budget + 2
        free = done.get((r, k), 0)  # where the last copy ends, or the text begins
        if first + drift < free:
            continue
        text = codes[heads[r] + max(first, free):min(heads[r + 1], max(0, heads[r] + first + len(items.codes[k]) + drift))]
        # Places before that match nothing, so a copy can lack its first characters there too.
        text = np.concatenate([np.full(max(0, free - first), -1), text])
        if hit := align(items.codes[k], text, budget, drift):
            edits, start, end = hit
            origin = places[heads[r]:heads[r + 1]]
            found[r].append({"item_id": items.ids[k], "start": int(origin[max(first + start, free)]), "end": int(origin[first + end - 1]) + 1, "edits": edits})
            done[r, k] = first + end
    return found


def count_columns(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns and how often each occurs."""
    sizes = keys.max(1) + 3
    flat = np.sort((keys[0] * sizes[1] + keys[1]) * sizes[2] + keys[2] + 1)
    heads = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    flat, counts = flat[heads], np.diff(np.append(heads, len(flat)))
    return np.stack([flat // sizes[2] // sizes[1], flat // sizes[2] % sizes[1], flat % sizes[2] - 1]), counts


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """Every row's columns plus ``leaks``: the benchmark items it holds, with their place in the text and edits.

    The benchmark is sent to the executors in blocks of at most ``BLOCK_CHARS`` characters, one
    pass over the documents for each.  A null or empty text has no leaks; null items are ignored.
    A column named ``leaks`` is replaced.
    """
    docs = docs.drop("leaks")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    leaks = f"array<struct<item_id: {kind}, start: int, end: int, edits: int>>"
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    out = docs.withColumn("leaks", F.array().cast(leaks))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (str(r["item_id"]), r["text"]))
        found = [index([r["item_id"] for r in rows], [r["text"] for r in rows], edits, q) for q in range(SHORT_Q, Q + 1)]
        if found := [items for items in found if items.ids]:
            out = add_leaks(out, found)
    return out


def add_leaks(docs: DataFrame, indexes: list[Items]) -> DataFrame:
    """Look for the items of all ``indexes`` in one pass, by one Python worker for each task."""
    shared = docs.sparkSession.sparkContext.broadcast(indexes)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for items in shared.value:
            tables.append(np.zeros(1 << TABLE_BITS, bool))
            tables[-1][items.hashes >> np.uint64(64 - TABLE_BITS)] = True
        for batch in batches:
            k = batch.schema.get_field_index("leaks")
            leaks = batch.column(k).to_pylist()
            for items, table in zip(shared.value, tables):
                found = [f for _, d, o in runs(batch.column(batch.schema.get_field_index("text"))) for f in search(items, table, d, o)]
                leaks = [a + b for a, b in zip(leaks, found)]
            leaks = pa.array(leaks, batch.schema.field(k).type)
            yield batch.set_column(k, batch.schema.field(k), leaks)

    return docs.mapInArrow(search_batches, docs.schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document: where, and with how many edits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")

"""The sketch join against all pairs of small made-up texts."""

from __future__ import annotations

import random

import pytest

from keelson.llm import sketches

SCHEMA = "doc_id long, text string, digest string, size int, root long"


def words(rng, n):
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def edited(rng, text, edits):
    text = list(text)
    for place in rng.sample(range(len(text)), edits):
        text[place] = f"e{rng.randint(0, 10**6)}"
    return text


def groups(rows, percent=85):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(rows)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, s in enumerate(sets):
        for b, t in enumerate(sets[:a]):
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                group[top(a)] = top(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(k)] = min(least.get(top(k), doc_id), doc_id)
    return sorted(((d, len(s), least.get(top(k)), d is not None and d == least.get(top(k))) for k, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with one to twelve edits, a passage that most share, short, empty and repeated ones."""
    rng = random.Random(1)
    passage, texts = words(rng, 40), []
    for n in (3, 20, 60, 150, 400, 900):
        base = words(rng, n)
        texts += [base, base, *(edited(rng, base, min(n, k)) for k in range(1, 13))]
        texts += [base[:k] + passage + base[k:] for k in (0, n // 2)]
    texts += [words(rng, 30) + passage for _ in range(40)]
    found = [(k, rng.choice((" ", "\n\t")).join(t)) for k, t in enumerate(texts)]
    rng.shuffle(found)
    return [*found, found[0], (None, found[1][1]), (found[2][0], "used again"), (5000, None), (5001, ""), (5002, " \r"), (5003, "one"), (5004, "ONE"), (5005, "É one"), (5006, "é one")]


@pytest.mark.parametrize("percent", (85, 60))
def test_groups_equal_brute_force(spark, rows, percent):
    docs = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, sketches.sketch_groups(docs, percent).collect()), key=repr) == groups(rows, percent)


def test_frequent_values_change_no_group(spark, rows, monkeypatch):
    """The copies of one template have little but frequent values."""
    monkeypatch.setattr(sketches, "frequent_values", lambda docs, find=sketches.frequent_values: find(docs, least=2))
    docs = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA).coalesce(1)
    assert sorted(map(tuple, sketches.sketch_groups(docs).collect()), key=repr) == groups(rows)


def test_empty_table(spark):
    assert sketches.sketch_groups(spark.createDataFrame([], SCHEMA)).collect() == []

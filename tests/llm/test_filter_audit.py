"""The filter audit against a plain simulation of every order, whatever way the documents arrive."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from keelson.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, step int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that fail filters in many combinations: copies in other languages, nulls, repeated rows and ids."""
    rng = random.Random(6)

    def text():
        words = [rng.choice(("ba", "de", "Fi", "go", "kü")) + str(rng.randint(0, rng.choice((9, 2000)))) for _ in range(rng.choice((5, 199, 200, 260)))]
        return rng.choice((" ", "\n")).join(words) + rng.choice(("", "", " #", " A" * 30))

    texts = [text() for _ in range(30)] + ["", None, "one"]
    found = [(k, rng.choice(texts), rng.choice(("en", "de", None)), k) for k in rng.sample(range(1000), 120)]
    return [*found, found[0], found[1], (None, texts[0], "en", 1), (found[2][0], texts[1], "de", 1)]


@pytest.fixture(scope="module")
def labels():
    rng = random.Random(7)
    return [(k, rng.choice((0, 1, None)), rng.choice((0, 1))) for k in range(0, 1000, 2)] + [(0, 1, 1), (None, 1, 1)]


def simulated(rows, labels):
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1}
    docs = []
    for doc_id, text, lang, _ in rows:
        text = text or ""
        words = text.encode().split()
        copy = doc_id is not None and any(k is not None and k < doc_id and (t or "") == text for k, t, *_ in rows)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
                 "D": any(c in "#$%&*|" for c in text), "E": copy}
        docs.append((lang or "", {f for f, failed in fails.items() if failed}, doc_id is not None and doc_id in good, doc_id is not None and doc_id in toxic))
    want, removed_in_all = {}, {}
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = own = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                failing = sum(f in d[1] for d in own)
                want[part, order, step] = [len(left), len(removed), failing - len(removed), sum(d[1] == {f} for d in own), sum(d[2] for d in removed), sum(d[3] for d in removed)]
                removed_in_all[part, f] = removed_in_all.get((part, f), 0) + len(removed)
    return {(part, order, step): (*v, removed_in_all[part, order[step - 1]]) for (part, order, step), v in want.items()}


@pytest.mark.parametrize("files_per_batch", (1, 1000))
def test_every_order_equals_simulation(spark, tmp_path, rows, labels, files_per_batch):
    """With one file at a time, smaller ids arrive after greater ones and earlier counts are taken back."""
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = filter_audit.audit_filters(spark, str(tmp_path), files_per_batch)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == simulated(rows, labels)


def test_a_later_run_goes_on_from_saved_progress(spark, tmp_path, rows, labels):
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    half = len(rows) // 2
    for part in (rows[half:], rows[:half]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/documents")
        found = filter_audit.report(filter_audit.count_failures(stream, known, f"{tmp_path}/audit", groups=5))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == simulated(rows, labels)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_audit.audit_filters(spark, str(tmp_path)).collect() == []

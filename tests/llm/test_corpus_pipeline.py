"""The stages from raw documents to a training mix keep every text that they should."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_one_copy_stays_whatever_the_ids(spark):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(6)]  # made up for the test
    both_null, one_null, reused, other, named, alone = texts
    rows = [(None, both_null), (None, both_null), (1, one_null), (None, one_null), (2, reused), (3, reused), (3, other),
            (4, named), (4, named), (None, alone), (None, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) as n_chars").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    want = Counter([(None, both_null), (1, one_null), (2, reused), (3, other), (4, named), (None, alone), (None, ""), (5, None)])
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == want
    left = Counter(r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, kept, "").collect())
    assert all(left[text] == 1 for text in texts)


def test_a_stored_table_is_not_written_again_to_tell_its_rows_apart(spark, tmp_path, monkeypatch):
    text = "six made up words for a test"
    rows = [(1, text), (1, text), (None, text), (2, "other words that nobody else ever used"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents")
    monkeypatch.delattr(corpus_pipeline, "materialize")
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/documents"), "")
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 2, 3])

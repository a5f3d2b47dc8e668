"""Physical-plan properties: pushed filters, pruned columns, shuffle count, no Python in the hot path."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from conftest import data_dir
from keelson.plans import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """What ``df.explain("formatted")`` prints."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_period_and_vessels_reach_the_parquet_scan(spark):
    df = tables.training_table(spark, data_dir("sf0.01"))
    text = formatted(df)
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert len(pushed) == 2
    for p in pushed:
        assert "GreaterThan(datetime" in p and "LessThan(datetime" in p
        assert "In(vessel_code" in p


def test_alignment_shuffles_each_feed_once(spark):
    """The join reuses the partitioning of both deduplications (or broadcasts a small side)."""
    df = tables.aligned_table(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" in text


def test_dedup_cuts_repeats_before_the_shuffle(spark):
    """The survivor filter becomes a per-partition group limit ahead of the exchange."""
    text = plan_text(tables.scan_engine_feed(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def test_cleaning_the_training_vessels_alone_gives_the_same_rows(spark):
    from keelson import fleet
    from keelson.plans.cleaned import cleaned_unscaled
    folder = data_dir("sf0.001")
    alone = cleaned_unscaled(spark, folder, fleet.TRAINING_VESSELS)
    among = cleaned_unscaled(spark, folder).where(F.col(fleet.ENTITY).isin(fleet.TRAINING_VESSELS))
    rows = sorted(map(str, alone.collect()))
    assert rows and rows == sorted(map(str, among.collect()))

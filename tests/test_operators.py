"""Hand-worked cases for each operator, on small rows built here."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keelson import fleet
from keelson.functions.columns import row_mean
from keelson.operators.align import align_feeds, drop_shared_channels, union_fleet, within_period
from keelson.operators.banks import collapse_banks
from keelson.operators.clean import clip, gap_fill, zero_fill
from keelson.operators.dedup import keep_least
from keelson.operators.evaluate import rmse
from keelson.operators.scale import channel_stats, minmax_scale, pooled_zscore, standardize
from keelson.operators.sequences import sequence_samples
from keelson.sources.predictions import write_predictions

NAN = float("nan")
T0 = datetime(2017, 1, 1, tzinfo=timezone.utc)


def t(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol


def test_keep_least_picks_lowest_remaining_columns(spark):
    df = spark.createDataFrame([(5, t(0), 2), (5, t(0), 1), (6, t(0), 3)], "vessel_code long, datetime timestamp, seq long")
    got = sorted(r.seq for r in keep_least(df, fleet.KEY).collect())
    assert got == [1, 3]


def test_keep_least_orders_null_lowest_and_nan_highest(spark):
    rows = [(5, t(0), NAN, 1.0), (5, t(0), 2.0, 9.0), (5, t(0), None, 7.0),
            (6, t(0), NAN, 1.0), (6, t(0), 3.0, 9.0)]
    df = spark.createDataFrame(rows, "vessel_code long, datetime timestamp, a double, b double")
    got = {r.vessel_code: (r.a, r.b) for r in keep_least(df, fleet.KEY).collect()}
    assert got[5] == (None, 7.0)
    assert got[6] == (3.0, 9.0)


def test_keep_least_groups_null_keys(spark):
    df = spark.createDataFrame([(None, None, 2.0), (None, None, 1.0), (None, t(0), 4.0)],
                               "vessel_code long, datetime timestamp, a double")
    got = sorted(r.a for r in keep_least(df, fleet.KEY).collect())
    assert got == [1.0, 4.0]


def test_period_is_strict_and_drops_null_times(spark):
    lo, hi = fleet.PERIOD_START, fleet.PERIOD_END
    times = [lo, lo + timedelta(seconds=1), hi - timedelta(seconds=1), hi, None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(times)], "i long, datetime timestamp")
    assert sorted(r.i for r in within_period(df).collect()) == [1, 2]


def test_align_keeps_only_matching_keys(spark):
    e = spark.createDataFrame([(5, t(1), 1.0), (5, t(2), 2.0)], "vessel_code long, datetime timestamp, rpm double")
    v = spark.createDataFrame([(5, t(2), 3.0), (6, t(1), 4.0)], "vessel_code long, datetime timestamp, wind_speed double")
    got = [(r.vessel_code, r.datetime, r.rpm, r.wind_speed) for r in align_feeds(e, v).collect()]
    assert got == [(5, t(2).replace(tzinfo=None), 2.0, 3.0)] or got == [(5, t(2), 2.0, 3.0)]


def test_engine_rpm_wins_even_when_null(spark):
    e = spark.createDataFrame([(5, t(0), None)], "vessel_code long, datetime timestamp, rpm double")
    v = spark.createDataFrame([(5, t(0), 80.0, 1.0)], "vessel_code long, datetime timestamp, rpm double, power double")
    joined = align_feeds(e, drop_shared_channels(v))
    assert joined.first().rpm is None
    assert zero_fill(joined).first().rpm == 0.0


def test_union_keeps_repeats(spark):
    a = spark.createDataFrame([(5, 1.0)], "vessel_code long, x double")
    assert union_fleet([a, a]).count() == 2


def test_zero_fill(spark):
    df = spark.createDataFrame([(None,), (NAN,), (5.0,)], "x double")
    assert [r.x for r in zero_fill(df).collect()] == [0.0, 0.0, 5.0]


def test_clip_keeps_null_and_nan(spark):
    vals = [10.0, 27.7, 100.0, 200.0, None, NAN]
    df = spark.createDataFrame([(v, v) for v in vals], "foInTemp double, other double")
    out = clip(df, {"foInTemp": (27.7, 157.0)}).collect()
    want = [27.7, 27.7, 100.0, 157.0, None, NAN]
    assert all(approx(r.foInTemp, w) for r, w in zip(out, want))
    assert all(approx(r.other, v) for r, v in zip(out, vals))
    twice = clip(clip(df, {"foInTemp": (27.7, 157.0)}), {"foInTemp": (27.7, 157.0)}).collect()
    assert all(approx(a.foInTemp, b.foInTemp) for a, b in zip(out, twice))


def test_clip_selected_only_touches_listed_ranged_columns(spark):
    df = spark.createDataFrame([(1.0, 999.0)], "foInTemp double, rpm double")
    out = clip(df, {"foInTemp": (27.7, 157.0)}, ["foInTemp", "rpm", "tcRPMNo4"]).first()
    assert out.foInTemp == 27.7 and out.rpm == 999.0


def test_row_mean(spark):
    df = spark.createDataFrame([(300.0, 310.0, 320.0), (300.0, None, 320.0), (300.0, NAN, 320.0)], "a double, b double, c double")
    got = [r.m for r in df.select(row_mean(["a", "b", "c"]).alias("m")).collect()]
    assert got[0] == 310.0 and got[1] is None and math.isnan(got[2])


def test_collapse_banks_plain_and_skipna(spark):
    cols = "coolingWOutLETTempNo1 double, coolingWOutLETTempNo2 double, coolingWOutLETTempNo3 double, " \
           "tcRPMNo1 double, tcRPMNo2 double, tcRPMNo3 double, rpm double"
    rows = [(300.0, None, 320.0, 300.0, None, 320.0, 1.0), (None, None, None, NAN, None, None, 2.0)]
    df = spark.createDataFrame(rows, cols)
    plain = collapse_banks(df).collect()
    assert plain[0].tcRPM is None and plain[0].coolingWOutLETTemp is None
    skip = collapse_banks(df, skip_missing=True).collect()
    assert skip[0].tcRPM == 310.0 and skip[0].coolingWOutLETTemp == 320.0
    assert skip[1].tcRPM is None and skip[1].coolingWOutLETTemp is None
    assert collapse_banks(df).columns == ["rpm", "coolingWOutLETTemp", "tcRPM"]


def test_standardize_and_holdout(spark):
    train = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, k double")
    out, stats = standardize(train, ["a", "k"])
    assert [r.a_norm for r in out.collect()] == [-1.0, 0.0, 1.0]
    assert all(r.k_norm is None for r in out.collect())
    hold = spark.createDataFrame([(5.0, 7.0)], "a double, k double")
    assert standardize(hold, ["a", "k"], stats=stats)[0].first().a_norm == 3.0
    assert stats.count() == 1


def test_channel_stats_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (NAN,), (None,)], "a double")
    r = channel_stats(df, ["a"]).first()
    assert r.a == 2.0 and approx(r.a_stddev, math.sqrt(2.0))


def test_pooled_zscore(spark):
    df = spark.createDataFrame([(5, 1.0, 2.0, 3.0)], "vessel_code long, a double, b double, c double")
    r = pooled_zscore(df, ["a", "b", "c"]).first()
    assert all(approx(x, y) for x, y in zip(r.z, [-1.224745, 0.0, 1.224745]))
    assert r.mean == 2.0


def test_minmax_scale(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (40.0,), (None,), (NAN,)], "rpm double")
    got = [r.s for r in minmax_scale(df, "rpm", "s").collect()]
    assert approx(got[0], -1) and approx(got[1], -1 / 3) and approx(got[2], 1)
    assert got[3] is None and got[4] is None
    const = spark.createDataFrame([(4.0,), (4.0,)], "rpm double")
    assert [r.s for r in minmax_scale(const, "rpm", "s").collect()] == [-1.0, -1.0]


def test_gap_fill_forward_then_leading(spark):
    rows = [(5, t(i), v) for i, v in enumerate([None, 1.0, None, NAN, 4.0, None])]
    rows += [(6, t(i), None) for i in range(3)]
    df = spark.createDataFrame(rows, "vessel_code long, datetime timestamp, a double")
    out = gap_fill(df, ["a"]).orderBy("vessel_code", "datetime").collect()
    assert [r.a for r in out[:6]] == [1.0, 1.0, 1.0, 1.0, 4.0, 4.0]
    assert all(r.a is None for r in out[6:])


def test_sequence_samples_whole_series(spark):
    df = spark.createDataFrame([(5, t(i), float(i + 1)) for i in range(6)], "vessel_code long, datetime timestamp, v double")
    out = sequence_samples(df, "v", length=3).orderBy("start_time").collect()
    assert len(out) == 3
    m, s = 3.0, 1.154701
    assert all(approx(x, (w - m) / s) for x, w in zip(out[0].x, [1.0, 2.0]))
    assert approx(out[0].y, 0.0)


def test_sequence_samples_range_and_short_series(spark):
    df = spark.createDataFrame([(5, t(i), float(i + 1)) for i in range(6)], "vessel_code long, datetime timestamp, v double")
    out = sequence_samples(df, "v", length=3, start=1, end=6).orderBy("start_time").collect()
    assert len(out) == 2
    short = spark.createDataFrame([(5, t(i), float(i)) for i in range(3)], "vessel_code long, datetime timestamp, v double")
    assert sequence_samples(short, "v", length=3).count() == 0


def test_rmse(spark):
    df = spark.createDataFrame([(10.0, 11.0), (12.0, 12.0), (14.0, 12.0)], "y double, p double")
    assert approx(rmse(df, "y", "p").first().rmse, 1.290994)


def test_predictions_refuse_to_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(5, t(0), 1.0, 1.5)], "vessel_code long, datetime timestamp, speed_overground double, predictions double")
    path = str(tmp_path / "preds")
    back = write_predictions(df, path)
    assert back.count() == 1 and dict(back.dtypes)["vessel_code"] == "bigint"
    with pytest.raises(AnalysisException):
        write_predictions(df.withColumn("predictions", F.lit(0.0)), path)
    assert back.first().predictions == 1.5


def test_constant_channel_has_no_scaled_value(spark):
    from keelson.operators.scale import pooled_zscore, standardize
    rows = spark.range(40).repartition(4).selectExpr("1L as vessel_code", "83.7D as a", "83.7D as b")
    assert standardize(rows, ["a"])[0].where("a_norm is not null").count() == 0
    assert pooled_zscore(rows, ["a", "b"]).selectExpr("explode(z) as z").where("z is not null").count() == 0


def test_training_rows_are_dealt_out_evenly(spark):
    from keelson.operators.regression import in_even_parts
    rows = spark.range(1000).coalesce(1)
    sizes = [r["count"] for r in in_even_parts(rows, 100).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
    assert in_even_parts(rows, 1000) is rows


def test_a_task_holds_no_more_than_about_100_mb_of_training_rows(spark):
    from keelson.operators.regression import in_even_parts
    dealt = in_even_parts(spark.range(150_000).coalesce(1)).groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in dealt.collect()) * 1500 <= 100e6


def test_only_repeated_keys_are_compared(spark, capsys):
    from keelson.operators.dedup import keep_least, keep_least_of_repeated, split_repeated
    rows = [(1, t(0), 2.0), (1, t(0), None), (1, t(1), 3.0), (2, t(0), 4.0), (None, t(0), 6.0), (None, t(0), 5.0), (3, None, 7.0)]
    df = spark.createDataFrame(rows, "vessel_code long, datetime timestamp, a double")
    single, several = split_repeated(df, ["vessel_code", "datetime"])
    assert sorted(r.a for r in single.collect()) == [3.0, 4.0] and several.count() == 5
    single.explain()
    plan = capsys.readouterr().out.split("InMemoryTableScan")[0]
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    want = keep_least(df, ["vessel_code", "datetime"]).collect()
    assert sorted(map(str, keep_least_of_repeated(df, ["vessel_code", "datetime"]).collect())) == sorted(map(str, want))

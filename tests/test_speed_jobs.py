"""The jobs around the speed model: what they return, that they beat plain guesses, and what must not change a prediction."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from keelson import fleet
from keelson.operators.align import labelled
from keelson.operators.anomalies import unusual_residuals
from keelson.operators.clean import zero_fill
from keelson.operators.regression import SpeedModel
from keelson.plans import cleaned, modelling
from keelson.plans.tables import aligned_table, scoring_rows, training_rows

KEY = list(fleet.KEY)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def rmse(df, prediction="predictions"):
    prediction = F.col(prediction) if isinstance(prediction, str) else F.lit(prediction)
    return df.agg(F.sqrt(F.avg((prediction - F.col(fleet.LABEL)) ** 2))).first()[0]


def test_training_job_and_saved_features(spark, folder):
    (row,) = modelling.train_job(spark, folder).collect()
    rows = zero_fill(training_rows(spark, folder))
    mean = rows.agg(F.avg(fleet.LABEL)).first()[0]
    assert (row.split, row.n_rows) == ("train", rows.count()) and row.rmse < rmse(rows, mean)
    saved = modelling.model_save(spark, folder).orderBy("position").collect()
    assert [r.feature for r in saved] == fleet.model_features()
    assert {(r.label, r.fill_value) for r in saved} == {(fleet.LABEL, 0.0)}


def test_training_on_other_vessels_and_periods(spark, folder, tmp_path):
    period = (dt.datetime(2016, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2017, 6, 1, tzinfo=dt.timezone.utc))
    (row,) = modelling.train_job(spark, folder, path=f"{tmp_path}/model", vessels=[7, 8], period=period, labelled_only=True).collect()
    rows = labelled(aligned_table(spark, folder)).where(F.col("vessel_code").isin(7, 8) & (F.col("datetime") > period[0]) & (F.col("datetime") < period[1]))
    assert row.n_rows == rows.count() > 0
    scored = modelling.score_job(spark, folder, f"{tmp_path}/model", vessels=[6], period=period)
    assert {r.vessel_code for r in scored.select("vessel_code").distinct().collect()} == {6}
    assert scored.agg(F.min("datetime") > period[0], F.max("datetime") < period[1]).first() == (True, True)


def test_fit_on_all_but_the_scored_vessel(spark, folder):
    found = modelling.gbt_fit(spark, folder)
    rows = aligned_table(spark, folder, vessels=fleet.SCORED_VESSELS, exclude=True)
    assert found.count() == rows.count() and found.where("vessel_code = 5").count() == 0
    assert rmse(found) < rmse(found, found.agg(F.avg(fleet.LABEL)).first()[0])


def test_backtest_beats_the_mean(spark, folder):
    months = modelling.monthly_backtest(spark, folder).collect()
    later = labelled(aligned_table(spark, folder)).where(F.col("datetime") >= F.lit(modelling.BACKTEST_START))
    want = {r.month: r["count"] for r in later.groupBy(F.trunc(F.to_date("datetime"), "month").alias("month")).count().collect()}
    assert {r.month: r.n_rows for r in months} == want
    model, mean = (sum(r.n_rows * r[c] ** 2 for r in months) for c in ("rmse", "baseline_rmse"))
    assert model < mean


def test_only_a_better_model_replaces_the_current_one(spark, folder, tmp_path):
    path = f"{tmp_path}/model"
    current, new = modelling.retrain_job(spark, folder, path).collect()
    rows = labelled(aligned_table(spark, folder))
    known, latest = map(F.lit, modelling.RETRAINING)
    test = rows.where(F.col("datetime") >= latest)
    assert (current.n_train, new.n_train) == (rows.where(F.col("datetime") < known).count(), rows.where(F.col("datetime") < latest).count())
    assert current.n_test == new.n_test == test.count() > 0
    assert new.rmse < rmse(test.withColumn("predictions", F.lit(0)), rows.where(F.col("datetime") < latest).agg(F.avg(fleet.LABEL)).first()[0])
    assert (current.saved, new.saved) == (new.rmse >= current.rmse, new.rmse < current.rmse)
    kept = SpeedModel.load(spark, path)
    assert kept.features == fleet.model_features() and math.isclose(rmse(kept.transform(test)), min(current.rmse, new.rmse))

    nobody = modelling.retrain_job(spark, folder, path, vessels=[-1]).collect()
    assert [tuple(r) for r in nobody] == [("current", 0, 0, None, False), ("new", 0, 0, None, False)]
    assert SpeedModel.load(spark, path).settings == kept.settings


def test_cleaned_predictions_depend_on_the_vessels_own_channels_only(spark, folder):
    scored = cleaned.score_job_cleaned(spark, folder)
    raw = scoring_rows(spark, folder)
    assert scored.columns == [*KEY, fleet.LABEL, "predictions"] and scored.count() == raw.count()
    assert scored.where(F.col("predictions").isNull() | F.isnan("predictions")).count() == 0
    measured, mean = labelled(scored), labelled(training_rows(spark, folder)).agg(F.avg(fleet.LABEL)).first()[0]
    assert rmse(measured) < rmse(measured, mean)

    others = aligned_table(spark, folder, vessels=[5, 6])
    changed = others.withColumn(fleet.LABEL, F.lit(3.0)).select(*reversed(others.columns))
    again = cleaned.score_cleaned(cleaned.saved_cleaned_model(spark, folder), changed).where("vessel_code = 5")
    both = scored.join(again.select(*KEY, F.col("predictions").alias("again")), KEY)
    assert both.count() == scored.count() and both.where("predictions <> again").count() == 0


def test_cleaned_scoring_refuses_an_existing_folder(spark, folder, tmp_path):
    (tmp_path / "note").write_text("earlier output")
    with pytest.raises(FileExistsError):
        cleaned.score_job_cleaned(spark, folder, str(tmp_path))
    assert [f.name for f in tmp_path.iterdir()] == ["note"]


def test_anomalies_of_the_fleet(spark, folder):
    judged = modelling.detect_speed_anomalies(spark, folder)
    assert judged.columns == [*KEY, fleet.LABEL, "predictions", "residual", "score", "is_anomaly"]
    assert judged.count() == labelled(aligned_table(spark, folder)).count()
    others = judged.where(~F.col("vessel_code").isin(fleet.TRAINING_VESSELS))
    assert rmse(others) < rmse(others, modelling.training_label_mean(spark, folder).first()[0])


def test_a_vessels_own_spread_decides(spark):
    """Made-up residuals: vessel 1 is steadily slow with one jump, 2 never varies, 3 has one reading."""
    start = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, start + dt.timedelta(hours=k), 10.0 + (k % 2) / 10 + 9 * (k == 20), 15.0) for k in range(40)]
    rows += [(2, start + dt.timedelta(hours=k), 0.1, 0.3) for k in range(9)] + [(3, start, 1.0, 9.0)]
    schema = "vessel_code long, datetime timestamp, speed_overground double, predictions double"
    judged = {(r.vessel_code, r.hour): r for r in unusual_residuals(spark.createDataFrame(rows, schema)).withColumn("hour", F.unix_seconds("datetime")).collect()}
    own = [r[2] - r[3] for r in rows if r[0] == 1]
    mean, deviation = statistics.mean(own), statistics.stdev(own)
    for vessel, at, speed, expected in rows:
        r = judged[vessel, int(at.timestamp())]
        if vessel == 1:
            assert math.isclose(r.score, (speed - expected - mean) / deviation)
        else:
            assert r.score is None
        assert r.is_anomaly == (vessel == 1 and speed > 18)
    alone = unusual_residuals(spark.createDataFrame([r for r in rows if r[0] == 1], schema)).agg(F.max("score")).first()[0]
    assert math.isclose(alone, max(r.score for r in judged.values() if r.score is not None))


def test_tuned_depth_predicts_unseen_vessels_best(spark, folder, tmp_path):
    found = modelling.tune_speed_model(spark, folder, f"{tmp_path}/tuned", depths=(2, 5)).collect()
    rows = labelled(training_rows(spark, folder))
    sizes = {r.vessel_code: r["count"] for r in rows.groupBy("vessel_code").count().collect()}
    assert {(r.max_depth, r.vessel_code): (r.n_train, r.n_test) for r in found} == {
        (d, v): (sum(sizes.values()) - n, n) for d in (2, 5) for v, n in sizes.items()}
    means = {d: statistics.mean(r.rmse for r in found if r.max_depth == d) for d in (2, 5)}
    best = min(sorted(means), key=means.get)
    assert all(r.chosen == (r.max_depth == best) for r in found)
    model = SpeedModel.load(spark, f"{tmp_path}/tuned")
    assert model.settings["maxDepth"] == best and model.features == fleet.model_features()

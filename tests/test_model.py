"""The speed model: quality on its own rows, exact reload, features bound by name."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_dir
from keelson import fleet
from keelson.operators.clean import zero_fill
from keelson.operators.regression import SpeedModel, fit_speed_model
from keelson.plans import modelling
from keelson.plans.tables import aligned_table, scoring_rows, training_rows


def valid(df):
    c = F.col("raw")
    return df.where(c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= 28))


def test_training_fit_beats_the_mean_on_valid_labels(spark, tmp_path):
    folder = data_dir("sf0.01")
    raw = training_rows(spark, folder)
    model = fit_speed_model(zero_fill(raw))
    mean = zero_fill(raw).agg(F.avg(fleet.LABEL)).first()[0]
    scored = model.transform(zero_fill(raw)).join(
        raw.select(*fleet.KEY, F.col(fleet.LABEL).alias("raw")), on=list(fleet.KEY))
    r = valid(scored).agg(
        F.sqrt(F.avg((F.col("predictions") - F.col(fleet.LABEL)) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col(fleet.LABEL)) ** 2)).alias("mean")).first()
    assert r.model < r.mean

    path = str(tmp_path / "model")
    model.save(spark, path)
    back = SpeedModel.load(spark, path)
    assert back.features == fleet.model_features() and len(back.features) == 108
    rows = zero_fill(scoring_rows(spark, folder))
    a = model.transform(rows, prediction="a")
    # Reversed column order and no label: the same predictions.
    shuffled = rows.select(*reversed(rows.columns)).drop(fleet.LABEL)
    b = back.transform(shuffled, keep=list(fleet.KEY), prediction="b")
    joined = a.join(b, on=list(fleet.KEY))
    assert joined.count() == rows.count()
    assert joined.where(F.col("a") != F.col("b")).count() == 0

    imp = back.feature_importances(spark).collect()
    assert len(imp) == 108
    assert math.isclose(sum(r.importance for r in imp), 1.0, abs_tol=1e-9)
    assert all(0.0 <= r.importance <= 1.0 for r in imp)


def test_model_load_query_reproduces_predictions(spark):
    out = modelling.model_load(spark, data_dir("sf0.001"))
    assert out.count() > 0
    assert out.where(F.col("fitted") != F.col("reloaded")).count() == 0


def test_evaluation_covers_every_row_of_its_vessels(spark):
    folder = data_dir("sf0.01")
    splits = {r.split: r for r in modelling.holdout_evaluation(spark, folder).collect()}
    assert splits["train"].n_rows == training_rows(spark, folder).count()
    assert splits["holdout"].n_rows == scoring_rows(spark, folder).count()
    vessels = {r.vessel_code: r for r in modelling.per_vessel_rmse(spark, folder).collect()}
    assert not set(fleet.TRAINING_VESSELS) & set(vessels)
    assert vessels[5].n_rows == splits["holdout"].n_rows
    assert math.isclose(vessels[5].rmse, splits["holdout"].rmse, rel_tol=1e-9)
    assert modelling.gbt_score(spark, folder).count() == aligned_table(spark, folder).count()


def test_predictions_beat_the_training_mean_on_vessels_outside_training(spark):
    folder = data_dir("sf0.01")
    mean = zero_fill(training_rows(spark, folder)).agg(F.avg(fleet.LABEL)).first()[0]
    for scores in (modelling.score_job(spark, folder), modelling.score_fleet(spark, folder)):
        label = F.col(fleet.LABEL)
        r = scores.where((label > 0) & (label <= 28)).agg(
            F.avg((F.col("predictions") - label) ** 2).alias("model"), F.avg((F.lit(mean) - label) ** 2).alias("mean")).first()
        assert r.model < r.mean

"""Training, saving, loading and applying the speed-over-ground model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import with_channel_map
from keelson.operators.align import labelled, underway
from keelson.operators.anomalies import unusual_residuals
from keelson.operators.clean import zero_fill
from keelson.operators.evaluate import rmse, squared_error
from keelson.operators.regression import GBT_PARAMS, PREDICTION, SpeedModel, assemble_features, fit_speed_model
from keelson.plans.tables import KEY, aligned_table, scoring_rows, training_rows
from keelson.sources import storage
from keelson.sources.predictions import write_predictions
from keelson.sources.workspace import materialize, scratch_path, stable_path


#: Readings from here on test a model that has learned from all earlier ones.
BACKTEST_START = dt.datetime(2017, 7, 1, tzinfo=dt.timezone.utc)
#: What the current model knows ends at the first, what the new one knows at the second.
RETRAINING = (dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2017, 10, 1, tzinfo=dt.timezone.utc))

#: Tree depths to choose from.
DEPTHS = (3, 5, 7)


def model_path(spark: SparkSession, data_dir: str, name: str = "speed-model") -> str:
    """The model folder for one data folder; later runs find it again."""
    return stable_path(spark, name, data_dir)


def train_speed_model(spark: SparkSession, data_dir: str, path: str | None = None, vessels=fleet.TRAINING_VESSELS,
                      period: bool | tuple = True, labelled_only: bool = False):
    """Fit on the zero-filled readings of ``vessels`` in ``period``, save model and spec, return (model, rows).

    A missing speed counts as 0, as any missing channel does; with ``labelled_only`` such rows are left out.
    """
    rows = training_rows(spark, data_dir, vessels, period)
    rows = materialize(zero_fill(labelled(rows) if labelled_only else rows), "training-rows")
    model = fit_speed_model(rows)
    model.save(spark, path or model_path(spark, data_dir))
    return model, rows


def saved_model(spark: SparkSession, data_dir: str) -> SpeedModel:
    """The model saved by the training job, trained first if there is none or it has other tree settings."""
    path = model_path(spark, data_dir)
    if storage.exists(spark, f"{path}/spec/_SUCCESS"):
        model = SpeedModel.load(spark, path)
        if GBT_PARAMS.items() <= model.settings.items():
            return model
    train_speed_model(spark, data_dir, path)
    return SpeedModel.load(spark, path)


def _metrics(split: str, scored: DataFrame) -> DataFrame:
    return rmse(scored, fleet.LABEL, PREDICTION).select(
        F.lit(split).alias("split"), F.col("n_rows").cast("long"), "rmse")


def train_job(spark: SparkSession, data_dir: str, **choice) -> DataFrame:
    """Fit on the training vessels, save the model, report training RMSE under split 'train'.

    ``choice`` may name other vessels, another period, a model folder and whether rows without a
    speed are left out (see :func:`train_speed_model`).
    """
    model, rows = train_speed_model(spark, data_dir, **choice)
    return _metrics("train", model.transform(rows))


def score_job(spark: SparkSession, data_dir: str, path: str | None = None, vessels=fleet.SCORED_VESSELS, period: bool | tuple = True) -> DataFrame:
    """Score the zero-filled readings of ``vessels`` in ``period`` and write them as Parquet.

    The model is the one saved under ``path``, by default that of the training job.
    """
    model = SpeedModel.load(spark, path) if path else saved_model(spark, data_dir)
    scored = model.transform(zero_fill(scoring_rows(spark, data_dir, vessels, period)))
    return write_predictions(scored, scratch_path(spark, "predictions"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on the training rows and on the held-out scored vessel."""
    model = saved_model(spark, data_dir)
    train = model.transform(zero_fill(training_rows(spark, data_dir)))
    hold = model.transform(zero_fill(scoring_rows(spark, data_dir)))
    return _metrics("train", train).unionByName(_metrics("holdout", hold))


def fleet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_model(spark, data_dir)
    rows = aligned_table(spark, data_dir, vessels=fleet.TRAINING_VESSELS, exclude=True)
    return model.transform(zero_fill(rows))


def score_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every aligned reading of every vessel outside the training set."""
    return write_predictions(fleet_scores(spark, data_dir), scratch_path(spark, "fleet-predictions"))


def training_label_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: mean zero-filled label of the training rows (the constant baseline)."""
    rows = zero_fill(training_rows(spark, data_dir).select(fleet.LABEL))
    return rows.agg(F.avg(fleet.LABEL).alias("_baseline"))


def per_vessel_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored vessel: rows, model RMSE and the RMSE of predicting the training mean."""
    baseline = training_label_mean(spark, data_dir).first()["_baseline"]
    scored = fleet_scores(spark, data_dir).withColumn("_baseline", F.lit(baseline))
    return scored.groupBy(fleet.ENTITY).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sqrt(F.avg(squared_error(fleet.LABEL, PREDICTION))).alias("rmse"),
        F.sqrt(F.avg(squared_error(fleet.LABEL, "_baseline"))).alias("baseline_rmse"),
    )


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on every vessel but the scored one and return the in-sample predictions."""
    rows = materialize(zero_fill(aligned_table(spark, data_dir, vessels=fleet.SCORED_VESSELS, exclude=True)), "training-rows")
    model = fit_speed_model(rows)
    model.save(spark, model_path(spark, data_dir, "speed-model-all-but-scored"))
    return model.transform(rows)


def gbt_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's predictions for every vessel's aligned, zero-filled rows."""
    model = saved_model(spark, data_dir)
    return model.transform(zero_fill(aligned_table(spark, data_dir)))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the saved model's total split gain."""
    return saved_model(spark, data_dir).feature_importances(spark)


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the speed model, overwriting its folder; returns the saved feature list."""
    path = model_path(spark, data_dir)
    train_speed_model(spark, data_dir, path)
    spec = spark.read.json(f"{path}/spec")
    return spec.select(F.posexplode("features").alias("position", "feature"), "label", "fill_value")


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted model and of the same model reloaded from its folder."""
    path = model_path(spark, data_dir)
    fitted, _ = train_speed_model(spark, data_dir, path)
    reloaded = SpeedModel.load(spark, path)
    rows = zero_fill(scoring_rows(spark, data_dir))
    a = fitted.transform(rows, keep=[*KEY, *fitted.features], prediction="fitted")
    return reloaded.transform(a, keep=[*KEY, "fitted"], prediction="reloaded")


def assemble_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the 108 features packed into a vector (nulls become NaN), no fill."""
    rows = training_rows(spark, data_dir)
    packed = assemble_features(rows, fleet.model_features())
    channels = [c for c in rows.columns if c not in KEY]
    return with_channel_map(packed.select(*KEY, "features", *channels), [*KEY, "features"])


def project_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled training rows reduced to key, label and packed features."""
    rows = zero_fill(training_rows(spark, data_dir))
    return assemble_features(rows, fleet.model_features()).select(*KEY, fleet.LABEL, "features")


def train_job_underway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit only on training rows where the vessel is under way; report RMSE on them."""
    rows = materialize(zero_fill(underway(training_rows(spark, data_dir))), "training-rows")
    model = fit_speed_model(rows, options={"underway_above": 10.0})
    model.save(spark, model_path(spark, data_dir, "speed-model-underway"))
    return _metrics("train_underway", model.transform(rows))


def monthly_backtest(spark: SparkSession, data_dir: str, start: dt.datetime = BACKTEST_START) -> DataFrame:
    """The error of a model that knows all readings before ``start``, for each later month (of UTC).

    Rising errors tell when to train again.  Rows without a measured speed are left out, in training and
    testing.  ``baseline_rmse`` is the error of always predicting the mean speed of the training rows; without
    any of these, both errors are null.
    """
    features = fleet.model_features()
    rows = materialize(zero_fill(labelled(aligned_table(spark, data_dir)), features), "backtest-rows")
    earlier, later = (rows.where(c) for c in (F.col(fleet.TIME) < F.lit(start), F.col(fleet.TIME) >= F.lit(start)))
    mean = earlier.agg(F.avg(fleet.LABEL)).first()[0]
    scored = later.withColumn(PREDICTION, F.lit(None).cast("double")) if mean is None else fit_speed_model(earlier).transform(later)
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(fleet.TIME) / 86_400).cast("int")), "month")
    return scored.withColumn("mean", F.lit(mean).cast("double")).groupBy(month.alias("month")).agg(
        F.count("*").alias("n_rows"), F.sqrt(F.avg(squared_error(fleet.LABEL, PREDICTION))).alias("rmse"),
        F.sqrt(F.avg(squared_error(fleet.LABEL, "mean"))).alias("baseline_rmse"))


def detect_speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of all vessels with the speed that the saved model expects, and whether theirs is unusual for the vessel.

    The flagged ones are also written as Parquet, for whoever looks into them.
    """
    scored = saved_model(spark, data_dir).transform(labelled(aligned_table(spark, data_dir)))
    judged = unusual_residuals(materialize(scored, "scored-readings"))
    write_predictions(judged.where("is_anomaly"), scratch_path(spark, "speed-anomalies"))
    return judged


def retrain_job(spark: SparkSession, data_dir: str, path: str | None = None, vessels=None, period: bool | tuple = True,
                known: dt.datetime = RETRAINING[0], latest: dt.datetime = RETRAINING[1]) -> DataFrame:
    """Train again with the readings since ``known``, and keep the new model only if it predicts those from ``latest`` on better.

    The current model has learned from the readings before ``known``, the new one from all before
    ``latest``; both are tested on the rest.  Rows without a measured speed are left out.  The better
    model is the one that the folder ``path`` holds in the end; without a current one the new is saved,
    and without any training rows the folder stays as it is.
    """
    path = path or model_path(spark, data_dir, "speed-model-retrained")
    rows = materialize(zero_fill(labelled(aligned_table(spark, data_dir, vessels=vessels, period=period)), fleet.model_features()), "retraining-rows")
    test = rows.where(F.col(fleet.TIME) >= F.lit(latest))
    n_test, report, best = test.count(), [], None
    for name, end in (("current", known), ("new", latest)):
        train = rows.where(F.col(fleet.TIME) < F.lit(end))
        n_train, error = train.count(), None
        if n_train:
            model = fit_speed_model(train)
            error = rmse(model.transform(test), fleet.LABEL, PREDICTION).first()["rmse"] if n_test else None
            if best is None or (error is not None and error < best[1]):
                model.save(spark, path)
                best = name, error
        report.append((name, n_train, n_test, error))
    return spark.createDataFrame([(*r, best is not None and r[0] == best[0]) for r in report],
                                 "model string, n_train long, n_test long, rmse double, saved boolean")


def tune_speed_model(spark: SparkSession, data_dir: str, path: str | None = None, depths=DEPTHS) -> DataFrame:
    """Choose the tree depth that predicts unseen vessels best, then train with it on all training vessels and save the model.

    For each depth, each vessel is left out once and predicted by a model of the others.  The depth
    with the least mean error wins, every vessel counting alike; the smaller one wins ties.  Rows without
    a measured speed are left out.  With a single vessel nothing can be compared: the errors are
    null and the usual depth is taken.  Without any rows no model is saved.
    """
    rows = materialize(zero_fill(labelled(training_rows(spark, data_dir)), fleet.model_features()), "tuning-rows")
    sizes = {r["vessel_code"]: r["count"] for r in rows.groupBy("vessel_code").count().collect()}  # a row per training vessel
    report, means = [], {}
    for depth in sorted(depths):
        errors = []
        for vessel, n_test in sorted(sizes.items()):
            n_train, error = sum(sizes.values()) - n_test, None
            if n_train:
                model = fit_speed_model(rows.where(F.col("vessel_code") != vessel), maxDepth=depth)
                error = rmse(model.transform(rows.where(F.col("vessel_code") == vessel)), fleet.LABEL, PREDICTION).first()["rmse"]
                errors.append(error)
            report.append((depth, vessel, n_train, n_test, error))
        if errors:
            means[depth] = sum(errors) / len(errors)
    chosen = min(means, key=means.get) if means else GBT_PARAMS["maxDepth"]
    if sizes:
        fit_speed_model(rows, maxDepth=chosen).save(spark, path or model_path(spark, data_dir, "speed-model-tuned"))
    return spark.createDataFrame([(*r, r[0] == chosen) for r in report],
                                 "max_depth long, vessel_code long, n_train long, n_test long, rmse double, chosen boolean")

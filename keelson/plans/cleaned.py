"""The fully cleaned feature table and the speed model trained on it.

Cleaning order: prune, clip to the valid ranges, fill gaps per vessel, collapse
sensor banks, standardise the features with the training vessels' statistics,
and zero-fill last (zero-filling earlier would hide gaps, and clipping after it
would lift the zeros to the lower bounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import with_channel_map
from keelson.operators.banks import collapse_banks
from keelson.operators.clean import clip, gap_fill, zero_fill
from keelson.operators.regression import PREDICTION, SpeedModel, fit_speed_model
from keelson.operators.evaluate import rmse
from keelson.operators.scale import channel_stats, standardize
from keelson.plans.cleaning import engine_bucket_plan, engine_ranges
from keelson.plans.modelling import model_path
from keelson.plans.tables import KEY, aligned_table, scoring_rows
from keelson.sources import storage
from keelson.sources.predictions import write_predictions
from keelson.sources.workspace import materialize, scratch_path

CLEANING = {"prune": True, "clip": True, "gap_fill": True, "collapse_banks": "skip_missing",
            "standardize": "training_statistics", "fill_value": 0.0}


def without_gaps(rows: DataFrame, ranges: dict, buckets=None) -> DataFrame:
    """Aligned rows clipped to ``ranges``, filled per vessel and with banks collapsed; no row depends on another vessel's."""
    channels = [c for c in rows.columns if c not in KEY]
    return collapse_banks(gap_fill(clip(rows, ranges), channels, buckets=buckets), skip_missing=True)


def cleaned_unscaled(spark: SparkSession, data_dir: str, vessels=None) -> DataFrame:
    """Aligned, pruned rows of ``vessels`` (default: all), clipped, gap-filled and with banks collapsed."""
    rows = aligned_table(spark, data_dir, vessels=vessels)
    ranges = engine_ranges(spark, data_dir, [c for c in rows.columns if c not in KEY])
    return without_gaps(rows, ranges, engine_bucket_plan(spark, data_dir))


def scale_features(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace every feature by its z-score under ``stats``; the label is left as it is."""
    features = [c for c in df.columns if c not in KEY and c != fleet.LABEL]
    scaled, _ = standardize(df, features, stats=stats)
    return scaled.select(*KEY, *[F.col(f"{c}_norm").alias(c) for c in features], fleet.LABEL)


def cleaned_table(spark: SparkSession, data_dir: str, vessels=None):
    """(cleaned rows of ``vessels``, by default of all, one-row training statistics); the training vessels must be among them."""
    base = materialize(cleaned_unscaled(spark, data_dir, vessels), "cleaned-unscaled")
    features = [c for c in base.columns if c not in KEY and c != fleet.LABEL]
    stats = channel_stats(base.where(F.col(fleet.ENTITY).isin(fleet.TRAINING_VESSELS)), features)
    stats = spark.createDataFrame([stats.first()], stats.schema)
    return zero_fill(scale_features(base, stats)), stats


def cleaned_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vessel's aligned rows with all optional cleaning applied, channels packed."""
    rows, _ = cleaned_table(spark, data_dir)
    return with_channel_map(rows, KEY)


def train_job_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the speed model on the cleaned training rows; store cleaning and scaling beside it."""
    train, stats = cleaned_table(spark, data_dir, fleet.TRAINING_VESSELS)
    features = [c for c in train.columns if c not in KEY and c != fleet.LABEL]
    options = {"cleaning": CLEANING, "scaling": stats.first().asDict(), "ranges": engine_ranges(spark, data_dir, fleet.aligned_channels())}
    model = fit_speed_model(train, features=features, options=options)
    model.save(spark, model_path(spark, data_dir, "speed-model-cleaned"))
    return rmse(model.transform(train), fleet.LABEL, PREDICTION).select(
        F.lit("train_cleaned").alias("split"), F.col("n_rows").cast("long"), "rmse")


def saved_cleaned_model(spark: SparkSession, data_dir: str) -> SpeedModel:
    """The model trained on cleaned rows, trained first if none with its valid ranges has been saved."""
    path = model_path(spark, data_dir, "speed-model-cleaned")
    if storage.exists(spark, f"{path}/spec/_SUCCESS") and "ranges" in (model := SpeedModel.load(spark, path)).options:
        return model
    train_job_cleaned(spark, data_dir)
    return SpeedModel.load(spark, path)


def score_cleaned(model: SpeedModel, rows: DataFrame) -> DataFrame:
    """Key, label as received and ``predictions`` of aligned rows, cleaned by what is stored beside the model.

    Ranges and scaling statistics are those of the training rows.  The label takes no part in the cleaning,
    and gaps are filled within a vessel, so neither labels nor other vessels change a prediction.
    """
    spark = rows.sparkSession
    features = [c for c in fleet.aligned_channels() if c != fleet.LABEL]
    ranges = {c: tuple(bounds) for c, bounds in model.options["ranges"].items()}
    scaling = model.options["scaling"]
    stats = spark.createDataFrame([tuple(scaling.values())], ", ".join(f"`{c}` double" for c in scaling))
    rows = materialize(rows.select(*KEY, *features, fleet.LABEL), "rows-to-score")
    scaled, _ = standardize(without_gaps(rows.drop(fleet.LABEL), ranges), model.features, stats=stats)
    cleaned = zero_fill(scaled.select(*KEY, *[F.col(f"{c}_norm").alias(c) for c in model.features]))
    return rows.select(*KEY, fleet.LABEL).join(model.transform(cleaned), KEY)


def score_job_cleaned(spark: SparkSession, data_dir: str, path: str | None = None, vessels=fleet.SCORED_VESSELS, period: bool | tuple = True) -> DataFrame:
    """Score ``vessels`` with the model trained on cleaned rows and write the predictions under ``path``, which must not exist."""
    path = path or scratch_path(spark, "cleaned-predictions")
    if storage.exists(spark, path):
        raise FileExistsError(path)
    scored = score_cleaned(saved_cleaned_model(spark, data_dir), scoring_rows(spark, data_dir, vessels, period))
    return write_predictions(scored, path)

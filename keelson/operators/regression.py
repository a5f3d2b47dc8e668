"""The speed model: gradient-boosted regression trees over the aligned channels.

A fitted model is a Spark ML ``PipelineModel`` (feature assembler and trees)
plus a small spec: the feature list, the label, the fill rule and any cleaning
options and scaling statistics used to build its training table.  Both are
saved in one folder.  Features are bound by name, so a label column or a
different column order at scoring time never shifts a feature.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import fleet
from keelson.operators.clean import zero_fill

PREDICTION = "predictions"
FEATURES = "features"

# Tree settings: squared loss, 20 rounds, depth at most 5, learning rate 0.1,
# every row and every feature in each round.  A leaf holds at least a tenth of the
# rows, so no split follows the habits of a few readings of the training vessels.
GBT_PARAMS = dict(lossType="squared", maxIter=20, maxDepth=5, stepSize=0.1,
                  subsamplingRate=1.0, featureSubsetStrategy="all", maxBins=32,
                  minWeightFractionPerNode=0.1)

#: Training rows that a task holds at most; a row takes about 1.5 KB there.
ROWS_PER_TASK = 50_000


def in_even_parts(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt out so that no task holds more than ``rows_per_task`` rows; a small table stays as it is.

    Files of training rows are far smaller than the rows in memory, so Spark's splits by file size are too large.
    """
    n = df.count()
    if n <= rows_per_task:
        return df
    return df.repartition(max(math.ceil(n / rows_per_task), df.sparkSession.sparkContext.defaultParallelism))


def assembler(features) -> VectorAssembler:
    """Pack features into one vector; a null becomes NaN and the row is kept."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="keep")


def assemble_features(df: DataFrame, features, as_array: bool = True) -> DataFrame:
    """Add the packed feature vector (as an array of doubles when ``as_array``)."""
    out = assembler(features).transform(df)
    if as_array:
        out = out.withColumn(FEATURES, vector_to_array(F.col(FEATURES)))
    return out


@dataclass
class SpeedModel:
    pipeline: PipelineModel
    features: list
    label: str = fleet.LABEL
    fill_value: float = 0.0
    options: dict = field(default_factory=dict)
    settings: dict = field(default_factory=dict)

    @property
    def trees(self):
        return self.pipeline.stages[-1]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the fill rule to the features (and the label when present)."""
        cols = [c for c in [*self.features, self.label] if c in df.columns]
        return zero_fill(df, cols) if self.fill_value == 0.0 else df.fillna(self.fill_value, subset=cols)

    def transform(self, df: DataFrame, keep=None, prediction: str = PREDICTION) -> DataFrame:
        """Predict for every row; returns ``keep`` columns (default: key and label if present)."""
        if keep is None:
            keep = [c for c in [*fleet.KEY, self.label] if c in df.columns]
        scored = self.pipeline.transform(self.prepare(df))
        return scored.select(*keep, F.col(PREDICTION).alias(prediction))

    def spec(self) -> dict:
        return {"features": list(self.features), "label": self.label,
                "fill_value": self.fill_value, "options": self.options, "settings": self.settings}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write pipeline and spec under ``path``, replacing an earlier model there."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spec = spark.createDataFrame([(json.dumps(self.spec()),)], "spec string")
        spec.coalesce(1).write.mode("overwrite").text(f"{path}/spec")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpeedModel":
        pipeline = PipelineModel.load(f"{path}/pipeline")
        spec = json.loads(spark.read.text(f"{path}/spec").first()[0])
        return cls(pipeline, spec["features"], spec["label"], spec["fill_value"], spec.get("options", {}), spec.get("settings", {}))

    def feature_importances(self, spark: SparkSession) -> DataFrame:
        """Each feature's share of the total split gain of the trees."""
        imp = self.trees.featureImportances.toArray().tolist()
        rows = [(f, float(v)) for f, v in zip(self.features, imp)]
        return spark.createDataFrame(rows, "feature string, importance double")


def fit_speed_model(df: DataFrame, features=None, label: str = fleet.LABEL, seed: int = 42,
                    options: dict | None = None, **params) -> SpeedModel:
    """Fit the trees on ``df`` after the fill rule; the training rows are kept during the fit."""
    features = fleet.model_features() if features is None else list(features)
    settings = {**GBT_PARAMS, **params}
    gbt = GBTRegressor(featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION, seed=seed, **settings)
    model = SpeedModel(None, features, label, 0.0, dict(options or {}), {**settings, "seed": seed})
    rows = model.prepare(in_even_parts(df.select(*[c for c in [*fleet.KEY, *features, label] if c in df.columns])))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model.pipeline = Pipeline(stages=[assembler(features), gbt]).fit(rows)
    finally:
        rows.unpersist()
    return model

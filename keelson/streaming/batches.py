"""Tables appended to one micro-batch at a time, replay-safe.

Each micro-batch writes its rows to its own ``_batch=<id>`` folder, replacing
whatever an interrupted earlier attempt of the same batch left there.  Readers
of "what is stored so far" only look at batches before the current one, so a
replayed batch sees exactly what it saw the first time: no row is lost or
repeated after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources import storage

BATCH = "_batch"


class BatchTable:
    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int, sort_by=None) -> None:
        """Write one batch; ``sort_by`` orders rows within each file so Parquet
        row-group statistics stay tight and later range filters skip them."""
        out = df.select(*self.schema.fieldNames())
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None, with_batch: bool = False) -> DataFrame:
        """Rows of committed batches (only those before ``before`` when given)."""
        full = T.StructType(list(self.schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
        if not storage.exists(spark, self.path):
            df = spark.createDataFrame([], full)
        else:
            df = spark.read.schema(full).parquet(self.path)
        if before is not None:
            df = df.where(F.col(BATCH) < F.lit(before))
        return df if with_batch else df.drop(BATCH)

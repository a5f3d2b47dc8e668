"""One table per vessel: the layout in which vessels deliver their feeds.

A fleet table is the per-vessel tables stacked by column name.  Writing is one
partitioned job; reading is one multi-path scan, so the plan does not grow with
the number of vessels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import fleet

_PART = "_vessel"


def write_per_vessel(df: DataFrame, root: str, entity: str = fleet.ENTITY) -> str:
    """Write one Parquet table per vessel under ``root``; returns the glob naming them all.

    The vessel code stays a data column in every table; a copy is the folder name.
    Rows are range-partitioned on (vessel, time) first: each task writes one or
    a few vessels' folders, and a busy vessel is still spread over many tasks
    (hashing by vessel alone would give it a single task).
    """
    (df.withColumn(_PART, F.col(entity))
       .repartitionByRange(F.col(entity), F.col(fleet.TIME))
       .write.mode("errorifexists").partitionBy(_PART).parquet(root))
    return f"{root.rstrip('/')}/{_PART}=*"


def read_per_vessel(spark: SparkSession, paths, schema) -> DataFrame:
    """Stack per-vessel tables by column name with a declared schema (UNION ALL)."""
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.schema(schema).parquet(*paths)
    return df.select(*schema.fieldNames())

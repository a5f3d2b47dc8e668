"""Reading the raw feeds and the channel-range table.

Schemas are declared, never inferred, so a file whose columns drift fails at the
scan instead of silently changing the feature order.  All vessels are read in one
scan; filters on the vessel key and reading time reach the Parquet reader as
pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson import fleet

RANGES_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType(), True),
    T.StructField("low", T.DoubleType(), True),
    T.StructField("high", T.DoubleType(), True),
])


def table_path(data_dir: str, table: str) -> str:
    """Location of one table in a data folder of single-file Parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_engine_feed(spark: SparkSession, path: str, with_arrival: bool = False) -> DataFrame:
    """The engine feed with its declared 102-column schema.

    ``with_arrival`` adds ``_file`` and ``_row`` (the Parquet row index) so that
    callers can order rows as they were received.
    """
    df = spark.read.schema(fleet.ENGINE_SCHEMA).parquet(path)
    return _arrival(df) if with_arrival else df


def read_voyage_feed(spark: SparkSession, path: str, widen_key: bool = True,
                     with_arrival: bool = False) -> DataFrame:
    """The voyage feed with its declared 40-column schema.

    The voyage system stores the vessel code as int; ``widen_key`` casts it to
    long right at the scan, so both feeds hash the key identically and a join
    can reuse the partitioning of each feed's deduplication.
    """
    df = spark.read.schema(fleet.VOYAGE_SCHEMA).parquet(path)
    if with_arrival:
        df = _arrival(df)
    if widen_key:
        df = df.withColumn(fleet.ENTITY, F.col(fleet.ENTITY).cast("long"))
    return df


def read_channel_ranges(spark: SparkSession, path: str) -> DataFrame:
    """``channel, low, high``: the valid range of each ranged channel."""
    return spark.read.schema(RANGES_SCHEMA).parquet(path)


def _arrival(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "_file": F.col("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    })


def engine_feed(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return read_engine_feed(spark, table_path(data_dir, fleet.ENGINE_TABLE), **kw)


def voyage_feed(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return read_voyage_feed(spark, table_path(data_dir, fleet.VOYAGE_TABLE), **kw)


def channel_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_channel_ranges(spark, table_path(data_dir, fleet.RANGES_TABLE))

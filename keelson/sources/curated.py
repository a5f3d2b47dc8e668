"""Curated tables: typed, deduplicated, windowed feeds partitioned by vessel.

A curated table is a folder of numbered versions.  Each publication writes a new
one, and readers take the latest whose write has committed (Spark then adds a
``_SUCCESS`` file), so they see either the old table or the new one, never a
partial write.  Earlier versions stay for readers that are still at work on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson import fleet
from keelson.operators.dedup import keep_least, keep_least_of_repeated
from keelson.operators.joins import attach_small
from keelson.sources import storage


def publish(df: DataFrame, path: str, partition_by=(fleet.ENTITY,)) -> None:
    """Write ``df`` as the next version of the table at ``path``; it may read the present one."""
    versions = storage.committed(df.sparkSession, path)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{path}/version-{number:08d}-{uuid.uuid4().hex[:8]}")


def read_curated(spark: SparkSession, path: str, schema) -> DataFrame:
    """The latest version of a curated table with its declared schema (the vessel folder keeps the key's type)."""
    latest = storage.committed(spark, path)[-1]
    return spark.read.schema(schema).parquet(f"{path}/{latest}").select(*schema.fieldNames())


def merge_by_key(stored: DataFrame, batch: DataFrame, key=fleet.KEY, batch_keys: DataFrame | None = None) -> DataFrame:
    """Upsert: ``batch`` rows replace stored rows with the same key; new keys are inserted.

    ``batch`` must hold one row per key.  Stored rows whose key the batch does not
    touch pass through; the anti join and the union keep every other row whole.
    The keys to replace are found first, from the key columns alone, so that stored
    rows are not shuffled for a few replacements.  ``batch_keys`` has the same keys
    where they can be had without choosing the batch's rows.  Merging the same
    batch again gives the same table.
    """
    key = list(key)
    replaced = stored.select(*key).join((batch if batch_keys is None else batch_keys).select(*key), on=key, how="left_semi")
    kept = attach_small(stored, replaced, on=key, how="left_anti").select(*stored.columns)
    return kept.unionByName(batch.select(*stored.columns))


def upsert(spark: SparkSession, path: str, batch: DataFrame, schema, key=fleet.KEY) -> DataFrame:
    """Merge ``batch`` into the curated table at ``path`` (created when missing) and return it."""
    batch = keep_least(batch, key, order=[c for c in schema.fieldNames() if c not in key])
    if storage.committed(spark, path):
        merged = merge_by_key(read_curated(spark, path, schema), batch, key)
    else:
        merged = batch.select(*schema.fieldNames())
    publish(merged.repartitionByRange(*key), path)
    return read_curated(spark, path, schema)


def merge_partitions(spark: SparkSession, path: str, batch: DataFrame, schema, key=fleet.KEY) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` (created when missing), rewriting only the vessels' months it touches.

    For tables too large to write anew with every delivery, as :func:`upsert` does.  Of batch rows that share
    a key the least survives.  Each touched folder is replaced once all new rows are written; a merge
    that breaks off between two folders is completed by merging the same batch again.

    Everything looked up before the write comes from the key columns.  Rows are then dealt out by
    folder, which, unlike ranges of keys, needs no trial run over the merged rows; adaptive execution
    splits folders that are too large for a task and joins small ones.
    """
    vessel, time = key
    delivered = batch.select(*schema.fieldNames()).withColumns(_folders(vessel, time))
    batch = keep_least_of_repeated(delivered, key, order=[c for c in schema.fieldNames() if c not in key])
    if storage.exists(spark, path):
        touched = delivered.select("_vessel", "_month").distinct().persist()
        months = touched.agg(F.min("_month"), F.max("_month")).first()
        stored = _read_folders(spark, path, schema).where(F.col("_month").between(*months))
        stored = attach_small(stored, touched, on=["_vessel", "_month"], how="left_semi").select(*batch.columns)
        batch = merge_by_key(stored, batch, key, batch_keys=delivered.select(*key).distinct())
    (batch.hint("rebalance", "_vessel", "_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_vessel", "_month").parquet(path))
    return _read_folders(spark, path, schema).select(*schema.fieldNames())


def _folders(vessel: str, time: str) -> dict:
    """The vessel and the month (of UTC, such as 201702) whose folder holds a row."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    return {"_vessel": F.col(vessel), "_month": F.year(day) * 100 + F.month(day)}


def _read_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("_vessel", T.LongType()), T.StructField("_month", T.IntegerType())])).parquet(path)


def first_half_flag(df: DataFrame, order=("_file", "_row")) -> DataFrame:
    """Mark rows in the first floor(n/2) positions of file order (``_first`` true).

    Rows carry their file and row index, so the split needs no shuffle: one
    count, then a comparison of each row's global position, which is its index
    plus the row counts of the files before it.
    """
    counts = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.orderBy("_file").collect()
    total = sum(r["_n"] for r in ordered)
    offsets, acc = [], 0
    for r in ordered:
        offsets.append((r["_file"], acc))
        acc += r["_n"]
    offset_df = df.sparkSession.createDataFrame(offsets, "_file string, _offset long")
    out = df.join(offset_df, on="_file", how="left")
    return out.withColumn("_first", (F.col("_offset") + F.col("_row")) < F.lit(total // 2)).drop("_offset")

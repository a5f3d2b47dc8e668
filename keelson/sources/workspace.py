"""Where jobs keep their working tables, model folders and stream progress.

The folder is the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  A local session without one gets a fresh temporary
folder; a cluster session without one is an error, because a machine-local
folder would not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for working tables")
        root = tempfile.mkdtemp(prefix="keelson-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{shared_root(spark)}/keelson/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder that later runs find again, e.g. the model trained on one data folder."""
    tag = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/keelson/{name}-{tag}"


def materialize(df, name: str = "materialized"):
    """Write ``df`` as a Parquet table in the shared working folder and continue from it.

    Multi-pass operators (statistics first, then a pass that uses them) read
    their narrow input several times; writing it once means the raw feed is
    scanned and deduplicated once, and the written table survives the loss of
    any executor.  The table is computed in a single job and stored columnar.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Small file-system operations on any Hadoop path (local, HDFS, object stores).

Used for existence checks and to tell finished output folders from half-written ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables in a folder whose write has committed, in alphabetical order."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    folders = [f.getPath() for f in fs.listStatus(p)]
    return sorted(f.getName() for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def full_uri(spark: SparkSession, path: str) -> str:
    """The path with the scheme of its file system; one without a scheme lies on Spark's default file system."""
    fs, p, _ = _fs(spark, path)
    uri = fs.makeQualified(p).toString()
    return uri if "://" in uri else uri.replace(":", "://", 1)

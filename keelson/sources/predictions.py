"""Writing prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelson import fleet


def write_predictions(df: DataFrame, path: str, partition_by=(fleet.ENTITY,), mode: str = "errorifexists",
                      order_by=fleet.KEY) -> DataFrame:
    """Write predictions as Parquet partitioned by vessel and return the table read back.

    The default mode refuses to write when ``path`` already exists, leaving the
    earlier output intact.  The table is read back with the written schema, so
    the partition column keeps its type instead of being inferred from folder
    names.  Rows are range-partitioned on ``order_by`` first, so each task
    writes one or a few vessel folders and a busy vessel is still spread over
    many tasks.
    """
    if order_by:
        df = df.repartitionByRange(*order_by)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

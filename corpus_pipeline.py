"""From raw documents to a training mix.

Toxic documents go, one document of each group of near duplicates stays, long
passages that several documents share are cut out, documents that hold benchmark
items go, and the sources are mixed to their target weights.  Every stage works
on what the one before it left.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import decontamination, mixing, shingles, suffixes, toxicity
from keelson.llm.texts import small_batches
from keelson.operators.joins import attach_small
from keelson.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score below 0.5; the model learns from the labels of these documents."""
    small_batches(spark, 4)
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(docs.columns)


def with_places(docs: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_line``, which tell the rows of a stored table apart; other rows are stored first."""
    try:
        return docs.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_line": F.col("_metadata.row_index")})
    except AnalysisException:  # not read from files
        return with_places(materialize(docs, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the least id, or any of those that share it.

    Rows are told apart by their place in the stored table, so ids may be null or used again; a null id
    counts as the greatest.  Documents without words belong to no group and stay.
    """
    rows = with_places(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_file", "_line")
    groups = shingles.near_duplicate_groups(rows.select(key.alias("doc_id"), "text"))
    firsts = groups.where("doc_id._file = component_id._file and doc_id._line = component_id._line").select("doc_id._file", "doc_id._line")
    return attach_small(rows, firsts, on=["_file", "_line"], how="left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages of 200 bytes or more that occur elsewhere; those with no words left go."""
    cut = suffixes.remove_passages(docs)
    size = F.col("text").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where((F.col("n_removed") == 0) | size).withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, and ``copies``: how many times each goes into it."""
    mixed = mixing.mix(docs, whole_rows=True).where("taken > 0")
    return mixed.select("row.*", (F.col("taken") / F.col("size")).cast("int").alias("copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""How five quality filters interact: what each removes, alone, in every order, and in all orders on average.

A corpus is read as a stream of files.  Each document is reduced to the filters it fails, and the
documents of a part of the corpus are counted by the set of filters that they fail.  These few counters
are all that the report needs, whatever the order of the filters.

Whether a text repeats one of a smaller id depends on documents that may arrive later.  So the least id
of every text is kept as state.  When a smaller one arrives, the document that was the first until then
turns into a copy: its earlier count is taken back and it is counted again with that failure.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.sources.workspace import scratch_path
from keelson.streaming.batches import BatchTable

#: A: few words, B: few distinct words, C: many capitals, D: unusual marks, E: a copy.
FILTERS = "ABCDE"
COPY, GOOD, TOXIC = 16, 32, 64
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
CONTINUED = bytes(range(0x80, 0xC0))
#: Texts that share one state: one at a time would cost far more to hand over than to compare.
TOGETHER = 64
COUNTS = T.StructType([T.StructField("part", T.StringType()), T.StructField("failed", T.IntegerType()), T.StructField("n", T.LongType())])
#: The least ids are kept on disk, not in memory, without reserving space for each partition in advance.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
               "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


def failures(text: bytes) -> int:
    """The filters that a text fails on its own, one bit each, in the order of ``FILTERS``."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 200) + 2 * (100 * len(set(words)) < 50 * len(words)) + 4 * (100 * capitals > 3 * len(text.translate(None, CONTINUED)))
            + 8 * (len(text.translate(None, MARKS)) < len(text)))


def read_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, part, digest, failed) of batches of (doc_id, part, text)."""
    for batch in batches:
        failed, digests = [], []
        for text in batch.column(2).cast(pa.binary()):
            text = text.as_py() or b""
            failed.append(failures(text))
            digests.append(hashlib.blake2b(text, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(failed, pa.int32())],
                                         names=["doc_id", "part", "digest", "failed"])


def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of equal text in a batch become a few counts, so a text that is copied without end stays little work.

    Those after the first are copies whatever else arrives: they are ``settled``, as are rows without an id.
    """
    for rows in frames:
        unnamed = rows.doc_id.isna()
        rows = rows.assign(doc_id=rows.doc_id.fillna(0).astype("int64"))
        later = ~unnamed & (rows.doc_id > rows.doc_id.where(~unnamed, float("inf")).groupby(rows.digest).transform("min"))
        rows = rows.assign(settled=unnamed | later, failed=(rows.failed + COPY * later).astype("int32"))
        rows.loc[rows.settled, "doc_id"] = 0
        yield rows.groupby(["digest", "doc_id", "settled", "part", "failed"], as_index=False, sort=False).size().rename(columns={"size": "n"})


def update_firsts(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters when documents arrive whose texts belong to one group.

    The state has, for each text of the group, its least id and what was counted under that id.
    """
    firsts: dict[bytes, tuple[int, Counter]] = {}
    if state.exists:
        for text, least, part, failed, n in zip(*state.get):
            firsts.setdefault(text, (least, Counter()))[1][part, failed] += n
    changes: Counter = Counter()
    for rows in frames:
        for text, doc_id, settled, part, failed, n in zip(*(rows[c].tolist() for c in ("digest", "doc_id", "settled", "part", "failed", "n"))):
            least, held = firsts.get(text, (doc_id, None))
            if settled:
                changes[part, failed] += n
            elif doc_id > least:
                changes[part, failed + COPY] += n
            else:
                if held is None or doc_id < least:
                    for (p, f), k in (held or {}).items():
                        changes[p, f] -= k
                        changes[p, f + COPY] += k
                    held = Counter()
                    firsts[text] = doc_id, held
                held[part, failed] += n
                changes[part, failed] += n
    entries = [(text, least, part, failed, n) for text, (least, held) in firsts.items() for (part, failed), n in held.items()]
    if entries:
        state.update(tuple(map(list, zip(*entries))))
    yield pd.DataFrame([(*cell, n) for cell, n in changes.items() if n], columns=["part", "failed", "n"])


def count_failures(documents: DataFrame, labels: DataFrame, root: str, groups: int) -> DataFrame:
    """(part, failed, n): documents by language and by the filters that they fail, from a stream of documents.

    ``failed`` has a bit for each filter, for good and for toxic documents.  Everything that has arrived is
    worked off in micro-batches; counters and progress are kept under ``root``, from where a later run goes on.
    Texts share state in ``groups`` groups, a number that stays the same for a ``root``.
    A document with several labels is good or toxic if any says so.
    """
    spark = documents.sparkSession
    known = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("toxic"))
    found = (documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
             .mapInArrow(read_failures, "doc_id long, part string, digest binary, failed int").join(known, "doc_id", "left")
             .select("digest", "doc_id", "part", (F.col("failed") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))).alias("failed"))
             .mapInPandas(combine, "digest binary, doc_id long, settled boolean, part string, failed int, n long"))
    changes = found.withColumn("group", F.pmod(F.xxhash64("digest"), F.lit(groups))).groupBy("group").applyInPandasWithState(
        update_firsts, COUNTS, "texts array<binary>, least array<long>, parts array<string>, failed array<int>, counts array<long>", "append", "NoTimeout")
    table = BatchTable(f"{root}/counters", COUNTS)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.groupBy("part", "failed").agg(F.sum("n").alias("n")), batch_id)

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = changes.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    return table.read(spark).groupBy("part", "failed").agg(F.sum("n").alias("n")).where("n <> 0")


def report(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, for every part; one row each, zeros included."""

    def documents(condition: Column, *labels: str) -> Column:
        return F.sum(F.when(condition, F.col(labels[0] if labels else "n")).otherwise(0))

    fails = F.concat(*[F.when(F.col("failed").bitwiseAND(1 << k) > 0, letter).otherwise("") for k, letter in enumerate(FILTERS)])
    by_failures = counts.groupBy("part", fails.alias("fails")).agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col("failed").bitwiseAND(bit) > 0, F.col("n")).otherwise(0)).alias(name) for bit, name in ((GOOD, "good"), (TOXIC, "toxic"))])
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (by_failures.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)")).withColumn("before", F.expr("substring(filter_order, 1, step - 1)")))
    here = F.contains("fails", "filter")
    earlier = F.expr("translate(before, fails, '') <> before")
    audited = steps.groupBy("part", "filter_order", "step", "filter").agg(
        documents(~here & ~earlier).alias("kept"), documents(here & ~earlier).alias("removed"), documents(here & earlier).alias("redundant"),
        documents(F.col("fails") == F.col("filter")).alias("unique_fails"), documents(here & ~earlier, "good").alias("good_lost"), documents(here & ~earlier, "toxic").alias("toxic_lost"))
    # Of each part and filter there are as many rows as orders.
    return audited.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit_filters(spark: SparkSession, data_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """The interaction of the filters in every language, over all documents.

    Null texts count as empty, null languages as ''.  Rows of one id and text are no copies of each other, nor is
    a row without an id of any.  An empty table gives no rows; other columns play no part.
    """
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    # A pattern also finds a table that is one file, which a stream does not take by its plain name.
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{data_dir}/documents.parque[t]")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return report(count_failures(stream, labels, scratch_path(spark, "filter-audit"), groups=docs.count() // TOGETHER + 1))

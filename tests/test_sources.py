"""Curated tables: atomic republish, upsert by key, per-vessel tables."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from keelson import fleet
from keelson.sources.curated import merge_by_key, merge_partitions, publish, read_curated, upsert
from keelson.sources.fleet_tables import read_per_vessel, write_per_vessel

T = datetime(2017, 1, 1, tzinfo=timezone.utc)
SCHEMA = "vessel_code long, datetime timestamp, a double"


def test_publish_replaces_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "curated")
    first = spark.createDataFrame([(5, T, 1.0), (6, T, 2.0)], SCHEMA)
    publish(first, path)
    second = spark.createDataFrame([(7, T, 3.0)], SCHEMA)
    publish(second, path)
    back = read_curated(spark, path, first.schema)
    assert [(r.vessel_code, r.a) for r in back.collect()] == [(7, 3.0)]
    assert os.listdir(tmp_path) == ["curated"]


def test_a_publication_that_broke_off_is_not_read(spark, tmp_path):
    path = str(tmp_path / "curated")
    publish(spark.createDataFrame([(5, T, 1.0)], SCHEMA), path)
    half = spark.createDataFrame([(6, T, 2.0)], SCHEMA)
    half.write.partitionBy("vessel_code").parquet(f"{path}/version-00000002-half")
    os.remove(f"{path}/version-00000002-half/_SUCCESS")
    assert [r.vessel_code for r in read_curated(spark, path, half.schema).collect()] == [5]


def test_upsert_leaves_few_files_and_the_earlier_version(spark, tmp_path):
    path = str(tmp_path / "curated")
    schema = spark.createDataFrame([], SCHEMA).schema
    for value in (1.0, 2.0):
        rows = [(v, T + timedelta(minutes=m), value) for v in range(6) for m in range(20)]
        merged = upsert(spark, path, spark.createDataFrame(rows, SCHEMA).repartition(8), schema)
    assert merged.count() == 120 and merged.agg(F.min("a")).first()[0] == 2.0
    versions = sorted(os.listdir(path))
    assert len(versions) == 2
    assert len(list((tmp_path / "curated" / versions[1]).glob("*/*.parquet"))) <= 6 + 8


def test_merging_rewrites_only_the_months_it_touches(spark, tmp_path):
    path = str(tmp_path / "readings")
    schema = spark.createDataFrame([], SCHEMA).schema
    stored = [(v, T + timedelta(days=d), 1.0) for v in (5, 6) for d in range(0, 90, 10)]
    merge_partitions(spark, path, spark.createDataFrame(stored, SCHEMA), schema)

    def files():
        return {str(f.relative_to(path)) for f in (tmp_path / "readings").glob("*/*/*.parquet")}

    before = files()
    batch = [(5, T + timedelta(days=40), 2.0), (5, T + timedelta(days=41), 3.0), (5, T + timedelta(days=41), 4.0), (7, T, 5.0)]
    want = {(v, t): a for v, t, a in stored} | {(5, T + timedelta(days=40)): 2.0, (5, T + timedelta(days=41)): 3.0, (7, T): 5.0}
    for _ in range(2):
        merged = merge_partitions(spark, path, spark.createDataFrame(batch, SCHEMA), schema)
        got = [((r.vessel_code, r.at), r.a) for r in merged.withColumn("at", F.unix_seconds("datetime")).collect()]
        assert len(got) == len(want) and dict(got) == {(v, int(t.timestamp())): a for (v, t), a in want.items()}
    assert {f.rsplit("/", 1)[0] for f in before - files()} == {"_vessel=5/_month=201702"}
    assert merge_partitions(spark, path, spark.createDataFrame([], SCHEMA), schema).count() == len(want)


def test_a_merge_looks_keys_up_before_it_reads_the_rows_of_its_batch(spark, tmp_path):
    path, schema = str(tmp_path / "readings"), spark.createDataFrame([], SCHEMA).schema
    stored = [(v, T + timedelta(hours=h), 1.0) for v in (5, 6) for h in range(500)]
    merge_partitions(spark, path, spark.createDataFrame(stored, SCHEMA), schema)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    # Half of the keys are stored, some come twice or with a null part, and one comes for a fifth of the rows.
    rows = [(v, T + timedelta(hours=h), float(h)) for v in (5, 7) for h in range(250, 350)] + [(5, T + timedelta(hours=300), None)] * 50
    rows += [(None, T, 1.0), (5, None, 1.0)]
    batch = spark.createDataFrame(rows, SCHEMA).mapInArrow(counted, SCHEMA).where("vessel_code is not null and datetime is not null")
    merged = merge_partitions(spark, path, batch, schema)
    assert seen.value <= 5 * len(rows)

    want = {(v, t): a for v, t, a in stored} | {(v, t): a for v, t, a in rows if v and t}
    got = merged.withColumn("at", F.unix_seconds("datetime")).collect()
    assert len(got) == len(want) and {(r.vessel_code, r.at): r.a for r in got} == {(v, int(t.timestamp())): a for (v, t), a in want.items()}


def test_merge_replaces_and_inserts_and_is_idempotent(spark):
    stored = spark.createDataFrame([(5, T, 1.0), (6, T, 2.0)], SCHEMA)
    batch = spark.createDataFrame([(6, T, 9.0), (7, T, 3.0)], SCHEMA)
    once = merge_by_key(stored, batch)
    twice = merge_by_key(once, batch)
    rows = sorted((r.vessel_code, r.a) for r in once.collect())
    assert rows == [(5, 1.0), (6, 9.0), (7, 3.0)]
    assert sorted((r.vessel_code, r.a) for r in twice.collect()) == rows


def test_per_vessel_tables_stack_back_to_the_feed(spark, tmp_path):
    df = spark.createDataFrame([(5, T, 1.0), (5, T, 1.0), (6, T, 2.0)], SCHEMA)
    glob = write_per_vessel(df, str(tmp_path / "fleet"))
    folders = sorted(n for n in os.listdir(tmp_path / "fleet") if n.startswith("_vessel="))
    assert folders == ["_vessel=5", "_vessel=6"]
    back = read_per_vessel(spark, glob, df.schema)
    assert back.count() == 3
    assert back.where(F.col(fleet.ENTITY) == 5).count() == 2


def test_a_merge_does_not_shuffle_the_stored_rows_it_keeps(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the batch were large
    try:
        stored, batch = (spark.createDataFrame([(v, T, 1.0) for v in vessels], SCHEMA) for vessels in ((5, 6), (6, 7)))
        merge_by_key(stored, batch).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out.split("InMemoryTableScan")[0]
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan

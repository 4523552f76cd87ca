"""Stored rows survive later writes, times keep no zone, and text survives CSV."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stackwork.functions import ctime_to_timestamp
from stackwork.operators import scores as sc
from stackwork.plans import sample_prep
from stackwork.sources.tables import read_table


def test_retried_cell_leaves_other_stored_rows(spark, data_dir, tmp_path):
    scores = read_table(spark, f"{data_dir}/sf0.001", "scores")
    run = scores.first()["run"]
    own = sc.upsert_scores(scores.where(F.col("run") == run))
    out = str(tmp_path / "scores")
    sc.write_upsert(own, out)
    before = spark.read.parquet(f"{out}/store").count()
    cell = own.store.where("model = 'svm' and level = 'outer' and bag = 0 and outer_fold = 1")
    retried = cell.withColumn("written_at", F.expr("written_at + interval 1 day")).withColumn("score", F.lit(0.25))
    assert retried.count() > 0
    sc.write_upsert(sc.upsert_scores(retried), out)
    stored = spark.read.parquet(f"{out}/store")
    assert stored.count() == before
    assert stored.where("score = 0.25 and model = 'svm'").count() >= retried.count()


def test_report_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = [("Sun Mar  9 02:30:00 2025",), ("Sun Mar 9 4:05:06 2025",), ("Sun Foo 9 04:05:06 2025",), ("",), (None,)]
        df = spark.createDataFrame(texts, "t string").select(ctime_to_timestamp(F.col("t")).cast("string").alias("t"))
        got = [r["t"] for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [str(dt.datetime(2025, 3, 9, 2, 30)), str(dt.datetime(2025, 3, 9, 4, 5, 6)), None, None, None]


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    texts = [" ab ", "", None, 'say "x"', "back\\slash", "two\nlines", "a,b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, t string")
    path = str(tmp_path / "csv")
    sample_prep.write_csv(df, path)
    back = {r["k"]: r["t"] for r in sample_prep.read_csv(spark, path, df.schema).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_a_larger_store_is_merged_by_more_tasks(spark, data_dir, monkeypatch):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "scores.parquet"))
    usual = sc.current_scores(rows)
    monkeypatch.setattr(sc, "TASK_ROWS", 1000)
    spread = sc.current_scores(rows)
    assert spread.rdd.getNumPartitions() == -(-rows.count() // 1000)
    assert spread.count() == usual.count() and spread.exceptAll(usual).isEmpty()


def _writes(spark, samples: int):
    return spark.range(samples).selectExpr(
        "concat('a_1_0101-100', id % 1) as run", "id as sn", "substr('svm', id % 1) as model", "substr('outer', id % 1) as level", "int(id % 1) as outer_fold", "nullif(int(id % 1), 0) as inner_fold", "int(id % 1) as bag",
        "id / 1000.0D as score", "1.0D as prediction", "1.0D as label", "timestamp_ntz'2025-01-01' as written_at")


def test_no_task_of_a_merge_gets_more_rows_than_planned(spark, monkeypatch):
    monkeypatch.setattr(sc, "TASK_ROWS", 200)
    merged = sc.current_scores(_writes(spark, 1000))
    assert merged.rdd.getNumPartitions() == 5 and merged.count() == 1000


def test_a_large_model_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sc, "WRITTEN_ROWS", 100)
    sc.write_upsert(sc.upsert_scores(_writes(spark, 1000)), str(tmp_path))
    assert len(list(tmp_path.glob("store/run=*/model=svm/*.parquet"))) > 5
    assert spark.read.parquet(f"{tmp_path}/store").count() == 1000


def test_a_very_large_store_is_shuffled_row_by_row(spark, monkeypatch):
    monkeypatch.setattr(sc, "TASK_ROWS", 2)
    merged = sc.current_scores(_writes(spark, 1000))
    assert merged.rdd.getNumPartitions() == 200 and merged.count() == 1000

"""Writers read back to what was written."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stackwork.operators import scores as sc
from stackwork.plans import run_reports, sample_prep, score_reports
from tests.oracle import normalized


def test_upsert_store_and_conflicts_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    result = sc.upsert_scores(spark.read.parquet(os.path.join(root, "scores.parquet")))
    out = str(tmp_path / "store")
    sc.write_upsert(result, out)
    back = spark.read.parquet(f"{out}/store").select(*result.store.columns)
    assert normalized(back.collect()) == normalized(result.store.collect())
    conflicts = spark.read.parquet(f"{out}/conflicts")
    assert conflicts.count() == result.conflicts.count() > 0
    # Applying the same batches again changes nothing.
    again = sc.upsert_scores(spark.read.parquet(os.path.join(root, "scores.parquet")).unionByName(
        spark.read.parquet(os.path.join(root, "scores.parquet"))))
    assert normalized(again.store.collect()) == normalized(result.store.collect())


def test_usage_and_failed_runs_written(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    failures = run_reports.write_job_usage(spark, root, str(tmp_path / "usage"))
    assert failures == run_reports.failed_runs(spark, root).count()
    usage = spark.read.parquet(str(tmp_path / "usage" / "usage"))
    assert usage.count() == run_reports.job_usage_report(spark, root).count()


def test_inventory_tsv_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    out = str(tmp_path / "inventory")
    run_reports.write_artifact_inventory(spark, root, out)
    back = spark.read.option("header", True).option("sep", "\t").csv(out)
    assert back.count() == run_reports.artifact_inventory(spark, root).count()


def test_sorted_listings_written_per_group(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    out = str(tmp_path / "listings")
    run_reports.write_sorted_listings(spark, root, out)
    groups = run_reports.disk_usage_report(spark, root).count()
    written = [d for d in os.listdir(out) if d.startswith("dataset=")]
    assert groups == 0 or written


def test_fetch_selected_runs_copies_final_results(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    finals = score_reports._finals(spark, root)
    scored_runs = finals.select("run").distinct()
    selected = run_reports.select_runs(spark, root).join(scored_runs, "run", "left_semi").limit(2)
    warehouse = str(tmp_path / "warehouse")
    for r in selected.collect():
        for o in range(5):
            finals.where((F.col("run") == r["run"]) & (F.col("outer_fold") == o)).write.parquet(
                f"{warehouse}/{r['run']}/finalResult{o}.parquet")
    out = str(tmp_path / "fetched")
    run_reports.fetch_selected_runs(spark, selected, warehouse, out)
    got = spark.read.parquet(out).select("run").distinct().collect()
    assert sorted(x["run"] for x in got) == sorted(r["run"] for r in selected.collect())


def test_validation_outputs_written(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    counts = sample_prep.run_validation(spark, root, str(tmp_path / "validation"))
    assert counts["quarantined"] > 0
    reasons = {r["reason"] for r in spark.read.parquet(str(tmp_path / "validation" / "quarantine")).collect()}
    assert reasons <= {"null_key", "duplicate_key", "bad_label", "bad_feature"}

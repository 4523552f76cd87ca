"""Run analytics against their reference SQL, plus golden and property checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stackwork.operators import runlogs
from stackwork.plans import run_reports as jobs
from stackwork.plans import run_reports_sql as ref
from tests.oracle import assert_matches_sql

CASES = {
    "job_durations": ref.JOB_DURATIONS_SQL,
    "memory_gb": ref.MEMORY_GB_SQL,
    "job_usage_report": ref.JOB_USAGE_REPORT_SQL,
    "job_outcomes": ref.JOB_OUTCOMES_SQL,
    "non_cpu_time": ref.NON_CPU_TIME_SQL,
    "unify_runs": ref.UNIFY_RUNS_SQL,
    "valid_runs": ref.VALID_RUNS_SQL,
    "time_profile": ref.TIME_PROFILE_SQL,
    "time_scaling_summary": ref.TIME_SCALING_SUMMARY_SQL,
    "memory_scaling_summary": ref.MEMORY_SCALING_SUMMARY_SQL,
    "speedup_by_cores": ref.SPEEDUP_BY_CORES_SQL,
    "model_names": ref.MODEL_NAMES_SQL,
    "artifact_inventory": ref.ARTIFACT_INVENTORY_SQL,
    "intermediate_disk": ref.INTERMEDIATE_DISK_SQL,
    "disk_usage_report": ref.DISK_USAGE_REPORT_SQL,
    "largest_files": ref.LARGEST_FILES_SQL,
    "disk_comparison": ref.DISK_COMPARISON_SQL,
    "run_completeness": ref.RUN_COMPLETENESS_SQL,
    "missing_outputs": ref.MISSING_OUTPUTS_SQL,
    "select_runs": ref.SELECT_RUNS_SQL,
    "phase_durations": ref.PHASE_DURATIONS_SQL,
    "run_cost_and_accuracy": ref.RUN_COST_AND_ACCURACY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, CASES[name])


def test_report_golden_case(spark):
    # A made-up scheduler report with a run across midnight.
    text = "\n".join([
        "Started at Thu Feb  8 23:50:00 2018",
        "Results reported on Fri Feb  9 00:10:00 2018",
        "Successfully completed.",
        "    CPU time :          4000.00 sec.",
        "    Max Memory :        2500 MB",
        "    Average Memory :    1250.50 MB",
    ])
    df = spark.createDataFrame([("d_x/r3/n4.stdout", text)], "path string, content string")
    row = runlogs.report_fields(df).first()
    assert (row["dataset"], row["run"], row["cores"], row["succeeded"]) == ("d_x", 3, 4, True)
    assert row["duration"] == 1200
    assert row["cpu"] == 4000.0
    assert row["max_mem_gb"] == 2.5 and row["avg_mem_gb"] == pytest.approx(1.2505)
    assert (5 * row["duration"] - row["cpu"]) == 2000


def test_year_rollover_and_crlf(spark):
    # Made-up report: CRLF line ends, a year boundary and memory in GB.
    text = "Started at Wed Dec 31 23:00:00 2025\r\nResults reported on Thu Jan  1 01:00:00 2026\r\n" \
           "Exited with exit code 1.\r\n    Max Memory :   2.5 GB\r\n    Average Memory : -\r\n"
    df = spark.createDataFrame([("a/r1/n2.stdout", text)], "path string, content string")
    row = runlogs.report_fields(df).first()
    assert row["duration"] == 7200 and row["succeeded"] is False
    assert row["max_mem_gb"] == 2.5 and row["avg_mem_gb"] is None and row["avemem"] == "-"


def test_file_name_golden_cases(spark):
    paths = [
        ("ds/r1/n16/validation-2.csv.gz", 10),
        ("ds/r1/n16/weka.classifiers.functions.SMO/validation-1-03-07.csv.gz", 20),
        ("ds/r1/n16/weka.classifiers.bayes.NaiveBayes/predictions-4-09.csv.gz", 30),
    ]
    df = spark.createDataFrame(paths, "path string, length bigint")
    rows = {r["filename"]: r for r in runlogs.artifact_rows(df).collect()}
    a = rows["validation-2.csv.gz"]
    assert (a["classifier"], a["method"], a["outerfold"], a["innerfold"], a["bagcount"]) == ("integrate", "validation", 2, None, None)
    b = rows["weka.classifiers.functions.SMO/validation-1-03-07.csv.gz"]
    assert (b["classifier"], b["outerfold"], b["innerfold"], b["bagcount"]) == ("svm", 1, 3, 7)
    c = rows["weka.classifiers.bayes.NaiveBayes/predictions-4-09.csv.gz"]
    assert (c["classifier"], c["outerfold"], c["innerfold"], c["bagcount"]) == ("NaiveBayes", 4, None, 9)


def test_bootstrap_interval_brackets_mean(spark, data_dir):
    rows = jobs.bootstrap_interval(spark, os.path.join(data_dir, "sf0.1")).collect()
    assert rows
    for r in rows:
        assert r["lower"] <= r["upper"]
        if r["n"] == 1:
            assert r["lower"] == pytest.approx(r["mean"]) and r["upper"] == pytest.approx(r["mean"])


def test_largest_files_with_small_buckets_matches_sql(spark, data_dir, monkeypatch):
    # Tiny buckets force the path that ranks a huge group in pieces.
    from stackwork.operators import ranking

    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    root = os.path.join(data_dir, "sf0.1")
    assert_matches_sql(jobs.largest_files(spark, root), root, ref.LARGEST_FILES_SQL)

"""Physical plans: no Python UDFs and nothing that funnels all rows into one partition."""

from __future__ import annotations

import os

import pytest

from stackwork.plans import run_reports, sample_prep, score_reports

JOBS = [
    (sample_prep, "validate_samples"), (sample_prep, "minmax_scale"), (sample_prep, "undersample_bags"),
    (sample_prep, "balance_classes_exact"), (sample_prep, "prepare_features"), (sample_prep, "fold_training_sets"),
    (score_reports, "upsert_scores"), (score_reports, "bag_vectors"), (score_reports, "meta_features"),
    (score_reports, "confusion_report"), (score_reports, "roc_curve"), (score_reports, "fmax"),
    (score_reports, "approx_roc_auc"), (score_reports, "score_leakage_audit"), (score_reports, "retry_duplicates"),
    (run_reports, "job_usage_report"), (run_reports, "artifact_inventory"), (run_reports, "largest_files"),
    (run_reports, "missing_outputs"), (run_reports, "phase_durations"), (run_reports, "time_scaling_summary"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_stays_in_the_jvm_and_partitioned(spark, data_dir, module, name):
    df = getattr(module, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan, plan

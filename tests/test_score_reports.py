"""Score-store reports against their reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from stackwork.plans import score_reports as jobs
from stackwork.plans import score_reports_sql as ref
from tests.oracle import assert_matches_sql

CASES = {
    "upsert_scores": ref.UPSERT_SCORES_SQL,
    "retry_duplicates": ref.RETRY_DUPLICATES_SQL,
    "outcome_tags": ref.OUTCOME_TAGS_SQL,
    "pooled_base_scores": ref.POOLED_BASE_SCORES_SQL,
    "bag_vectors": ref.BAG_VECTORS_SQL,
    "mean_bag_scores": ref.MEAN_BAG_SCORES_SQL,
    "meta_features": ref.META_FEATURES_SQL,
    "attach_labels": ref.ATTACH_LABELS_SQL,
    "confusion_report": ref.CONFUSION_REPORT_SQL,
    "base_model_report": ref.BASE_MODEL_REPORT_SQL,
    "roc_curve": ref.ROC_CURVE_SQL,
    "pr_curve": ref.PR_CURVE_SQL,
    "roc_auc": ref.ROC_AUC_SQL,
    "fmax": ref.FMAX_SQL,
    "fold_auc": ref.FOLD_AUC_SQL,
    "evaluate_run": ref.EVALUATE_RUN_SQL,
    "weighted_metrics": ref.WEIGHTED_METRICS_SQL,
    "approx_roc_auc": ref.APPROX_ROC_AUC_SQL,
    "ensemble_vs_base_auc": ref.ENSEMBLE_VS_BASE_AUC_SQL,
    "score_leakage_audit": ref.SCORE_LEAKAGE_AUDIT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    assert_matches_sql(df, root, CASES[name])


@pytest.mark.parametrize("name", ["roc_auc", "roc_curve", "fmax", "evaluate_run"])
def test_bucketed_running_counts_match_sql(spark, data_dir, monkeypatch, name):
    # Tiny buckets force the split path that guards against one huge group.
    from stackwork.operators import curves

    monkeypatch.setattr(curves, "ROWS_PER_BUCKET", 40)
    root = os.path.join(data_dir, "sf0.01")
    assert_matches_sql(getattr(jobs, name)(spark, root), root, CASES[name])


def test_weighted_metrics_merge_the_store_once(spark, data_dir):
    found = jobs.weighted_metrics(spark, os.path.join(data_dir, "sf0.001"))
    assert found.count() > 0 and found.inputFiles() == []  # all from the written counts

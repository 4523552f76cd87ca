"""Comparisons of learners, batch merges and run planning against brute-force versions."""

from __future__ import annotations

import os
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from stackwork.operators import runlogs
from stackwork.operators import scores as sc
from stackwork.plans import run_reports, sample_prep, score_reports

SCORES = ("run string, sn bigint, model string, level string, outer_fold int, inner_fold int, bag int,"
          " score double, prediction double, label double, written_at timestamp_ntz")


def auc(pairs):
    """Share of (positive, negative) pairs in which the positive scores higher, ties half."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    return sum((p > n) + (p == n) / 2 for p, n in product(pos, neg)) / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def store(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "odd", "scores.parquet"))
    return [r for r in sc.upsert_scores(rows).store.collect() if r.score is not None and r.label in (0, 1)]


def test_inner_folds_are_equally_large(spark, data_dir):
    folds = sample_prep.nested_kfold_assign(spark, os.path.join(data_dir, "odd"))
    sizes = folds.groupBy("dataset", "outer_fold").pivot("inner_fold", list(range(5))).count().na.fill(0).collect()
    assert sizes
    for r in sizes:
        assert max(r[2:]) - min(r[2:]) <= 1


def test_bag_count_curve(spark, data_dir, store):
    want = {}
    bags = {}
    for r in store:
        if r.level == "outer" and r.model != "stacker":
            bags.setdefault((r.run, r.model), {}).setdefault((r.outer_fold, r.sn, r.label), {})[r.bag] = r.score
    for key, samples in bags.items():
        whole = {s: b for s, b in samples.items() if set(range(10)) <= set(b)}
        for k in range(1, 11):
            if whole:
                pairs = [(round(sum(b[i] for i in range(k)) / k, 9), s[2]) for s, b in whole.items()]
                want[(*key, k)] = (len(pairs), auc(pairs))
    got = {(r.run, r.model, r.k): (r.n, r.auc) for r in score_reports.bag_count_curve(spark, os.path.join(data_dir, "odd")).collect()}
    assert got.keys() == want.keys() and want
    for key, (n, value) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(value, abs=1e-9)


def test_ranks_share_places_and_add_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    ranking = {r.model: r for r in score_reports.learner_ranking(spark, root).collect()}
    per_run = {}
    for r in score_reports.ensemble_vs_base_auc(spark, root).collect():
        per_run.setdefault(r.run, {"stacker": r.stacked_auc})[r.model] = r.base_auc
    whole = [m for m in per_run.values() if len(m) == 6 and None not in m.values()]
    assert sum(r.mean_rank for r in ranking.values()) == pytest.approx(21)
    for model, row in ranking.items():
        ranks = [1 + sum(round(v, 9) > round(m[model], 9) for v in m.values())
                 + (sum(round(v, 9) == round(m[model], 9) for v in m.values()) - 1) / 2 for m in whole]
        assert row.runs == len(whole)
        assert row.mean_rank == pytest.approx(np.mean(ranks))


def score_row(sn, score, hour, run="a_1_0101-1001", model="svm"):
    return (run, sn, model, "outer", 0, None, 0, score, 1.0, 1.0, datetime(2025, 1, 1, hour))


def test_batch_replaces_only_its_own_keys(spark, tmp_path):
    out = str(tmp_path)
    stored = [score_row(1, 0.1, 1), score_row(2, 0.2, 1), score_row(1, 0.5, 1, model="logistic"), score_row(6, 0.6, 1)]
    sc.write_upsert(sc.upsert_scores(spark.createDataFrame(stored, SCORES)), out)
    late = [score_row(2, 0.9, 2), score_row(3, 0.3, 2), score_row(3, 0.3, 2),
            score_row(6, 0.7, 2), score_row(6, 0.8, 2)]  # two different writes at one time
    batch = spark.createDataFrame(late, SCORES)

    def merged():
        return {(r.model, r.sn): (r.score, r.change) for r in sc.merge_batch(batch, out).collect()}

    assert merged() == {("svm", 1): (0.1, "kept"), ("svm", 2): (0.9, "replaced"), ("svm", 3): (0.3, "added"),
                        ("logistic", 1): (0.5, "kept")}
    again = merged()
    assert {k: v[0] for k, v in again.items()} == {("svm", 1): 0.1, ("svm", 2): 0.9, ("svm", 3): 0.3, ("logistic", 1): 0.5}
    assert {r.sn for r in spark.read.parquet(f"{out}/conflicts").collect()} == {6}


def test_failed_attempts_of_a_requeued_job(spark):
    # A made-up report of a job that ran out of memory, was requeued, and was stopped without a result.
    text = "\r\n".join([
        "Started at Mon Jun  2 23:00:00 2025", "TERM_MEMLIMIT: job killed after reaching the limit.",
        "Exited with exit code 137.", "Results reported on Tue Jun  3 01:00:00 2025",
        "Started at Tue Jun  3 02:00:00 2025", "Successfully completed.", "Results reported on Tue Jun  3 03:00:00 2025",
        "Started at Tue Jun  3 04:00:00 2025", "Exited with an unknown code."])
    rows = spark.createDataFrame([("pf_1/r3/n4.stdout", text), ("pf_1/r4/n4.stdout", "")], "path string, content string")
    assert [tuple(r) for r in runlogs.failed_attempts(rows).orderBy("attempt").collect()] == [
        ("pf_1", 3, 4, 1, 137, "TERM_MEMLIMIT", 8.0), ("pf_1", 3, 4, 3, None, None, None)]


def test_forecast_is_the_least_squares_fit(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    sizes = {r.dataset: r["size"] for r in runlogs.input_sizes(
        spark.read.parquet(f"{root}/output_files.parquet")).collect() if r["size"] > 0}
    runs = [r for r in run_reports.valid_runs(spark, root).collect() if r.elapsed and r.elapsed > 0 and r.dataset in sizes]
    got = run_reports.run_time_forecast(spark, root).collect()
    assert len(got) == 2 * 6 * len(sizes)
    for platform in ("hpc", "cluster"):
        mine = [r for r in runs if r.platform == platform]
        x = np.array([[1, np.log(sizes[r.dataset]), np.log(r.cores)] for r in mine])
        fit, _, rank, _ = np.linalg.lstsq(x, np.log([float(r.elapsed) for r in mine]), rcond=None)
        assert rank == 3
        for r in got:
            if r.platform == platform:
                assert r.predicted_s == pytest.approx(np.exp(fit @ [1, np.log(sizes[r.dataset]), np.log(r.cores)]), rel=1e-6)
                assert r.runs == sum((m.dataset, m.cores) == (r.dataset, r.cores) for m in mine)


def test_bootstrap_of_few_values_matches_resampling(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    column = {f"log_{m}": m for m in run_reports.TIME_MEASURES}
    values = {}
    for r in run_reports.time_profile(spark, root).collect():
        for c, m in column.items():
            if r[c] is not None:
                values.setdefault((r.platform, r.dataset, r.cores, m), []).append(r[c])
    draws = np.random.default_rng(5)
    for r in run_reports.bootstrap_interval(spark, root).collect():
        v = np.array(values[(r.platform, r.dataset, r.cores, r.measure)])
        assert r.n == len(v)
        means = draws.choice(v, (20000, len(v))).mean(axis=1)
        allowed = 0.25 * v.std(ddof=1) / len(v) ** 0.5 + 1e-9 if len(v) > 1 else 1e-12
        assert abs(r.lower - np.percentile(means, 2.5)) <= allowed
        assert abs(r.upper - np.percentile(means, 97.5)) <= allowed

"""Approximate and random reports against brute-force versions within their stated error."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwork.operators import scores as sc
from stackwork.plans import score_reports as jobs


def _current_scored(spark, root):
    return sc.scored(sc.current_scores(spark.read.parquet(os.path.join(root, "scores.parquet"))))


def test_deciles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = jobs.approx_score_quantiles(spark, root).collect()
    values = {}
    for r in _current_scored(spark, root).select("run", "model", "level", "score").collect():
        values.setdefault((r["run"], r["model"], r["level"]), []).append(r["score"])
    for r in got:
        xs = sorted(values[(r["run"], r["model"], r["level"])])
        n = len(xs)
        lo = sum(1 for x in xs if x < r["value"])
        hi = sum(1 for x in xs if x <= r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_keys_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = {(r["source"], r["grp"]): r["approx_keys"] for r in jobs.distinct_samples_approx(spark, root).collect()}
    samples = spark.read.parquet(os.path.join(root, "samples.parquet"))
    scores = spark.read.parquet(os.path.join(root, "scores.parquet"))
    exact = {("samples", r[0]): r[1] for r in samples.groupBy("dataset").agg(F.countDistinct("sn")).collect()}
    exact.update({("scores", r[0]): r[1] for r in scores.groupBy("run").agg(F.countDistinct("sn")).collect()})
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_binned_auc_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    exact = {(r["run"], r["model"], r["level"]): r["auc"] for r in jobs.roc_auc(spark, root).collect()}
    for r in jobs.approx_roc_auc(spark, root).collect():
        e = exact[(r["run"], r["model"], r["level"])]
        if e is None:
            assert r["auc_approx"] is None
        else:
            assert abs(r["auc_approx"] - e) <= r["bound"] + 1e-12


def _auc(scores, labels):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    diff = pos[:, None] - neg[None, :]
    return float(((diff > 0) + 0.5 * (diff == 0)).mean())


def test_bootstrap_auc_interval_near_exact_bootstrap(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["run"]: r for r in jobs.bootstrap_auc_interval(spark, root).collect()}
    finals = jobs._finals(spark, root).select("run", "score", "label").collect()
    rng = np.random.default_rng(3)
    by_run = {}
    for r in finals:
        by_run.setdefault(r["run"], []).append((r["score"], r["label"]))
    for run, rows in by_run.items():
        s = np.array([x for x, _ in rows])
        y = np.array([v for _, v in rows])
        aucs = []
        for _ in range(1000):
            idx = rng.integers(0, len(s), len(s))
            a = _auc(s[idx], y[idx])
            if a is not None:
                aucs.append(a)
        lower, upper = np.percentile(aucs, [2.5, 97.5])
        g = got[run]
        assert g["auc"] == pytest.approx(_auc(s, y), abs=1e-12)
        assert g["lower"] <= g["upper"]
        # Two independent bootstraps of 1000 resamples differ by Monte Carlo noise too.
        assert abs(g["lower"] - lower) < 0.04 and abs(g["upper"] - upper) < 0.04, (run, g, lower, upper)
        assert not math.isnan(g["lower"])

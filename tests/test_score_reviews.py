"""Reviews of stored runs against reference SQL and plain versions."""

from __future__ import annotations

import math
import os
import random
import statistics

import pytest

from stackwork.operators import curves
from stackwork.plans import score_reviews as jobs
from stackwork.plans import score_reviews_sql as ref
from tests.oracle import assert_matches_sql

CASES = {
    "tuned_decisions": ref.TUNED_DECISIONS_SQL,
    "suspect_labels": ref.SUSPECT_LABELS_SQL,
    "stale_runs": ref.STALE_RUNS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, CASES[name])


def plain_difference(rows):
    """Places of every row among the other class, one pair at a time."""
    shifts = {0: [], 1: []}
    for y, *own in rows:
        others = [r for r in rows if r[0] != y]
        if others:
            a, b = (sum((own[k] > o[k + 1]) == (y == 1) if own[k] != o[k + 1] else 0.5 for o in others) / len(others) for k in (0, 1))
            shifts[int(y)].append(a - b)
    pos, neg = (sum(r[0] == y for r in rows) for y in (1, 0))
    gain = statistics.mean(shifts[1]) if shifts[1] else None
    se = math.sqrt(statistics.variance(shifts[1]) / pos + statistics.variance(shifts[0]) / neg) if min(pos, neg) > 1 else None
    p = 2 * (1 - statistics.NormalDist().cdf(abs(gain / se))) if se is not None and se >= 1e-9 else None
    return pos, neg, gain, se, p


@pytest.mark.parametrize("bucket", [curves.ROWS_PER_BUCKET, 5])
def test_differences_equal_plain_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(curves, "ROWS_PER_BUCKET", bucket)
    draw, groups = random.Random(3), {}
    for name, size, share in (("mixed", 60, 0.3), ("few", 9, 0.5), ("same", 20, 0.5), ("single", 6, 0), ("lone", 5, None)):
        rows = []
        for i in range(size):
            y = float(i == 0 if share is None else draw.random() < share)
            a = round(draw.random() + y / 3, 1)
            rows.append((y, a, a if name == "same" else round(draw.random() + y / 5, 1)))
        groups[name] = rows
    table = spark.createDataFrame([(g, *r) for g, rows in groups.items() for r in rows], "run string, label double, a double, b double")
    got = {r["run"]: tuple(r)[1:] for r in jobs.auc_differences(table, ["run"]).collect()}
    assert set(got) == set(groups)
    for name, rows in groups.items():
        assert got[name] == tuple(v if v is None else pytest.approx(v, abs=2e-9) for v in plain_difference(rows)), name


def test_gain_has_one_row_per_run_and_learner(spark, data_dir):
    rows = jobs.stacking_gain_test(spark, os.path.join(data_dir, "sf0.01"))
    assert rows.columns == ["run", "model", "pos", "neg", "gain", "se", "p_value"]
    found = rows.collect()
    assert found and len({(r["run"], r["model"]) for r in found}) == len(found)
    assert all(r["p_value"] is None or 0 <= r["p_value"] <= 1 for r in found)

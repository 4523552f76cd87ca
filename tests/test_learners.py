"""Learners: the naive Bayes aggregate equals MLlib, joint linear fits equal
per-cell fits, and every learner finds planted signal."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from stackwork.operators import blocks, curves, learners

WIDTH = 9


def planted(spark, n=600, cells=2, seed=7, shift=0.3):
    """Made-up labeled rows: three features shift with the label, five are noise, one is constant."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1.0 if rng.random() < 0.2 else 0.0
        x = [min(1.0, max(0.0, rng.gauss(0.35 + shift * y, 0.15))) for _ in range(3)]
        x += [rng.random() for _ in range(5)] + [0.5]
        cell = i % cells
        rows.append((cell, i, x, y, "test" if rng.random() < 0.3 else "train"))
    return spark.createDataFrame(rows, "cell int, sn bigint, features array<double>, label double, role string")


@pytest.mark.parametrize("name", ["logistic", "svm"])
def test_joint_linear_fit_matches_per_cell(spark, name):
    # Overlapping classes, so the unpenalised optimum is finite and unique.
    data = planted(spark, n=1500, cells=3, shift=0.12)
    train, test = data.where("role = 'train'"), data.where("role = 'test'")
    learner = learners.LEARNERS[name]
    joint = learners.joint_linear_fit_score(train, test, ["cell"], ["cell"], learner, WIDTH)
    single = learners.fit_score(train, test, ["cell"], ["cell"], learner, WIDTH, parallelism=3)
    a = {r["sn"]: r["score"] for r in joint.collect()}
    b = {r["sn"]: r["score"] for r in single.collect()}
    assert a.keys() == b.keys()
    if name == "logistic":
        assert max(abs(a[k] - b[k]) for k in a) < 0.02
    auc_a = {r["cell"]: r["auc"] for r in curves.roc_auc(joint, ["cell"]).collect()}
    auc_b = {r["cell"]: r["auc"] for r in curves.roc_auc(single, ["cell"]).collect()}
    # The unpenalised hinge loss has no unique minimiser, so two solver
    # paths may stop at different equally good weights.
    tolerance = 0.03 if name == "logistic" else 0.06
    for c in auc_a:
        assert auc_a[c] == pytest.approx(auc_b[c], abs=tolerance)
        assert auc_a[c] > 0.7


def test_more_datasets_need_no_more_jobs(spark):
    one = planted(spark, n=300, cells=1).withColumn("dataset", F.lit("a"))
    four = one.drop("dataset").withColumn("dataset", F.explode(F.array(*map(F.lit, "abcd"))))

    def jobs(data):
        group = f"fits-{id(data)}"
        spark.sparkContext.setJobGroup(group, "linear fits")
        learners.linear_fit_score(data.where("role = 'train'"), data.where("role = 'test'"), ["dataset", "cell"], ["dataset", "cell"],
                                  learners.LEARNERS["logistic"], WIDTH)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(four) < 1.5 * jobs(one)


@pytest.mark.parametrize("name", ["randomForest", "decisiontree", "randomForest_mllib", "decisiontree_mllib", "logistic", "svm", "perceptron", "boostedTrees"])
def test_learner_finds_planted_signal(spark, name):
    data = planted(spark)
    scored = learners.fit_score_cells(data, ["cell"], learners.LEARNERS[name], WIDTH, parallelism=2)
    assert scored.count() == data.where("role = 'test'").count()
    for r in curves.roc_auc(scored, ["cell"]).collect():
        assert r["auc"] > 0.8, (name, r)


def test_gradient_descent_of_all_cells_equals_one_cell_in_numpy(spark):
    data = planted(spark, n=400, cells=3)
    data = data.where("cell < 2 or role = 'test'")  # the last cell has nothing to learn from
    scored = {r["sn"]: r["score"] for r in learners.sgd_logistic_score_cells(data, ["cell"], WIDTH, iterations=8, tolerance=0.0).collect()}
    rows = data.collect()
    for cell in (0, 1, 2):
        x, y = (np.array([v(r) for r in rows if r["cell"] == cell and r["role"] == "train"])
                for v in (lambda r: [*r["features"], 1.0], lambda r: r["label"]))
        w = np.zeros(WIDTH + 1)
        for i in range(1, 9 if len(x) else 1):
            w = w - (0.01 * w + x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(x)) / i ** 0.5
        for r in rows:
            if r["cell"] == cell and r["role"] == "test":
                assert scored.pop(r["sn"]) == pytest.approx(1 / (1 + np.exp(-np.dot(w, [*r["features"], 1.0]))), abs=1e-9)
    assert not scored


def test_decision_tree_decides_as_mllib(spark):
    # Few distinct values, so both place every bin edge alike. MLlib merges leaves of
    # one class afterwards, which changes shares but no decision.
    data = planted(spark, n=4000).withColumn(
        "features", F.transform("features", lambda x: F.round(x * 12) / 12)).withColumn("fv", array_to_vector("features"))
    train, test = data.where("role = 'train'"), data.where("role = 'test'")
    ours = {r["sn"]: r["prediction"] for r in learners.fit_score(
        train, test, ["cell"], ["cell"], learners.LEARNERS["decisiontree"], WIDTH).collect()}
    for cell in (0, 1):
        model = DecisionTreeClassifier(maxDepth=5, featuresCol="fv").fit(train.where(F.col("cell") == cell))
        theirs = model.transform(test.where(F.col("cell") == cell)).select("sn", "prediction").collect()
        assert sum(ours[r["sn"]] == r["prediction"] for r in theirs) >= 0.99 * len(theirs)


def test_forest_depends_on_neither_partitions_nor_other_cells(spark):
    data = planted(spark)

    def scores(rows):
        out = learners.fit_score_cells(rows, ["cell"], learners.LEARNERS["randomForest"], WIDTH)
        return {r["sn"]: r["score"] for r in out.where("cell = 0").collect()}

    assert scores(data.repartition(5)) == pytest.approx(scores(data.where("cell = 0").repartition(2)), abs=1e-12)


def test_naive_bayes_finds_planted_signal(spark):
    data = planted(spark)
    scored = learners.naive_bayes_fit_score(data.where("role = 'train'"), data.where("role = 'test'"),
                                            ["cell"], ["cell"], WIDTH)
    for r in curves.roc_auc(scored, ["cell"]).collect():
        assert r["auc"] > 0.8


def test_one_class_cell_gets_constant_score(spark):
    rows = [(0, i, [0.1 * (i % 5)] * 3, 0.0, "train") for i in range(10)] + [(0, 100, [0.2] * 3, 1.0, "test")]
    data = spark.createDataFrame(rows, "cell int, sn bigint, features array<double>, label double, role string")
    out = learners.fit_score_cells(data, ["cell"], learners.LEARNERS["logistic"], 3).collect()
    assert [(r["score"], r["prediction"]) for r in out] == [(0.0, 0.0)]


def test_a_small_fit_runs_in_one_task(spark):
    seen = []

    class Watched(LogisticRegression):
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    rows = spark.range(200).selectExpr("cast(id % 2 as int) as cell", "id as sn", "array(id % 7 * 1.0D, id % 5 * 1.0D) as features",
                                       "cast(id % 3 = 0 as double) as label").repartition(8)
    scored = learners.fit_score(rows, rows, ["cell"], ["cell"], learners.Learner("watched", lambda w: Watched(maxIter=3)), 2)
    assert scored.select("sn").distinct().count() == scored.count() == 200
    assert seen == [1, 1]


def test_a_logistic_fit_needs_few_passes(spark):
    data = planted(spark, n=1500, cells=3, shift=0.12).where("role = 'train'")
    packed = learners.pack(data, ["cell"], WIDTH)
    spark.sparkContext.setJobGroup("newton", "logistic fits")
    weights = learners.fit_linear(packed, False, 100, 1e-6)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("newton")) <= 10
    for fit, (cell,) in enumerate(packed.keys):
        rows = data.where(F.col("cell") == cell).collect()
        x, y = np.array([[*r["features"], 1.0] for r in rows]), np.array([r["label"] for r in rows])
        # no slope is left at the optimum
        assert np.abs(x.T @ (1 / (1 + np.exp(-x @ weights[fit])) - y)).max() / len(x) < 1e-4


@pytest.mark.parametrize("hinge", [False, True])
def test_fits_of_small_training_sets_share_one_job(spark, hinge):
    packed = learners.pack(planted(spark, n=1500, cells=3, shift=0.12).where("role = 'train'"), ["cell"], WIDTH)
    spark.sparkContext.setJobGroup(f"whole-{hinge}", "linear fits")
    assert np.abs(learners.fit_linear(packed, hinge, 100, 1e-3)).max(axis=1).min() > 0
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"whole-{hinge}")) == 1


@pytest.mark.parametrize("name", ["randomForest", "decisiontree", "logistic", "svm"])
def test_training_sets_in_several_blocks_give_the_same_scores(spark, monkeypatch, name):
    data = planted(spark, shift=0.12)
    fit = learners.linear_fit_score if name in ("logistic", "svm") else learners.fit_score

    def scores():
        out = fit(data.where("role = 'train'"), data.where("role = 'test'"), ["cell"], ["cell"], learners.LEARNERS[name], WIDTH)
        return {r["sn"]: r["score"] for r in out.collect()}

    whole = scores()
    sizes = sorted(r["count"] for r in data.where("role = 'train'").groupBy("cell").count().collect())
    monkeypatch.setattr(blocks, "WHOLE_ROWS", sizes[0])  # the other cell's rows are cut
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    assert sizes[0] < sizes[1] and scores() == pytest.approx(whole, abs=1e-6)

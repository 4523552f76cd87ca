"""Ensemble stages and cross-validation: coverage, no leakage, resume."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from stackwork.operators import learners
from stackwork.operators import samples as smp


def _valid_count(spark, root, dataset=None):
    valid = smp.valid_samples(spark.read.parquet(os.path.join(root, "samples.parquet")))
    if dataset:
        valid = valid.where(F.col("dataset") == dataset)
    return valid.count()


def test_linear_scores_do_not_depend_on_other_datasets(spark):
    draw = random.Random(2)
    rows = [(d, i, [x := draw.random(), draw.random()], float(x + draw.gauss(0, 0.4) > 0.5)) for d in ("a", "b", "c") for i in range(60)]
    table = spark.createDataFrame(rows, "dataset string, sn long, features array<double>, label double").withColumn("fold", F.lit(0))
    only = table.where("dataset = 'a'")
    cell, learner = ["dataset", "fold"], learners.LEARNERS["logistic"]
    train = table.where("dataset != 'c'")
    together = learners.linear_fit_score(train, table, cell, cell, learner, 2).collect()
    alone = {r["sn"]: r["score"] for r in learners.linear_fit_score(only, only, cell, cell, learner, 2).collect()}
    assert {r["sn"]: r["score"] for r in together if r["dataset"] == "a"} == pytest.approx(alone, abs=1e-9)
    assert {r["score"] for r in together if r["dataset"] == "c"} == {0.5} and len(together) == 180

"""Sample preparation jobs against their reference SQL and their stated properties."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from stackwork.plans import sample_prep as jobs
from stackwork.plans import sample_prep_sql as ref
from tests.oracle import assert_matches_sql

CASES = {
    "validate_samples": ref.VALIDATE_SAMPLES_SQL,
    "assemble_features": ref.ASSEMBLE_FEATURES_SQL,
    "class_balance": ref.CLASS_BALANCE_SQL,
    "minmax_scale": ref.MINMAX_SCALE_SQL,
    "kfold_assign": ref.KFOLD_ASSIGN_SQL,
    "nested_kfold_assign": ref.NESTED_KFOLD_ASSIGN_SQL,
    "stratified_split": ref.STRATIFIED_SPLIT_SQL,
    "undersample_bags": ref.UNDERSAMPLE_BAGS_SQL,
    "balance_classes_exact": ref.BALANCE_CLASSES_EXACT_SQL,
    "key_split": ref.KEY_SPLIT_SQL,
    "csv_round_trip": ref.CSV_ROUND_TRIP_SQL,
    "fold_training_sets": ref.FOLD_TRAINING_SETS_SQL,
    "prepare_features": ref.PREPARE_FEATURES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, CASES[name])


def test_fold_sizes_within_binomial_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    folds = jobs.kfold_assign(spark, root)
    sizes = folds.groupBy("dataset", "fold").count().collect()
    totals = {r["dataset"]: r["n"] for r in folds.groupBy("dataset").agg(F.count("*").alias("n")).collect()}
    for r in sizes:
        n = totals[r["dataset"]]
        assert abs(r["count"] - n / 5) <= 3 * math.sqrt(n * 0.2 * 0.8) + 1


def test_folds_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    a = jobs.kfold_assign(spark, root).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.kfold_assign(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)


def test_bags_hold_whole_minority_and_balance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    bags = jobs.undersample_bags(spark, root)
    balance = {r["dataset"]: r for r in jobs.class_balance(spark, root).collect()}
    per = bags.groupBy("dataset", "bag").agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")
    ).collect()
    for r in per:
        b = balance[r["dataset"]]
        small, large = min(b["pos"], b["neg"]), max(b["pos"], b["neg"])
        minority_pos = b["pos"] <= b["neg"]
        got_small = r["p"] if minority_pos else r["n"]
        got_large = r["n"] if minority_pos else r["p"]
        rate = small / large
        assert got_small == small
        assert abs(got_large - small) <= 3 * math.sqrt(large * rate * (1 - rate)) + 1


def test_exact_balance_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    kept = jobs.balance_classes_exact(spark, root).groupBy("dataset", "label").count().collect()
    balance = {r["dataset"]: r for r in jobs.class_balance(spark, root).collect()}
    for r in kept:
        b = balance[r["dataset"]]
        assert r["count"] == min(b["pos"], b["neg"])


def test_prepared_folds_refuse_overwrite_and_name_missing_class(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "prepared")
    try:
        jobs.write_prepared_folds(spark, root, out)
    except jobs.MissingClassError as err:
        assert "fold" in str(err)
    with pytest.raises(Exception):
        jobs.write_prepared_folds(spark, root, out)


def test_exact_balance_with_small_buckets_matches_sql(spark, data_dir, monkeypatch):
    # Tiny buckets force the cut to fall inside a bucket, the path used for huge classes.
    from stackwork.operators import sampling

    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", 3)
    root = os.path.join(data_dir, "sf0.1")
    assert_matches_sql(jobs.balance_classes_exact(spark, root), root, ref.BALANCE_CLASSES_EXACT_SQL)

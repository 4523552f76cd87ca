"""Second looks at stored runs: decisions, doubtful labels, the ensemble's gain, runs to repeat.

Each job takes ``(spark, root)`` and reads ``scores`` (one also ``samples``).
Scores are those of the merged store: one row per score key, from its latest
write.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stackwork.functions.text import parse_run_name
from stackwork.operators import curves
from stackwork.operators import samples as smp
from stackwork.operators import scores as sc
from stackwork.operators.joins import checkpointed, join_stats
from stackwork.sources.tables import read_table

# Means of scores are compared at this many decimals, so the order of summation doesn't matter.
DIGITS = 9
FOLD = ["run", "outer_fold"]
SAMPLE = ["run", "outer_fold", "sn", "label"]


# ------------------------------------------------------------------ decisions

def fold_thresholds(finals: DataFrame) -> DataFrame:
    """For each run and outer fold, the score with the largest F1 over the run's other folds.

    Of equally good scores the highest counts. Folds whose other folds hold no
    positive have no row.
    """
    folds = finals.groupBy("run").agg(F.collect_set("outer_fold").alias("folds"))
    others = join_stats(finals.select("run", "outer_fold", "score", "label"), folds, "run").select(
        "run", F.explode(F.array_except("folds", F.array("outer_fold"))).alias("outer_fold"), "score", "label")
    return curves.fmax(others, FOLD).select(*FOLD, "threshold")


def tuned_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Stacked scores as 0/1 decisions, each fold by the threshold that served best on the run's other folds."""
    finals = sc.usable_scores(read_table(spark, root, "scores")).where(sc.is_stacked())
    return join_stats(finals, fold_thresholds(finals), FOLD, "left").select(
        "run", "outer_fold", "sn", "score", "threshold", (F.col("score") >= F.col("threshold")).cast("double").alias("decision"), "label")


# ------------------------------------------------------------- sample by sample

def sample_scores(usable: DataFrame) -> DataFrame:
    """One row per sample and method: the stacked score, and each base learner's mean held-out score."""
    held_out = (F.col("level") == "outer") & F.col("model").isin(sc.BASE_MODELS)
    return usable.where(sc.is_stacked() | held_out).groupBy(*SAMPLE, "model").agg(F.avg("score").alias("score"))


def contradicted_labels(means: DataFrame) -> DataFrame:
    """Samples whose stacked score is at least as far on the other class's side as that class's mean.

    ``learners`` tells how many base learners say the same. A learner that
    doesn't rank the positives higher on average has no say.
    """
    score = F.round("score", DIGITS)
    ends = means.groupBy("run", "model").agg(
        *[F.round(F.avg(F.when(F.col("label") == y, F.col("score"))), DIGITS).alias(f"mean{y}") for y in (0, 1)]).where("mean1 > mean0")
    against = join_stats(means, ends, ["run", "model"]).where(
        F.when(F.col("label") == 0, score >= F.col("mean1")).otherwise(score <= F.col("mean0")))
    return against.groupBy(*SAMPLE).agg(
        F.max(F.when(F.col("model") == sc.STACKER, F.col("score"))).alias("score"),
        F.count_if(F.col("model") != sc.STACKER).cast("int").alias("learners")).where("score is not null")


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose held-out scores speak for the other class, for an expert to check."""
    means = sample_scores(sc.usable_scores(read_table(spark, root, "scores")))
    return contradicted_labels(means).select("run", "outer_fold", "sn", "label", "score", "learners")


# --------------------------------------------------------------- is the gain real

@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Chance of a normal value at least as far from 0 as ``z``; null stays null."""
    return z.map(lambda x: None if pd.isna(x) else math.erfc(abs(x) / math.sqrt(2))).astype("float64")


def _places(pairs: DataFrame, by: list[str], score: str) -> DataFrame:
    """For every distinct score, its place among the other class: for a positive and for a negative."""
    run = curves.running_counts(curves.score_counts(pairs, by, score, weight="n"), by)
    return run.select(
        *by, F.col("score").alias(score),
        F.when(F.col("N") > 0, (F.col("N") - F.col("fp") + F.col("neg") / 2) / F.col("N")).alias(f"{score}_pos"),
        F.when(F.col("P") > 0, (F.col("tp") - F.col("pos") / 2) / F.col("P")).alias(f"{score}_neg"))


def auc_differences(rows: DataFrame, by: list[str]) -> DataFrame:
    """Difference of two correlated AUCs (columns a and b, with label) for each group, after DeLong.

    Returns pos, neg, gain (AUC of a less that of b), its standard error and
    the two-sided p-value. Rows with equal scores are counted first, and every
    score's place is looked up once, so no group has to fit in one task.
    """
    pairs = checkpointed(rows.groupBy(*by, "label", "a", "b").agg(F.count(F.lit(1)).alias("n")))
    placed = pairs
    for score in ("a", "b"):
        placed = join_stats(placed, _places(pairs, by, score), [*by, score])
    shift = F.when(F.col("label") == 1, F.col("a_pos") - F.col("b_pos")).otherwise(F.col("a_neg") - F.col("b_neg"))
    shifts = checkpointed(placed.groupBy(*by, "label", shift.alias("shift")).agg(F.sum("n").alias("n")))
    means = shifts.groupBy(*by, "label").agg(F.sum("n").alias("size"), (F.sum(F.col("shift") * F.col("n")) / F.sum("n")).alias("mean"))
    spread = join_stats(shifts, means, [*by, "label"]).groupBy(*by, "label", "size", "mean").agg(
        F.sum(F.col("n") * F.pow(F.col("shift") - F.col("mean"), 2)).alias("squares"))
    # sample variance over the class, divided by its size once more
    part = F.when(F.col("size") > 1, F.col("squares") / (F.col("size") - 1) / F.col("size"))

    def of(y: int, value) -> F.Column:
        return F.max(F.when(F.col("label") == y, value))

    found = spread.groupBy(*by).agg(
        F.coalesce(of(1, F.col("size")), F.lit(0)).alias("pos"), F.coalesce(of(0, F.col("size")), F.lit(0)).alias("neg"),
        of(1, F.col("mean")).alias("gain"), F.sqrt(of(1, part) + of(0, part)).alias("se"))
    return found.select(
        *by, "pos", "neg", F.round("gain", DIGITS).alias("gain"), F.round("se", DIGITS).alias("se"),
        F.round(two_sided_p(F.when(F.col("se") >= 1e-9, F.col("gain") / F.col("se"))), DIGITS).alias("p_value"))


def stacking_gain_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether each run's stacked AUC differs from every base learner's by more than chance."""
    means = sample_scores(sc.usable_scores(read_table(spark, root, "scores"))).withColumn("score", F.round("score", DIGITS))
    stacked = F.col("model") == sc.STACKER
    # all of a sample's scores meet in one row: at most one for each learner
    samples = means.groupBy(*SAMPLE).agg(
        F.max(F.when(stacked, F.col("score"))).alias("a"),
        F.collect_list(F.when(~stacked, F.struct("model", F.col("score").alias("b")))).alias("base"))
    rows = samples.where("a is not null").select("run", "label", "a", F.inline("base"))
    return auc_differences(rows, ["run", "model"])


# ------------------------------------------------------------------ stale runs

def stale_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose samples were added to, removed or relabeled since, with the number of each."""
    scores = read_table(spark, root, "scores")
    dataset = parse_run_name(F.col("run"))["dataset"]
    runs = scores.select("run").distinct().select("run", dataset.alias("dataset")).where("dataset is not null")
    valid = checkpointed(smp.valid_samples(read_table(spark, root, "samples")).select("dataset", "sn", F.col("label").alias("now")))
    stored = sc.upsert_scores(scores).store.where((F.col("model") == sc.STACKER) & (F.col("level") == "final"))
    held = stored.groupBy("run", dataset.alias("dataset"), "sn").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    counts = held.join(valid, ["dataset", "sn"], "left").groupBy("run").agg(
        F.count(F.lit(1)).alias("samples"), F.count("now").alias("present"),
        F.count_if((F.col("low") != F.col("now")) | (F.col("high") != F.col("now"))).alias("relabeled"))
    sizes = valid.groupBy("dataset").agg(F.count(F.lit(1)).alias("size"))
    none = ["samples", "present", "relabeled", "size"]
    found = runs.join(counts, "run", "left").join(sizes, "dataset", "left").fillna(0, none)
    return found.select(
        "run", "dataset", "samples", (F.col("size") - F.col("present")).alias("added"),
        (F.col("samples") - F.col("present")).alias("removed"), "relabeled",
        F.expr("size > present or samples > present or relabeled > 0").alias("stale"))

"""Exact ranking metrics: ROC and precision-recall curves, ROC AUC, F-max.

All of them come from running class counts over distinct scores in
descending order. A plain window per group would run each group in one
task; a run holding a third of all scores would then sort a third of the
data on one core. Instead:

1. rows are reduced to one row per (group, distinct score) with class
   counts (partial aggregation, so ties and repeats collapse map-side);
2. when that table is large, scores are cut into ordered buckets at
   approximate quantiles, and each (group, bucket) gets its running sums
   in its own task;
3. the small table of bucket totals gives each bucket its offset, joined
   back with a checked broadcast.

The counts stay exact; the buckets only decide which task does the work.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwork.operators.joins import checkpointed, join_stats

# Distinct (group, score) rows one task may rank; more rows are bucketed.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096


def score_counts(df: DataFrame, by: list[str], score: str = "score", label: str = "label",
                 weight: str | None = None) -> DataFrame:
    """One row per group and distinct score: ``pos`` and ``neg`` counts.

    Only rows with a non-null score and a label of 0 or 1 count. With
    ``weight``, rows count by that column instead of once.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1)
    rows = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    return rows.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(F.lit(0))).alias("pos"),
        F.sum(F.when(F.col(label) == 0, w).otherwise(F.lit(0))).alias("neg"),
    )


def _bucketed(counts: DataFrame, by: list[str]) -> tuple[DataFrame, bool]:
    """Add ``_b``, an ordered score bucket; False when no group needs splitting.

    What matters is the largest group: many small groups spread over tasks
    by themselves, while one group above ``ROWS_PER_BUCKET`` distinct scores
    is cut at approximate score quantiles.
    """
    counts = checkpointed(counts)
    largest = counts.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    buckets = min(MAX_BUCKETS, max(1, math.ceil(largest / ROWS_PER_BUCKET)))
    if buckets == 1:
        return counts, False
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.agg(F.percentile_approx("score", probs, 10 * buckets).alias("q")).first()["q"]
    splits = [-math.inf] + sorted(set(float(b) for b in bounds)) + [math.inf]
    return Bucketizer(splits=splits, inputCol="score", outputCol="_b").transform(counts), True


def running_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Per group and distinct score t: tp, fp = positives, negatives with score >= t.

    Also adds ``P`` and ``N``, the class totals of the group. ``counts`` is
    the output of ``score_counts``.
    """
    counts, split = _bucketed(counts, by)
    if not split:
        desc = Window.partitionBy(*by).orderBy(F.col("score").desc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        whole = Window.partitionBy(*by)
        return counts.select(
            *by, "score", "pos", "neg",
            F.sum("pos").over(desc).alias("tp"), F.sum("neg").over(desc).alias("fp"),
            F.sum("pos").over(whole).alias("P"), F.sum("neg").over(whole).alias("N"),
        )
    desc = Window.partitionBy(*by, "_b").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = counts.withColumn("_tp", F.sum("pos").over(desc)).withColumn("_fp", F.sum("neg").over(desc))
    totals = counts.groupBy(*by, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
    )
    joined = join_stats(local, offsets, [*by, "_b"])
    return joined.select(
        *by,
        "score",
        "pos",
        "neg",
        (F.col("_op") + F.col("_tp")).alias("tp"),
        (F.col("_on") + F.col("_fp")).alias("fp"),
        "P",
        "N",
    )


def auc_from_running(running: DataFrame, by: list[str]) -> DataFrame:
    """Per group: n, pos and AUC, the chance a positive outscores a negative.

    Ties count one half. AUC is NULL when a class is absent.
    """
    pair_share = F.col("neg") * (F.col("tp") - F.col("pos") / F.lit(2.0))
    agg = running.groupBy(*by).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.first("P").alias("pos"),
        F.first("N").alias("neg"),
        F.sum(pair_share).alias("_u"),
    )
    pairs = F.col("pos").cast("double") * F.col("neg").cast("double")
    return agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        F.col("pos").cast("bigint").alias("pos"),
        F.when(pairs > 0, F.col("_u") / pairs).alias("auc"),
    )


def roc_auc(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group with n and pos."""
    return auc_from_running(running_counts(score_counts(df, by, score, label), by), by)


def roc_curve(df: DataFrame, by: list[str]) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus a start row (NULL, 0, 0).

    Groups lacking either class give no rows. Collinear points are kept.
    """
    run = running_counts(score_counts(df, by), by).where((F.col("P") > 0) & (F.col("N") > 0))
    points = run.select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )
    start = run.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return points.unionByName(start)


def pr_curve(df: DataFrame, by: list[str]) -> DataFrame:
    """(threshold, precision, recall) at every distinct score, plus an end row (NULL, 1, 0).

    Groups without positives give no rows.
    """
    run = running_counts(score_counts(df, by), by).where(F.col("P") > 0)
    points = run.select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"),
    )
    end = run.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return points.unionByName(end)


def fmax(df: DataFrame, by: list[str], beta: float = 1.0) -> DataFrame:
    """Largest F-beta over all thresholds and the largest threshold reaching it."""
    b2 = beta * beta
    run = running_counts(score_counts(df, by), by).where(F.col("P") > 0)
    f = (F.lit(1.0 + b2) * F.col("tp")) / (F.lit(b2) * F.col("P") + F.col("tp") + F.col("fp"))
    best = run.withColumn("_f", f).groupBy(*by).agg(F.max(F.struct("_f", "score")).alias("_best"))
    return best.select(*by, F.col("_best._f").alias("fmax"), F.col("_best.score").alias("threshold"))


def binned_auc(df: DataFrame, by: list[str], bins: int = 1000) -> DataFrame:
    """AUC from equal-width score bins in [0, 1], with its error bound.

    Scores in a bin are treated as tied; the bound is half the share of
    positive-negative pairs that share a bin, which is the most the ties
    can move the result. The bin table has at most ``bins`` rows per group.
    """
    rows = df.where(F.col("score").isNotNull() & F.col("label").isin(0, 1))
    binned = rows.withColumn(
        "_bin", F.least(F.floor(F.col("score") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    )
    counts = binned.groupBy(*by, "_bin").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    desc = Window.partitionBy(*by).orderBy(F.col("_bin").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*by)
    run = counts.select(
        *by,
        "pos",
        "neg",
        F.sum("pos").over(desc).alias("tp"),
        F.sum("pos").over(whole).alias("P"),
        F.sum("neg").over(whole).alias("N"),
    )
    agg = run.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / F.lit(2.0))).alias("_u"),
        # as doubles: counts of billions overflow a bigint product
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_ties"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    pairs = F.col("P").cast("double") * F.col("N").cast("double")
    return agg.select(
        *by,
        F.when(pairs > 0, F.col("_u") / pairs).alias("auc_approx"),
        F.when(pairs > 0, F.lit(0.5) * F.col("_ties") / pairs).alias("bound"),
    )

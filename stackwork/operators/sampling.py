"""Folds, splits and class-balanced samples as columns.

Every draw hashes (seed, purpose, key) with ``uniform``, so assignments do
not depend on partitioning: a fold or a bag is a column, never a separate
table or a separate job. Folds are dealt out in the order of the draws, which
keeps them equally large in small datasets too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwork.functions.hashing import uniform
from stackwork.operators.joins import join_stats
from stackwork.operators.samples import GROUP, KEY, LABEL

DEFAULT_SEED = 42
# Target rows per ordering bucket when an exact count must be cut from a class.
ROWS_PER_BUCKET = 1_000_000


def fold_of(key, k: int, seed: int, purpose: str = "outer", *salt):
    """Fold number in 0..k-1 drawn from (seed, purpose, salt..., key)."""
    return F.floor(F.lit(k) * uniform(seed, purpose, *salt, key)).cast("int")


def deal_folds(df: DataFrame, cell: list[str], k: int, seed: int, purpose: str, col: str) -> DataFrame:
    """Add ``col`` in 0..k-1: the keys of each ``cell`` in hash order, dealt out in turn.

    Folds of a cell differ by at most one row per ``ROWS_PER_BUCKET`` rows,
    since a large cell is cut by its draws and each part is dealt by its own task.
    """
    sizes = df.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows"))
    draw = uniform(seed, purpose, *[F.col(c) for c in cell if c != GROUP], F.col(KEY))
    rows = join_stats(df, sizes, cell).withColumn("_u", draw).withColumn(
        "_part", F.floor(F.col("_u") * F.ceil(F.col("_rows") / F.lit(ROWS_PER_BUCKET))))
    turn = F.row_number().over(Window.partitionBy(*cell, "_part").orderBy("_u", KEY)) - 1
    return rows.withColumn(col, (turn % k).cast("int")).drop("_rows", "_u", "_part")


def kfold_assign(df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, col: str = "fold") -> DataFrame:
    """Add ``col`` in 0..k-1, not stratified; same seed, same folds."""
    return deal_folds(df, [GROUP], k, seed, "outer", col)


def inner_folds(df: DataFrame, own: str, k_outer: int = 5, k_inner: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per sample and outer fold other than its ``own``, with an inner fold.

    Each outer training set is dealt out again on its own.
    """
    training = df.withColumn("outer_fold", F.explode(F.sequence(F.lit(0), F.lit(k_outer - 1)))).where(
        F.col("outer_fold") != F.col(own))
    return deal_folds(training, [GROUP, "outer_fold"], k_inner, seed, "inner", "inner_fold").drop(own)


def nested_kfold_assign(df: DataFrame, k_outer: int = 5, k_inner: int = 5,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per sample and outer fold it trains in, with an inner fold."""
    return inner_folds(kfold_assign(df, k_outer, seed, "_own"), "_own", k_outer, k_inner, seed)


def stratified_split(df: DataFrame, train_weight: float = 0.8, test_weight: float = 0.2,
                     seed: int = 7777) -> DataFrame:
    """Add ``part``: 'train' with chance w_train/(w_train+w_test) within each class."""
    p = train_weight / (train_weight + test_weight)
    draw = uniform(seed, "split", F.col(LABEL).cast("int"), F.col(KEY))
    return df.withColumn("part", F.when(draw < F.lit(p), "train").otherwise("test"))


def key_split(df: DataFrame, parts: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten-way key split: one row per part and sample, role 'test' in its own part."""
    return (
        deal_folds(df, [GROUP], parts, seed, "part", "_own")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .withColumn("role", F.when(F.col("part") == F.col("_own"), "test").otherwise("train"))
        .drop("_own")
    )


def _class_counts(df: DataFrame, cell: list[str]) -> DataFrame:
    """Per cell: positives, negatives, minority label (positives on a tie) and rate."""
    counts = df.groupBy(*cell).agg(
        F.count_if(F.col(LABEL) == 1).alias("_pos"),
        F.count_if(F.col(LABEL) == 0).alias("_neg"),
    )
    minority = F.when(F.col("_pos") <= F.col("_neg"), F.lit(1.0)).otherwise(F.lit(0.0))
    small = F.least("_pos", "_neg")
    large = F.greatest("_pos", "_neg")
    return counts.select(
        *cell,
        minority.alias("_minority"),
        small.alias("_small"),
        large.alias("_large"),
        F.try_divide(small.cast("double"), large.cast("double")).alias("_rate"),
    ).where(F.col("_small") > 0)


def undersample_bags(df: DataFrame, cell: list[str] | None = None, bags: int = 10,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Class-balanced bags 0..bags-1 drawn per ``cell`` (default: per dataset).

    Each bag holds every minority row and each majority row with chance
    minority/majority, drawn independently per bag without replacement.
    Cells with one class yield no rows. Adds column ``bag``.
    """
    cell = cell or [GROUP]
    stats = _class_counts(df, cell)
    joined = join_stats(df, stats, cell)
    cell_tag = F.concat_ws("/", *[F.col(c).cast("string") for c in cell])
    with_bag = joined.withColumn("bag", F.explode(F.sequence(F.lit(0), F.lit(bags - 1))))
    keep = (F.col(LABEL).cast("double") == F.col("_minority")) | (
        uniform(seed, "bag", cell_tag, F.col("bag"), F.col(KEY)) < F.col("_rate")
    )
    return with_bag.where(keep).drop("_minority", "_small", "_large", "_rate")


def balance_exact(df: DataFrame, cell: list[str] | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cut the larger class of each cell to exactly the size of the smaller.

    The kept majority rows are those with the smallest (u, key), u a seeded
    hash draw. Rather than ranking a whole class in one task, draws are cut
    into ordered buckets sized to about ``ROWS_PER_BUCKET`` rows; bucket
    totals locate the cut, and only the bucket holding it is ranked.
    """
    cell = cell or [GROUP]
    stats = _class_counts(df, cell)
    cell_tag = F.concat_ws("/", *[F.col(c).cast("string") for c in cell])
    draw = uniform(seed, "balance", cell_tag, F.col(KEY))
    rows = join_stats(df, stats, cell).withColumn("_u", draw)
    is_minority = F.col(LABEL).cast("double") == F.col("_minority")
    minority_rows = rows.where(is_minority)
    majority = rows.where(~is_minority).withColumn(
        "_bucket",
        F.floor(F.col("_u") * F.greatest(F.lit(1), F.ceil(F.col("_large") / F.lit(ROWS_PER_BUCKET)))),
    )
    per_bucket = majority.groupBy(*cell, "_bucket", "_small").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*cell).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = per_bucket.withColumn("_before", F.coalesce(F.sum("_n").over(order), F.lit(0))).select(
        *cell, "_bucket", (F.col("_small") - F.col("_before")).alias("_quota"), "_n"
    ).where(F.col("_quota") > 0)
    placed = join_stats(majority, cuts, [*cell, "_bucket"])
    whole = placed.where(F.col("_quota") >= F.col("_n"))
    rank = F.row_number().over(Window.partitionBy(*cell, "_bucket").orderBy("_u", KEY))
    partial = placed.where(F.col("_quota") < F.col("_n")).withColumn("_r", rank).where(
        F.col("_r") <= F.col("_quota")
    )
    out_cols = df.columns
    return (
        minority_rows.select(*out_cols)
        .unionByName(whole.select(*out_cols))
        .unionByName(partial.select(*out_cols))
    )

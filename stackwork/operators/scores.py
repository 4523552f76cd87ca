"""The score store: deduplication of retried writes and related audits.

Ensemble jobs append score batches; a retried cell is appended again with a
later ``written_at`` and possibly different scores, and some rows repeat
exactly. ``current_scores`` gives the rows that count: exact repeats once,
and per score key only the rows of its latest write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwork.sources.tables import materialize, read_back

# A score row is identified by these columns; NULLs compare equal.
SCORE_KEY = ["run", "sn", "model", "level", "outer_fold", "inner_fold", "bag"]
# A written cell: one model on one fold (and bag) of one run.
CELL = ["run", "model", "level", "outer_fold", "inner_fold", "bag"]
BASE_MODELS = ["randomForest", "logistic", "svm", "naivebayes", "decisiontree"]
STACKER = "stacker"


# The key in the order in which it is sorted: rows differ early, so few comparisons get as far as the long texts.
SORTED_KEY = ["sn", "bag", "inner_fold", "outer_fold", "model", "level", "run"]
# Score rows that one task sorts, about.
TASK_ROWS = 250_000
# Score rows that one task writes into the store, about.
WRITTEN_ROWS = 1_000_000


def _streamed_tasks(df: DataFrame, tasks: int) -> int:
    """``tasks``, or as many as Spark still shuffles to row by row.

    With more, a task that reads the store sorts all its rows in memory before it
    sends them: gigabytes for one file split, since stored scores are packed tightly.
    """
    return min(tasks, int(df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")))


def by_sample(scores: DataFrame) -> DataFrame:
    """Rows spread by run and sample, over as many tasks as keep each to about ``TASK_ROWS``.

    The number is given, since tasks planned by size get too many rows: score
    rows shrink to a tenth in a shuffle. Very large stores give each task more
    (``_streamed_tasks``). This satisfies windows over the full
    key and every later per-sample aggregate, and one (run, sn) holds at most
    one row per model, fold and bag, so no partition is dominated by a hot key.
    """
    tasks = -(-scores.count() // TASK_ROWS)
    if tasks <= 1:
        return scores.repartition("run", "sn")
    return scores.repartition(_streamed_tasks(scores, max(tasks, scores.sparkSession.sparkContext.defaultParallelism)), "run", "sn")


def current_scores(scores: DataFrame) -> DataFrame:
    """Rows of the latest write per score key, exact repeats once.

    Each key's writes are sorted latest first, with repeats side by side, so
    a task holds no table of distinct rows and the store is shuffled once.
    """
    values = [c for c in scores.columns if c not in SCORE_KEY]
    order = Window.partitionBy(*SORTED_KEY).orderBy(F.desc("written_at"), *[c for c in values if c != "written_at"])
    return by_sample(scores).select(
        "*", F.first("written_at").over(order).alias("_last"), F.lag(F.struct(*values)).over(order).alias("_before"),
    ).where((F.col("written_at") == F.col("_last")) & ~F.col("_before").eqNullSafe(F.struct(*values))).drop("_last", "_before")


def scored(current: DataFrame) -> DataFrame:
    """Current rows that carry a score."""
    return current.where(F.col("score").isNotNull())


def labelled(df: DataFrame) -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.where(F.col("label").isin(0.0, 1.0))


@dataclass
class Upsert:
    store: DataFrame
    conflicts: DataFrame


def upsert_scores(scores: DataFrame) -> Upsert:
    """Merge score batches: one row per key from its latest write.

    Keys whose latest write still holds two different rows are conflicts;
    they are left out of the store and returned separately. The result does
    not depend on the order in which batches were appended. Both parts are read
    from one written table, so the batches are merged once.
    """
    current = current_scores(scores)
    variants = F.count(F.lit(1)).over(Window.partitionBy(*SORTED_KEY))
    tagged = materialize(current.withColumn("_variants", variants), scores.sparkSession, "tagged-scores")
    store = tagged.where(F.col("_variants") == 1).drop("_variants")
    conflicts = tagged.where(F.col("_variants") > 1).drop("_variants")
    return Upsert(store=store.select(*scores.columns), conflicts=conflicts.select(*scores.columns))


def usable_scores(scores: DataFrame) -> DataFrame:
    """Rows of the merged store with a 0/1 label and a number as score."""
    return labelled(scored(upsert_scores(scores).store)).where(~F.isnan("score"))


def is_stacked() -> Column:
    """Whether a row holds a sample's final, stacked score."""
    return (F.col("model") == STACKER) & (F.col("level") == "final") & F.col("inner_fold").isNull() & F.col("bag").isNull()


def _exists(df: DataFrame, path: str) -> bool:
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder)


def merge_rows(stored: DataFrame, batch: DataFrame) -> Upsert:
    """Merge a batch with stored rows; the store's ``change`` tells what happened to each key.

    'kept': the batch lacks the key; 'replaced': both had it; 'added': it is
    new. Per key the latest write counts, whichever side it comes from.
    """
    cols = batch.columns
    both = stored.select(*cols, F.lit(True).alias("_old")).unionByName(batch.select(*cols, F.lit(False).alias("_old")))
    distinct = by_sample(both).groupBy(*cols).agg(F.bool_or("_old").alias("_old"), F.bool_or(~F.col("_old")).alias("_new"))
    key = Window.partitionBy(*SORTED_KEY)
    latest = distinct.select(
        *cols, F.max("written_at").over(key).alias("_last"),
        F.bool_or("_old").over(key).alias("_old"), F.bool_or("_new").over(key).alias("_new"),
    ).where(F.col("written_at") == F.col("_last")).withColumn("_variants", F.count(F.lit(1)).over(key))
    change = F.when(~F.col("_new"), "kept").when(F.col("_old"), "replaced").otherwise("added")
    return Upsert(store=latest.where("_variants = 1").select(*cols, change.alias("change")),
                  conflicts=latest.where("_variants > 1").select(*cols))


def merge_batch(batch: DataFrame, out_dir: str) -> DataFrame:
    """Merge a batch into the store written below ``out_dir``; return the store with each key's ``change``.

    Only the runs and models in the batch are read, merged and written again;
    the merged rows go to a place of their own first, so they can replace the
    partitions they were read from. Conflicting keys are added to the side
    table. A run and model left with conflicts alone keeps its earlier rows on
    disk.
    """
    spark, path = batch.sparkSession, f"{out_dir}/store"
    touched = batch.select("run", "model").distinct()
    stored = read_back(batch, path) if _exists(batch, path) else batch.where(F.lit(False))
    merged = merge_rows(stored.join(touched, ["run", "model"], "left_semi"), batch)
    changed = materialize(merged.store, spark, "merged-scores")
    conflicts = materialize(merged.conflicts, spark, "score-conflicts")
    _write_store(changed.drop("change"), path)
    conflicts.write.mode("append").parquet(f"{out_dir}/conflicts")
    others = read_back(batch, path).join(touched, ["run", "model"], "left_anti").select(*batch.columns)
    return changed.unionByName(others.withColumn("change", F.lit("kept")))


def _write_store(rows: DataFrame, path: str) -> None:
    # even tasks, whatever the share of a run and model; each holds few of them and so writes few files
    tasks = _streamed_tasks(rows, max(1, -(-rows.count() // WRITTEN_ROWS)))
    rows.repartitionByRange(tasks, "run", "model", "sn").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("run", "model").parquet(path)


def write_upsert(result: Upsert, out_dir: str) -> None:
    """Write the store partitioned by run and model, and the conflicting rows.

    Stored runs and models that the result holds are merged with it, all
    others are left alone.
    """
    if _exists(result.store, f"{out_dir}/store"):
        merge_batch(result.store, out_dir)
    else:
        _write_store(result.store, f"{out_dir}/store")
    result.conflicts.write.mode("append").parquet(f"{out_dir}/conflicts")


def retry_duplicates(scores: DataFrame) -> DataFrame:
    """Cells written more than once, or holding exact repeated rows."""
    copies = by_sample(scores).groupBy(*scores.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_cell = copies.groupBy(*CELL).agg(
        F.count_distinct("written_at").alias("writes"),
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.max("written_at").alias("last_write"),
    )
    return per_cell.select(
        *CELL,
        F.col("writes").cast("bigint"),
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        "last_write",
    ).where((F.col("writes") > 1) | (F.col("repeated_rows") > 0))


def outcome_tags(current: DataFrame) -> DataFrame:
    """TP / TN / FP / FN from label and prediction, 'Error' otherwise."""
    lab, pred = F.col("label"), F.col("prediction")
    tag = (
        F.when((lab == 1) & (pred == 1), "TP")
        .when((lab == 0) & (pred == 0), "TN")
        .when((lab == 0) & (pred == 1), "FP")
        .when((lab == 1) & (pred == 0), "FN")
        .otherwise("Error")
    )
    return current.select(*SCORE_KEY, tag.alias("tag"))

"""Intermediate tables in the shared checkpoint folder, and ranks within sorted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwork.sources.tables import scratch_path


class Workspace:
    """Tables that one job writes below ``spark.checkpoint.dir``.

    A saved table cuts the lineage: a lost executor costs a reread, not a
    rerun. ``drop`` removes tables of this workspace that no later step reads.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_path(spark, purpose)
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._paths)}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = (saved, path)
        return saved

    def drop(self, *saved: DataFrame) -> None:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for df in saved:
            path = hadoop.Path(self._paths[id(df)][1])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Ids that may be sent to every executor (some 16 MB).
BROADCAST_IDS = 1_000_000


def rows_with_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id", how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the saved one-column table ``ids`` (with ``left_anti``: is not).

    Counted first: a short list goes to every executor, so wide rows stay
    where they are; a longer one is joined by a shuffle.
    """
    wanted = ids.toDF("_id")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return df.join(wanted, df[key] == wanted["_id"], how)


def rank_in_runs(work: Workspace, df: DataFrame, run: str, ties: list[str], out: str) -> DataFrame:
    """Number the rows of each value of ``run`` from 0 in the order of ``ties``, without gaps.

    Rows are range-sorted, so a value with a third of all rows spans many
    partitions; each partition is numbered by itself, and the rows of the same
    value in earlier partitions are added from a table with one row for each
    value and partition.
    """
    ordered = df.repartitionByRange(run, *ties).sortWithinPartitions(run, *ties)
    placed = work.save(ordered.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    runs = placed.groupBy(F.col(run).alias("_run"), part.alias("_part")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_run").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    joined = placed.join(runs, (placed[run] == runs["_run"]) & (part == runs["_part"]))
    return joined.withColumn(out, F.col("_at") - F.col("_first") + F.col("_before")).drop(
        "_at", "_run", "_part", "_first", "_before")

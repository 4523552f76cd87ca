"""Rank within groups without sending a whole group to one task.

``rank`` over a window partitioned by the group sorts each group in a
single task. When the largest group is small that is fine; above
``ROWS_PER_BUCKET`` rows the values are cut into ordered buckets at
approximate quantiles (equal values always share a bucket), each
(group, bucket) is ranked on its own, and the row counts of the buckets
ahead of it are added from a small table of bucket totals.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwork.operators.joins import checkpointed, join_stats

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096


def rank_descending(df: DataFrame, by: list[str], value: str, tiebreak: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1 + rows of the same group with a larger ``value``, or
    an equal ``value`` and a smaller ``tiebreak``."""
    df = checkpointed(df)
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    buckets = min(MAX_BUCKETS, max(1, math.ceil(largest / ROWS_PER_BUCKET)))
    order = [F.col(value).desc(), F.col(tiebreak)]
    if buckets == 1:
        return df.withColumn(out, F.rank().over(Window.partitionBy(*by).orderBy(*order)).cast("int"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10 * buckets).alias("q")).first()["q"]
    splits = [-math.inf] + sorted(set(float(b) for b in bounds)) + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(
        df.withColumn("_v", F.col(value).cast("double"))
    )
    local = bucketed.withColumn("_r", F.rank().over(Window.partitionBy(*by, "_b").orderBy(*order)))
    totals = bucketed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_off"))
    ranked = join_stats(local, offsets, [*by, "_b"])
    return ranked.withColumn(out, (F.col("_off") + F.col("_r")).cast("int")).drop("_v", "_b", "_r", "_off")

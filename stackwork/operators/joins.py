"""Joining a per-group statistics table back onto row-level data.

Group statistics (per dataset, per run, per score bucket) are small, but the
rows they join to can be dominated by one hot group. A shuffle join would
send all rows of that group to one task, so the statistics side is
broadcast, but only after its size has been measured on a checkpointed
copy. Beyond the limit the join falls back to a sort-merge
join, where adaptive execution splits skewed partitions.

Group keys may be NULL (an outer-level cell has no inner fold), so keys
compare with ``<=>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwork.sources.tables import checkpoint_root

# Largest statistics table, in characters as JSON, that is broadcast to every executor.
BROADCAST_MAX_SIZE = 64_000_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into ``spark.checkpoint.dir``; cuts the lineage.

    The data is written to the shared folder, so a lost executor is
    recovered by reading it back, not by recomputing the plan before it.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def fits_broadcast(table: DataFrame, max_size: int = BROADCAST_MAX_SIZE) -> bool:
    """Whether all of ``table``, measured as JSON, is small enough for every executor."""
    size = table.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= max_size


def join_stats(rows: DataFrame, stats: DataFrame, on, how: str = "inner",
               max_size: int = BROADCAST_MAX_SIZE) -> DataFrame:
    """Join ``stats`` onto ``rows``, broadcasting it when it is proven small."""
    stats = checkpointed(stats)
    return join_null_safe(rows, stats, on, how, broadcast_right=fits_broadcast(stats, max_size))

"""Best-fit-decreasing packing of indivisible groups of rows into shards.

All copies of a text form one group and stay in one shard. Groups enter in
descending size; each goes to the shard with the least room that still holds
it, found in a balanced tree over the remaining capacities.

Groups of equal size are interchangeable, so the tree takes them by the run:
there are at most sqrt(2 * total bytes) different sizes. Spark counts the
runs, ranks the groups within them, and sends every row to its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwork.llm.workspace import Workspace, rank_in_runs


class CapacityTree:
    """Balanced search tree (a treap) over (remaining capacity, shard)."""

    def __init__(self) -> None:
        self._root = None

    def _split(self, node, key):
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        less, node[2] = self._split(node[2], key)
        return less, node

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._join(a[3], b)
            return a
        b[2] = self._join(a, b[2])
        return b

    def add(self, room: int, shard: int) -> None:
        less, rest = self._split(self._root, (room, shard))
        # the priority only has to look random
        priority = (shard * 0x9E3779B97F4A7C15 ^ room * 0xBF58476D1CE4E5B9) % (1 << 61)
        self._root = self._join(self._join(less, [(room, shard), priority, None, None]), rest)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        less, rest = self._split(self._root, (size, -1))
        if rest is None:
            self._root = less
            return None
        node, above = rest, None
        while node[2] is not None:
            above, node = node, node[2]
        if above is None:
            rest = node[3]
        else:
            above[2] = node[3]
        self._root = self._join(less, rest)
        return node[0]


def fill_shards(runs: list[tuple[int, int]], capacity: int) -> tuple[int, list[tuple[int, int, int]]]:
    """Pack runs of (size, groups), largest first, into shards of ``capacity``.

    Returns the number of shards and (size, first rank, shard): the groups of
    that size from that rank on, up to the next entry, go to that shard.
    """
    tree, shards, placed = CapacityTree(), 0, []
    for size, left in runs:
        rank = 0
        while left:
            found = tree.take_tightest(size)
            if found is None:
                found, shards = (capacity, shards), shards + 1
            room, shard = found
            number = min(left, room // size)
            placed.append((size, rank, shard))
            tree.add(room - number * size, shard)
            rank, left = rank + number, left - number
    return shards, placed


def level_shards(runs: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Pack all groups into ``shards`` shards of the smallest capacity that suffices.

    A group larger than an even share of what is left gets a shard of its own.
    """
    runs, alone, placed = sorted(runs, reverse=True), 0, []
    total = sum(size * n for size, n in runs)
    while runs and alone < shards - 1 and runs[0][0] * (shards - alone) > total:
        size, n = runs[0]
        rank = sum(1 for p in placed if p[0] == size)
        placed.append((size, rank, alone))
        runs = ([(size, n - 1)] if n > 1 else []) + runs[1:]
        total, alone = total - size, alone + 1
    if not runs:
        return placed
    free = shards - alone
    low = max(runs[0][0], -(-total // free))
    step, high = 1, low
    while fill_shards(runs, high)[0] > free:
        low, high, step = high + 1, high + step, 2 * step
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill_shards(runs, middle)[0] <= free else (middle + 1, high)
    before = {size: sum(1 for p in placed if p[0] == size) for size, _, _ in placed}
    rest = fill_shards(runs, high)[1]
    return placed + [(size, rank + before.get(size, 0), shard + alone) for size, rank, shard in rest]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents to shards of nearly equal bytes, copies of a text together.

    Gives doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot (the
    row's place in its shard, from 0 without gaps, by doc_id). A null text
    counts as empty. Repeated rows are copies like any other.
    """
    work = Workspace(docs.sparkSession, "shards")
    text = F.coalesce(docs["text"], F.lit(""))
    rows = work.save(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("copy_key")))
    groups = rows.groupBy("copy_key").agg(F.sum("size").alias("bytes"))
    ranked = work.save(rank_in_runs(work, groups, "bytes", ["copy_key"], "rank"))
    runs = [tuple(r) for r in ranked.groupBy("bytes").count().collect()]
    plan = np.array(sorted(level_shards(runs, shards)), dtype=np.int64).reshape(-1, 3)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # the last entry of the same size that starts at or before the rank
        order = np.rec.fromarrays([plan[:, 0], plan[:, 1]], names="bytes,rank")
        for batch in batches:
            wanted = np.rec.fromarrays([batch["bytes"].to_numpy(), batch["rank"].to_numpy()], names="bytes,rank")
            at = np.searchsorted(order, wanted, side="right") - 1
            yield pd.DataFrame({"copy_key": batch["copy_key"], "shard": plan[at, 2].astype("int32")})

    dealt = ranked.select("copy_key", "bytes", "rank").mapInPandas(deal, "copy_key binary, shard int")
    placed = rows.join(dealt, "copy_key").drop("copy_key")
    return rank_in_runs(work, work.save(placed), "shard", ["doc_id"], "slot")

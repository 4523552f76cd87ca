"""Blocked Bloom filters, one for each shard of the keys, in one array of bounded size.

A key sets ``BITS`` bits of a single 64-bit block, so a look-up is one memory
access. Filters are filled by Spark (every task marks its keys, blocks are
combined before the shuffle) and then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwork.llm.span_hashes import mix

# Bits set for a key, and size of the filter for each key: about one look-up in 700 is wrongly positive.
BITS, BITS_A_KEY = 5, 24
# Blocks of one array (32 MB), and the keys that fill them.
MOST_BLOCKS = 1 << 22
MOST_KEYS = MOST_BLOCKS * 64 // BITS_A_KEY


class ShardedBloom:
    """Filters for shards numbered from 0; a shard without keys holds nothing."""

    def __init__(self, keys: dict[int, int]):
        number = np.zeros(max(keys, default=0) + 2, dtype=np.int64)
        for shard, count in keys.items():
            number[shard] = count
        blocks = -(-number * BITS_A_KEY // 64)
        over = blocks.sum() / MOST_BLOCKS
        self.blocks = np.where(number > 0, np.maximum(blocks / max(1, over), 1), 0).astype(np.uint64)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.cells = np.zeros(int(self.blocks.sum()) + 1, dtype=np.uint64)

    def place(self, shards: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of every key."""
        spread = mix(hashes, 90)
        cell = self.first[shards] + (((spread >> np.uint64(32)) * self.blocks[shards]) >> np.uint64(32))
        bits = np.zeros(len(spread), dtype=np.uint64)
        for k in range(BITS):
            bits |= np.uint64(1) << ((spread >> np.uint64(6 * k)) & np.uint64(63))
        return cell, bits

    def holds(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """False only for keys that are not in their shard's filter."""
        cell, bits = self.place(shards, hashes)
        return ((self.cells[cell] & bits) == bits) & (self.blocks[shards] > 0)

    def fill(self, keys: DataFrame) -> ShardedBloom:
        """Add all keys of a table (shard int, hash bigint)."""

        def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                cell, bits = self.place(batch["shard"].to_numpy(), batch["hash"].to_numpy().astype(np.uint64))
                yield pd.DataFrame({"cell": cell.astype(np.int64), "bits": bits.astype(np.int64)})

        marked = keys.select("shard", "hash").mapInPandas(mark, "cell bigint, bits bigint")
        # at most MOST_BLOCKS rows
        found = marked.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.cells[found["cell"].to_numpy()] = found["bits"].to_numpy().astype(np.uint64)
        return self

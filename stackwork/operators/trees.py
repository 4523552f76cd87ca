"""Decision trees and random forests, grown for every cell at once.

A cell is one independent fit, such as a fold and bag. Rows are counted by tree,
node, feature and bin, and every node gets the split of lowest gini impurity.
Where one block holds all rows of a cell, its trees grow in the task that has
the block. Those of larger cells grow one level per pass: each block counts its
rows and the counts of a cell are added. So the number of jobs depends on the
depth alone, and a cell with most of the rows is no single task's work.

Nodes are numbered from 1; the children of node n are 2n and 2n + 1.
"""

from __future__ import annotations

import math
import random
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwork.operators.blocks import Block, Packed, pack, score_rows, unpacked
from stackwork.operators.joins import join_stats

# Poisson(1) counts by their place in [0, 1), in 65,536 steps
_COUNTS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


@dataclass
class Forests:
    """Trees by fit, tree and node: the feature to split on (-1: none), the highest value that goes left, the share of positives."""

    feature: np.ndarray
    cut: np.ndarray
    share: np.ndarray

    def reached(self, x: np.ndarray, row: np.ndarray, fit: np.ndarray, depth: int) -> np.ndarray:
        """The node where each pair of a row and a fit ends after ``depth`` steps, for every tree."""
        at = np.ones((len(row), self.feature.shape[1]), np.int64)
        fit, row, tree = fit[:, None], row[:, None], np.arange(self.feature.shape[1])
        for _ in range(depth):
            feature = self.feature[fit, tree, at]
            at = np.where(feature < 0, at, 2 * at + (x[row, feature] > self.cut[fit, tree, at]))
        return at

    def split(self, fit: int, best: np.ndarray, edges: np.ndarray) -> None:
        """Add a level of nodes to the trees of ``fit``: what ``_best_splits`` found, and the bins' upper edges."""
        feature, cut, share, left, right = best
        first = feature.shape[1]
        self.feature[fit, :, first:2 * first] = feature
        self.cut[fit, :, first:2 * first] = edges[feature.astype(int), cut.astype(int)]
        if first == 1:
            self.share[fit, :, 1:2] = share
        parted = feature >= 0
        for side, values in enumerate((left, right)):
            children = self.share[fit, :, 2 * first + side:4 * first:2]
            children[parted] = values[parted]


def _unsplit(fits: int, trees: int, depth: int) -> Forests:
    shape = (fits, trees, 2 << depth)
    return Forests(np.full(shape, -1, np.int8), np.zeros(shape), np.full(shape, 0.5))


def _halfway(quantiles: np.ndarray, bins: int) -> np.ndarray:
    """Upper edges of the bins between the quantiles of one feature."""
    values, edges = np.unique(quantiles), np.full(bins, np.inf)
    edges[:len(values) - 1] = (values[:-1] + values[1:]) / 2
    return edges


def _edges(train: DataFrame, cell: list[str], keys: list[tuple], width: int, bins: int) -> np.ndarray:
    """Upper edges of each fit's bins, by feature: halfway between neighbouring quantiles of the fit's own rows, then infinity."""
    places = [i / (bins - 1) for i in range(bins)]
    number, edges = {k: i for i, k in enumerate(keys)}, np.full((len(keys), width, bins), np.inf)
    found = train.groupBy(*cell).agg(*[F.percentile_approx(F.col("features")[j], places).alias(f"_q{j}") for j in range(width)])
    for row in found.toLocalIterator():
        for j in range(width):
            edges[number[tuple(row[c] for c in cell)], j] = _halfway(row[f"_q{j}"], bins)
    return edges


def _bins(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, v) for e, v in zip(edges, x.T)], axis=1)


def _counts(bin_of: np.ndarray, y: np.ndarray, row: np.ndarray, tree: np.ndarray, node: np.ndarray, weight: np.ndarray,
            tried: np.ndarray, bins: int) -> np.ndarray:
    """Weights by tree, node, tried feature, bin and label; ``row``, ``tree``, ``node`` and ``weight`` go together."""
    trees, nodes, number = tried.shape
    at = ((tree * nodes + node)[:, None] * number + np.arange(number)) * bins + bin_of[row[:, None], tried[tree, node]]
    at = 2 * at + y[row][:, None]
    return np.bincount(at.ravel(), np.repeat(weight, number), 2 * tried.size * bins)


def _grown_alone(x: np.ndarray, y: np.ndarray, uses: np.ndarray, weight: np.ndarray, tried: np.ndarray, depth: int, bins: int) -> Forests:
    """The trees of one fit whose rows are all here; ``weight``: how often each tree (column) sees each row."""
    ranked = np.sort(np.repeat(x, uses, axis=0), axis=0)
    places = np.maximum(np.ceil(np.arange(bins) / (bins - 1) * len(ranked)).astype(int), 1) - 1
    edges = np.stack([_halfway(q, bins) for q in ranked[places].T])
    bin_of, grown = _bins(edges, x), _unsplit(1, len(tried), depth)
    row, tree = np.nonzero(weight)
    weight, node = weight[row, tree], np.zeros(len(row), int)
    for level in range(depth):
        here = tried[:, 1 << level:2 << level]
        best = _best_splits(_counts(bin_of, y, row, tree, node, weight, here, bins).reshape(*here.shape, bins, 2), here)
        grown.split(0, best, edges)
        feature, cut = (values[tree, node] for values in best[:2])
        parted = np.flatnonzero(feature >= 0)
        row, tree, weight = row[parted], tree[parted], weight[parted]
        node = 2 * node[parted] + (bin_of[row, feature[parted]] > cut[parted])
        if not len(row):
            break
    return grown


def _resampled(key: np.ndarray, salt: int, trees: int) -> np.ndarray:
    """How often each tree sees each row: a Poisson(1) count drawn from the row's key."""
    mixed = key.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + (np.arange(trees, dtype=np.uint64) + np.uint64(salt * trees)) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return _COUNTS[mixed >> np.uint64(48)]


def _best_splits(counts: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node (first axes) the feature and bin that lower gini impurity most (-1: none does), and three shares of positives.

    ``counts``: negatives and positives by node, tried feature and bin.
    """
    left = counts.cumsum(axis=-2).astype(float)
    whole = left[..., -1:, :]

    def purity(sides: np.ndarray) -> np.ndarray:
        size = sides.sum(axis=-1)
        return np.divide((sides ** 2).sum(axis=-1), size, out=np.zeros_like(size), where=size > 0)

    gain = purity(left) + purity(whole - left) - purity(whole)
    flat = gain.reshape(*gain.shape[:-2], -1)
    best = (flat > flat.max(axis=-1, keepdims=True) - 1e-9).argmax(axis=-1)
    place, cut = np.divmod(best, counts.shape[-2])
    splits = np.take_along_axis(flat, best[..., None], -1)[..., 0] > 1e-9
    feature = np.where(splits, np.take_along_axis(tried, place[..., None], -1)[..., 0], -1)
    sides = np.take_along_axis(left.reshape(*flat.shape, 2), best[..., None, None], -2)[..., 0, :]

    def share(sides: np.ndarray) -> np.ndarray:
        size = sides.sum(axis=-1)
        return np.divide(sides[..., 1], size, out=np.full_like(size, 0.5), where=size > 0)

    total = whole[..., 0, 0, :]
    return feature, cut, share(total), share(sides), share(total - sides)


def grow_forests(train: DataFrame, packed: Packed, cell: list[str], trees: int = 1, depth: int = 5, bins: int = 32, seed: int = 42) -> Forests:
    """A forest of ``trees`` trees for each cell of ``train``, whose rows are ``packed``.

    One tree sees every row and feature. Of several, each sees rows drawn with
    replacement and tries a random square root of the features at each node.
    All draws come from the keys of rows and cells, so the trees do not depend on
    partitioning or on which other cells are in the table.
    """
    width, keys = packed.width, packed.keys
    salts = [zlib.crc32(f"{seed}/{key}".encode()) for key in keys]
    draw, number = random.Random(seed), width if trees == 1 else math.ceil(math.sqrt(width))
    tried = np.array([[sorted(draw.sample(range(width), number)) for _ in range(1 << depth)] for _ in range(trees)])
    grown = _unsplit(len(keys), trees, depth)

    def rows_of(block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each fit its number, its rows, how often it uses them and how often each tree sees them."""
        for fit, uses in zip(block.fits, block.uses.T):
            rows = np.flatnonzero(uses)
            weight = uses[rows, None].astype(float)
            yield fit, rows, uses[rows], weight * _resampled(block.key[rows], salts[fit], trees) if trees > 1 else weight

    def alone(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in unpacked(frames, width):
            for fit, rows, uses, weight in rows_of(block):
                own = _grown_alone(block.x[rows], block.y[rows].astype(int), uses, weight, tried, depth, bins)
                yield pd.DataFrame({"fit": [fit], "feature": [own.feature.tobytes()], "cut": [own.cut.tobytes()], "share": [own.share.tobytes()]})

    if packed.split is not None:
        _grow_split(join_stats(train, packed.split, cell, "left_semi"), packed, cell, grown, tried, rows_of, depth, bins)
    for fit, *values in packed.whole.mapInPandas(alone, "fit int, feature binary, cut binary, share binary").collect():
        for into, found in zip((grown.feature, grown.cut, grown.share), values):
            into[fit] = np.frombuffer(found, into.dtype).reshape(into.shape[1:])
    return grown


def _grow_split(train: DataFrame, packed: Packed, cell: list[str], grown: Forests, tried: np.ndarray, rows_of: Callable, depth: int, bins: int) -> None:
    """Grow the trees of fits whose rows lie in several blocks, level by level."""
    width, trees, number = packed.width, len(tried), tried.shape[-1]
    edges = _edges(train, cell, packed.keys, width, bins)
    for level in range(depth):
        first = 1 << level
        here = tried[:, first:2 * first]

        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block in unpacked(frames, width):
                for fit, rows, _, weight in rows_of(block):
                    x = block.x[rows]
                    node = grown.reached(x, np.arange(len(x)), np.full(len(x), fit), level) - first
                    row, tree = np.nonzero((node >= 0) & (weight > 0))
                    found = _counts(_bins(edges[fit], x), block.y[rows].astype(int), row, tree, node[row, tree], weight[row, tree], here, bins)
                    yield pd.DataFrame({"fit": [fit], "counts": [found.astype(np.uint32).tobytes()]})

        def split(parts: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in parts["counts"])
            best = _best_splits(total.reshape(trees, first, number, bins, 2), here)
            return pd.DataFrame({"fit": parts["fit"].iloc[:1], "best": [np.stack(best).astype(float).tobytes()]})

        found = packed.blocks.mapInPandas(count, "fit int, counts binary").groupBy("fit").applyInPandas(split, "fit int, best binary").collect()
        for fit, best in found:
            grown.split(fit, np.frombuffer(best).reshape(5, trees, first), edges[fit])
        if not (grown.feature[:, :, first:2 * first] >= 0).any():
            break


def forest_fit_score(train: DataFrame, test: DataFrame, fit_cell: list[str], test_cell: list[str], width: int,
                     trees: int = 1, depth: int = 5, keep: list[str] | None = None) -> DataFrame:
    """Grow a forest per ``fit_cell`` and score the test rows of its ``test_cell``.

    The score is the mean share of positives in the leaves that a row reaches.
    Where fit and test cells are the same, a test cell without training rows
    is scored 0.5.
    """
    packed = pack(train, fit_cell, width)
    forests = grow_forests(train, packed, fit_cell, trees, depth)

    def score(x: np.ndarray, row: np.ndarray, fit: np.ndarray) -> np.ndarray:
        leaves = forests.reached(x, row, fit, depth)
        return forests.share[fit[:, None], np.arange(trees), leaves].mean(axis=1)

    return score_rows(test, packed, fit_cell, test_cell, keep or [], score)

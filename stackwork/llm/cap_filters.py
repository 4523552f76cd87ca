"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the sphere; a vector belongs to the filters whose
directions it is closest to, equally many for every vector. Similar vectors share filters with high
probability, and only vectors that share one are compared. Directions are a
product code: the vector is rotated and cut in two halves, each half has its
own random codewords, and every pair of codewords is a direction. So a vector
finds its filters by looking at a few good codewords of each half instead of
at all directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwork.llm.components import connected_components
from stackwork.llm.workspace import Workspace

# Filters that a vector belongs to, and vectors for each direction.
FILTERS, SHARE = 24, 12
# Vectors of one filter that are compared with each other at once.
BLOCK = 1024


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of huge or tiny values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class CapFilters:
    """A product code of random directions for vectors of ``size`` components."""

    def __init__(self, size: int, vectors: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.words = max(4, math.ceil(math.sqrt(vectors / SHARE)))
        self.turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
        self.cut = max(1, size // 2)
        codes = draw.standard_normal((2, self.words, size))
        codes[0, :, self.cut:] = codes[1, :, :self.cut] = 0
        norms = np.linalg.norm(codes, axis=2, keepdims=True)
        self.codes = codes / np.where(norms > 0, norms, 1)

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's closest directions, as (row, filter)."""
        turned = rows @ self.turn
        # the best sums are made of the best codewords of each half
        best = min(FILTERS, self.words)
        scores = [turned @ codes.T for codes in self.codes]
        words = [np.argpartition(s, -best, axis=1)[:, -best:] for s in scores]
        first, second = (np.take_along_axis(s, w, axis=1) for s, w in zip(scores, words))
        sums = (first[:, :, None] + second[:, None, :]).reshape(len(rows), -1)
        names = (words[0][:, :, None] * self.words + words[1][:, None, :]).reshape(len(rows), -1)
        kept = min(FILTERS, best * best)
        closest = np.argpartition(sums, -kept, axis=1)[:, -kept:]
        return np.repeat(np.arange(len(rows)), kept), np.take_along_axis(names, closest, axis=1).ravel()


def similar_vectors(table: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links between vectors with at least this cosine: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors linked directly, copies among them;
    ``component_id`` is the smallest vec_id reachable, ``kept`` says that it is
    the row's own. Null, empty and zero vectors and those with null or
    non-finite components link with nothing; others link with vectors of their
    own length, each length having filters of its own. Repeated rows are copies
    and link with each other. Other columns are ignored; an empty table gives an
    empty table.
    """
    work = Workspace(table.sparkSession, "vectors")
    usable = table.select("vec_id", "embedding").where(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(embedding, x -> x != 0)")
    copies = work.save(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    size = F.size("embedding").alias("size")
    numbers = copies.groupBy(size).agg(F.count(F.lit(1)).alias("number"))
    sized = copies.select("id", "embedding", size).join(numbers, "size")

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        caps, made_for = None, None
        for batch in batches:
            for (length, number), same in batch.groupby(["size", "number"]):
                if made_for != length:
                    caps, made_for = CapFilters(length, number), length
                for a in range(0, len(same), BLOCK):
                    part = same.iloc[a:a + BLOCK]
                    owner, found = caps.decode(_matrix(part["embedding"]))
                    yield pd.DataFrame({"size": length, "filter": found, "id": part["id"].to_numpy()[owner]})

    members = work.save(sized.mapInPandas(filters, "size int, filter bigint, id bigint"))
    # a large filter is compared block by block
    place = ["size", "filter"]
    blocks = members.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 0")
    dealt = members.join(blocks, place).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tasks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *place, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        one, two = group[group["own"] == low], group[group["own"] == high]
        if not len(one) or not len(two):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        left, right = np.nonzero(_matrix(one["embedding"]) @ _matrix(two["embedding"]).T >= cosine)
        a, b = one["id"].to_numpy()[left], two["id"].to_numpy()[right]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[a != b].drop_duplicates()

    with_vectors = tasks.join(copies.select("id", "embedding"), "id")
    links = work.save(with_vectors.groupBy(*place, "low", "high").applyInPandas(compare, "a bigint, b bigint").distinct())
    both = links.union(links.select("b", "a"))
    near = both.join(copies.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("near"))
    parts = work.save(connected_components(work, links))
    classes = copies.join(near, copies["id"] == near["a"], "left").join(parts, copies["id"] == parts["node"], "left").select(
        F.col("embedding").alias("vector"), (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    joined = table.select("vec_id", "embedding").join(classes, F.col("embedding") == F.col("vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))

"""Training rows of many fits, packed so that one pass over them serves every fit.

Folds and bags put each sample into many training sets. A block holds samples
once, beside how often each fit uses them; the blocks are spread over the
cluster. Up to ``WHOLE_ROWS`` samples that share fits make one block, whose
fits are finished in the task that holds it. More are cut into blocks of up to
``BLOCK_ROWS``. A pass then sends the fits' present models to these blocks and
sums what they return, so its work grows with the samples and the driver holds
models only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwork.operators.joins import checkpointed, join_stats

BLOCK_ROWS = 20_000
WHOLE_ROWS = 50_000
# Blocks of one task at least; they reach Python together.
TASK_BLOCKS = 8


@dataclass
class Block:
    """Samples by row: key, features, label, and how often each of ``fits`` (a column each) uses them."""

    key: np.ndarray
    x: np.ndarray
    y: np.ndarray
    fits: np.ndarray
    uses: np.ndarray


@dataclass
class Packed:
    """Blocks of training rows. ``keys`` holds the cell of every fit, and ``ids`` is the same as a table with ``_fit``.

    ``whole`` are the blocks with all rows of their fits, ``blocks`` the others;
    ``split`` are the cells of fits in several blocks, None if there are none.
    """

    whole: DataFrame
    blocks: DataFrame
    keys: list[tuple]
    ids: DataFrame
    width: int
    split: DataFrame | None


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("sn")
    fits, column = np.unique(np.concatenate(rows["fits"].to_numpy()), return_inverse=True)
    uses = np.zeros((len(rows), len(fits)), np.uint32)
    np.add.at(uses, (np.repeat(np.arange(len(rows)), rows["fits"].map(len)), column), 1)
    arrays = (rows["sn"].to_numpy("int64"), np.stack(rows["features"].to_numpy()), rows["label"].to_numpy("float64"), fits.astype("int32"), uses)
    return pd.DataFrame([[a.tobytes() for a in arrays]], columns=["key", "x", "y", "fits", "uses"]).assign(whole=rows["parts"].iloc[0] == 1)


def pack(train: DataFrame, cell: list[str], width: int) -> Packed:
    """Pack the rows (sn, features, label) of every ``cell``; cells that agree in the first two columns share samples."""
    spark, group = train.sparkSession, cell[:2]
    train = checkpointed(train)
    keys = sorted((tuple(r) for r in train.select(*cell).distinct().collect()), key=str)
    ids = spark.createDataFrame([(*k, i) for i, k in enumerate(keys)], train.select(*cell).schema.add("_fit", T.IntegerType()))
    rows = checkpointed(join_stats(train, ids, cell).groupBy(*group, "sn", "features", "label").agg(F.collect_list("_fit").alias("fits")))
    size = F.count(F.lit(1))
    parts = checkpointed(rows.groupBy(*group).agg(F.when(size <= WHOLE_ROWS, 1).otherwise(F.ceil(size / BLOCK_ROWS)).alias("parts")))
    number, most = parts.agg(F.sum("parts"), F.max("parts")).first()
    blocks = join_stats(rows, parts, group).withColumn("part", F.pmod(F.xxhash64("sn"), F.col("parts"))).groupBy(
        *group, "part").applyInPandas(_pack, "key binary, x binary, y binary, fits binary, uses binary, whole boolean")
    tasks = max(min(number or 0, 8 * spark.sparkContext.defaultParallelism), -(-(number or 0) // TASK_BLOCKS), 1)
    blocks = checkpointed(blocks.repartition(tasks))
    split = join_stats(ids, parts.where("parts > 1"), group, "left_semi").select(*cell) if (most or 0) > 1 else None
    return Packed(blocks.where("whole"), blocks.where("not whole"), keys, ids, width, split)


def unpacked(frames: Iterator[pd.DataFrame], width: int) -> Iterator[Block]:
    """The blocks of one task."""
    for frame in frames:
        for r in frame.itertuples():
            y, fits = np.frombuffer(r.y), np.frombuffer(r.fits, np.int32)
            yield Block(np.frombuffer(r.key, np.int64), np.frombuffer(r.x).reshape(len(y), width), y, fits,
                        np.frombuffer(r.uses, np.uint32).reshape(len(y), len(fits)))


def score_rows(test: DataFrame, packed: Packed, fit_cell: list[str], test_cell: list[str], keep: list[str],
               score: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Score every test row by each fit of its ``test_cell``.

    ``score(x, row, fit)`` gets the features of some rows and pairs of a row
    and a fit. Where fit and test cells are the same, a test cell without
    training rows is scored 0.5.
    """
    fits = packed.ids.groupBy(*test_cell).agg(F.sort_array(F.collect_list("_fit")).alias("_fits"))
    same = list(fit_cell) == list(test_cell)
    rows = join_stats(test, fits, test_cell, "left" if same else "inner").select(*test_cell, "sn", *keep, "label", "features", "_fits")
    width = packed.width

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                own = [f if f is not None else () for f in frame.pop("_fits")]
                counts = np.array([len(f) for f in own])
                x = np.stack(frame.pop("features").to_numpy()).reshape(-1, width)
                flat = np.concatenate([np.asarray(f, dtype=np.int64) for f in own])
                found = score(x, np.repeat(np.arange(len(x)), counts), flat) if len(flat) else np.zeros(0)
                ends = np.cumsum(counts)[:-1]
                yield frame.assign(_fits=np.split(flat, ends), _scores=np.split(found, ends)) if len(x) > 1 else frame.assign(
                    _fits=[flat], _scores=[found])

    schema = rows.drop("features", "_fits").schema.add("_fits", T.ArrayType(T.IntegerType())).add("_scores", T.ArrayType(T.DoubleType()))
    each = rows.mapInPandas(scored, schema).select("*", F.explode_outer(F.arrays_zip("_fits", "_scores")).alias("_s")).select(
        *test_cell, "sn", *keep, "label", F.col("_s._fits").alias("_fit"), F.coalesce("_s._scores", F.lit(0.5)).alias("score"))
    others = [c for c in fit_cell if c not in test_cell]
    if others:
        each = join_stats(each, packed.ids.select("_fit", *others), "_fit")
    return each.select(*fit_cell, "sn", *keep, "label", "score", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0).alias("prediction"))

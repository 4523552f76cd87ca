"""Base learners: fit on each training cell, score each test cell.

A *cell* is one independent fit: for example (run, outer fold), or
(dataset, outer fold, inner fold, bag). The input is a long table with the
cell columns, ``sn``, ``features`` (array<double>), ``label`` and ``role``
('train' or 'test'); the output has one score row per test row and cell.

Multinomial naive Bayes is fitted for every cell at once as one grouped
aggregate of class counts and feature sums, which matches MLlib's
``NaiveBayes`` exactly. For the thousands of bags of an ensemble run, decision
trees and random forests are grown for all cells together
(``operators.trees``). The other learners call MLlib's distributed solvers,
one fit per cell, a few cells at a time from a thread pool (as
``CrossValidator`` does with ``parallelism``); each cell's scores are
written under the checkpoint root, so the result is one table read back
rather than a union of hundreds of plans.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Callable

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwork.functions.math import sigmoid
from stackwork.operators.blocks import pack, score_rows
from stackwork.operators.descent import fit_linear
from stackwork.operators.joins import BROADCAST_MAX_SIZE, checkpointed, join_stats
from stackwork.operators.trees import forest_fit_score
from stackwork.sources.tables import checkpoint_root

SEED = 42
SCORE_COLUMNS = ["score", "prediction"]


# ------------------------------------------------------------- naive Bayes

def naive_bayes_model(train: DataFrame, cell: list[str], width: int, smoothing: float = 1.0) -> DataFrame:
    """Per cell: log priors and log feature weights of both classes.

    prior_c = ln((n_c + s) / (n + 2s)); w_cj = ln((S_cj + s) / (sum_j S_cj + d s)),
    with n_c rows and feature sums S_cj of class c in the cell.
    """
    aggs = []
    for c in (0, 1):
        is_c = F.col("label") == float(c)
        aggs.append(F.count_if(is_c).alias(f"_n{c}"))
        aggs += [
            F.sum(F.when(is_c, F.col("features")[j]).otherwise(F.lit(0.0))).alias(f"_s{c}_{j}")
            for j in range(width)
        ]
    sums = train.groupBy(*cell).agg(*aggs)
    s = F.lit(smoothing)
    n0, n1 = F.col("_n0"), F.col("_n1")
    out = [*cell]
    for c, nc in ((0, n0), (1, n1)):
        out.append(F.log((nc + s) / (n0 + n1 + F.lit(2) * s)).alias(f"prior{c}"))
        feats = [F.col(f"_s{c}_{j}") for j in range(width)]
        total = feats[0]
        for f in feats[1:]:
            total = total + f
        for j, f in enumerate(feats):
            out.append(F.log((f + s) / (total + F.lit(width) * s)).alias(f"w{c}_{j}"))
    return sums.select(*out)


def naive_bayes_score(test: DataFrame, model: DataFrame, cell: list[str], width: int) -> DataFrame:
    """Score test rows: sigmoid of the difference of the two classes' log likelihoods."""
    joined = join_stats(test, model, cell)

    def loglik(c: int) -> Column:
        out = F.col(f"prior{c}")
        for j in range(width):
            out = out + F.col("features")[j] * F.col(f"w{c}_{j}")
        return out

    score = sigmoid(loglik(1) - loglik(0))
    keep = [c for c in test.columns]
    return joined.select(*keep, score.alias("score")).withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0)
    )


# ------------------------------------------------------------------ MLlib

@dataclass(frozen=True)
class Learner:
    """An MLlib estimator factory and how to read its positive-class score, or a number of trees to grow."""

    name: str
    make: Callable[[int], object] | None = None
    margin_score: bool = False
    trees: int = 0

    def score_columns(self, predictions: DataFrame) -> DataFrame:
        if self.margin_score:
            margin = vector_to_array("rawPrediction")[1]
            return predictions.withColumn("score", sigmoid(margin)).withColumn(
                "prediction", F.when(margin > 0, 1.0).otherwise(0.0)
            )
        return predictions.withColumn("score", vector_to_array("probability")[1]).withColumn(
            "prediction", F.col("prediction").cast("double")
        )


def _mlp(width: int):
    return MultilayerPerceptronClassifier(layers=[width, 5, 4, 2], blockSize=128, seed=1234, maxIter=100)


LEARNERS = {
    "randomForest": Learner("randomForest", trees=20),
    "decisiontree": Learner("decisiontree", trees=1),
    "svm": Learner("svm", lambda w: LinearSVC(maxIter=100, tol=1e-3, regParam=0.0), margin_score=True),
    "logistic": Learner("logistic", lambda w: LogisticRegression(
        maxIter=100, regParam=0.0, fitIntercept=True, threshold=0.5)),
    "naivebayes_mllib": Learner("naivebayes", lambda w: NaiveBayes(smoothing=1.0, modelType="multinomial")),
    "randomForest_mllib": Learner("randomForest", lambda w: RandomForestClassifier(
        numTrees=20, maxDepth=5, maxBins=32, impurity="gini", seed=SEED)),
    "decisiontree_mllib": Learner("decisiontree", lambda w: DecisionTreeClassifier(
        maxDepth=5, maxBins=32, impurity="gini", seed=SEED)),
    "perceptron": Learner("perceptron", _mlp),
    "boostedTrees": Learner("boostedTrees", lambda w: GBTClassifier(
        maxIter=20, maxDepth=5, stepSize=0.1, seed=SEED)),
}


def _vectorised(df: DataFrame) -> DataFrame:
    """Feature vector column, and a label tagged as binary so fits need no pass to count classes."""
    binary = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return df.withColumn("_fv", array_to_vector("features")).withColumn(
        "label", F.col("label").cast("double").alias("label", metadata=binary)
    )


def _cell_filter(cell: list[str], key: tuple) -> Column:
    cond = F.lit(True)
    for c, v in zip(cell, key):
        cond = cond & (F.col(c).eqNullSafe(F.lit(v)))
    return cond


MAX_CONCURRENT_FITS = 32
# Rows of one cell that a task of its fit holds. An iterative fit runs hundreds of jobs, so it gets no more tasks than it needs.
FIT_TASK_ROWS = 50_000


def pool_size(spark, parallelism: int | None) -> int:
    """Concurrent fits: as asked, else twice the cluster's default parallelism, at most 32.

    Small fits spend most of their time waiting on job scheduling, so a
    few more threads than cores keep the executors busy; big fits each use
    the whole cluster, and a handful at a time is enough.
    """
    if parallelism:
        return max(1, parallelism)
    return max(1, min(MAX_CONCURRENT_FITS, 2 * spark.sparkContext.defaultParallelism))


def _cell_folder(base: str, fit_cell: list[str], key: tuple) -> str:
    """A folder name for one cell's scores, stable across restarts."""
    parts = "-".join(f"{c}_{'null' if v is None else v}" for c, v in zip(fit_cell, key))
    return f"{base}/cell-{parts}"


def committed(spark, path: str, marker: str = "/_SUCCESS") -> bool:
    """True when ``path`` holds a committed Spark write (its ``marker``; overwriting single partitions leaves none)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path + marker)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def fit_score(train: DataFrame, test: DataFrame, fit_cell: list[str], test_cell: list[str],
              learner: Learner, width: int, parallelism: int | None = None,
              keep: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Fit ``learner`` per ``fit_cell`` of ``train`` and score that cell's ``test`` rows.

    ``test_cell`` is a prefix of ``fit_cell``: with fit cells (fold, bag) and
    test cells (fold), every bag's model scores the whole test fold. Both
    inputs are checkpointed once and kept in memory for all fits; each
    cell's scores are written to their own folder under the checkpoint
    root, so a failed cell is redone alone and the result is one table, not
    a union of hundreds of plans. A cell whose training rows hold one class
    cannot be fitted; its test rows get that class's constant score (1.0 or
    0.0), as a model that has only seen one class would give.

    With ``out_dir``, cell folders are named after their keys there, and a
    cell whose folder already holds a committed write is not fitted again:
    a stopped run resumes by redoing only the cells without output. Trees
    are grown for all cells in one job, so ``out_dir`` then holds them all.
    """
    keep = keep or []
    spark = train.sparkSession
    if learner.trees:
        if out_dir and committed(spark, out_dir):
            return spark.read.parquet(out_dir)
        scored = forest_fit_score(train, test, fit_cell, test_cell, width, learner.trees, keep=keep)
        if not out_dir:
            return scored
        scored.write.mode("overwrite").parquet(out_dir)
        return spark.read.parquet(out_dir)
    # a cell's rows lie together, so that a fit finds them without reading all others
    train_data, test_data = (
        checkpointed(_vectorised(rows).repartitionByRange(*cell, "sn").sortWithinPartitions(*cell, "sn")).persist()
        for rows, cell in ((train, fit_cell), (test, test_cell)))
    counts = train_data.groupBy(*fit_cell).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    ).collect()
    stats = {tuple(r[c] for c in fit_cell): (r["pos"], r["neg"]) for r in counts}
    tested = {tuple(r[c] for c in test_cell): r["rows"] for r in test_data.groupBy(*test_cell).agg(F.count(F.lit(1)).alias("rows")).collect()}
    if list(fit_cell) == list(test_cell):
        for k in tested:
            stats.setdefault(k, (0, 0))
    keys = sorted((k for k in stats if k[: len(test_cell)] in tested), key=str)
    base = out_dir or f"{checkpoint_root(spark)}/scores-{learner.name}-{uuid.uuid4().hex}"
    out_cols = [*fit_cell, "sn", *keep, "label", "score", "prediction"]
    paths = [_cell_folder(base, fit_cell, k) for k in keys]

    def run(key: tuple, path: str) -> None:
        if out_dir and committed(spark, path):
            return
        own = key[: len(test_cell)]
        test_rows = test_data.where(_cell_filter(test_cell, own)).coalesce(-(-tested[own] // FIT_TASK_ROWS))
        for c, v in list(zip(fit_cell, key))[len(test_cell):]:
            test_rows = test_rows.withColumn(c, F.lit(v))
        pos, neg = stats[key]
        if pos == 0 or neg == 0:
            constant = 1.0 if pos > 0 else (0.0 if neg > 0 else 0.5)
            scored = test_rows.withColumn("score", F.lit(constant)).withColumn("prediction", F.lit(constant))
        else:
            rows = train_data.where(_cell_filter(fit_cell, key)).repartition(-(-(pos + neg) // FIT_TASK_ROWS), "sn").sortWithinPartitions("sn")
            estimator = learner.make(width).setFeaturesCol("_fv").setLabelCol("label")
            scored = learner.score_columns(estimator.fit(rows).transform(test_rows))
        scored.select(*out_cols).write.mode("overwrite").parquet(path)

    try:
        with ThreadPoolExecutor(max_workers=pool_size(spark, parallelism)) as pool:
            futures = [pool.submit(inheritable_thread_target(run), k, p) for k, p in zip(keys, paths)]
            for f in futures:
                f.result()
    finally:
        train_data.unpersist()
        test_data.unpersist()
    if not paths:
        empty = test.where(F.lit(False)).withColumn("score", F.lit(None).cast("double"))
        for c in fit_cell:
            if c not in empty.columns:
                empty = empty.withColumn(c, F.lit(None).cast("int"))
        return empty.withColumn("prediction", F.lit(None).cast("double")).select(*out_cols)
    return spark.read.parquet(*paths)


def joint_linear_fit_score(train: DataFrame, test: DataFrame, fit_cell: list[str], test_cell: list[str],
                           learner: Learner, width: int, keep: list[str] | None = None) -> DataFrame:
    """Fit one linear model per ``fit_cell``, all side by side, and score each one's test rows.

    A pass over the packed training rows serves every cell, so the number of
    jobs is that of one fit. The loss, the limit of iterations and the
    tolerance are those of the learner's estimator.
    """
    estimator, packed = learner.make(width), pack(train, fit_cell, width)
    weights = fit_linear(packed, learner.margin_score, estimator.getMaxIter(), estimator.getTol())

    def score(x: np.ndarray, row: np.ndarray, fit: np.ndarray) -> np.ndarray:
        margin = np.einsum("rj,rj->r", x[row], weights[fit, :-1]) + weights[fit, -1]
        return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))

    return score_rows(test, packed, fit_cell, test_cell, keep or [], score)


def linear_fit_score(train: DataFrame, test: DataFrame, fit_cell: list[str], test_cell: list[str], learner: Learner,
                     width: int, parallelism: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """``joint_linear_fit_score``, written once.

    A cell's scores do not depend on which others are in the table. Where fit
    and test cells are the same, a test cell without training rows is scored 0.5.
    """
    return checkpointed(joint_linear_fit_score(train, test, fit_cell, test_cell, learner, width, keep))


def fit_score_cells(cells: DataFrame, cell: list[str], learner: Learner, width: int,
                    parallelism: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """``fit_score`` on a long table whose ``role`` column marks 'train' and 'test' rows."""
    return fit_score(cells.where(F.col("role") == "train"), cells.where(F.col("role") == "test"),
                     cell, cell, learner, width, parallelism, keep)


def naive_bayes_fit_score(train: DataFrame, test: DataFrame, fit_cell: list[str], test_cell: list[str],
                          width: int, smoothing: float = 1.0) -> DataFrame:
    """Naive Bayes for every fit cell in one aggregate; each model scores its test cell.

    When fit and test cells are the same, a test cell without training rows
    is kept and scored 0.5 (both classes equally likely).
    """
    model = naive_bayes_model(train, fit_cell, width, smoothing)
    same = list(fit_cell) == list(test_cell)
    joined = join_stats(test, model, test_cell, "left" if same else "inner")

    def loglik(c: int) -> Column:
        out = F.col(f"prior{c}")
        for j in range(width):
            out = out + F.col("features")[j] * F.col(f"w{c}_{j}")
        return out

    score = F.coalesce(sigmoid(loglik(1) - loglik(0)), F.lit(0.5))
    return joined.select(*test.columns, *[c for c in fit_cell if c not in test.columns], score.alias("score")) \
        .withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


# --------------------------------------------------------- SGD logistic

def sgd_logistic_score_cells(cells: DataFrame, cell: list[str], width: int, iterations: int = 100,
                             step: float = 1.0, penalty: float = 0.01, tolerance: float = 0.001,
                             keep: list[str] | None = None) -> DataFrame:
    """Logistic regression by full-batch gradient descent with an L2 penalty, for all cells at once.

    A step is one aggregate: the gradient of every cell is a grouped sum over
    its training rows. Step i moves by ``step`` / sqrt(i); a cell whose weights
    change by less than ``tolerance`` (relative to their norm) stays as it is.
    The driver holds only the weights, one row for each cell. A test cell
    without training rows has zero weights and so a score of 0.5.
    """
    keep, spark = keep or [], cells.sparkSession
    data = checkpointed(cells)
    ids = [tuple(r) for r in data.select(*cell).distinct().collect()]
    number = spark.createDataFrame([(*k, i) for i, k in enumerate(ids)], data.select(*cell).schema.add("_cid", "integer"))
    with_bias = F.concat(F.col("features"), F.array(F.lit(1.0)))
    data = checkpointed(join_stats(data.withColumn("_x", with_bias), number, cell)).persist()
    train = data.where(F.col("role") == "train")
    weights, moving = np.zeros((len(ids), width + 1)), np.ones(len(ids), dtype=bool)

    def chance(rows: DataFrame) -> tuple[DataFrame, Column]:
        """``rows`` beside their cell's weights, and the chance of a positive."""
        table = spark.createDataFrame([(i, w) for i, w in enumerate(weights.tolist()) if moving[i]], "_cid int, _w array<double>")
        dot = reduce(Column.__add__, [F.col("_x")[j] * F.col("_w")[j] for j in range(width + 1)])
        return rows.join(F.broadcast(table) if weights.nbytes <= BROADCAST_MAX_SIZE else table, "_cid"), sigmoid(dot)

    try:
        for i in range(1, iterations + 1):
            if not moving.any():
                break
            rows, p = chance(train)
            error = rows.withColumn("_e", p - F.col("label"))
            slopes = error.groupBy("_cid").agg(*[F.avg(F.col("_e") * F.col("_x")[j]) for j in range(width + 1)]).collect()
            found = np.array([r[0] for r in slopes], dtype=int)
            moving &= np.isin(np.arange(len(ids)), found)
            rate, before = step / math.sqrt(i), weights.copy()
            weights[found] = weights[found] * (1 - rate * penalty) - rate * np.array([r[1:] for r in slopes]).reshape(-1, width + 1)
            if i > 1:
                moving &= np.linalg.norm(weights - before, axis=1) >= tolerance * np.maximum(np.linalg.norm(weights, axis=1), 1)
        moving[:] = True
        rows, p = chance(data.where(F.col("role") == "test"))
        return checkpointed(rows.select(*cell, "sn", *keep, "label", p.alias("score"))).withColumn(
            "prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
    finally:
        data.unpersist()

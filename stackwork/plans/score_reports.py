"""Reports over the score store written by ensemble runs.

Every job here takes ``(spark, root)``, reads ``scores`` (and for some,
``samples``) from ``root``, starts from the current rows of the store
(latest write per score key, exact repeats once) and returns one
DataFrame. Grouped metrics use the exact, skew-safe running counts of
``stackwork.operators.curves``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwork.functions.hashing import fast_uniform
from stackwork.operators import curves
from stackwork.operators import scores as sc
from stackwork.operators.joins import checkpointed, join_null_safe
from stackwork.sources.tables import read_back, read_table, scratch_path

RUN_MODEL_LEVEL = ["run", "model", "level"]
SAMPLE_CELL = ["run", "model", "level", "outer_fold", "inner_fold", "sn"]
BASE_LEVELS = ["inner", "outer"]
SEED = 42
# Averaged scores are rounded to this many places before they are ranked:
# a mean's last bits depend on summation order, which would break ties
# differently from run to run.
MEAN_DIGITS = 12


def mean_score(score: F.Column) -> F.Column:
    """Mean of bag scores, rounded so that ranking it is repeatable."""
    return F.round(F.avg(score), MEAN_DIGITS)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return sc.current_scores(read_table(spark, root, "scores"))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return sc.scored(_current(spark, root))


# ---------------------------------------------------------------- store upkeep

def upsert_scores(spark: SparkSession, root: str) -> DataFrame:
    """Merged score store, as written: one row per score key from its latest write."""
    scores, out = read_table(spark, root, "scores"), scratch_path(spark, "score-store")
    sc.write_upsert(sc.upsert_scores(scores), out)
    return read_back(scores, f"{out}/store")


def retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Cells written more than once by retried jobs, or holding exact repeats."""
    return sc.retry_duplicates(read_table(spark, root, "scores"))


def outcome_tags(spark: SparkSession, root: str) -> DataFrame:
    """TP / TN / FP / FN / Error tag of every current score row."""
    return sc.outcome_tags(_current(spark, root))


def write_pooled_base_scores(current: DataFrame, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Store the outer-level bag scores of all folds by model, so each learner's are read apart."""
    rows = sc.scored(current).where((F.col("level") == "outer") & (F.col("model") != sc.STACKER)).select(
        "run", "model", "sn", "bag", "outer_fold", "score", "prediction", "label")
    rows.hint("rebalance", "model").write.mode(mode).partitionBy("model").parquet(out_dir)
    return read_back(rows, out_dir)


def pooled_base_scores(spark: SparkSession, root: str) -> DataFrame:
    """Outer-level bag scores of every base model over all outer folds, as stored."""
    return write_pooled_base_scores(_current(spark, root), scratch_path(spark, "pooled-scores"))


# ------------------------------------------------------------- bag aggregates

def _base_rows(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root).where(F.col("level").isin(*BASE_LEVELS))


def bag_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's bag scores per run, model and fold cell, in bag order.

    A group holds one row per bag, so the collected array is bounded by the
    bag count; bags are kept apart, never averaged.
    """
    rows = _base_rows(spark, root)
    grouped = rows.groupBy(*SAMPLE_CELL).agg(
        F.sort_array(F.collect_list(F.struct(F.col("bag").isNull().alias("_null"), "bag", "score"))).alias("_bs"),
        F.max("label").alias("label"),
    )
    return grouped.select(
        "run", "model", "level", "outer_fold", "inner_fold", "sn",
        F.col("_bs.bag").alias("bags"),
        F.col("_bs.score").alias("scores"),
        "label",
    )


def mean_bag_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each sample's bag scores per run, model and fold cell."""
    rows = _base_rows(spark, root)
    return rows.groupBy(*SAMPLE_CELL).agg(
        F.avg("score").alias("mean_score"),
        F.count("score").cast("bigint").alias("bags"),
        F.max("label").alias("label"),
    ).select("run", "model", "level", "outer_fold", "inner_fold", "sn", "mean_score", "bags", "label")


def meta_feature_table(current: DataFrame, models: list[str] = sc.BASE_MODELS, bags: int = 10) -> DataFrame:
    """Stacker inputs: per sample cell, ``len(models) * bags`` scores in model, then bag order.

    Samples lacking any model-bag score are left out. Two current rows for
    one bag (a conflicting write) enter as their mean.
    """
    order = F.array_position(F.array(*[F.lit(m) for m in models]), F.col("model")) - 1
    rows = (
        sc.scored(current)
        .where(F.col("level").isin(*BASE_LEVELS) & F.col("model").isin(*models))
        .where(F.col("bag").between(0, bags - 1))
        .withColumn("_pos", (order * bags + F.col("bag")).cast("int"))
    )
    cell = ["run", "level", "outer_fold", "inner_fold", "sn"]
    per_pos = rows.groupBy(*cell, "_pos").agg(F.avg("score").alias("score"), F.max("label").alias("label"))
    width = len(models) * bags
    grouped = per_pos.groupBy(*cell).agg(
        F.sort_array(F.collect_list(F.struct("_pos", "score"))).alias("_v"),
        F.max("label").alias("label"),
    )
    return grouped.where(F.size("_v") == width).select(
        *cell, F.col("_v.score").alias("features"), "label"
    )


def meta_features(spark: SparkSession, root: str) -> DataFrame:
    """The stacker's 50 inputs per sample and cell, for inner and outer level."""
    return meta_feature_table(_current(spark, root))


def input_labels(samples: DataFrame) -> DataFrame:
    """Per sample key, its label when all non-null labels agree and it is 0 or 1."""
    per_key = samples.where(F.col("sn").isNotNull() & F.col("label").isNotNull()).groupBy("sn").agg(
        F.min("label").alias("_lo"), F.max("label").alias("_hi")
    )
    return per_key.where((F.col("_lo") == F.col("_hi")) & F.col("_lo").isin(0, 1)).select(
        "sn", F.col("_lo").cast("double").alias("input_label")
    )


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Final stacked scores joined to the labels of the input table."""
    finals = _scored(spark, root).where(F.col("level") == "final")
    labels = input_labels(read_table(spark, root, "samples"))
    return finals.join(labels, "sn").select(
        "run", "sn", "outer_fold", "score", "prediction", F.col("input_label").alias("label")
    )


# ------------------------------------------------------------------- metrics

def _ratio(num: str, den) -> F.Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(F.col(num) / den)


def confusion_table(df: DataFrame, by: list[str]) -> DataFrame:
    """tp, fp, tn, fn, recall, precision and AUC per group of labelled, scored rows.

    Confusion cells are counted in the same aggregate as the per-score class
    counts, which is checkpointed once; the input rows are read one time.
    """
    rows = sc.labelled(df).where(F.col("score").isNotNull())
    lab, pred = F.col("label"), F.col("prediction")
    per_score = checkpointed(rows.groupBy(*by, "score").agg(
        F.count_if(lab == 1).alias("pos"),
        F.count_if(lab == 0).alias("neg"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    ))
    counts = per_score.groupBy(*by).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")])
    running = curves.running_counts(per_score.select(*by, "score", "pos", "neg"), by)
    auc = curves.auc_from_running(running, by).select(*by, "auc")
    joined = join_null_safe(counts, auc, by, "left")
    return joined.select(
        *by, "tp", "fp", "tn", "fn",
        _ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
        _ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        "auc",
    )


def confusion_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, recall, precision and AUC per run, model, level and outer fold."""
    return confusion_table(_scored(spark, root), ["run", "model", "level", "outer_fold"])


def base_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion report of each base learner from bag-averaged scores, per outer fold."""
    rows = sc.labelled(_base_rows(spark, root).where(F.col("model") != sc.STACKER))
    means = rows.groupBy(*SAMPLE_CELL).agg(mean_score(F.col("score")).alias("score"), F.max("label").alias("label"))
    means = means.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
    return confusion_table(means, ["run", "model", "level", "outer_fold"])


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC curve per run, model and level."""
    return curves.roc_curve(sc.labelled(_scored(spark, root)), RUN_MODEL_LEVEL)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per run, model and level, with n and positives."""
    return curves.roc_auc(sc.labelled(_scored(spark, root)), RUN_MODEL_LEVEL)


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact precision-recall curve per run, model and level."""
    return curves.pr_curve(sc.labelled(_scored(spark, root)), RUN_MODEL_LEVEL)


def fmax(spark: SparkSession, root: str, beta: float = 1.0) -> DataFrame:
    """Largest F-beta and its threshold per run, model and level."""
    return curves.fmax(sc.labelled(_scored(spark, root)), RUN_MODEL_LEVEL, beta)


def _finals(spark: SparkSession, root: str) -> DataFrame:
    return sc.labelled(_scored(spark, root).where(F.col("level") == "final"))


def fold_auc_table(finals: DataFrame) -> DataFrame:
    """AUC per run and outer fold, plus a pooled row (outer_fold NULL) per run."""
    per_fold = finals.select("run", "outer_fold", "score", "label")
    pooled = finals.select("run", F.lit(None).cast("int").alias("outer_fold"), "score", "label")
    auc = curves.roc_auc(per_fold.unionByName(pooled), ["run", "outer_fold"])
    return auc.select("run", "outer_fold", "n", "auc")


def fold_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of each run's stacked scores per outer fold and pooled over folds."""
    return fold_auc_table(_finals(spark, root))


def evaluate_run(spark: SparkSession, root: str) -> DataFrame:
    """Row count, F-max (F1) and ROC AUC of each run's pooled stacked scores, to 3 decimals."""
    finals = _finals(spark, root)
    run = curves.running_counts(curves.score_counts(finals, ["run"]), ["run"])
    f1 = F.when(F.col("P") > 0, F.lit(2.0) * F.col("tp") / (F.col("P") + F.col("tp") + F.col("fp")))
    best = run.groupBy("run").agg(F.max(f1).alias("fmax"))
    auc = curves.auc_from_running(run, ["run"])
    return auc.join(best, "run").select(
        "run", "n", F.round("fmax", 3).alias("fmax"), F.round("auc", 3).alias("auc")
    )


def weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Class-size-weighted precision and recall, and AUC, per run, model and level."""
    rows = sc.labelled(_scored(spark, root))
    lab, pred = F.col("label"), F.col("prediction")
    # one table of counts per score serves all metrics, so the store is read and merged once
    counted = {f"lab{c}": lab == c for c in (0, 1)} | {f"pred{c}": pred == c for c in (0, 1)} | {
        f"hit{c}": (lab == c) & (pred == c) for c in (0, 1)}
    per_score = checkpointed(rows.groupBy(*RUN_MODEL_LEVEL, "score").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(is_so).alias(name) for name, is_so in counted.items()]))
    counts = per_score.groupBy(*RUN_MODEL_LEVEL).agg(*[F.sum(c).alias(c) for c in ("n", *counted)])

    def part(c: int, of: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(f"hit{c}").cast("double"), F.col(f"{of}{c}").cast("double")), F.lit(0.0))

    share = {c: F.col(f"lab{c}") / F.col("n") for c in (0, 1)}
    wp = share[0] * part(0, "pred") + share[1] * part(1, "pred")
    wr = share[0] * part(0, "lab") + share[1] * part(1, "lab")
    classes = per_score.select(*RUN_MODEL_LEVEL, "score", F.col("lab1").alias("pos"), F.col("lab0").alias("neg"))
    auc = curves.auc_from_running(curves.running_counts(classes, RUN_MODEL_LEVEL), RUN_MODEL_LEVEL).select(*RUN_MODEL_LEVEL, "auc")
    return counts.select(
        *RUN_MODEL_LEVEL, wp.alias("weighted_precision"), wr.alias("weighted_recall")
    ).join(auc, RUN_MODEL_LEVEL, "left")


def approx_roc_auc(spark: SparkSession, root: str, bins: int = 1000) -> DataFrame:
    """AUC from 1000 equal-width score bins per run, model and level, with an error bound."""
    return curves.binned_auc(sc.labelled(_scored(spark, root)), RUN_MODEL_LEVEL, bins)


DECILES = [i / 10 for i in range(1, 10)]


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate score deciles per run, model and level."""
    q = _scored(spark, root).groupBy(*RUN_MODEL_LEVEL).agg(
        F.percentile_approx("score", DECILES, accuracy).alias("_v")
    )
    probs = F.array(*[F.lit(p) for p in DECILES])
    return q.select(*RUN_MODEL_LEVEL, F.arrays_zip(probs.alias("q"), F.col("_v").alias("value")).alias("_z")) \
        .select(*RUN_MODEL_LEVEL, F.explode("_z").alias("_p")) \
        .select(*RUN_MODEL_LEVEL, F.col("_p.q").alias("q"), F.col("_p.value").alias("value"))


def distinct_samples_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sample keys per dataset in the input and per run in the scores."""
    samples = read_table(spark, root, "samples").groupBy("dataset").agg(
        F.approx_count_distinct("sn", rsd).alias("approx_keys")
    ).select(F.lit("samples").alias("source"), F.col("dataset").alias("grp"), "approx_keys")
    scores = read_table(spark, root, "scores").groupBy("run").agg(
        F.approx_count_distinct("sn", rsd).alias("approx_keys")
    ).select(F.lit("scores").alias("source"), F.col("run").alias("grp"), "approx_keys")
    return samples.unionByName(scores).select("source", "grp", F.col("approx_keys").cast("bigint"))


def stacked_and_base_auc(rows: DataFrame, digits: int = MEAN_DIGITS) -> DataFrame:
    """Per run and base learner: its pooled outer-level AUC (bags averaged) and the stacked scores' AUC."""
    stacked = curves.roc_auc(rows.where(F.col("level") == "final"), ["run"]).select(
        "run", F.col("auc").alias("stacked_auc")
    )
    base = rows.where((F.col("level") == "outer") & (F.col("model") != sc.STACKER))
    means = base.groupBy("run", "model", "sn").agg(
        F.round(F.avg("score"), digits).alias("score"), F.max("label").alias("label"))
    base_auc = curves.roc_auc(means, ["run", "model"]).select("run", "model", F.col("auc").alias("base_auc"))
    return base_auc.join(stacked, "run", "left")


def ensemble_vs_base_auc(spark: SparkSession, root: str) -> DataFrame:
    """Pooled AUC of the stacked scores beside each base learner's pooled outer AUC."""
    return stacked_and_base_auc(sc.labelled(_scored(spark, root))).select(
        "run", "model", "base_auc", "stacked_auc", (F.col("stacked_auc") - F.col("base_auc")).alias("gain")
    )


# Averages that decide a comparison are rounded to this many places first.
COMPARED_DIGITS = 9


def learner_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Mean AUC, mean rank and wins of the stacker and each base learner over the runs that have all of them."""
    auc = stacked_and_base_auc(sc.labelled(_scored(spark, root)), COMPARED_DIGITS).where(
        F.col("model").isin(sc.BASE_MODELS) & F.col("base_auc").isNotNull() & F.col("stacked_auc").isNotNull())
    of_run = auc.groupBy("run").agg(
        F.collect_list(F.struct("model", F.col("base_auc").alias("auc"))).alias("_base"), F.first("stacked_auc").alias("_stacked")
    ).where(F.size("_base") == len(sc.BASE_MODELS))
    methods = of_run.select("run", F.explode(F.concat("_base", F.array(
        F.struct(F.lit(sc.STACKER).alias("model"), F.col("_stacked").alias("auc"))))).alias("_m")).select(
        "run", "_m.model", "_m.auc", F.round("_m.auc", COMPARED_DIGITS).alias("_compared"))
    first = F.rank().over(Window.partitionBy("run").orderBy(F.desc("_compared")))
    tied = F.count(F.lit(1)).over(Window.partitionBy("run", "_compared"))
    return methods.withColumn("_first", first).withColumn("_rank", F.col("_first") + (tied - 1) / 2).groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("auc").alias("mean_auc"), F.avg("_rank").alias("mean_rank"),
        F.count_if(F.col("_first") == 1).alias("wins"))


def bag_count_curve(spark: SparkSession, root: str, bags: int = 10) -> DataFrame:
    """AUC of each base learner when the first one, two, ... of its bags are averaged.

    Only samples scored in all bags count, so a curve's points are comparable.
    """
    store = sc.labelled(sc.scored(sc.upsert_scores(read_table(spark, root, "scores")).store))
    rows = store.where((F.col("level") == "outer") & (F.col("model") != sc.STACKER)
                       & F.col("bag").between(0, bags - 1) & ~F.isnan("score"))
    per_bag = [F.avg(F.when(F.col("bag") == b, F.col("score"))).alias(f"_b{b}") for b in range(bags)]
    samples = rows.groupBy("run", "model", "outer_fold", "sn", "label").agg(*per_bag).dropna(
        subset=[f"_b{b}" for b in range(bags)])
    sums = [F.col("_b0")]
    for b in range(1, bags):
        sums.append(sums[-1] + F.col(f"_b{b}"))
    points = F.array(*[F.struct(F.lit(k).alias("k"), F.round(total / k, COMPARED_DIGITS).alias("score"))
                       for k, total in enumerate(sums, 1)])
    curve = samples.select("run", "model", "label", F.explode(points).alias("_p")).select("run", "model", "label", "_p.*")
    return curves.roc_auc(curve, ["run", "model", "k"]).select("run", "model", "k", "n", "auc")


def score_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Samples scored in a fold they trained in, or with zero or several final scores.

    Rows are first counted per (run, sn, level, outer_fold), so each
    sample's group holds at most one row per level and fold.
    """
    rows = _scored(spark, root)
    cells = rows.groupBy("run", "sn", "level", "outer_fold").agg(F.count(F.lit(1)).alias("_n"))
    per_sample = Window.partitionBy("run", "sn")
    final_fold = F.when(F.col("level") == "final", F.col("outer_fold"))
    tagged = cells.withColumn("_tests", F.collect_set(final_fold).over(per_sample)).withColumn(
        "_finals", F.sum(F.when(F.col("level") == "final", F.col("_n")).otherwise(0)).over(per_sample)
    )
    in_test = F.array_contains(F.col("_tests"), F.col("outer_fold"))
    problem = (
        F.when((F.col("level") == "inner") & in_test, "inner_in_test")
        .when((F.col("level") == "outer") & ~in_test, "outer_wrong_fold")
    )
    fold_issues = tagged.where(problem.isNotNull()).groupBy("run", "sn", problem.alias("problem")).agg(
        F.sum("_n").alias("detail")
    )
    per = cells.groupBy("run", "sn").agg(
        F.sum(F.when(F.col("level") == "final", F.col("_n")).otherwise(0)).alias("_finals"),
        F.sum(F.when(F.col("level").isin(*BASE_LEVELS), F.col("_n")).otherwise(0)).alias("_base"),
    )
    several = per.where(F.col("_finals") > 1).select("run", "sn", F.lit("several_finals").alias("problem"),
                                                    F.col("_finals").alias("detail"))
    missing = per.where((F.col("_finals") == 0) & (F.col("_base") > 0)).select(
        "run", "sn", F.lit("no_final").alias("problem"), F.col("_base").alias("detail")
    )
    return fold_issues.unionByName(several).unionByName(missing).select(
        "run", "sn", "problem", F.col("detail").cast("bigint")
    )


# ------------------------------------------------------------------ bootstrap

def poisson_one(u: F.Column, terms: int = 12) -> F.Column:
    """Poisson(1) draw by inverting its CDF at the uniform ``u``.

    Resampling n rows with replacement gives each row a Binomial(n, 1/n)
    count, which tends to Poisson(1); drawing it per row keeps every
    resample a distributed, shuffle-free column.
    """
    import math

    cdf, p, expr = 0.0, math.exp(-1.0), None
    for k in range(terms):
        cdf += p
        expr = F.when(u < F.lit(cdf), F.lit(k)) if expr is None else expr.when(u < F.lit(cdf), F.lit(k))
        p = p / (k + 1)
    return expr.otherwise(F.lit(terms))


def bootstrap_auc_interval(spark: SparkSession, root: str, resamples: int = 1000,
                           seed: int = SEED) -> DataFrame:
    """95% percentile bootstrap interval of each run's pooled stacked AUC."""
    finals = _finals(spark, root).select("run", "sn", "outer_fold", "score", "label")
    exact = curves.roc_auc(finals, ["run"]).select("run", "auc")
    reps = finals.withColumn("_r", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))))
    draw = fast_uniform(seed, "boot", F.col("_r"), F.col("run"), F.col("sn"), F.col("outer_fold"), F.col("score"))
    weighted = reps.withColumn("_w", poisson_one(draw)).where(F.col("_w") > 0)
    counts = curves.score_counts(weighted, ["run", "_r"], weight="_w")
    boot = curves.auc_from_running(curves.running_counts(counts, ["run", "_r"]), ["run", "_r"])
    bounds = boot.where(F.col("auc").isNotNull()).groupBy("run").agg(
        F.percentile("auc", F.array(F.lit(0.025), F.lit(0.975))).alias("_b")
    )
    return exact.join(bounds, "run", "left").select(
        "run", "auc", F.col("_b")[0].alias("lower"), F.col("_b")[1].alias("upper")
    )

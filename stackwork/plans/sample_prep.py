"""Jobs that prepare the labeled input for the ensemble.

Each job takes ``(spark, root)``, reads ``samples`` (and ``scores`` where
a run's recorded folds are needed) and returns a DataFrame. Folds, bags and
splits are columns drawn from hashes, so the same seed always gives the same
assignment. Jobs with a stored result write it, and what they set aside,
below the checkpoint root, and return the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwork.functions.text import parse_run_name
from stackwork.operators import samples as smp
from stackwork.operators import sampling
from stackwork.operators.joins import join_stats
from stackwork.sources.tables import read_back, read_table, scratch_path

SEED = sampling.DEFAULT_SEED


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return smp.valid_samples(read_table(spark, root, "samples"))


def validate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Valid labeled rows, one per sample key, stored beside the quarantine and the dataset flags."""
    out = scratch_path(spark, "validated-samples")
    result = smp.validate(read_table(spark, root, "samples"))
    smp.write_validation(result, out)
    return read_back(result.valid, f"{out}/valid")


def quarantine_samples(spark: SparkSession, root: str) -> DataFrame:
    """Invalid input rows with the reason they were set aside."""
    return smp.quarantine(read_table(spark, root, "samples"))


def dataset_flags(spark: SparkSession, root: str) -> DataFrame:
    """Datasets with one class or with positives in the majority."""
    return smp.dataset_flags(_valid(spark, root))


def run_validation(spark: SparkSession, root: str, out_dir: str, mode: str = "errorifexists") -> dict:
    """Validate ``samples`` and write valid rows, quarantine and flags under ``out_dir``."""
    result = smp.validate(read_table(spark, root, "samples"))
    smp.write_validation(result, out_dir, mode)
    return {"quarantined": spark.read.parquet(f"{out_dir}/quarantine").count(),
            "flagged": spark.read.parquet(f"{out_dir}/flags").count()}


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Key, feature array in table order and double label of every valid sample."""
    return smp.assemble_features(_valid(spark, root))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Features of every valid sample scaled to [0, 1] per dataset."""
    return smp.minmax_scale(_valid(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Positives, negatives and their ratio per dataset."""
    return smp.class_balance(_valid(spark, root))


def kfold_assign(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Outer fold 0..k-1 of every valid sample."""
    return sampling.kfold_assign(_valid(spark, root), k, seed).select("dataset", "sn", "fold")


def nested_kfold_assign(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Inner fold of every valid sample in each outer training set it belongs to."""
    return sampling.nested_kfold_assign(_valid(spark, root), seed=seed).select(
        "dataset", "sn", "outer_fold", "inner_fold"
    )


def stratified_split(spark: SparkSession, root: str, train_weight: float = 0.8,
                     test_weight: float = 0.2, seed: int = 7777) -> DataFrame:
    """Per-class train/test split of every dataset's valid rows."""
    df = sampling.stratified_split(_valid(spark, root), train_weight, test_weight, seed)
    return df.select("dataset", "sn", F.col("label").cast("double").alias("label"), "part")


def undersample_bags(spark: SparkSession, root: str, bags: int = 10, seed: int = SEED) -> DataFrame:
    """Ten class-balanced bags per dataset: all minority rows, majority at rate minority/majority."""
    df = sampling.undersample_bags(_valid(spark, root), ["dataset"], bags, seed)
    return df.select("dataset", "bag", "sn", F.col("label").cast("double").alias("label"))


def balance_classes_exact(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Per dataset, all of the smaller class and exactly as many of the larger."""
    df = sampling.balance_exact(_valid(spark, root), ["dataset"], seed)
    return df.select("dataset", "sn", F.col("label").cast("double").alias("label"))


def key_split(spark: SparkSession, root: str, parts: int = 10, seed: int = SEED) -> DataFrame:
    """Ten-way key split: per part, its test rows and every other key as training rows."""
    return sampling.key_split(_valid(spark, root), parts, seed).select("dataset", "part", "sn", "role")


# --------------------------------------------------------------- CSV exchange

SAMPLES_SCHEMA = T.StructType(
    [T.StructField("sn", T.LongType()), T.StructField("dataset", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in smp.FEATURES]
    + [T.StructField("label", T.IntegerType())]
)


# Text comes back as it was: white space, quotes and line breaks included.
CSV_TEXT = {"escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Headed delimited text; NULL is ``\\N``, empty text an empty field, NaN is written as 'NaN'."""
    df.write.mode(mode).options(header=True, sep=sep, **CSV_TEXT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read headed delimited text with an explicit schema (no inference pass)."""
    return spark.read.schema(schema).options(
        header=True, sep=sep, mode="FAILFAST", multiLine=True, **CSV_TEXT).csv(path)


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export ``samples`` as headed CSV under the checkpoint root and read it back."""
    samples = read_table(spark, root, "samples")
    path = scratch_path(spark, "samples-csv")
    write_csv(samples, path)
    return read_csv(spark, path, SAMPLES_SCHEMA).select(*samples.columns)


# --------------------------------------------------------- runs' recorded folds

def run_datasets(scores: DataFrame) -> DataFrame:
    """Distinct runs of the score store with the dataset parsed from the name."""
    runs = scores.select("run").distinct()
    parts = parse_run_name(F.col("run"))
    return runs.select("run", parts["dataset"].alias("dataset")).where(F.col("dataset").isNotNull())


def recorded_test_folds(scores: DataFrame) -> DataFrame:
    """(run, outer_fold, sn) of every sample a run's final scores hold out."""
    return scores.where(F.col("level") == "final").select("run", "outer_fold", "sn").distinct()


def fold_training_sets(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each run's outer training sets: valid samples of its dataset minus the recorded test fold."""
    scores = read_table(spark, root, "scores")
    valid = _valid(spark, root).select("dataset", "sn")
    per_run = join_stats(valid, run_datasets(scores), "dataset").withColumn(
        "outer_fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    )
    return per_run.join(recorded_test_folds(scores), ["run", "outer_fold", "sn"], "left_anti").select(
        "run", "outer_fold", "sn"
    ).distinct()


# ------------------------------------------------------------- prepared folds

def nested_fold_rows(scaled: DataFrame, k_outer: int = 5, k_inner: int = 5, seed: int = SEED) -> DataFrame:
    """Every valid sample's place in the 5x5 nested folds.

    Outer rows: role 'test' in the sample's own outer fold, 'train' in the
    others (inner_fold NULL). Inner rows, for each outer fold the sample
    trains in: 'test' in its inner fold, 'train' in the other inner folds.
    """
    base = sampling.kfold_assign(scaled, k_outer, seed, "_own")
    outer = base.withColumn("outer_fold", F.explode(F.sequence(F.lit(0), F.lit(k_outer - 1)))).select(
        "dataset", "sn", F.lit("outer").alias("level"), "outer_fold",
        F.lit(None).cast("int").alias("inner_fold"),
        F.when(F.col("outer_fold") == F.col("_own"), "test").otherwise("train").alias("role"),
        "features", "label",
    )
    nested = sampling.inner_folds(base, "_own", k_outer, k_inner, seed).withColumnRenamed(
        "inner_fold", "_inner"
    )
    inner = nested.withColumn("inner_fold", F.explode(F.sequence(F.lit(0), F.lit(k_inner - 1)))).select(
        "dataset", "sn", F.lit("inner").alias("level"), "outer_fold", "inner_fold",
        F.when(F.col("inner_fold") == F.col("_inner"), "test").otherwise("train").alias("role"),
        "features", "label",
    )
    return outer.unionByName(inner)


def training_class_gaps(folds: DataFrame) -> DataFrame:
    """Training sets (dataset, level, outer_fold, inner_fold) that lack a class."""
    train = folds.where(F.col("role") == "train")
    counts = train.groupBy("dataset", "level", "outer_fold", "inner_fold").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    return counts.where((F.col("pos") == 0) | (F.col("neg") == 0))


def store_folds(samples: DataFrame, out_dir: str, mode: str = "errorifexists", seed: int = SEED) -> DataFrame:
    """Write the quarantine, the nested folds and the training sets lacking a class; return the folds."""
    validation = smp.validate(samples)
    smp.write_validation(validation, f"{out_dir}/validation", mode)
    valid = read_back(validation.valid, f"{out_dir}/validation/valid")
    folds = nested_fold_rows(smp.minmax_scale(valid), seed=seed)
    by = ["level", "outer_fold", "inner_fold"]
    folds.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(f"{out_dir}/folds")
    stored = read_back(folds, f"{out_dir}/folds")
    training_class_gaps(stored).write.mode(mode).parquet(f"{out_dir}/class_gaps")
    return stored


def prepare_features(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Scaled features of every valid sample in its 5x5 nested train/test folds, as stored."""
    return store_folds(read_table(spark, root, "samples"), scratch_path(spark, "prepared-folds"), seed=seed)


class MissingClassError(ValueError):
    """A training set lacks one of the two classes."""


def write_prepared_folds(spark: SparkSession, root: str, out_dir: str, overwrite: bool = False,
                         seed: int = SEED) -> DataFrame:
    """Store nested folds for later phases and return them.

    Refuses to replace existing output unless ``overwrite``. When a dataset
    has a training set lacking a class, a ``MissingClassError`` names the first
    such fold after all are stored; ``class_gaps`` lists every one.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    stored = store_folds(read_table(spark, root, "samples"), out_dir, mode, seed)
    gaps = spark.read.parquet(f"{out_dir}/class_gaps")
    first = gaps.orderBy("dataset", "level", "outer_fold", "inner_fold").first()
    if first is not None:
        raise MissingClassError(
            f"dataset {first['dataset']}: {first['level']} training set of outer fold {first['outer_fold']}"
            f", inner fold {first['inner_fold']} has {first['pos']} positives and {first['neg']} negatives"
        )
    return stored

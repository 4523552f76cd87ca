"""Validation and preparation of the labeled input table.

The ensemble assumes one row per sample key, a 0/1 label and numeric,
non-null features. ``valid_samples`` enforces that with one grouped
aggregate per key (partial aggregation on the map side, so a hot key does
not land in one task), and everything downstream starts from its output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwork.operators.joins import join_stats
from stackwork.sources.tables import read_back

KEY = "sn"
GROUP = "dataset"
LABEL = "label"
# Feature columns of the labeled table, in table order.
FEATURES = [f"f{i:02d}" for i in range(1, 13)]


def _features_ok(prefix: str = "") -> Column:
    conds = [F.col(prefix + f).isNotNull() & ~F.isnan(F.col(prefix + f)) for f in FEATURES]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _label_ok(col: Column) -> Column:
    return col.isNotNull() & col.isin(0, 1)


def valid_samples(samples: DataFrame) -> DataFrame:
    """One row per valid sample key, columns as in the input.

    Valid: key not null, label 0 or 1, every feature non-null and not NaN.
    Exact repeats count once; a key with two or more different rows is
    invalid in all of them.
    """
    cols = samples.columns
    row = F.struct(*[F.col(c) for c in cols])
    per_key = (
        samples.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
        .where(F.col("lo").eqNullSafe(F.col("hi")))
        .select("lo.*")
    )
    return per_key.where(_label_ok(F.col(LABEL)) & _features_ok()).select(
        *[F.col(c) for c in cols if c != LABEL], F.col(LABEL).cast("int").alias(LABEL)
    ).select(*cols)


def quarantine(samples: DataFrame) -> DataFrame:
    """Invalid input rows, each distinct row once, with a reason and copy count.

    Reasons, first match wins: 'null_key', 'duplicate_key' (the key has two
    or more different rows), 'bad_label', 'bad_feature'.
    """
    cols = samples.columns
    distinct_rows = samples.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    variants = (
        distinct_rows.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    tagged = distinct_rows.join(variants, KEY, "left").withColumn(
        "reason",
        F.when(F.col(KEY).isNull(), "null_key")
        .when(F.col("variants") > 1, "duplicate_key")
        .when(~_label_ok(F.col(LABEL)), "bad_label")
        .when(~_features_ok(), "bad_feature"),
    )
    return tagged.where(F.col("reason").isNotNull()).select(*cols, "copies", "reason")


def class_balance(valid: DataFrame) -> DataFrame:
    """Per dataset: positives, negatives and pos/neg (NULL without negatives)."""
    return (
        valid.groupBy(GROUP)
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("pos"),
            F.count_if(F.col(LABEL) == 0).alias("neg"),
        )
        .withColumn("ratio", F.try_divide(F.col("pos").cast("double"), F.col("neg").cast("double")))
        .select(GROUP, F.col("pos").cast("bigint"), F.col("neg").cast("bigint"), "ratio")
    )


def dataset_flags(valid: DataFrame) -> DataFrame:
    """Datasets the ensemble cannot treat as intended: one class or positives in the majority."""
    return class_balance(valid).select(
        GROUP,
        "pos",
        "neg",
        F.when((F.col("pos") == 0) | (F.col("neg") == 0), "one_class")
        .when(F.col("pos") > F.col("neg"), "positives_majority")
        .alias("flag"),
    ).where(F.col("flag").isNotNull())


@dataclass
class Validation:
    valid: DataFrame
    quarantine: DataFrame
    flags: DataFrame


def validate(samples: DataFrame) -> Validation:
    valid = valid_samples(samples)
    return Validation(valid=valid, quarantine=quarantine(samples), flags=dataset_flags(valid))


def write_validation(result: Validation, out_dir: str, mode: str = "errorifexists") -> None:
    """Write the valid table, the quarantine and the dataset flags under ``out_dir``.

    The flags are taken from the written table, so rows are validated once.
    """
    result.valid.hint("rebalance", GROUP).write.mode(mode).partitionBy(GROUP).parquet(f"{out_dir}/valid")
    result.quarantine.write.mode(mode).parquet(f"{out_dir}/quarantine")
    dataset_flags(read_back(result.valid, f"{out_dir}/valid")).write.mode(mode).parquet(f"{out_dir}/flags")


def assemble_features(valid: DataFrame) -> DataFrame:
    """dataset, sn, features = [f01..f12] in table order, label as double."""
    return valid.select(
        GROUP,
        KEY,
        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
        F.col(LABEL).cast("double").alias(LABEL),
    )


def feature_ranges(valid: DataFrame) -> DataFrame:
    """Per dataset, min and max of every feature."""
    aggs = []
    for f in FEATURES:
        aggs += [F.min(f).alias(f"{f}_min"), F.max(f).alias(f"{f}_max")]
    return valid.groupBy(GROUP).agg(*aggs)


def minmax_scale(valid: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Scale every feature to [0, 1] per dataset; a constant feature becomes 0.5.

    ``ranges`` defaults to the ranges of ``valid`` itself (test rows
    included). The range table has one row per dataset and is joined with a
    checked broadcast, so a dataset holding most rows is not a hot key.
    """
    if ranges is None:
        ranges = feature_ranges(valid)
    joined = join_stats(valid, ranges, GROUP)
    scaled = []
    for f in FEATURES:
        lo, hi = F.col(f"{f}_min"), F.col(f"{f}_max")
        scaled.append(
            F.when(hi == lo, F.lit(0.5)).otherwise((F.col(f) - lo) / (hi - lo))
        )
    return joined.select(
        GROUP, KEY, F.array(*scaled).alias("features"), F.col(LABEL).cast("double").alias(LABEL)
    )

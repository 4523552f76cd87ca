"""Import of headed CSV text that nobody has described.

Records are read as text first. Those with more or fewer fields than the
header are set aside; the others decide each column's type.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwork.sources.tables import scratch_path

# Whole numbers, and numbers with the names that CSV writers give to those without digits.
WHOLE = r"^\s*[+-]?[0-9]+\s*$"
NUMBER = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|Inf|inf)\s*$"

# What an empty field reads as before it becomes null: a private-use character, so that quoted empty text stays apart.
_EMPTY = chr(0xE000)


@dataclass
class CsvImport:
    rows: DataFrame
    types: DataFrame
    damaged: DataFrame


def _all(column: str, matches: Column) -> Column:
    """Whether every value of a column matches; null and empty fields don't count."""
    return F.coalesce(F.bool_and(F.when(F.length(column) > 0, matches)), F.lit(True))


def import_csv(spark: SparkSession, path: str, text: Collection[str] = (), sep: str = ",") -> CsvImport:
    """Read the CSV files at ``path`` with types found from their undamaged records.

    A column is bigint if all its values are whole numbers that fit, double if
    all are numbers, NaN or infinite, else string, as are the columns named in
    ``text``. An empty field is null, a quoted one empty text. Quoted text may
    hold separators, doubled quotes and line breaks. Rows, the table of types
    (column, type) and the damaged records (record) are written below the
    checkpoint root. Every file starts with the header.
    """
    options = {"header": True, "sep": sep, "escape": '"', "multiLine": True, "lineSep": "\n", "nullValue": _EMPTY}
    columns = spark.read.options(**options).csv(path).columns
    record = "_" * (1 + max(map(len, columns)))  # longer than any column's name
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, record]])
    out = scratch_path(spark, "csv-import")
    spark.read.schema(schema).options(columnNameOfCorruptRecord=record, **options).csv(path).write.parquet(f"{out}/records")
    records = spark.read.schema(schema).parquet(f"{out}/records")
    records.where(F.col(record).isNotNull()).select(F.col(record).alias("record")).write.parquet(f"{out}/damaged")
    good = records.where(F.col(record).isNull()).drop(record)

    quoted = {c: "`" + c.replace("`", "``") + "`" for c in columns}
    open_columns = [c for c in columns if c not in text]
    found = good.agg(F.lit(True), *[f for c in open_columns for f in (
        _all(quoted[c], F.col(quoted[c]).rlike(WHOLE) & F.col(quoted[c]).try_cast("bigint").isNotNull()),
        _all(quoted[c], F.col(quoted[c]).rlike(NUMBER)))]).first()[1:]
    types = dict.fromkeys(columns, "string") | {
        c: "bigint" if whole else "double" if number else "string"
        for c, whole, number in zip(open_columns, found[::2], found[1::2])}
    spark.createDataFrame(list(types.items()), "column string, type string").coalesce(1).write.parquet(f"{out}/types")

    def typed(c: str) -> Column:
        value = F.col(quoted[c])
        return (value if types[c] == "string" else F.when(F.length(value) > 0, value).cast(types[c])).alias(c)

    return CsvImport(rows=good.select(*map(typed, columns)), types=spark.read.parquet(f"{out}/types"),
                     damaged=spark.read.parquet(f"{out}/damaged"))

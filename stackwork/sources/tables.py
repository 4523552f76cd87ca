"""Reading the input tables and writing results.

Inputs are Parquet tables named ``<root>/<name>.parquet``. Reads go through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_source(root: str, name: str) -> str:
    """A path for file streams over the table ``name``, be it one file or a folder of files.

    A stream's source is a folder or a pattern, so this is a pattern that only the table matches.
    """
    return f"{table_path(root, name)[:-1]}[t]"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so
    the data survives the loss of any single executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one job's output."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table that ``df`` was written to, with the columns and types of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts a long lineage (iterative fits, many unions) so a lost executor
    recomputes from the written table, not from the start of the job.
    """
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)

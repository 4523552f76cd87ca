"""Scheduler reports read from the run folders they were left in.

Reports lie at ``<folder>/<dataset>/r<run>/n<cores>.stdout``. Files are read
whole and parsed one by one in parallel; only their names pass through the
driver, which Spark's own file listing keeps there anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwork.operators.runlogs import report_fields

_RUN_FOLDERS = "*/*"
_EMPTY_CONTENTS = "file string, length bigint, content binary"


def _below(file: Column) -> Column:
    """The last three parts of a file's URL: dataset, run and file name, still encoded."""
    return F.regexp_extract(file, r"[^/]+/[^/]+/[^/]+$", 0)


def scan_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in the run folders below ``folder`` with its size, outcome and usage.

    Returns path (below the folder, as the file system shows it), bytes, data,
    run, cores, succeeded, duration, cpu, avemem and maxmem. What a text or
    path doesn't give is null; ``succeeded`` is then false. Folder names may
    start with '_' or '.'; Spark would pass over those, so run folders are
    named to it one by one. A folder without reports gives an empty table.
    """
    runs = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_RUN_FOLDERS}")
    if runs.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(runs):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{folder}/{_RUN_FOLDERS}")
        names = files.inputFiles()
        contents = files.select(_below(F.col("_metadata.file_path")).alias("file"), "length", "content")
    else:
        names, contents = [], spark.createDataFrame([], _EMPTY_CONTENTS)
    # url_decode reads '+' as a blank
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    # scans leave out empty files, which are in the listing
    listed = spark.createDataFrame([(name,) for name in names], "file string").select(_below(F.col("file")).alias("file"))
    texts = listed.join(contents, "file", "left").select(
        path.alias("path"), F.coalesce("length", F.lit(0)).alias("bytes"),
        F.coalesce(F.col("content").cast("string"), F.lit("")).alias("content"))
    return report_fields(texts, keep=["path", "bytes"]).select(
        "path", "bytes", F.col("dataset").alias("data"), "run", "cores", "succeeded", "duration", "cpu", "avemem", "maxmem")

"""Incremental HPC usage table from scheduler stdout files as they arrive.

Report rows (path, content) arrive as Parquet files in a folder. A file
stream parses each new file row by row, joins the static input-size
lookup, and hands every micro-batch to ``foreachBatch``, which writes the
usage rows and the failed runs of that batch to a folder named after the
batch id. Replaying a batch after a failure overwrites the same folder, and
the file source's checkpoint records which files were taken, so a restart
neither loses nor doubles rows. The usage table is the union of the batch
folders, with one row per (data, run, cores) kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwork.operators import runlogs
from stackwork.operators.joins import checkpointed, fits_broadcast
from stackwork.sources.tables import read_table, scratch_path, stream_source

REPORT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.StringType())])
USAGE_COLUMNS = ["data", "size", "run", "cores", "duration", "cpu", "noncpu", "avemem", "maxmem"]


def usage_from_reports(reports: DataFrame, sizes: DataFrame, broadcast: bool = True) -> DataFrame:
    """Parsed report rows with input size and non-CPU time; ``succeeded`` kept."""
    parsed = runlogs.report_fields(reports)
    joined = parsed.join(F.broadcast(sizes) if broadcast else sizes, "dataset", "left")
    return joined.withColumn(
        "noncpu", runlogs.non_cpu_seconds(F.col("cores"), 1, F.col("duration"), F.col("cpu"))
    ).withColumnRenamed("dataset", "data")


def start_usage_stream(spark: SparkSession, source: str, input_sizes: DataFrame, out_dir: str,
                       checkpoint: str, max_files_per_trigger: int | None = None, file_glob: str | None = None,
                       available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``.

    ``input_sizes`` (dataset, size) is one row per dataset; it is
    checkpointed once and broadcast to every batch when its row count is
    within the broadcast limit. Usage rows go to ``out_dir/usage/batch=<id>``, failed
    runs as tab-separated text to ``out_dir/failed/batch=<id>``.
    """
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reports = reader.parquet(source)
    sizes = checkpointed(input_sizes.select("dataset", "size"))
    small = fits_broadcast(sizes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = usage_from_reports(batch, sizes, small).persist()
        rows.where("succeeded").select(*USAGE_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(out_dir, "usage", f"batch={batch_id}")
        )
        rows.where(~F.col("succeeded")).select("data", "run", "cores").write.mode("overwrite").option(
            "sep", "\t"
        ).option("header", True).csv(os.path.join(out_dir, "failed", f"batch={batch_id}"))
        rows.unpersist()

    writer = reports.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_usage(spark: SparkSession, out_dir: str) -> DataFrame:
    """The usage table so far: one row per (data, run, cores)."""
    path = os.path.join(out_dir, "usage")
    schema = T.StructType([
        T.StructField("data", T.StringType()), T.StructField("size", T.LongType()),
        T.StructField("run", T.IntegerType()), T.StructField("cores", T.IntegerType()),
        T.StructField("duration", T.LongType()), T.StructField("cpu", T.DoubleType()),
        T.StructField("noncpu", T.DoubleType()), T.StructField("avemem", T.StringType()),
        T.StructField("maxmem", T.StringType()), T.StructField("batch", T.LongType()),
    ])
    usage = spark.read.schema(schema).parquet(path)
    latest = usage.groupBy("data", "run", "cores").agg(F.max_by(F.struct(*USAGE_COLUMNS), "batch").alias("_u"))
    return latest.select("_u.*")


def stream_job_reports(spark: SparkSession, root: str) -> DataFrame:
    """Usage table built by streaming ``job_reports`` to completion; equals ``job_usage_report``."""
    base = scratch_path(spark, "stream-job-reports")
    sizes = runlogs.input_sizes(read_table(spark, root, "output_files"))
    query = start_usage_stream(spark, stream_source(root, "job_reports"), sizes,
                               os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return read_usage(spark, os.path.join(base, "out"))

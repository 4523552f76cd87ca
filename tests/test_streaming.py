"""Streaming jobs: the final result equals the batch job, across restarts and repeats."""

from __future__ import annotations

import os

from stackwork.operators import runlogs
from stackwork.plans import run_reports
from stackwork.streaming import job_reports as report_stream
from tests.oracle import normalized


def _split(df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` separate files, each arriving as one stream file."""
    df.repartition(parts).write.parquet(folder)


def test_report_stream_survives_restart_and_repeats(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    reports = spark.read.parquet(os.path.join(root, "job_reports.parquet"))
    sizes = runlogs.input_sizes(spark.read.parquet(os.path.join(root, "output_files.parquet")))
    incoming = str(tmp_path / "incoming")
    _split(reports, incoming, 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = report_stream.start_usage_stream(spark, incoming, sizes, out, ckpt, max_files_per_trigger=1)
    first.awaitTermination()
    # A second start with the same checkpoint finds nothing new and adds nothing.
    again = report_stream.start_usage_stream(spark, incoming, sizes, out, ckpt, max_files_per_trigger=1)
    again.awaitTermination()
    got = report_stream.read_usage(spark, out)
    want = run_reports.job_usage_report(spark, root)
    assert normalized(got.collect()) == normalized(want.collect())


def test_registered_report_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = report_stream.stream_job_reports(spark, root)
    want = run_reports.job_usage_report(spark, root)
    assert got.columns == want.columns
    assert normalized(got.collect()) == normalized(want.collect())

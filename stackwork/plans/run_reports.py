"""Time, memory and disk analytics of ensemble runs on two platforms.

HPC runs leave scheduler stdout files (``job_reports``) and output
directories (``output_files``); cluster runs leave profiler rows
(``cluster_runs``), recursive store listings (``store_listing``) and
stage-timing records (``timing_files``). Each job takes ``(spark, root)``
and returns one DataFrame; parsing is per row, and aggregation is by
platform, dataset and core count.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwork.functions.hashing import fast_uniform
from stackwork.functions.math import safe_log10_minutes
from stackwork.functions.text import parse_run_name
from stackwork.operators import runlogs
from stackwork.operators.joins import join_stats
from stackwork.operators.ranking import rank_descending
from stackwork.plans.sample_prep import read_csv, write_csv
from stackwork.plans.score_reports import fold_auc_table, _finals
from stackwork.sources.tables import materialize, read_table, scratch_path

log = logging.getLogger(__name__)

BASE_MODELS = ["randomForest", "logistic", "svm", "naivebayes", "decisiontree"]
MIN_CPU_SECONDS = 1000.0
SEED = 42
# Combinations of first draws that bootstrap resamples are spread over.
MAX_COMBINATIONS = 1_000_000


def _reports(spark: SparkSession, root: str, units=("KB", "MB", "GB", "TB")) -> DataFrame:
    return runlogs.report_fields(read_table(spark, root, "job_reports"), units)


def _cluster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cluster_runs").dropDuplicates()


# ------------------------------------------------------------- HPC reports

def job_durations(spark: SparkSession, root: str) -> DataFrame:
    """Start, end and elapsed seconds of every HPC job stdout file."""
    return _reports(spark, root).select("dataset", "run", "cores", "started", "ended", "duration")


def memory_gb(spark: SparkSession, root: str) -> DataFrame:
    """Peak and average memory of every HPC job report, in gigabytes."""
    return _reports(spark, root).select("dataset", "run", "cores", "max_mem_gb", "avg_mem_gb")


def usage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every report with input size and non-CPU time (cores + 1 slots)."""
    reports = _reports(spark, root)
    sizes = runlogs.input_sizes(read_table(spark, root, "output_files"))
    joined = join_stats(reports, sizes, "dataset", "left")
    return joined.withColumn(
        "noncpu", runlogs.non_cpu_seconds(F.col("cores"), 1, F.col("duration"), F.col("cpu"))
    )


def usage_table(reports: DataFrame) -> DataFrame:
    """One usage row per succeeded HPC run: input size, time and memory."""
    return reports.where("succeeded").select(
        F.col("dataset").alias("data"), "size", "run", "cores", "duration", "cpu", "noncpu", "avemem", "maxmem"
    )


def failures(reports: DataFrame) -> DataFrame:
    """(data, run, cores) of every report without a success line."""
    return reports.where(~F.col("succeeded")).select(F.col("dataset").alias("data"), "run", "cores")


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """(data, run, cores) of every report without a success line."""
    return failures(_reports(spark, root))


def write_job_usage(spark: SparkSession, root: str, out_dir: str, mode: str = "overwrite") -> int:
    """Write the usage table and the tab-separated failed runs; return the failure count."""
    parsed = materialize(usage_rows(spark, root), spark, "parsed-reports")
    usage_table(parsed).write.mode(mode).parquet(f"{out_dir}/usage")
    failures(parsed).write.mode(mode).option("header", True).option("sep", "\t").csv(f"{out_dir}/failed")
    return spark.read.option("header", True).option("sep", "\t").csv(f"{out_dir}/failed").count()


def job_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """The usage table as stored, beside the list of failed runs; their number is logged."""
    out = scratch_path(spark, "job-usage")
    failures = write_job_usage(spark, root, out)
    log.info("%d HPC runs failed; listed in %s/failed", failures, out)
    return spark.read.parquet(f"{out}/usage")


def job_outcomes(spark: SparkSession, root: str, runs: int = 10) -> DataFrame:
    """Expected runs 1-10 of every HPC dataset and core count: succeeded, failed or missing."""
    reports = _reports(spark, root).where(F.col("dataset").isNotNull())
    per_run = reports.groupBy("dataset", "cores", "run").agg(F.bool_or("succeeded").alias("_ok"))
    grid = reports.select("dataset", "cores").distinct().withColumn(
        "run", F.explode(F.sequence(F.lit(1), F.lit(runs)))
    )
    status = grid.join(per_run, ["dataset", "cores", "run"], "left").withColumn(
        "status",
        F.when(F.col("_ok"), "succeeded").when(F.col("_ok").isNotNull(), "failed").otherwise("missing"),
    )
    failures = status.groupBy("dataset", "cores").agg(F.count_if(F.col("status") == "failed").alias("failures"))
    return status.join(failures, ["dataset", "cores"]).select(
        "dataset", "cores", "run", "status", F.col("failures").cast("bigint")
    )


def non_cpu_time(spark: SparkSession, root: str) -> DataFrame:
    """Non-CPU core seconds of every HPC report (extra slot 1) and cluster run (extra slot 0)."""
    hpc = _reports(spark, root).select(
        F.lit("hpc").alias("platform"), "dataset", "cores", "run", "duration", "cpu",
        runlogs.non_cpu_seconds(F.col("cores"), 1, F.col("duration"), F.col("cpu")).alias("noncpu"),
    )
    cluster = _cluster(spark, root).select(
        F.lit("cluster").alias("platform"), F.col("data").alias("dataset"), F.col("n_cores").alias("cores"),
        "run", F.col("runtime_s").alias("duration"), (F.col("cputime_ms") / 1000.0).alias("cpu"),
    ).withColumn("noncpu", runlogs.non_cpu_seconds(F.col("cores"), 0, F.col("duration"), F.col("cpu")))
    return hpc.unionByName(cluster)


# ------------------------------------------------------- both platforms

def unify_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run records of both platforms in one schema."""
    hpc = usage_table(usage_rows(spark, root)).select(
        F.lit("hpc").alias("platform"), F.col("data").alias("dataset"), "cores", "run",
        F.col("duration").alias("elapsed"), F.col("cpu").alias("cpu_s"), F.col("noncpu").alias("noncpu_s"),
    )
    cluster = _cluster(spark, root).select(
        F.lit("cluster").alias("platform"), F.col("data").alias("dataset"), F.col("n_cores").alias("cores"),
        "run", F.col("runtime_s").alias("elapsed"), (F.col("cputime_ms") / 1000.0).alias("cpu_s"),
    ).withColumn("noncpu_s", runlogs.non_cpu_seconds(F.col("cores"), 0, F.col("elapsed"), F.col("cpu_s")))
    return hpc.unionByName(cluster)


def valid_runs(spark: SparkSession, root: str, min_cpu: float = MIN_CPU_SECONDS) -> DataFrame:
    """Unified runs without HPC records of implausibly little CPU time (<= min_cpu)."""
    runs = unify_runs(spark, root)
    keep = (F.col("platform") != "hpc") | (F.col("cpu_s") > F.lit(min_cpu))
    return runs.where(F.coalesce(keep, F.lit(False)))


TIME_MEASURES = ["elapsed", "cpu", "noncpu", "cpu_per_core", "noncpu_per_core"]


def time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per valid run: elapsed, CPU and non-CPU time, total and per core, in log10 minutes."""
    runs = valid_runs(spark, root)
    cores = F.col("cores")
    return runs.select(
        "platform", "dataset", "cores", "run",
        safe_log10_minutes(F.col("elapsed")).alias("log_elapsed"),
        safe_log10_minutes(F.col("cpu_s")).alias("log_cpu"),
        safe_log10_minutes(F.col("noncpu_s")).alias("log_noncpu"),
        safe_log10_minutes(F.try_divide(F.col("cpu_s"), cores)).alias("log_cpu_per_core"),
        safe_log10_minutes(F.try_divide(F.col("noncpu_s"), cores)).alias("log_noncpu_per_core"),
    )


def time_scaling_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean log10 minutes of each time measure by platform, dataset and cores."""
    profile = time_profile(spark, root)
    return profile.groupBy("platform", "dataset", "cores").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *[F.avg(f"log_{m}").alias(f"log_{m}") for m in TIME_MEASURES],
    )


def memory_scaling_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean average and peak memory in gigabytes by platform, dataset and cores."""
    hpc = _reports(spark, root, ("KB", "MB", "GB")).where("succeeded").select(
        F.lit("hpc").alias("platform"), "dataset", "cores", "avg_mem_gb", "max_mem_gb"
    )
    cluster = _cluster(spark, root).select(
        F.lit("cluster").alias("platform"), F.col("data").alias("dataset"), F.col("n_cores").alias("cores"),
        (F.col("mean_mem_mb") / 1000.0).alias("avg_mem_gb"), F.lit(None).cast("double").alias("max_mem_gb"),
    )
    return hpc.unionByName(cluster).groupBy("platform", "dataset", "cores").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("avg_mem_gb").alias("avg_mem_gb"),
        F.avg("max_mem_gb").alias("max_mem_gb"),
    )


def speedup_by_cores(spark: SparkSession, root: str) -> DataFrame:
    """Median elapsed time per platform, dataset and cores, with speed-up over one core.

    The exact median holds a group's values in memory; a group is the
    repetitions of one configuration, a handful of rows.
    """
    runs = valid_runs(spark, root).where(F.col("elapsed").isNotNull())
    med = runs.groupBy("platform", "dataset", "cores").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile(F.col("elapsed").cast("double"), 0.5).alias("median_elapsed"),
    )
    one = med.where(F.col("cores") == 1).select("platform", "dataset", F.col("median_elapsed").alias("_one"))
    out = med.join(one, ["platform", "dataset"], "left")
    speedup = F.try_divide(F.col("_one"), F.col("median_elapsed"))
    return out.select(
        "platform", "dataset", "cores", "n", "median_elapsed", speedup.alias("speedup"),
        F.try_divide(speedup, F.col("cores").cast("double")).alias("efficiency"),
    )


def bootstrap_interval(spark: SparkSession, root: str, resamples: int = 1000, seed: int = SEED) -> DataFrame:
    """95% percentile bootstrap interval of each mean log time by platform, dataset, cores, measure.

    Each resample draws as many values as the group has, with replacement, by
    hashes of (seed, group, resample, draw). The first draws of all resamples
    together run evenly through their combinations; purely random ones leave
    the interval of three or four values to chance. A group holds the
    repetitions of one configuration, so its values fit in one row.
    """
    profile = time_profile(spark, root)
    group = ["platform", "dataset", "cores", "measure"]
    stacked = profile.select("platform", "dataset", "cores", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"log_{m}").alias("value")) for m in TIME_MEASURES
    ])).alias("_m")).select("platform", "dataset", "cores", "_m.*").where(F.col("value").isNotNull())
    values = stacked.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("value").alias("mean"),
        F.sort_array(F.collect_list("value")).alias("_values"))

    seeded = [seed, "boot", *[F.col(c) for c in group], F.col("_r")]
    place = (F.col("_r") - 1 + fast_uniform(*seeded)) / F.lit(resamples)

    def drawn(i):
        combinations = F.pow("n", i)
        even = F.floor(place * combinations) % F.col("n")
        return F.get("_values", F.when(combinations <= MAX_COMBINATIONS, even).otherwise(
            F.floor(fast_uniform(*seeded, i) * F.col("n"))).cast("int"))

    means = values.withColumn("_r", F.explode(F.sequence(F.lit(1), F.lit(resamples)))).withColumn(
        "_mean", F.aggregate(F.sequence(F.lit(1), F.col("n").cast("int")), F.lit(0.0), lambda total, i: total + drawn(i))
        / F.col("n"))
    bounds = means.groupBy(*group, "n", "mean").agg(F.percentile("_mean", F.array(F.lit(0.025), F.lit(0.975))).alias("_b"))
    alone = F.col("n") == 1
    return bounds.select(
        *group, "n", "mean", F.when(alone, F.col("mean")).otherwise(F.col("_b")[0]).alias("lower"),
        F.when(alone, F.col("mean")).otherwise(F.col("_b")[1]).alias("upper"))


# -------------------------------------------------------- HPC output files

def model_names(spark: SparkSession, root: str) -> DataFrame:
    """Readable classifier names of HPC result directories."""
    return runlogs.classifier_directories(read_table(spark, root, "output_files"))


def write_artifact_inventory(spark: SparkSession, root: str, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write the inventory as tab-separated text and return the written rows."""
    rows = runlogs.artifact_rows(read_table(spark, root, "output_files"))
    write_csv(rows, out_dir, "\t", mode)
    return read_csv(spark, out_dir, rows.schema, "\t")


def artifact_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every compressed result file of HPC runs with the fields its name encodes, as stored."""
    return write_artifact_inventory(spark, root, scratch_path(spark, "artifact-inventory"))


def _hpc_disk(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "output_files")
    totals = runlogs.run_directory_totals(files)
    sizes = runlogs.input_sizes(files)
    return join_stats(totals, sizes, "dataset", "left")


def intermediate_disk(spark: SparkSession, root: str) -> DataFrame:
    """Per HPC run directory: total, input and intermediate megabytes."""
    disk = _hpc_disk(spark, root)
    total_mb = F.col("total_bytes") / 1e6
    input_mb = F.col("size") / 1e6
    return disk.select(
        "dataset", "run", "cores", total_mb.alias("total_mb"), input_mb.alias("input_mb"),
        (total_mb - input_mb).alias("intermediate_mb"),
    )


# ------------------------------------------------------- cluster listings

def disk_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Disk used per dataset and core count; each group's listing is stored, largest entries first."""
    write_sorted_listings(spark, root, scratch_path(spark, "sorted-listings"))
    return disk_usage(spark, root)


def disk_usage(spark: SparkSession, root: str) -> DataFrame:
    """Gigabytes used by the disk-measurement runs of each dataset and core count."""
    lines = runlogs.disk_run_lines(read_table(spark, root, "store_listing"))
    return lines.groupBy("dataset", "cores").agg((F.sum("bytes") / 1e6 / 1e3).alias("disk_gb"))


def largest_files(spark: SparkSession, root: str) -> DataFrame:
    """Files and directories of disk-measurement runs ranked by size, largest first.

    rank = 1 + lines of the same dataset and cores with more bytes, or equal
    bytes and a smaller path.
    """
    lines = runlogs.disk_run_lines(read_table(spark, root, "store_listing")).where(F.col("n_fields") >= 8)
    ranked = rank_descending(lines.select("dataset", "cores", "path", "bytes"), ["dataset", "cores"], "bytes", "path")
    return ranked.select("dataset", "cores", "path", "bytes", "rank")


def write_sorted_listings(spark: SparkSession, root: str, out_dir: str, mode: str = "overwrite") -> None:
    """Each dataset and core count's listing sorted by bytes, largest first, one folder per group."""
    ranked = largest_files(spark, root)
    (ranked.repartition("dataset", "cores").sortWithinPartitions("dataset", "cores", "rank")
     .write.mode(mode).partitionBy("dataset", "cores").option("sep", "\t").csv(out_dir))


def disk_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Intermediate disk in gigabytes on both platforms per dataset and cores."""
    cluster = disk_usage(spark, root).select(F.lit("cluster").alias("platform"), "dataset", "cores", "disk_gb")
    hpc = _hpc_disk(spark, root).where(F.col("size").isNotNull()).groupBy("dataset", "cores").agg(
        F.avg((F.col("total_bytes") - F.col("size")) / 1e9).alias("disk_gb")
    ).select(F.lit("hpc").alias("platform"), "dataset", "cores", "disk_gb")
    return cluster.unionByName(hpc)


def run_completeness(spark: SparkSession, root: str, runs: int = 10, folds: int = 5) -> DataFrame:
    """Per batch (dataset, cores, launch day): which of runs 1-10 have all final results."""
    lines = runlogs.listing_lines(read_table(spark, root, "store_listing")).where(F.col("dataset").isNotNull())
    finals = [f"finalResult{o}.parquet" for o in range(folds)]
    done = lines.where(F.col("is_dir") & F.col("name").isin(*finals)).groupBy("dataset", "cores", "day", "rep").agg(
        F.count_distinct("name").alias("_k")
    ).where(F.col("_k") == folds).select("dataset", "cores", "day", F.col("rep").alias("run"), F.lit(True).alias("_done"))
    grid = lines.select("dataset", "cores", "day").distinct().withColumn(
        "run", F.explode(F.sequence(F.lit(1), F.lit(runs)))
    )
    return grid.join(done, ["dataset", "cores", "day", "run"], "left").select(
        "dataset", "cores", "day", "run", F.coalesce("_done", F.lit(False)).alias("complete")
    )


def expected_cells(models: list[str] = BASE_MODELS, folds: int = 5) -> list[tuple[str, str, int, int | None, str]]:
    """(stage, model, outer_fold, inner_fold, directory name) of every result a run must write."""
    cells = []
    for m in models:
        for o in range(folds):
            for i in range(folds):
                cells.append(("inner", m, o, i, f"Result/{o}{m}{i}.parquet"))
            cells.append(("outer", m, o, None, f"{m}outer{o}.parquet"))
    return cells


def missing_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster run, the expected inner and outer result directories that are absent.

    The expected cells are a literal array exploded per run (a generator,
    not a join); existing directories are removed with an anti join.
    """
    lines = runlogs.listing_lines(read_table(spark, root, "store_listing"))
    cell_type = "struct<stage:string,model:string,outer_fold:int,inner_fold:int,name:string>"
    cells = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(m).alias("model"), F.lit(o).alias("outer_fold"),
                 F.lit(i).cast("int").alias("inner_fold"), F.lit(n).alias("name"))
        for s, m, o, i, n in expected_cells()
    ]).cast(f"array<{cell_type}>")
    runs = lines.select("run").distinct()
    expected = runs.select("run", F.explode(cells).alias("_c")).select("run", "_c.*")
    present = lines.where(F.col("is_dir")).select("run", "name").distinct()
    return expected.join(present, ["run", "name"], "left_anti").select(
        "run", "stage", "model", "outer_fold", "inner_fold"
    )


def clean_run_names(succeeded: DataFrame) -> DataFrame:
    """Distinct non-empty run names of a hand-kept list, surrounding white space removed."""
    name = F.regexp_replace(F.col("line"), r"^[\s]+|[\s]+$", "")
    return succeeded.select(name.alias("run")).where(F.col("run") != "").distinct()


def select_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs listed as succeeded whose output directory exists, with their name parts."""
    names = clean_run_names(read_table(spark, root, "succeeded_runs"))
    parts = parse_run_name(F.col("run"))
    parsed = names.select(
        "run", parts["dataset"].alias("dataset"), parts["cores"].alias("cores"),
        parts["day"].alias("day"), parts["rep"].alias("rep"),
    ).where(F.col("dataset").isNotNull())
    listed = read_table(spark, root, "store_listing").select("listing").distinct().where(
        F.col("listing").startswith("warehouse/")
    ).select(F.expr("substr(listing, 11)").alias("run"))
    return parsed.join(listed, "run", "left_semi")


def fetch_selected_runs(spark: SparkSession, selected: DataFrame, warehouse: str, out_dir: str,
                        folds: int = 5, mode: str = "overwrite") -> None:
    """Copy the final results of each selected run into a folder per dataset.

    One Spark read over every selected run's 'finalResult<o>.parquet' and
    one write partitioned by dataset and run; the run list is small
    (hand-kept), and its paths are the only thing collected.
    """
    runs = [(r["run"], r["dataset"]) for r in selected.select("run", "dataset").collect()]
    paths = [f"{warehouse}/{run}/finalResult{o}.parquet" for run, _ in runs for o in range(folds)]
    if not paths:
        return
    data = spark.read.parquet(*paths).withColumn("_file", F.input_file_name())
    run_of = F.regexp_extract("_file", r"/([^/]+)/finalResult[0-9]+\.parquet/", 1)
    names = spark.createDataFrame(runs, "run string, dataset string")
    data.withColumn("run", run_of).join(F.broadcast(names), "run").drop("_file").write.mode(mode).partitionBy(
        "dataset", "run"
    ).parquet(out_dir)


def phase_durations(spark: SparkSession, root: str) -> DataFrame:
    """Durations of the five stages of every run's timing records."""
    return runlogs.timing_phases(read_table(spark, root, "timing_files"))


# ---------------------------------------------------- cost beside accuracy

def run_cost_and_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per scored cluster run: elapsed time, CPU hours and disk beside its pooled stacked AUC."""
    scores = read_table(spark, root, "scores")
    parts = parse_run_name(F.col("run"))
    runs = scores.select("run").distinct().select(
        "run", parts["dataset"].alias("dataset"), parts["cores"].alias("cores"), parts["rep"].alias("_rep")
    )
    cluster = _cluster(spark, root).groupBy(
        F.col("data").alias("dataset"), F.col("n_cores").alias("cores"), F.col("run").alias("_rep")
    ).agg(F.avg("runtime_s").alias("elapsed_s"), F.avg(F.col("cputime_ms") / 3.6e6).alias("cpu_h"))
    listing = read_table(spark, root, "store_listing")
    disk = runlogs.listing_lines(listing).groupBy("run").agg(
        (F.sum("bytes") / 1e9).alias("disk_gb")
    )
    auc = fold_auc_table(_finals(spark, root)).where(F.col("outer_fold").isNull()).select("run", "auc")
    out = runs.join(cluster, ["dataset", "cores", "_rep"], "left").join(disk, "run", "left").join(auc, "run", "left")
    return out.select(
        "run", "dataset", "cores", F.col("elapsed_s").cast("double"), "cpu_h", "disk_gb", "auc"
    )


# ------------------------------------------------------------- planning

def job_failure_costs(spark: SparkSession, root: str) -> DataFrame:
    """Exit code, scheduler's reason and core hours lost of every failed attempt of an HPC job."""
    return runlogs.failed_attempts(read_table(spark, root, "job_reports"))


PLATFORMS = ["hpc", "cluster"]
CORE_COUNTS = [1, 2, 4, 8, 16, 24]


def run_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed seconds to expect of every dataset and core count on both platforms.

    Per platform, ln(elapsed) is fitted by least squares on the logarithms of
    input size and cores. The fit needs only grouped (co)variances, so it is
    one aggregate; it is NULL when the runs leave a coefficient open.
    """
    sizes = runlogs.input_sizes(read_table(spark, root, "output_files")).where("size > 0")
    runs = join_stats(valid_runs(spark, root).where("elapsed > 0"), sizes, "dataset").select(
        "platform", "dataset", "cores", F.ln("elapsed").alias("y"), F.ln("size").alias("s"), F.ln("cores").alias("c"))
    means = runs.groupBy("platform").agg(
        *[F.avg(v).alias(v) for v in "ysc"], *[F.var_pop(v).alias(v * 2) for v in "sc"],
        *[F.covar_pop(a, b).alias(a + b) for a, b in ("sc", "ys", "yc")])
    spread = F.col("ss") * F.col("cc")
    free = spread - F.col("sc") * F.col("sc")
    # sizes and cores that vary together by chance of rounding alone do not count as varying apart
    known = (F.col("ss") > 1e-12) & (F.col("cc") > 1e-12) & (free > spread * 1e-9)
    fit = means.where(known).select(
        "platform", F.col("y").alias("_y"), F.col("s").alias("_s"), F.col("c").alias("_c"),
        ((F.col("ys") * F.col("cc") - F.col("yc") * F.col("sc")) / free).alias("_by_size"),
        ((F.col("yc") * F.col("ss") - F.col("ys") * F.col("sc")) / free).alias("_by_cores"))
    grid = sizes.withColumn("platform", F.explode(F.array(*map(F.lit, PLATFORMS)))).withColumn(
        "cores", F.explode(F.array(*map(F.lit, CORE_COUNTS))))
    made = runs.groupBy("platform", "dataset", "cores").agg(F.count(F.lit(1)).alias("runs"))
    expected = F.exp(F.col("_y") + F.col("_by_size") * (F.ln("size") - F.col("_s"))
                     + F.col("_by_cores") * (F.ln("cores") - F.col("_c")))
    return join_stats(grid, fit, "platform", "left").join(made, ["platform", "dataset", "cores"], "left").select(
        "platform", "dataset", "cores", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        expected.alias("predicted_s"))

"""Parsing of run artefacts: scheduler reports, file inventories, store
listings and stage-timing records.

Every parser works on one input row at a time with built-in string and
array functions (``split``, ``filter``, ``regexp_extract``), so a table
of millions of reports or listing lines is parsed in parallel without a
shuffle. Malformed text gives NULL fields rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwork.functions.text import RUN_NAME_PATTERN, ctime_to_timestamp, memory_to_gb, parse_run_name

REPORT_PATH = r"^(.+)/r([0-9]+)/n([0-9]+)\.stdout$"
RUN_DIR = r"^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$"
WEKA_DIR = r"^weka\.classifiers\.([A-Za-z0-9]+)\.([A-Za-z0-9]+)$"
# Readable names of the HPC classifiers that are not called by their class name.
CLASSIFIER_NAMES = {"SGD": "logistic regression", "SMO": "svm", "J48": "decision tree"}
# Epoch-second fields of one stage-timing record, counted from its start field.
TIMING_STAMP_OFFSETS = [1, 4, 6, 8, 10, 12]
PHASE_NAMES = ["prepare_and_inner_models", "inner_retries", "outer_models", "outer_retries", "stacking"]
RECORD_START = "started  running "


# ------------------------------------------------------------ scheduler reports

def _lines(content: Column) -> Column:
    """Lines of a report with trailing white space (including CR) removed."""
    return F.transform(F.split(content, "\n"), lambda line: F.regexp_replace(line, r"\s+$", ""))


def _last_line(lines: Column, pattern: str) -> Column:
    """The last line matching ``pattern``, NULL if none."""
    return F.try_element_at(F.filter(lines, lambda line: line.rlike(pattern)), F.lit(-1))


def _after_colon(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_extract(line, r"^[^:]*:(.*)$", 1), r"\s+", " "))


def report_fields(reports: DataFrame, memory_units: tuple[str, ...] = ("KB", "MB", "GB", "TB"), keep: Sequence[str] = ()) -> DataFrame:
    """One row per report file with everything the analyses need, after the input columns in ``keep``.

    Columns: dataset, run, cores (from '<dataset>/r<run>/n<cores>.stdout'),
    succeeded (any line starting 'Successfully'), started, ended, duration
    (seconds), cpu (seconds), maxmem / avemem as written, max_mem_gb /
    avg_mem_gb. A recognised line is the last one whose first word matches.
    """
    lines = _lines(F.col("content"))
    started_line = _last_line(lines, r"^\s*Started(\s|$)")
    results_line = _last_line(lines, r"^\s*Results(\s|$)")
    cpu_line = _last_line(lines, r"^\s*CPU(\s|:).*:")
    max_line = _last_line(lines, r"^\s*Max\s+Memory\s*:")
    avg_line = _last_line(lines, r"^\s*Average\s+Memory\s*:")
    started = ctime_to_timestamp(F.regexp_extract(started_line, r"^\s*Started at (.*)$", 1))
    ended = ctime_to_timestamp(F.regexp_extract(results_line, r"^\s*Results reported on (.*)$", 1))
    cpu_text = F.regexp_extract(_after_colon(cpu_line), r"([0-9]+(\.[0-9]+)?)", 1)
    maxmem, avemem = _after_colon(max_line), _after_colon(avg_line)
    path = F.col("path")

    def path_part(i: int) -> Column:
        return F.when(path.rlike(REPORT_PATH), F.regexp_extract(path, REPORT_PATH, i))

    return reports.select(
        *keep,
        path_part(1).alias("dataset"),
        path_part(2).try_cast("int").alias("run"),
        path_part(3).try_cast("int").alias("cores"),
        F.exists(lines, lambda line: line.rlike(r"^\s*Successfully(\s|$)")).alias("succeeded"),
        started.alias("started"),
        ended.alias("ended"),
        F.timestamp_diff("SECOND", started, ended).cast("bigint").alias("duration"),
        F.when(cpu_text != "", cpu_text.try_cast("double")).alias("cpu"),
        F.when(max_line.isNotNull(), maxmem).alias("maxmem"),
        F.when(avg_line.isNotNull(), avemem).alias("avemem"),
        memory_to_gb(maxmem, memory_units).alias("max_mem_gb"),
        memory_to_gb(avemem, memory_units).alias("avg_mem_gb"),
    )


def failed_attempts(reports: DataFrame) -> DataFrame:
    """One row per attempt without a success line, with what stopped it and the core hours it took.

    A requeued job has several attempts in one file, each from a 'Started'
    line to the next. Of repeated lines in an attempt the last counts.
    """
    lines = F.col("_lines")
    begins = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: F.element_at(lines, i).rlike(r"^\s*Started(\s|$)"))
    path = F.col("path")
    attempts = reports.select("path", _lines(F.col("content")).alias("_lines")).select(
        "path", "_lines", begins.alias("_begins")).select(
        "path", "_lines", "_begins", F.posexplode("_begins").alias("_at", "_from"))
    end = F.coalesce(F.get("_begins", F.col("_at") + 1), F.size("_lines") + 1)
    attempts = attempts.select(
        F.when(path.rlike(REPORT_PATH), F.regexp_extract(path, REPORT_PATH, 1)).alias("dataset"),
        *[F.regexp_extract(path, REPORT_PATH, i).try_cast("int").alias(c) for i, c in ((2, "run"), (3, "cores"))],
        (F.col("_at") + 1).cast("int").alias("attempt"), F.slice("_lines", F.col("_from"), end - F.col("_from")).alias("_lines"))
    started = ctime_to_timestamp(F.regexp_extract(_last_line(lines, r"^\s*Started(\s|$)"), r"^\s*Started at (.*)$", 1))
    ended = ctime_to_timestamp(F.regexp_extract(
        _last_line(lines, r"^\s*Results(\s|$)"), r"^\s*Results reported on (.*)$", 1))
    exited = F.regexp_extract(_last_line(lines, r"^\s*Exited(\s|$)"), r"exit code\s+(-?[0-9]+)", 1)
    reason = F.regexp_extract(_last_line(lines, r"^\s*TERM_"), r"^\s*(TERM_[^\s:]*)", 1)
    return attempts.where(~F.exists(lines, lambda line: line.rlike(r"^\s*Successfully(\s|$)"))).select(
        "dataset", "run", "cores", "attempt", exited.try_cast("int").alias("exit_code"), reason.alias("reason"),
        (F.col("cores") * F.timestamp_diff("SECOND", started, ended) / 3600.0).alias("lost_core_h"))


def input_sizes(files: DataFrame) -> DataFrame:
    """dataset, size: the length of each '<dataset>/<dataset>.arff' input file."""
    m = r"^([^/]+)/([^/]+)\.arff$"
    arff = files.where(F.col("path").rlike(m)).select(
        F.regexp_extract("path", m, 1).alias("dataset"),
        F.regexp_extract("path", m, 2).alias("_base"),
        F.col("length").alias("size"),
    )
    return arff.where(F.col("dataset") == F.col("_base")).select("dataset", "size")


def non_cpu_seconds(cores: Column, extra_slots: int, elapsed: Column, cpu: Column) -> Column:
    """Core-seconds reserved minus CPU seconds used: (cores + extra_slots) * elapsed - cpu."""
    return (cores + F.lit(extra_slots)) * elapsed - cpu


# ------------------------------------------------------------- file inventory

def classifier_name(class_name: Column) -> Column:
    out = None
    for k, v in CLASSIFIER_NAMES.items():
        out = F.when(class_name == k, F.lit(v)) if out is None else out.when(class_name == k, F.lit(v))
    return out.otherwise(class_name)


def artifact_rows(files: DataFrame) -> DataFrame:
    """Compressed result files under run directories, with the fields their names encode."""
    rel = F.regexp_extract("path", RUN_DIR, 4)
    rows = files.where(F.col("path").rlike(RUN_DIR) & F.col("path").endswith(".csv.gz")).select(
        F.regexp_extract("path", RUN_DIR, 1).alias("data"),
        F.regexp_extract("path", RUN_DIR, 2).try_cast("int").alias("run"),
        F.regexp_extract("path", RUN_DIR, 3).try_cast("int").alias("cores"),
        rel.alias("filename"),
        F.col("length").alias("filesize"),
    )
    segments = F.split("filename", "/")
    folder = F.when(F.size(segments) == 2, segments[0])
    weka_class = F.regexp_extract(folder, WEKA_DIR, 2)
    classifier = (
        F.when(F.size(segments) == 1, F.lit("integrate"))
        .when(folder.rlike(WEKA_DIR), classifier_name(weka_class))
    )
    base = F.regexp_replace(F.try_element_at(segments, F.lit(-1)), r"\.csv\.gz$", "")
    parts = F.split(base, "-")
    n = F.size(parts)

    def part(i: int) -> Column:
        return F.get(parts, i - 1).try_cast("int")

    return rows.select(
        "data", "run", "cores", "filename",
        classifier.alias("classifier"),
        F.get(parts, 0).alias("method"),
        F.when(n.between(2, 4), part(2)).alias("outerfold"),
        F.when(n == 4, part(3)).alias("innerfold"),
        F.when(n == 3, part(3)).when(n == 4, part(4)).alias("bagcount"),
        "filesize",
    )


def classifier_directories(files: DataFrame) -> DataFrame:
    """Distinct 'weka.classifiers.<family>.<Class>' directory names with readable names."""
    segments = F.split("path", "/")
    dirs = files.select(F.explode(F.slice(segments, 1, F.size(segments) - 1)).alias("directory")).distinct()
    return dirs.where(F.col("directory").rlike(WEKA_DIR)).select(
        "directory",
        F.regexp_extract("directory", WEKA_DIR, 1).alias("family"),
        F.regexp_extract("directory", WEKA_DIR, 2).alias("class"),
        classifier_name(F.regexp_extract("directory", WEKA_DIR, 2)).alias("name"),
    )


def run_directory_totals(files: DataFrame) -> DataFrame:
    """Per HPC run directory: dataset, run, cores and total bytes of its files."""
    return files.where(F.col("path").rlike(RUN_DIR)).groupBy(
        F.regexp_extract("path", RUN_DIR, 1).alias("dataset"),
        F.regexp_extract("path", RUN_DIR, 2).try_cast("int").alias("run"),
        F.regexp_extract("path", RUN_DIR, 3).try_cast("int").alias("cores"),
    ).agg(F.sum("length").alias("total_bytes"))


# -------------------------------------------------------------- store listing

def listing_lines(listing: DataFrame) -> DataFrame:
    """Listing lines split into fields, with the run parsed from the root.

    Adds run, dataset, cores, day, rep, is_dir, bytes (field 5 when an
    integer), path (field 8) and name (path relative to the root).
    """
    fields = F.split(F.trim(F.col("line")), r"\s+")
    run = F.regexp_replace("listing", r"^warehouse/", "")
    parts = parse_run_name(run)
    byte_field = F.get(fields, 4)
    split = listing.select(
        "listing", "line_no", "line",
        run.alias("run"),
        parts["dataset"].alias("dataset"),
        parts["cores"].alias("cores"),
        parts["day"].alias("day"),
        parts["rep"].alias("rep"),
        F.get(fields, 0).startswith("d").alias("is_dir"),
        F.when(byte_field.rlike(r"^[0-9]+$"), byte_field.try_cast("bigint")).alias("bytes"),
        F.get(fields, 7).alias("path"),
        F.size(fields).alias("n_fields"),
    )
    prefix = F.concat(F.col("listing"), F.lit("/"))
    return split.withColumn(
        "name",
        F.when(F.col("path").startswith(prefix), F.expr("substr(path, length(listing) + 2)")),
    )


def disk_run_lines(listing: DataFrame) -> DataFrame:
    """Lines of disk-measurement runs (run names ending in '00') with a byte count."""
    lines = listing_lines(listing)
    return lines.where(F.col("dataset").isNotNull() & (F.col("rep") == 0) & F.col("bytes").isNotNull())


# ---------------------------------------------------------- stage-timing records

def timing_phases(timing: DataFrame) -> DataFrame:
    """One row per file, record and phase whose two stamps parse as numbers."""
    fields = F.split("text", ",")
    idx = F.sequence(F.lit(0), F.size(fields) - 1)
    starts = F.filter(idx, lambda i: F.get(fields, i).startswith(RECORD_START))
    with_records = timing.select(
        F.col("run_file").alias("run"),
        fields.alias("_f"),
        F.posexplode(starts).alias("_r", "_start"),
        starts.alias("_starts"),
    )
    end = F.coalesce(F.get(F.col("_starts"), F.col("_r") + 1), F.size("_f"))
    stamps = F.array(*[
        F.when(F.col("_start") + off < end, F.get(F.col("_f"), F.col("_start") + off).try_cast("double"))
        for off in TIMING_STAMP_OFFSETS
    ])
    names = F.array(*[F.lit(n) for n in PHASE_NAMES])
    rows = with_records.select(
        "run", (F.col("_r") + 1).alias("record"), stamps.alias("_s")
    ).select("run", "record", "_s", F.posexplode(names).alias("_p", "phase_name"))
    seconds = F.get(F.col("_s"), F.col("_p") + 1) - F.get(F.col("_s"), F.col("_p"))
    return rows.select(
        "run", F.col("record").cast("int"), (F.col("_p") + 1).cast("int").alias("phase"),
        "phase_name", seconds.alias("seconds"),
    ).where(F.col("seconds").isNotNull())


__all__ = [
    "RUN_NAME_PATTERN",
    "report_fields",
    "failed_attempts",
    "input_sizes",
    "non_cpu_seconds",
    "artifact_rows",
    "classifier_directories",
    "run_directory_totals",
    "listing_lines",
    "disk_run_lines",
    "timing_phases",
]

"""Reference SQL for the run analytics, as plain DuckDB SQL.

Each constant parses the raw text tables directly and states what one job
of ``run_reports`` returns. Bootstrap intervals are random and have no
entry here; their tests check the stated error bounds instead.
"""

from __future__ import annotations

_MEM_NUMBER = "CASE WHEN regexp_full_match(split_part({t}, ' ', 1), '[0-9]+(\\.[0-9]*)?') THEN TRY_CAST(split_part({t}, ' ', 1) AS DOUBLE) END"


def _mem_gb(text: str, units=("KB", "MB", "GB", "TB")) -> str:
    num = _MEM_NUMBER.format(t=text)
    unit = f"upper(split_part({text}, ' ', 2))"
    conv = {"KB": f"{num} / 1e6", "MB": f"{num} / 1e3", "GB": num, "TB": f"{num} * 1e3"}
    whens = " ".join(f"WHEN {unit} = '{u}' THEN {conv[u]}" for u in units)
    return f"CASE {whens} END"


def _ctime(text: str) -> str:
    squeezed = f"regexp_replace(regexp_replace(trim({text}), '\\s+', ' ', 'g'), '^[A-Za-z]+ ', '')"
    return (
        f"CASE WHEN regexp_full_match({squeezed}, '[A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} [0-9]{{4}}')"
        f" THEN try_strptime({squeezed}, '%b %d %H:%M:%S %Y') END"
    )


def _after_colon(line: str) -> str:
    return f"trim(regexp_replace(regexp_extract({line}, '^[^:]*:(.*)$', 1), '\\s+', ' ', 'g'))"


def _last(pattern: str) -> str:
    return f"list_filter(lines, lambda l:regexp_matches(l, '{pattern}'))[-1]"


def report_fields_sql(units=("KB", "MB", "GB", "TB")) -> str:
    """CTE ``report_fields``: one row per job report with parsed fields."""
    return f"""
report_lines AS (
  SELECT path, list_transform(string_split(content, chr(10)), lambda l:regexp_replace(l, '\\s+$', '')) AS lines
  FROM job_reports
),
report_raw AS (
  SELECT path,
    CASE WHEN regexp_matches(path, '^(.+)/r([0-9]+)/n([0-9]+)\\.stdout$') THEN regexp_extract(path, '^(.+)/r([0-9]+)/n([0-9]+)\\.stdout$', 1) END AS dataset,
    TRY_CAST(regexp_extract(path, '^(.+)/r([0-9]+)/n([0-9]+)\\.stdout$', 2) AS INTEGER) AS run,
    TRY_CAST(regexp_extract(path, '^(.+)/r([0-9]+)/n([0-9]+)\\.stdout$', 3) AS INTEGER) AS cores,
    len(list_filter(lines, lambda l:regexp_matches(l, '^\\s*Successfully(\\s|$)'))) > 0 AS succeeded,
    regexp_extract({_last('^\\s*Started(\\s|$)')}, '^\\s*Started at (.*)$', 1) AS started_text,
    regexp_extract({_last('^\\s*Results(\\s|$)')}, '^\\s*Results reported on (.*)$', 1) AS ended_text,
    {_last('^\\s*CPU(\\s|:).*:')} AS cpu_line,
    {_last('^\\s*Max\\s+Memory\\s*:')} AS max_line,
    {_last('^\\s*Average\\s+Memory\\s*:')} AS avg_line
  FROM report_lines
),
report_fields AS (
  SELECT dataset, run, cores, succeeded,
    {_ctime('started_text')} AS started,
    {_ctime('ended_text')} AS ended,
    CAST(epoch({_ctime('ended_text')}) - epoch({_ctime('started_text')}) AS BIGINT) AS duration,
    TRY_CAST(nullif(regexp_extract({_after_colon('cpu_line')}, '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE) AS cpu,
    CASE WHEN max_line IS NOT NULL THEN {_after_colon('max_line')} END AS maxmem,
    CASE WHEN avg_line IS NOT NULL THEN {_after_colon('avg_line')} END AS avemem,
    {_mem_gb(_after_colon('max_line'), units)} AS max_mem_gb,
    {_mem_gb(_after_colon('avg_line'), units)} AS avg_mem_gb
  FROM report_raw
)"""


INPUT_SIZES_SQL = """
input_sizes AS (
  SELECT regexp_extract(path, '^([^/]+)/([^/]+)\\.arff$', 1) AS dataset, length AS size
  FROM output_files
  WHERE regexp_matches(path, '^([^/]+)/([^/]+)\\.arff$')
    AND regexp_extract(path, '^([^/]+)/([^/]+)\\.arff$', 1) = regexp_extract(path, '^([^/]+)/([^/]+)\\.arff$', 2)
)"""

USAGE_SQL = f"""
{report_fields_sql()},
{INPUT_SIZES_SQL},
usage AS (
  SELECT r.*, s.size, (r.cores + 1) * r.duration - r.cpu AS noncpu
  FROM report_fields r LEFT JOIN input_sizes s USING (dataset)
)"""

CLUSTER_SQL = "cluster AS (SELECT DISTINCT * FROM cluster_runs)"

JOB_DURATIONS_SQL = f"WITH {report_fields_sql()} SELECT dataset, run, cores, started, ended, duration FROM report_fields"

MEMORY_GB_SQL = f"WITH {report_fields_sql()} SELECT dataset, run, cores, max_mem_gb, avg_mem_gb FROM report_fields"

JOB_USAGE_REPORT_SQL = f"""
WITH {USAGE_SQL}
SELECT dataset AS data, size, run, cores, duration, cpu, noncpu, avemem, maxmem FROM usage WHERE succeeded
"""

JOB_OUTCOMES_SQL = f"""
WITH {report_fields_sql()},
per_run AS (SELECT dataset, cores, run, bool_or(succeeded) AS ok FROM report_fields WHERE dataset IS NOT NULL GROUP BY ALL),
grid AS (SELECT DISTINCT dataset, cores, CAST(unnest(range(1, 11)) AS INTEGER) AS run FROM report_fields WHERE dataset IS NOT NULL),
st AS (
  SELECT g.dataset, g.cores, g.run,
    CASE WHEN p.ok THEN 'succeeded' WHEN p.ok IS NOT NULL THEN 'failed' ELSE 'missing' END AS status
  FROM grid g LEFT JOIN per_run p USING (dataset, cores, run)
)
SELECT dataset, cores, run, status,
  CAST(count(*) FILTER (WHERE status = 'failed') OVER (PARTITION BY dataset, cores) AS BIGINT) AS failures
FROM st
"""

NON_CPU_TIME_SQL = f"""
WITH {report_fields_sql()}, {CLUSTER_SQL}
SELECT 'hpc' AS platform, dataset, cores, run, duration, cpu, (cores + 1) * duration - cpu AS noncpu FROM report_fields
UNION ALL
SELECT 'cluster', data, n_cores, run, runtime_s, cputime_ms / 1000.0, n_cores * runtime_s - cputime_ms / 1000.0 FROM cluster
"""

UNIFIED_RUNS_SQL = f"""
{USAGE_SQL}, {CLUSTER_SQL},
unified AS (
  SELECT 'hpc' AS platform, dataset, cores, run, duration AS elapsed, cpu AS cpu_s, noncpu AS noncpu_s FROM usage WHERE succeeded
  UNION ALL
  SELECT 'cluster', data, n_cores, run, runtime_s, cputime_ms / 1000.0, n_cores * runtime_s - cputime_ms / 1000.0 FROM cluster
),
valid AS (SELECT * FROM unified WHERE platform <> 'hpc' OR cpu_s > 1000),
profile AS (
  SELECT platform, dataset, cores, run,
    CASE WHEN elapsed > 0 THEN log10(elapsed / 60.0) END AS log_elapsed,
    CASE WHEN cpu_s > 0 THEN log10(cpu_s / 60.0) END AS log_cpu,
    CASE WHEN noncpu_s > 0 THEN log10(noncpu_s / 60.0) END AS log_noncpu,
    CASE WHEN cpu_s / cores > 0 THEN log10(cpu_s / cores / 60.0) END AS log_cpu_per_core,
    CASE WHEN noncpu_s / cores > 0 THEN log10(noncpu_s / cores / 60.0) END AS log_noncpu_per_core
  FROM valid
)"""

UNIFY_RUNS_SQL = f"WITH {UNIFIED_RUNS_SQL} SELECT * FROM unified"

VALID_RUNS_SQL = f"WITH {UNIFIED_RUNS_SQL} SELECT * FROM valid"

TIME_PROFILE_SQL = f"WITH {UNIFIED_RUNS_SQL} SELECT * FROM profile"

TIME_SCALING_SUMMARY_SQL = f"""
WITH {UNIFIED_RUNS_SQL}
SELECT platform, dataset, cores, CAST(count(*) AS BIGINT) AS n,
  avg(log_elapsed) AS log_elapsed, avg(log_cpu) AS log_cpu, avg(log_noncpu) AS log_noncpu,
  avg(log_cpu_per_core) AS log_cpu_per_core, avg(log_noncpu_per_core) AS log_noncpu_per_core
FROM profile GROUP BY platform, dataset, cores
"""

SPEEDUP_BY_CORES_SQL = f"""
WITH {UNIFIED_RUNS_SQL},
m AS (
  SELECT platform, dataset, cores, CAST(count(*) AS BIGINT) AS n, quantile_cont(elapsed, 0.5) AS median_elapsed
  FROM valid WHERE elapsed IS NOT NULL GROUP BY ALL
),
one AS (SELECT platform, dataset, median_elapsed AS one FROM m WHERE cores = 1)
SELECT platform, dataset, cores, n, median_elapsed, one / median_elapsed AS speedup,
       one / median_elapsed / cores AS efficiency
FROM m LEFT JOIN one USING (platform, dataset)
"""

MEMORY_SCALING_SUMMARY_SQL = f"""
WITH {report_fields_sql(("KB", "MB", "GB"))}, {CLUSTER_SQL},
u AS (
  SELECT 'hpc' AS platform, dataset, cores, avg_mem_gb, max_mem_gb FROM report_fields WHERE succeeded
  UNION ALL
  SELECT 'cluster', data, n_cores, mean_mem_mb / 1000.0, CAST(NULL AS DOUBLE) FROM cluster
)
SELECT platform, dataset, cores, CAST(count(*) AS BIGINT) AS n, avg(avg_mem_gb) AS avg_mem_gb, avg(max_mem_gb) AS max_mem_gb
FROM u GROUP BY ALL
"""

WEKA_DIR_SQL = "'^weka\\.classifiers\\.([A-Za-z0-9]+)\\.([A-Za-z0-9]+)$'"
READABLE_NAME_SQL = (
    "CASE {c} WHEN 'SGD' THEN 'logistic regression' WHEN 'SMO' THEN 'svm' "
    "WHEN 'J48' THEN 'decision tree' ELSE {c} END"
)

MODEL_NAMES_SQL = f"""
WITH segs AS (SELECT string_split(path, '/') AS s FROM output_files),
dirs AS (SELECT DISTINCT unnest(s[1:len(s) - 1]) AS directory FROM segs)
SELECT directory,
  regexp_extract(directory, {WEKA_DIR_SQL}, 1) AS family,
  regexp_extract(directory, {WEKA_DIR_SQL}, 2) AS class,
  {READABLE_NAME_SQL.format(c=f"regexp_extract(directory, {WEKA_DIR_SQL}, 2)")} AS name
FROM dirs WHERE regexp_matches(directory, {WEKA_DIR_SQL})
"""

ARTIFACT_INVENTORY_SQL = f"""
WITH f AS (
  SELECT regexp_extract(path, '^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$', 1) AS data,
    TRY_CAST(regexp_extract(path, '^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$', 2) AS INTEGER) AS run,
    TRY_CAST(regexp_extract(path, '^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$', 3) AS INTEGER) AS cores,
    regexp_extract(path, '^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$', 4) AS filename,
    length AS filesize
  FROM output_files
  WHERE regexp_matches(path, '^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$') AND suffix(path, '.csv.gz')
),
g AS (
  SELECT *, string_split(filename, '/') AS segs,
    string_split(regexp_replace(string_split(filename, '/')[-1], '\\.csv\\.gz$', ''), '-') AS parts
  FROM f
)
SELECT data, run, cores, filename,
  CASE WHEN len(segs) = 1 THEN 'integrate'
       WHEN len(segs) = 2 AND regexp_matches(segs[1], {WEKA_DIR_SQL})
         THEN {READABLE_NAME_SQL.format(c=f"regexp_extract(segs[1], {WEKA_DIR_SQL}, 2)")} END AS classifier,
  parts[1] AS method,
  CASE WHEN len(parts) BETWEEN 2 AND 4 THEN TRY_CAST(parts[2] AS INTEGER) END AS outerfold,
  CASE WHEN len(parts) = 4 THEN TRY_CAST(parts[3] AS INTEGER) END AS innerfold,
  CASE WHEN len(parts) = 3 THEN TRY_CAST(parts[3] AS INTEGER) WHEN len(parts) = 4 THEN TRY_CAST(parts[4] AS INTEGER) END AS bagcount,
  filesize
FROM g
"""

HPC_DISK_SQL = f"""
{INPUT_SIZES_SQL},
totals AS (
  SELECT regexp_extract(path, '^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$', 1) AS dataset,
    TRY_CAST(regexp_extract(path, '^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$', 2) AS INTEGER) AS run,
    TRY_CAST(regexp_extract(path, '^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$', 3) AS INTEGER) AS cores,
    sum(length) AS total_bytes
  FROM output_files WHERE regexp_matches(path, '^([^/]+)/r([0-9]+)/n([0-9]+)/(.+)$') GROUP BY ALL
),
hpc_disk AS (SELECT t.*, s.size FROM totals t LEFT JOIN input_sizes s USING (dataset))"""

INTERMEDIATE_DISK_SQL = f"""
WITH {HPC_DISK_SQL}
SELECT dataset, run, cores, total_bytes / 1e6 AS total_mb, size / 1e6 AS input_mb, total_bytes / 1e6 - size / 1e6 AS intermediate_mb
FROM hpc_disk
"""

_RUN_RE = "'^(.*)_([0-9]+)_([0-9]{4})-10([0-9]{2})$'"

LISTING_LINES_SQL = f"""
listing_runs AS (
  SELECT *, regexp_replace(listing, '^warehouse/', '') AS run,
    string_split_regex(trim(line), '\\s+') AS fields
  FROM store_listing
),
listing_lines AS (
  SELECT listing, line_no, run,
    CASE WHEN regexp_matches(run, {_RUN_RE}) THEN regexp_extract(run, {_RUN_RE}, 1) END AS dataset,
    CASE WHEN regexp_matches(run, {_RUN_RE}) THEN CAST(regexp_extract(run, {_RUN_RE}, 2) AS INTEGER) END AS cores,
    CASE WHEN regexp_matches(run, {_RUN_RE}) THEN regexp_extract(run, {_RUN_RE}, 3) END AS day,
    CASE WHEN regexp_matches(run, {_RUN_RE}) THEN CAST(regexp_extract(run, {_RUN_RE}, 4) AS INTEGER) END AS rep,
    starts_with(fields[1], 'd') AS is_dir,
    CASE WHEN regexp_full_match(fields[5], '[0-9]+') THEN TRY_CAST(fields[5] AS BIGINT) END AS bytes,
    fields[8] AS path, len(fields) AS n_fields,
    CASE WHEN starts_with(fields[8], listing || '/') THEN substr(fields[8], length(listing) + 2) END AS name
  FROM listing_runs
),
disk_lines AS (SELECT * FROM listing_lines WHERE dataset IS NOT NULL AND rep = 0 AND bytes IS NOT NULL)"""

DISK_USAGE_REPORT_SQL = f"""
WITH {LISTING_LINES_SQL}
SELECT dataset, cores, sum(bytes) / 1e6 / 1e3 AS disk_gb FROM disk_lines GROUP BY ALL
"""

LARGEST_FILES_SQL = f"""
WITH {LISTING_LINES_SQL}
SELECT dataset, cores, path, bytes,
  CAST(rank() OVER (PARTITION BY dataset, cores ORDER BY bytes DESC, path) AS INTEGER) AS rank
FROM disk_lines WHERE n_fields >= 8
"""

DISK_COMPARISON_SQL = f"""
WITH {LISTING_LINES_SQL}, {HPC_DISK_SQL}
SELECT 'cluster' AS platform, dataset, cores, sum(bytes) / 1e6 / 1e3 AS disk_gb FROM disk_lines GROUP BY ALL
UNION ALL
SELECT 'hpc', dataset, cores, avg((total_bytes - size) / 1e9) FROM hpc_disk WHERE size IS NOT NULL GROUP BY ALL
"""

RUN_COMPLETENESS_SQL = f"""
WITH {LISTING_LINES_SQL},
done AS (
  SELECT dataset, cores, day, rep AS run FROM listing_lines
  WHERE dataset IS NOT NULL AND is_dir AND name IN ('finalResult0.parquet', 'finalResult1.parquet',
        'finalResult2.parquet', 'finalResult3.parquet', 'finalResult4.parquet')
  GROUP BY ALL HAVING count(DISTINCT name) = 5
),
grid AS (SELECT DISTINCT dataset, cores, day, CAST(unnest(range(1, 11)) AS INTEGER) AS run FROM listing_lines WHERE dataset IS NOT NULL)
SELECT g.dataset, g.cores, g.day, g.run, d.run IS NOT NULL AS complete
FROM grid g LEFT JOIN done d USING (dataset, cores, day, run)
"""

MISSING_OUTPUTS_SQL = f"""
WITH {LISTING_LINES_SQL},
models AS (SELECT unnest(['randomForest', 'logistic', 'svm', 'naivebayes', 'decisiontree']) AS model),
folds AS (SELECT CAST(unnest(range(0, 5)) AS INTEGER) AS f),
cells AS (
  SELECT 'inner' AS stage, model, o.f AS outer_fold, i.f AS inner_fold,
         'Result/' || o.f || model || i.f || '.parquet' AS name
  FROM models, folds o, folds i
  UNION ALL
  SELECT 'outer', model, o.f, CAST(NULL AS INTEGER), model || 'outer' || o.f || '.parquet' FROM models, folds o
),
runs AS (SELECT DISTINCT run FROM listing_lines),
present AS (SELECT DISTINCT run, name FROM listing_lines WHERE is_dir)
SELECT r.run, c.stage, c.model, c.outer_fold, c.inner_fold
FROM runs r, cells c
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.run = r.run AND p.name = c.name)
"""

SELECT_RUNS_SQL = f"""
WITH names AS (
  SELECT DISTINCT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS run FROM succeeded_runs
),
p AS (
  SELECT run,
    regexp_extract(run, {_RUN_RE}, 1) AS dataset,
    CAST(regexp_extract(run, {_RUN_RE}, 2) AS INTEGER) AS cores,
    regexp_extract(run, {_RUN_RE}, 3) AS day,
    CAST(regexp_extract(run, {_RUN_RE}, 4) AS INTEGER) AS rep
  FROM names WHERE run <> '' AND regexp_matches(run, {_RUN_RE})
)
SELECT * FROM p WHERE 'warehouse/' || run IN (SELECT listing FROM store_listing)
"""

PHASE_DURATIONS_SQL = """
WITH f AS (SELECT run_file AS run, string_split(text, ',') AS fields FROM timing_files),
s AS (
  SELECT run, fields,
    list_filter(range(1, len(fields) + 1), lambda i: starts_with(fields[i], 'started  running ')) AS starts
  FROM f
),
r AS (SELECT run, fields, starts, unnest(range(1, len(starts) + 1)) AS record FROM s),
st AS (
  SELECT run, record, fields,
    starts[record] AS st,
    coalesce(starts[record + 1], len(fields) + 1) AS en
  FROM r
),
stamps AS (
  SELECT run, record,
    list_transform([1, 4, 6, 8, 10, 12], lambda o: CASE WHEN st + o < en THEN TRY_CAST(fields[st + o] AS DOUBLE) END) AS s
  FROM st
),
ph AS (
  SELECT run, record, s, unnest(range(1, 6)) AS phase FROM stamps
)
SELECT run, CAST(record AS INTEGER) AS record, CAST(phase AS INTEGER) AS phase,
  ['prepare_and_inner_models', 'inner_retries', 'outer_models', 'outer_retries', 'stacking'][phase] AS phase_name,
  s[phase + 1] - s[phase] AS seconds
FROM ph WHERE s[phase + 1] - s[phase] IS NOT NULL
"""


def _run_cost_sql() -> str:
    from stackwork.plans.score_reports_sql import CURRENT_ROWS_SQL, auc_sql

    return f"""
WITH {CURRENT_ROWS_SQL}, {LISTING_LINES_SQL}, {CLUSTER_SQL},
fin AS (SELECT * FROM labelled_rows WHERE level = 'final'),
{auc_sql("a", "fin", "run")},
runs AS (
  SELECT DISTINCT run,
    CASE WHEN regexp_matches(run, {_RUN_RE}) THEN regexp_extract(run, {_RUN_RE}, 1) END AS dataset,
    CASE WHEN regexp_matches(run, {_RUN_RE}) THEN CAST(regexp_extract(run, {_RUN_RE}, 2) AS INTEGER) END AS cores,
    CASE WHEN regexp_matches(run, {_RUN_RE}) THEN CAST(regexp_extract(run, {_RUN_RE}, 4) AS INTEGER) END AS rep
  FROM scores
),
c AS (
  SELECT data, n_cores, run AS rep, avg(runtime_s) AS elapsed_s, avg(cputime_ms / 3.6e6) AS cpu_h
  FROM cluster GROUP BY ALL
),
d AS (SELECT run, sum(bytes) / 1e9 AS disk_gb FROM listing_lines GROUP BY run)
SELECT r.run, r.dataset, r.cores, CAST(c.elapsed_s AS DOUBLE) AS elapsed_s, c.cpu_h, d.disk_gb, a.auc
FROM runs r
LEFT JOIN c ON c.data = r.dataset AND c.n_cores = r.cores AND c.rep = r.rep
LEFT JOIN d ON d.run = r.run
LEFT JOIN a ON a.run = r.run
"""


RUN_COST_AND_ACCURACY_SQL = _run_cost_sql()

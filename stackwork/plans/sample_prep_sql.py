"""Reference SQL for the sample-preparation jobs, as plain DuckDB SQL.

Hash draws use the same md5 rule as ``stackwork.functions.hashing``, so
folds, bags and splits can be checked row by row.
"""

from __future__ import annotations

from stackwork.functions.hashing import uniform_sql

FEATURE_LIST_SQL = ", ".join(f"f{i:02d}" for i in range(1, 13))
FEATURES_OK_SQL = " AND ".join(f"f{i:02d} IS NOT NULL AND NOT isnan(f{i:02d})" for i in range(1, 13))

# Valid rows: key not null, label 0/1, features present and not NaN; exact
# repeats once; a key with two different rows is invalid in all of them.
VALID_ROWS_SQL = f"""
distinct_rows AS (SELECT DISTINCT * FROM samples WHERE sn IS NOT NULL),
single_keys AS (SELECT sn FROM distinct_rows GROUP BY sn HAVING count(*) = 1),
valid_rows AS (
  SELECT sn, dataset, {FEATURE_LIST_SQL}, CAST(label AS INTEGER) AS label
  FROM distinct_rows SEMI JOIN single_keys USING (sn)
  WHERE label IN (0, 1) AND {FEATURES_OK_SQL}
)
"""

VALIDATE_SAMPLES_SQL = f"WITH {VALID_ROWS_SQL} SELECT * FROM valid_rows"

ASSEMBLE_FEATURES_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT dataset, sn, [{FEATURE_LIST_SQL}]::DOUBLE[] AS features, CAST(label AS DOUBLE) AS label FROM valid_rows
"""

CLASS_BALANCE_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT dataset,
  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS pos,
  CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS neg,
  CASE WHEN count(*) FILTER (WHERE label = 0) = 0 THEN NULL
       ELSE CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) FILTER (WHERE label = 0) END AS ratio
FROM valid_rows GROUP BY dataset
"""

_RANGES = ", ".join(f"min(f{i:02d}) AS lo{i:02d}, max(f{i:02d}) AS hi{i:02d}" for i in range(1, 13))
_SCALED = ", ".join(
    f"CASE WHEN hi{i:02d} = lo{i:02d} THEN 0.5 ELSE (f{i:02d} - lo{i:02d}) / (hi{i:02d} - lo{i:02d}) END"
    for i in range(1, 13)
)

SCALED_ROWS_SQL = f"""
{VALID_ROWS_SQL},
ranges AS (SELECT dataset, {_RANGES} FROM valid_rows GROUP BY dataset),
scaled_rows AS (
  SELECT dataset, sn, [{_SCALED}] AS features, CAST(label AS DOUBLE) AS label
  FROM valid_rows JOIN ranges USING (dataset)
)
"""

MINMAX_SCALE_SQL = f"WITH {SCALED_ROWS_SQL} SELECT * FROM scaled_rows"


def dealt_sql(k: int, purpose: str, by: str, *salt: str) -> str:
    """Folds 0..k-1 dealt out in turn to the keys of each group in the order of their draws."""
    draw = uniform_sql("'42'", f"'{purpose}'", *salt, "sn")
    return f"CAST((row_number() OVER (PARTITION BY {by} ORDER BY {draw}, sn) - 1) % {k} AS INTEGER)"


OUTER_FOLD_SQL = dealt_sql(5, "outer", "dataset")

KFOLD_ASSIGN_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT dataset, sn, {OUTER_FOLD_SQL} AS fold FROM valid_rows
"""

NESTED_KFOLD_ASSIGN_SQL = f"""
WITH {VALID_ROWS_SQL},
o AS (SELECT dataset, sn, {OUTER_FOLD_SQL} AS own FROM valid_rows),
x AS (SELECT dataset, sn, own, unnest(range(0, 5)) AS outer_fold FROM o)
SELECT dataset, sn, CAST(outer_fold AS INTEGER) AS outer_fold,
  {dealt_sql(5, 'inner', 'dataset, outer_fold', 'outer_fold')} AS inner_fold
FROM x WHERE outer_fold <> own
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT dataset, sn, CAST(label AS DOUBLE) AS label,
  CASE WHEN {uniform_sql("'7777'", "'split'", 'label', 'sn')} < {0.8 / (0.8 + 0.2)!r} THEN 'train' ELSE 'test' END AS part
FROM valid_rows
"""

CLASS_COUNTS_SQL = f"""
{VALID_ROWS_SQL},
cc AS (
  SELECT dataset, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM valid_rows GROUP BY dataset
),
cls AS (
  SELECT dataset, CASE WHEN pos <= neg THEN 1 ELSE 0 END AS minority, least(pos, neg) AS small,
         CAST(least(pos, neg) AS DOUBLE) / greatest(pos, neg) AS rate
  FROM cc WHERE least(pos, neg) > 0
)
"""

UNDERSAMPLE_BAGS_SQL = f"""
WITH {CLASS_COUNTS_SQL},
x AS (SELECT v.*, c.minority, c.rate, unnest(range(0, 10)) AS bag FROM valid_rows v JOIN cls c USING (dataset))
SELECT dataset, CAST(bag AS INTEGER) AS bag, sn, CAST(label AS DOUBLE) AS label FROM x
WHERE label = minority OR {uniform_sql("'42'", "'bag'", 'dataset', 'bag', 'sn')} < rate
"""

BALANCE_CLASSES_EXACT_SQL = f"""
WITH {CLASS_COUNTS_SQL},
r AS (
  SELECT v.dataset, v.sn, v.label, c.minority, c.small,
    row_number() OVER (PARTITION BY v.dataset, v.label
                       ORDER BY {uniform_sql("'42'", "'balance'", 'v.dataset', 'v.sn')}, v.sn) AS rn
  FROM valid_rows v JOIN cls c USING (dataset)
)
SELECT dataset, sn, CAST(label AS DOUBLE) AS label FROM r WHERE label = minority OR rn <= small
"""

KEY_SPLIT_SQL = f"""
WITH {VALID_ROWS_SQL},
o AS (SELECT dataset, sn, {dealt_sql(10, 'part', 'dataset')} AS own FROM valid_rows),
x AS (SELECT dataset, sn, own, CAST(unnest(range(0, 10)) AS INTEGER) AS part FROM o)
SELECT dataset, part, sn, CASE WHEN part = own THEN 'test' ELSE 'train' END AS role FROM x
"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM samples"

FOLD_TRAINING_SETS_SQL = f"""
WITH {VALID_ROWS_SQL},
runs AS (
  SELECT DISTINCT run, regexp_extract(run, '^(.*)_([0-9]+)_([0-9]{{4}})-10([0-9]{{2}})$', 1) AS dataset
  FROM scores WHERE regexp_matches(run, '^(.*)_([0-9]+)_([0-9]{{4}})-10([0-9]{{2}})$')
),
tests AS (SELECT DISTINCT run, outer_fold, sn FROM scores WHERE level = 'final'),
x AS (SELECT r.run, CAST(unnest(range(0, 5)) AS INTEGER) AS outer_fold, v.sn FROM valid_rows v JOIN runs r USING (dataset))
SELECT DISTINCT run, outer_fold, sn FROM x ANTI JOIN tests USING (run, outer_fold, sn)
"""

PREPARE_FEATURES_SQL = f"""
WITH {SCALED_ROWS_SQL},
o AS (SELECT *, {OUTER_FOLD_SQL} AS own FROM scaled_rows),
outer_rows AS (
  SELECT dataset, sn, 'outer' AS level, CAST(f AS INTEGER) AS outer_fold, CAST(NULL AS INTEGER) AS inner_fold,
         CASE WHEN f = own THEN 'test' ELSE 'train' END AS role, features, label
  FROM (SELECT *, unnest(range(0, 5)) AS f FROM o)
),
n AS (
  SELECT *, {dealt_sql(5, 'inner', 'dataset, f', 'f')} AS inner_own
  FROM (SELECT *, unnest(range(0, 5)) AS f FROM o) WHERE f <> own
),
inner_rows AS (
  SELECT dataset, sn, 'inner' AS level, CAST(f AS INTEGER) AS outer_fold, CAST(i AS INTEGER) AS inner_fold,
         CASE WHEN i = inner_own THEN 'test' ELSE 'train' END AS role, features, label
  FROM (SELECT *, unnest(range(0, 5)) AS i FROM n)
)
SELECT * FROM outer_rows UNION ALL SELECT * FROM inner_rows
"""

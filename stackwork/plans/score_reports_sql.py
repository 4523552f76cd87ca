"""Reference SQL for the score reports, as plain DuckDB SQL.

Each constant states what one job of ``score_reports`` returns, written
the direct way (whole-group windows, no bucketing), over views named after
the input tables. Tests run both and compare.
"""

from __future__ import annotations

SCORE_KEY_SQL = "run, sn, model, level, outer_fold, inner_fold, bag"

# Current rows: exact repeats once, only the latest write of each score key.
CURRENT_ROWS_SQL = f"""
current_rows AS (
  SELECT * EXCLUDE (_last) FROM (
    SELECT *, max(written_at) OVER (PARTITION BY {SCORE_KEY_SQL}) AS _last
    FROM (SELECT DISTINCT * FROM scores)
  ) WHERE written_at = _last
),
scored_rows AS (SELECT * FROM current_rows WHERE score IS NOT NULL),
labelled_rows AS (SELECT * FROM scored_rows WHERE label IN (0, 1))
"""


def running_counts_sql(name: str, source: str, by: str) -> str:
    """CTEs ``{name}_c`` (counts per distinct score) and ``{name}_r`` (running counts)."""
    return f"""
{name}_c AS (
  SELECT {by}, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM {source} WHERE label IN (0, 1) AND score IS NOT NULL
  GROUP BY {by}, score
),
{name}_r AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY {by} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY {by} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY {by}) AS "P",
    sum(neg) OVER (PARTITION BY {by}) AS "N"
  FROM {name}_c
)"""


def auc_sql(name: str, source: str, by: str) -> str:
    """CTEs ending in ``{name}``: n, pos and exact AUC per group."""
    return running_counts_sql(name, source, by) + f""",
{name} AS (
  SELECT {by}, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(max("P") AS BIGINT) AS pos,
         CASE WHEN max("P") > 0 AND max("N") > 0
              THEN sum(neg * (tp - pos / 2.0)) / (CAST(max("P") AS DOUBLE) * CAST(max("N") AS DOUBLE)) END AS auc
  FROM {name}_r GROUP BY {by}
)"""


UPSERT_SCORES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
v AS (SELECT *, count(*) OVER (PARTITION BY {SCORE_KEY_SQL}) AS _v FROM current_rows)
SELECT run, sn, model, level, outer_fold, inner_fold, bag, score, prediction, label, written_at
FROM v WHERE _v = 1
"""

RETRY_DUPLICATES_SQL = """
WITH c AS (SELECT *, count(*) AS _k FROM scores GROUP BY ALL)
SELECT run, model, level, outer_fold, inner_fold, bag,
       CAST(count(DISTINCT written_at) AS BIGINT) AS writes,
       CAST(sum(_k) AS BIGINT) AS rows,
       CAST(sum(_k) - count(*) AS BIGINT) AS repeated_rows,
       max(written_at) AS last_write
FROM c GROUP BY run, model, level, outer_fold, inner_fold, bag
HAVING count(DISTINCT written_at) > 1 OR sum(_k) > count(*)
"""

OUTCOME_TAGS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT {SCORE_KEY_SQL},
  CASE WHEN label = 1 AND prediction = 1 THEN 'TP'
       WHEN label = 0 AND prediction = 0 THEN 'TN'
       WHEN label = 0 AND prediction = 1 THEN 'FP'
       WHEN label = 1 AND prediction = 0 THEN 'FN'
       ELSE 'Error' END AS tag
FROM current_rows
"""

POOLED_BASE_SCORES_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT run, model, sn, bag, outer_fold, score, prediction, label
FROM scored_rows WHERE level = 'outer' AND model <> 'stacker'
"""

BAG_VECTORS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT run, model, level, outer_fold, inner_fold, sn,
       list(bag ORDER BY bag, score) AS bags,
       list(score ORDER BY bag, score) AS scores,
       max(label) AS label
FROM scored_rows WHERE level IN ('inner', 'outer')
GROUP BY run, model, level, outer_fold, inner_fold, sn
"""

MEAN_BAG_SCORES_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT run, model, level, outer_fold, inner_fold, sn,
       avg(score) AS mean_score, CAST(count(score) AS BIGINT) AS bags, max(label) AS label
FROM scored_rows WHERE level IN ('inner', 'outer')
GROUP BY run, model, level, outer_fold, inner_fold, sn
"""

META_FEATURES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
p AS (
  SELECT run, level, outer_fold, inner_fold, sn,
         (list_position(['randomForest', 'logistic', 'svm', 'naivebayes', 'decisiontree'], model) - 1) * 10 + bag AS pos,
         avg(score) AS score, max(label) AS label
  FROM scored_rows
  WHERE level IN ('inner', 'outer')
    AND model IN ('randomForest', 'logistic', 'svm', 'naivebayes', 'decisiontree')
    AND bag BETWEEN 0 AND 9
  GROUP BY ALL
)
SELECT run, level, outer_fold, inner_fold, sn, list(score ORDER BY pos) AS features, max(label) AS label
FROM p GROUP BY run, level, outer_fold, inner_fold, sn
HAVING count(*) = 50
"""

ATTACH_LABELS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
l AS (
  SELECT sn, CAST(min(label) AS DOUBLE) AS input_label FROM samples
  WHERE sn IS NOT NULL AND label IS NOT NULL
  GROUP BY sn HAVING min(label) = max(label) AND min(label) IN (0, 1)
)
SELECT s.run, s.sn, s.outer_fold, s.score, s.prediction, l.input_label AS label
FROM scored_rows s JOIN l ON s.sn = l.sn WHERE s.level = 'final'
"""


def confusion_sql(source: str, by: str) -> str:
    return auc_sql("a", source, by) + f""",
k AS (
  SELECT {by},
    CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn
  FROM {source} WHERE label IN (0, 1) GROUP BY {by}
)
SELECT k.*,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  a.auc
FROM k LEFT JOIN a USING ({by})
"""


CONFUSION_REPORT_SQL = f"""
WITH {CURRENT_ROWS_SQL},
{confusion_sql("labelled_rows", "run, model, level, outer_fold")}
"""

BASE_MODEL_REPORT_SQL = f"""
WITH {CURRENT_ROWS_SQL},
m AS (
  SELECT run, model, level, outer_fold, inner_fold, sn, round(avg(score), 12) AS score, max(label) AS label
  FROM labelled_rows WHERE level IN ('inner', 'outer') AND model <> 'stacker'
  GROUP BY run, model, level, outer_fold, inner_fold, sn
),
mp AS (SELECT *, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM m),
{confusion_sql("mp", "run, model, level, outer_fold")}
"""

ROC_CURVE_SQL = f"""
WITH {CURRENT_ROWS_SQL},
{running_counts_sql("g", "labelled_rows", "run, model, level")}
SELECT run, model, level, score AS threshold, fp / "N" AS fpr, tp / "P" AS tpr FROM g_r WHERE "P" > 0 AND "N" > 0
UNION ALL
SELECT DISTINCT run, model, level, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM g_r WHERE "P" > 0 AND "N" > 0
"""

PR_CURVE_SQL = f"""
WITH {CURRENT_ROWS_SQL},
{running_counts_sql("g", "labelled_rows", "run, model, level")}
SELECT run, model, level, score AS threshold, tp / (tp + fp) AS precision, tp / "P" AS recall FROM g_r WHERE "P" > 0
UNION ALL
SELECT DISTINCT run, model, level, CAST(NULL AS DOUBLE), 1.0, 0.0 FROM g_r WHERE "P" > 0
"""

ROC_AUC_SQL = f"""
WITH {CURRENT_ROWS_SQL},
{auc_sql("a", "labelled_rows", "run, model, level")}
SELECT * FROM a
"""

FMAX_SQL = f"""
WITH {CURRENT_ROWS_SQL},
{running_counts_sql("g", "labelled_rows", "run, model, level")},
f AS (
  SELECT run, model, level, score, (2.0 * tp) / (1.0 * "P" + tp + fp) AS f FROM g_r WHERE "P" > 0
)
SELECT run, model, level, f AS fmax, score AS threshold FROM (
  SELECT *, row_number() OVER (PARTITION BY run, model, level ORDER BY f DESC, score DESC) AS rn FROM f
) WHERE rn = 1
"""

FOLD_AUC_SQL = f"""
WITH {CURRENT_ROWS_SQL},
fin AS (
  SELECT run, outer_fold, score, label FROM labelled_rows WHERE level = 'final'
  UNION ALL
  SELECT run, CAST(NULL AS INTEGER), score, label FROM labelled_rows WHERE level = 'final'
),
{auc_sql("a", "fin", "run, outer_fold")}
SELECT run, outer_fold, n, auc FROM a
"""

EVALUATE_RUN_SQL = f"""
WITH {CURRENT_ROWS_SQL},
fin AS (SELECT * FROM labelled_rows WHERE level = 'final'),
{auc_sql("a", "fin", "run")},
f AS (SELECT run, max(CASE WHEN "P" > 0 THEN 2.0 * tp / ("P" + tp + fp) END) AS fmax FROM a_r GROUP BY run)
SELECT a.run, a.n, round(f.fmax, 3) AS fmax, round(a.auc, 3) AS auc FROM a JOIN f USING (run)
"""

WEIGHTED_METRICS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
{auc_sql("a", "labelled_rows", "run, model, level")},
k AS (
  SELECT run, model, level, count(*) AS n,
    count(*) FILTER (WHERE label = 0) AS lab0, count(*) FILTER (WHERE label = 1) AS lab1,
    count(*) FILTER (WHERE prediction = 0) AS pred0, count(*) FILTER (WHERE prediction = 1) AS pred1,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS hit0,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS hit1
  FROM labelled_rows GROUP BY run, model, level
)
SELECT k.run, k.model, k.level,
  lab0 / k.n * coalesce(CAST(hit0 AS DOUBLE) / nullif(pred0, 0), 0.0)
    + lab1 / k.n * coalesce(CAST(hit1 AS DOUBLE) / nullif(pred1, 0), 0.0) AS weighted_precision,
  lab0 / k.n * coalesce(CAST(hit0 AS DOUBLE) / nullif(lab0, 0), 0.0)
    + lab1 / k.n * coalesce(CAST(hit1 AS DOUBLE) / nullif(lab1, 0), 0.0) AS weighted_recall,
  a.auc
FROM k LEFT JOIN a USING (run, model, level)
"""

APPROX_ROC_AUC_SQL = f"""
WITH {CURRENT_ROWS_SQL},
b AS (
  SELECT run, model, level, least(floor(score * 1000), 999) AS bin,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM labelled_rows GROUP BY ALL
),
r AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY run, model, level ORDER BY bin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(pos) OVER (PARTITION BY run, model, level) AS "P",
    sum(neg) OVER (PARTITION BY run, model, level) AS "N"
  FROM b
)
SELECT run, model, level,
  CASE WHEN max("P") > 0 AND max("N") > 0 THEN sum(neg * (tp - pos / 2.0)) / (CAST(max("P") AS DOUBLE) * max("N")) END AS auc_approx,
  CASE WHEN max("P") > 0 AND max("N") > 0 THEN 0.5 * sum(pos * neg) / (CAST(max("P") AS DOUBLE) * max("N")) END AS bound
FROM r GROUP BY run, model, level
"""

ENSEMBLE_VS_BASE_AUC_SQL = f"""
WITH {CURRENT_ROWS_SQL},
fin AS (SELECT * FROM labelled_rows WHERE level = 'final'),
{auc_sql("s", "fin", "run")},
m AS (
  SELECT run, model, sn, round(avg(score), 12) AS score, max(label) AS label FROM labelled_rows
  WHERE level = 'outer' AND model <> 'stacker' GROUP BY run, model, sn
),
{auc_sql("b", "m", "run, model")}
SELECT b.run, b.model, b.auc AS base_auc, s.auc AS stacked_auc, s.auc - b.auc AS gain
FROM b LEFT JOIN s USING (run)
"""

SCORE_LEAKAGE_AUDIT_SQL = f"""
WITH {CURRENT_ROWS_SQL},
t AS (SELECT run, sn, list(DISTINCT outer_fold) AS folds, count(*) AS finals FROM scored_rows WHERE level = 'final' GROUP BY run, sn),
b AS (SELECT run, sn, level, outer_fold FROM scored_rows WHERE level IN ('inner', 'outer')),
fold_issues AS (
  SELECT b.run, b.sn,
    CASE WHEN b.level = 'inner' AND list_contains(coalesce(t.folds, []), b.outer_fold) THEN 'inner_in_test'
         WHEN b.level = 'outer' AND NOT list_contains(coalesce(t.folds, []), b.outer_fold) THEN 'outer_wrong_fold' END AS problem
  FROM b LEFT JOIN t ON b.run = t.run AND b.sn = t.sn
),
s AS (SELECT DISTINCT run, sn FROM b)
SELECT run, sn, problem, CAST(count(*) AS BIGINT) AS detail FROM fold_issues WHERE problem IS NOT NULL GROUP BY ALL
UNION ALL
SELECT run, sn, 'several_finals', CAST(finals AS BIGINT) FROM t WHERE finals > 1
UNION ALL
SELECT b.run, b.sn, 'no_final', CAST(count(*) AS BIGINT) FROM b ANTI JOIN t ON b.run = t.run AND b.sn = t.sn GROUP BY b.run, b.sn
"""

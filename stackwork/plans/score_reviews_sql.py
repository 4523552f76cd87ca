"""Reference SQL for the reviews of stored runs, as plain DuckDB SQL."""

from __future__ import annotations

from stackwork.plans.sample_prep_sql import VALID_ROWS_SQL
from stackwork.plans.score_reports_sql import UPSERT_SCORES_SQL

_STACKED = "model = 'stacker' AND level = 'final' AND inner_fold IS NULL AND bag IS NULL"
_BASE = "level = 'outer' AND model IN ('randomForest', 'logistic', 'svm', 'naivebayes', 'decisiontree')"

USABLE_ROWS_SQL = f"""
store AS ({UPSERT_SCORES_SQL}),
usable AS (SELECT * FROM store WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score))
"""

TUNED_DECISIONS_SQL = f"""
WITH {USABLE_ROWS_SQL},
finals AS (SELECT run, outer_fold, sn, score, label FROM usable WHERE {_STACKED}),
folds AS (SELECT DISTINCT run, outer_fold FROM finals),
others AS (
  SELECT f.run, f.outer_fold, r.score, r.label
  FROM folds f JOIN finals r ON r.run = f.run AND r.outer_fold <> f.outer_fold
),
counts AS (
  SELECT t.run, t.outer_fold, t.score,
    count(*) FILTER (WHERE o.label = 1 AND o.score >= t.score) AS tp,
    count(*) FILTER (WHERE o.label = 0 AND o.score >= t.score) AS fp,
    count(*) FILTER (WHERE o.label = 1) AS positives
  FROM (SELECT DISTINCT run, outer_fold, score FROM others) t JOIN others o USING (run, outer_fold)
  GROUP BY t.run, t.outer_fold, t.score
),
best AS (
  SELECT run, outer_fold, score AS threshold FROM counts WHERE positives > 0
  QUALIFY row_number() OVER (
    PARTITION BY run, outer_fold ORDER BY 2.0 * tp / (positives + tp + fp) DESC, score DESC) = 1
)
SELECT run, outer_fold, sn, score, threshold,
  CASE WHEN threshold IS NULL THEN NULL WHEN score >= threshold THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS decision, label
FROM finals LEFT JOIN best USING (run, outer_fold)
"""

SUSPECT_LABELS_SQL = f"""
WITH {USABLE_ROWS_SQL},
means AS (
  SELECT run, outer_fold, sn, label, model, avg(score) AS score FROM usable
  WHERE ({_STACKED}) OR ({_BASE}) GROUP BY ALL
),
ends AS (
  SELECT run, model, round(avg(score) FILTER (WHERE label = 1), 9) AS m1, round(avg(score) FILTER (WHERE label = 0), 9) AS m0
  FROM means GROUP BY run, model
),
against AS (
  SELECT m.* FROM means m JOIN ends e USING (run, model)
  WHERE m1 > m0 AND ((label = 0 AND round(score, 9) >= m1) OR (label = 1 AND round(score, 9) <= m0))
)
SELECT s.run, s.outer_fold, s.sn, s.label, s.score,
  CAST((SELECT count(*) FROM against b WHERE b.model <> 'stacker' AND b.run = s.run AND b.outer_fold = s.outer_fold
        AND b.sn = s.sn AND b.label = s.label) AS INTEGER) AS learners
FROM against s WHERE s.model = 'stacker'
"""

STALE_RUNS_SQL = f"""
WITH {VALID_ROWS_SQL},
store AS ({UPSERT_SCORES_SQL}),
runs AS (
  SELECT DISTINCT run, regexp_extract(run, '^(.*)_[0-9]+_[0-9]{{4}}-10[0-9]{{2}}$', 1) AS dataset FROM scores
  WHERE regexp_matches(run, '^(.*)_[0-9]+_[0-9]{{4}}-10[0-9]{{2}}$')
),
held AS (SELECT DISTINCT run, sn, label FROM store WHERE model = 'stacker' AND level = 'final'),
both_sides AS (
  SELECT r.run, r.dataset, h.sn AS old, v.sn AS new, bool_or(h.label <> v.label) AS changed
  FROM runs r JOIN held h USING (run) LEFT JOIN valid_rows v ON v.dataset = r.dataset AND v.sn = h.sn GROUP BY ALL
  UNION ALL
  SELECT r.run, r.dataset, NULL, v.sn, false FROM runs r JOIN valid_rows v USING (dataset)
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.run = r.run AND h.sn = v.sn)
),
counted AS (
  SELECT r.run, r.dataset, count(old) AS samples, count(new) FILTER (WHERE old IS NULL) AS added,
    count(old) FILTER (WHERE new IS NULL) AS removed, count(*) FILTER (WHERE changed) AS relabeled
  FROM runs r LEFT JOIN both_sides b USING (run, dataset) GROUP BY ALL
)
SELECT *, added + removed + relabeled > 0 AS stale FROM counted
"""

"""Reference SQL for the per-fold naive Bayes scores, as plain DuckDB SQL.

Multinomial naive Bayes with smoothing 1 is closed-form, so its held-out
scores can be stated exactly: class counts and per-feature sums of each
run's outer training fold, log priors and log weights, and the sigmoid of
the difference of the two classes' log likelihoods.
"""

from __future__ import annotations

from stackwork.plans.sample_prep_sql import SCALED_ROWS_SQL

_RUN_RE = "'^(.*)_([0-9]+)_([0-9]{4})-10([0-9]{2})$'"

NAIVE_BAYES_SCORES_SQL = f"""
WITH {SCALED_ROWS_SQL},
runs AS (
  SELECT DISTINCT run, regexp_extract(run, {_RUN_RE}, 1) AS dataset FROM scores WHERE regexp_matches(run, {_RUN_RE})
),
tests AS (SELECT DISTINCT run, outer_fold, sn FROM scores WHERE level = 'final'),
cells AS (
  SELECT r.run, CAST(f.f AS INTEGER) AS outer_fold, s.sn, s.features, s.label
  FROM scaled_rows s JOIN runs r USING (dataset), (SELECT unnest(range(0, 5)) AS f) f
),
roled AS (SELECT c.*, t.sn IS NOT NULL AS is_test FROM cells c LEFT JOIN tests t USING (run, outer_fold, sn)),
n AS (
  SELECT run, outer_fold, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
  FROM roled WHERE NOT is_test GROUP BY run, outer_fold
),
feat AS (
  SELECT run, outer_fold, label, j.j AS j, features[j.j] AS x
  FROM roled, (SELECT unnest(range(1, 13)) AS j) j WHERE NOT is_test
),
s AS (
  SELECT run, outer_fold, j,
    coalesce(sum(x) FILTER (WHERE label = 0), 0.0) AS s0,
    coalesce(sum(x) FILTER (WHERE label = 1), 0.0) AS s1
  FROM feat GROUP BY run, outer_fold, j
),
tot AS (SELECT run, outer_fold, sum(s0) AS t0, sum(s1) AS t1 FROM s GROUP BY run, outer_fold),
w AS (
  SELECT s.run, s.outer_fold, s.j, ln((s0 + 1) / (t0 + 12)) AS w0, ln((s1 + 1) / (t1 + 12)) AS w1
  FROM s JOIN tot USING (run, outer_fold)
),
lik AS (
  SELECT r.run, r.sn, r.outer_fold, r.label,
    ln((n.n0 + 1) / (n.n0 + n.n1 + 2.0)) + sum(r.features[w.j] * w.w0) AS l0,
    ln((n.n1 + 1) / (n.n0 + n.n1 + 2.0)) + sum(r.features[w.j] * w.w1) AS l1
  FROM roled r JOIN n USING (run, outer_fold) JOIN w ON w.run = r.run AND w.outer_fold = r.outer_fold
  WHERE r.is_test
  GROUP BY r.run, r.sn, r.outer_fold, r.label, n.n0, n.n1
)
SELECT run, sn, outer_fold, 1 / (1 + exp(-(l1 - l0))) AS score,
  CASE WHEN 1 / (1 + exp(-(l1 - l0))) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, label
FROM lik
"""

"""The quarantine against a brute-force pass over the odd table in pandas."""

from __future__ import annotations

import math
import os
from collections import Counter

from stackwork.plans import sample_prep

FEATURES = [f"f{i:02d}" for i in range(1, 13)]


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_quarantine_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(root, "samples.parquet")).collect()]
    cols = spark.read.parquet(os.path.join(root, "samples.parquet")).columns
    copies = Counter(_key(r) for r in rows)
    variants = Counter(k[cols.index("sn")] for k in copies if k[cols.index("sn")] is not None)
    expected = {}
    for k, n in copies.items():
        rec = dict(zip(cols, k))
        if rec["sn"] is None:
            reason = "null_key"
        elif variants[rec["sn"]] > 1:
            reason = "duplicate_key"
        elif rec["label"] not in (0, 1):
            reason = "bad_label"
        elif any(rec[f] is None or rec[f] == "NaN" for f in FEATURES):
            reason = "bad_feature"
        else:
            continue
        expected[k] = (n, reason)
    got = {}
    for r in sample_prep.quarantine_samples(spark, root).collect():
        got[_key(tuple(r[c] for c in cols))] = (r["copies"], r["reason"])
    assert got == expected
    valid = sample_prep.validate_samples(spark, root).count()
    assert valid == sum(1 for k in copies if k not in expected)

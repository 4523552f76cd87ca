"""CSV text of unknown types and reports in run folders."""

from __future__ import annotations

import math

from stackwork.sources.csv_import import import_csv
from stackwork.sources.report_folders import scan_reports

# Made up for the test: damaged records, odd quoting, columns that change their type late.
CSV = '''id,name,share,mixed,big,none
1,"a, ""b""
c",0.5,1,1,
2,"",NaN,2,99999999999999999999,
3,x,1e-3
4,,,x1,3,
5,x,y,z,,,,
,12,-Infinity,,4,
'''


def test_types_come_from_undamaged_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV)
    found = import_csv(spark, str(tmp_path / "a.csv"), text=["name"])
    assert dict(map(tuple, found.types.collect())) == {
        "id": "bigint", "name": "string", "share": "double", "mixed": "string", "big": "double", "none": "bigint"}
    rows = sorted(map(tuple, found.rows.collect()), key=str)
    assert [r[:2] for r in rows] == [(1, 'a, "b"\nc'), (2, ""), (4, None), (None, "12")]
    assert math.isnan(rows[1][2]) and rows[3][2] == -math.inf and rows[2][3] == "x1"
    assert sorted(r["record"] for r in found.damaged.collect()) == ["3,x,1e-3", "5,x,y,z,,,,"]


def test_header_alone_gives_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n")
    found = import_csv(spark, str(tmp_path / "a.csv"))
    assert found.rows.columns == ["a", "b"] and found.rows.isEmpty() and found.damaged.isEmpty()


# Made up for the test: a finished job's report.
REPORT = """Started at Mon Jan  6 23:59:00 2025
Results reported on Tue Jan  7 00:01:00 2025
Successfully completed.
CPU time : 80.5 sec.
Max Memory : 12 MB
"""


def test_run_folders_of_any_name_are_scanned(spark, tmp_path):
    names = ["plain", "_hidden", ".dot", "a b", "50%", "50%25", "a+b", "k=v", "Größe", "PLAIN"]
    for i, name in enumerate(names):
        (tmp_path / name / "r1").mkdir(parents=True)
        (tmp_path / name / "r1" / f"n{i}.stdout").write_text(REPORT if i % 2 == 0 else "")
    for _ in range(2):
        rows = {r["path"]: r for r in scan_reports(spark, str(tmp_path)).collect()}
        assert set(rows) == {f"{name}/r1/n{i}.stdout" for i, name in enumerate(names)}
        for i, name in enumerate(names):
            full = i % 2 == 0
            assert tuple(rows[f"{name}/r1/n{i}.stdout"])[1:] == (
                len(REPORT) * full, name, 1, i, full, *((120, 80.5, None, "12 MB") if full else (None,) * 4))


def test_folder_without_reports_is_empty(spark, tmp_path):
    assert scan_reports(spark, str(tmp_path)).isEmpty()

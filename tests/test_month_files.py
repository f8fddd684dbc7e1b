"""The month from CSV and Excel files, and how large CSV files are read."""

from __future__ import annotations

import os

import pytest

from hourglass.plans.monthly import MonthlyRun
from hourglass.schemas import EXPORT_COLUMNS, SOURCE_HEADERS
from hourglass.sources import xlsx
from hourglass.sources.files import put_file, read_csv_files
from hourglass.sources.tables import MissingColumnError, load_sources
from tests.oracle import spark_rows


def _csv(headers, rows):
    quoted = [['"' + ("" if v is None else str(v)).replace('"', '""') + '"' for v in row] for row in (headers, *rows)]
    return "\r\n".join(map(",".join, quoted)).encode()


def _write_month(spark, small_dir, folder):
    """Every input as one CSV file and one workbook, with headers in opposite order and a column more."""
    sources = load_sources(spark, small_dir)
    for name, headers in SOURCE_HEADERS.items():
        name = "time_entries" if name == "export" else name
        rows = [list(r) for r in getattr(sources, name).select(*headers.values()).collect()]
        half, shown = len(rows) // 2, list(headers)
        put_file(f"{folder}/{name}", "first half [1].csv", _csv([*shown, "Notes"], [[*r, "x"] for r in rows[:half]]))
        put_file(f"{folder}/{name}", "rest.xlsx", xlsx.workbook_bytes([("Data", ["Notes", *shown[::-1]], [["x", *r[::-1]] for r in rows[half:]])]))
    return sources.exempt_staff


def test_payroll_from_files_equals_that_from_tables(spark, small_dir, scratch):
    staff = _write_month(spark, small_dir, f"{scratch}/files")
    run = MonthlyRun.from_files(spark, f"{scratch}/files", staff, f"{scratch}/work")
    assert spark_rows(run.run()) == spark_rows(MonthlyRun(spark, small_dir, f"{scratch}/tables").run())


@pytest.mark.parametrize("kind", ["csv", "xlsx"])
def test_missing_header_stops_the_month_before_any_report(spark, small_dir, scratch, kind):
    staff = _write_month(spark, small_dir, f"{scratch}/files")
    headers = ["Mentor Name", "Team Leader Name", "Date of meeting with student"]
    content = _csv(headers, [["a", "b", "c"]]) if kind == "csv" else xlsx.workbook_bytes([("Data", headers, [["a", "b", "c"]])])
    put_file(f"{scratch}/files/meetings", f"wrong.{kind}", content)
    with pytest.raises(Exception, match="missing column 'student_id'"):
        MonthlyRun.from_files(spark, f"{scratch}/files", staff, f"{scratch}/work").run()
    assert not any("reports" in folders for _, folders, _ in os.walk(f"{scratch}/work"))


def test_large_csv_file_is_read_by_many_tasks(spark, scratch):
    rows = [[f"{c} {i}" for c in EXPORT_COLUMNS] for i in range(20_000)]
    put_file(f"{scratch}/plain", "a.csv", _csv(EXPORT_COLUMNS, rows))
    put_file(f"{scratch}/broken", "a.csv", _csv(EXPORT_COLUMNS, [*rows, ["two\nlines", 'a "b"', *rows[0][2:]]]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        plain, broken = read_csv_files(spark, f"{scratch}/plain"), read_csv_files(spark, f"{scratch}/broken")
        assert plain.rdd.getNumPartitions() > 8 and broken.rdd.getNumPartitions() == 1
        assert sorted(map(list, plain.collect())) == sorted(rows)
        assert broken.count() == 20_001 and broken.where("student_first = 'two\\nlines' AND student_last = 'a \"b\"'").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_each_header_layout_is_read_by_name(spark, scratch):
    put_file(scratch, "a.csv", _csv(["a", "b", "c"], [[1, 2, 3]]))
    put_file(scratch, "b.csv", b"\xef\xbb\xbfC,Other,B,a\n6,x,5,4\n,,,\n")
    assert sorted(map(tuple, read_csv_files(spark, scratch, ["a", "b", "c"], {}).collect()), key=repr) == [
        ("1", "2", "3"), ("4", "5", "6"), (None, None, None)]
    put_file(scratch, "c.csv", b"a,c\n1,2\n")
    with pytest.raises(MissingColumnError, match="c.csv: missing column 'b'"):
        read_csv_files(spark, scratch, ["a", "b", "c"], {})
    assert read_csv_files(spark, scratch, ["a"], {}, "*.none").count() == 0

"""CSV and Excel round trips with awkward text, header handling, per-manager workbooks and month folders."""

from __future__ import annotations

import datetime as dt
import io
import os
import tracemalloc
import zipfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hourglass.operators.prepare import prepare
from hourglass.plans.monthly import MonthlyRun
from hourglass.schemas import EXPORT_COLUMNS, TIME_ENTRIES
from hourglass.sources import xlsx
from hourglass.sources.files import put_file, read_csv, read_landing_folder, read_xlsx, write_csv
from hourglass.sources.workbooks import workbook_sheet_counts, write_workbooks
from hourglass.sources.tables import MissingColumnError, load_sources, table_path

# Made-up values chosen to break naive readers: quotes, commas, line breaks,
# padding, Unicode, missing-value tokens and Excel's own escape syntax.
AWKWARD = ['say "hi", ok', "two\nlines", "  padded  ", "Zoë Brontë", "مرحبا", "NA", "", None, "_x0041_ raw",
           "tab\there", "semi;colon"]


def _entries(spark):
    stamp = dt.datetime(2026, 7, 1, 6, 0, 0, 123456, tzinfo=dt.timezone.utc)
    rows = []
    for i, text in enumerate(AWKWARD):
        rows.append((i, text, "Last", text, "2026-06-03", "30 min", " 0.5 ", "Billable", "Mentor A", stamp, stamp))
    return spark.createDataFrame(rows, TIME_ENTRIES)


def _nulled(v):
    return None if v in ("", "NA") or v is None else v


def test_csv_round_trip(spark, scratch):
    src = _entries(spark)
    write_csv(src, f"{scratch}/csv")
    got = sorted(read_csv(spark, f"{scratch}/csv").collect(), key=lambda r: r.entry_id)
    assert [r.student_first for r in got] == [_nulled(v) for v in AWKWARD]
    assert got[0].logged_at == src.first().logged_at


def test_csv_missing_header_fails(spark, scratch):
    write_csv(_entries(spark).drop("hours"), f"{scratch}/csv")
    with pytest.raises(MissingColumnError, match="hours"):
        read_csv(spark, f"{scratch}/csv")


@pytest.mark.parametrize("shared", [True, False])
def test_xlsx_round_trip(spark, scratch, shared):
    rows = [[v, str(i), 3.0, 2.5, True] for i, v in enumerate(AWKWARD)]
    put_file(scratch, "book.xlsx", xlsx.workbook_bytes([("Data", ["Student first", "minutes", "n", "x", "b"], rows),
                                                        ("Other", ["a"], [["z"]])], shared))
    got = read_xlsx(spark, scratch, ["student_first", "minutes", "n", "x", "b"],
                    {"Student first": "student_first"}).orderBy(F.col("minutes").cast("int")).collect()
    assert [r.student_first for r in got] == AWKWARD
    assert (got[0].n, got[0].x, got[0].b) == ("3", "2.5", "TRUE")


def test_small_workbooks_share_tasks(spark, scratch):
    for i in range(40):
        put_file(scratch, f"{i}.xlsx", xlsx.workbook_bytes([("Data", ["x"], [[f"row {i}"], [None]])]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        found = read_xlsx(spark, scratch, ["x"])
        assert found.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism < 40
        assert sorted(r.x or "" for r in found.collect()) == [""] * 40 + sorted(f"row {i}" for i in range(40))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_xlsx_missing_header_fails(spark, scratch):
    put_file(scratch, "bad.xlsx", xlsx.workbook_bytes([("Data", ["student_first"], [["a"]])]))
    with pytest.raises(Exception, match="missing column 'student_last'"):
        read_xlsx(spark, scratch).collect()


def test_landing_folder_mixes_formats_and_header_orders(spark, scratch):
    header = list(EXPORT_COLUMNS)
    row = ["Ann", "Lee", "Email, quoted \"x\"", "2026-06-03", "30", "0.5", "NA", "Mentor A"]
    reordered = list(reversed(header)) + ["Extra"]
    csv_text = ",".join(h.upper() for h in reordered) + "\n" + ",".join(
        f'"{v}"' if ("," in v or '"' in v) else v for v in
        [x.replace('"', '""') for x in list(reversed(row))] + ["x"]) + "\n"
    put_file(scratch, "a.csv", csv_text.encode())
    put_file(scratch, "b.xlsx", xlsx.workbook_bytes([("S", ["Logged by", "Student first", "Student last", "Entry label",
                                                            "Date", "Duration in minutes", "Duration in hours",
                                                            "Billable"],
                                                      [["Mentor B", "Bo", "Kim", "Call", "2026-06-04", "15", "0.25",
                                                        "Billable"]])]))
    got = sorted(tuple(r) for r in read_landing_folder(spark, scratch).collect())
    assert got == sorted([("Ann", "Lee", 'Email, quoted "x"', "2026-06-03", "30", "0.5", None, "Mentor A"),
                          ("Bo", "Kim", "Call", "2026-06-04", "15", "0.25", "Billable", "Mentor B")])


def test_workbooks_per_key_include_empty_sheets(spark, scratch):
    a = spark.createDataFrame([("RM 1", "m1", 1.5), ("RM 1", "m2", 2.0), (None, "m3", 1.0)], "k string, m string, h double")
    b = spark.createDataFrame([("RM 2", "m4", 3.0)], "k string, m string, h double")
    manifest = write_workbooks({"A": (a, {"k": "Key", "m": "Mentor", "h": "Hours"}, ("m",)),
                                "B": (b, {"k": "Key", "m": "Mentor", "h": "Hours"}, ("m",))}, "k", scratch)
    written = {(r.key, r.sheet): r.n_rows for r in manifest.collect()}
    assert written == {("RM 1", "A"): 2, ("RM 1", "B"): 0, (None, "A"): 1, (None, "B"): 0,
                       ("RM 2", "A"): 0, ("RM 2", "B"): 1}
    counts = {(r.file_name, r.sheet): r.n_rows for r in workbook_sheet_counts(spark, scratch).collect()}
    assert sorted(counts.values()) == sorted(written.values())
    assert len([f for f in os.listdir(scratch) if f.endswith(".xlsx")]) == 3


def test_landing_csv_missing_header_fails(spark, scratch):
    put_file(scratch, "a.csv", b"student_first,student_last\nAnn,Lee\n")
    with pytest.raises(Exception, match="missing column 'entry_label'"):
        read_landing_folder(spark, scratch).collect()


def test_month_folder_is_read_table_by_table(spark, small_dir, scratch):
    month = f"{scratch}/month"
    for name in ("time_entries", "students", "mentors"):
        spark.read.parquet(table_path(small_dir, name)).write.parquet(table_path(month, name))
    full = load_sources(spark, small_dir)
    expected = prepare(full.time_entries, full.students, full.mentors)
    got = MonthlyRun(spark, month, work_dir=f"{scratch}/work").prepared()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    with pytest.raises(AnalysisException):
        load_sources(spark, month).meetings


def test_a_large_sheet_is_packed_row_by_row():
    rows = ([f"row {i % 100}", i, i / 7] for i in range(20_000))
    tracemalloc.start()
    content = xlsx.workbook_bytes([("Data", ["a", "b", "c"], rows)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        assert peak < zf.getinfo("xl/worksheets/sheet1.xml").file_size
    assert xlsx.sheet_row_counts(content, "x") == [("x", "Data", 20_000)]


def _sheet_with(rows_xml: list[str]) -> bytes:
    """A workbook whose first sheet has the given rows of XML in place of its own."""
    made = io.BytesIO(xlsx.workbook_bytes([("Data", ["a", "b"], [])], shared_strings=False))
    changed = io.BytesIO()
    with zipfile.ZipFile(made) as old, zipfile.ZipFile(changed, "w") as new:
        for part in old.namelist():
            text = old.read(part).decode()
            if part.endswith("sheet1.xml"):
                text = text.replace("</sheetData>", "".join(rows_xml) + "</sheetData>")
            new.writestr(part, text)
    return changed.getvalue()


def _numbered(row: int, cells: str) -> str:
    return f'<row r="{row}">{cells.replace("@", str(row))}</row>'


PLAIN_ROW = '<c r="A@"><v>@</v></c><c r="B@" t="inlineStr"><is><t>x &lt;&amp;amp; &quot;y_x0041_</t></is></c>'


def test_plain_sheets_are_read_without_an_xml_parser(monkeypatch):
    monkeypatch.setattr(xlsx.ET, "iterparse", None)
    rows = [_numbered(n, PLAIN_ROW) for n in range(2, 50) if n != 7]
    got = {number: values for _, number, values in xlsx.iter_sheet_rows(_sheet_with(rows))}
    assert got == {1: ["a", "b"], 7: [], **{n: [str(n), 'x <&amp; "yA'] for n in range(2, 50) if n != 7}}


@pytest.mark.parametrize("cells, values", [
    ('<c r="A@"><f>1+1</f><v>2</v></c>', ["2"]),
    ('<!-- <v> --><c r="A@"><v>2</v></c>', ["2"]),
    ('<c r="A@" t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r></is></c>', ["rich"]),
    ('<c r="B@" t="inlineStr"><is><t><![CDATA[</row>]]></t></is></c>', [None, "</row>"]),
    ('<c r="A@" t="inlineStr"><is><t>a&#10;b</t></is></c>', ["a\nb"]),
    ('<c r="A@" t="inlineStr"><is><t></t></is></c><c r="B@" s="0"/>', ["", None]),
])
def test_other_sheets_give_each_row_once(monkeypatch, cells, values):
    monkeypatch.setattr(xlsx, "_PIECE", 1000)  # so that the sheet starts with plain pieces
    rows = [_numbered(n, cells if n == 40 else PLAIN_ROW) for n in range(2, 60)]
    got = [(number, found) for _, number, found in xlsx.iter_sheet_rows(_sheet_with(rows))]
    assert [number for number, _ in got] == list(range(1, 60))
    assert got[39][1] == values and got[58][1] == ["59", 'x <&amp; "yA']

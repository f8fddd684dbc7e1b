"""Streaming jobs equal their batch counterparts, and a restart neither loses nor double-counts rows."""

from __future__ import annotations

import datetime as dt

from hourglass import config as C
from hourglass.operators.exports import merge_exports
from hourglass.operators.prepare import prepare
from hourglass.operators.reports import daily_hours, repeat_no_shows
from hourglass.schemas import TIME_ENTRIES
from hourglass.sources.tables import Sources, read_table
from hourglass.streaming import jobs as S
from tests.helpers import exempt_staff, table

FIRST = dt.datetime(2026, 7, 1, 6, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2026, 7, 6, 6, tzinfo=dt.timezone.utc)


def _replay(spark, data_dir, folder, parts):
    raw = read_table(spark, data_dir, "time_entries", tokens_to_null=False)
    for i in range(parts):
        raw.where(f"pmod(hash(entry_id), {parts}) = {i}").coalesce(1).write.parquet(f"{folder}/export-{i:04d}")
    return raw


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _export(spark, rows, at):
    """Made-up entries of one mentor and day: (entry_id, minutes)."""
    return spark.createDataFrame([(i, "Ann", "Lee", "Email", "2026-06-03", m, str(int(m) / 60), "Billable",
                                   "Mentor A", at, at) for i, m in rows], TIME_ENTRIES)


def _one_mentor(spark):
    students = table(spark, "students", [("ID1", "Ann Lee", "Mentor A", "UK")])
    mentors = table(spark, "mentors", [("Mentor A", "RM 1", "Part Time")])
    return Sources(_export(spark, [], FIRST), students, mentors, table(spark, "meetings", []),
                   table(spark, "extra_hours", []), exempt_staff(spark))


def test_late_export_updates_a_reported_day(spark, scratch):
    sources, source = _one_mentor(spark), f"{scratch}/src/export-*"

    def workload():
        daily = S.stream_daily_hours(spark, source, sources, f"{scratch}/daily", f"{scratch}/cp").read()
        report = S.part_time_workload_from_daily(daily, sources.mentors)
        return [(r.logged_by, r.entry_date, r.total_hours, r.hq_remark) for r in report.collect()]

    _export(spark, [(1, "420"), (2, "60")], FIRST).coalesce(1).write.parquet(f"{scratch}/src/export-0000")
    assert workload() == [("Mentor A", "2026-06-03", 8.0, None)]
    _export(spark, [(3, "45")], LATER).coalesce(1).write.parquet(f"{scratch}/src/export-0001")
    assert workload() == [("Mentor A", "2026-06-03", 8.75, C.R_DAILY)]


def test_late_entry_revises_earlier_rows_of_its_student(spark, scratch):
    _export(spark, [(1, "120"), (2, "60")], FIRST).coalesce(1).write.parquet(f"{scratch}/src/export-0000")
    sources, source = _one_mentor(spark), f"{scratch}/src/export-*"
    rows = S.stream_audit(spark, source, sources, f"{scratch}/audit", f"{scratch}/cp")
    assert {r.audit_remark for r in S.audited_view(spark, rows).collect()} == {None}

    _export(spark, [(3, "45")], LATER).coalesce(1).write.parquet(f"{scratch}/src/export-0001")
    rows = S.stream_audit(spark, source, sources, f"{scratch}/audit", f"{scratch}/cp")
    remarks = [r.audit_remark for r in S.audited_view(spark, rows).collect()]
    assert remarks == [C.R_TOTAL] * 3

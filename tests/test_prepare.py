"""Preparation: lookups ignore case, duplicate roster names multiply rows, additional hours are admin time."""

from __future__ import annotations

from hourglass.operators.prepare import prepare
from tests.helpers import table


def _export(spark, rows):
    full = [(1, f, l, "Email", "2026-06-03", "30", "0.5", "Billable", by, None, None) for f, l, by in rows]
    return table(spark, "time_entries", full).drop("entry_id", "logged_at", "exported_at")


def test_hand_traced_lookups(spark):
    students = table(spark, "students", [("ID1", " Ann Lee ", "Mentor A", "UK"), ("ID2", "Bo Kim", "Mentor A", "UK"),
                                         ("ID3", "Bo Kim", "Mentor A", "US")])
    mentors = table(spark, "mentors", [("Mentor A", "RM 1", "Part Time"), ("Mentor B ", "RM 2", "Part Time")])
    export = _export(spark, [(" ANN ", "lee", "mentor a"), ("Bo", "Kim", "Mentor A"), ("Ann", None, "Mentor A"),
                             ("Ann", "Lee", "Mentor B"), ("additional", "hours", "Mentor A")])
    got = sorted((r.student_full_name or "", r.ps_number or "", r.billable, r.category, r.regional_manager or "",
                  r.audit_remark) for r in prepare(export, students, mentors).collect())
    assert got == sorted([
        ("ANN lee", "ID1", "Billable", "", "RM 1", ""),
        ("Bo Kim", "ID2", "Billable", "", "RM 1", ""),
        ("Bo Kim", "ID3", "Billable", "", "RM 1", ""),
        ("", "", "Billable", "", "RM 1", ""),
        ("Ann Lee", "ID1", "Billable", "", "", ""),
        ("additional hours", "Administrative Profile", "Non Billable", "Administrative Task", "RM 1", ""),
    ])


def test_unique_lookups_keep_row_count(spark):
    students = table(spark, "students", [("ID1", "Ann Lee", "M", "UK")])
    mentors = table(spark, "mentors", [("Mentor A", "RM 1", "Part Time")])
    export = _export(spark, [("Ann", "Lee", "Mentor A")] * 5 + [("Cy", "Doe", None)] * 3)
    assert prepare(export, students, mentors).count() == 8

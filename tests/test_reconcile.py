"""Reconciling hours, double bookings, corrected remarks, meetings and the archive."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from hourglass import config as C
from hourglass.functions import day_of
from hourglass.operators.checks import category_hours_by_mentor, remark_summary_by_manager
from hourglass.operators.exports import merge_exports
from hourglass.operators.prepare import normalize
from hourglass.operators.reconcile import follow_up_remarks, match_by_day, meetings_and_sessions
from hourglass.plans import jobs
from hourglass.sources.tables import load_sources, read_table
from tests.helpers import entries, exempt_staff, table
from tests.oracle import connect, spark_rows


def test_double_payments_match_a_plain_search(spark, small_dir):
    s = load_sources(spark, small_dir)
    works = defaultdict(list)
    columns = ("entry_id", "logged_by", "student_full_name", "entry_label", "entry_date", "hours")
    for archived, rows in enumerate((merge_exports(s.time_entries), s.past_entries)):
        for r in {tuple(r) for r in normalize(rows, ("entry_id",)).select(*columns).collect()}:
            entry, logger, student, label, day, hours = (None if v in C.MISSING_VALUE_TOKENS else v for v in r)
            day = re.sub(r"^(\d\d)/(\d\d)/(\d{4})", r"\3-\2-\1", re.sub(r" \d\d:\d\d:\d\d$", "", day or ""))
            if logger and student and re.fullmatch(r"\d{4}-\d\d-\d\d", day) and (hours or 0) > 0:
                works[logger.lower(), student.lower(), label and label.lower(), dt.date.fromisoformat(day), hours].append((entry, archived))
    want = {work: (sorted(e for e, _ in found), sum(a for _, a in found)) for work, found in works.items() if len(found) > 1}
    got = jobs.find_double_payments(spark, small_dir).collect()
    assert {tuple(r[:5]): (r.entry_ids, r.n_archived) for r in got} == want and want
    assert all(r.surplus_hours == float(Decimal(str(r.hours)) * (len(r.entry_ids) - 1)) for r in got)


def test_days_are_read_in_both_forms(spark):
    days = {"2026-06-03": (2026, 6, 3), " 03/06/2026 ": (2026, 6, 3), "2026-06-03 10:20:30": (2026, 6, 3), "03/06/2026 00:00:00": (2026, 6, 3),
            "2026-02-30": None, "31/04/2026": None, "2026-06-03 call": None, "2026-6-3": None, "2026-06-03\n": None, "06/2026": None, "": None, None: None}
    found = spark.createDataFrame([(d,) for d in days], "d string").select("d", day_of("d").alias("day")).collect()
    assert {r.d: r.day and (r.day.year, r.day.month, r.day.day) for r in found} == days


def test_remarks_are_found_without_preparing_the_month_twice(spark, small_dir):
    found = jobs.follow_up_remarks(spark, small_dir)
    assert found.count() and not any("time_entries" in path for path in found.inputFiles())


def test_meetings_and_sessions_meet_by_day(spark):
    audited = entries(spark, [{"ps_number": p, "entry_date": d, "category": c, "logged_by": m} for p, d, c, m in [
        ("A", "2026-06-03", C.CAT_SESSION, "M2"), ("A", "03/06/2026", C.CAT_SESSION, "M1"), ("A", "2026-06-03", C.CAT_SESSION, "M1"),
        ("A", "2026-06-04", C.CAT_STUDENT_TASK, "M1"), ("B", "2026-06-05 09:00:00", C.CAT_SESSION, None)]])
    meetings = table(spark, "meetings", [("A", "M9", "T", "2026-06-03 00:00:00"), ("A", "M9", "T", "2026-06-03"), ("C", None, "T", "01/06/2026")])
    found = match_by_day(meetings_and_sessions(audited, meetings)).collect()
    assert {(r.student_id, r.day.day): tuple(r[2:]) for r in found} == {
        ("A", 3): (True, True, ["M9"], ["M1", "M2"]), ("B", 5): (False, True, [], []), ("C", 1): (True, False, [], [])}


def test_meetings_without_student_or_day_are_set_aside(spark, small_dir, scratch):
    matched = jobs.match_meetings_to_sessions(spark, small_dir, scratch)
    assert matched.where("student_id IS NULL OR day IS NULL OR NOT (reported OR logged)").count() == 0
    assert all(scratch in path for path in matched.inputFiles())  # the month isn't audited again for the second result
    aside = spark.read.parquet(f"{scratch}/set_aside")
    assert aside.count() == aside.where("student_id IS NULL OR day IS NULL").count() > 0


def test_archive_takes_the_closed_month_once(spark, small_dir, scratch):
    past = read_table(spark, small_dir, "past_entries", tokens_to_null=False)
    raw = read_table(spark, small_dir, "time_entries", tokens_to_null=False)
    closed = merge_exports(raw.where("exported_at <= timestamp'2026-07-06 06:00:00'"))
    want = spark_rows(past) + spark_rows(closed.withColumn("period", F.lit("2026-06")).select(*past.columns))
    assert spark_rows(jobs.archive_month(spark, small_dir, target=scratch + "/a")) == want
    assert spark_rows(jobs.archive_month(spark, small_dir, target=scratch + "/a")) == want
    replaced = jobs.archive_month(spark, small_dir, "2026-04", target=scratch + "/b")
    assert Counter(r.period for r in replaced.collect())["2026-04"] == closed.count()


def test_hours_by_category_and_by_remark(spark):
    rows = entries(spark, [{"logged_by": "M", "category": "x", "hours": 0.1, "audit_remark": "r"}] * 3
                   + [{"logged_by": "M", "category": None, "hours": None, "minutes": None, "audit_remark": None}, {"logged_by": None, "category": "x", "hours": 2.0, "audit_remark": "r"}])
    assert {tuple(r) for r in category_hours_by_mentor(rows).collect()} == {("M", "x", 3, 0.3), ("M", None, 1, None), (None, "x", 1, 2.0)}
    assert {tuple(r) for r in remark_summary_by_manager(rows).collect()} == {("RM 1", "r", 4, 2.3), ("RM 1", None, 1, None)}

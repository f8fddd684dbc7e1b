"""Jobs over several months and closed months, compared with single months run by expected-result SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from hourglass.operators import checks as K
from hourglass.operators import exports as X
from hourglass.operators import reports as R
from hourglass.operators.notices import NOTICE_COLUMNS
from hourglass.plans import jobs
from tests.helpers import exempt_staff, table
from tests.oracle import connect, spark_rows, sql_rows

EXPORT = "entry_id, student_first, student_last, entry_label, entry_date, minutes, hours, billable, logged_by"


@pytest.fixture(scope="module")
def months(small_dir):
    """Each archived month with a DuckDB connection in which it is the month at hand."""
    past = f"read_parquet('{small_dir}/past_entries.parquet')"
    found = []
    for (period,) in connect(small_dir).execute(f"SELECT DISTINCT period FROM {past} ORDER BY 1").fetchall():
        con = connect(small_dir)
        con.execute(f"CREATE OR REPLACE VIEW time_entries AS SELECT {EXPORT}, now() AS exported_at FROM {past} WHERE period = '{period}'")
        con.execute("CREATE OR REPLACE VIEW extra_hours AS SELECT NULL::VARCHAR AS mentor, NULL::DOUBLE AS requested_hours WHERE false")
        found.append((period, con))
    return found


def test_every_month_is_run_on_its_own(spark, small_dir, scratch, months):
    columns = "mentor, employment_type, regional_manager, student_count, standard_hours, billable_hours, non_billable_hours, total_hours, capped_hours"
    want = Counter()
    for period, con in months:
        want += Counter({(period, *row): n for row, n in sql_rows(con, f"SELECT {columns} FROM ({R.MENTOR_PAYROLL_SQL})")[1].items()})
    target = f"{scratch}/payroll"
    assert len(months) > 1 and spark_rows(jobs.backfill_past_months(spark, small_dir, target=target)) == want

    # A month that is run again replaces itself only.
    again = jobs.backfill_past_months(spark, small_dir, [months[1][0]], target)
    assert spark_rows(again) == want
    alone = jobs.backfill_past_months(spark, small_dir, [months[1][0]], f"{scratch}/alone")
    assert spark_rows(alone) == Counter({row: n for row, n in want.items() if row[0] == months[1][0]})


def test_student_flags_match_the_single_months(spark, small_dir, months):
    seen, want = Counter(), {}
    for period, con in months:
        over = {row[0] for row in sql_rows(con, K.STUDENTS_OVER_LIMIT_SQL)[1]}
        no_shows = {row[0]: row[1] for row in sql_rows(con, R.REPEAT_NO_SHOWS_SQL)[1]}
        totals = {row[0]: row[1] for row in sql_rows(con, K.STUDENT_HOUR_TOTALS_SQL)[1]}
        for student in over | no_shows.keys():
            want[period, student] = (student in over, student in no_shows, totals[student], seen[student])
            seen[student] += 1
    got = {(r.period, r.ps_number): (r.over_hours, r.many_no_shows, float(f"{r.total_hours:.9g}"), r.earlier_months)
           for r in jobs.student_flags_by_month(spark, small_dir).collect()}
    assert got == want


def test_adjustments_match_both_states_by_sql(spark, small_dir):
    con = connect(small_dir)
    con.execute(f"CREATE TABLE merged_now AS {X.MERGE_EXPORTS_SQL}")
    con.execute(f"CREATE VIEW closed AS SELECT * FROM time_entries WHERE exported_at <= '{jobs.PAYROLL_CLOSED_AT}'::TIMESTAMPTZ")
    con.execute(f"CREATE TABLE merged_then AS {X.MERGE_EXPORTS_SQL.replace('time_entries', 'closed')}")
    caseload = {row[0]: row[1] for row in sql_rows(con, R.STUDENTS_PER_MENTOR_SQL)[1] if row[0] is not None}
    hours = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for i, state in enumerate(("merged_then", "merged_now")):
        con.execute(f"CREATE OR REPLACE VIEW time_entries AS SELECT * FROM {state}")
        for logger, billable, other in sql_rows(con, R.BILLABLE_SPLIT_SQL)[1]:
            hours[logger][i] = Decimal(str(billable)) + Decimal(str(other))
    want = {}
    for logger, totals in hours.items():
        limit = caseload.get(logger) and Decimal("2.5") * caseload[logger]
        capped = [None if limit is None else min(t, limit) for t in totals]
        want[logger] = (*map(float, totals), *[None if c is None else float(c) for c in capped],
                        None if limit is None else float(capped[1] - capped[0]))
    got = {r[0]: tuple(r)[1:] for r in jobs.payroll_adjustments(spark, small_dir).collect()}
    assert got == want and any(w[4] for w in want.values())


def test_notices_list_every_remarked_entry_once(spark, small_dir):
    want = defaultdict(set)
    for r in jobs.audit_entries(spark, small_dir).collect():
        if r.logged_by is not None and r.audit_remark is not None:
            want[r.logged_by].add(tuple(r[c] for c in NOTICE_COLUMNS))
    got = {r.logged_by: [tuple(e) for e in r.entries] for r in jobs.mentor_notices(spark, small_dir).collect()}
    assert got == {logger: sorted(rows, key=lambda row: [(v is not None, v) for v in row]) for logger, rows in want.items()}
    assert all(r.n_entries == len(r.entries) for r in jobs.mentor_notices(spark, small_dir).collect())


def test_notices_read_the_stored_audit(spark, small_dir):
    files = jobs.mentor_notices(spark, small_dir).inputFiles()
    assert files and all("/audited/" in path for path in files)

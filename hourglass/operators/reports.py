"""Stage 3 and 4: workload and no-show flags, mentor payroll and student summaries.

All reports read audited entries. Where a report needs to know whether a
logger is exempt, it expects the ``is_exempt`` flag of
:func:`hourglass.operators.audit.flag_exempt`.

Every aggregate is written to aggregate before it joins, so the shuffles
carry pre-summed rows rather than entries, and a hot logger or student costs
one partial sum per task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass import config as C
from hourglass.config import DEFAULT_CONFIG, AuditConfig
from hourglass.functions import exact_hours, exact_sum, is_admin_profile, is_no_show_or_missed
from hourglass.operators.audit import AUDIT_INPUT_CTES, _NS, _NSM
from hourglass.operators.prepare import _tokens_sql

WORKLOAD_COLUMNS = ("logged_by", "entry_date", "total_minutes", "total_hours", "regional_manager", "hq_remark")
PAYROLL_COLUMNS = (
    "mentor", "employment_type", "regional_manager", "student_count", "standard_hours", "total_time",
    "billable_hours", "non_billable_hours", "total_hours", "capped_hours", "requested_hours",
    "total_payment", "hq_remark",
)
STUDENT_SUMMARY_COLUMNS = (
    "student_id", "student_name", "mentor_name", "team_leader_name", "country", "meeting_date",
    "advising_hours",
)


def daily_hours(entries: DataFrame) -> DataFrame:
    """Minutes and exact hours per (logger, date text) for every non-exempt logger.

    A NULL logger is left out (it is not known to be non-exempt); a NULL date is a group.
    """
    return (
        entries.where(F.col("logged_by").isNotNull() & ~F.col("is_exempt"))
        .groupBy("logged_by", "entry_date")
        .agg(F.sum("minutes").alias("total_minutes"), exact_sum("hours").alias("total_hours"))
    )


def part_time_workload(entries: DataFrame, mentors: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG,
                       ordered: bool = True) -> DataFrame:
    """Daily totals of part-time mentors with an HQ remark on days over the daily limit.

    Mentors match the logger exactly (case and spaces included) and must have
    status exactly 'Part Time'; each matching mentor row gives one output row.
    """
    part_time = mentors.where(F.col("mentor_status") == F.lit(C.PART_TIME)).select(
        F.col("mentor").alias("logged_by"), "regional_manager")
    flagged = daily_hours(entries).join(part_time, "logged_by", "inner").withColumn(
        "hq_remark", F.when(F.col("total_hours") > F.lit(cfg.max_daily_hours), F.lit(C.R_DAILY)))
    result = flagged.select(*WORKLOAD_COLUMNS)
    return result.orderBy("logged_by", "entry_date") if ordered else result


def repeat_no_shows(audited: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Student profiles with more than ``max_no_shows`` no-show or missed-meeting entries."""
    counted = (
        audited.where(F.col("ps_number").isNotNull() & ~is_admin_profile("ps_number")
                      & is_no_show_or_missed("entry_label", cfg))
        .groupBy("ps_number").agg(F.count(F.lit(1)).alias("no_show_count"))
    )
    return counted.where(F.col("no_show_count") > F.lit(cfg.max_no_shows))


def students_per_mentor(students: DataFrame) -> DataFrame:
    """Caseload: distinct non-NULL student IDs per roster mentor value (NULL is one row)."""
    return students.groupBy("mentor").agg(F.count_distinct("student_id").alias("student_count"))


def extra_hours_by_mentor(extra_hours: DataFrame) -> DataFrame:
    """Requested extraordinary hours per mentor, and the number of requests."""
    return extra_hours.groupBy("mentor").agg(
        exact_sum("requested_hours").alias("requested_hours"), F.count(F.lit(1)).alias("n_requests"))


def billable_split(audited: DataFrame, by: tuple[str, ...] = ("logged_by",)) -> DataFrame:
    """Exact billable and non-billable hours per key, from the audit's final billing flag.

    Rows with a NULL flag count in neither total.
    """
    return audited.groupBy(*by).agg(
        exact_sum(F.when(F.col("billable") == F.lit(C.BILLABLE), F.col("hours")).otherwise(0.0)).alias("billable_hours"),
        exact_sum(F.when(F.col("billable") == F.lit(C.NON_BILLABLE), F.col("hours")).otherwise(0.0))
        .alias("non_billable_hours"),
    )


def mentor_payroll(audited: DataFrame, students: DataFrame, mentors: DataFrame, extra_hours: DataFrame,
                   cfg: AuditConfig = DEFAULT_CONFIG, by: tuple[str, ...] = ()) -> DataFrame:
    """One payroll row per (logger, regional manager, employment type).

    Billable totals cover all of a logger's entries, whatever the manager on
    the row, so a mentor listed under two managers gets two rows with the same
    totals. Caseload, status and requests match the logger exactly. With
    columns ``by``, such as the reporting month, every value of them has a
    payroll of its own.
    """
    per_manager = billable_split(audited, (*by, "logged_by", "regional_manager"))
    logger = Window.partitionBy(*by, "logged_by")
    totals = per_manager.withColumns({
        "billable_hours": exact_sum("billable_hours", logger),
        "non_billable_hours": exact_sum("non_billable_hours", logger),
    })
    status = mentors.select(F.col("mentor").alias("logged_by"),
                            F.col("mentor_status").alias("employment_type")).distinct()
    caseload = students_per_mentor(students).withColumnRenamed("mentor", "logged_by")
    requests = extra_hours.groupBy(F.col("mentor").alias("logged_by")).agg(
        exact_sum("requested_hours").alias("_requested"))
    rows = (totals.join(status, "logged_by", "left")
            .join(caseload, "logged_by", "left")
            .join(requests, "logged_by", "left"))
    exact = exact_hours("billable_hours") + exact_hours("non_billable_hours")
    total = F.coalesce(exact.cast("double"), F.col("billable_hours") + F.col("non_billable_hours"))
    standard = F.col("student_count").cast("decimal(20,0)") * F.lit(Decimal(str(cfg.hours_per_student)))
    standard = standard.cast("double")
    return rows.select(
        *by,
        F.col("logged_by").alias("mentor"),
        "employment_type",
        "regional_manager",
        F.col("student_count").cast("bigint").alias("student_count"),
        standard.alias("standard_hours"),
        F.lit("").alias("total_time"),
        "billable_hours",
        "non_billable_hours",
        total.alias("total_hours"),
        F.when(total < standard, total).otherwise(standard).alias("capped_hours"),
        F.coalesce(F.col("_requested"), F.lit(0)).cast("double").alias("requested_hours"),
        F.lit("").alias("total_payment"),
        F.lit("").alias("hq_remark"),
    )


def _student_hours(audited: DataFrame, students: DataFrame) -> DataFrame:
    """Exact hours per roster group, pre-summed per profile before the roster join.

    Summing per profile first and then over roster rows gives the same totals
    as joining every entry to the roster, repeated roster rows included.
    """
    per_profile = audited.where(F.col("ps_number").isNotNull()).groupBy("ps_number").agg(
        exact_sum("hours").alias("_hours"))
    pairs = students.join(per_profile, students["student_id"] == per_profile["ps_number"], "left")
    return pairs.groupBy("student_id", "student_name", "country").agg(exact_sum("_hours").alias("_hours"))


def advising_hours(audited: DataFrame, students: DataFrame) -> DataFrame:
    """Hours booked to each roster (student_id, student_name, country); NULL when none matched."""
    return _student_hours(audited, students).select(
        "student_id", "student_name", "country", F.col("_hours").cast("double").alias("advising_hours"))


def student_summary(audited: DataFrame, students: DataFrame, meetings: DataFrame) -> DataFrame:
    """Advising hours per roster student, one row per reported meeting (hours repeated).

    A student without meetings gives one row with NULL meeting columns and
    hours 0 when nothing was booked.
    """
    groups = _student_hours(audited, students)
    reported = meetings.select(
        F.col("student_id").alias("_meeting_student"), "mentor_name", "team_leader_name", "meeting_date")
    joined = groups.join(reported, groups["student_id"] == reported["_meeting_student"], "left")
    return joined.select(
        "student_id", "student_name", "mentor_name", "team_leader_name", "country", "meeting_date",
        F.coalesce(F.col("_hours"), F.lit(0)).cast("double").alias("advising_hours"),
    )


def payroll_by_regional_manager(payroll: DataFrame) -> DataFrame:
    """Payroll rolled up per regional manager (NULL is one manager)."""
    return payroll.groupBy("regional_manager").agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_sum("total_hours").alias("total_hours"),
        exact_sum("capped_hours").alias("capped_hours"),
        exact_sum("requested_hours").alias("requested_hours"),
    )


def country_advising_hours(advising: DataFrame) -> DataFrame:
    """Advising hours and distinct students per destination country."""
    return advising.groupBy("country").agg(
        F.count_distinct("student_id").alias("n_students"),
        exact_sum(F.coalesce("advising_hours", F.lit(0.0))).alias("advising_hours"),
    )


# --- expected-result SQL (DuckDB) -----------------------------------------------

_T = _tokens_sql
_DEC = "CAST({} AS DECIMAL(38, 18))"

_DAILY_CTE = f""",
daily AS (
  SELECT logged_by, entry_date, CAST(SUM(minutes) AS BIGINT) AS total_minutes,
         CAST(SUM({_DEC.format('hours')}) AS DOUBLE) AS total_hours
  FROM e WHERE logged_by IS NOT NULL AND NOT is_exempt
  GROUP BY logged_by, entry_date
)
"""

DAILY_HOURS_SQL = "WITH " + AUDIT_INPUT_CTES + _DAILY_CTE + "SELECT * FROM daily"

PART_TIME_WORKLOAD_SQL = "WITH " + AUDIT_INPUT_CTES + _DAILY_CTE + f"""
SELECT d.logged_by, d.entry_date, d.total_minutes, d.total_hours, m.regional_manager,
       CASE WHEN d.total_hours > 8 THEN '{C.R_DAILY}' END AS hq_remark
FROM daily d
JOIN (SELECT {_T('mentor')} AS mentor, {_T('regional_manager')} AS regional_manager,
             {_T('mentor_status')} AS mentor_status FROM mentors) m
  ON d.logged_by = m.mentor AND m.mentor_status = 'Part Time'
ORDER BY d.logged_by, d.entry_date
"""

REPEAT_NO_SHOWS_SQL = "WITH " + AUDIT_INPUT_CTES + f"""
SELECT ps2 AS ps_number, COUNT(*) AS no_show_count
FROM ev
WHERE ps2 IS NOT NULL AND NOT contains(lower(ps2), 'administrative profile')
  AND ({_NSM.replace('entry_label', 'ev.entry_label')})
GROUP BY ps2
HAVING COUNT(*) > 2
"""

_BILLING_CTE = f""",
fb AS (
  SELECT ev.*,
         CASE WHEN {_NS} THEN 'Non Billable' WHEN billable IS NULL THEN NULL
              WHEN billable = 'Non Billable' THEN 'Non Billable' ELSE 'Billable' END AS b
  FROM ev
)
"""

BILLABLE_SPLIT_SQL = "WITH " + AUDIT_INPUT_CTES + _BILLING_CTE + f"""
SELECT logged_by,
       CAST(SUM(CASE WHEN b = 'Billable' THEN {_DEC.format('hours')} ELSE 0 END) AS DOUBLE) AS billable_hours,
       CAST(SUM(CASE WHEN b = 'Non Billable' THEN {_DEC.format('hours')} ELSE 0 END) AS DOUBLE)
         AS non_billable_hours
FROM fb GROUP BY logged_by
"""

_PAYROLL_CTES = AUDIT_INPUT_CTES + _BILLING_CTE + f""",
lg AS (
  SELECT logged_by,
         SUM(CASE WHEN b = 'Billable' THEN {_DEC.format('hours')} ELSE 0 END) AS bh,
         SUM(CASE WHEN b = 'Non Billable' THEN {_DEC.format('hours')} ELSE 0 END) AS nbh
  FROM fb GROUP BY logged_by
),
lm AS (SELECT DISTINCT logged_by, regional_manager FROM fb),
st AS (SELECT DISTINCT {_T('mentor')} AS mentor, {_T('mentor_status')} AS employment_type FROM mentors),
cl AS (SELECT {_T('mentor')} AS mentor, COUNT(DISTINCT {_T('student_id')}) AS n FROM students GROUP BY 1),
xh AS (SELECT {_T('mentor')} AS mentor, SUM({_DEC.format('requested_hours')}) AS r FROM extra_hours GROUP BY 1),
payroll AS (
  SELECT lm.logged_by AS mentor, st.employment_type, lm.regional_manager,
         CAST(cl.n AS BIGINT) AS student_count,
         CAST(cl.n * 2.5 AS DOUBLE) AS standard_hours,
         '' AS total_time,
         CAST(lg.bh AS DOUBLE) AS billable_hours,
         CAST(lg.nbh AS DOUBLE) AS non_billable_hours,
         CAST(lg.bh + lg.nbh AS DOUBLE) AS total_hours,
         CAST(CASE WHEN lg.bh + lg.nbh < cl.n * 2.5 THEN lg.bh + lg.nbh ELSE cl.n * 2.5 END AS DOUBLE)
           AS capped_hours,
         CAST(COALESCE(xh.r, 0) AS DOUBLE) AS requested_hours,
         '' AS total_payment,
         '' AS hq_remark
  FROM lm
  JOIN lg ON lm.logged_by IS NOT DISTINCT FROM lg.logged_by
  LEFT JOIN st ON lm.logged_by = st.mentor
  LEFT JOIN cl ON lm.logged_by = cl.mentor
  LEFT JOIN xh ON lm.logged_by = xh.mentor
)
"""

MENTOR_PAYROLL_SQL = "WITH " + _PAYROLL_CTES + "SELECT * FROM payroll"

PAYROLL_BY_MANAGER_SQL = "WITH " + _PAYROLL_CTES + f"""
SELECT regional_manager, COUNT(*) AS n_rows,
       CAST(SUM({_DEC.format('total_hours')}) AS DOUBLE) AS total_hours,
       CAST(SUM({_DEC.format('capped_hours')}) AS DOUBLE) AS capped_hours,
       CAST(SUM({_DEC.format('requested_hours')}) AS DOUBLE) AS requested_hours
FROM payroll GROUP BY regional_manager
"""

_ADVISING_CTES = AUDIT_INPUT_CTES + f""",
roster AS (
  SELECT {_T('student_id')} AS student_id, {_T('student_name')} AS student_name,
         {_T('country')} AS country FROM students
),
adv AS (
  SELECT r.student_id, r.student_name, r.country, SUM({_DEC.format('ev.hours')}) AS h
  FROM roster r LEFT JOIN ev ON ev.ps2 = r.student_id
  GROUP BY r.student_id, r.student_name, r.country
)
"""

ADVISING_HOURS_SQL = "WITH " + _ADVISING_CTES + """
SELECT student_id, student_name, country, CAST(h AS DOUBLE) AS advising_hours FROM adv
"""

COUNTRY_ADVISING_SQL = "WITH " + _ADVISING_CTES + """
SELECT country, COUNT(DISTINCT student_id) AS n_students, CAST(SUM(COALESCE(h, 0)) AS DOUBLE) AS advising_hours
FROM adv GROUP BY country
"""

STUDENT_SUMMARY_SQL = "WITH " + _ADVISING_CTES + """
SELECT a.student_id, a.student_name, mt.mentor_name, mt.team_leader_name, a.country, mt.meeting_date,
       CAST(COALESCE(a.h, 0) AS DOUBLE) AS advising_hours
FROM adv a LEFT JOIN meetings mt ON mt.student_id = a.student_id
"""

STUDENTS_PER_MENTOR_SQL = f"""
SELECT {_T('mentor')} AS mentor, COUNT(DISTINCT {_T('student_id')}) AS student_count FROM students GROUP BY 1
"""

EXTRA_HOURS_BY_MENTOR_SQL = f"""
SELECT {_T('mentor')} AS mentor, CAST(SUM({_DEC.format('requested_hours')}) AS DOUBLE) AS requested_hours,
       COUNT(*) AS n_requests
FROM extra_hours GROUP BY 1
"""

_WORKLOAD_CTE = f""",
workload AS (
  SELECT d.logged_by, d.entry_date, d.total_minutes, d.total_hours, m.regional_manager
  FROM daily d
  JOIN (SELECT {_T('mentor')} AS mentor, {_T('regional_manager')} AS regional_manager,
               {_T('mentor_status')} AS mentor_status FROM mentors) m
    ON d.logged_by = m.mentor AND m.mentor_status = 'Part Time'
)
"""

WORKBOOKS_PER_MANAGER_SQL = "WITH " + _PAYROLL_CTES + _DAILY_CTE + _WORKLOAD_CTE + """,
keys AS (SELECT DISTINCT regional_manager FROM (SELECT regional_manager FROM payroll
                                                UNION ALL SELECT regional_manager FROM workload)),
counted AS (
  SELECT regional_manager, 'Summary' AS sheet, COUNT(*) AS n FROM payroll GROUP BY 1
  UNION ALL
  SELECT regional_manager, 'PT Mentors time > 8 hours' AS sheet, COUNT(*) AS n FROM workload GROUP BY 1
),
sheets AS (SELECT 'Summary' AS sheet UNION ALL SELECT 'PT Mentors time > 8 hours')
SELECT k.regional_manager, s.sheet, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_rows
FROM keys k CROSS JOIN sheets s
LEFT JOIN counted c ON c.regional_manager IS NOT DISTINCT FROM k.regional_manager AND c.sheet = s.sheet
"""


def _count_sql(report: str, sql: str, headers: dict[str, str]) -> str:
    return (f"SELECT '{report}' AS report, CAST(COUNT(*) AS BIGINT) AS n_rows, "
            f"'{'|'.join(headers.values())}' AS headers FROM ({sql}) q")


def _report_datasets_sql() -> str:
    from hourglass.schemas import NO_SHOW_HEADERS, PAYROLL_HEADERS, STUDENT_SUMMARY_HEADERS, WORKLOAD_HEADERS

    parts = [
        _count_sql("PT Mentors time > 8 hours", PART_TIME_WORKLOAD_SQL, WORKLOAD_HEADERS),
        _count_sql("No Show Entries > 2", REPEAT_NO_SHOWS_SQL, NO_SHOW_HEADERS),
        _count_sql("Summary", MENTOR_PAYROLL_SQL, PAYROLL_HEADERS),
        _count_sql("Student Summary", STUDENT_SUMMARY_SQL, STUDENT_SUMMARY_HEADERS),
    ]
    return "\nUNION ALL\n".join(parts)


REPORT_DATASETS_SQL = _report_datasets_sql()

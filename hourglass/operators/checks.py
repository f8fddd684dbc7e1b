"""Audit checks and data-quality diagnostics.

Each check isolates one rule or one data problem so that a reviewer can act
on it directly: the entries a rule fires on, the names that fail a lookup,
the keys that multiply rows. Row-level checks read the audit input with its
``is_exempt`` flag (see :func:`hourglass.operators.audit.audit_input_flagged`);
``ps2`` is the profile after exempt staff are re-booked to their own
administrative profile.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass import config as C
from hourglass.config import DEFAULT_CONFIG, AuditConfig
from hourglass.functions import (
    exact_sum,
    fold,
    has,
    is_admin_profile,
    is_clean_decimal,
    is_clean_integer,
    is_date_like,
    is_no_show,
    is_no_show_or_missed,
    lenient_float,
    lenient_int,
    null_tokens,
    trim_spaces,
)
from hourglass.operators.audit import AUDIT_INPUT_CTES, _NS, _NSM, _TIME, with_profile
from hourglass.operators.prepare import PREPARED_CTES, _tokens_sql, normalize

ROW_COLUMNS = ("ps_number", "student_full_name", "entry_label", "entry_date", "minutes", "hours", "logged_by")
_PS2_ROW_COLUMNS = ("student_full_name", "entry_label", "entry_date", "minutes", "hours", "logged_by")


def _rows(entries: DataFrame, condition, *extra) -> DataFrame:
    return entries.where(condition).select(*ROW_COLUMNS, *extra)


def _ps2_rows(entries: DataFrame, condition, *extra) -> DataFrame:
    view = with_profile(entries)
    return view.where(condition).select(F.col("ps2").alias("ps_number"), *_PS2_ROW_COLUMNS, *extra)


# --- one check per rule -------------------------------------------------------

def exempt_profile_entries(entries: DataFrame) -> DataFrame:
    """Entries by exempt staff, shown with the administrative profile they are re-booked to."""
    return _ps2_rows(entries, F.col("is_exempt"), F.col("ps_number").alias("original_ps_number"))


def no_show_entries(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """No-show or missed-meeting entries; ``strict`` marks labels that also become non-billable."""
    return _rows(entries, is_no_show_or_missed("entry_label", cfg),
                 is_no_show("entry_label", cfg).alias("strict"))


def other_month_entries(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labels naming another month anywhere in the text (no word boundaries)."""
    return _rows(entries, has("entry_label", *cfg.other_months))


def am_pm_errors(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Single entries of more than ``max_entry_hours`` hours."""
    return _rows(entries, F.col("hours") > F.lit(cfg.max_entry_hours))


def long_no_shows(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Strict no-shows booked for more than ``max_no_show_minutes`` minutes."""
    return _rows(entries, is_no_show("entry_label", cfg) & (F.col("minutes") > F.lit(cfg.max_no_show_minutes)))


def admin_profile_student_ids(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """A student ID in the label of an administrative profile, logged by non-exempt staff."""
    return _rows(entries, F.col("logged_by").isNotNull() & ~F.col("is_exempt")
                 & is_admin_profile("ps_number") & has("entry_label", *cfg.student_id_words))


def placeholder_labels(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labels still holding the '(date)' placeholder."""
    return _rows(entries, has("entry_label", cfg.placeholder_word))


def no_response_minutes(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """'No response' entries that still book minutes."""
    return _rows(entries, has("entry_label", cfg.no_response_word) & (F.col("minutes") > 0))


def long_no_show_labels(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """No-show labels longer than the labelling rule allows."""
    return _rows(entries, is_no_show_or_missed("entry_label", cfg)
                 & (F.length(trim_spaces("entry_label")) > F.lit(cfg.max_no_show_label_chars)))


def missed_meeting_labels(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labels that are exactly 'missed meeting' (case-folded), which must be relabelled."""
    return _rows(entries, fold("entry_label") == F.lit(cfg.missed_meeting))


def reporting_outside_admin(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reporting work booked to a profile that is not administrative."""
    label = fold("entry_label")
    reporting = (label == F.lit(cfg.report_label)) | label.contains(cfg.report_word)
    return _ps2_rows(entries, reporting & ~is_admin_profile("ps2"))


def student_task_in_admin(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Student tasks or communications booked to an administrative profile."""
    return _ps2_rows(entries, has("entry_label", *cfg.student_task_words) & is_admin_profile("ps2"))


def student_hour_totals(entries: DataFrame) -> DataFrame:
    """Exact total hours and entry count per profile (NULL is one profile)."""
    return with_profile(entries).groupBy(F.col("ps2").alias("ps_number")).agg(
        exact_sum("hours").alias("total_hours"), F.count(F.lit(1)).alias("n_entries"))


def students_over_hour_limit(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Student profiles whose exact month total exceeds the per-student limit."""
    grouped = with_profile(entries).groupBy(F.col("ps2").alias("ps_number")).agg(
        exact_sum("hours").alias("_total"), F.count(F.lit(1)).alias("n_entries"))
    over = grouped.where(F.col("ps_number").isNotNull() & ~is_admin_profile("ps_number")
                         & (F.col("_total") > F.lit(Decimal(str(cfg.max_student_hours)))))
    return over.select("ps_number", F.col("_total").cast("double").alias("total_hours"), "n_entries")


# --- lookups and keys ---------------------------------------------------------

def date_like_labels(time_entries: DataFrame) -> DataFrame:
    """Distinct trimmed labels with their row counts and whether they are only a date or time.

    A label that is NULL or, once trimmed, a missing-value token (a blank label
    included) is left out, as the audit would see it as missing.
    """
    labels = time_entries.select(null_tokens(trim_spaces("entry_label")).alias("entry_label")).where(
        F.col("entry_label").isNotNull())
    counted = labels.groupBy("entry_label").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.withColumn("is_date_like", is_date_like("entry_label"))


def unmatched_student_names(prepared: DataFrame) -> DataFrame:
    """Full names that no roster name matches, with their entry count and exact hours."""
    return prepared.where(F.col("ps_number").isNull() & F.col("student_full_name").isNotNull()).groupBy(
        "student_full_name").agg(F.count(F.lit(1)).alias("n_entries"), exact_sum("hours").alias("total_hours"))


def unmatched_loggers(time_entries: DataFrame, mentors: DataFrame) -> DataFrame:
    """Loggers that match no mentor row ignoring case, so their entries get no manager."""
    loggers = time_entries.select(trim_spaces(null_tokens("logged_by")).alias("logged_by")).where(
        F.col("logged_by").isNotNull()).groupBy("logged_by").agg(F.count(F.lit(1)).alias("n_entries"))
    keys = mentors.select(fold("mentor").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return loggers.join(keys, fold(loggers["logged_by"]) == keys["_key"], "left_anti")


def ambiguous_student_names(students: DataFrame, time_entries: DataFrame) -> DataFrame:
    """Roster names carried by several student IDs, with the entries they would multiply."""
    keyed = students.select(fold(trim_spaces("student_name")).alias("name_key"), "student_id").where(
        F.col("name_key").isNotNull())
    shared = keyed.groupBy("name_key").agg(F.count_distinct("student_id").alias("n_ids")).where(
        F.col("n_ids") > 1)
    names = normalize(time_entries).select(fold("student_full_name").alias("name_key")).where(
        F.col("name_key").isNotNull()).groupBy("name_key").agg(F.count(F.lit(1)).alias("n_entries"))
    joined = shared.join(names, "name_key", "left")
    return joined.select("name_key", "n_ids",
                         F.coalesce(F.col("n_entries"), F.lit(0)).cast("bigint").alias("n_entries"))


def duplicate_mentor_rows(mentors: DataFrame) -> DataFrame:
    """Mentor names (case-folded, untrimmed) listed more than once in the directory."""
    grouped = mentors.groupBy(fold("mentor").alias("mentor_key")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("regional_manager").alias("n_managers"))
    return grouped.where(F.col("n_rows") > 1)


def students_without_entries(entries: DataFrame, students: DataFrame, meetings: DataFrame) -> DataFrame:
    """Roster students with no booked entry, and whether a meeting was reported anyway."""
    booked = with_profile(entries).select(F.col("ps2").alias("student_id")).where(
        F.col("student_id").isNotNull()).distinct()
    roster = students.where(F.col("student_id").isNotNull()).select(
        "student_id", "student_name", "country").distinct()
    idle = roster.join(booked, "student_id", "left_anti")
    met = meetings.select(F.col("student_id").alias("_met")).where(F.col("_met").isNotNull()).distinct()
    joined = idle.join(met, idle["student_id"] == met["_met"], "left")
    return joined.select("student_id", "student_name", "country", F.col("_met").isNotNull().alias("has_meeting"))


def meetings_without_hours(entries: DataFrame, students: DataFrame, meetings: DataFrame) -> DataFrame:
    """Meetings reported for roster students who have no booked hours."""
    counted = meetings.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_meetings"))
    roster = students.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    booked = with_profile(entries).select(F.col("ps2").alias("student_id")).where(
        F.col("student_id").isNotNull()).distinct()
    return counted.join(roster, "student_id", "left_semi").join(booked, "student_id", "left_anti")


def team_leader_meetings(meetings: DataFrame, students: DataFrame) -> DataFrame:
    """Meetings per team leader, distinct students, and how many point to a roster student."""
    roster = students.select(F.col("student_id").alias("_roster_id")).where(
        F.col("_roster_id").isNotNull()).distinct()
    joined = meetings.join(roster, meetings["student_id"] == roster["_roster_id"], "left")
    return joined.groupBy("team_leader_name").agg(
        F.count(F.lit(1)).alias("n_meetings"),
        F.count_distinct("student_id").alias("n_students"),
        F.count("_roster_id").alias("n_matched"),
    )


def unmatched_extra_hour_requests(entries: DataFrame, extra_hours: DataFrame) -> DataFrame:
    """Requests whose mentor matches no logger exactly, so payroll never shows them."""
    loggers = entries.select(F.col("logged_by").alias("_logger")).where(F.col("_logger").isNotNull()).distinct()
    return extra_hours.join(loggers, extra_hours["mentor"] == loggers["_logger"], "left_anti").select(
        "request_id", "mentor", "requested_hours")


def billable_value_map(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each billable text ends up after the billing rules, with row counts."""
    final = (F.when(is_no_show("entry_label", cfg), F.lit(C.NON_BILLABLE))
             .when(F.col("billable").isNull(), F.lit(None).cast("string"))
             .when(F.col("billable") == F.lit(C.NON_BILLABLE), F.lit(C.NON_BILLABLE))
             .otherwise(F.lit(C.BILLABLE)))
    return entries.groupBy(F.col("billable").alias("raw_billable"), final.alias("final_billable")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def no_show_rate_by_mentor(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each logger's entries that are no-shows or missed meetings."""
    flag = F.when(is_no_show_or_missed("entry_label", cfg), 1).otherwise(0)
    grouped = entries.groupBy("logged_by").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum(flag).cast("bigint").alias("n_no_show"))
    return grouped.withColumn("no_show_share", F.col("n_no_show") / F.col("n_entries"))


def category_hours_by_mentor(audited: DataFrame) -> DataFrame:
    """Entries and exact hours per logger and audit category."""
    return audited.groupBy("logged_by", "category").agg(
        F.count(F.lit(1)).alias("n_entries"), exact_sum("hours").alias("total_hours"))


def remark_summary_by_manager(audited: DataFrame) -> DataFrame:
    """Entries and exact hours per regional manager and audit remark."""
    return audited.groupBy("regional_manager", "audit_remark").agg(
        F.count(F.lit(1)).alias("n_entries"), exact_sum("hours").alias("total_hours"))


# --- expected-result SQL (DuckDB) -----------------------------------------------

_T = _tokens_sql
_ROWS = ", ".join(ROW_COLUMNS)
_PS2_ROWS = "ps2 AS ps_number, " + ", ".join(_PS2_ROW_COLUMNS)
_DEC = "CAST({} AS DECIMAL(38, 18))"
_E = "WITH " + AUDIT_INPUT_CTES


def _lhas(*words: str) -> str:
    return "(" + " OR ".join(f"contains(lower(entry_label), '{w}')" for w in words) + ")"


EXEMPT_PROFILE_SQL = _E + f"SELECT {_PS2_ROWS}, ps_number AS original_ps_number FROM ev WHERE is_exempt"
NO_SHOW_ENTRIES_SQL = _E + f"SELECT {_ROWS}, {_NS} AS strict FROM ev WHERE {_NSM}"
OTHER_MONTH_SQL = _E + f"SELECT {_ROWS} FROM ev WHERE {_lhas('april', 'may', 'july')}"
AM_PM_SQL = _E + f"SELECT {_ROWS} FROM ev WHERE hours > 12"
LONG_NO_SHOWS_SQL = _E + f"SELECT {_ROWS} FROM ev WHERE {_NS} AND minutes > 20"
ADMIN_PROFILE_IDS_SQL = _E + f"""SELECT {_ROWS} FROM ev
WHERE logged_by IS NOT NULL AND NOT is_exempt AND contains(lower(ps_number), 'administrative profile')
  AND {_lhas('ps2', 'ps3', 'ps4', 'ps5')}"""
PLACEHOLDER_SQL = _E + f"SELECT {_ROWS} FROM ev WHERE contains(lower(entry_label), '(date)')"
NO_RESPONSE_SQL = _E + f"SELECT {_ROWS} FROM ev WHERE contains(lower(entry_label), 'no response') AND minutes > 0"
LONG_NO_SHOW_LABELS_SQL = _E + f"SELECT {_ROWS} FROM ev WHERE {_NSM} AND length(trim(entry_label, ' ')) > 15"
MISSED_MEETING_SQL = _E + f"SELECT {_ROWS} FROM ev WHERE lower(entry_label) = 'missed meeting'"
REPORTING_OUTSIDE_ADMIN_SQL = _E + f"""SELECT {_PS2_ROWS} FROM ev
WHERE (lower(entry_label) = 'mpr' OR contains(lower(entry_label), 'report'))
  AND NOT contains(lower(ps2), 'administrative profile')"""
STUDENT_TASK_IN_ADMIN_SQL = _E + f"""SELECT {_PS2_ROWS} FROM ev
WHERE {_lhas('student task', 'student comm')} AND contains(lower(ps2), 'administrative profile')"""
STUDENT_HOUR_TOTALS_SQL = _E + f"""SELECT ps2 AS ps_number, CAST(SUM({_DEC.format('hours')}) AS DOUBLE) AS total_hours,
  COUNT(*) AS n_entries FROM ev GROUP BY ps2"""
STUDENTS_OVER_LIMIT_SQL = _E + f"""SELECT ps2 AS ps_number, CAST(SUM({_DEC.format('hours')}) AS DOUBLE) AS total_hours,
  COUNT(*) AS n_entries FROM ev
WHERE ps2 IS NOT NULL AND NOT contains(lower(ps2), 'administrative profile')
GROUP BY ps2 HAVING SUM({_DEC.format('hours')}) > 3.5"""

DATE_LIKE_LABELS_SQL = f"""
WITH l AS (SELECT {_T("trim(entry_label, ' ')")} AS entry_label FROM time_entries)
SELECT entry_label, COUNT(*) AS n_rows,
  (regexp_matches(entry_label, '^(?:[0-9]{{4}}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?:[ T]{_TIME})?|{_TIME})$')
   OR lower(entry_label) = 'now'
   OR (regexp_matches(entry_label, '^(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)$')
       AND TRY_CAST(entry_label AS DOUBLE) < 5373484.5)) AS is_date_like
FROM l WHERE entry_label IS NOT NULL GROUP BY entry_label
"""

UNMATCHED_STUDENT_NAMES_SQL = "WITH " + PREPARED_CTES + f"""
SELECT student_full_name, COUNT(*) AS n_entries, CAST(SUM({_DEC.format('hours')}) AS DOUBLE) AS total_hours
FROM prepared WHERE ps_number IS NULL AND student_full_name IS NOT NULL GROUP BY student_full_name
"""

UNMATCHED_LOGGERS_SQL = f"""
WITH l AS (SELECT trim({_T('logged_by')}, ' ') AS logged_by FROM time_entries)
SELECT logged_by, COUNT(*) AS n_entries FROM l
WHERE logged_by IS NOT NULL
  AND lower(logged_by) NOT IN (SELECT lower({_T('mentor')}) FROM mentors WHERE {_T('mentor')} IS NOT NULL)
GROUP BY logged_by
"""

AMBIGUOUS_NAMES_SQL = "WITH " + PREPARED_CTES + f""",
k AS (SELECT name_key, COUNT(DISTINCT student_id) AS n_ids FROM stu WHERE name_key IS NOT NULL
      GROUP BY name_key HAVING COUNT(DISTINCT student_id) > 1),
n AS (SELECT lower(student_full_name) AS name_key, COUNT(*) AS c FROM norm GROUP BY 1)
SELECT k.name_key, k.n_ids, CAST(COALESCE(n.c, 0) AS BIGINT) AS n_entries
FROM k LEFT JOIN n ON n.name_key = k.name_key
"""

DUPLICATE_MENTOR_ROWS_SQL = f"""
SELECT lower({_T('mentor')}) AS mentor_key, COUNT(*) AS n_rows,
       COUNT(DISTINCT {_T('regional_manager')}) AS n_managers
FROM mentors GROUP BY 1 HAVING COUNT(*) > 1
"""

STUDENTS_WITHOUT_ENTRIES_SQL = _E + f"""
SELECT DISTINCT {_T('student_id')} AS student_id, {_T('student_name')} AS student_name, {_T('country')} AS country,
       {_T('student_id')} IN (SELECT student_id FROM meetings WHERE student_id IS NOT NULL) AS has_meeting
FROM students
WHERE {_T('student_id')} IS NOT NULL
  AND {_T('student_id')} NOT IN (SELECT ps2 FROM ev WHERE ps2 IS NOT NULL)
"""

MEETINGS_WITHOUT_HOURS_SQL = _E + f"""
SELECT student_id, COUNT(*) AS n_meetings FROM meetings
WHERE student_id IN (SELECT {_T('student_id')} FROM students WHERE {_T('student_id')} IS NOT NULL)
  AND student_id NOT IN (SELECT ps2 FROM ev WHERE ps2 IS NOT NULL)
GROUP BY student_id
"""

TEAM_LEADER_MEETINGS_SQL = f"""
SELECT team_leader_name, COUNT(*) AS n_meetings, COUNT(DISTINCT student_id) AS n_students,
       COUNT(*) FILTER (WHERE student_id IN (SELECT {_T('student_id')} FROM students
                                             WHERE {_T('student_id')} IS NOT NULL)) AS n_matched
FROM meetings GROUP BY team_leader_name
"""

UNMATCHED_EXTRA_REQUESTS_SQL = _E + f"""
SELECT request_id, {_T('mentor')} AS mentor, requested_hours FROM extra_hours
WHERE {_T('mentor')} NOT IN (SELECT logged_by FROM ev WHERE logged_by IS NOT NULL)
"""

BILLABLE_VALUE_MAP_SQL = _E + f"""
SELECT billable AS raw_billable,
       CASE WHEN {_NS} THEN 'Non Billable' WHEN billable IS NULL THEN NULL
            WHEN billable = 'Non Billable' THEN 'Non Billable' ELSE 'Billable' END AS final_billable,
       COUNT(*) AS n_rows
FROM ev GROUP BY 1, 2
"""

NO_SHOW_RATE_SQL = _E + f"""
SELECT logged_by, COUNT(*) AS n_entries,
       CAST(SUM(CASE WHEN {_NSM} THEN 1 ELSE 0 END) AS BIGINT) AS n_no_show,
       CAST(SUM(CASE WHEN {_NSM} THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS no_show_share
FROM ev GROUP BY logged_by
"""


# --- durations and the month filter --------------------------------------------

def parse_durations(time_entries: DataFrame) -> DataFrame:
    """How each raw duration text parses, and whether it was wholly a clean number."""
    minutes = null_tokens("minutes")
    hours = null_tokens("hours")
    return time_entries.select(
        "entry_id", "exported_at",
        minutes.alias("minutes_text"), hours.alias("hours_text"),
        lenient_int(minutes).alias("minutes"), lenient_float(hours).alias("hours"),
        is_clean_integer(minutes).alias("minutes_clean"), is_clean_decimal(hours).alias("hours_clean"),
    )


# An ISO date, month 01-12 and day 01-31, optionally followed by a time of day.
ISO_DATE_TEXT = (r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
                 r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z")


def previous_month(entries: DataFrame, as_of) -> DataFrame:
    """Entries dated (as ISO text) in the calendar month before ``as_of``; the year is ignored.

    Other date layouts and NULL dates are dropped. ``as_of`` is a date or a
    date Column, so the filter is repeatable rather than read from the clock.
    """
    as_of_col = as_of if hasattr(as_of, "alias") else F.lit(as_of).cast("date")
    month = F.substring("entry_date", 6, 2).cast("int")
    return entries.where(F.col("entry_date").rlike(ISO_DATE_TEXT)
                         & (month == F.month(F.add_months(as_of_col, -1))))


PARSE_DURATIONS_SQL = f"""
WITH t AS (SELECT entry_id, exported_at, {_T('minutes')} AS minutes_text, {_T('hours')} AS hours_text
           FROM time_entries)
SELECT entry_id, exported_at, minutes_text, hours_text,
  CASE WHEN minutes_text IS NULL THEN NULL ELSE
    COALESCE(TRY_CAST(regexp_extract(trim(minutes_text, ' '), '^[+-]?[0-9]+') AS BIGINT), 0) END AS minutes,
  CASE WHEN hours_text IS NULL THEN NULL ELSE
    COALESCE(TRY_CAST(regexp_extract(trim(hours_text, ' '),
      '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE), 0.0) END AS hours,
  regexp_matches(trim(minutes_text, ' '), '^[+-]?[0-9]+$') AS minutes_clean,
  regexp_matches(trim(hours_text, ' '), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') AS hours_clean
FROM t
"""

# The month before the first export of the month's data (exports are taken after the month closes).
PREVIOUS_MONTH_SQL = _E + f""",
as_of_day AS (SELECT CAST(min(exported_at) AS DATE) AS d FROM time_entries)
SELECT {", ".join(c for c in ("ps_number", "student_full_name", "entry_label", "entry_date", "minutes",
                               "hours", "billable", "category", "logged_by", "regional_manager",
                               "audit_remark"))}
FROM e, as_of_day
WHERE regexp_matches(entry_date, '{ISO_DATE_TEXT}')
  AND CAST(substr(entry_date, 6, 2) AS INT) = month(as_of_day.d - INTERVAL 1 MONTH)
"""


# --- timeliness and duration consistency ---------------------------------------

def late_entries(time_entries: DataFrame, month_closed_at) -> DataFrame:
    """Export rows logged after the month closed, with how many days late they were logged."""
    closed = F.lit(month_closed_at).cast("timestamp")
    late = time_entries.where(F.col("logged_at") > closed)
    return late.select(
        "entry_id", "exported_at", trim_spaces(null_tokens("logged_by")).alias("logged_by"),
        trim_spaces(null_tokens("entry_date")).alias("entry_date"), "logged_at",
        F.floor((F.unix_micros("logged_at") - F.unix_micros(closed)) / F.lit(86_400_000_000)).cast("bigint")
        .alias("days_late"),
    )


def hours_minutes_mismatch(time_entries: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose hours disagree with their minutes by more than rounding to two places allows."""
    minutes = lenient_int(null_tokens("minutes"))
    hours = lenient_float(null_tokens("hours"))
    rows = time_entries.select(
        "entry_id", "exported_at", trim_spaces(null_tokens("logged_by")).alias("logged_by"),
        minutes.alias("minutes"), hours.alias("hours"), F.round(minutes / F.lit(60.0), 2).alias("implied_hours"))
    return rows.where(F.abs(F.col("hours") - F.col("implied_hours")) > F.lit(tolerance + 1e-9))

LATE_ENTRIES_SQL = f"""
WITH c AS (SELECT min(exported_at) AS closed FROM time_entries)
SELECT entry_id, exported_at, trim({_T('logged_by')}, ' ') AS logged_by, trim({_T('entry_date')}, ' ') AS entry_date,
       logged_at, CAST(floor((epoch_us(logged_at) - epoch_us(c.closed)) / 86400000000) AS BIGINT) AS days_late
FROM time_entries, c WHERE logged_at > c.closed
"""

HOURS_MINUTES_MISMATCH_SQL = f"""
WITH t AS (
  SELECT entry_id, exported_at, trim({_T('logged_by')}, ' ') AS logged_by,
    CASE WHEN {_T('minutes')} IS NULL THEN NULL ELSE
      COALESCE(TRY_CAST(regexp_extract(trim({_T('minutes')}, ' '), '^[+-]?[0-9]+') AS BIGINT), 0) END AS minutes,
    CASE WHEN {_T('hours')} IS NULL THEN NULL ELSE
      COALESCE(TRY_CAST(regexp_extract(trim({_T('hours')}, ' '),
        '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE), 0.0) END AS hours
  FROM time_entries)
SELECT entry_id, exported_at, logged_by, minutes, hours, round(minutes / 60.0, 2) AS implied_hours
FROM t WHERE abs(hours - round(minutes / 60.0, 2)) > 0.010000001
"""

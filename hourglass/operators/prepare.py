"""Stage 1: clean the month's raw time entries and attach student IDs and managers.

The result has one row per combination of an export row, each roster row
with the same student name (ignoring case), and each mentor row with the same
logger name (ignoring case). Duplicates on either lookup multiply rows on
purpose: that is how the monthly process counts them, and the diagnostics in
:mod:`hourglass.operators.checks` report such names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.config import ADMIN_PROFILE, CAT_ADMIN, DEFAULT_CONFIG, NON_BILLABLE, AuditConfig
from hourglass.functions import fold, full_name, has, lenient_float, lenient_int, trim_spaces
from hourglass.operators.lookup import left_lookup, small_side
from hourglass.schemas import ENTRY_COLUMNS, EXPORT_COLUMNS
from hourglass.sources.tables import spread

# A mentor directory of up to this many rows (some 100 MB in memory) goes to every task, so that entries stay where they are.
MAX_MENTOR_ROWS = 1_500_000

NORMALIZED_COLUMNS = (
    "student_full_name", "entry_label", "entry_date", "minutes", "hours", "billable", "logged_by",
)


def normalize(export: DataFrame, keep: Sequence[str] = (), merged: bool = False) -> DataFrame:
    """Trim, cast and rename the raw export columns; no lookups. Columns ``keep`` stay as they are.

    Rows that were ``merged`` by entry lie over all tasks already. To ask in
    how many parts they are would merge them once more.

    Text is trimmed of spaces only; minutes and hours are parsed leniently
    (longest leading number, else 0) so that one bad cell never breaks a run.
    """
    export = export.select(*EXPORT_COLUMNS, *keep)
    if not merged:
        export = spread(export)
    return export.select(
        full_name("student_first", "student_last").alias("student_full_name"),
        trim_spaces("entry_label").alias("entry_label"),
        trim_spaces("entry_date").alias("entry_date"),
        lenient_int("minutes").alias("minutes"),
        lenient_float("hours").alias("hours"),
        trim_spaces("billable").alias("billable"),
        trim_spaces("logged_by").alias("logged_by"),
        *keep,
    )


def attach_student_id(entries: DataFrame, students: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left-join the roster on the full name, ignoring case; the roster name is trimmed.

    Every roster row with that name adds a row; entries without a match keep a
    NULL ``ps_number``. All mentors book to the additional-hours
    pseudo-student, so its entries are looked up apart, among the few roster
    names like it: they stay spread over all tasks.
    """
    roster = students.select(
        fold(trim_spaces("student_name")).alias("_name_key"),
        F.col("student_id").alias("ps_number"),
    )
    name = fold("student_full_name")
    shared, listed = name.contains(cfg.additional_hours_word), F.col("_name_key").contains(cfg.additional_hours_word)
    found = left_lookup(entries, F.when(~shared, name), roster.where(~listed).hint("shuffle_hash"), "_name_key")
    pseudo = small_side(roster.where(listed).withColumnRenamed("ps_number", "_pseudo"))
    found = left_lookup(found, F.when(shared, name), pseudo, "_name_key")
    return found.withColumn("ps_number", F.coalesce("ps_number", "_pseudo")).drop("_pseudo")


def attach_manager(entries: DataFrame, mentors: DataFrame) -> DataFrame:
    """Left-join the mentor directory on the logger, ignoring case; the mentor name is not trimmed."""
    directory = mentors.select(fold("mentor").alias("_mentor_key"), F.col("regional_manager"))
    return left_lookup(entries, fold("logged_by"), small_side(directory, MAX_MENTOR_ROWS), "_mentor_key")


def tag_additional_hours(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Book entries for the 'Additional Hours' pseudo-student as non-billable admin time.

    Other rows get an empty category; every row gets an empty audit remark.
    """
    extra = has("student_full_name", cfg.additional_hours_word)
    return entries.withColumns({
        "ps_number": F.when(extra, F.lit(ADMIN_PROFILE)).otherwise(F.col("ps_number")),
        "billable": F.when(extra, F.lit(NON_BILLABLE)).otherwise(F.col("billable")),
        "category": F.when(extra, F.lit(CAT_ADMIN)).otherwise(F.lit("")),
        "audit_remark": F.lit(""),
    })


def to_entry_layout(entries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The eleven entry columns in their fixed order, then columns ``keep``."""
    return entries.select(*ENTRY_COLUMNS, *keep)


def prepare(export: DataFrame, students: DataFrame, mentors: DataFrame,
            cfg: AuditConfig = DEFAULT_CONFIG, keep: Sequence[str] = (), merged: bool = False) -> DataFrame:
    """Prepared entries: normalise, look up student and manager, tag additional hours.

    Columns ``keep`` of the export, such as the month an entry belongs to, stay on its rows.
    For ``merged`` see :func:`normalize`.
    """
    entries = normalize(export, keep, merged)
    entries = attach_student_id(entries, students, cfg)
    entries = attach_manager(entries, mentors)
    return to_entry_layout(tag_additional_hours(entries, cfg), keep)


def additional_hours_entries(prepared: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Prepared rows booked to the additional-hours pseudo-student."""
    return prepared.where(has("student_full_name", cfg.additional_hours_word)).select(
        "ps_number", "student_full_name", "entry_label", "entry_date", "minutes", "hours",
        "logged_by", "billable", "category",
    )


def _tokens_sql(col: str) -> str:
    from hourglass.config import MISSING_VALUE_TOKENS

    quoted = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)
    return f"CASE WHEN {col} IN ({quoted}) THEN NULL ELSE {col} END"


# Expected-result SQL (DuckDB) for prepared entries, as CTEs over the raw tables.
# Later statements extend it; ``PREPARED_SQL`` selects the prepared rows.
PREPARED_CTES = f"""
te AS (
  SELECT entry_id, exported_at,
         {_tokens_sql('student_first')} AS student_first, {_tokens_sql('student_last')} AS student_last,
         {_tokens_sql('entry_label')} AS entry_label, {_tokens_sql('entry_date')} AS entry_date,
         {_tokens_sql('minutes')} AS minutes, {_tokens_sql('hours')} AS hours,
         {_tokens_sql('billable')} AS billable, {_tokens_sql('logged_by')} AS logged_by
  FROM time_entries
),
norm AS (
  SELECT trim(student_first, ' ') || ' ' || trim(student_last, ' ') AS student_full_name,
         trim(entry_label, ' ') AS entry_label,
         trim(entry_date, ' ') AS entry_date,
         CASE WHEN minutes IS NULL THEN NULL ELSE
           COALESCE(TRY_CAST(regexp_extract(trim(minutes, ' '), '^[+-]?[0-9]+') AS BIGINT), 0) END AS minutes,
         CASE WHEN hours IS NULL THEN NULL ELSE
           COALESCE(TRY_CAST(regexp_extract(trim(hours, ' '),
             '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE), 0.0) END AS hours,
         trim(billable, ' ') AS billable,
         trim(logged_by, ' ') AS logged_by
  FROM te
),
stu AS (
  SELECT {_tokens_sql('student_id')} AS student_id,
         lower(trim({_tokens_sql('student_name')}, ' ')) AS name_key
  FROM students
),
men AS (
  SELECT lower({_tokens_sql('mentor')}) AS mentor_key, {_tokens_sql('regional_manager')} AS regional_manager
  FROM mentors
),
looked_up AS (
  SELECT s.student_id AS ps_number, n.*, m.regional_manager
  FROM norm n
  LEFT JOIN stu s ON lower(n.student_full_name) = s.name_key
  LEFT JOIN men m ON lower(n.logged_by) = m.mentor_key
),
prepared AS (
  SELECT CASE WHEN contains(lower(student_full_name), 'additional hour') THEN 'Administrative Profile'
              ELSE ps_number END AS ps_number,
         student_full_name, entry_label, entry_date, minutes, hours,
         CASE WHEN contains(lower(student_full_name), 'additional hour') THEN 'Non Billable'
              ELSE billable END AS billable,
         CASE WHEN contains(lower(student_full_name), 'additional hour') THEN 'Administrative Task'
              ELSE '' END AS category,
         logged_by, regional_manager, '' AS audit_remark
  FROM looked_up
)
"""

PREPARED_SQL = "WITH " + PREPARED_CTES + "SELECT * FROM prepared"

NORMALIZED_SQL = "WITH " + PREPARED_CTES + "SELECT * FROM norm"

ADDITIONAL_HOURS_SQL = "WITH " + PREPARED_CTES + """
SELECT ps_number, student_full_name, entry_label, entry_date, minutes, hours, logged_by, billable, category
FROM prepared WHERE contains(lower(student_full_name), 'additional hour')
"""

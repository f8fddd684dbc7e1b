"""One job per report or check: each takes a session and the folder of the month's tables.

Jobs that the monthly process defines as stages (prepared entries, the audit
input and the four reports) go through :class:`~hourglass.plans.monthly.MonthlyRun`,
so they write their tables and read them back. Checks and diagnostics build
one lazy plan from the raw tables; the stage round trip is reproduced by
:func:`~hourglass.functions.nulls.blank_to_null`, so they see exactly what
the staged run sees without writing anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG
from hourglass.functions import null_tokens_in
from hourglass.operators import approx
from hourglass.operators import audit as audit_ops
from hourglass.operators import checks
from hourglass.operators import exports as export_ops
from hourglass.operators import history, misspelt, reconcile
from hourglass.operators import prepare as prepare_ops
from hourglass.operators import reports as report_ops
from hourglass.operators.adjustments import entry_states
from hourglass.operators.adjustments import payroll_adjustments as adjust_payroll
from hourglass.operators.learning import suggest_categories
from hourglass.operators.notices import mentor_notices as notices
from hourglass.operators.scoring import mentor_day_features, score_mentor_days
from hourglass.operators.variants import name_variants
from hourglass.plans.monthly import INPUT_TABLES, REPORTS, MonthlyRun
from hourglass.plans.workspace import is_complete, run_folder
from hourglass.schemas import (
    EXPORT,
    EXPORT_COLUMNS,
    EXTRA_HOURS,
    PAST_ENTRIES,
    PAYROLL_HEADERS,
    REPORT_NO_SHOWS,
    REPORT_PAYROLL,
    REPORT_STUDENTS,
    REPORT_WORKLOAD,
    WORKLOAD_HEADERS,
)
from hourglass.sources.files import read_csv, read_landing_folder, read_xlsx, tokens_to_null
from hourglass.sources.reports import read_report
from hourglass.sources.stage import read_stage, read_stage_as_next, write_stage
from hourglass.sources.tables import load_sources, read_table, table_path
from hourglass.sources.workbooks import workbook_sheet_counts, write_workbooks
from hourglass.streaming.merge import apply_exports


# --- helpers: the fused plan ---------------------------------------------------

def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return prepare_ops.prepare(s.time_entries, s.students, s.mentors, DEFAULT_CONFIG)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit input with ``is_exempt``, as one lazy plan from the raw tables."""
    s = load_sources(spark, data_dir)
    return audit_ops.audit_input_flagged(_prepared(spark, data_dir), s.exempt_staff, DEFAULT_CONFIG)


def _audited(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.audit_flagged(_entries(spark, data_dir), DEFAULT_CONFIG).select(*audit_ops.ENTRY_COLUMNS)


# --- the monthly stages ----------------------------------------------------------

def prepare_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared entries, written as the stage table and read back as stored."""
    return MonthlyRun(spark, data_dir).prepared()


def audit_input_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the audit considers, read from the stored prepared table."""
    return MonthlyRun(spark, data_dir).audit_input().select(*audit_ops.ENTRY_COLUMNS)


def audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited entries: category, final billable flag and one remark per row."""
    return MonthlyRun(spark, data_dir).audited()


def part_time_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-time mentors' daily totals, flagged over eight hours; written as its report."""
    return MonthlyRun(spark, data_dir).report(REPORT_WORKLOAD)


def repeat_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with more than two no-shows; written as its report."""
    return MonthlyRun(spark, data_dir).report(REPORT_NO_SHOWS)


def mentor_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-mentor payroll; written as its report."""
    return MonthlyRun(spark, data_dir).report(REPORT_PAYROLL)


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advising hours per roster student with one row per meeting; written as its report."""
    return MonthlyRun(spark, data_dir).report(REPORT_STUDENTS)


def monthly_timesheet_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole month end to end, resuming finished stages; returns the payroll."""
    return MonthlyRun(spark, data_dir).run()


# --- checks on prepared entries ----------------------------------------------

def normalize_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_ops.normalize(read_table(spark, data_dir, "time_entries"))


def additional_hours_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_ops.additional_hours_entries(_prepared(spark, data_dir))


def unmatched_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.unmatched_student_names(_prepared(spark, data_dir))


def dropped_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return audit_ops.dropped_entries(_prepared(spark, data_dir), s.exempt_staff)


# --- rule checks on the audit input ------------------------------------------

def exempt_profile_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.exempt_profile_entries(_entries(spark, data_dir))


def no_show_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.no_show_entries(_entries(spark, data_dir))


def other_month_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.other_month_entries(_entries(spark, data_dir))


def am_pm_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.am_pm_errors(_entries(spark, data_dir))


def long_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.long_no_shows(_entries(spark, data_dir))


def admin_profile_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.admin_profile_student_ids(_entries(spark, data_dir))


def placeholder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.placeholder_labels(_entries(spark, data_dir))


def no_response_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.no_response_minutes(_entries(spark, data_dir))


def long_no_show_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.long_no_show_labels(_entries(spark, data_dir))


def missed_meeting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.missed_meeting_labels(_entries(spark, data_dir))


def reporting_outside_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.reporting_outside_admin(_entries(spark, data_dir))


def student_task_in_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.student_task_in_admin(_entries(spark, data_dir))


def students_over_hour_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.students_over_hour_limit(_entries(spark, data_dir))


def student_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.student_hour_totals(_entries(spark, data_dir))


def billable_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.billable_value_map(_entries(spark, data_dir))


def no_show_rate_by_mentor(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.no_show_rate_by_mentor(_entries(spark, data_dir))


def daily_hours_all_loggers(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.daily_hours(_entries(spark, data_dir))


def billable_split_by_logger(spark: SparkSession, data_dir: str) -> DataFrame:
    split = report_ops.billable_split(_audited(spark, data_dir))
    return split.select("logged_by", split["billable_hours"].cast("double").alias("billable_hours"),
                        split["non_billable_hours"].cast("double").alias("non_billable_hours"))


def students_without_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return checks.students_without_entries(_entries(spark, data_dir), s.students, s.meetings)


def meetings_without_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return checks.meetings_without_hours(_entries(spark, data_dir), s.students, s.meetings)


def unmatched_extra_hour_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return checks.unmatched_extra_hour_requests(_entries(spark, data_dir), s.extra_hours)


# --- summaries -----------------------------------------------------------------

def advising_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    return report_ops.advising_hours(_audited(spark, data_dir), s.students)


def country_advising_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.country_advising_hours(advising_hours(spark, data_dir))


def payroll_by_regional_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_sources(spark, data_dir)
    payroll = report_ops.mentor_payroll(_audited(spark, data_dir), s.students, s.mentors, s.extra_hours)
    return report_ops.payroll_by_regional_manager(payroll)


def category_hours_by_mentor(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.category_hours_by_mentor(_audited(spark, data_dir))


def remark_summary_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.remark_summary_by_manager(_audited(spark, data_dir))


# --- roster and directory checks ---------------------------------------------

def students_per_mentor(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.students_per_mentor(read_table(spark, data_dir, "students"))


def extra_hours_by_mentor(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.extra_hours_by_mentor(read_table(spark, data_dir, "extra_hours"))


def date_like_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.date_like_labels(read_table(spark, data_dir, "time_entries", tokens_to_null=False))


def unmatched_loggers(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.unmatched_loggers(read_table(spark, data_dir, "time_entries", tokens_to_null=False),
                                    read_table(spark, data_dir, "mentors"))


def ambiguous_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.ambiguous_student_names(read_table(spark, data_dir, "students"),
                                          read_table(spark, data_dir, "time_entries"))


def duplicate_mentor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_mentor_rows(read_table(spark, data_dir, "mentors"))


def team_leader_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.team_leader_meetings(read_table(spark, data_dir, "meetings", tokens_to_null=False),
                                       read_table(spark, data_dir, "students"))


# --- export history --------------------------------------------------------------

def _raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "time_entries", tokens_to_null=False)


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_ops.duplicate_entries(_raw_entries(spark, data_dir))


def corrected_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_ops.corrected_entries(_raw_entries(spark, data_dir))


# --- durations, the month filter and approximate aggregates ------------------

def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.parse_durations(_raw_entries(spark, data_dir))


def first_export_date(spark: SparkSession, data_dir: str):
    """The date of the month's first export, which is taken after the month closes."""
    row = _raw_entries(spark, data_dir).agg(F.min("exported_at").cast("date").alias("d")).first()
    return row["d"]


def previous_month_entries(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Audit input dated in the month before ``as_of`` (default: the first export's date)."""
    as_of = as_of or first_export_date(spark, data_dir)
    return checks.previous_month(_entries(spark, data_dir), as_of).select(*audit_ops.ENTRY_COLUMNS)


def approx_students_per_mentor(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_students_per_mentor(read_table(spark, data_dir, "students"))


def approx_distinct_students_by_logger(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_students_by_logger(_entries(spark, data_dir))


def approx_daily_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_hours_quantiles(report_ops.daily_hours(_entries(spark, data_dir)))


# --- stage tables, report datasets and workbooks ---------------------------------

def stage_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared entries written as the stage table and read back as the audit sees them."""
    run = MonthlyRun(spark, data_dir)
    return read_stage_as_next(spark, run.write_prepared())


def write_report_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four reports as datasets with display headers; one summary row per dataset."""


    run = MonthlyRun(spark, data_dir)
    run.write_reports(REPORTS)
    summaries = []
    for report in REPORTS:
        shown = read_report(spark, run.reports_root, report, display=True)
        summaries.append(shown.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(report).alias("report"), "n_rows", F.lit("|".join(shown.columns)).alias("headers")))
    result = summaries[0]
    for other in summaries[1:]:
        result = result.unionByName(other)
    return result


def workbooks_per_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """One workbook per regional manager with its payroll and workload sheets; rows read back per sheet."""


    run = MonthlyRun(spark, data_dir)
    folder = f"{run.root}/workbooks"
    manifest_path = f"{folder}/_manifest"
    if not is_complete(spark, manifest_path):
        run.write_reports((REPORT_PAYROLL, REPORT_WORKLOAD))
        sheets = {
            REPORT_PAYROLL: (run.report(REPORT_PAYROLL), PAYROLL_HEADERS, ("mentor", "employment_type")),
            REPORT_WORKLOAD: (run.report(REPORT_WORKLOAD), WORKLOAD_HEADERS, ("logged_by", "entry_date")),
        }
        write_workbooks(sheets, "regional_manager", folder).write.mode("overwrite").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path).select("key", "file_name", "sheet")
    counts = workbook_sheet_counts(spark, folder)
    joined = manifest.join(counts, ["file_name", "sheet"], "left")
    return joined.groupBy(F.col("key").alias("regional_manager"), "sheet").agg(
        F.sum(F.coalesce(F.col("n_rows"), F.lit(0))).cast("bigint").alias("n_rows"))


def run_month_from_files(spark: SparkSession, folder: str, exempt_staff: DataFrame) -> DataFrame:
    """The whole month from CSV and Excel files of every input, one subfolder each; returns the payroll."""
    return MonthlyRun.from_files(spark, folder, exempt_staff).run()


# --- export files ------------------------------------------------------------------

def read_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Time entries from CSV export files sharing one header row, typed and tokens nulled."""
    return read_csv(spark, folder)


def read_export_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The eight export columns from the first sheet of every workbook in ``folder``."""
    return tokens_to_null(read_xlsx(spark, folder), EXPORT_COLUMNS).select(*EXPORT_COLUMNS)


def ingest_landing(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load a landing folder of CSV and Excel exports into one typed table at ``target``.

    The table is rewritten in full, so a rerun leaves one copy; the result is
    read back from it.
    """
    write_stage(read_landing_folder(spark, folder), target)
    return read_stage(spark, target, EXPORT)


def merge_entry_exports(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the month's exports into the current entries table and return it.

    With a ``table_dir`` of its own the table lives on from run to run, and a
    run applies only the exports that came since the last one.
    """
    root = table_dir or run_folder(spark, "merge", [table_path(data_dir, "time_entries")])
    return apply_exports(spark, _raw_entries(spark, data_dir), root)


# --- several months and closed months ----------------------------------------------

def _past_entries(spark: SparkSession, data_dir: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Audit input of archived months, each with its ``period``."""
    s = load_sources(spark, data_dir)
    past = s.past_entries if periods is None else s.past_entries.where(F.col("period").isin(list(periods)))
    return history.audit_input_by_period(past, s.students, s.mentors, s.exempt_staff)


def backfill_past_months(spark: SparkSession, data_dir: str, periods: Sequence[str] | None = None,
                         target: str | None = None) -> DataFrame:
    """Run the payroll of archived months (all, or those of ``periods``) and write each under its period.

    Months that are run again are replaced under ``target``; others stay.
    Returns the payroll of all months there.
    """
    s = load_sources(spark, data_dir)
    inputs = [table_path(data_dir, t) for t in ("past_entries", "students", "mentors", "exempt_staff")]
    target = target or f"{run_folder(spark, 'backfill', inputs)}/payroll"
    no_requests = spark.createDataFrame([], EXTRA_HOURS)
    payroll = history.payroll_by_period(_past_entries(spark, data_dir, periods), s.students, s.mentors, no_requests)
    payroll = payroll.select(*history.PAYROLL.fieldNames())
    payroll.write.partitionBy("period").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    return spark.read.schema(history.PAYROLL).parquet(target).select(*history.PAYROLL.fieldNames())


def student_flags_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students over the hour limit or with many no-shows in each archived month, and how often before."""
    return history.student_flags(_past_entries(spark, data_dir))


# The first export after the month closed, on which its payroll was run.
PAYROLL_CLOSED_AT = "2026-07-06 06:00:00 UTC"


def payroll_adjustments(spark: SparkSession, data_dir: str, closed_at: str = PAYROLL_CLOSED_AT) -> DataFrame:
    """What corrections and late entries since ``closed_at`` change in each logger's paid hours."""
    s = load_sources(spark, data_dir)
    return adjust_payroll(_entry_states(spark, data_dir, closed_at), s.students, s.mentors, s.exempt_staff)


def _entry_states(spark: SparkSession, data_dir: str, closed_at: str) -> DataFrame:
    return null_tokens_in(entry_states(_raw_entries(spark, data_dir), F.to_timestamp(F.lit(closed_at))))


def follow_up_remarks(spark: SparkSession, data_dir: str, closed_at: str = PAYROLL_CLOSED_AT) -> DataFrame:
    """Whether the audit's remarks at ``closed_at`` are settled by today's corrections, still open or new."""
    s = load_sources(spark, data_dir)
    inputs = [table_path(data_dir, t) for t in ("time_entries", "students", "mentors", "exempt_staff")]
    store = f"{run_folder(spark, 'remarks', inputs, closed_at)}/entries"
    return reconcile.follow_up_remarks(_entry_states(spark, data_dir, closed_at), s.students, s.mentors, s.exempt_staff, store=store)


def balance_payroll_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hours each logger entered with those in payroll."""
    s = load_sources(spark, data_dir)
    current = null_tokens_in(export_ops.merge_exports(_raw_entries(spark, data_dir)))
    return reconcile.balance_payroll_hours(current, s.time_entries, s.students, s.mentors, s.exempt_staff)


def find_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work booked more than once, within the month or again after an earlier month's payroll."""
    s = load_sources(spark, data_dir)
    return reconcile.double_payments(s.time_entries, s.past_entries)


def match_meetings_to_sessions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Reported meetings against logged sessions, day by day.

    Meetings and sessions without a student or a readable day are written to ``target`` for review.
    The month is audited once: both results come from the meetings and sessions stored there.
    """
    inputs = [table_path(data_dir, t) for t in INPUT_TABLES]
    both = reconcile.meetings_and_sessions(_audited(spark, data_dir), read_table(spark, data_dir, "meetings"))
    target = target or run_folder(spark, "meetings", inputs)
    both.write.mode("overwrite").parquet(f"{target}/meetings_and_sessions")
    both = spark.read.schema(both.schema).parquet(f"{target}/meetings_and_sessions")
    aside = F.col("student_id").isNull() | F.col("day").isNull()
    both.where(aside).write.mode("overwrite").parquet(f"{target}/set_aside")
    return reconcile.match_by_day(both.where(~aside))


def archive_month(spark: SparkSession, data_dir: str, period: str = "2026-06", closed_at: str = PAYROLL_CLOSED_AT,
                  target: str | None = None) -> DataFrame:
    """Add the entries that the month's payroll was run on to the archive under ``target``; returns the archive.

    The archive lies there by period. Its first run brings over the past
    entries; every run replaces the rows of its own period only.
    """
    columns = PAST_ENTRIES.fieldNames()
    target = target or f"{run_folder(spark, 'archive', [table_path(data_dir, t) for t in ('time_entries', 'past_entries')])}/entries"
    if not is_complete(spark, target):
        past = read_table(spark, data_dir, "past_entries", tokens_to_null=False).where(F.col("period") != period)
        past.write.partitionBy("period").mode("overwrite").parquet(target)
    raw = _raw_entries(spark, data_dir).where(F.col("exported_at") <= F.to_timestamp(F.lit(closed_at)))
    month = export_ops.merge_exports(raw).withColumn("period", F.lit(period)).select(*columns)
    month.write.partitionBy("period").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    return spark.read.schema(PAST_ENTRIES).parquet(target).select(*columns)


def mentor_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One list for each mentor of the entries to correct, with the audit's remarks; reads the stored audit."""
    return notices(MonthlyRun(spark, data_dir).audited())


def recover_misspelt_students(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Find the students meant by misspelt names in archived entries, and write the entries with their student.

    Under ``target``, ``recovered`` gets the entries whose name can only mean
    one student, and ``review`` those with no or several candidates.
    """
    past = load_sources(spark, data_dir).past_entries
    inputs = [table_path(data_dir, t) for t in ("past_entries", "students")]
    target = target or run_folder(spark, "misspelt", inputs)
    misspelt.misspelt_students(past, read_table(spark, data_dir, "students")).write.mode("overwrite").parquet(f"{target}/names")
    names = spark.read.parquet(f"{target}/names")
    found = names.select(*misspelt.NAME, "student_id", "n_candidates")
    entries = misspelt.with_trimmed_names(past).join(found, list(misspelt.NAME))
    entries.where("student_id IS NOT NULL").drop("n_candidates").write.mode("overwrite").parquet(f"{target}/recovered")
    entries.where("student_id IS NULL").drop("student_id").write.mode("overwrite").parquet(f"{target}/review")
    return names


# --- name variants, learned categories and unusual days --------------------------

def resolve_student_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_variants(read_table(spark, data_dir, "time_entries"), read_table(spark, data_dir, "students"))


def learn_entry_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggest_categories(MonthlyRun(spark, data_dir).audited())


def score_unusual_mentor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_mentor_days(mentor_day_features(_entries(spark, data_dir)))


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows logged after the month closed, taken as the moment of the first export."""
    raw = _raw_entries(spark, data_dir)
    closed = raw.agg(F.min("exported_at")).first()[0]
    return checks.late_entries(raw, closed)


def hours_minutes_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.hours_minutes_mismatch(_raw_entries(spark, data_dir))

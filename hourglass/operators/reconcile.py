"""Reconcile the timesheets with payroll, with earlier months, with corrections and with reported meetings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.config import BILLABLE, CAT_SESSION, DEFAULT_CONFIG, NON_BILLABLE, AuditConfig
from hourglass.functions import blank_to_null, day_of, exact_hours, exact_sum, fold, trim_spaces
from hourglass.operators.adjustments import STATES
from hourglass.operators.audit import audit_input_flagged, audit_states, billing_flag, flag_exempt, is_audited
from hourglass.operators.exports import merge_exports
from hourglass.operators.prepare import normalize, prepare

BALANCE = ("entered_hours", "repeated_hours", "multiplied_hours", "dropped_hours", "unflagged_hours", "payroll_hours")


def balance_payroll_hours(current: DataFrame, time_entries: DataFrame, students: DataFrame, mentors: DataFrame,
                          exempt_staff: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each logger's hours from what was entered to what payroll counts, and what was added or lost on the way.

    ``current`` holds the latest row of every entry and ``time_entries`` all rows
    of all exports. Each step is summed by itself, so the sums have to agree;
    a logger whose hours don't balance fails the job.
    """
    prepared = flag_exempt(blank_to_null(prepare(time_entries, students, mentors, cfg)), exempt_staff)
    kept, flagged = is_audited(cfg), billing_flag(cfg).isin(BILLABLE, NON_BILLABLE)
    steps = {
        "entered": (blank_to_null(normalize(current)), F.lit(True)),
        "exported": (blank_to_null(normalize(time_entries)), F.lit(True)),
        "prepared": (prepared, F.lit(True)),
        "dropped": (prepared, ~kept),
        "unflagged": (prepared, kept & flagged.isNull()),
        "payroll": (prepared, kept & flagged),
    }
    tables: dict[int, tuple[DataFrame, dict[str, Column]]] = {}
    for name, (rows, condition) in steps.items():
        tables.setdefault(id(rows), (rows, {}))[1][name] = exact_sum(F.when(condition, F.col("hours")))
    sums = None
    for rows, amounts in tables.values():
        part = rows.groupBy("logged_by").agg(*[total.alias(name) for name, total in amounts.items()])
        sums = part if sums is None else sums.unionByName(part, allowMissingColumns=True)
    by_logger = sums.groupBy("logged_by").agg(*[exact_hours(F.coalesce(F.max(name), F.lit(0.0))).alias(name) for name in steps])
    amounts = by_logger.select(
        "logged_by", F.col("entered").alias("entered_hours"), (F.col("exported") - F.col("entered")).alias("repeated_hours"),
        (F.col("prepared") - F.col("exported")).alias("multiplied_hours"), F.col("dropped").alias("dropped_hours"),
        F.col("unflagged").alias("unflagged_hours"), F.col("payroll").alias("payroll_hours"))
    left = F.expr("entered_hours + repeated_hours + multiplied_hours - dropped_hours - unflagged_hours - payroll_hours")
    wrong = F.raise_error(F.concat(F.lit("hours don't balance for "), F.coalesce("logged_by", F.lit("no logger"))))
    checked = F.when(F.abs(left) < 1e-6, F.col("payroll_hours")).otherwise(wrong.cast("decimal(38,18)"))
    return amounts.withColumn("payroll_hours", checked).select("logged_by", *[F.col(c).cast("double").alias(c) for c in BALANCE])


def double_payments(time_entries: DataFrame, past_entries: DataFrame) -> DataFrame:
    """Work that was booked more than once, in the month or again after an earlier month's payroll.

    Bookings are the same work if logger, student, label, day and hours are
    equal, ignoring case. Repeated uploads and corrections of an entry are one booking.
    """
    def bookings(rows: DataFrame, archived: int) -> DataFrame:
        own = blank_to_null(normalize(rows, ("entry_id",))).select(
            "entry_id", *[fold(c).alias(c) for c in ("logged_by", "student_full_name", "entry_label")],
            day_of("entry_date").alias("day"), "hours", F.lit(archived).alias("archived"))
        return own.where("logged_by IS NOT NULL AND student_full_name IS NOT NULL AND day IS NOT NULL AND hours > 0")

    both = bookings(merge_exports(time_entries), 0).unionByName(bookings(past_entries, 1).distinct())
    work = both.groupBy("logged_by", "student_full_name", "entry_label", "day", "hours").agg(
        F.sort_array(F.collect_list("entry_id")).alias("entry_ids"), F.sum("archived").alias("n_archived"))
    surplus = (F.col("hours").cast("decimal(38,18)") * (F.size("entry_ids") - 1)).cast("double")
    return work.where(F.size("entry_ids") > 1).withColumn("surplus_hours", surplus)


def follow_up_remarks(states: DataFrame, students: DataFrame, mentors: DataFrame, exempt_staff: DataFrame,
                      cfg: AuditConfig = DEFAULT_CONFIG, store: str | None = None) -> DataFrame:
    """Each entry's audit remarks then and now, and whether they are settled, still open or new.

    Both states of the month (see ``entry_states``) are audited apart, so a
    remark can also come or go because other entries change a student's total.
    With a folder ``store`` the audit's input is kept there, and not prepared
    again for the students' totals.
    """
    keep = ("entry_id", "logger_now", *STATES)
    entries = audit_input_flagged(prepare(states, students, mentors, cfg, keep, merged=True), exempt_staff, cfg, keep)
    entries = entries.drop("student_full_name", "entry_date", "regional_manager")
    if store:
        entries.write.mode("overwrite").parquet(store)
        entries = entries.sparkSession.read.schema(entries.schema).parquet(store)
    remarks = audit_states(entries, STATES, cfg).where("audit_remark IS NOT NULL").groupBy("entry_id").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("state") == state, F.col("audit_remark")))).alias(name)
        for state, name in zip(STATES, ("remarks_then", "remarks_now"))], F.max(trim_spaces("logger_now")).alias("logged_by"))
    status = F.when(F.size("remarks_then") == 0, "new").when(F.size("remarks_now") == 0, "settled").otherwise("open")
    return remarks.select("entry_id", "logged_by", "remarks_then", "remarks_now", status.alias("status"))


def meetings_and_sessions(audited: DataFrame, meetings: DataFrame) -> DataFrame:
    """Reported meetings and logged sessions as rows of one table: student, day and who reported or logged them."""
    none = F.lit(None).cast("string")
    reported = meetings.select("student_id", day_of("meeting_date").alias("day"), F.lit(True).alias("reported"), F.lit(False).alias("logged"),
                               F.col("mentor_name").alias("reported_by"), none.alias("logged_by"))
    logged = audited.where(F.col("category") == CAT_SESSION).select(
        F.col("ps_number").alias("student_id"), day_of("entry_date").alias("day"), F.lit(False).alias("reported"), F.lit(True).alias("logged"),
        none.alias("reported_by"), "logged_by")
    return reported.unionByName(logged)


def match_by_day(both: DataFrame) -> DataFrame:
    """One row for each student and day with a meeting or a session, saying which there was and by whom."""
    return both.groupBy("student_id", "day").agg(
        F.max("reported").alias("reported"), F.max("logged").alias("logged"),
        *[F.sort_array(F.collect_set(c)).alias(c) for c in ("reported_by", "logged_by")])

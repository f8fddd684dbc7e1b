"""Declared schemas, column layouts and display headers of every table.

Inside the library all columns use snake_case names; display headers (with
spaces, dots and slashes) are applied only when a report is written.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampType()

# Raw export of the time-tracking tool, as delivered.
TIME_ENTRIES = _schema(
    ("entry_id", L), ("student_first", S), ("student_last", S), ("entry_label", S),
    ("entry_date", S), ("minutes", S), ("hours", S), ("billable", S), ("logged_by", S),
    ("logged_at", TS), ("exported_at", TS),
)
# The eight columns that a monthly export file carries.
EXPORT_COLUMNS: tuple[str, ...] = (
    "student_first", "student_last", "entry_label", "entry_date", "minutes", "hours",
    "billable", "logged_by",
)
EXPORT = _schema(*[(c, S) for c in EXPORT_COLUMNS])

# Entries of earlier months, as their payroll was run on them.
PAST_ENTRIES = _schema(("entry_id", L), ("period", S), *[(c, S) for c in EXPORT_COLUMNS])

STUDENTS = _schema(("student_id", S), ("student_name", S), ("mentor", S), ("country", S))
MENTORS = _schema(("mentor", S), ("regional_manager", S), ("mentor_status", S))
MEETINGS = _schema(("student_id", S), ("mentor_name", S), ("team_leader_name", S), ("meeting_date", S))
EXTRA_HOURS = _schema(
    ("request_id", L), ("mentor", S), ("requested_hours", D), ("submitted_at", TS), ("reason", S),
)
EXEMPT_STAFF = _schema(("staff_name", S), ("role", S))

# Prepared and audited entries share one layout.
ENTRY_COLUMNS: tuple[str, ...] = (
    "ps_number", "student_full_name", "entry_label", "entry_date", "minutes", "hours",
    "billable", "category", "logged_by", "regional_manager", "audit_remark",
)
ENTRIES = _schema(
    ("ps_number", S), ("student_full_name", S), ("entry_label", S), ("entry_date", S),
    ("minutes", L), ("hours", D), ("billable", S), ("category", S), ("logged_by", S),
    ("regional_manager", S), ("audit_remark", S),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "time_entries": TIME_ENTRIES,
    "students": STUDENTS,
    "mentors": MENTORS,
    "meetings": MEETINGS,
    "extra_hours": EXTRA_HOURS,
    "exempt_staff": EXEMPT_STAFF,
    "past_entries": PAST_ENTRIES,
}

# File headers of the source workbooks, matched ignoring case, to our names.
SOURCE_HEADERS: dict[str, dict[str, str]] = {
    "export": {
        "Student first": "student_first", "Student last": "student_last",
        "Entry label": "entry_label", "Date": "entry_date",
        "Duration in minutes": "minutes", "Duration in hours": "hours",
        "Billable": "billable", "Logged by": "logged_by",
    },
    "students": {
        "ADEK Applicant ID": "student_id", "Student Name": "student_name",
        "Mentor": "mentor", "Country": "country",
    },
    "mentors": {"Mentor": "mentor", "Regional Manager": "regional_manager", "Mentor Status": "mentor_status"},
    "meetings": {
        "Student ADEK Applicant ID": "student_id", "Mentor Name": "mentor_name",
        "Team Leader Name": "team_leader_name", "Date of meeting with student": "meeting_date",
    },
    "extra_hours": {"Mentor": "mentor", "Requested Extraordinary Hours": "requested_hours"},
}

# Display headers of each written table, in column order.
WORKLOAD_HEADERS: dict[str, str] = {
    "logged_by": "Logged by", "entry_date": "Date", "total_minutes": "Total minutes",
    "total_hours": "Total hours", "regional_manager": "Regional Manager", "hq_remark": "HQ Remark",
}
NO_SHOW_HEADERS: dict[str, str] = {"ps_number": "PS Number", "no_show_count": "No Show Count"}
PAYROLL_HEADERS: dict[str, str] = {
    "mentor": "Mentor", "employment_type": "Employment Type", "regional_manager": "Regional Manager",
    "student_count": "No. of Students", "standard_hours": "Standard Hour / Student (2.5 hours)",
    "total_time": "Total Time", "billable_hours": "Billable", "non_billable_hours": "Non Billable",
    "total_hours": "Total", "capped_hours": "Lesser of Allocated Hours & Billed Hours",
    "requested_hours": "Requested Extraordinary Hours", "total_payment": "Total Payment",
    "hq_remark": "HQ Remark",
}
STUDENT_SUMMARY_HEADERS: dict[str, str] = {
    "student_id": "ADEK Applicant ID", "student_name": "Student Name", "mentor_name": "Mentor Name",
    "team_leader_name": "Team Leader Name", "country": "Country",
    "meeting_date": "Date of meeting with student", "advising_hours": "Advising Hours",
}

# Report names, which are also the sheet names of the monthly workbooks.
REPORT_WORKLOAD = "PT Mentors time > 8 hours"
REPORT_NO_SHOWS = "No Show Entries > 2"
REPORT_PAYROLL = "Summary"
REPORT_STUDENTS = "Student Summary"
REPORT_HEADERS: dict[str, dict[str, str]] = {
    REPORT_WORKLOAD: WORKLOAD_HEADERS,
    REPORT_NO_SHOWS: NO_SHOW_HEADERS,
    REPORT_PAYROLL: PAYROLL_HEADERS,
    REPORT_STUDENTS: STUDENT_SUMMARY_HEADERS,
}

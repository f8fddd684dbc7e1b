"""Builders for small, hand-made inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.schemas import ENTRIES, EXEMPT_STAFF, EXTRA_HOURS, MEETINGS, MENTORS, STUDENTS, TIME_ENTRIES

# Invented names for tests; they stand for nobody.
EXEMPT = "Lead 1"


def exempt_staff(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(EXEMPT, "Lead"), ("Lead 2", "Lead")], EXEMPT_STAFF)


def entries(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Prepared entries; unspecified columns take the usual defaults."""
    defaults = {"ps_number": None, "student_full_name": "Some Student", "entry_label": "Email",
                "entry_date": "2026-06-03", "minutes": 30, "hours": None, "billable": "Billable",
                "category": "", "logged_by": "Mentor A", "regional_manager": "RM 1", "audit_remark": ""}
    out = []
    for r in rows:
        row = {**defaults, **r}
        if row["hours"] is None and row["minutes"] is not None and "hours" not in r:
            row["hours"] = row["minutes"] / 60
        out.append(tuple(row[f] for f in ENTRIES.fieldNames()))
    return spark.createDataFrame(out, ENTRIES)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    schema = {"students": STUDENTS, "mentors": MENTORS, "meetings": MEETINGS, "extra_hours": EXTRA_HOURS,
              "time_entries": TIME_ENTRIES, "exempt_staff": EXEMPT_STAFF}[name]
    return spark.createDataFrame(rows, schema)

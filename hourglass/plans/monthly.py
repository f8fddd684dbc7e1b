"""The monthly run: raw sources to prepared and audited entries to four reports.

Each stage writes its table and the next stage reads it back, so the run can
stop anywhere and resume from the last completed stage: a stage whose table
was committed is not recomputed, and an interrupted stage is rewritten in
full. Re-running the month on unchanged inputs therefore leaves every table
and report exactly as one clean run would, with nothing duplicated.

Reading a stage back is also what cuts the query lineage between stages,
so a failed executor never recomputes the month from the raw files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from hourglass.config import DEFAULT_CONFIG, AuditConfig
from hourglass.operators import audit as audit_ops
from hourglass.operators import reports as report_ops
from hourglass.operators.prepare import prepare
from hourglass.plans.workspace import is_complete, run_folder
from hourglass.functions import lenient_float
from hourglass.schemas import (
    EXPORT_COLUMNS,
    REPORT_NO_SHOWS,
    REPORT_PAYROLL,
    REPORT_STUDENTS,
    REPORT_WORKLOAD,
    SOURCE_HEADERS,
)
from hourglass.sources.files import read_landing_folder
from hourglass.sources.reports import read_report, write_report
from hourglass.sources.stage import read_stage, read_stage_as_next, write_stage
from hourglass.sources.tables import FolderSources, InputTables, load_sources, table_path

INPUT_TABLES = ("time_entries", "students", "mentors", "meetings", "extra_hours", "exempt_staff")
REPORTS = (REPORT_WORKLOAD, REPORT_NO_SHOWS, REPORT_PAYROLL, REPORT_STUDENTS)

# The columns of inputs that come as files, where they have fewer than the tables.
FILE_COLUMNS = {"time_entries": EXPORT_COLUMNS, "extra_hours": ("mentor", "requested_hours")}


def load_month_files(spark: SparkSession, folder: str, exempt_staff: DataFrame, work_dir: str | None = None) -> str:
    """Load a month's CSV and Excel files into typed tables; returns the tables' folder.

    ``folder`` has a subfolder for each input but the exempt staff, named like
    its table, with any number of files. All inputs are loaded before
    anything is computed from them, so a file that lacks a header stops the
    month before its first report. Inputs are loaded side by side, so that the
    last files of one leave no core idle. Loading unchanged files again is skipped.
    """
    staff = exempt_staff.orderBy("staff_name").select("staff_name", "role").collect()  # a handful of people
    tables = run_folder(spark, "month-files", [folder], repr(staff), work_dir)

    def load(name: str, headers: dict[str, str]) -> None:
        path = table_path(tables, name)
        if not is_complete(spark, path):
            rows = read_landing_folder(spark, f"{folder}/{name}", list(headers.values()), headers)
            if name == "extra_hours":
                rows = rows.withColumn("requested_hours", lenient_float("requested_hours"))
            rows.write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=len(SOURCE_HEADERS)) as pool:
        loads = [pool.submit(load, "time_entries" if name == "export" else name, headers) for name, headers in SOURCE_HEADERS.items()]
        for loaded in loads:
            loaded.result()
    exempt_staff.write.mode("overwrite").parquet(table_path(tables, "exempt_staff"))
    return tables


class MonthlyRun:
    """One month's run over the tables in ``data_dir``.

    Stage tables go to ``work_dir`` when given, else to a folder under the
    cluster's ``spark.checkpoint.dir`` keyed by the inputs' fingerprint.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 cfg: AuditConfig = DEFAULT_CONFIG, sources: InputTables | None = None):
        self.spark = spark
        self.cfg = cfg
        self.sources = sources or load_sources(spark, data_dir)
        inputs = [table_path(data_dir, t) for t in INPUT_TABLES]
        self.root = run_folder(spark, "month", inputs, repr(cfg), work_dir)

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str, exempt_staff: DataFrame, work_dir: str | None = None,
                   cfg: AuditConfig = DEFAULT_CONFIG) -> MonthlyRun:
        """A run over CSV and Excel files (see :func:`load_month_files`)."""
        tables = load_month_files(spark, folder, exempt_staff, work_dir)
        return cls(spark, tables, work_dir, cfg, FolderSources(spark, tables, FILE_COLUMNS))

    # --- paths ---------------------------------------------------------------
    @property
    def prepared_path(self) -> str:
        return f"{self.root}/prepared"

    @property
    def audited_path(self) -> str:
        return f"{self.root}/audited"

    @property
    def reports_root(self) -> str:
        return f"{self.root}/reports"

    # --- stages --------------------------------------------------------------
    def write_prepared(self) -> str:
        if not is_complete(self.spark, self.prepared_path):
            s = self.sources
            write_stage(prepare(s.time_entries, s.students, s.mentors, self.cfg), self.prepared_path)
        return self.prepared_path

    def prepared(self) -> DataFrame:
        """Prepared entries as stored (empty category and remark kept as '')."""
        return read_stage(self.spark, self.write_prepared())

    def audit_input(self) -> DataFrame:
        """Prepared entries as the audit reads them, with ``is_exempt``."""
        handed = read_stage_as_next(self.spark, self.write_prepared())
        return audit_ops.audit_input_flagged(handed, self.sources.exempt_staff, self.cfg)

    def write_audited(self) -> str:
        if not is_complete(self.spark, self.audited_path):
            audited = audit_ops.audit_flagged(self.audit_input(), self.cfg)
            write_stage(audited.select(*audit_ops.ENTRY_COLUMNS), self.audited_path)
        return self.audited_path

    def audited(self) -> DataFrame:
        """Audited entries as the report stage reads them."""
        return read_stage_as_next(self.spark, self.write_audited())

    def audited_flagged(self) -> DataFrame:
        return audit_ops.flag_exempt(self.audited(), self.sources.exempt_staff)

    def build_report(self, report: str) -> DataFrame:
        s = self.sources
        if report == REPORT_WORKLOAD:
            return report_ops.part_time_workload(self.audited_flagged(), s.mentors, self.cfg)
        if report == REPORT_NO_SHOWS:
            return report_ops.repeat_no_shows(self.audited(), self.cfg)
        if report == REPORT_PAYROLL:
            return report_ops.mentor_payroll(self.audited(), s.students, s.mentors, s.extra_hours, self.cfg)
        if report == REPORT_STUDENTS:
            return report_ops.student_summary(self.audited(), s.students, s.meetings)
        raise KeyError(report)

    def write_report(self, report: str) -> str:
        path = f"{self.reports_root}/{report}"
        if not is_complete(self.spark, path):
            write_report(self.build_report(report), self.reports_root, report)
        return path

    def report(self, report: str) -> DataFrame:
        """A report read back from its dataset, with snake_case column names."""
        self.write_report(report)
        df = read_report(self.spark, self.reports_root, report)
        return df.orderBy("logged_by", "entry_date") if report == REPORT_WORKLOAD else df

    def write_reports(self, reports=REPORTS) -> None:
        """Write several reports as concurrent Spark jobs; they only read the audited table."""
        self.write_audited()
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            for future in [pool.submit(self.write_report, r) for r in reports]:
                future.result()

    def run(self) -> DataFrame:
        """Run every stage that is not yet complete; returns the payroll."""
        self.write_prepared()
        self.write_audited()
        self.write_reports()
        return self.report(REPORT_PAYROLL)


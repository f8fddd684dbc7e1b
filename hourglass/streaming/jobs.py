"""Streaming versions of the export merge, the workload report, the no-show list and the audit.

Each job reads the raw export rows as a file stream, oldest files first, with
the roster, mentor directory and exempt staff as static tables. Nothing is
dropped for arriving late: the aggregates keep no watermark, so a late row
updates the day or student it belongs to. Progress and aggregation state live
in the checkpoint folder, and results are upserted into tables of which only
the touched buckets are rewritten (see :mod:`hourglass.streaming.tables`), so
a job can stop at any point and resume without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from hourglass import config as C
from hourglass.config import DEFAULT_CONFIG, AuditConfig
from hourglass.functions import is_admin_profile, is_no_show_or_missed
from hourglass.operators import audit as audit_ops
from hourglass.operators.exports import upsert_export
from hourglass.operators.prepare import prepare
from hourglass.operators.reports import WORKLOAD_COLUMNS, daily_hours
from hourglass.schemas import ENTRIES, TIME_ENTRIES
from hourglass.sources.tables import InputTables, select_declared
from hourglass.streaming.merge import entries_table
from hourglass.streaming.tables import BucketTable, replace_rows

# Files that one micro-batch takes at most.
FILES_PER_BATCH = 1000
# Buckets of the tables that hold one row for each mentor's day or student.
KEY_BUCKETS = 64


def export_stream(spark: SparkSession, source: str, tokens_to_null: bool = True,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw export rows as a stream, columns checked by name."""
    raw = spark.readStream.schema(TIME_ENTRIES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return select_declared(raw, TIME_ENTRIES, "time_entries", tokens_to_null=tokens_to_null)


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "update") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _audit_input_stream(spark: SparkSession, source: str, s: InputTables, cfg: AuditConfig) -> DataFrame:
    entries = export_stream(spark, source)
    prepared = prepare(entries, s.students, s.mentors, cfg)
    return audit_ops.audit_input_flagged(prepared, s.exempt_staff, cfg)


# --- merge ---------------------------------------------------------------------------

def stream_merge_exports(spark: SparkSession, source: str, target: str, checkpoint: str) -> BucketTable:
    """Upsert each arriving export into the current entries table (see ``merge_exports``)."""
    table = entries_table(spark, target)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, upsert_export, batch_id)

    _run(export_stream(spark, source, tokens_to_null=False), upsert, checkpoint, "append")
    return table


# --- keyed aggregates upserted into a table ------------------------------------------

def _keep_current(spark: SparkSession, totals: DataFrame, schema: StructType, keys: tuple[str, ...], target: str,
                  checkpoint: str) -> BucketTable:
    """Run a streamed aggregate and keep its latest row for each key in a table."""
    table = BucketTable(spark, target, schema, F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)))
    _run(totals, lambda batch, batch_id: table.upsert(batch, replace_rows(*keys), batch_id), checkpoint)
    return table


DAILY_STATE = StructType([
    StructField("logged_by", StringType()), StructField("entry_date", StringType()),
    StructField("total_minutes", LongType()), StructField("total_hours", DoubleType()),
])


def stream_daily_hours(spark: SparkSession, source: str, sources: InputTables, target: str, checkpoint: str,
                       cfg: AuditConfig = DEFAULT_CONFIG) -> BucketTable:
    """Keep the daily totals of every non-exempt logger current as entries stream in."""
    daily = daily_hours(_audit_input_stream(spark, source, sources, cfg))
    return _keep_current(spark, daily, DAILY_STATE, ("logged_by", "entry_date"), target, checkpoint)


def part_time_workload_from_daily(daily: DataFrame, mentors: DataFrame,
                                  cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The workload report from the maintained daily totals."""
    part_time = mentors.where(F.col("mentor_status") == F.lit(C.PART_TIME)).select(
        F.col("mentor").alias("logged_by"), "regional_manager")
    return daily.join(part_time, "logged_by", "inner").withColumn("hq_remark", F.when(F.col("total_hours") > F.lit(cfg.max_daily_hours),
                                               F.lit(C.R_DAILY))).select(*WORKLOAD_COLUMNS).orderBy(
        "logged_by", "entry_date")


NO_SHOW_STATE = StructType([StructField("ps_number", StringType()), StructField("no_show_count", LongType())])


def stream_no_show_counts(spark: SparkSession, source: str, sources: InputTables, target: str, checkpoint: str,
                          cfg: AuditConfig = DEFAULT_CONFIG) -> BucketTable:
    """Keep per-profile no-show counts current as entries stream in."""
    entries = audit_ops.with_profile(_audit_input_stream(spark, source, sources, cfg))
    counts = (entries.where(F.col("ps2").isNotNull() & ~is_admin_profile("ps2")
                            & is_no_show_or_missed("entry_label", cfg))
              .groupBy(F.col("ps2").alias("ps_number")).agg(F.count(F.lit(1)).alias("no_show_count")))
    return _keep_current(spark, counts, NO_SHOW_STATE, ("ps_number",), target, checkpoint)


def repeat_no_shows_from_counts(counts: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return counts.where(F.col("no_show_count") > F.lit(cfg.max_no_shows))


# --- the audit ------------------------------------------------------------------------

def stream_audit(spark: SparkSession, source: str, sources: InputTables, target: str, checkpoint: str,
                 cfg: AuditConfig = DEFAULT_CONFIG) -> str:
    """Audit entries as exports arrive; returns the folder of the audited rows.

    The steps that read a row alone run once for each arriving row, and the
    rows are added as one folder for each micro-batch. What depends on a
    student's total is left to :func:`audited_view`.
    """
    rows = audit_ops.audit_row_steps(_audit_input_stream(spark, source, sources, cfg), cfg)
    folder = f"{target.rstrip('/')}/rows"

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.select(*ENTRIES.fieldNames(), "is_exempt").write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    _run(rows, add, checkpoint, "append")
    return folder


def audited_view(spark: SparkSession, folder: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Audited entries from the streamed rows.

    Every student's rows are judged by the total over all rows so far, so a
    late entry revises the earlier rows of its student.
    """
    schema = StructType([*ENTRIES.fields, StructField("is_exempt", BooleanType())])
    rows = spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
    return audit_ops.audit_total_steps(rows, cfg).select(*audit_ops.ENTRY_COLUMNS)

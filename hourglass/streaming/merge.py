"""The table of current entries, kept up to date export by export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.exports import upsert_export
from hourglass.plans.workspace import path_exists
from hourglass.schemas import TIME_ENTRIES
from hourglass.streaming.tables import BucketTable

# Entry ids that share a bucket. The tool counts ids up, and mentors mostly correct what they
# logged lately, so an export touches few buckets.
IDS_PER_BUCKET = 1 << 18


def entries_table(spark: SparkSession, root: str, ids_per_bucket: int = IDS_PER_BUCKET) -> BucketTable:
    """The table of current entries under ``root``."""
    return BucketTable(spark, root, TIME_ENTRIES, F.floor(F.col("entry_id") / ids_per_bucket))


def apply_exports(spark: SparkSession, exports: DataFrame, root: str, ids_per_bucket: int = IDS_PER_BUCKET) -> DataFrame:
    """Upsert those ``exports`` that the table under ``root`` doesn't hold yet; returns its current entries.

    Exports are known by their time and number of rows. Pending ones are
    applied together, which gives the same table as one after the other, and
    only the buckets they touch are rewritten. What was applied is noted
    last, so an upsert that stopped halfway is repeated.
    """
    table, applied = entries_table(spark, f"{root}/current", ids_per_bucket), f"{root}/applied"
    pending = exports.groupBy("exported_at").agg(F.count(F.lit(1)).alias("n_rows"))
    if path_exists(spark, applied):
        pending = pending.join(spark.read.parquet(f"{applied}/*"), ["exported_at", "n_rows"], "left_anti")
    pending = pending.persist()
    if not pending.isEmpty():
        version = max(table.versions(), default=-1) + 1
        table.upsert(exports.join(pending, "exported_at", "left_semi"), upsert_export, version)
        pending.write.mode("overwrite").parquet(f"{applied}/{version}")
    pending.unpersist()
    return table.read()

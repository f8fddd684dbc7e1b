"""Incremental exports of the time-tracking tool: merge, upsert and history checks.

The tool exports its entries repeatedly; an entry that was corrected comes
again in a later export, and an upload can be repeated. Rows equal in
``(entry_id, exported_at)`` are copies of one another, so that pair
identifies a distinct row and no full-row comparison or shuffle of long
labels is needed to find versions and copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.schemas import TIME_ENTRIES

EXPORT_ROW_COLUMNS = tuple(f.name for f in TIME_ENTRIES.fields)


def merge_exports(entries: DataFrame) -> DataFrame:
    """Current row of each entry: its row from the latest export, copies collapsed.

    One aggregate by ``entry_id`` keeps the row with the greatest
    ``exported_at``. Rows equal in (entry_id, exported_at) are copies, so the
    maximum is one whole row, and each task already reduces its rows to one
    per entry before the shuffle: an entry uploaded millions of times moves as
    one row per task.
    """
    others = [c for c in EXPORT_ROW_COLUMNS if c not in ("entry_id", "exported_at")]
    latest = entries.groupBy("entry_id").agg(F.max(F.struct("exported_at", *others)).alias("_row"))
    return latest.select("entry_id", *[F.col(f"_row.{c}").alias(c) for c in others],
                         F.col("_row.exported_at").alias("exported_at")).select(*EXPORT_ROW_COLUMNS)


def upsert_export(current: DataFrame, export: DataFrame) -> DataFrame:
    """Apply one export to the current table, keyed by ``entry_id``.

    An entry in the export replaces the current row unless the current row
    comes from a later export; applying the same export again changes nothing.
    """
    return merge_exports(current.select(*EXPORT_ROW_COLUMNS).unionByName(export.select(*EXPORT_ROW_COLUMNS)))


def duplicate_entries(entries: DataFrame) -> DataFrame:
    """Rows uploaded more than once in identical form, with their number of copies."""
    counted = entries.groupBy("entry_id", "exported_at").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def corrected_entries(entries: DataFrame) -> DataFrame:
    """Entries with more than one distinct version, and when they were first and last exported."""
    versions = entries.groupBy("entry_id").agg(
        F.count_distinct("exported_at").alias("n_versions"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return versions.where(F.col("n_versions") > 1)


# --- expected-result SQL (DuckDB) -----------------------------------------------

MERGE_EXPORTS_SQL = """
SELECT DISTINCT t.* FROM time_entries t
JOIN (SELECT entry_id, max(exported_at) AS m FROM time_entries GROUP BY entry_id) l
  ON t.entry_id = l.entry_id AND t.exported_at = l.m
"""

DUPLICATE_ENTRIES_SQL = """
SELECT entry_id, exported_at, COUNT(*) AS copies FROM time_entries
GROUP BY entry_id, student_first, student_last, entry_label, entry_date, minutes, hours, billable,
         logged_by, logged_at, exported_at
HAVING COUNT(*) > 1
"""

CORRECTED_ENTRIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM time_entries)
SELECT entry_id, COUNT(*) AS n_versions, min(exported_at) AS first_exported_at,
       max(exported_at) AS last_exported_at
FROM d GROUP BY entry_id HAVING COUNT(*) > 1
"""

"""One notice for each mentor with the entries that need a correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOTICE_COLUMNS = ("entry_date", "student_full_name", "entry_label", "minutes", "audit_remark")


def mentor_notices(audited: DataFrame) -> DataFrame:
    """Every logger's remarked entries as one complete, sorted list.

    Repeated uploads and rows doubled by a lookup name an entry once. Each
    task drops them before it hands a logger's entries on, so a list holds no
    more than what the mentor has to read.
    """
    remarked = audited.where("logged_by IS NOT NULL AND audit_remark IS NOT NULL")
    lists = remarked.groupBy("logged_by").agg(F.sort_array(F.collect_set(F.struct(*NOTICE_COLUMNS))).alias("entries"))
    return lists.select("logged_by", F.size("entries").cast("bigint").alias("n_entries"), "entries")

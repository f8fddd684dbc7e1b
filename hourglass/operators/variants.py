"""Match timesheet student names to roster students despite accents, case and spacing.

Names are reduced to a variant key: case-folded, accents removed, runs of
whitespace collapsed and trimmed. Timesheet names are counted first and the
roster is keyed once, so the join pairs distinct names with the few roster
rows that share their key, never entries with entries.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions import fold, trim_spaces
from hourglass.operators.prepare import normalize


def _accent_table() -> tuple[str, str]:
    """Letters of Latin-1 Supplement and Latin Extended-A mapped to their unaccented base letter."""
    source, target = [], []
    for code in range(0x00C0, 0x0180):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


ACCENTED, UNACCENTED = _accent_table()


def variant_key(c: Column | str) -> Column:
    """Case-folded, unaccented text with single spaces and no padding."""
    col = F.col(c) if isinstance(c, str) else c
    plain = F.translate(fold(col), ACCENTED.lower(), UNACCENTED.lower())
    return F.trim(F.regexp_replace(plain, r"\s+", " "))


def name_variants(time_entries: DataFrame, students: DataFrame) -> DataFrame:
    """Timesheet names grouped under the roster students whose names they are variants of.

    One row per (roster student, timesheet name) pair sharing a variant key:
    the name's entry count, whether the exact lookup already matches it, how
    many distinct roster IDs share the key (more than one means the name
    cannot be resolved safely), and ``recoverable``: the exact lookup misses
    the name and exactly one roster student owns its variant key.
    """
    names = normalize(time_entries).where(F.col("student_full_name").isNotNull()).groupBy(
        "student_full_name").agg(F.count(F.lit(1)).alias("n_entries"))
    names = names.withColumn("name_key", variant_key("student_full_name"))
    roster = students.where(F.col("student_id").isNotNull() & F.col("student_name").isNotNull()).select(
        "student_id", "student_name", variant_key("student_name").alias("name_key")).distinct()
    candidates = roster.groupBy("name_key").agg(F.count_distinct("student_id").alias("n_candidates"))
    exact = roster.select("name_key", fold(trim_spaces("student_name")).alias("_exact_key")).distinct()
    looked_up = names.join(exact, fold(names["student_full_name"]) == exact["_exact_key"], "left_semi")
    matched = looked_up.select("student_full_name", F.lit(True).alias("_found"))
    pairs = (names.join(roster, "name_key", "inner").join(candidates, "name_key", "inner")
             .join(matched, "student_full_name", "left"))
    return pairs.select(
        "name_key", "student_id", "student_name", "student_full_name", "n_entries",
        (fold("student_full_name") == fold(trim_spaces("student_name"))).alias("exact_match"),
        "n_candidates",
        (F.col("_found").isNull() & (F.col("n_candidates") == 1)).alias("recoverable"),
    )

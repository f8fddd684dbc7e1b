"""Find the roster student meant by a misspelt name, without comparing all pairs of names.

Two names are at most one edit apart (a character added, left out or replaced,
or two neighbours swapped) only if they become equal once one character, or
none, is left out of each. Every name is therefore listed whole and with each
of its characters left out, and names meet in a hash join on what remains. The
places and characters left out then tell whether one edit is really enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, AuditConfig
from hourglass.functions import exact_sum, fold, has, lenient_float, trim_spaces, without_accents

NAME = ("student_first", "student_last")


def plain_name(c: Column | str) -> Column:
    """A name in lower case, without accents, padding and repeated spaces."""
    return F.regexp_replace(trim_spaces(without_accents(fold(c))), " +", " ")


def one_left_out(names: DataFrame, name: str) -> DataFrame:
    """``names`` once for the whole name (``at`` is 0) and once for each of its characters ``at`` which is left out."""
    return names.withColumn("at", F.explode(F.sequence(F.lit(0), F.char_length(name))))


def rest(name: Column, at: Column) -> Column:
    """``name`` without its character ``at``, or whole if that is 0."""
    return F.when(at == 0, name).otherwise(F.concat(F.substring(name, 1, at - 1), F.substring(name, at + 1, F.char_length(name))))


def close_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows whose ``left_name`` and ``right_name`` are at most one edit apart.

    ``edits`` is 0 for equal names and 1 for others; a pair can come more than once.
    What remains of a name is worked out where rows meet, not sent along with
    them. ``left``, which should be the smaller side, is hashed, so no side is sorted.
    """
    a, b = one_left_out(left, "left_name").alias("a"), one_left_out(right, "right_name").alias("b")
    at, other, name, known = F.col("a.at"), F.col("b.at"), F.col("a.left_name"), F.col("b.right_name")
    swapped = (F.abs(at - other) == 1) & (F.substring(name, at, 1) == F.substring(known, other, 1))
    one_edit = (at == 0) | (other == 0) | (at == other) | swapped
    pairs = a.hint("shuffle_hash").join(b, (rest(name, at) == rest(known, other)) & one_edit)
    return pairs.select(*[f"a.{c}" for c in left.columns], *[f"b.{c}" for c in right.columns],
                        F.when(name == known, 0).otherwise(1).alias("edits"))


def with_trimmed_names(entries: DataFrame) -> DataFrame:
    return entries.withColumns({c: trim_spaces(c) for c in NAME})


def misspelt_students(entries: DataFrame, students: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Student names of ``entries`` that the roster lacks, each with the one roster student who can be meant.

    First and last name may be swapped. ``n_candidates`` students are at most
    one edit away, or need none if any does; only a single candidate gives a
    ``student_id``.
    """
    full = F.concat_ws(" ", *NAME)
    names = (with_trimmed_names(entries).where(F.col(NAME[0]).isNotNull() & F.col(NAME[1]).isNotNull())
             .where(~has(full, cfg.additional_hours_word))
             .groupBy(*NAME).agg(F.count(F.lit(1)).alias("n_entries"), exact_sum(lenient_float("hours")).alias("total_hours")))
    known = students.select(fold(trim_spaces("student_name")).alias("known"))
    unknown = names.join(known, fold(full) == F.col("known"), "left_anti")

    both_orders = F.array_distinct(F.array(plain_name(full), plain_name(F.concat_ws(" ", *reversed(NAME)))))
    asked = unknown.select(*NAME, F.explode(both_orders).alias("left_name"))
    roster = students.where("student_id IS NOT NULL AND student_name IS NOT NULL").select(
        "student_id", plain_name("student_name").alias("right_name")).distinct()
    # Of each name's candidates, only those with the fewest edits count.
    by_edits = close_names(asked, roster).groupBy(*NAME, "edits").agg(
        F.count_distinct("student_id").alias("n"), F.min("student_id").alias("id"))
    best = by_edits.groupBy(*NAME).agg(F.min(F.struct("edits", "n", "id")).alias("best"))
    return unknown.join(best, list(NAME), "left").select(
        *NAME, F.coalesce("best.n", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(F.col("best.n") == 1, F.col("best.id")).alias("student_id"), "n_entries", "total_hours")

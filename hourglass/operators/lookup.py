"""Left lookups that keep NULL and never-matching keys out of a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# So many join keys share the rows without a key: enough for any number of tasks, and short.
SPREAD_KEYS = 100_000


def left_lookup(entries: DataFrame, key: Column, lookup: DataFrame, lookup_key: str,
                by: Sequence[str] = ()) -> DataFrame:
    """Left-join ``lookup`` on ``key``; every matching lookup row adds a row.

    Columns ``by``, which both sides have and which are never NULL, have to be equal too.

    Rows with a NULL key keep NULL lookup columns. They are given a spread,
    never-matching join key (a flag the lookup side never has, plus a hash of
    the row), so a NULL key held by a third of the rows spreads over however
    many tasks there are; hot non-NULL keys are split by adaptive skew-join
    handling. Only the spread key is a column of its own: other keys are worked
    out again where rows meet, so that no row carries its key twice.
    """
    spread = F.pmod(F.xxhash64(*entries.columns), F.lit(SPREAD_KEYS)).cast("string")
    keyed = entries.withColumn("_k", F.when(key.isNull(), spread))
    right = lookup.where(F.col(lookup_key).isNotNull()).withColumns(
        {"_rk": F.col(lookup_key), "_rkn": F.lit(False), **{f"_r_{c}": F.col(c) for c in by}}).drop(lookup_key, *by)
    equal = (F.coalesce("_k", key) == right["_rk"]) & (F.isnotnull("_k") == right["_rkn"])
    for c in by:
        equal &= keyed[c] == right[f"_r_{c}"]
    return keyed.join(right, equal, "left").drop("_k", "_rk", "_rkn", *[f"_r_{c}" for c in by])


# A lookup side at or below this many rows is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count is within ``max_rows``.

    The count is taken on the (small) lookup table itself; above the bound
    the join is left to a shuffle join, so a lookup that grows with the data
    is never broadcast.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

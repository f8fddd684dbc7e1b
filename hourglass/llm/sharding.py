"""Place rows on shards by a lookup table that the shards fill in turns.

Every shard has its own order of preference over the slots of a table of
prime size: a start and a step, both hashed from its name, visit every slot
once. The shards take turns, each claiming its next free preferred slot,
until the table is full. All shards then hold nearly as many slots, and
adding or removing one moves few rows other than its own. A row's slot is its
hashed key modulo the table's size, so placing it is one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def _hash(name: str, salt: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{salt}:{name}".encode(), digest_size=8).digest(), "big")


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) of each slot. ``slots`` is a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need names, each its own")
    if slots < max(2, len(shards)) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number, at least one for each shard")
    at = [_hash(name, "start") % slots for name in shards]
    step = [_hash(name, "step") % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for i in range(min(len(shards), free)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = i
            free -= 1
    return table


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key; a NULL key has one, too."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def place(rows: DataFrame, key: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with their slot and shard, in columns ``row`` (the whole row as a struct), ``slot`` and ``shard``.

    Rows of equal keys share a shard. The table has ``slots`` rows however
    large the input, so every task gets a copy.
    """
    spark: SparkSession = rows.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(fill_slots(shards, slots))], "at int, shard string")
    placed = rows.select(F.struct("*").alias("row"), slot_of(*[F.col(k) for k in key], slots=slots).alias("slot"))
    return placed.join(F.broadcast(table), F.col("slot") == F.col("at")).select("row", "slot", "shard")


def write_shards(rows: DataFrame, key: Sequence[str], shards: Sequence[str], path: str, slots: int = SLOTS) -> None:
    """Write ``rows`` as Parquet with a folder for each shard.

    Rows are brought together by shard first, so that a shard has a few large
    files and not one from every task.
    """
    placed = place(rows, key, shards, slots)
    placed.select("row", "shard").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

"""What the text operators share: words, null-safe text, and cuts in the lineage."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.plans.workspace import shared_root

# Words are separated by ASCII white space only, the set that bytes.split() uses too.
WORD_BREAK = r"[\x20\x09-\x0D]+"
# Python workers get so many bytes of rows at a time, however long the texts are.
BATCH_BYTES = 4 * 1024**2
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A worker forgets what no task has asked for in so many seconds, once it has to make something new.
IDLE_SECONDS = 10.0
_held: list[tuple[Callable, Any, list]] = []  # function, argument, [result, time of last use]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with NULL read as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The array of words of a text; empty for a text without any."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    Later steps then read the stored rows, also after an executor is lost.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def held(make: Callable[[Any], Any], argument: Any) -> Any:
    """``make(argument)``, kept in this Python worker for its next tasks.

    Workers outlive queries. Before one makes something new, it lets go of what
    earlier queries left, so that it never holds the models of all of them.
    """
    now = time.monotonic()
    for maker, of, kept in _held:
        if maker is make and (of is argument or of == argument):
            kept[1] = now
            return kept[0]
    _held[:] = [entry for entry in _held if now - entry[2][1] < IDLE_SECONDS]
    made = make(argument)
    _held.append((make, argument, [made, time.monotonic()]))
    return made


def prepare_workers() -> None:
    """Let Python workers import this library from where the driver has it, and get rows in small batches.

    A copy of the library that they have themselves and a batch size that the session sets come first.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    here, paths = str(Path(__file__).parents[2]), environment.get("PYTHONPATH", "")
    if here not in paths.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [paths, here]))

# Terms are runs of ASCII letters and digits and of anything beyond ASCII. Bytes of a text become lower-case
# terms with spaces between; all bytes of a character beyond ASCII are over 127, so UTF-8 needs no decoding.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

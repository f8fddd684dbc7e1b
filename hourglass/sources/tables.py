"""Read the month's input tables from a folder of Parquet files.

Each table is read by column name against a declared schema. A missing column
fails the read with its name instead of silently becoming NULL, and text
values equal to a missing-value token become NULL, as a spreadsheet reader
would deliver them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourglass.functions.nulls import null_tokens
from hourglass.schemas import TABLE_SCHEMAS


class MissingColumnError(ValueError):
    """A source lacks a column that the job needs."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def select_declared(df: DataFrame, schema: StructType, table: str, columns=None,
                    tokens_to_null: bool = True) -> DataFrame:
    """Select ``columns`` of ``schema`` from ``df`` by name (ignoring case) and cast them.

    Raises :class:`MissingColumnError` naming the first absent column.
    """
    by_lower = {c.lower(): c for c in df.columns}
    wanted = [f for f in schema.fields if columns is None or f.name in columns]
    exprs = []
    for field in wanted:
        source = by_lower.get(field.name.lower())
        if source is None:
            raise MissingColumnError(f"{table}: missing column '{field.name}'")
        col = F.col(f"`{source}`").cast(field.dataType)
        if tokens_to_null and field.dataType.typeName() == "string":
            col = null_tokens(col)
        exprs.append(col.alias(field.name))
    return df.select(*exprs)


# An input in no more splits than this is spread over all cores.
FEW_SPLITS = 4


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that is stored in very few splits over all cores.

    Rows are dealt out in turn, so repeated rows and keys don't meet in one
    task. Larger inputs are left alone. Call it after selecting the columns a
    job needs, so the scan stays pruned.
    """
    if df.isStreaming or df.rdd.getNumPartitions() > FEW_SPLITS:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None,
               tokens_to_null: bool = True) -> DataFrame:
    """Read one project table; only the requested columns reach the Parquet scan."""
    raw = spark.read.parquet(table_path(data_dir, name))
    return select_declared(raw, TABLE_SCHEMAS[name], name, columns, tokens_to_null)


@dataclass(frozen=True)
class Sources:
    """The month's inputs as lazy DataFrames, given explicitly."""

    time_entries: DataFrame
    students: DataFrame
    mentors: DataFrame
    meetings: DataFrame
    extra_hours: DataFrame
    exempt_staff: DataFrame


class FolderSources:
    """The month's inputs in one folder, each read when a job first uses it.

    Reading a Parquet table resolves its schema from the file footers, so a
    job that needs three of the six tables only pays for those three.
    Meetings and the exempt staff list are kept exactly as stored; other text
    has missing-value tokens nulled. ``columns`` names the columns of tables
    that are stored without the others.
    """

    def __init__(self, spark: SparkSession, data_dir: str, columns: Mapping[str, Sequence[str]] | None = None):
        self._spark = spark
        self._data_dir = data_dir
        self._columns = columns or {}

    def _read(self, name: str, tokens_to_null: bool = True) -> DataFrame:
        return read_table(self._spark, self._data_dir, name, self._columns.get(name), tokens_to_null)

    @cached_property
    def time_entries(self) -> DataFrame:
        return self._read("time_entries")

    @cached_property
    def students(self) -> DataFrame:
        return self._read("students")

    @cached_property
    def mentors(self) -> DataFrame:
        return self._read("mentors")

    @cached_property
    def meetings(self) -> DataFrame:
        return self._read("meetings", tokens_to_null=False)

    @cached_property
    def extra_hours(self) -> DataFrame:
        return self._read("extra_hours")

    @cached_property
    def past_entries(self) -> DataFrame:
        return self._read("past_entries")

    @cached_property
    def exempt_staff(self) -> DataFrame:
        return self._read("exempt_staff", tokens_to_null=False)


# Either kind of input set; jobs only read the six table attributes.
InputTables = Sources | FolderSources


def load_sources(spark: SparkSession, data_dir: str) -> FolderSources:
    """The six inputs of ``data_dir``, each read on first use."""
    return FolderSources(spark, data_dir)

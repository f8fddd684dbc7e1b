"""Export files: CSV and Excel readers, a mixed landing folder, and workbook sinks.

Readers select columns by header name (ignoring case) and fail on a missing
header, naming it. CSV files go through Spark's splittable CSV reader, one
read for each header layout; Excel workbooks, which hold about a million rows
at most, are parsed whole, small ones many to a task, with ``binaryFile`` and ``mapInPandas``.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourglass.functions.nulls import null_tokens
from hourglass.plans.workspace import _fs
from hourglass.schemas import EXPORT_COLUMNS, SOURCE_HEADERS, TIME_ENTRIES
from hourglass.sources import xlsx
from hourglass.sources.tables import MissingColumnError

# Timestamps in CSV keep microseconds and their zone offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
EXPORT_ALIASES: dict[str, str] = dict(SOURCE_HEADERS["export"])


def ship_helpers() -> None:
    """Serialise the file readers, the workbook codec and the workbook sink by value into Python tasks.

    Executors then need only PySpark and pandas installed, not this package.
    """
    from pyspark import cloudpickle

    from hourglass.sources import workbooks

    for module in (sys.modules[__name__], xlsx, workbooks):
        cloudpickle.register_pickle_by_value(module)


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField("_file", StringType()), StructField("_sheet", StringType())]
                      + [StructField(c, StringType()) for c in columns])


def _binary_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


# --- CSV ------------------------------------------------------------------------

# Quotes are doubled inside quoted values, and spaces around values belong to them.
_CSV_TEXT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _escape_glob(path: str) -> str:
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The first record of a CSV file; only the file's beginning is read."""
    fs, jpath = _fs(spark, path)
    java = spark.sparkContext._jvm.java.io
    lines = java.BufferedReader(java.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        text = line = lines.readLine() or ""
        while text.count('"') % 2 and line is not None:
            line = lines.readLine()
            text += "\n" + (line or "")
    finally:
        lines.close()
    return tuple(next(csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")), ()))


def _csv_layouts(spark: SparkSession, path: str, glob: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """CSV files by their header row, and by whether one of their values holds a line break."""
    found = _binary_files(spark, path, glob).select("path", "_metadata.file_path").collect()
    if not found:
        return {}
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.text([_escape_glob(r["path"]) for r in found])
    broken = {r[0] for r in lines.where(quotes % 2 == 1).select("_metadata.file_path").distinct().collect()}
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for r in found:
        layouts.setdefault((_csv_header(spark, r["path"]), r["file_path"] in broken), []).append(r["path"])
    return layouts


def _positions(header: Sequence[str], columns: Sequence[str], aliases: Mapping[str, str], path: str) -> dict[str, int]:
    """Where each of ``columns`` stands in a header row; the first of equal headers counts."""
    names = {shown.strip().lower(): name for shown, name in aliases.items()}
    at: dict[str, int] = {}
    for i, shown in enumerate(header):
        key = shown.strip().lower()
        at.setdefault(names.get(key, key), i)
    for column in columns:
        if column not in at:
            raise MissingColumnError(f"{path}: missing column '{column}'")
    return at


def read_csv_files(spark: SparkSession, path: str, columns: Sequence[str] = EXPORT_COLUMNS,
                   aliases: Mapping[str, str] | None = None, glob: str = "*.csv") -> DataFrame:
    """``columns`` as text from CSV files whose header rows may differ in order, case and extra columns.

    Files with one header row are one Spark read, so a large file is read by
    many tasks. Only a file with a line break inside a value has to be read
    by a single task, as no part of it can tell where its records begin. A
    missing column fails at once, naming the file.
    """
    aliases = EXPORT_ALIASES if aliases is None else aliases
    tables = []
    for (header, broken), files in _csv_layouts(spark, path, glob).items():
        at = _positions(header, columns, aliases, files[0])
        schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(header))])
        raw = spark.read.schema(schema).options(header=True, multiLine=broken, mode="FAILFAST", **_CSV_TEXT).csv(
            [_escape_glob(f) for f in files])
        tables.append(raw.select(*[F.col(f"c{at[c]}").alias(c) for c in columns]))
    empty = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))
    return reduce(DataFrame.unionByName, tables) if tables else empty


def read_csv(spark: SparkSession, path: str, schema: StructType = TIME_ENTRIES,
             tokens_to_null: bool = True) -> DataFrame:
    """Read CSV files as a typed table, selecting ``schema``'s columns by header name.

    Quoted values may hold commas, doubled quotes and line breaks; spaces
    around values are kept. Text equal to a missing-value token becomes NULL.
    """
    raw = read_csv_files(spark, path, schema.fieldNames(), {})
    exprs = []
    for field in schema.fields:
        text = null_tokens(field.name) if tokens_to_null else F.col(field.name)
        if field.dataType.typeName() == "timestamp":
            text = F.to_timestamp(text, CSV_TIMESTAMP_FORMAT)
        exprs.append(text.cast(field.dataType).alias(field.name))
    return raw.select(*exprs)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header row that :func:`read_csv` reads back exactly."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))


# --- Excel ------------------------------------------------------------------------

# Bytes of workbooks that one task reads, about.
WORKBOOK_BYTES_PER_TASK = 16 * 1024 * 1024
# Rows of workbooks that Python hands to Spark at a time, at least.
ROWS_PER_BATCH = 10_000


def _workbooks(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Workbooks with their content, many small ones to a task, as starting a task takes longer than reading a small file."""
    files = _binary_files(spark, path, glob)
    fs, jpath = _fs(spark, path)
    tasks = max(4 * spark.sparkContext.defaultParallelism, -(-fs.getContentSummary(jpath).getLength() // WORKBOOK_BYTES_PER_TASK))
    return files.coalesce(tasks)


def read_xlsx(spark: SparkSession, path: str, columns: Sequence[str] = EXPORT_COLUMNS,
              aliases: Mapping[str, str] | None = None, sheets: str = "first",
              glob: str = "*.xlsx") -> DataFrame:
    """Read a folder of workbooks in parallel, each by one task, as text columns.

    ``sheets`` is 'first' (the first sheet of each workbook) or 'all'.
    """
    ship_helpers()
    cols, names = list(columns), dict(aliases if aliases is not None else EXPORT_ALIASES)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[pd.DataFrame] = []  # of small workbooks, handed on together
        for frame in batches:
            for file_path, content in zip(frame["path"], frame["content"]):
                for rows in xlsx.read_rows(bytes(content), file_path, cols, names, sheets):
                    found.append(rows)
                    if sum(map(len, found)) >= ROWS_PER_BATCH:
                        yield pd.concat(found, ignore_index=True)
                        found = []
        if found:
            yield pd.concat(found, ignore_index=True)

    return _workbooks(spark, path, glob).mapInPandas(parse, _text_schema(cols))


def xlsx_sheet_counts(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """(file, sheet, n_rows) for every sheet of every workbook, empty sheets included."""
    ship_helpers()
    schema = StructType([StructField("_file", StringType()), StructField("sheet", StringType()),
                         StructField("n_rows", LongType())])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for file_path, content in zip(frame["path"], frame["content"]):
                rows = xlsx.sheet_row_counts(bytes(content), file_path)
                yield pd.DataFrame(rows, columns=["_file", "sheet", "n_rows"])

    return _workbooks(spark, path, glob).mapInPandas(count, schema)


def tokens_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[null_tokens(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def read_landing_folder(spark: SparkSession, path: str, columns: Sequence[str] = EXPORT_COLUMNS,
                        aliases: Mapping[str, str] | None = None) -> DataFrame:
    """One text table from a folder mixing CSV files and Excel workbooks, chosen by extension.

    Columns are matched by header name in any order and case; extra columns
    are ignored; missing-value tokens become NULL.
    """
    csv_rows = read_csv_files(spark, path, columns, aliases, "*.csv")
    xlsx_rows = read_xlsx(spark, path, columns, aliases, "first", "*.xlsx").select(*columns)
    return tokens_to_null(csv_rows.unionByName(xlsx_rows), columns)


# --- writing files from tasks -----------------------------------------------------

def _arrow_fs(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    elif uri.startswith("/"):
        uri = "file://" + uri
    elif uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    return pafs.FileSystem.from_uri(uri)


def put_file(folder: str, name: str, data: bytes) -> str:
    """Write one file atomically (temporary name, then rename); a rerun replaces it."""
    fs, base = _arrow_fs(folder)
    fs.create_dir(base, recursive=True)
    final = f"{base.rstrip('/')}/{name}"
    temporary = f"{base.rstrip('/')}/.{name}.tmp"
    with fs.open_output_stream(temporary) as out:
        out.write(data)
    fs.move(temporary, final)
    return final

"""One workbook per key (say, per regional manager), built and written on the executors.

Rows of several reports are tagged with their sheet, grouped by key with
``applyInPandas``, and each group is encoded as one .xlsx file. A key whose
rows would overflow a sheet is split over several numbered workbooks, so no
single task ever holds more than one sheet's worth of rows.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourglass.sources import xlsx
from hourglass.sources.files import put_file, ship_helpers, xlsx_sheet_counts

# Data rows per workbook part: a sheet's limit less the header row, with headroom
# because rows are spread over parts by hash.
ROWS_PER_PART = int((xlsx.MAX_SHEET_ROWS - 1) * 0.9)

MANIFEST_SCHEMA = StructType([
    StructField("key", StringType()), StructField("part", LongType()),
    StructField("file_name", StringType()), StructField("sheet", StringType()),
    StructField("n_rows", LongType()),
])


def workbook_name(key: str | None, part: int, parts: int) -> str:
    """A file name that is safe on every file system and unique per key."""
    label = "no key" if key is None else key
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", label).strip("_")[:60] or "key"
    digest = hashlib.sha1(("\x00" if key is None else "\x01" + key).encode()).hexdigest()[:8]
    suffix = f"-part{part + 1}" if parts > 1 else ""
    return f"{slug}-{digest}{suffix}.xlsx"


def write_workbooks(sheets: Mapping[str, tuple[DataFrame, Mapping[str, str], tuple[str, ...]]],
                    key: str, folder: str, shared_strings: bool = True) -> DataFrame:
    """Write one workbook per value of ``key`` (NULL is one value) holding every sheet.

    ``sheets`` maps a sheet name to (rows, display headers, sort columns).
    Every workbook gets every sheet, with only the header row when the key
    has no rows for it. Returns the manifest of what was written: key, part,
    file name, sheet and data rows. The write happens when the manifest is
    computed; rewriting replaces the files.
    """
    ship_helpers()
    order = list(sheets)
    headers = {name: list(h.values()) for name, (_, h, _) in sheets.items()}
    tagged = None
    for name, (df, hdrs, sort_cols) in sheets.items():
        sort_key = F.to_json(F.array(*[F.col(c).cast("string") for c in sort_cols]))
        part = df.select(
            F.col(key).cast("string").alias("_key"),
            F.lit(name).alias("_sheet"),
            sort_key.alias("_order"),
            F.to_json(F.struct(*[F.col(c).alias(h) for c, h in hdrs.items()]),
                      {"ignoreNullFields": "false"}).alias("_row"),
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    sizes = tagged.groupBy("_key", "_sheet").agg(F.count(F.lit(1)).alias("_n"))
    counts = sizes.groupBy("_key").agg(F.max("_n").alias("_n"))  # the fullest sheet decides
    n_parts = F.when(F.col("_n") < xlsx.MAX_SHEET_ROWS, 1).otherwise(F.ceil(F.col("_n") / F.lit(ROWS_PER_PART))).cast("long")
    parts = counts.select(F.col("_key").alias("_pkey"), n_parts.alias("_parts"))
    keyed = tagged.join(parts, F.col("_key").eqNullSafe(F.col("_pkey")), "left").drop("_pkey")
    keyed = keyed.withColumn("_part", F.pmod(F.xxhash64("_row", "_order"), F.col("_parts")))

    def cells(rows: pd.Series, names: list[str]) -> Iterator[list]:
        for record in map(json.loads, rows):  # one at a time: read rows take several times the memory of their text
            yield [record.get(name) for name in names]

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        key_value = frame["_key"].iloc[0]
        key_value = None if key_value is None or (isinstance(key_value, float) and math.isnan(key_value)) \
            else str(key_value)
        part_no, n_parts = int(frame["_part"].iloc[0]), int(frame["_parts"].iloc[0])
        contents, manifest = [], []
        name = workbook_name(key_value, part_no, n_parts)
        for sheet in order:
            rows = frame[frame["_sheet"] == sheet].sort_values("_order", kind="stable")
            contents.append((sheet, headers[sheet], cells(rows["_row"], headers[sheet])))
            manifest.append((key_value, part_no, name, sheet, len(rows)))
        put_file(folder, name, xlsx.workbook_bytes(contents, shared_strings))
        return pd.DataFrame(manifest, columns=["key", "part", "file_name", "sheet", "n_rows"])

    return keyed.groupBy("_key", "_part").applyInPandas(build, MANIFEST_SCHEMA)


def workbook_sheet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, sheet, n_rows) read back from every workbook in ``folder``."""
    counts = xlsx_sheet_counts(spark, folder)
    return counts.select(F.regexp_extract("_file", r"([^/]+)$", 1).alias("file_name"), "sheet", "n_rows")

"""Missing-value handling: the tokens a spreadsheet reader treats as empty."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hourglass.config import MISSING_VALUE_TOKENS


def null_tokens(c: Column | str) -> Column:
    """NULL when the value is exactly one of the missing-value tokens (untrimmed)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(list(MISSING_VALUE_TOKENS)), col)


def null_tokens_in(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`null_tokens` to the given string columns (all of them by default)."""
    wanted = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        is_text = isinstance(field.dataType, StringType)
        if is_text and (wanted is None or field.name in wanted):
            exprs.append(null_tokens(field.name).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def blank_to_null(df: DataFrame) -> DataFrame:
    """What a stage sees when it reads a previous stage's table.

    Empty strings and missing-value tokens in every text column become NULL,
    exactly as a spreadsheet round trip would turn them. Numbers are untouched.
    """
    return null_tokens_in(df)

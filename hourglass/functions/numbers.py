"""Lenient numeric parsing and exact decimal sums of hours."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hourglass.functions.text import trim_spaces

# Longest leading integer, and longest leading decimal number with an optional exponent.
INT_PREFIX = r"^[+-]?[0-9]+"
DECIMAL_PREFIX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INT_WHOLE = INT_PREFIX + r"\z"
DECIMAL_WHOLE = DECIMAL_PREFIX + r"\z"

# Hours are summed as decimals so that thresholds like 3.5 compare exactly and
# the result does not depend on partitioning. 18 fraction digits hold every digit of a
# double in the range of working hours.
HOURS_DECIMAL = DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Text to bigint by its longest leading integer; 0 when there is none; NULL stays NULL."""
    col = _col(c)
    digits = F.regexp_extract(trim_spaces(col), INT_PREFIX, 0)
    return F.when(col.isNotNull(), F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint")))


def lenient_float(c: Column | str) -> Column:
    """Text to double by its longest leading decimal number; 0.0 when none; NULL stays NULL."""
    col = _col(c)
    number = F.regexp_extract(trim_spaces(col), DECIMAL_PREFIX, 0)
    return F.when(col.isNotNull(), F.coalesce(number.try_cast("double"), F.lit(0.0)))


def is_clean_integer(c: Column | str) -> Column:
    """True when the trimmed text is wholly an optionally signed integer; NULL for NULL."""
    return trim_spaces(_col(c)).rlike(INT_WHOLE)


def is_clean_decimal(c: Column | str) -> Column:
    """True when the trimmed text is wholly a decimal number (sign and exponent optional)."""
    return trim_spaces(_col(c)).rlike(DECIMAL_WHOLE)


def exact_hours(c: Column | str) -> Column:
    """Hours as a decimal, for sums that must not drift."""
    return _col(c).try_cast(HOURS_DECIMAL)


def exact_sum(c: Column | str, window: WindowSpec | None = None) -> Column:
    """Exact sum of a double column per group, or over ``window``; NULL if all are NULL.

    Groups with a value or a total too large for :data:`HOURS_DECIMAL` are
    summed as doubles, so that no value is left out.
    """
    def over(total: Column) -> Column:
        return total if window is None else total.over(window)

    value = _col(c).cast("double")
    exact = exact_hours(value)
    too_large = over(F.count_if(value.isNotNull() & exact.isNull())) > 0
    return F.coalesce(F.when(~too_large, over(F.try_sum(exact)).cast("double")), over(F.sum(value)))

"""Column expressions shared by every stage: text, numbers, dates and label predicates.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from hourglass.functions.dates import day_of, is_date_like
from hourglass.functions.labels import (
    is_admin_profile,
    is_no_show,
    is_no_show_or_missed,
)
from hourglass.functions.nulls import blank_to_null, null_tokens, null_tokens_in
from hourglass.functions.numbers import (
    exact_hours,
    exact_sum,
    is_clean_decimal,
    is_clean_integer,
    lenient_float,
    lenient_int,
)
from hourglass.functions.text import fold, full_name, has, trim_spaces, without_accents

__all__ = [
    "blank_to_null",
    "day_of",
    "exact_hours",
    "exact_sum",
    "fold",
    "full_name",
    "has",
    "is_admin_profile",
    "is_clean_decimal",
    "is_clean_integer",
    "is_date_like",
    "is_no_show",
    "is_no_show_or_missed",
    "lenient_float",
    "lenient_int",
    "null_tokens",
    "null_tokens_in",
    "trim_spaces",
    "without_accents",
]

"""Recognise labels that hold nothing but a date or time value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.functions.text import fold

# A time of day: hour 00-24, minute and second 00-59, optional fraction of a
# second, then an optional zone: 'Z' or +/-HH:MM with zone hours 00-14.
_TIME = (
    r"(?:[01][0-9]|2[0-4]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
    r"(?:[Zz]|[+-](?:0[0-9]|1[0-4]):[0-5][0-9])?"
)
# YYYY-MM-DD with month 01-12 and day 01-31 (no calendar check), optionally
# followed by a space or 'T' and a time; or a bare time.
DATE_OR_TIME = (
    r"^(?:[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?:[ T]" + _TIME + r")?|" + _TIME + r")\z"
)
# A plain non-negative decimal number, read as a Julian day number.
PLAIN_NUMBER = r"^(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# Julian day numbers are valid from 0 up to, but not including, this value.
MAX_JULIAN_DAY = 5373484.5


# A day as YYYY-MM-DD or DD/MM/YYYY, alone or before a time of day.
ISO_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
SLASHED_DAY = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def day_of(c: Column | str) -> Column:
    """The date that a typed date holds; NULL for anything else, such as a day that no calendar has."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    iso = F.when(text.rlike(ISO_DAY), F.substring(text, 1, 10)).when(
        text.rlike(SLASHED_DAY), F.concat_ws("-", *[F.regexp_extract(text, SLASHED_DAY, part) for part in (3, 2, 1)]))
    return iso.try_cast("date")


def is_date_like(c: Column | str) -> Column:
    """True when the whole text is a date, a time, 'now', or a Julian day number.

    Trailing words, other date layouts such as DD/MM/YYYY, and out-of-range
    months or days make it false. NULL gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    julian = col.rlike(PLAIN_NUMBER) & (col.try_cast("double") < F.lit(MAX_JULIAN_DAY))
    return col.rlike(DATE_OR_TIME) | (fold(col) == F.lit("now")) | julian

"""Text helpers: space-only trimming, case folding and substring tests."""

from __future__ import annotations

import unicodedata
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only; tabs and newlines stay."""
    return F.trim(_col(c))


def fold(c: Column | str) -> Column:
    """Case-fold text for comparisons that ignore case."""
    return F.lower(_col(c))


def has(c: Column | str, *needles: str) -> Column:
    """True when the case-folded text contains any needle as a plain substring.

    NULL text gives NULL, so a negated test stays unknown instead of true.
    """
    folded = fold(c)
    return reduce(lambda a, b: a | b, [folded.contains(n.lower()) for n in needles])


@lru_cache(maxsize=1)
def _accents() -> tuple[str, str]:
    """Accented characters and what they are without accents; those at the end are accents themselves."""
    letters, plain, marks = [], [], []
    for char in map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x10000)]):
        rest = [c for c in unicodedata.normalize("NFD", char) if unicodedata.category(c) != "Mn"]
        if not rest:
            marks.append(char)
        elif len(rest) == 1 and rest[0] != char:
            letters.append(char)
            plain.append(rest[0])
    return "".join(letters + marks), "".join(plain)


def without_accents(c: Column | str) -> Column:
    """Text without accents, whether they are part of a letter or follow it."""
    return F.translate(_col(c), *_accents())


def full_name(first: Column | str, last: Column | str) -> Column:
    """Trimmed first and last name joined by one space; NULL if either part is NULL."""
    return F.concat(trim_spaces(first), F.lit(" "), trim_spaces(last))

"""Predicates on entry labels and profile numbers used by the audit and reports.

Each predicate keeps SQL's three-valued logic: a NULL label or profile gives
NULL, so ``~predicate`` is never silently true for missing data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, AuditConfig
from hourglass.functions.text import fold, has


def is_no_show(label: Column | str, cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """A strict no-show label: it contains one of the no-show words."""
    return has(label, *cfg.no_show_words)


def is_no_show_or_missed(label: Column | str, cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """A strict no-show, or a label that is exactly 'missed meeting' (case-folded)."""
    return is_no_show(label, cfg) | (fold(label) == F.lit(cfg.missed_meeting))


def is_admin_profile(ps_number: Column | str) -> Column:
    """The profile number names an administrative profile."""
    return has(ps_number, "administrative profile")

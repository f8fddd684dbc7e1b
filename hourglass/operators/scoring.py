"""Score mentor-days whose volume or mix of entries is unusual for that mentor.

Each non-exempt logger's days are summarised (entries, hours, share of
no-shows, share of sessions) and compared with the same logger's other days
by z-score. Both steps are grouped aggregates; the per-logger statistics are
one row per logger and join back on the logger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, AuditConfig
from hourglass.functions import exact_sum, has, is_no_show_or_missed

FEATURES = ("n_entries", "total_hours", "no_show_share", "session_share")
# A logger needs this many days before its days can be scored.
MIN_DAYS = 3


def mentor_day_features(entries: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (logger, date): entries, exact hours, and the shares of no-shows and sessions."""
    rows = entries.where(F.col("logged_by").isNotNull() & ~F.col("is_exempt"))
    return rows.groupBy("logged_by", "entry_date").agg(
        F.count(F.lit(1)).alias("n_entries"),
        exact_sum("hours").alias("total_hours"),
        F.avg(F.when(is_no_show_or_missed("entry_label", cfg), 1.0).otherwise(0.0)).alias("no_show_share"),
        F.avg(F.when(has("entry_label", *cfg.session_words), 1.0).otherwise(0.0)).alias("session_share"),
    )


def score_mentor_days(days: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Z-score of each feature against the logger's own days; ``score`` is the largest absolute one."""
    stats = days.groupBy("logged_by").agg(
        F.count(F.lit(1)).alias("n_days"),
        *[F.avg(f).alias(f"_mean_{f}") for f in FEATURES],
        *[F.stddev_samp(f).alias(f"_sd_{f}") for f in FEATURES],
    )
    joined = days.join(stats, "logged_by", "inner")
    zs = {}
    for f in FEATURES:
        sd = F.col(f"_sd_{f}")
        zs[f"z_{f}"] = F.when((F.col("n_days") >= min_days) & (sd > 0),
                              (F.col(f) - F.col(f"_mean_{f}")) / sd).when(F.col("n_days") >= min_days, 0.0)
    scored = joined.withColumns(zs)
    score = F.greatest(*[F.abs(F.col(z)) for z in zs])
    return scored.select("logged_by", "entry_date", "n_days", *FEATURES, *zs, score.alias("score"))

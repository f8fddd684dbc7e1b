"""Spark settings the jobs are designed for, and a builder that applies them.

Adaptive execution re-plans joins at runtime (broadcasting sides that turn out
small, splitting skewed partitions, coalescing tiny ones); the session time
zone is pinned so that timestamps read the same everywhere.

Most shuffles here carry partial sums and are small whatever the input. The
few that move whole rows (a lookup join whose other side is too big to
broadcast, the export merge) need enough shuffle partitions for each to stay
near the advisory size: :func:`shuffle_partitions_for` gives that number for
the month's input, and adaptive execution coalesces the small shuffles back
down to the same size.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition, before and after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shuffle_partitions_for(input_bytes: int, minimum: int = 200) -> int:
    """Shuffle partitions for a month whose tables take ``input_bytes`` on storage.

    One partition per advisory size of input, never fewer than ``minimum``:
    a whole-row shuffle of the input then fits each partition in one task's
    memory, and adaptive execution merges the partitions of smaller shuffles.
    """
    return max(minimum, -(-int(input_bytes) // ADVISORY_PARTITION_BYTES))


def build_session(app_name: str = "hourglass", master: str | None = None,
                  **overrides: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; keyword arguments override or add settings.

    Keys use underscores for dots, e.g. ``spark_checkpoint_dir="hdfs:///shared/cp"`` or
    ``spark_sql_shuffle_partitions=str(shuffle_partitions_for(month_bytes))``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update({k.replace("_", "."): v for k, v in overrides.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

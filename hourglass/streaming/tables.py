"""Tables in buckets of their key, of which an upsert rewrites only those it touches.

Version ``n`` of a table holds the buckets that upsert ``n`` changed; readers
take the newest complete version of each bucket. An upsert that is replayed
after a failure rewrites the same version from the same base, so replays
change nothing and a restart never double-counts. Buckets of older versions
are left in place for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourglass.plans.workspace import _fs, is_complete

BUCKET = "_bucket"


class BucketTable:
    """Rows of ``schema`` under ``root``; ``bucket`` tells a row's bucket, an integer, from its key."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, bucket: Column):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket = bucket

    def _folders(self, path: str, prefix: str) -> list[int]:
        fs, jpath = _fs(self.spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
        return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix))

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return [v for v in self._folders(self.root, "version=") if is_complete(self.spark, self._path(v))]

    def buckets(self, before: int | None = None) -> dict[int, str]:
        """Each bucket's newest folder, of versions before ``before`` when given."""
        found = {}
        for version in self.versions():
            if before is None or version < before:
                path = self._path(version)
                found |= {b: f"{path}/{BUCKET}={b}" for b in self._folders(path, f"{BUCKET}=")}
        return found

    def read(self, before: int | None = None, touched: Iterable[int] | None = None) -> DataFrame:
        """The table's rows, or those of the ``touched`` buckets."""
        folders = self.buckets(before)
        paths = [folders[b] for b in (folders if touched is None else touched) if b in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int) -> None:
        """Write the buckets of ``changes`` anew, as ``merge(their current rows, changes)`` gives them."""
        changes = changes.select(*self.schema.fieldNames()).persist()
        touched = [r[0] for r in changes.select(self.bucket.alias(BUCKET)).distinct().collect()]
        merged = merge(self.read(version, touched), changes).select(*self.schema.fieldNames(), self.bucket.alias(BUCKET))
        merged.repartition(BUCKET).write.partitionBy(BUCKET).mode("overwrite").parquet(self._path(version))
        changes.unpersist()


def replace_rows(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which changed rows take the place of those with equal ``keys``, NULLs being equal."""
    def merge(current: DataFrame, changes: DataFrame) -> DataFrame:
        new = changes.select(*[changes[k].alias(f"_new_{k}") for k in keys])
        same = [current[k].eqNullSafe(new[f"_new_{k}"]) for k in keys]
        return current.join(new, same, "left_anti").unionByName(changes)
    return merge

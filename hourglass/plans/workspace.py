"""Where jobs keep their stage tables, and how a rerun recognises finished work.

Stage tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), or under a folder the caller names. A run's
folder is keyed by a fingerprint of its input files, the configuration and
the library code, so an unchanged rerun finds its finished stages and a
changed input never reuses stale ones. All file-system calls go through
Hadoop's ``FileSystem``, so the same code works on HDFS, object stores and
local disks.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

from pyspark.sql import SparkSession

RUN_ID_CONF = "hourglass.run.id"


class WorkspaceError(RuntimeError):
    """No shared folder is configured for stage tables."""


def shared_root(spark: SparkSession, explicit: str | None = None) -> str:
    """The folder for stage tables: ``explicit``, else ``spark.checkpoint.dir``."""
    if explicit:
        return explicit.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A stage table is complete once its job committed (Spark writes ``_SUCCESS`` last)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file below ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        out.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return sorted(out)


@lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of the library's source, so that changed code never reuses old stages."""
    digest = hashlib.sha256()
    base = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for folder, _, files in sorted(os.walk(base)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as handle:
                    digest.update(name.encode())
                    digest.update(handle.read())
    return digest.hexdigest()[:16]


def fingerprint(spark: SparkSession, inputs: list[str], extra: str = "") -> str:
    """Digest of the input files' names, sizes and times, the code and ``extra``."""
    digest = hashlib.sha256()
    for path in inputs:
        for item in list_files(spark, path):
            digest.update(repr(item).encode())
    digest.update(code_version().encode())
    digest.update(extra.encode())
    return digest.hexdigest()[:20]


def run_folder(spark: SparkSession, kind: str, inputs: list[str], extra: str = "",
               work_dir: str | None = None) -> str:
    """The folder of one run of a job over ``inputs``."""
    run_id = spark.conf.get(RUN_ID_CONF, "") or ""
    tag = f"{run_id}-" if run_id else ""
    return f"{shared_root(spark, work_dir)}/hourglass/{kind}/{tag}{fingerprint(spark, inputs, extra)}"

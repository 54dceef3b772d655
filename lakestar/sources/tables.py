"""Parquet tables in folders: versioned full refreshes, write-once batches, folder listing.

Parquet has no transactional replace or ``MERGE``.  Tables are therefore never overwritten:
a full refresh or a history run writes a new version folder (readers take the newest complete
one), and incremental batches are written once under their batch id, through a fresh attempt
folder renamed into place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move ``source`` to ``target`` on their file system (atomic on HDFS and local disks)."""
    src, fs = _hadoop_path(spark, source)
    dst, _ = _hadoop_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` (which must not exist); return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_once(
    df: DataFrame, path: str, attempts: str, partition_by: Sequence[str] = (), written: Callable[[], None] | None = None
) -> bool:
    """Write ``df`` to ``path`` unless it already exists; returns whether it was written.

    The rows go to a fresh folder below ``attempts`` first and are then renamed to ``path``,
    so readers of ``path``'s parent never see a half-written folder and a retried attempt
    never deletes anything: a failed attempt only leaves an unused folder behind.  ``written`` is
    called between the two, to store what must be there once readers see the rows.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    attempt = f"{attempts.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(attempt)
    if written:
        written()
    if path_exists(spark, path):
        return False
    if not rename(spark, attempt, path):
        raise RuntimeError(f"could not move {attempt} to {path}")
    return True


class VersionedTable:
    """A table kept as a sequence of complete versions ``<root>/v=<n>``.

    Each run reads the latest committed version and writes the next one as a new folder, so a
    failed run leaves the previous version intact, readers always see complete versions, and
    nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _candidates(self) -> list[int]:
        """Version numbers present as folders, newest first (one listing call)."""
        names = list_children(self.spark, self.root)
        return sorted((int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()), reverse=True)

    def _committed(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.path(version)}/_SUCCESS")

    def latest_version(self, at_most: int | None = None) -> int | None:
        """The newest committed version (not above ``at_most``), checking newest first."""
        for v in self._candidates():
            if (at_most is None or v <= at_most) and self._committed(v):
                return v
        return None

    def versions(self) -> list[int]:
        """All committed versions, oldest first."""
        return sorted(v for v in self._candidates() if self._committed(v))

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def latest(self) -> DataFrame | None:
        v = self.latest_version()
        return None if v is None else self.read(v)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it as read back."""
        candidates = self._candidates()
        version = candidates[0] + 1 if candidates else 1
        return write_new_table(df, self.path(version))

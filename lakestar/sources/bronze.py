"""Reading landed bronze tables.

A bronze folder holds one Parquet table per feed, named ``bronze_<feed>.parquet``.  Reads are
lazy; projections and filters applied later reach the Parquet scan (column pruning and
pushed filters), so a query reading two columns of a wide feed reads only those two.

When a table is a single file, its schema is remembered per (path, modification time, size),
so repeated jobs in one process skip re-reading the Parquet footer; any change to the file
gives a new key.  Folders are always read afresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BronzeReader = Callable[[str], DataFrame]


def bronze_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/bronze_{feed}.parquet"


_FILE_SCHEMAS: dict[tuple[str, int, int], StructType] = {}


def _file_identity(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """(path, modification time, size) when ``path`` is a single file, else None."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    if not status.isFile():
        return None
    return (path, int(status.getModificationTime()), int(status.getLen()))


def read_bronze(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The bronze table of ``feed`` (e.g. ``orders``) stored under ``folder``."""
    path = bronze_path(folder, feed)
    identity = _file_identity(spark, path)
    if identity is None:
        return spark.read.parquet(path)
    schema = _FILE_SCHEMAS.get(identity)
    if schema is None:
        frame = spark.read.parquet(path)
        _FILE_SCHEMAS[identity] = frame.schema
        return frame
    return spark.read.schema(schema).parquet(path)


def bronze_reader(spark: SparkSession, folder: str) -> BronzeReader:
    """A function returning each feed's bronze table from ``folder``."""
    return lambda feed: read_bronze(spark, folder, feed)


def bronze_files(spark: SparkSession, folder: str, feed: str) -> tuple[str, str | None]:
    """The folder that a file stream over a bronze table reads, and the table's name if it is one file."""
    path = bronze_path(folder, feed)
    if _file_identity(spark, path) is None:
        return path, None
    return folder, path.rsplit("/", 1)[-1]

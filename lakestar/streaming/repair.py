"""Repair of bronze tables whose ingest progress was lost.

A stream that loses its checkpoint takes every landing file for new and loads it again.  The
landing files still tell what a table should hold, so table and files are compared file by
file: by their number of rows and by sums of two hashes over all values, which do not depend on
the order of rows and count repeated ones.  A file whose rows differ is read from the landing
folder again and replaces what the table has of it; rows that the file itself repeats stay.

Only batches that hold such files are written anew.  The old ones are moved aside, to
``_superseded`` in the table's folder, and nothing is deleted.  If a repair is stopped halfway,
the next one finds what is missing and goes on.  No other job should use the table meanwhile.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.session import cut_lineage
from lakestar.sources.landing import LANDED_FILE, well_formed
from lakestar.sources.tables import list_children, rename
from lakestar.streaming.ingest import BATCH_COLUMN, FeedIngest


def _sums_by_file(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(file_name, rows, sum1, sum2): equal for two tables if they hold the same rows of a file."""
    # Nulls leave a hash as it is, so each value is followed by whether it is one.
    values: list[Column] = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)"))
    return rows.groupBy(F.col(f"{LANDED_FILE}.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"), total(1).alias("sum1"), total(2).alias("sum2")
    )


def _move_aside(ingest: FeedIngest, folder: str, batches: list[int], run: str) -> None:
    for batch in batches:
        name = f"{BATCH_COLUMN}={batch}"
        if name in list_children(ingest.spark, folder) and not rename(ingest.spark, f"{folder}/{name}", f"{folder}/_superseded/{run}/{name}"):
            raise RuntimeError(f"could not move {folder}/{name} aside")


def _batches(ingest: FeedIngest, folder: str) -> list[int]:
    start = f"{BATCH_COLUMN}="
    return [int(n[len(start):]) for n in list_children(ingest.spark, folder) if n.startswith(start)]


def repair_double_load(ingest: FeedIngest) -> DataFrame:
    """Make the table of a CSV feed hold each landed row as often as its file does.

    Returns one row per file that the table and the landing folder both have: feed, file_name,
    rows_found, rows_removed and rows_left.  Files that are no longer in the landing folder keep
    their rows.  Afterwards the ingest knows every file of the table, whether its checkpoint was
    lost or not; a landed file that the table lacks is loaded as usual.
    """
    spark, run = ingest.spark, uuid.uuid4().hex
    columns, records = ingest.landed_records()
    stored = ingest.table_by_batch()
    found, wanted = _sums_by_file(stored, columns), _sums_by_file(well_formed(records), columns)
    same = (F.col("found.rows") == F.col("wanted.rows")) & (F.col("found.sum1") == F.col("wanted.sum1")) & (F.col("found.sum2") == F.col("wanted.sum2"))
    files = cut_lineage(
        found.alias("found").join(wanted.alias("wanted"), "file_name").select(
            "file_name", F.col("found.rows").alias("rows_found"), F.col("wanted.rows").alias("rows_left"), (~same).alias("differs")
        )
    )
    # Names of files are few beside rows, so the table's rows stay where they are.
    differing = F.broadcast(files.where("differs").select("file_name"))
    touched = stored.join(differing, F.col(f"{LANDED_FILE}.file_name") == F.col("file_name"), "left_semi")
    batches = [r[0] for r in touched.select(BATCH_COLUMN).distinct().collect()]
    first_free = max([*_batches(ingest, ingest.table_path), *_batches(ingest, ingest.files_path), -1]) + 1
    if batches:
        attempt = f"{ingest.table_path}/_attempts/repair-{run}"
        others = stored.where(F.col(BATCH_COLUMN).isin(batches)).join(differing, F.col(f"{LANDED_FILE}.file_name") == F.col("file_name"), "left_anti")
        names = [r.file_name for r in differing.collect()]
        again = well_formed(ingest.landed_records(names)[1]).withColumn(BATCH_COLUMN, F.lit(first_free).cast("long"))
        others.unionByName(again).write.mode("errorifexists").partitionBy(BATCH_COLUMN).parquet(attempt)
        _move_aside(ingest, ingest.table_path, batches, run)
        for name in list_children(spark, attempt):
            if name.startswith(f"{BATCH_COLUMN}=") and not rename(spark, f"{attempt}/{name}", f"{ingest.table_path}/{name}"):
                raise RuntimeError(f"could not move {attempt}/{name} into the table")
    _move_aside(ingest, ingest.files_path, _batches(ingest, ingest.files_path), run)
    ingest.restore_progress(first_free)
    return files.select(
        F.lit(ingest.prefix).alias("feed"), "file_name", "rows_found",
        F.greatest(F.col("rows_found") - F.col("rows_left"), F.lit(0)).alias("rows_removed"), "rows_left",
    )

"""Incremental feed ingest: landing CSV files -> append-only bronze table with lineage.

One :class:`FeedIngest` per feed keeps, below its checkpoint folder:

* ``stream/``  -- the file stream's checkpoint: which landing files each batch took;
* ``columns/`` -- the stored column list (position, name, type), grown in first-seen order
  from file headers and kept between runs;
* ``files/``   -- an audit log with one row per ingested file (name, columns, rows, malformed records).

Each run is a file stream with ``availableNow``: the backlog is processed, oldest files first, and
the stream stops.  A micro-batch receives only file paths.  Executors read their headers, and the
distinct ones are folded into the stored column list; then the files are read grouped by header,
binding each value to the column its own header names (so reordered headers never swap values).  The
batch moves the rows into ``<table>/batch_id=<n>`` from a fresh attempt folder.  A batch already in
the table is never rewritten, so a batch replayed after a restart adds nothing twice, and
nothing is ever overwritten or deleted.  Columns a file lacks
are NULL; a later file with a new column widens the stored list and the table without
rewriting earlier batches.

A CSV record with more or fewer fields than its file's header never reaches the table.  It is
kept, as the text it is in the file, in a quarantine table beside it (``<table>_malformed``), so
for every file the rows of both add up to its records.

The table and its checkpoint are one unit: a run refuses to start when only one exists,
because a new checkpoint against an existing table would ingest every file again.
:mod:`lakestar.streaming.repair` mends tables to which this has happened.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from lakestar.sources.landing import (
    FILE_LISTING_SCHEMA,
    FILE_METADATA,
    LANDED_FILE,
    MALFORMED_SCHEMA,
    RAW_RECORD,
    feed_glob,
    file_columns,
    files_by_header,
    list_landed_files,
    malformed,
    read_described_files,
    read_feed_files,
    read_headers,
    well_formed,
)
from lakestar.sources.tables import VersionedTable, list_children, path_exists, rename, write_once

BATCH_COLUMN = "batch_id"
FILE_LOG_SCHEMA = "feed string, file_name string, rows bigint, columns int, malformed bigint, batch_id bigint"
LANDED_FILE_TYPE = StructType(
    [StructField("file_name", StringType()), StructField("file_modification_time", TimestampType())]
)
# Files per micro-batch: bounds the file list a batch handles on the driver and the size of
# each batch folder; a backlog is processed in as many batches as it needs.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000
# A file stream skips unseen files this much older than the newest one; files land late, so none is.
ANY_FILE_AGE = "36500d"


def _file_name() -> Column:
    return F.element_at(F.split("path", "/"), -1)


class IngestStateError(RuntimeError):
    """Table and checkpoint are out of step (one exists without the other)."""


@dataclass
class BatchStat:
    batch_id: int
    files: int
    rows: int
    malformed: int = 0


@dataclass
class IngestRun:
    """What one run added: its micro-batches with file and row counts."""

    feed: str
    batches: list[BatchStat] = field(default_factory=list)

    @property
    def files_read(self) -> int:
        return sum(b.files for b in self.batches)

    @property
    def rows_added(self) -> int:
        return sum(b.rows for b in self.batches)

    @property
    def records_quarantined(self) -> int:
        return sum(b.malformed for b in self.batches)


def fold_columns(stored: list[str], headers: Iterable[Sequence[str]]) -> list[str]:
    """Stored columns followed by header columns not seen before, in first-seen order."""
    out = list(stored)
    seen = set(out)
    for header in headers:
        for c in header:
            if c not in seen:
                out.append(c)
                seen.add(c)
    return out


class FeedIngest:
    """Incremental ingest of one feed from a landing folder into a bronze table folder."""

    def __init__(
        self,
        spark: SparkSession,
        prefix: str,
        landing: str,
        table: str,
        checkpoint: str,
        file_format: str = "csv",
        max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    ):
        self.spark = spark
        self.prefix = prefix
        self.landing = landing.rstrip("/")
        self.table_path = table.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.file_format = file_format
        self.max_files_per_trigger = max_files_per_trigger
        self._run: IngestRun | None = None

    # ------------------------------------------------------------------ stored state

    @property
    def _progress(self) -> VersionedTable:
        """Which stream checkpoint counts, and the table's batch number where it starts.

        There is none until progress is restored after a repair.
        """
        return VersionedTable(self.spark, f"{self.checkpoint}/progress")

    @property
    def stream_checkpoint(self) -> str:
        version = self._progress.latest_version()
        return f"{self.checkpoint}/stream" + (f"-{version}" if version else "")

    def restore_progress(self, first_batch: int) -> None:
        """Start a new stream checkpoint that knows all files of the table; its batches count from ``first_batch``.

        Files are logged from what the table holds, and the new stream passes logged files over.
        """
        landed = read_headers(list_landed_files(self.spark, self.landing, self.prefix, self.file_format))
        headers = landed.select(_file_name().alias("file_name"), F.size("header").alias("columns"))
        of_file = F.col(f"{LANDED_FILE}.file_name").alias("file_name")
        log = (
            self.table_by_batch().groupBy(of_file).agg(F.count(F.lit(1)).alias("rows"))
            .join(self.quarantine().groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed")), "file_name", "left")
            .join(headers, "file_name", "left")
            .select(F.lit(self.prefix).alias("feed"), "file_name", "rows", "columns", F.coalesce("malformed", F.lit(0)).alias("malformed"))
        )
        write_once(log, f"{self.files_path}/{BATCH_COLUMN}={first_batch}", f"{self.files_path}/_attempts")
        self._progress.commit(self.spark.createDataFrame([(first_batch + 1,)], "first_batch long"))
        run_together([self], known_table=True)

    @property
    def columns_path(self) -> str:
        return f"{self.checkpoint}/columns"

    @property
    def files_path(self) -> str:
        return f"{self.checkpoint}/files"

    @property
    def quarantine_path(self) -> str:
        return f"{self.table_path}_malformed"

    @property
    def _column_versions(self) -> VersionedTable:
        return VersionedTable(self.spark, self.columns_path)

    def stored_columns(self) -> list[str]:
        latest = self._column_versions.latest()
        if latest is None:
            return []
        return [name for _, name in sorted(latest.select("position", "column_name").collect())]

    def column_table(self) -> DataFrame:
        """The stored column list: position (1-based), column_name, data_type."""
        return self._column_versions.latest().select(
            F.lit(self.prefix).alias("feed"), "position", "column_name", "data_type"
        )

    def _store_columns(self, columns: list[str]) -> None:
        """Store a grown column list as a new version (earlier lists stay as they were)."""
        rows = [(i + 1, c, "string") for i, c in enumerate(columns)]
        self._column_versions.commit(
            self.spark.createDataFrame(rows, "position int, column_name string, data_type string").coalesce(1)
        )

    def _check_state(self) -> None:
        has_table = any(n.startswith(f"{BATCH_COLUMN}=") for n in list_children(self.spark, self.table_path))
        has_checkpoint = path_exists(self.spark, f"{self.stream_checkpoint}/offsets")
        # A run that failed in its first batch leaves offsets but no commit, and may start again.
        committed = any(n.isdigit() for n in list_children(self.spark, f"{self.stream_checkpoint}/commits"))
        if has_table and not has_checkpoint:
            raise IngestStateError(
                f"bronze table {self.table_path} exists but its checkpoint {self.stream_checkpoint} "
                "does not; restore the checkpoint or ingest into a new table"
            )
        if committed and not has_table:
            raise IngestStateError(
                f"checkpoint {self.stream_checkpoint} exists but bronze table {self.table_path} "
                "does not; restore the table or start with a new checkpoint"
            )

    # ------------------------------------------------------------------ headers

    @property
    def is_csv(self) -> bool:
        return self.file_format == "csv"

    def _files_by_header(self, files: DataFrame) -> dict[tuple[str, ...], list[str]]:
        """Paths of ``files`` under their columns: CSV headers, or the merged schema of other files."""
        if self.is_csv:
            return files_by_header(files)
        paths = [r.path for r in files.select("path").collect()]
        return {file_columns(self.spark, paths, self.file_format): paths} if paths else {}

    def _grow_columns(self, headers: Iterable[tuple[str, ...]]) -> list[str]:
        """The stored column list after adding the columns of ``headers`` that it lacks."""
        stored = self.stored_columns()
        columns = fold_columns(stored, headers)
        if columns != stored:
            self._store_columns(columns)
        return columns

    def landed_records(self, file_names: list[str] | None = None) -> tuple[list[str], DataFrame]:
        """Stored columns, and the records of all landed CSV files or of those named."""
        files = list_landed_files(self.spark, self.landing, self.prefix, self.file_format)
        if file_names is not None:
            files = files.where(_file_name().isin(file_names))
        groups = files_by_header(files)
        columns = self._grow_columns(groups)
        records = read_feed_files(self.spark, groups, columns)
        if records is None:
            raise FileNotFoundError(f"no {feed_glob(self.prefix, self.file_format)} files in {self.landing}")
        return columns, records

    # ------------------------------------------------------------------ micro-batch

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        progress = self._progress.latest()
        if progress is not None:
            batch_id += progress.first().first_batch
            loaded = self.file_log().where(F.col(BATCH_COLUMN) != batch_id).select("file_name")
            batch = batch.join(loaded, _file_name() == F.col("file_name"), "left_anti")
        target = f"{self.table_path}/{BATCH_COLUMN}={batch_id}"
        if path_exists(self.spark, target):
            return
        groups = self._files_by_header(batch)
        if not groups:
            return
        columns = self._grow_columns(groups)
        widths = {path: len(header) for header, paths in groups.items() for path in paths}
        bad = Observation()
        if self.is_csv:
            records = read_feed_files(self.spark, groups, columns)
            rows = well_formed(records.observe(bad, F.count(RAW_RECORD).alias("records")))
        else:
            rows = read_described_files(self.spark, list(widths), self.file_format, columns)
        # Write the batch to a fresh attempt folder, log it, then move it into the table: the
        # table never shows a half-written batch and a replayed batch adds nothing twice.
        attempt = f"{self.table_path}/_attempts/{BATCH_COLUMN}={batch_id}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(attempt)
        good_rows = _rows_by_file(self.spark.read.schema(rows.schema).parquet(attempt))
        bad_rows: dict[str, int] = {}
        if self.is_csv and bad.get["records"]:  # only then are the files read once more
            kept = f"{self.quarantine_path}/{BATCH_COLUMN}={batch_id}"
            write_once(malformed(records, self.prefix), kept, f"{self.quarantine_path}/_attempts")
            bad_rows = _rows_by_file(self.spark.read.parquet(kept))
        entries = []
        for path, width in widths.items():
            name = path.rsplit("/", 1)[-1]
            counts = {"rows": good_rows.get(name, 0), "columns": width, "malformed": bad_rows.get(name, 0)}
            entries.append({"feed": self.prefix, "file_name": name, **counts, "batch_id": batch_id})
        # As an Arrow table the few entries need no Python worker.
        log = self.spark.createDataFrame(pa.Table.from_pylist(entries), FILE_LOG_SCHEMA).coalesce(1)
        write_once(log, f"{self.files_path}/{BATCH_COLUMN}={batch_id}", f"{self.files_path}/_attempts")
        if not path_exists(self.spark, target) and not rename(self.spark, attempt, target):
            raise RuntimeError(f"could not move {attempt} to {target}")
        if self._run is not None:
            self._run.batches.append(BatchStat(batch_id, len(widths), sum(good_rows.values()), sum(bad_rows.values())))

    # ------------------------------------------------------------------ running

    def start(self, known_table: bool = False) -> StreamingQuery:
        """Start the stream over the current backlog.

        ``known_table`` says that a table without a checkpoint is what the caller expects.
        """
        if not known_table:
            self._check_state()
        self._run = IngestRun(self.prefix)
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(FILE_LISTING_SCHEMA)
            .option("pathGlobFilter", feed_glob(self.prefix, self.file_format))
            .option("maxFileAge", ANY_FILE_AGE)
        )
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return (
            reader.load(self.landing)
            .select("path", "modificationTime")
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.stream_checkpoint)
            .trigger(availableNow=True)
            .queryName(f"ingest_{self.prefix}")
            .start()
        )

    def run(self) -> IngestRun:
        """Process the backlog, stop, and report what this run added."""
        return run_together([self])[0]

    # ------------------------------------------------------------------ reading

    def table(self) -> DataFrame:
        """The bronze table: stored columns in order, then ``landed_file``."""
        schema = self.schema()
        return self.spark.read.schema(schema).parquet(self.table_path).select(schema.names)

    def schema(self) -> StructType:
        """The stored columns as text, then ``landed_file``; older files lack some of them."""
        fields = [StructField(c, StringType()) for c in self.stored_columns()]
        return StructType([*fields, StructField(LANDED_FILE, LANDED_FILE_TYPE)])

    def table_by_batch(self) -> DataFrame:
        """The bronze table with whole file metadata and the batch that each row came with."""
        schema = self._schema_with_metadata().add(BATCH_COLUMN, "long")
        return self.spark.read.schema(schema).parquet(self.table_path).select(schema.names)

    def _schema_with_metadata(self) -> StructType:
        whole = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in FILE_METADATA.items()))
        return StructType([*self.schema().fields[:-1], StructField(LANDED_FILE, whole)])

    def table_with_file_metadata(self) -> DataFrame:
        """The bronze table whose ``landed_file`` also has path, size and block of the source file."""
        schema = self._schema_with_metadata()
        return self.spark.read.schema(schema).parquet(self.table_path).select(schema.names)

    def quarantine(self) -> DataFrame:
        """Malformed records: feed, file_name, header_fields, record_fields, raw_record, landed_file."""
        if not any(n.startswith(f"{BATCH_COLUMN}=") for n in list_children(self.spark, self.quarantine_path)):
            return self.spark.createDataFrame([], MALFORMED_SCHEMA)
        schema = StructType.fromDDL(MALFORMED_SCHEMA)
        return self.spark.read.schema(schema).parquet(self.quarantine_path).select(schema.names)

    def file_log(self) -> DataFrame:
        """One row per ingested file: feed, file_name, rows, columns, malformed, batch_id."""
        log = self.spark.read.schema(FILE_LOG_SCHEMA).parquet(self.files_path)
        return log.withColumn("malformed", F.coalesce("malformed", F.lit(0)))


def _rows_by_file(rows: DataFrame) -> dict[str, int]:
    counts = rows.groupBy(F.col(f"{LANDED_FILE}.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    return {r.file_name: r.rows for r in counts.collect()}


def run_together(ingests: list[FeedIngest], known_table: bool = False) -> list[IngestRun]:
    """Run several feeds' ingests at once and wait for all of them.

    Each feed keeps its own stream and checkpoint; the streams run side by side, so their jobs
    share the cluster instead of queueing one feed behind another.
    """
    if len(ingests) > 1:
        with ThreadPoolExecutor(max_workers=len(ingests)) as pool:
            queries = list(pool.map(lambda i: i.start(known_table), ingests))
    else:
        queries = [i.start(known_table) for i in ingests]
    errors = []
    for q in queries:
        q.awaitTermination()
        if q.exception():
            errors.append(str(q.exception()))
    if errors:
        raise RuntimeError("; ".join(errors))
    return [i._run or IngestRun(i.prefix) for i in ingests]


def _landed_records(spark: SparkSession, landing: str, prefix: str, file_format: str) -> DataFrame:
    files = list_landed_files(spark, landing, prefix, file_format)
    groups = files_by_header(files)
    out = read_feed_files(spark, groups, fold_columns([], groups))
    if out is None:
        raise FileNotFoundError(f"no {feed_glob(prefix, file_format)} files in {landing}")
    return out


def read_landed_feed(spark: SparkSession, landing: str, prefix: str, file_format: str = "csv") -> DataFrame:
    """Batch read of all well-formed records a feed has landed, header-aware, without ingest state."""
    return well_formed(_landed_records(spark, landing, prefix, file_format))


def read_malformed_records(spark: SparkSession, landing: str, prefix: str, file_format: str = "csv") -> DataFrame:
    """The records that :func:`read_landed_feed` leaves out, with their file and raw text."""
    return malformed(_landed_records(spark, landing, prefix, file_format), prefix)

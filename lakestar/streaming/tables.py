"""Table-to-table streams: silver kept up to date from bronze, current orders, daily counts.

All streams run with ``availableNow``: each run processes what arrived since the last run
and stops.  Progress lives in one checkpoint per target, so a rerun with nothing new adds
nothing and a restart never applies a batch twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakestar.plans.operations import CURRENT_ORDER_PRECEDENCE
from lakestar.plans.silver import silver_spec, to_silver
from lakestar.sources.tables import write_once
from lakestar.streaming.ingest import ANY_FILE_AGE

COUNTS_SCHEMA = "measure string, rule string, rows bigint"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# A stream's state is dealt over at least this many partitions, on a larger cluster over two per core.
MIN_STATE_PARTITIONS = 32


@dataclass
class StreamRun:
    """What one run of a silver stream has read, kept and counted."""

    table: str
    input_rows: int = 0
    rows_added: int = 0
    failures: dict[str, int] = field(default_factory=dict)
    warnings: dict[str, int] = field(default_factory=dict)

    def add(self, batch: StreamRun) -> None:
        self.input_rows += batch.input_rows
        self.rows_added += batch.rows_added
        for total, more in ((self.failures, batch.failures), (self.warnings, batch.warnings)):
            for rule, n in more.items():
                total[rule] = total.get(rule, 0) + n


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


@dataclass
class SilverStream:
    """Where one silver table is kept and where it reads its bronze rows from."""

    table: str
    bronze_path: str
    bronze_schema: StructType
    silver_path: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    #: Folder of the rule counts of every batch; several tables may share it.
    metrics_path: str | None = None
    #: Name pattern of the bronze files where ``bronze_path`` holds other tables' files too.
    file_glob: str | None = None

    @property
    def counts_path(self) -> str:
        return self.metrics_path or f"{self.silver_path}_rule_counts"


def start_silver(spark: SparkSession, s: SilverStream, run: StreamRun | None = None) -> StreamingQuery:
    """Start the stream appending the silver rows of new bronze files to the silver table.

    The silver transform is the batch one, applied to each micro-batch.  Input rows and per-rule
    failures are observed before the filter and kept rows after it, so counting costs no extra
    pass.  A batch's counts are stored under its number before its rows join the table: whenever
    a run stops, the table's rows and the stored counts tell of the same batches once the next
    run has caught up.  ``run`` adds up what this run has done.
    """
    reader = spark.readStream.schema(s.bronze_schema).option("maxFileAge", ANY_FILE_AGE)
    if s.file_glob:
        reader = reader.option("pathGlobFilter", s.file_glob)
    if s.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(s.max_files_per_trigger))
    # The folders that bronze batches lie in would add a column of their own.
    source = reader.parquet(s.bronze_path).select(s.bronze_schema.names)

    def add(batch: DataFrame, batch_id: int) -> None:
        read, kept = Observation(), Observation()
        counted = StreamRun(s.table)

        def store_counts() -> None:
            counted.failures, counted.warnings = dict(read.get), dict(kept.get)
            counted.input_rows, counted.rows_added = counted.failures.pop("input_rows"), counted.warnings.pop("kept_rows")
            rows = [("input", "rows", counted.input_rows), ("kept", "rows", counted.rows_added)]
            rows += [("drop_or_warn", rule, n) for rule, n in counted.failures.items()]
            rows += [("warn_kept", rule, n) for rule, n in counted.warnings.items()]
            folder = f"{s.counts_path}/silver_table={s.table}/batch_id={batch_id}"
            write_once(spark.createDataFrame(rows, COUNTS_SCHEMA).coalesce(1), folder, f"{s.counts_path}/_attempts")

        rows = to_silver(batch, s.table, (read, kept))
        added = write_once(rows, f"{s.silver_path}/batch_id={batch_id}", f"{s.silver_path}/_attempts", written=store_counts)
        if added and run is not None:
            run.add(counted)

    return (
        source.writeStream.foreachBatch(add)
        .option("checkpointLocation", s.checkpoint)
        .trigger(availableNow=True)
        .queryName(f"silver_{s.table}")
        .start()
    )


def rule_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Rows read and kept and failures of each rule, over all batches ever added.

    Columns: silver_table, measure (``input``, ``kept``, ``drop_or_warn`` for all failures of a rule,
    ``warn_kept`` for those of kept rows), rule, rows.
    """
    counts = spark.read.schema(f"{COUNTS_SCHEMA}, silver_table string, batch_id bigint").parquet(counts_path)
    return counts.groupBy("silver_table", "measure", "rule").agg(F.sum("rows").alias("rows"))


def refresh_silver_tables(spark: SparkSession, streams: Sequence[SilverStream]) -> dict[str, StreamRun]:
    """Run the silver streams side by side until each has caught up; counts per table."""
    runs = {s.table: StreamRun(s.table) for s in streams}
    for query in [start_silver(spark, s, runs[s.table]) for s in streams]:
        _finish(query)
    return runs


def read_silver(spark: SparkSession, table: str, bronze_schema: StructType, silver_path: str) -> DataFrame:
    """A stored silver table with all columns that its bronze table has now; older files lack some."""
    schema = to_silver(spark.createDataFrame([], bronze_schema), table).schema
    return spark.read.schema(schema).parquet(silver_path).select(schema.names)


def refresh_silver(
    spark: SparkSession,
    table: str,
    bronze_path: str,
    bronze_schema: StructType,
    silver_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Run one silver stream until it has caught up; see :func:`start_silver`."""
    s = SilverStream(table, bronze_path, bronze_schema, silver_path, checkpoint, max_files_per_trigger)
    return refresh_silver_tables(spark, [s])[table]


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams first started within deal their state over as many partitions as the cluster can use.

    In every batch each state task reports a metric of every partition to Spark's driver, so what
    the driver receives grows with the square of their number.  A session's shuffle partitions suit its largest
    batch joins; for state they are an upper limit.  A restarted stream keeps the number it began with.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    useful = max(MIN_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(usual), useful)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def latest_per_key_stream(
    source: DataFrame, key: str, order: Sequence[str], checkpoint: str, changes_path: str | None = None
) -> StreamingQuery:
    """Keep, per ``key``, the greatest row of a stream under ``order`` (then all columns).

    The current row of every key lives in the streaming aggregation's state store (RocksDB by
    default), updated in place by key in each micro-batch and made durable by the
    checkpoint, so a restart applies no batch twice.  Read the table with
    :func:`read_latest_state`.  With ``changes_path`` the rows changed by each batch are also
    written once to ``<changes_path>/batch_id=<n>``, a change feed for downstream jobs.
    """
    rest = [c for c in source.columns if c != key]
    packed = F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    current = source.groupBy(key).agg(F.max(packed).alias("__best"))

    def record(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(key, *[F.col(f"__best.{c}").alias(c) for c in rest])
        if not write_once(rows, f"{changes_path}/batch_id={batch_id}", f"{changes_path}/_attempts"):
            # Replayed batch: its changes are already recorded; still run it for the state.
            rows.write.format("noop").mode("overwrite").save()

    writer = current.writeStream.outputMode("update")
    # Without a change feed the batches still run (the state must be updated) into a no-op sink.
    writer = writer.foreachBatch(record) if changes_path else writer.format("noop")
    with state_partitions(source.sparkSession):
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def aggregation_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Key and value rows of the (single) streaming aggregation kept under ``checkpoint``.

    The aggregation's operator is found in the checkpoint's state metadata, so streams with
    other stateful operators before it (deduplication) read the right store.
    """
    operators = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .filter(F.col("operatorName") == "stateStoreSave")
        .select("operatorId")
        .collect()
    )
    if len(operators) != 1:
        raise ValueError(f"expected one aggregation in {checkpoint}, found {len(operators)}")
    return spark.read.format("statestore").option("operatorId", operators[0].operatorId).load(checkpoint)


def read_latest_state(spark: SparkSession, checkpoint: str, key: str, columns: Sequence[str]) -> DataFrame:
    """The current table kept by :func:`latest_per_key_stream`: one row per key, ``columns``."""
    state = aggregation_state(spark, checkpoint)
    buffer = state.schema["value"].dataType.fieldNames()[0]
    best = F.col(f"value.{buffer}")
    return state.select(*[F.col(f"key.{key}").alias(key) if c == key else best[c].alias(c) for c in columns])


def current_orders_stream(
    spark: SparkSession,
    bronze_orders_path: str,
    bronze_schema: StructType,
    checkpoint: str,
    changes_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the current-orders upsert over new bronze order files; return the current table."""
    reader = spark.readStream.schema(bronze_schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    orders = to_silver(reader.parquet(bronze_orders_path).select(bronze_schema.names), "orders")
    _finish(latest_per_key_stream(orders, "order_id", CURRENT_ORDER_PRECEDENCE, checkpoint, changes_path))
    return read_latest_state(spark, checkpoint, "order_id", orders.columns)


def daily_order_counts_stream(
    spark: SparkSession,
    bronze_orders_path: str,
    bronze_schema: StructType,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain distinct orders per purchase day from the order stream; return the table.

    Each (day, order) pair is kept once by streaming deduplication and counted per day by a
    stateful aggregation; both states live in the state store and are updated by key in
    each micro-batch.  There is no watermark: a row arriving late still updates its day.
    The table is read from the aggregation's state.
    """
    reader = spark.readStream.schema(bronze_schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    orders = to_silver(reader.parquet(bronze_orders_path).select(bronze_schema.names), "orders")
    counts = (
        orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .select(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_id")
        .dropDuplicates(["purchase_date", "order_id"])
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    writer = counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    with state_partitions(spark):
        query = writer.trigger(availableNow=True).start()
    _finish(query)
    state = aggregation_state(spark, checkpoint)
    buffer = state.schema["value"].dataType.fieldNames()[0]
    return state.select(
        F.col("key.purchase_date").alias("purchase_date"), F.col(f"value.{buffer}").cast("bigint").alias("orders")
    )

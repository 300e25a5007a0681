"""Running reports and table loads over shipped log lines arriving as a stream.

Shipped lines land as Parquet files in a landing folder; each micro-batch reads
the files that arrived since the last one. Progress lives in a checkpoint
folder, so a stopped query resumes where it left off.

Running reports use Spark's state store: copies of a line are dropped with a
stateful ``dropDuplicates`` on ``line_id`` (after the report's own filters, so
only the lines a report counts are remembered), then aggregated. A copy may
arrive any number of batches later, so no watermark bounds this state: the
state grows with the distinct lines a report counts. Time-of-day buckets fold
dates, so a bucket can grow until the stream ends and no row is ever dropped
as late. Each batch appends its updated rows, tagged with the batch id, to an
updates table; the current report is the latest row per key. A replayed batch
appends identical rows, so the current report never counts anything twice.

Table loads need no state store: every batch is merged into the target table
by ``line_id`` (see :mod:`logweave.plans.tables`), which is idempotent, so a
replayed batch and a copy arriving much later both add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.clock import bucket_start_ms, clock_text_ms, interval_label, time_of_day_ms
from logweave.functions.patterns import matches_fully
from logweave.functions.text import code_points, file_name_of, folder_of, source_path
from logweave.operators.aggregate import packed_lengths, unpacked_line_length
from logweave.operators.parse import parse_records
from logweave.plans import tables
from logweave.settings import (
    DEFAULT_END,
    DEFAULT_INTERVAL_SECONDS,
    DEFAULT_LEVEL,
    DEFAULT_START,
    LOG_PATTERN,
    MESSAGE_PATTERN,
    check_interval_seconds,
)
from logweave.sources.log_lines import SHIPPED_SCHEMA, input_lines


_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider itself.

    De-duplication state grows with the lines a report counts; the built-in
    default holds every state version on the executor heap, RocksDB keeps it on
    local disk with its changes checkpointed. The provider a query starts with
    is recorded in its checkpoint, so a restart keeps it.
    """
    if spark.conf.get(_STATE_STORE_KEY, _IN_MEMORY_STATE) == _IN_MEMORY_STATE:
        spark.conf.set(_STATE_STORE_KEY, _ROCKSDB_STATE)


def stream_shipped_lines(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shipped log lines as a stream of the Parquet files arriving under ``landing_path``."""
    reader = spark.readStream.schema(SHIPPED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_path)


def stream_log_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of plain log files as they arrive under ``path``: ``folder``, ``file_name``, ``line``.

    Each file is read once when it appears, so lines carry no ids and need no
    de-duplication; hidden files are skipped, CR and CRLF endings removed.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    source = source_path()
    return reader.text(path).select(
        folder_of(source).alias("folder"), file_name_of(source).alias("file_name"), F.col("value").alias("line")
    )


def _records(stream: DataFrame, log_pattern: str) -> DataFrame:
    """Records of a stream of shipped rows (with ``file_path``) or of plain lines."""
    lines = input_lines(stream) if "file_path" in stream.columns else stream
    return parse_records(lines, log_pattern)


def _once_per_line(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, one row per ``line_id`` across batches when lines carry ids."""
    if "line_id" not in rows.columns:
        return rows.select(*columns)
    return rows.select("line_id", *columns).dropDuplicates(["line_id"])


def running_level_counts(shipped: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Records per level so far: ``level``, ``message_count``."""
    seen = _once_per_line(_records(shipped, log_pattern), ["level"])
    return seen.groupBy("level").agg(F.count(F.lit(1)).alias("message_count"))


def running_level_counts_in_range(
    shipped: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    message_pattern: str = MESSAGE_PATTERN,
    log_pattern: str = LOG_PATTERN,
) -> DataFrame:
    """Task 1 so far, unreadable times skipped: ``level``, ``message_count``."""
    start_ms, end_ms = clock_text_ms(start), clock_text_ms(end)
    records = _records(shipped, log_pattern)
    in_range = records.filter(matches_fully("message", message_pattern)).filter(
        time_of_day_ms("time_text").between(F.lit(start_ms), F.lit(end_ms))
    )
    selected = _once_per_line(in_range, ["level"])
    return selected.groupBy("level").agg(F.count(F.lit(1)).alias("message_count"))


def running_interval_counts(
    shipped: DataFrame,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    level: str = DEFAULT_LEVEL,
    message_pattern: str = MESSAGE_PATTERN,
    log_pattern: str = LOG_PATTERN,
) -> DataFrame:
    """Matching records of ``level`` per bucket so far, unreadable times skipped."""
    width = check_interval_seconds(interval_seconds)
    records = _records(shipped, log_pattern)
    bucketed = (
        records.filter(F.col("level") == F.lit(level))
        .filter(matches_fully("message", message_pattern))
        .withColumn("bucket_ms", bucket_start_ms(time_of_day_ms("time_text"), width))
        .filter(F.col("bucket_ms").isNotNull())
    )
    selected = _once_per_line(bucketed, ["bucket_ms"])
    return selected.groupBy("bucket_ms").agg(F.count(F.lit(1)).alias("message_count"))


def running_longest_message_line(shipped: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Task 4 so far: per level the packed (message length, line length) maximum.

    A maximum ignores copies, so this keeps one long per level and no line ids.
    """
    measured = _records(shipped, log_pattern).select(
        "level", code_points("message").alias("message_length"), code_points("line").alias("line_length")
    )
    return measured.groupBy("level").agg(F.max(packed_lengths()).alias("packed"))


def run_updates(
    running: DataFrame,
    updates_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``running`` in update mode, appending each batch's changed rows to ``updates_path``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs every ``processing_time``. ``state_partitions`` sets how
    many partitions hold the state of a new checkpoint (default: the session's
    ``spark.sql.shuffle.partitions``); a checkpoint keeps its count for life, so
    size it for the state the stream will grow to.
    """
    spark = running.sparkSession
    prefer_disk_state_store(spark)

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(updates_path)

    writer = (
        running.writeStream.outputMode("update")
        .foreachBatch(append_updates)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    # The query copies the session's settings when it starts, so the count is set only around start().
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def current_report(spark: SparkSession, updates_path: str, keys: tuple[str, ...]) -> DataFrame:
    """The latest row per key of an updates table (rows of one batch id are identical)."""
    updates = spark.read.parquet(updates_path)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def current_interval_counts(spark: SparkSession, updates_path: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    counts = current_report(spark, updates_path, ("bucket_ms",))
    return counts.select(
        interval_label("bucket_ms", check_interval_seconds(interval_seconds)).alias("time_interval"), "message_count"
    )


def current_longest_message_line(spark: SparkSession, updates_path: str) -> DataFrame:
    return current_report(spark, updates_path, ("level",)).select("level", unpacked_line_length().alias("line_length"))


def run_records_load(
    shipped: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    log_pattern: str = LOG_PATTERN,
) -> StreamingQuery:
    """Merge every arriving batch into the load table (records and quarantine), exactly once."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        tables.load_log_records(batch, table_path, log_pattern)

    writer = shipped.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_shipped_dedup(
    shipped: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Pass each physical line once into ``output_path``, whatever batch its copies arrive in."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        tables.dedup_shipped(batch, output_path)

    writer = shipped.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

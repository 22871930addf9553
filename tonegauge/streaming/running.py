"""Helpers for starting streaming queries that can resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tonegauge.errors import LocationError
from tonegauge.sources import files
from tonegauge.sources.keyed import KeyedTable
from tonegauge.sources.tables import read_path, create_small_dataframe, write_files

BatchTransform = Callable[[DataFrame], DataFrame]

_BATCH_COLUMN = "batch"
_MIN_ROWS_PER_TASK = 2_000
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location, trigger interval and micro-batch size for a stream.

    Without an ``interval`` such as ``"1 minute"``, the stream processes the available files and
    stops. A later run with the same ``checkpoint`` folder processes only new files.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int = 10_000


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def append_batches(
    stream_df: DataFrame, outputs: Mapping[str, BatchTransform], options: StreamOptions
) -> RunningStream:
    """Append ``transform(batch)`` to each output table; the first table is the stream's result.

    Each micro-batch is read once and written to its own partition in every table. A replay skips
    completed partitions, so a failure between writes neither loses nor duplicates rows, and a
    restart never deletes committed files that a reader may be using.
    """
    spark = stream_df.sparkSession
    result_path, result_transform = next(iter(outputs.items()))
    _require_table_ownership(spark, outputs, options)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _cached_batch(batch):
            repartitioned_df = _spread(batch)
            for path, transform in outputs.items():
                _write_batch(transform(repartitioned_df), path, batch_id)

    def read_result() -> DataFrame:
        if files.is_empty(spark, result_path):
            return result_transform(create_small_dataframe(spark, [], stream_df.schema))
        return read_path(spark, result_path).drop(_BATCH_COLUMN)

    return RunningStream(_start_query(stream_df, process_batch, options), read_result)


def append_deduplicated(
    stream_df: DataFrame, path: str, key_col: str, options: StreamOptions
) -> RunningStream:
    """Append rows to ``path``, deduplicating across batches. Rows must not contain nulls.

    Each batch is anti-joined against earlier batches in the table, so no watermark or state store
    is needed. Only existing rows within the batch's ``key_col`` range are read, and duplicates
    within a batch are combined map-side before the shuffle.
    """
    spark = stream_df.sparkSession
    _require_table_ownership(spark, [path], options)
    schema = StructType(list(stream_df.schema)).add(_BATCH_COLUMN, "long").toNullable()

    def read_existing(session: SparkSession) -> DataFrame:
        if files.is_empty(session, path):
            return create_small_dataframe(session, [], schema)
        return read_path(session, path, schema=schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _cached_batch(batch):
            min_key, max_key = map(
                lit, batch.agg(F.min(key_col), F.max(key_col)).first()
            )
            in_key_range = col(key_col).between(min_key, max_key)
            existing_df = read_existing(batch.sparkSession).filter(
                (col(_BATCH_COLUMN) < batch_id) & in_key_range
            )
            new_df = batch.distinct().join(existing_df, batch.columns, "left_anti")
            _write_batch(new_df, path, batch_id)

    return RunningStream(
        _start_query(stream_df, process_batch, options),
        lambda: read_existing(spark).drop(_BATCH_COLUMN),
    )


def merge_into(
    updates_df: DataFrame, table: KeyedTable, options: StreamOptions
) -> RunningStream:
    """Upsert the updated rows of a streaming aggregation into a keyed table.

    The first column after the keys must be a count, so that the latest version sorts highest and
    replaying a batch is idempotent.
    """
    _require_table_ownership(table.spark, [table.path], options)
    return RunningStream(
        _start_query(updates_df, lambda batch, _: table.merge(batch), options),
        table.read,
    )


def apply_batches(
    stream_df: DataFrame,
    apply_batch: BatchTransform,
    read_result: Callable[[], DataFrame],
    options: StreamOptions,
) -> RunningStream:
    """Pass each micro-batch to an idempotent job that writes its own tables."""
    return RunningStream(
        _start_query(stream_df, lambda batch, _: apply_batch(batch), options),
        read_result,
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    partition_path = f"{path}/{_BATCH_COLUMN}={batch_id}"
    if not files.is_write_complete(df.sparkSession, partition_path):
        write_files(df, partition_path)


@contextmanager
def _cached_batch(batch: DataFrame) -> Iterator[None]:
    """Cache a batch while it is written. Lost partitions are recomputed from the source files."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def _spread(batch: DataFrame) -> DataFrame:
    """Repartition a batch only if its input partitions underutilize the available cores."""
    num_cores = batch.sparkSession.sparkContext.defaultParallelism
    partition_ids_df = batch.select(spark_partition_id().alias("part"))
    row_count, input_partitions = partition_ids_df.agg(
        count("*"), approx_count_distinct("part")
    ).first()
    target_partitions = min(num_cores, row_count // _MIN_ROWS_PER_TASK)
    return (
        batch.repartition(target_partitions)
        if 2 * input_partitions <= num_cores and target_partitions > input_partitions
        else batch
    )


def _require_table_ownership(
    spark: SparkSession, paths: Iterable[str], options: StreamOptions
) -> None:
    """Require empty output tables when starting from an empty checkpoint.

    A new stream restarts batch IDs and counts from zero, which would corrupt existing output.
    """
    if not files.is_empty(spark, options.checkpoint):
        return
    for path in paths:
        if not files.is_empty(spark, path):
            raise LocationError(f"{path} is not empty, but {options.checkpoint} is")


def _start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``.

    There is no watermark, so late rows are never dropped and state never expires. Unless the
    session configures a state store, RocksDB is used so that executor heap does not limit state.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default the state store to RocksDB; queries copy the session config on start."""
    with _START_LOCK:
        if spark.conf.get(_STATE_STORE_SETTING, None):
            yield
            return
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(_STATE_STORE_SETTING)

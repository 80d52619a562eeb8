"""Helpers for streaming files from an inbox directory to a batch consumer or a Parquet sink."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenantlens.session import configure_session
from tenantlens.sources import schemas
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.stored import StoredTable
from tenantlens.sources.tables import empty_table

# Spark retains progress for the last 100 batches, far more than can run in one polling interval.
_POLL_SECONDS = 5

# Lower bound on state partitions, in case a stream starts before its executors have registered.
_MIN_STATE_PARTITIONS = 16

_STATE_SETTINGS = {
    # Otherwise, rows evicted by a batch stay in memory as part of the previous state version.
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
    # A backlog closes thousands of windows at once; above this threshold, a task sorts all its rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
}


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming query. By default it processes all available files and stops.

    Set ``every`` to a trigger interval, such as ``"1 minute"``, to poll for files until stopped.

    Each batch includes all available files, because the files within a delivery are unordered.
    Set ``files_per_batch`` only if every file is a separate delivery.

    ``state_partitions`` is the number of state store partitions, which cannot change after the
    first run. The default is two per core, capped at the session's shuffle partition count.
    """

    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


class BatchConsumer(Protocol):
    """Incrementally updates the ``result`` table from micro-batches."""

    result: StoredTable

    def add(self, batch: DataFrame) -> None:
        """Process a micro-batch. Implementations must be idempotent."""


def read_inbox(
    spark: SparkSession, inbox: str, table: str, pace: StreamOptions
) -> DataFrame:
    """Stream the files in ``inbox``, oldest first, using the input table's declared schema."""
    reader = configure_session(spark).readStream.schema(schemas.TABLES[table])
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.parquet(inbox)


def start(
    writer: DataStreamWriter, out: OutputFolder, name: str, pace: StreamOptions
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint ``name`` in ``out`` if it exists."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    checkpoint_path = f"{out.path}/_checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def consume(
    consumer: BatchConsumer,
    inbox: str,
    table: str,
    out: OutputFolder,
    pace: StreamOptions,
) -> None:
    """Pass each micro-batch to the consumer, creating its result table even if there is no input."""
    stream_df = read_inbox(out.spark, inbox, table, pace)
    writer = stream_df.writeStream.foreachBatch(lambda batch, _: consumer.add(batch))
    start(writer, out, consumer.result.path.rpartition("/")[2], pace).awaitTermination()
    if not consumer.result.exists:
        consumer.add(empty_table(out.spark, schemas.TABLES[table]))


def append_stream_to_parquet(
    df: DataFrame, out: OutputFolder, name: str, pace: StreamOptions
) -> DataFrame:
    """Append a watermarked stream to the plain Parquet directory ``name`` and return its contents.

    The run report ``stream_<name>`` counts the rows dropped as late.
    """
    sink_path = f"{out.path}/{name}"
    writer = df.writeStream.format("parquet").option("path", sink_path)
    with _state_settings(df.sparkSession, pace):
        query = start(writer, out, name, pace)
    for totals in _poll_progress_totals(query):
        out.report(f"stream_{name}", totals)
    return out.spark.read.schema(df.schema).parquet(sink_path)


@contextmanager
def _state_settings(spark: SparkSession, pace: StreamOptions) -> Iterator[None]:
    """Temporarily apply the settings for a stateful query, which copies them when it starts.

    Adaptive query execution does not coalesce state partitions. Each one commits files every batch
    and shuffles its own sketches per window, so a count sized for large batch jobs only adds overhead.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    target_partitions = max(
        2 * spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
    )
    num_partitions = pace.state_partitions or min(
        target_partitions, int(spark.conf.get(partitions_key))
    )
    settings = {**_STATE_SETTINGS, partitions_key: str(num_partitions)}
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _poll_progress_totals(query: StreamingQuery) -> Iterator[dict[str, Any]]:
    """Poll a query until it terminates, yielding cumulative metrics whenever it has read new rows.

    The query's observed metrics are also summed and override built-in counts of the same name.
    """
    totals, last_batch_id, is_terminated = Counter(), -1, False
    while not is_terminated:
        is_terminated = query.awaitTermination(_POLL_SECONDS)
        recent_progress = query.recentProgress
        if batches := [
            p for p in recent_progress if p.batchId > last_batch_id and p.numInputRows
        ]:
            last_batch_id = batches[-1].batchId
            for batch in batches:
                late_count = max(
                    op.numRowsDroppedByWatermark for op in batch.stateOperators
                )
                counts = {
                    "rows_read": batch.numInputRows,
                    "dropped_as_late": late_count,
                }
                for observed in batch.observedMetrics.values():
                    counts |= observed.asDict()
                totals.update(counts)
            yield {
                **totals,
                "watermark": recent_progress[-1].eventTime.get("watermark"),
            }

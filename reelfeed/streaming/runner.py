"""Run checkpointed streaming queries until their input is exhausted or they are stopped."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelfeed.filesystem import Location
from reelfeed.scratch import cached

logger = logging.getLogger(__name__)

# Default processing-time trigger interval.
DEFAULT_INTERVAL = "5 seconds"

# State is unbounded without a watermark, and Spark's default state store keeps it all on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming job.

    If the interval is ``None``, the job processes all available input and stops.
    """

    checkpoint: str | Location
    interval: str | None = DEFAULT_INTERVAL

    @classmethod
    def once(cls, checkpoint: str | Location) -> Schedule:
        """Create a schedule that processes all available input and then stops."""
        return cls(checkpoint, None)

    def kept(self, name: str) -> str:
        """Return the path of a state table that is stored in the checkpoint and reset with it."""
        return f"{self.checkpoint}/kept/{name}"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. After a restart, the last batch may be replayed with the same tag."""

    rows: DataFrame
    number: int
    tag: str


def for_each_batch(
    stream: DataFrame, handler: Callable[[MicroBatch], object], schedule: Schedule
) -> None:
    """Call ``handler`` with the new rows of each trigger."""
    _await_termination(
        _start_query(stream.writeStream.foreachBatch(_as_callback(handler)), schedule)
    )


def for_each_change(
    aggregate: DataFrame, handler: Callable[[MicroBatch], object], schedule: Schedule
) -> None:
    """Run an aggregation in update mode, calling ``handler`` with each trigger's changed rows."""

    def materialize_and_handle(batch: MicroBatch) -> None:
        # Spark commits state while computing the rows, so the batch must be fully evaluated even
        # if the handler has already processed it and will skip it.
        with cached(batch.rows) as batch_df:
            batch_df.count()
            handler(batch)

    writer = aggregate.writeStream.outputMode("update")
    # A query copies the session config when it starts, so the settings can be reverted afterwards.
    with _temporary_conf_defaults(aggregate.sparkSession, ROCKSDB_STATE_SETTINGS):
        query = _start_query(
            writer.foreachBatch(_as_callback(materialize_and_handle)), schedule
        )
    _await_termination(query)


def append_to_parquet(
    stream: DataFrame, path: str | Location, schedule: Schedule
) -> None:
    """Write the stream with Spark's file sink, whose commit log provides exactly-once semantics."""
    _await_termination(
        _start_query(
            stream.writeStream.format("parquet").option("path", str(path)), schedule
        )
    )


def _as_callback(
    handler: Callable[[MicroBatch], object],
) -> Callable[[DataFrame, int], None]:
    def callback(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint produces new tags.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    return callback


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    missing_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def _start_query(writer: DataStreamWriter, schedule: Schedule) -> StreamingQuery:
    if schedule.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=schedule.interval)
    return writer.option("checkpointLocation", f"{schedule.checkpoint}/stream").start()


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        logger.error("stream %s failed: %s", query.id, error)
        raise
    finally:
        query.stop()

"""Topics of unkeyed JSON messages, backed by Kafka or by a folder.

Reads return the columns of ``schemas.MESSAGE_SCHEMA``; writes require a ``payload`` column.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location, escape_glob_path
from reelfeed.functions.text import one_line
from reelfeed.functions.times import utc_time
from reelfeed.sinks.tables import APPEND, Table

KAFKA_FORMAT = "kafka"
COMPRESSION = "gzip"

# Kafka producer defaults: compress messages, and wait up to 100 ms to batch them.
PRODUCER_DEFAULTS = {"kafka.compression.type": COMPRESSION, "kafka.linger.ms": "100"}

# Captures the commit number, publish time and part number from the end of a published file's path.
PUBLISHED_FILE = rf"^{APPEND}=(\d+)-[^/]*/sent=(\d+)/part-(\d+)-"
FILE_NUMBER_BITS = 24


class Topic(Protocol):
    """Topic interface for producers and consumers."""

    def publish(self, messages_df: DataFrame, tag: str | None = None) -> None:
        """Append the messages to the topic."""

    def read(self) -> DataFrame:
        """Read all available messages as a batch."""

    def follow(self) -> DataFrame:
        """Stream messages from the earliest offset."""


class FolderTopic:
    """A topic of gzip files with one message per line. Publishing is atomic and idempotent per tag.

    Each file is a partition whose lines have increasing offsets. Files in the same commit share a
    timestamp and are numbered in order, after those of earlier commits. Sorting by timestamp,
    partition and offset therefore gives the publish order. Files from other tools use their
    modification time as ``sent_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        files_per_batch: int | None = None,
    ):
        self._table = Table(spark, path, "value string", "text")
        self._files_per_batch = files_per_batch

    def publish(self, messages_df: DataFrame, tag: str | None = None) -> None:
        writer = messages_df.select(one_line("payload")).write
        writer = writer.option("zlib.compress.level", "BEST_SPEED")
        with self._table.folder.pending_folder() as staging_dir:
            staged_path = staging_dir / "messages"
            writer.text(
                str(staged_path / f"sent={time.time_ns() // 1000}"), COMPRESSION
            )
            self._table.adopt(staged_path, tag)

    def read(self) -> DataFrame:
        return self._as_messages(self._table.read())

    def follow(self) -> DataFrame:
        reader = self._table.spark.readStream.option("recursiveFileLookup", True)
        if self._files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        return self._as_messages(
            reader.text(escape_glob_path(self._table.folder.make_folder()))
        )

    @staticmethod
    def publication_number() -> Column:
        """Return the 1-based number of the commit that published each message."""
        return F.shiftright("partition_no", FILE_NUMBER_BITS)

    @staticmethod
    def _as_messages(lines_df: DataFrame) -> DataFrame:
        path = F.col("_metadata.file_path")
        commit_no, sent_micros, part_no = (
            F.regexp_extract(
                F.substring_index(path, "/", -3), PUBLISHED_FILE, n
            ).try_cast("bigint")
            for n in (1, 2, 3)
        )
        partition_no = F.shiftleft(commit_no, FILE_NUMBER_BITS) + part_no
        sent_at = F.coalesce(
            F.timestamp_micros(sent_micros), "_metadata.file_modification_time"
        )
        # Only uncompressed files are split. Splits have more bytes than lines, so offsets are unique.
        split_start = F.col("_metadata.file_block_start")
        return lines_df.select(
            F.coalesce(partition_no, F.xxhash64(path)).alias("partition_no"),
            (split_start + _row_index_in_task(F.xxhash64(path, split_start))).alias(
                "offset_no"
            ),
            F.lit(None).cast("int").alias("batch_no"),
            utc_time(sent_at).alias("sent_at"),
            F.col("value").alias("payload"),
        )


def _row_index_in_task(key: Column) -> Column:
    """Return each row's 0-based index among the rows with the same key in its task.

    Streaming queries support no built-in row numbering, hence the UDF. Catalyst prunes it when
    offsets are unused and never pushes filters below it.
    """

    def assign_row_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_counts = Counter()
        for batch in batches:
            keys = batch.to_numpy()
            indices = np.arange(len(batch))
            run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            for start, end in zip(run_starts, [*run_starts[1:], len(keys)]):
                indices[start:end] += row_counts[keys[start]] - start
                row_counts[keys[start]] += end - start
            yield pa.array(indices)

    return F.arrow_udf(assign_row_indices, "bigint").asNondeterministic()(key)


class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, which must be on the classpath.

    Delivery is at-least-once: a retried task or micro-batch can produce duplicate messages.
    ``options``, such as ``kafka.security.protocol``, are passed through and override the defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        messages_per_batch: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        common_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self._publication = {"topic": name, **PRODUCER_DEFAULTS, **common_options}
        self._subscription = {
            "subscribe": name,
            "startingOffsets": "earliest",
            **common_options,
        }
        self._messages_per_batch = messages_per_batch

    def publish(self, messages_df: DataFrame, tag: str | None = None) -> None:
        values_df = messages_df.select(F.col("payload").alias("value"))
        values_df.write.format(KAFKA_FORMAT).options(**self._publication).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        reader = self._spark.read.format(KAFKA_FORMAT).options(**self._subscription)
        return self._as_messages(reader.load())

    def follow(self) -> DataFrame:
        reader = self._spark.readStream.format(KAFKA_FORMAT).options(
            **self._subscription
        )
        if self._messages_per_batch is not None:
            reader = reader.option("maxOffsetsPerTrigger", self._messages_per_batch)
        return self._as_messages(reader.load())

    @staticmethod
    def _as_messages(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            F.lit(None).cast("int").alias("batch_no"),
            utc_time(F.col("timestamp")).alias("sent_at"),
            F.col("value").cast("string").alias("payload"),
        )

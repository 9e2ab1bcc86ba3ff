"""Publish tab-separated files to a topic as JSON messages."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.functions.messages import build_envelope_json, record_json
from reelfeed.operators.envelopes import pack_numbered
from reelfeed.sources.delivered import TsvFile, resolve_inputs
from reelfeed.sources.listings import join_listing
from reelfeed.sources.topics import Topic
from reelfeed.sources.tsv import Scan, scan_files

logger = logging.getLogger(__name__)

# The maximum records per packing task, and the minimum per task to justify using more cores.
MAX_TASK_RECORDS = 500_000
MIN_TASK_RECORDS = 5_000


@dataclass(frozen=True)
class PublishResult:
    """The files and messages that a run published, and the paths that it could not read."""

    files: list[TsvFile]
    unreadable: list[str]
    messages: DataFrame


def build_single_record_messages(
    records: DataFrame, enveloped: bool = False
) -> DataFrame:
    """Build one ``payload`` per ``record``, with only that record's fields. Needs no shuffle."""
    record = record_json("record")
    payload = build_envelope_json(F.array(record)) if enveloped else record
    return records.select(payload.alias("payload"))


def build_packed_messages(scan: Scan, envelope_size: int) -> DataFrame:
    """Pack each file's consecutive records into envelopes, in order. Requires an ordered scan.

    Per-file record counts are known, so envelopes are range partitioned evenly without sampling.
    """
    envelope_offsets = [
        0,
        *accumulate(-(-file.records // envelope_size) for file in scan.files),
    ]
    num_records = sum(file.records for file in scan.files)
    num_cores = scan.lines.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        num_records // MAX_TASK_RECORDS + 1,
        min(num_cores, num_records // MIN_TASK_RECORDS),
    )

    file_offsets = [
        (file.file_no, offset) for file, offset in zip(scan.files, envelope_offsets)
    ]
    partition_id = F.expr(
        f"(before + (position - 1) div {envelope_size}) * {num_tasks} div {max(envelope_offsets[-1], 1)}"
    )
    partitioned_df = (
        join_listing(scan.records(), file_offsets, "file_no int, before bigint")
        .select(partition_id.cast("int"), "file_no", "position", record_json("record"))
        .toDF("task", "file_no", "position", "record")
        .repartitionById(num_tasks, "task")
    )
    envelopes = pack_numbered(
        partitioned_df, F.col("record"), ["task", "file_no"], envelope_size
    )
    sorted_envelopes = envelopes.sortWithinPartitions("file_no", "envelope_no")
    return sorted_envelopes.select(build_envelope_json("records").alias("payload"))


def publish(
    spark: SparkSession,
    topic: Topic,
    files: Iterable[str] = (),
    folder: str | None = None,
    *,
    envelope_size: int | None = None,
    base: str | Location | None = None,
) -> PublishResult:
    """Publish the records from ``files`` and from the ``.tsv`` files in ``folder`` to the topic.

    Without an ``envelope_size``, each record is sent as its own message with no envelope. Records
    are tagged with their source path as given, which is relative to ``base`` if set. Unreadable
    files are reported, and the remaining files are still published.
    """
    if envelope_size is not None and envelope_size < 1:
        raise ValueError(f"an envelope holds at least one record, not {envelope_size}")
    is_packed = envelope_size not in (None, 1)
    scan = scan_files(
        spark, resolve_inputs(spark, files, folder, base), ordered=is_packed
    )
    if not scan.files and not scan.unreadable:
        logger.error("no files to publish")
    if is_packed:
        messages = build_packed_messages(scan, envelope_size)
    else:
        messages = build_single_record_messages(
            scan.records(), enveloped=envelope_size == 1
        )
    if any(file.records for file in scan.files):
        topic.publish(messages)
    for file in scan.files:
        logger.info("published %d records of %s", file.records, file.source)
    return PublishResult(scan.files, scan.unreadable, messages)

"""Archive maintenance jobs: flattening, compaction, rerouting, backfill and export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.functions.messages import (
    get_archive_name,
    build_envelope_json,
    parse_envelope_records,
    record_json,
    extract_records_json,
)
from reelfeed.functions.text import source_name
from reelfeed.operators.envelopes import BULK_ENVELOPE_SIZE, flatten, pack
from reelfeed.operators.per_key import get_last_per_key
from reelfeed.reporting import log_count_and_preview
from reelfeed.schemas import KEY_COLUMN, SOURCE_COLUMN, TITLE_FIELDS, TITLE_RECORD
from reelfeed.scratch import materialize
from reelfeed.sinks.tables import Table
from reelfeed.sinks.tsv import write_tsv
from reelfeed.sources.archives import ArchiveFolder, read_records, with_line_numbers


def flatten_archive(
    archive: str | Location, target: Table, fields: Sequence[str] = TITLE_RECORD
) -> None:
    """Write an archive's records to a flat table, which later jobs can scan without parsing."""
    log_count_and_preview(
        "archived records", target.replace(read_records(target.spark, archive, fields))
    )


def get_latest_archived_records(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the latest record per key from archive lines with ``line_no`` and ``line_text``."""
    records = flatten(lines, fields, "line_text").filter(F.col(KEY_COLUMN).isNotNull())
    return get_last_per_key(records, [KEY_COLUMN], ["line_no", "record_no"]).select(
        *fields
    )


def _pack_by_key(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    return pack(
        records.select(*fields), F.struct(*fields), [], [KEY_COLUMN], BULK_ENVELOPE_SIZE
    )


def _to_json_lines(envelopes: DataFrame) -> DataFrame:
    return envelopes.select(
        build_envelope_json(F.transform("records", record_json)).alias("line_text")
    )


def compact_archive(
    lines: DataFrame, target: Table, fields: Sequence[str] = TITLE_RECORD
) -> DataFrame:
    """Overwrite the target with the latest record per key, packed into full envelopes in key order.

    The target's existing data stays readable until the write completes. Returns the envelopes.
    """
    envelopes = materialize(
        _pack_by_key(get_latest_archived_records(lines, fields), fields)
    )
    target.replace(_to_json_lines(envelopes))
    return envelopes


def compact_in_place(archive: Table, fields: Sequence[str] = TITLE_RECORD) -> None:
    """Compact a stored archive in place, as ``compact_archive`` does. Allows concurrent appends."""

    def compact_lines(lines: DataFrame) -> DataFrame:
        return _to_json_lines(
            _pack_by_key(
                get_latest_archived_records(with_line_numbers(lines), fields), fields
            )
        )

    archive.rewrite(compact_lines)


def split_by_source(messages: DataFrame) -> DataFrame:
    """Split each message into one envelope per destination archive, without a shuffle.

    Null elements are dropped; the other records keep their order, fields and number formatting.
    ``moved`` flags envelopes whose archive differs from that of the message's first record.
    """

    def annotate_record(record: Column, raw_json: Column) -> Column:
        archive = get_archive_name(record[SOURCE_COLUMN]).alias("archive")
        annotated = F.struct(
            archive, record[KEY_COLUMN].alias(KEY_COLUMN), raw_json.alias("text")
        )
        return F.when(record.isNotNull(), annotated)

    annotated_records = F.zip_with(
        F.coalesce(
            parse_envelope_records("payload", [KEY_COLUMN, SOURCE_COLUMN]), F.array()
        ),
        extract_records_json("payload"),
        annotate_record,
    )
    archive_records = F.filter(
        "records", lambda record: record["archive"] == F.col("archive_name")
    )
    return (
        messages.select(
            "partition_no",
            "offset_no",
            F.array_compact(annotated_records).alias("records"),
        )
        .withColumn("archive_name", F.explode(F.array_distinct("records.archive")))
        .withColumn("own", archive_records)
        .select(
            "partition_no",
            "offset_no",
            "archive_name",
            F.size("own").alias("batch_size"),
            F.col("own")[KEY_COLUMN].alias("tconsts"),
            (F.col("archive_name") != F.get("records", 0)["archive"]).alias("moved"),
            build_envelope_json("own.text").alias("payload"),
        )
    )


def reroute(messages: DataFrame, archives: ArchiveFolder) -> DataFrame:
    """Append each record to the archive for its source file. Returns the new envelopes."""
    envelopes = materialize(split_by_source(messages))
    archives.append(
        envelopes.select("archive_name", F.col("payload").alias("line_text"))
    )
    return envelopes


def backfill(
    messages: DataFrame, file_name: str, fields: Sequence[str], archive: Table
) -> DataFrame:
    """Append a source file's records that were published but not archived.

    Records are compared and deduplicated on ``fields``. Returns one summary row for each key that
    had missing records.
    """
    published_df = (
        flatten(messages.select("sent_at", "payload"), [*fields, SOURCE_COLUMN])
        .filter(source_name(SOURCE_COLUMN) == file_name)
        .select(
            *fields,
            F.struct("sent_at", SOURCE_COLUMN).alias("sending"),
            F.lit(0).alias("archived")
        )
    )
    archived_df = flatten(archive.read(), fields, "line_text").select(
        *fields, F.lit(1).alias("archived")
    )
    distinct_records = materialize(
        published_df.unionByName(archived_df, allowMissingColumns=True)
        .filter(F.col(KEY_COLUMN).isNotNull())
        .groupBy(*fields)
        .agg(
            F.min("sending").alias("first_sending"), F.sum("archived").alias("archived")
        )
        .select(*fields, "first_sending.*", "archived")
    )
    is_missing = F.col("archived") == 0
    missing_records = distinct_records.filter(is_missing)
    if not missing_records.isEmpty():
        archive.append(
            _to_json_lines(_pack_by_key(missing_records, [*fields, SOURCE_COLUMN]))
        )
    return (
        distinct_records.groupBy(KEY_COLUMN)
        .agg(
            F.count_if(is_missing).alias("missing_records"),
            F.sum("archived").alias("archived_records"),
            F.min(F.when(is_missing, F.col("sent_at"))).alias("first_sent_at"),
        )
        .filter(F.col("missing_records") > 0)
    )


def export_archive(
    lines: DataFrame, output_dir: str | Location, fields: Sequence[str] = TITLE_FIELDS
) -> None:
    """Export an archive's records as ``.tsv`` files, dropping those whose fields are all null."""
    write_tsv(
        flatten(lines, fields, "line_text").select(*fields).dropna(how="all"),
        output_dir,
    )

"""Run each ingestion stage in isolation against a directory of recorded tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.functions.messages import (
    build_envelope_json,
    parse_envelope_records,
    is_json_object,
    record_json,
    get_declared_batch_size,
)
from reelfeed.functions.text import one_line
from reelfeed.operators import enrich
from reelfeed.operators.envelopes import BULK_ENVELOPE_SIZE, flatten, pack
from reelfeed.operators.joins import JoinSide
from reelfeed.plans.publishing import build_single_record_messages
from reelfeed.reporting import build_row_count, preview
from reelfeed.schemas import (
    CATALOG_TITLE_FIELDS,
    KEY_COLUMN,
    RATING_FIELDS,
    RATING_RECORD,
    SOURCE_COLUMN,
    TITLE_RECORD,
    text_schema,
)
from reelfeed.sources import tsv
from reelfeed.sources.archives import ArchiveFolder
from reelfeed.sources.dataset import load_table, load_tables
from reelfeed.streaming.archiver import route_messages
from reelfeed.streaming.catalog import process_if_nonempty
from reelfeed.streaming.runner import MicroBatch, append_to_parquet, for_each_batch
from reelfeed.workspace import Workspace

DUMP_RECORDS = {"titles": TITLE_RECORD, "ratings": RATING_RECORD}


def tag_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and source file path of every delivered record."""
    inputs = [file.as_input() for file in Workspace(spark, data_dir).delivered_files()]
    return (
        tsv.scan_files(spark, inputs)
        .fields([KEY_COLUMN, SOURCE_COLUMN])
        .drop("file_no")
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of the title dump as a JSON object, preserving null fields."""
    payload = record_json(F.struct(*TITLE_RECORD)).alias("payload")
    return load_table(spark, data_dir, "titles").select("row_no", payload)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both dumps to one topic, with each record containing only its own dump's fields."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.topic("bulk_messages")
    record_dfs = [
        workspace.table(name).select(
            F.map_from_arrays(F.lit(list(fields)), F.array(*fields))
        )
        for name, fields in DUMP_RECORDS.items()
    ]
    topic.publish(
        build_single_record_messages(reduce(DataFrame.union, record_dfs).toDF("record"))
    )
    return topic.read().select("payload")


def publish_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ratings dump in envelopes of 1000 and read the records back from the topic."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.topic("bulk_messages")
    record = record_json(F.struct(*RATING_RECORD))
    envelopes = pack(
        workspace.table("ratings"),
        record,
        [SOURCE_COLUMN],
        ["row_no"],
        BULK_ENVELOPE_SIZE,
    )
    topic.publish(envelopes.select(build_envelope_json("records").alias("payload")))
    messages = topic.read().select(
        get_declared_batch_size("payload").alias("batch_size"), "payload"
    )
    return flatten(messages, RATING_RECORD)


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live topic from its earliest offset and return the consumed payloads."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.topic("update_messages")
    output_path = workspace.folder / "received"
    topic.publish(workspace.table("update_messages"))
    append_to_parquet(
        topic.follow().select("payload"), output_path, workspace.schedule()
    )
    return spark.read.parquet(str(output_path))


def json_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bulk message that is a JSON object as a single line, preserving all fields."""
    messages = load_table(spark, data_dir, "bulk_messages").filter(
        is_json_object("payload")
    )
    return messages.select(
        "partition_no", "offset_no", one_line("payload").alias("line_text")
    )


def route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination archive for each bulk message."""
    routed = route_messages(load_table(spark, data_dir, "bulk_messages"))
    return routed.select("partition_no", "offset_no", "archive_name")


def append_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the bulk topic, then the live topic, to the archives and return each archive's size."""
    workspace = Workspace(spark, data_dir)
    archives = ArchiveFolder(spark, workspace.folder)
    for name in ("bulk_messages", "update_messages"):
        archives.append(
            route_messages(workspace.table(name)).withColumnRenamed(
                "payload", "line_text"
            )
        )
    return (
        archives.read()
        .groupBy("archive_name")
        .agg(F.count("*").alias("lines"), F.sum(F.length("line_text")).alias("chars"))
    )


def json_decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each live message with the envelope schema, returning nulls where parsing fails."""
    return load_table(spark, data_dir, "update_messages").select(
        "partition_no",
        "offset_no",
        get_declared_batch_size("payload").alias("batch_size"),
        parse_envelope_records("payload", RATING_RECORD).alias("records"),
    )


def flatten_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ratings archive into records, each with its line and position in the envelope."""
    return flatten(
        load_table(spark, data_dir, "rating_archive"), RATING_RECORD, "line_text"
    )


def updates_baseline_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged update to every baseline row for its title."""
    updates, ratings = load_tables(spark, data_dir, "rating_updates", "ratings")
    join_sides = enrich.build_rating_join_side(
        updates, "update_id"
    ), enrich.build_rating_join_side(ratings, "row_no")
    return enrich.join_baseline(*join_sides).rows


def catalog_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every title row, with all its fields, to the baseline-enriched updates for its key."""
    titles, ratings, updates = load_tables(
        spark, data_dir, "titles", "ratings", "rating_updates"
    )
    return enrich.enrich_titles(
        JoinSide.profile(titles, KEY_COLUMN),
        enrich.build_rating_join_side(ratings),
        enrich.build_rating_join_side(updates),
    )


def catalog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine-column catalog from both archives, using the newer ratings dump as updates."""
    titles, baseline = load_tables(spark, data_dir, "title_archive", "rating_archive")
    return enrich.build_catalog(
        JoinSide.profile(
            flatten(titles, CATALOG_TITLE_FIELDS, "line_text"), KEY_COLUMN
        ),
        enrich.build_rating_join_side(flatten(baseline, RATING_FIELDS, "line_text")),
        enrich.build_rating_join_side(load_table(spark, data_dir, "ratings")),
    )


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived ratings to a table, then overwrite it with the newer dump."""
    workspace = Workspace(spark, data_dir)
    target = workspace.output("snapshot")
    archived = flatten(workspace.table("rating_archive"), RATING_RECORD, "line_text")
    for records in (archived, workspace.table("ratings")):
        target.replace(records.select(*RATING_RECORD))
    return target.read()


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each of the two archives and two topics."""
    payload_columns = {
        "title_archive": "line_text",
        "rating_archive": "line_text",
        "bulk_messages": "payload",
        "update_messages": "payload",
    }
    counts = [
        build_row_count(
            name, flatten(load_table(spark, data_dir, name), [KEY_COLUMN], column)
        )
        for name, column in payload_columns.items()
    ]
    return reduce(DataFrame.union, counts)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each dump, untruncated."""
    previews = [
        preview(load_table(spark, data_dir, name).orderBy("row_no")).select(
            F.lit(name), "row_no", record_json(F.struct(*fields))
        )
        for name, fields in DUMP_RECORDS.items()
    ]
    return reduce(DataFrame.union, previews).toDF("input", "row_no", "record")


def stream_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range that each trigger consumes from each partition of the live topic."""
    workspace = Workspace(spark, data_dir)
    target = workspace.output("ranges")

    def append_offset_ranges(batch: MicroBatch) -> None:
        ranges = batch.rows.groupBy(
            F.lit(batch.number).alias("trigger_no"), "partition_no"
        ).agg(
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.count("*").alias("messages"),
        )
        target.append(ranges, batch.tag)

    for_each_batch(
        workspace.stream("update_messages"), append_offset_ranges, workspace.schedule()
    )
    return target.read()


def stream_foreach_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each micro-batch of live updates from the static ratings dump."""
    workspace = Workspace(spark, data_dir)
    ratings = workspace.table("ratings")
    target = workspace.output("completed")

    def append_batch(batch: MicroBatch) -> None:
        target.append(
            fill_from_baseline(enrich.cast_ratings(batch.rows, "batch_no")), batch.tag
        )

    feed = flatten(
        workspace.stream("update_messages").select("batch_no", "payload"), RATING_FIELDS
    )
    with enrich.overlaying(
        enrich.build_rating_join_side(ratings)
    ) as fill_from_baseline:
        for_each_batch(feed, append_batch, workspace.schedule())
    return target.read()


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates in the last non-empty micro-batch, which determine the final catalog."""
    workspace = Workspace(spark, data_dir)
    target = workspace.output("latest", f"batch_no int, {text_schema(RATING_RECORD)}")

    def overwrite_if_nonempty(batch: MicroBatch) -> None:
        process_if_nonempty(
            batch.rows, lambda updates: target.replace(updates.rows, batch.tag)
        )

    records = flatten(workspace.stream("update_messages"), RATING_RECORD)
    for_each_batch(
        records.select("batch_no", *RATING_RECORD),
        overwrite_if_nonempty,
        workspace.schedule(),
    )
    return target.read()

"""Batch job entry points that run against a directory of recorded tables.

Recorded files and archives are first restored to a new working directory, so each job reads and
writes real files. Each function returns the job's stored output or report.
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.functions.messages import parse_object, get_declared_batch_size
from reelfeed.operators.envelopes import (
    BULK_ENVELOPE_SIZE,
    LIVE_ENVELOPE_SIZE,
    flatten,
    pack,
)
from reelfeed.operators.ordered import BLOCK, SERIAL, number_rows_in_blocks
from reelfeed.plans import archive_upkeep, catalog, history
from reelfeed.plans.full_run import run_all_stages
from reelfeed.plans.loading import LOADED, load_new_entries
from reelfeed.plans.publishing import publish
from reelfeed.schemas import (
    CATALOG_SCHEMA,
    KEY_COLUMN,
    RATING_FIELDS,
    RATING_RECORD,
    RATING_VALUES,
    RATINGS_FILE,
    SOURCE_COLUMN,
    TITLE_FIELDS,
    TITLES_FILE,
)
from reelfeed.sinks.documents import json_collection
from reelfeed.sources.archives import ArchiveFolder
from reelfeed.sources.dataset import load_table, load_tables
from reelfeed.sources.delivered import open_files, resolve_inputs
from reelfeed.sources.listings import join_listing, create_listing_df
from reelfeed.sources.replay import group_by_delivery
from reelfeed.sources.topics import FolderTopic
from reelfeed.workspace import Workspace

# Files passed to a run explicitly, in addition to the drop folder.
LISTED_FILES = ("fixes.txt", "extra.ratings.tsv", "old/title.ratings.tsv")

WEEK_STARTS = (date(2025, 3, 10), date(2025, 3, 17), date(2025, 3, 24))


def _lookup_by_file_no(values: Iterable[int]) -> Column:
    """Look up each row's value by ``file_no``, given one value per file."""
    return F.get(F.lit(list(values)).cast("array<int>"), F.col("file_no"))


def publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each delivery's files in envelopes of 1000 and return one row per record."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.topic("bulk_messages")
    publications = []
    for drop_folder, files in group_by_delivery(workspace.delivered_files()):
        run = publish(
            spark, topic, folder="", envelope_size=BULK_ENVELOPE_SIZE, base=drop_folder
        )
        publications.append(
            [(f, files[f.source].file_id) for f in run.files if f.records]
        )
    origins = [
        (f"{publication_no}/{file.source}", file_id, file.header.split("\t"))
        for publication_no, published_files in enumerate(filter(None, publications), 1)
        for file, file_id in published_files
    ]
    schema = "origin string, file_id bigint, names array<string>"
    return _explode_published_records(
        join_listing(_number_envelopes(topic.read()), origins, schema)
    )


def _number_envelopes(messages: DataFrame) -> DataFrame:
    """Assign each message of a folder topic a ``position`` within its publication and file."""
    source = F.get_json_object("payload", f"$.records[0].{SOURCE_COLUMN}")
    origin = F.concat_ws("/", FolderTopic.publication_number(), source)
    indexed = messages.select(
        origin, "partition_no", F.monotonically_increasing_id(), "payload"
    )
    return number_rows_in_blocks(
        indexed.toDF("origin", BLOCK, SERIAL, "payload"), ["origin"]
    )


def _explode_published_records(messages: DataFrame) -> DataFrame:
    envelope = parse_object(
        "payload", "batch_size int, records array<map<string, string>>"
    )
    record = F.col("record")
    return (
        messages.select("file_id", "names", "position", F.inline(F.array(envelope)))
        .select("*", F.posexplode("records").alias("index", "record"))
        .select(
            "file_id",
            F.col("position").alias("envelope_no"),
            (F.col("index") + 1).alias("record_no"),
            "batch_size",
            record[SOURCE_COLUMN].alias(SOURCE_COLUMN),
            F.transform("names", lambda name: record[name]).alias("field_values"),
        )
    )


def publish_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each delivery's records without envelopes and return the topic's messages."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.topic("bulk_messages")
    for drop_folder, _ in group_by_delivery(workspace.delivered_files()):
        publish(spark, topic, folder="", base=drop_folder)
    return (
        topic.read()
        .withColumn("record", F.from_json("payload", "map<string, string>"))
        .withColumn("fields", F.sort_array(F.map_entries("record")))
        .select(
            F.col("record")[SOURCE_COLUMN].alias(SOURCE_COLUMN),
            F.col("fields.key").alias("field_names"),
            F.col("fields.value").alias("field_values"),
            "payload",
        )
    )


def publish_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all delivered ratings to the live topic, one per envelope, and read them back."""
    workspace = Workspace(spark, data_dir)
    topic = workspace.topic("update_messages")
    for drop_folder, _ in group_by_delivery(
        workspace.delivered_files(F.col("file_path") == RATINGS_FILE)
    ):
        publish(
            spark,
            topic,
            [RATINGS_FILE],
            envelope_size=LIVE_ENVELOPE_SIZE,
            base=drop_folder,
        )
    messages = topic.read().select(
        get_declared_batch_size("payload").alias("batch_size"), "payload"
    )
    return flatten(messages, RATING_RECORD).drop("record_no")


def files_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the first title and ratings files, using the last ratings file as the feed."""
    workspace = Workspace(spark, data_dir)
    files = workspace.delivered_files(
        F.col("file_path").isin(TITLES_FILE, RATINGS_FILE)
    )
    title_paths, rating_paths = (
        [str(file.drop_folder / name) for file in files if file.file_path == name]
        for name in (TITLES_FILE, RATINGS_FILE)
    )
    target = workspace.output("catalog", CATALOG_SCHEMA)
    run_all_stages(
        spark,
        title_paths[:1] + rating_paths[:1],
        rating_paths[-1:],
        workspace.folder,
        target,
    )
    return target.read()


def envelope_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the title archive into a table of records."""
    workspace = Workspace(spark, data_dir)
    target = workspace.output("records")
    archive_upkeep.flatten_archive(workspace.archive("title_archive").folder, target)
    return target.read()


def pack_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the ratings dump into envelopes of ten records, grouped by source and in row order."""
    ratings = load_table(spark, data_dir, "ratings")
    return pack(ratings, F.struct(*RATING_RECORD), [SOURCE_COLUMN], ["row_no"])


def catalog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog by replaying the entire update log as a single batch."""
    target = Workspace(spark, data_dir).output("catalog", CATALOG_SCHEMA)
    tables = load_tables(spark, data_dir, "titles", "ratings", "rating_updates")
    catalog.rebuild_catalog(*tables, target)
    return target.read()


def catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested document per title to a JSON collection and return its contents."""
    collection = json_collection(spark, Workspace(spark, data_dir).folder / "documents")
    tables = load_tables(spark, data_dir, "titles", "ratings", "rating_updates")
    catalog.publish_documents(*tables, collection)
    return collection.read()


def catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings known as of the start of the log's second, third and fourth weeks."""
    tables = load_tables(spark, data_dir, "titles", "ratings", "rating_updates")
    return history.get_ratings_as_of(*tables, WEEK_STARTS)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table with one validity interval for each rating a title has had."""
    workspace = Workspace(spark, data_dir)
    return workspace.output("history").replace(
        history.build_rating_history(workspace.table("rating_updates"))
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the title archive and return each title's latest record with its new position."""
    workspace = Workspace(spark, data_dir)
    target = ArchiveFolder(spark, workspace.folder).of_file(TITLES_FILE)
    return (
        archive_upkeep.compact_archive(workspace.table("title_archive"), target)
        .select("*", F.posexplode("records").alias("index", "record"))
        .select(
            "record.*",
            "envelope_no",
            (F.col("index") + 1).alias("record_no"),
            "batch_size",
        )
    )


def archive_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the bulk topic's envelopes so that each record is archived under its own source."""
    workspace = Workspace(spark, data_dir)
    return archive_upkeep.reroute(
        workspace.table("bulk_messages"), ArchiveFolder(spark, workspace.folder)
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both archives from the bulk topic and report the keys that had missing records."""
    workspace = Workspace(spark, data_dir)
    messages = workspace.table("bulk_messages")
    reports = [
        archive_upkeep.backfill(
            messages, file_name, fields, workspace.archive(name)
        ).select(F.lit(name).alias("archive_table"), "*")
        for name, file_name, fields in (
            ("title_archive", TITLES_FILE, TITLE_FIELDS),
            ("rating_archive", RATINGS_FILE, RATING_FIELDS),
        )
    ]
    return reduce(DataFrame.union, reports)

"""End-to-end pipeline, from input files to the stored catalog."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from reelfeed.filesystem import Location
from reelfeed.operators.envelopes import BULK_ENVELOPE_SIZE, LIVE_ENVELOPE_SIZE
from reelfeed.plans.publishing import publish
from reelfeed.schemas import RATINGS_FILE, TITLES_FILE
from reelfeed.sinks.tables import Target
from reelfeed.sources.archives import ArchiveFolder
from reelfeed.sources.topics import FolderTopic
from reelfeed.streaming.archiver import archive_messages
from reelfeed.streaming.catalog import refresh_catalog
from reelfeed.streaming.runner import Schedule


def run_all_stages(
    spark: SparkSession,
    bulk_files: Iterable[str],
    feed_files: Iterable[str],
    work_dir: str | Location,
    target: Target,
) -> Location:
    """Publish and archive the title and baseline files, publish the feed, and build the catalog.

    The bulk files are identified by name: ``title.basics.tsv`` and ``title.ratings.tsv``. Stages
    run sequentially, so the catalog is never built from a partial archive. Topics, archives and
    checkpoints start empty in a new subdirectory of ``work_dir``, which is returned. If a file
    cannot be read, ``OSError`` is raised and the target is left unchanged.
    """
    run_dir = Location(spark, work_dir) / f"run-{uuid.uuid4().hex}"
    bulk_topic = FolderTopic(spark, run_dir / "bulk")
    live_topic = FolderTopic(spark, run_dir / "live")
    archives = ArchiveFolder(spark, run_dir / "archives")

    _publish_all(spark, bulk_topic, bulk_files, BULK_ENVELOPE_SIZE)
    archive_messages(bulk_topic.follow(), archives, Schedule.once(run_dir / "archiver"))
    _publish_all(spark, live_topic, feed_files, LIVE_ENVELOPE_SIZE)
    refresh_catalog(
        archives.of_file(TITLES_FILE).folder.make_folder(),
        archives.of_file(RATINGS_FILE).folder.make_folder(),
        live_topic.follow(),
        target,
        Schedule.once(run_dir / "refresh"),
    )
    return run_dir


def _publish_all(
    spark: SparkSession, topic: FolderTopic, files: Iterable[str], envelope_size: int
) -> None:
    if unreadable := publish(
        spark, topic, files, envelope_size=envelope_size
    ).unreadable:
        raise OSError(f"cannot read {', '.join(unreadable)}")

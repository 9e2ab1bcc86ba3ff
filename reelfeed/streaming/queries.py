"""Entry points that run the streaming jobs on a replay of recorded tables.

Each function replays all recorded data in a new working directory, runs its job until the input is
exhausted, and returns the job's output. If ``live`` is given, it consumes live streams instead and
reads only the static tables from ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.plans.archive_upkeep import get_latest_archived_records
from reelfeed.schemas import (
    CATALOG_SCHEMA,
    CATALOG_TITLE_FIELDS,
    KEY_COLUMN,
    RATING_VALUES,
)
from reelfeed.sinks.tables import Table
from reelfeed.sources.archives import ArchiveFolder
from reelfeed.streaming import updates, upserts
from reelfeed.streaming.archiver import archive_messages
from reelfeed.streaming.bursts import UpdateBursts
from reelfeed.streaming.catalog import RUN_LOG_SCHEMA, refresh_catalog
from reelfeed.streaming.hot_titles import HotTitles
from reelfeed.streaming.hourly import HourlyActivity
from reelfeed.streaming.matching import match_updates_with_titles
from reelfeed.streaming.scoreboard import GenreScoreboard
from reelfeed.streaming.trending import TrendingTitles
from reelfeed.workspace import Live, Workspace


def _refresh(workspace: Workspace, target: Table, **options) -> None:
    refresh_catalog(
        workspace.archive("title_archive").folder,
        workspace.archive("rating_archive").folder,
        workspace.stream("update_messages"),
        target,
        workspace.schedule(),
        **options,
    )


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return the catalog from the last micro-batch that had updates."""
    workspace = Workspace(spark, data_dir)
    catalog = workspace.output("catalog", CATALOG_SCHEMA)
    _refresh(workspace, catalog)
    return catalog.read()


def catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job in append mode and return the catalogs from all micro-batches."""
    workspace = Workspace(spark, data_dir)
    catalogs = workspace.output("catalogs", f"batch_no int, {CATALOG_SCHEMA}")
    _refresh(workspace, catalogs, append=True)
    return catalogs.read()


def catalog_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return its run log of input counts and catalog size per micro-batch."""
    workspace = Workspace(spark, data_dir)
    run_log = workspace.output("run_log", RUN_LOG_SCHEMA)
    _refresh(workspace, workspace.output("catalog"), run_log=run_log)
    return run_log.read()


def archive_stream(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Archive the bulk topic by source and return the lines of all archives."""
    workspace = Workspace(spark, data_dir, live)
    archives = ArchiveFolder(spark, workspace.folder / "archives")
    archive_messages(workspace.stream("bulk_messages"), archives, workspace.schedule())
    return archives.read()


def cast_update_fields(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Decode the live topic into a table of typed rating updates."""
    workspace = Workspace(spark, data_dir, live)
    path = workspace.folder / "updates"
    updates.store_decoded_updates(
        workspace.stream("update_messages"), path, workspace.schedule()
    )
    return spark.read.parquet(str(path))


def coalesce_overlay(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Return every streamed update with its missing values filled from the baseline."""
    workspace = Workspace(spark, data_dir, live)
    filled_updates = workspace.output("completed")
    updates.fill_updates_from_baseline(
        workspace.stream("rating_updates"),
        workspace.table("ratings"),
        filled_updates,
        workspace.schedule(),
    )
    return filled_updates.read()


def bare_message_recovery(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Wrap and republish updates that arrived without an envelope, and return them."""
    workspace = Workspace(spark, data_dir, live)
    recovery_log = workspace.output("recovered")
    updates.recover_bare_messages(
        workspace.stream("update_messages"),
        workspace.topic("update_messages"),
        recovery_log,
        workspace.schedule(),
    )
    return recovery_log.read()


def stream_validate_updates(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Return each update's validation verdict, combining the accepted and quarantine tables."""
    workspace = Workspace(spark, data_dir, live)
    accepted = workspace.output("accepted")
    quarantine = workspace.output("quarantine")
    updates.validate_updates(
        workspace.stream("rating_updates"),
        workspace.table("titles"),
        accepted,
        quarantine,
        workspace.schedule(),
    )
    verdict = F.lit(updates.ACCEPTED).alias("verdict")
    valid_updates = accepted.read().select(
        "update_id", KEY_COLUMN, verdict, *RATING_VALUES
    )
    invalid_updates = quarantine.read().select("update_id", KEY_COLUMN, "verdict")
    return valid_updates.unionByName(invalid_updates, allowMissingColumns=True)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Deduplicate the update stream and return the distinct updates."""
    workspace = Workspace(spark, data_dir, live)
    deduplicated = workspace.output("passed_on")
    updates.deduplicate_updates(
        workspace.stream("rating_updates"), deduplicated, workspace.schedule()
    )
    return deduplicated.read()


def catalog_cumulative(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Return a catalog with one row per title and all updates applied on top of the baseline."""
    workspace = Workspace(spark, data_dir, live)
    catalog = upserts.CumulativeCatalog(spark, workspace.folder / "catalog")
    catalog.follow(
        workspace.table("titles"),
        workspace.table("ratings"),
        workspace.stream("rating_updates"),
        workspace.schedule(),
    )
    return catalog.read()


def ratings_upsert(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Upsert the live topic into the ratings table and return the result."""
    workspace = Workspace(spark, data_dir, live)
    ratings = upserts.RatingsTable(spark, workspace.folder / "upserted")
    ratings.follow(
        workspace.table("ratings"),
        workspace.stream("update_messages"),
        workspace.schedule(),
    )
    return ratings.read()


def catalog_live_titles(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Return a catalog updated with titles from the bulk topic and ratings from the live topic."""
    workspace = Workspace(spark, data_dir, live)
    catalog = upserts.LiveCatalog(spark, workspace.folder / "catalog")
    catalog.follow(
        get_latest_archived_records(
            workspace.table("title_archive"), CATALOG_TITLE_FIELDS
        ),
        workspace.stream("bulk_messages"),
        workspace.stream("update_messages"),
        workspace.schedule(),
    )
    return catalog.read()


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Return feed activity metrics per hour and title type."""
    workspace = Workspace(spark, data_dir, live)
    activity = HourlyActivity(spark, workspace.folder / "activity")
    activity.follow(
        workspace.stream("rating_updates"),
        workspace.table("titles"),
        workspace.schedule(),
    )
    return activity.read()


def stream_trending_titles(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Return the ten most updated titles in each 24-hour sliding window."""
    workspace = Workspace(spark, data_dir, live)
    trending = TrendingTitles(spark, workspace.folder / "trending")
    trending.follow(
        workspace.stream("rating_updates"),
        workspace.table("titles"),
        workspace.schedule(),
    )
    return trending.read()


def stream_genre_scoreboard(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Return the mean rating per genre, using each title's latest rating."""
    workspace = Workspace(spark, data_dir, live)
    scoreboard = GenreScoreboard(spark, workspace.folder / "board")
    scoreboard.follow(
        workspace.stream("rating_updates"),
        workspace.table("titles"),
        workspace.table("ratings"),
        workspace.schedule(),
    )
    return scoreboard.read()


def approx_hot_titles(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Return the most updated titles (heavy hitters), estimated from a fixed-size summary."""
    workspace = Workspace(spark, data_dir, live)
    hot_titles = HotTitles(spark, workspace.folder / "summary")
    hot_titles.follow(workspace.stream("rating_updates"), workspace.schedule())
    return hot_titles.read()


def stream_update_bursts(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Return per-title sessions with at least five updates, using a 30-minute inactivity gap."""
    workspace = Workspace(spark, data_dir, live)
    bursts = UpdateBursts(spark, workspace.folder / "sessions")
    bursts.follow(workspace.stream("rating_updates"), workspace.schedule())
    return bursts.read()


def stream_title_update_join(
    spark: SparkSession, data_dir: str, live: Live | None = None
) -> DataFrame:
    """Join live updates to the title records published within 30 minutes of them."""
    workspace = Workspace(spark, data_dir, live)
    matches = workspace.output("matches")
    match_updates_with_titles(
        workspace.stream("update_messages"),
        workspace.stream("bulk_messages"),
        matches,
        workspace.schedule(),
    )
    return matches.read()

"""Rank the most updated titles in 24-hour windows that slide every six hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.operators.per_key import get_top_n_per_group
from reelfeed.operators.titles import get_latest_records
from reelfeed.schemas import KEY_COLUMN
from reelfeed.scratch import cached
from reelfeed.sinks.merged import MergedTable
from reelfeed.streaming.runner import MicroBatch, Schedule, for_each_change

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
TOP_N = 10

RANKING_SCHEMA = "window_start timestamp_ntz, place int, tconst string, primaryTitle string, updates bigint"


class TrendingTitles:
    """Top-N titles per window. Late updates still count toward their event-time windows."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self._lists = MergedTable(spark, path, RANKING_SCHEMA, _merge_rankings)

    def follow(self, updates: DataFrame, titles: DataFrame, schedule: Schedule) -> None:
        """Maintain the rankings incrementally from the update log stream.

        Counts never decrease, so a title can enter the top N only in a batch that changes its
        count. Each batch therefore ranks only those titles rather than every title in the window.
        """
        counts = (
            updates.dropna(subset=[KEY_COLUMN])
            .groupBy(F.window("sent_at", WINDOW_LENGTH, WINDOW_SLIDE), KEY_COLUMN)
            .agg(F.count("*").alias("updates"))
            .select(F.col("window.start").alias("window_start"), KEY_COLUMN, "updates")
        )

        def merge_batch(batch: MicroBatch) -> None:
            self._lists.merge(
                _rank(title_names.join(batch.rows, KEY_COLUMN)), batch.tag
            )

        with cached(get_latest_records(titles, "primaryTitle")) as title_names:
            for_each_change(counts, merge_batch, schedule)

    def read(self) -> DataFrame:
        """Return the current rankings for all windows."""
        return self._lists.read()


def _merge_rankings(lists: DataFrame) -> DataFrame:
    latest_counts = lists.groupBy("window_start", KEY_COLUMN).agg(
        F.max_by("primaryTitle", "updates").alias("primaryTitle"),
        F.max("updates").alias("updates"),
    )
    return _rank(latest_counts)


def _rank(counts: DataFrame) -> DataFrame:
    top_titles = get_top_n_per_group(
        counts, ["window_start"], [F.desc("updates"), KEY_COLUMN], TOP_N
    )
    return top_titles.select(
        "window_start", "place", KEY_COLUMN, "primaryTitle", "updates"
    )

"""Feed activity metrics per hour and title type. Late rows count toward their event-time hour."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.functions.numbers import valid_rating
from reelfeed.functions.times import time_bucket_start
from reelfeed.operators.per_key import sum_per_key
from reelfeed.operators.titles import get_latest_records
from reelfeed.schemas import KEY_COLUMN
from reelfeed.scratch import cached
from reelfeed.sinks.merged import MergedTable
from reelfeed.streaming.runner import MicroBatch, Schedule, for_each_change
from reelfeed.streaming.updates import is_first_seen, with_running_counts

GROUP_COLUMNS = ("hour_start", "titleType")
MEASURES = ("updates", "active_titles", "ratings", "rating_sum")
METRICS_SCHEMA = (
    "hour_start timestamp_ntz, titleType string, "
    "updates bigint, active_titles bigint, ratings bigint, rating_sum double"
)


class HourlyActivity:
    """Update count, distinct title count and mean rating per event-time hour and title type."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self._figures = MergedTable(spark, path, METRICS_SCHEMA, _sum_metrics)

    def follow(self, updates: DataFrame, titles: DataFrame, schedule: Schedule) -> None:
        """Maintain the metrics incrementally from the update log stream."""

        def merge_batch(batch: MicroBatch) -> None:
            # Pre-aggregate to one row per title and hour so that hot keys do not skew the join.
            per_title = _aggregate_per_title(batch.rows)
            self._figures.merge(
                _sum_metrics(per_title.join(title_types, KEY_COLUMN, "left")), batch.tag
            )

        with cached(get_latest_records(titles, "titleType")) as title_types:
            for_each_change(_compute_update_metrics(updates), merge_batch, schedule)

    def read(self) -> DataFrame:
        """Return the metrics for each hour and title type with at least one update."""
        mean_rating = F.try_divide("rating_sum", "ratings").alias("mean_rating")
        return self._figures.read().select(
            *GROUP_COLUMNS, "updates", "active_titles", mean_rating
        )


def _sum_metrics(figures: DataFrame) -> DataFrame:
    return sum_per_key(figures, GROUP_COLUMNS, MEASURES)


def _compute_update_metrics(updates: DataFrame) -> DataFrame:
    """Return each update's metric values, plus running counts per hour and title."""
    hourly_updates = updates.select(
        time_bucket_start(F.col("sent_at"), timedelta(hours=1)).alias("hour_start"),
        KEY_COLUMN,
        F.lit(1).alias("updates"),
        valid_rating().alias("rating"),
    )
    return with_running_counts(hourly_updates, ["hour_start", KEY_COLUMN])


def _aggregate_per_title(update_metrics: DataFrame) -> DataFrame:
    """Aggregate a batch's metrics per hour and title.

    A title counts as active only in the first batch that contains it for a given hour, which makes
    the distinct count additive across batches.
    """
    is_newly_active = is_first_seen() & F.col(KEY_COLUMN).isNotNull()
    return update_metrics.groupBy("hour_start", KEY_COLUMN).agg(
        F.sum("updates").alias("updates"),
        is_newly_active.cast("int").alias("active_titles"),
        F.count("rating").alias("ratings"),
        F.sum("rating").alias("rating_sum"),
    )

"""Detect update bursts by sessionizing each title's updates with an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.functions.numbers import valid_rating
from reelfeed.functions.times import time_bucket_index
from reelfeed.schemas import KEY_COLUMN
from reelfeed.sinks.merged import MergedTable
from reelfeed.streaming.runner import MicroBatch, Schedule, for_each_batch

SESSION_GAP = timedelta(minutes=30)
MIN_BURST_UPDATES = 5

SESSION_SCHEMA = (
    "tconst string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, updates bigint, "
    "low_rating double, high_rating double"
)


def _merge_sessions(pieces: DataFrame, session_key: Column) -> DataFrame:
    return (
        pieces.withColumn("session", session_key)
        .groupBy(KEY_COLUMN, "session")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("updates").alias("updates"),
            F.min("low_rating").alias("low_rating"),
            F.max("high_rating").alias("high_rating"),
        )
        .drop("session")
    )


def merge_sessions(pieces: DataFrame, quiet: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each title's partial sessions where the gap between them is at most ``quiet``.

    Partial sessions that start in the same time bucket of that width always belong to one session,
    so they are pre-aggregated before the shuffle. The remaining row count per title depends on its
    time span, not its update volume.
    """
    session_start = F.col("first_sent_at")
    window = Window.partitionBy(KEY_COLUMN).orderBy(session_start)
    max_prior_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        session_start > max_prior_end + F.lit(quiet), F.lit(True)
    )
    bucketed_df = _merge_sessions(
        pieces, time_bucket_index(session_start, quiet)
    ).withColumn("opens", is_new_session)
    return _merge_sessions(bucketed_df, F.count_if("opens").over(window))


class UpdateBursts:
    """Per-title session state. A late update can extend a session or merge two sessions."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self._sessions = MergedTable(spark, path, SESSION_SCHEMA, merge_sessions)

    def follow(self, updates_df: DataFrame, schedule: Schedule) -> None:
        """Sessionize each micro-batch of the update log and merge it into the stored sessions."""
        pieces = updates_df.dropna(subset=[KEY_COLUMN]).select(
            KEY_COLUMN,
            F.col("sent_at").alias("first_sent_at"),
            F.col("sent_at").alias("last_sent_at"),
            F.lit(1).alias("updates"),
            valid_rating().alias("low_rating"),
            valid_rating().alias("high_rating"),
        )

        def merge_batch(batch: MicroBatch) -> None:
            self._sessions.merge(merge_sessions(batch.rows), batch.tag)

        for_each_batch(pieces, merge_batch, schedule)

    def read(self, min_updates: int = MIN_BURST_UPDATES) -> DataFrame:
        """Return sessions with at least ``min_updates`` updates, including those still open."""
        return self._sessions.read().filter(F.col("updates") >= min_updates)

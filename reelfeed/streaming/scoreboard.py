"""Maintain the mean rating per genre, counting each title once with its latest rating."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.functions.numbers import valid_rating
from reelfeed.functions.text import genre_list
from reelfeed.operators.per_key import (
    greatest_per_key,
    build_ordered_struct,
    sum_per_key,
)
from reelfeed.operators.titles import get_latest_records
from reelfeed.schemas import KEY_COLUMN
from reelfeed.scratch import materialize
from reelfeed.sinks.merged import MergedTable
from reelfeed.sinks.tables import Table
from reelfeed.streaming.runner import MicroBatch, Schedule, for_each_batch

# Use a decimal so that adding and retracting ratings does not accumulate rounding error.
RATING_SUM_TYPE = "decimal(38, 20)"

MEASURES = ("rated_count", "live_count", "rating_sum")


class GenreScoreboard:
    """Table of per-genre rating aggregates, rewritten after each micro-batch."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self._board = Table(spark, path)

    def follow(
        self,
        updates: DataFrame,
        titles: DataFrame,
        ratings: DataFrame,
        schedule: Schedule,
    ) -> None:
        """Initialize the scoreboard from the baseline, then refresh it from the update log stream.

        Each batch affects only the titles that have a newer rating: the old rating is retracted
        from the aggregates and the new one is added.
        """
        get_latest = partial(greatest_per_key, key=KEY_COLUMN)
        rating_state = MergedTable(
            updates.sparkSession, schedule.kept("held"), None, get_latest, KEY_COLUMN
        )
        rating_state.start_with(_build_baseline(titles, ratings))
        if not self._board.exists():
            self._board.replace(
                _aggregate_by_genre(
                    _compute_genre_deltas(rating_state.table.read(), "rating", +1)
                )
            )

        def refresh_scoreboard(batch: MicroBatch) -> None:
            latest_updates = materialize(get_latest(batch.rows))
            matched = rating_state.read(among=latest_updates.select(KEY_COLUMN)).join(
                latest_updates, KEY_COLUMN
            )
            is_newer = F.col("rating").isNull() | (F.col("update") > F.col("rating"))
            updated = materialize(matched.filter(is_newer))
            deltas = _compute_genre_deltas(updated, "update", +1).union(
                _compute_genre_deltas(updated, "rating", -1)
            )
            self._board.rewrite(
                lambda existing: _aggregate_by_genre(
                    existing.select(*deltas.columns).union(deltas)
                ),
                batch.tag,
            )
            # Write the state last so that a retry of a failed batch still reads the old ratings.
            rating_state.merge(
                updated.select(KEY_COLUMN, "genres", F.col("update").alias("rating")),
                batch.tag,
            )

        update_struct = build_ordered_struct(
            valid_rating(), "sent_at", "update_id"
        ).alias("update")
        for_each_batch(
            updates.select(KEY_COLUMN, update_struct).dropna(),
            refresh_scoreboard,
            schedule,
        )

    def read(self) -> DataFrame:
        """Return each genre's rated title count, count rated by a live update, and mean rating."""
        return self._board.read().drop("rating_sum")


def _build_baseline(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each title's genres and baseline rating.

    The rating's ordering fields are null, so it sorts before every update.
    """
    null_sent_at = F.lit(None).cast("timestamp_ntz").alias("sent_at")
    rating = build_ordered_struct(
        valid_rating(), null_sent_at, F.lit(None).cast("bigint").alias("update_id")
    )
    return (
        get_latest_records(titles, "genres")
        .join(get_latest_records(ratings, "averageRating"), KEY_COLUMN, "left")
        .select(KEY_COLUMN, genre_list().alias("genres"), rating.alias("rating"))
    )


def _compute_genre_deltas(
    titles: DataFrame, rating_column: str, sign: int
) -> DataFrame:
    rating = F.col(rating_column)
    return titles.filter(rating.isNotNull()).select(
        F.explode("genres").alias("genre"),
        F.lit(sign).alias("rated_count"),
        (sign * rating["update_id"].isNotNull().cast("int")).alias("live_count"),
        (sign * rating["value"]).cast(RATING_SUM_TYPE).alias("rating_sum"),
    )


def _aggregate_by_genre(deltas: DataFrame) -> DataFrame:
    mean_rating = F.col("rating_sum").cast("double") / F.col("rated_count")
    return sum_per_key(deltas, ["genre"], MEASURES).withColumn(
        "mean_rating", mean_rating
    )

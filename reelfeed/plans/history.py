"""Rating history and point-in-time snapshots, derived from the feed log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.numbers import number, cast_rating_columns
from reelfeed.operators.ordered import (
    assign_range_blocks,
    with_max_before,
    with_min_after,
    with_sum_before,
)
from reelfeed.operators.per_key import build_ordered_struct
from reelfeed.operators.titles import get_latest_records
from reelfeed.schemas import KEY_COLUMN, RATING_VALUES
from reelfeed.scratch import materialize


def build_rating_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per rating change of a title, valid until the next.

    Ties on ``sent_at`` are resolved by the highest ``update_id``. A frequently updated title is
    split across many blocks, so no single task has to sort its entire history.
    """
    group_by, order_by = [KEY_COLUMN], ["sent_at"]
    deduplicated_df = (
        updates.withColumn("averageRating", number("averageRating"))
        .dropna(subset=[KEY_COLUMN, "averageRating"])
        .groupBy(KEY_COLUMN, "sent_at")
        .agg(F.max_by("averageRating", "update_id").alias("averageRating"))
    )
    timestamped_rating = F.struct("sent_at", "averageRating")
    lagged_df = with_max_before(
        assign_range_blocks(deduplicated_df, group_by, order_by),
        "previous",
        timestamped_rating,
        group_by,
        order_by,
    )
    is_unchanged = F.col("averageRating").eqNullSafe(F.col("previous.averageRating"))
    changes = materialize(lagged_df.filter(~is_unchanged).drop("previous"))

    changes = with_sum_before(changes, "earlier_versions", F.lit(1), group_by, order_by)
    changes = with_min_after(changes, "valid_to", F.col("sent_at"), group_by, order_by)
    return changes.select(
        KEY_COLUMN,
        (F.col("earlier_versions") + 1).alias("version_no"),
        "averageRating",
        F.col("sent_at").alias("valid_from"),
        "valid_to",
    )


def get_ratings_as_of(
    titles: DataFrame,
    ratings: DataFrame,
    updates: DataFrame,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Return each title's rating and votes as of the start of each given date.

    Only updates received before the date are included. One aggregation of the log covers all dates.
    """

    def build_snapshot(as_of_date: date) -> Column:
        is_received = F.col("received_at") < F.lit(as_of_date).cast("timestamp_ntz")
        latest_values = [
            F.max(
                build_ordered_struct(
                    F.when(is_received, F.col(name)), "sent_at", "update_id"
                )
            )["value"].alias(name)
            for name in RATING_VALUES
        ]
        return F.struct(F.count_if(is_received).alias("updates"), *latest_values)

    title_snapshots = (
        updates.filter(
            F.col("received_at") < F.lit(max(as_of_dates)).cast("timestamp_ntz")
        )
        .withColumns(cast_rating_columns())
        .groupBy(KEY_COLUMN)
        .agg(F.array(*map(build_snapshot, as_of_dates)).alias("known_per_day"))
    )
    snapshot = F.get("known_per_day", F.col("day_index"))
    return (
        get_latest_records(titles, "primaryTitle")
        .join(
            get_latest_records(ratings, *RATING_VALUES).withColumns(
                cast_rating_columns()
            ),
            KEY_COLUMN,
            "left",
        )
        .join(title_snapshots, KEY_COLUMN, "left")
        .select("*", F.posexplode(F.lit(list(as_of_dates))).alias("day_index", "as_of"))
        .select(
            "as_of",
            KEY_COLUMN,
            "primaryTitle",
            F.coalesce(snapshot["updates"], F.lit(0)).alias("known_updates"),
            *[F.coalesce(snapshot[name], name).alias(name) for name in RATING_VALUES],
        )
    )

"""Forecast each active title's vote total from the trend of its daily closing totals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.analytics.feed import get_daily_closing_votes
from reelfeed.functions.times import MICROSECOND, elapsed_units
from reelfeed.schemas import KEY_COLUMN

MIN_HISTORY_DAYS = 5

# Number of most recent daily closes to extrapolate the trend from.
ANCHOR_DAYS = 3


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    count = F.size(values)
    lower = ((count - 1) / 2).cast("int")
    upper = (count / 2).cast("int")
    return (F.get(sorted_values, lower) + F.get(sorted_values, upper)) / 2


def forecast_votes(
    updates: DataFrame, start_date: date, days_ahead: int = 7
) -> DataFrame:
    """Forecast each title's vote total at the end of the ``days_ahead`` days from ``start_date``.

    The forecast only uses updates sent before ``start_date``; ``actual_votes`` is included for
    evaluation. The slope is the median over pairs of daily closes half the history apart, which
    makes it robust to a mistyped total. Each title's history has one point per day, regardless of
    its update count.
    """
    horizon = start_date + timedelta(days=days_ahead)
    micros_left = elapsed_units(
        F.col("sent_at"), F.lit(horizon).cast("timestamp_ntz"), MICROSECOND
    )
    days_left = micros_left / (timedelta(days=1) / MICROSECOND)
    votes = F.col("closing_votes")
    daily_close = F.struct(
        "sent_date", days_left.alias("days_left"), votes.alias("votes")
    )
    in_history = F.col("sent_date") < start_date
    on_last_day = F.col("sent_date") == horizon - timedelta(days=1)
    title_history = (
        get_daily_closing_votes(updates, min_votes=1)
        .groupBy(KEY_COLUMN)
        .agg(
            F.sort_array(F.collect_list(F.when(in_history, daily_close))).alias(
                "closes"
            ),
            F.max(F.when(on_last_day, votes)).alias("actual_votes"),
        )
        .filter(F.size("closes") >= MIN_HISTORY_DAYS)
    )

    pair_count = F.ceil(F.size("closes") / 2).cast("int")
    slopes = F.zip_with(
        F.slice("closes", 1, pair_count),
        F.slice("closes", -pair_count, pair_count),
        lambda start, end: (end.votes - start.votes)
        / (start.days_left - end.days_left),
    )
    projections = F.transform(
        F.slice("closes", -ANCHOR_DAYS, ANCHOR_DAYS),
        lambda anchor: anchor.votes + F.col("votes_per_day") * anchor.days_left,
    )
    return title_history.withColumn("votes_per_day", _median(slopes)).select(
        KEY_COLUMN,
        F.element_at("closes", -1)["votes"].alias("last_votes"),
        F.greatest(_median(projections), F.lit(0.0)).alias("forecast_votes"),
        "actual_votes",
    )

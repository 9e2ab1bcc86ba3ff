"""Daily metrics computed from the rating feed log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfeed.functions.numbers import whole_number
from reelfeed.functions.times import elapsed_units
from reelfeed.operators.per_key import get_last_per_key
from reelfeed.schemas import KEY_COLUMN

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def get_daily_closing_votes(updates: DataFrame, min_votes: int) -> DataFrame:
    """Return the latest vote total per title and day, ignoring totals below ``min_votes``."""
    vote_totals = updates.select(
        KEY_COLUMN,
        F.col("sent_at").cast("date").alias("sent_date"),
        "sent_at",
        "update_id",
        whole_number("numVotes").alias("closing_votes"),
    ).filter(F.col(KEY_COLUMN).isNotNull() & (F.col("closing_votes") >= min_votes))
    return get_last_per_key(
        vote_totals, [KEY_COLUMN, "sent_date"], ["sent_at", "update_id"]
    )


def compute_daily_vote_gains(updates: DataFrame) -> DataFrame:
    """Compute each title's daily closing votes and the change since its previous active day."""
    title_window = Window.partitionBy(KEY_COLUMN).orderBy("sent_date")
    return get_daily_closing_votes(updates, min_votes=0).select(
        KEY_COLUMN,
        "sent_date",
        "closing_votes",
        (F.col("closing_votes") - F.lag("closing_votes").over(title_window)).alias(
            "gain"
        ),
        F.datediff("sent_date", F.lag("sent_date").over(title_window)).alias(
            "days_since"
        ),
    )


def active_titles(updates: DataFrame) -> DataFrame:
    """Estimate the number of distinct titles updated per day and trailing week.

    Only one HyperLogLog sketch per day and partition is shuffled. Weekly estimates use the union of
    the daily sketches.
    """
    # Hash the key because the sketch would otherwise ignore empty strings.
    hashed_key = F.when(F.col(KEY_COLUMN).isNotNull(), F.xxhash64(KEY_COLUMN))
    is_same_day = F.col("days_later") == 0
    return (
        updates.groupBy(F.col("sent_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("updates"),
            F.hll_sketch_agg(hashed_key, SKETCH_BITS).alias("sketch"),
        )
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "days_later").alias("sent_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("updates"))).alias("updates"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "titles_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("titles_week"),
        )
        .dropna(subset=["updates"])
    )


def compute_delay_quantiles(updates: DataFrame) -> DataFrame:
    """Compute the maximum and approximate quantiles of delivery delay per source and arrival date."""
    delay_ms = elapsed_units(
        F.col("sent_at"), F.col("received_at"), timedelta(milliseconds=1)
    )
    quantiles = F.percentile_approx(
        delay_ms, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    received_date = F.col("received_at").cast("date").alias("received_date")
    return updates.groupBy("source_file", received_date).agg(
        F.count("*").alias("updates"),
        F.max(delay_ms).alias("max_ms"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
    )

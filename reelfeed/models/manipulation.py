"""Score titles for coordinated vote manipulation.

Three signals are computed per title, after deduplicating resent updates:

* ``burst``: the largest excess of hourly updates over the count expected from the title's total
  and the feed's hourly distribution;
* ``swing``: the largest rating change between consecutive active days, or from the baseline;
* ``growth``: the highest daily growth rate of votes above their previous peak.

Each signal is then standardised against titles of the same type and order of magnitude of votes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfeed.functions.numbers import valid_rating, whole_number
from reelfeed.functions.times import time_bucket_index
from reelfeed.operators.joins import composite_key, join_lookup, with_group_totals
from reelfeed.operators.titles import join_titles_with_ratings
from reelfeed.schemas import KEY_COLUMN, RATING_RECORD
from reelfeed.scratch import materialize

SIGNALS = ("burst", "swing", "growth")

# A day with n updates is weighted by n / (n + this), so a single outlier does not count as a swing.
SMOOTHING_UPDATES = 3

# Added to both vote totals to damp the growth ratio of small counts, such as 2 to 6 votes.
SMOOTHING_VOTES = 50

# Pseudo-count of peers used to shrink each peer group's moments towards the catalog-wide moments.
CATALOG_PEERS = 30

# Variance floor that keeps z-scores finite when all titles have the same value.
MIN_VARIANCE = 1e-12


def compute_manipulation_scores(
    updates: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row per updated title with its signals, peer-group z-scores and overall ``score``.

    The score is the sum of ``log1p(z)`` over the positive z-scores, so three anomalous signals
    together outrank a single extreme one. ``main_sign`` is the signal with the highest z-score, or
    null if no z-score is positive.
    """
    title_baselines = join_titles_with_ratings(
        titles, ratings, "primaryTitle", "titleType"
    )
    signals = materialize(
        _compute_signals(
            _aggregate_daily_activity(updates).join(title_baselines, KEY_COLUMN)
        )
        .withColumn("magnitude", F.floor(F.log10("votes")))
        .withColumn("peer_group", composite_key("titleType", "magnitude"))
    )
    z_columns = [f"{signal}_z" for signal in SIGNALS]
    top_signal = F.greatest(
        *[
            F.struct(F.col(f"{signal}_z").alias("z"), F.lit(signal).alias("sign"))
            for signal in SIGNALS
        ]
    )
    return _with_z_scores(signals).select(
        KEY_COLUMN,
        "primaryTitle",
        "titleType",
        "updates",
        "peers",
        *SIGNALS,
        *z_columns,
        sum(F.log1p(F.greatest(name, F.lit(0.0))) for name in z_columns).alias("score"),
        F.when(top_signal["z"] > 0, top_signal["sign"]).alias("main_sign"),
    )


def _with_z_scores(signals: DataFrame) -> DataFrame:
    """Standardise each signal using the smoothed mean and variance of its peer group."""
    power_sums = [
        F.sum(F.pow(signal, n)).alias(f"{signal}_{n}")
        for signal in SIGNALS
        for n in (1, 2)
    ]
    catalog_stats = signals.agg(F.count("*").alias("peers"), *power_sums).first()
    group_stats = signals.groupBy("peer_group").agg(
        F.count("*").alias("peers"), *power_sums
    )

    def smoothed_moment(signal: str, power: int) -> Column:
        name = f"{signal}_{power}"
        catalog_moment = (
            catalog_stats[name] / catalog_stats["peers"]
            if catalog_stats["peers"]
            else 0.0
        )
        return (F.col(name) + CATALOG_PEERS * catalog_moment) / (
            F.col("peers") + CATALOG_PEERS
        )

    def z_score(signal: str) -> Column:
        mean = smoothed_moment(signal, 1)
        variance = F.greatest(
            smoothed_moment(signal, 2) - mean * mean, F.lit(MIN_VARIANCE)
        )
        return (F.col(signal) - mean) / F.sqrt(variance)

    z_scores = {f"{signal}_z": z_score(signal) for signal in SIGNALS}
    return join_lookup(signals, group_stats, "peer_group").withColumns(z_scores)


def _aggregate_daily_activity(updates: DataFrame) -> DataFrame:
    """Aggregate updates per title and hour, then roll up to one row per title and active day."""
    votes = whole_number("numVotes")
    hourly = (
        updates.dropna(subset=[KEY_COLUMN])
        .select(*RATING_RECORD, "sent_at")
        .distinct()
        .groupBy(
            KEY_COLUMN,
            time_bucket_index(F.col("sent_at"), timedelta(hours=1)).alias("hour"),
        )
        .agg(
            F.count("*").alias("updates"),
            F.avg(valid_rating()).alias("rating"),
            F.avg(F.when(votes > 0, votes)).alias("votes"),
        )
    )
    hourly = with_group_totals(hourly, "hour", F.sum("updates").alias("in_feed"))
    hour_share = F.col("in_feed") / hourly.agg(F.sum("updates")).scalar()
    expected = F.sum("updates").over(Window.partitionBy(KEY_COLUMN)) * F.col(
        "hour_share"
    )
    # The square-root transform makes a Poisson count's variance roughly independent of its mean.
    excess = 2 * (F.sqrt(F.col("updates") + 1) - F.sqrt(expected + 1))
    return (
        hourly.withColumn("hour_share", hour_share)
        .withColumn("excess", excess)
        .groupBy(KEY_COLUMN, F.floor(F.col("hour") / 24).alias("day"))
        .agg(
            F.sum("updates").alias("updates"),
            F.max("excess").alias("excess"),
            F.median("rating").alias("rating"),
            F.median("votes").alias("votes"),
        )
    )


def _compute_signals(daily_activity: DataFrame) -> DataFrame:
    title_window = Window.partitionBy(KEY_COLUMN).orderBy("day")
    preceding_window = title_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_rating = F.coalesce(
        F.last("rating", ignorenulls=True).over(preceding_window), "averageRating"
    )
    peak_votes = F.greatest(F.max("votes").over(preceding_window), "numVotes")
    weight = F.col("updates") / (F.col("updates") + SMOOTHING_UPDATES)
    log_growth = F.ln(
        (F.col("votes") + SMOOTHING_VOTES) / (peak_votes + SMOOTHING_VOTES)
    )
    daily_signals = {
        "burst": F.col("excess"),
        "swing": weight * F.abs(F.col("rating") - previous_rating),
        "growth": weight
        * log_growth
        / (F.col("day") - F.lag("day").over(title_window)),
    }
    return (
        daily_activity.withColumns(daily_signals)
        .groupBy(KEY_COLUMN, "primaryTitle", "titleType")
        .agg(
            F.sum("updates").alias("updates"),
            F.coalesce(F.max("numVotes"), F.min("votes")).alias("votes"),
            *[
                F.greatest(F.max(signal), F.lit(0.0)).alias(signal)
                for signal in SIGNALS
            ],
        )
    )

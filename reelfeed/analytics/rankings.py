"""Top titles by rating, vote count and rating change, plus per-title ranks and percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.functions.numbers import (
    RATING_DECIMAL_TYPE,
    decade,
    parse_start_year,
    valid_rating,
)
from reelfeed.functions.text import genre_list
from reelfeed.operators.joins import (
    composite_key,
    join_null_safe,
    join_lookup,
    with_group_totals,
)
from reelfeed.operators.ordered import BLOCK, with_sum_before
from reelfeed.operators.per_key import get_last_per_key, get_top_n_per_group
from reelfeed.operators.titles import get_latest_records, get_rated_titles
from reelfeed.schemas import KEY_COLUMN, RATING_VALUES
from reelfeed.scratch import materialize

# Weight, in votes, of the prior (the title type's mean rating) in the Bayesian average.
PRIOR_VOTES = 1000

# Vote counts have at most nine digits, so this bounds both the block size and the number of blocks.
VOTES_PER_BLOCK = 1 << 15


def rank_top_rated_by_type(
    titles: DataFrame, ratings: DataFrame, top_n: int = 250
) -> DataFrame:
    """Return the top titles of each type by Bayesian average rating.

    ``score`` shrinks ratings with few votes toward the mean rating of the title's type.
    """
    rated_titles = get_rated_titles(titles, ratings, "titleType", "primaryTitle")
    rated_titles = with_group_totals(
        rated_titles.withColumn("type_key", composite_key("titleType")),
        "type_key",
        F.avg("averageRating").alias("type_mean"),
    )
    votes = F.col("numVotes")
    weighted_sum = votes * F.col("averageRating") + PRIOR_VOTES * F.col("type_mean")
    scored_titles = rated_titles.withColumn(
        "score", weighted_sum / (votes + PRIOR_VOTES)
    )
    # Round so that scores differing only by floating-point error are treated as ties.
    sort_order = [F.round("score", 12).desc(), votes.desc(), KEY_COLUMN]
    top_titles = get_top_n_per_group(scored_titles, ["titleType"], sort_order, top_n)
    return top_titles.select(
        "titleType", "place", KEY_COLUMN, "primaryTitle", *RATING_VALUES, "score"
    )


def rank_most_voted(
    titles: DataFrame, ratings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top titles by vote count for each genre and decade."""
    genre_titles = (
        get_rated_titles(titles, ratings, "primaryTitle", "startYear", "genres")
        .withColumn("decade", decade(parse_start_year()))
        .dropna(subset=["decade"])
        .withColumn("genre", F.explode(genre_list()))
    )
    sort_order = [F.desc("numVotes"), F.desc("averageRating"), KEY_COLUMN]
    top_titles = get_top_n_per_group(
        genre_titles, ["genre", "decade"], sort_order, top_n
    )
    return top_titles.select(
        "genre", "decade", "place", KEY_COLUMN, "primaryTitle", *RATING_VALUES
    )


def compute_title_rankings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each rated title's rank by votes and the fraction of same-type titles rated lower.

    Both metrics are derived from histograms of the distinct values, which avoids sorting the titles.
    """
    rated_titles = materialize(get_rated_titles(titles, ratings, "titleType"))
    count = F.col("count")
    bin_key = composite_key("titleType", "averageRating").alias("bar")

    vote_bins = (
        rated_titles.groupBy("numVotes")
        .count()
        .withColumn("falling", -F.col("numVotes"))
    )
    vote_bins = vote_bins.withColumn(BLOCK, F.floor(F.col("falling") / VOTES_PER_BLOCK))
    vote_ranks = with_sum_before(vote_bins, "ahead", count, [], ["falling"]).select(
        "numVotes", (F.col("ahead") + 1).alias("votes_rank")
    )

    rating_bins = rated_titles.groupBy("titleType", "averageRating").count()
    type_counts = rating_bins.groupBy("titleType").agg(F.sum(count).alias("type_size"))
    rating_bins = rating_bins.withColumn(BLOCK, F.floor(F.col("averageRating") * 1000))
    rating_bins = with_sum_before(
        rating_bins, "lower", count, ["titleType"], ["averageRating"]
    )
    percentiles = join_null_safe(rating_bins, type_counts, ["titleType"]).select(
        bin_key, (F.col("lower") / F.col("type_size")).alias("better_than")
    )

    ranked_titles = join_lookup(rated_titles, vote_ranks, "numVotes").select(
        "*", bin_key
    )
    return join_lookup(ranked_titles, percentiles, "bar").select(
        KEY_COLUMN, "titleType", *RATING_VALUES, "votes_rank", "better_than"
    )


def find_biggest_movers(
    titles: DataFrame, ratings: DataFrame, updates: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the titles whose rating rose or fell the most from the baseline to the latest update."""
    rating_text = valid_rating(as_type="string")
    baseline = get_latest_records(ratings, "averageRating").select(
        KEY_COLUMN, rating_text.alias("old_rating")
    )
    valid_updates = updates.select(
        KEY_COLUMN, "sent_at", "update_id", rating_text.alias("new_rating")
    ).dropna()
    delta = F.col("new_rating").cast(RATING_DECIMAL_TYPE) - F.col("old_rating").cast(
        RATING_DECIMAL_TYPE
    )
    rating_changes = (
        get_latest_records(titles, "primaryTitle")
        .join(baseline, KEY_COLUMN)
        .join(
            get_last_per_key(valid_updates, [KEY_COLUMN], ["sent_at", "update_id"]),
            KEY_COLUMN,
        )
        .withColumn("delta", delta)
        .filter(F.col("delta") != 0)
        .withColumn("direction", F.when(F.col("delta") > 0, "up").otherwise("down"))
    )
    return get_top_n_per_group(
        rating_changes, ["direction"], [F.abs("delta").desc(), KEY_COLUMN], top_n
    ).select(
        "direction",
        "place",
        KEY_COLUMN,
        "primaryTitle",
        *[F.col(name).cast("double") for name in ("old_rating", "new_rating", "delta")],
    )

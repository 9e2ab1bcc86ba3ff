import math
import random
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfeed.models import queries
from reelfeed.models.effects import compute_adjusted_ratings
from reelfeed.models.features import is_held_out_key
from reelfeed.models.forecast import forecast_votes
from reelfeed.models.genres import suggest_genres
from reelfeed.models.manipulation import compute_manipulation_scores
from reelfeed.models.ratings import predict_ratings
from reelfeed.models.segments import segment_titles
from reelfeed.sources.dataset import load_table, load_tables
from tests.support import (
    at,
    rating,
    collect_sorted_rows,
    table,
    title,
    query_record_views,
)

ALL_TITLES_FROM_CLAUSE = "FROM current_titles LEFT JOIN usable_ratings USING (tconst)"
RATED_TITLES_FROM_CLAUSE = f"{ALL_TITLES_FROM_CLAUSE} WHERE rating IS NOT NULL"
MINUTES_PER_DAY = 24 * 60


def is_held_out(row: dict) -> bool:
    return row["tconst"].endswith(("0", "5"))


def compute_reference_effects(titles: list[dict]) -> dict[tuple, float]:
    mean = fmean(row["rating"] for row in titles)
    factors = ("titleType", "decade", "genres")
    levels = [
        [(f, None if row[f] is None else str(row[f])) for f in factors]
        for row in titles
    ]
    counts = Counter(level for row_levels in levels for level in row_levels)
    effects = dict.fromkeys(counts, 0.0)
    for index in [0, 1, 2] * 10:
        residual_sums = defaultdict(float)
        for row, row_levels in zip(titles, levels, strict=True):
            other_effects = sum(
                effects[level] for level in row_levels if level != row_levels[index]
            )
            residual_sums[row_levels[index]] += row["rating"] - mean - other_effects
        effects |= {
            level: total / (counts[level] + 10)
            for level, total in residual_sums.items()
        }
    return {(*level, counts[level]): mean + effect for level, effect in effects.items()}


@pytest.mark.parametrize(
    "tables, may_broadcast",
    [("data_dir", True), ("awkward_dir", True), ("awkward_dir", False)],
)
def test_rating_effects_match_reference(
    spark, request, monkeypatch, tables, may_broadcast
):
    dataset_dir = request.getfixturevalue(tables)
    if not may_broadcast:
        monkeypatch.setattr("reelfeed.operators.joins.MAX_BROADCAST_BYTES", -1)
    adjusted_df = compute_adjusted_ratings(
        *load_tables(spark, dataset_dir, "titles", "ratings")
    )
    expected = compute_reference_effects(
        query_record_views(dataset_dir, RATED_TITLES_FROM_CLAUSE)
    )
    assert {
        row[:3]: row[3] for row in collect_sorted_rows(adjusted_df)
    } == pytest.approx(expected, rel=1e-10)


def test_predicted_ratings_beat_mean_baseline_on_held_out_titles(spark, data_dir):
    rated_titles = query_record_views(data_dir, RATED_TITLES_FROM_CLAUSE)
    train_mean = fmean(row["rating"] for row in rated_titles if not is_held_out(row))
    held_out = queries.predict_missing_ratings(spark, data_dir).dropna().collect()
    mse = fmean((row.predicted_rating - row.actual_rating) ** 2 for row in held_out)
    assert len(held_out) >= 200
    assert (
        math.sqrt(
            mse / fmean((train_mean - row.actual_rating) ** 2 for row in held_out)
        )
        <= 0.8
    )


def test_rating_model_learns_from_high_cardinality_genres_and_long_runtimes(spark):
    row_id = F.col("id")
    genre = F.floor(row_id / 5)
    has_long_runtime = row_id % 7 == 0
    score = 1 + F.pmod(F.xxhash64(genre), F.lit(8)) + 2 * has_long_runtime.cast("int")
    df = spark.range(30_000).select(
        F.concat(F.lit("t"), row_id).alias("tconst"),
        row_id.alias("row_no"),
        F.concat(F.lit("genre "), genre).alias("genres"),
        F.when(has_long_runtime, "900").alias("runtimeMinutes"),
        score.cast("string").alias("averageRating"),
        *(
            F.lit("1").alias(name)
            for name in ("numVotes", "titleType", "isAdult", "startYear")
        ),
    )
    rmse = F.sqrt(F.avg((F.col("predicted_rating") - F.col("actual_rating")) ** 2))
    assert (
        predict_ratings(df, df).agg(rmse / F.stddev("actual_rating")).first()[0] <= 0.5
    )


def test_predicts_in_range_rating_for_every_non_training_title(spark, any_dir):
    titles = query_record_views(any_dir, ALL_TITLES_FROM_CLAUSE)
    predictions = collect_sorted_rows(queries.predict_missing_ratings(spark, any_dir))
    assert [row[:2] for row in predictions] == sorted(
        (row["tconst"], row["rating"])
        for row in titles
        if not row["rating"] or is_held_out(row)
    )
    assert all(1 <= predicted_rating <= 10 for _, _, predicted_rating in predictions)


def test_held_out_ratings_do_not_affect_predictions(spark, data_dir):
    titles_df, ratings_df = load_tables(spark, data_dir, "titles", "ratings")
    with_held_out, without_held_out = (
        dict(
            collect_sorted_rows(
                predict_ratings(titles_df, df), "tconst", "predicted_rating"
            )
        )
        for df in (ratings_df, ratings_df.filter(~is_held_out_key()))
    )
    assert without_held_out == pytest.approx(with_held_out)


@pytest.mark.parametrize(
    "training, expected", [([], 5.5), ([rating("t1", "7", "9")], 7.0)]
)
def test_predicts_ratings_with_empty_or_single_row_training_set(
    spark, training, expected
):
    titles_df = table(spark, "titles", [title("t1"), {"tconst": "t2"}])
    predictions_df = predict_ratings(titles_df, table(spark, "ratings", training))
    assert collect_sorted_rows(predictions_df)[-1] == (
        "t2",
        None,
        pytest.approx(expected),
    )


def test_suggested_genres_beat_majority_baseline_on_held_out_titles(spark, data_dir):
    genres = {
        row["tconst"]: row["genre_list"]
        for row in query_record_views(data_dir, ALL_TITLES_FROM_CLAUSE)
    }
    held_out = (
        queries.predict_missing_genres(spark, data_dir).filter("held_out").collect()
    )
    hits = sum(row.predicted_genre in genres[row.tconst] for row in held_out)
    baseline_hits = max(
        Counter(g for row in held_out for g in genres[row.tconst]).values()
    )
    assert len(held_out) >= 400
    assert (hits - baseline_hits) / len(held_out) >= 0.25


def test_every_non_training_title_gets_genre_seen_in_training(spark, any_dir):
    titles = query_record_views(any_dir, ALL_TITLES_FROM_CLAUSE)
    train_genres = {
        genre for row in titles if not is_held_out(row) for genre in row["genre_list"]
    }
    to_predict = [row for row in titles if is_held_out(row) or not row["genre_list"]]
    suggestions = collect_sorted_rows(queries.predict_missing_genres(spark, any_dir))
    assert [r[:2] for r in suggestions] == sorted(
        (r["tconst"], bool(r["genre_list"])) for r in to_predict
    )
    assert {genre for _, _, genre in suggestions} <= train_genres


def test_held_out_genres_do_not_affect_suggestions(spark, data_dir):
    titles_df = load_table(spark, data_dir, "titles")
    masked_df = titles_df.withColumn(
        "genres", F.when(~is_held_out_key(), F.col("genres"))
    )
    columns = ("tconst", "predicted_genre")
    assert collect_sorted_rows(
        suggest_genres(masked_df), *columns
    ) == collect_sorted_rows(suggest_genres(titles_df), *columns)


def test_no_genre_is_suggested_without_training_data(spark):
    titles_df = table(spark, "titles", [title("t1"), title("t5", genres="Drama")])
    assert collect_sorted_rows(suggest_genres(titles_df)) == [
        ("t1", False, None),
        ("t5", True, None),
    ]


def test_segments_have_low_inertia_and_correct_centroid_distances(spark, any_dir):
    titles = query_record_views(
        any_dir,
        f"{RATED_TITLES_FROM_CLAUSE} AND first_year BETWEEN 1870 AND 2100 AND runtime > 0",
    )
    titles.sort(key=lambda row: row["tconst"])
    features = np.array(
        [[t["rating"], t["votes"], t["first_year"], t["runtime"]] for t in titles]
    )
    features[:, 1::2] = np.log(features[:, 1::2])
    non_constant = features[:, np.ptp(features, axis=0) > 0]
    features = (non_constant - non_constant.mean(axis=0)) / non_constant.std(axis=0)

    keys, segments, distances = zip(
        *collect_sorted_rows(queries.title_segments(spark, any_dir)), strict=True
    )

    segment_ids, labels = np.unique(segments, return_inverse=True)
    centroids = np.array(
        [
            features[np.array(segments) == segment].mean(axis=0)
            for segment in segment_ids
        ]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert list(keys) == [row["tconst"] for row in titles]
    assert set(segments) <= set(range(8))
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels]
    )
    assert np.square(distances).sum() <= 0.45 * np.square(features).sum()
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("count", [1, 30])
def test_identical_titles_have_zero_centroid_distance(spark, count):
    keys = [f"t{i}" for i in range(count)]
    titles_df = table(
        spark, "titles", [title(k, startYear="1999", runtimeMinutes="90") for k in keys]
    )
    ratings_df = table(spark, "ratings", [rating(key, "7.1", "33") for key in keys])
    assert (
        collect_sorted_rows(segment_titles(titles_df, ratings_df), "distance")
        == [(0.0,)] * count
    )


def test_forecast_beats_last_value_baseline(spark, data_dir):
    forecasts = queries.vote_forecast(spark, data_dir).dropna().collect()
    median_error = median(
        abs(row.forecast_votes - row.actual_votes) for row in forecasts
    )
    assert len(forecasts) >= 100
    assert median_error <= 0.25 * median(
        abs(row.last_votes - row.actual_votes) for row in forecasts
    )


def test_forecasts_every_title_with_five_days_of_history(spark, data_dir):
    expected = query_record_views(
        data_dir,
        """SELECT tconst,
            last(votes ORDER BY sent_at, update_id) FILTER (sent_at < '2025-03-24') AS known,
            last(votes ORDER BY sent_at, update_id) FILTER (sent_at::DATE = '2025-03-30') AS final
        FROM logged_updates WHERE tconst IS NOT NULL AND votes > 0 GROUP BY tconst
        HAVING count(DISTINCT sent_at::DATE) FILTER (sent_at < '2025-03-24') >= 5""",
    )
    forecasts_df = queries.vote_forecast(spark, data_dir)
    assert collect_sorted_rows(forecasts_df.drop("forecast_votes")) == sorted(
        tuple(r.values()) for r in expected
    )
    assert all(
        0 <= votes < math.inf
        for (votes,) in collect_sorted_rows(forecasts_df, "forecast_votes")
    )


def test_forecast_ignores_outliers_and_updates_after_cutoff(spark):
    vote_totals = {
        "steady": [100, 110, 120, 130, 140, 150, 160, 17, 999_999],
        "falling": [50, 40, 30, 20, 10],
        "too short": [1, 2, 3, 0, "\\N", 4],
    }
    updates = [
        rating(key, None, str(votes)) | {"sent_at": at(day * MINUTES_PER_DAY)}
        for key, series in vote_totals.items()
        for day, votes in enumerate(series)
    ]
    forecasts_df = forecast_votes(
        table(spark, "rating_updates", updates), date(2025, 3, 11), 2
    )
    assert collect_sorted_rows(forecasts_df) == [
        ("falling", 10, 0.0, None),
        ("steady", 17, 200.0, None),
    ]


def test_coordinated_voting_scores_higher_than_popularity_duplicates_and_outliers(
    spark,
):
    rng = random.Random(6)

    def make_update(
        key: str, minute: float, score: float = 7.0, extra_votes: int = 0
    ) -> dict:
        score += rng.choice([-0.1, 0, 0.1])
        votes = 1000 + int(minute / 200) + extra_votes
        return rating(key, f"{score:.1f}", str(votes)) | {"sent_at": at(minute)}

    keys = [f"t{i}" for i in range(80)] + ["pushed", "popular", "resent", "slipped"]
    updates = [
        make_update(key, rng.uniform(0, 10 * MINUTES_PER_DAY))
        for key in keys
        for _ in range(30)
    ]
    updates += [
        make_update("pushed", 10 * MINUTES_PER_DAY + n, 9.0, 400 + 10 * n)
        for n in range(40)
    ]
    updates += [
        make_update("popular", rng.uniform(0, 10 * MINUTES_PER_DAY))
        for _ in range(1500)
    ]
    updates += [make_update("resent", 5 * MINUTES_PER_DAY)] * 200 + [
        make_update("slipped", 5 * MINUTES_PER_DAY, 1.2, 10**6)
    ]

    scores = compute_manipulation_scores(
        table(
            spark,
            "rating_updates",
            [*updates, make_update("unknown", 0), make_update(None, 0)],
        ),
        table(spark, "titles", [title(key) for key in keys]),
        table(spark, "ratings", [rating(key, "7.0", "1000") for key in keys]),
    ).collect()

    first, second, *_ = sorted(scores, key=lambda row: -row.score)
    assert sorted(row.tconst for row in scores) == sorted(keys)
    assert first.tconst == "pushed"
    assert first.score > 2 * second.score


def test_every_updated_title_has_finite_manipulation_score(spark, any_dir):
    updated_titles = query_record_views(
        any_dir, "FROM current_titles SEMI JOIN rating_updates USING (tconst)"
    )
    scores = collect_sorted_rows(
        queries.rating_manipulation_scores(spark, any_dir), "tconst", "score"
    )
    assert [key for key, _ in scores] == sorted(row["tconst"] for row in updated_titles)
    assert all(0 <= score < math.inf for _, score in scores)

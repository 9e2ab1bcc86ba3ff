"""Validate the approximate queries against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelfeed.analytics import queries, search
from reelfeed.analytics.search import (
    generate_bucket_pairs,
    candidate_pairs,
    find_nearest_titles,
)
from reelfeed.scratch import get_checkpoint_folder
from reelfeed.sinks.tables import Table
from reelfeed.sources.listings import create_listing_df
from reelfeed.sources.replay import replay
from reelfeed.streaming.hot_titles import MAX_COUNTERS, MIN_SHARE, HotTitles
from reelfeed.streaming.queries import approx_hot_titles
from reelfeed.streaming.runner import Schedule
from tests.support import table, title, query_record_views


def test_active_title_estimates_are_within_five_percent(spark, any_dir):
    daily_keys = defaultdict(list)
    for update in query_record_views(any_dir, "FROM rating_updates"):
        daily_keys[update["sent_at"].date()].append(update["tconst"])

    rows = queries.approx_active_titles(spark, any_dir).collect()

    assert {row.sent_date: row.updates for row in rows} == {
        d: len(k) for d, k in daily_keys.items()
    }
    for row in rows:
        for estimate, num_days in ((row.titles_day, 1), (row.titles_week, 7)):
            window_keys = (
                daily_keys.get(row.sent_date - timedelta(lag), [])
                for lag in range(num_days)
            )
            assert estimate == pytest.approx(
                len(set().union(*window_keys) - {None}), rel=0.05
            )


def test_delay_quantiles_are_within_rank_error_bounds(spark, any_dir):
    delays = defaultdict(list)
    for update in query_record_views(any_dir, "FROM rating_updates"):
        delay_ms = (update["received_at"] - update["sent_at"]) // timedelta(
            milliseconds=1
        )
        delays[update["source_file"], update["received_at"].date()].append(delay_ms)

    groups = queries.approx_feed_delay_quantiles(spark, any_dir).collect()

    assert len(groups) == len(delays)
    for group in groups:
        exact = sorted(delays[group.source_file, group.received_date])
        assert (group.updates, group.max_ms) == (len(exact), exact[-1])
        for quantile, estimate in (
            (0.5, group.p50_ms),
            (0.95, group.p95_ms),
            (0.99, group.p99_ms),
        ):
            assert estimate in exact
            assert bisect_left(exact, estimate) <= (quantile + 0.001) * len(exact) + 1
            assert bisect_right(exact, estimate) >= (quantile - 0.001) * len(exact) - 1


def assert_heavy_hitters_within_bounds(
    rows: list, keys: list, min_share: float, num_counters: int
) -> None:
    exact = Counter(key for key in keys if key is not None)
    total = exact.total()
    max_error = exact.total() / (num_counters + 1)
    estimates = {row.tconst: row.estimated_updates for row in rows}
    assert {row.total_updates for row in rows} == {total}
    assert estimates.keys() >= {
        key for key, count in exact.items() if count >= min_share * total
    }
    for key, estimate in estimates.items():
        assert exact[key] >= min_share * total - max_error
        assert exact[key] - max_error <= estimate <= exact[key]


def test_hot_titles_from_update_log_are_within_error_bounds(spark, any_dir):
    keys = [
        update["tconst"]
        for update in query_record_views(any_dir, "FROM rating_updates")
    ]
    rows = approx_hot_titles(spark, any_dir).collect()
    assert_heavy_hitters_within_bounds(rows, keys, MIN_SHARE, MAX_COUNTERS)


def test_hot_titles_with_far_fewer_counters_than_titles(spark, folder):
    rng = random.Random(2)
    keys = [f"t{int(rng.paretovariate(0.3))}" for _ in range(4000)] + [
        "late hit",
        None,
    ] * 400
    updates_df = table(spark, "rating_updates", [{"tconst": key} for key in keys])
    stream = replay(updates_df, F.floor(F.col("update_id") / 1000), folder / "log")
    hot_titles = HotTitles(spark, folder / "summary", counters=40)

    hot_titles.follow(stream, Schedule.once(folder / "progress"))

    assert len(set(keys)) > 500
    assert Table(spark, folder / "summary").read().count() <= 41
    assert_heavy_hitters_within_bounds(
        hot_titles.read(min_share=0.06).collect(), keys, 0.06, 40
    )


def assert_valid_neighbours(rows: list, features: dict[str, set]) -> None:
    """Assert neighbour lists are valid and reach 95% of the brute-force total similarity."""
    neighbours = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.place):
        neighbours[row.tconst].append(row)
    assert neighbours and neighbours.keys() <= features.keys()
    optimal_total = 0
    for key, query in features.items():
        exact = {
            k: len(query & other) / len(query | other)
            for k, other in features.items()
            if k != key
        }
        optimal_total += sum(
            sorted(score for score in exact.values() if score >= 0.5)[-5:]
        )
        scores = sorted(
            (exact[row.similar_tconst] for row in neighbours[key]), reverse=True
        )
        assert [(row.place, row.similarity) for row in neighbours[key]] == list(
            enumerate(scores, 1)
        )
        assert len({row.similar_tconst for row in neighbours[key]}) == len(scores) <= 5
        assert min(scores, default=1) >= 0.5
    assert sum(row.similarity for row in rows) >= 0.95 * optimal_total


def test_similar_titles_returns_valid_neighbours(spark, any_dir):
    titles = query_record_views(
        any_dir,
        r"""SELECT tconst, genre_list,
            list_distinct(regexp_extract_all(primary_name, '[\pL\pM\p{Nd}]+')) AS words
        FROM current_titles WHERE titleType IS DISTINCT FROM 'tvEpisode' AND len(words) >= 2""",
    )
    features = {
        t["tconst"]: {*t["words"], *(("genre", g) for g in t["genre_list"])}
        for t in titles
    }
    assert_valid_neighbours(queries.similar_titles(spark, any_dir).collect(), features)


def test_search_handles_varied_name_lengths_and_duplicates(spark, as_if_large):
    rng = random.Random(4)
    names = {"copies": [["same", "name"]] * 100}
    for vocab_size, length_range in (
        (7, (2, 6)),
        (16, (5, 14)),
        (60, (30, 50)),
        (150, (12, 12)),
    ):
        words = [f"w{vocab_size}x{i}" for i in range(vocab_size)]
        names[vocab_size] = [
            rng.sample(words, rng.randint(*length_range)) for _ in range(60)
        ]
    names[60] += [names[60][0]] * 20 + [[*names[60][1], f"part{n}"] for n in range(20)]
    # Each truncated name has one neighbour, exactly at the similarity threshold.
    names[150] += [name[:6] for name in names[150]]
    groups = [
        {f"{label}-{n}": name for n, name in enumerate(names[label])} for label in names
    ]
    titles = [
        title(key, " ".join(name)) for group in groups for key, name in group.items()
    ]

    rows = find_nearest_titles(table(spark, "titles", titles)).collect()

    for group in groups:
        group_rows = [row for row in rows if row.tconst in group]
        assert_valid_neighbours(
            group_rows, {key: set(name) for key, name in group.items()}
        )


def create_titles_with_names(spark, names: list[list[str]]):
    return table(
        spark,
        "titles",
        [title(f"t{n}", " ".join(name)) for n, name in enumerate(names)],
    )


def test_search_is_exact_for_short_names(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(2000)]
    names = [rng.sample(words[:14], rng.randint(2, 10)) for _ in range(150)]
    # Each prefix has one neighbour of twice its length, which may be a short or a long name.
    prefixes = [rng.sample(words, rng.randint(2, 10)) for _ in range(300)]
    names += prefixes
    num_short_names = len(names)
    names += [[*prefix, *(f"{word}x" for word in prefix)] for prefix in prefixes]
    features = {f"t{n}": set(name) for n, name in enumerate(names)}

    rows = find_nearest_titles(
        create_titles_with_names(spark, names), bands=1
    ).collect()

    assert_valid_neighbours(rows, features)
    for key, query in list(features.items())[:num_short_names]:
        exact = (
            len(query & other) / len(query | other)
            for k, other in features.items()
            if k != key
        )
        top_scores = sorted(score for score in exact if score >= 0.5)[-5:]
        assert sorted(row.similarity for row in rows if row.tconst == key) == top_scores


def test_shuffle_bytes_per_title_are_bounded_for_near_duplicates(spark):
    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    names = [["same", "name", f"part{i}"] for i in range(1000)]
    bytes_before = get_shuffle_write_bytes()

    rows = find_nearest_titles(create_titles_with_names(spark, names)).collect()

    assert Counter(row.similarity for row in rows) == {0.5: 5 * len(names)}
    assert 0 < get_shuffle_write_bytes() - bytes_before < 2000 * len(names)


def test_search_keeps_single_copy_of_features_on_disk(spark, monkeypatch):
    def list_scratch_files() -> set[Path]:
        return set(
            Path(urlparse(get_checkpoint_folder(spark)).path).glob(
                "reelfeed-*/**/*.parquet"
            )
        )

    def record_disk_usage(*args):
        disk_usage.append(
            sum(file.stat().st_size for file in list_scratch_files() - files_before)
        )
        return original_nearest_sets(*args)

    names = [[f"w{i}x{position}" for position in range(5)] for i in range(5000)]
    original_nearest_sets = search._nearest_sets
    files_before = list_scratch_files()
    disk_usage = []
    monkeypatch.setattr(search, "_nearest_sets", record_disk_usage)

    assert find_nearest_titles(create_titles_with_names(spark, names)).isEmpty()

    feature_bytes = 8 * sum(map(len, names))
    assert feature_bytes < disk_usage[0] < 2 * feature_bytes


def test_multi_pass_search_uses_each_band_once_and_matches_single_pass(
    spark, monkeypatch
):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(16)]
    names = [rng.sample(words, length) for length in (3, 5, 7, 11, 12) * 12]
    band_ranges = []

    def record_bands(sets_df, bands, first_band):
        band_ranges.append(range(first_band, first_band + bands))
        return candidate_pairs(sets_df, bands, first_band)

    monkeypatch.setattr(search, "candidate_pairs", record_bands)
    monkeypatch.setattr(search, "MIN_PASS_VALUES", 1000)
    monkeypatch.setattr(search, "MERGED_PASSES", 2)
    monkeypatch.setattr(search, "RARE_HOLDERS", 16)

    multi_pass = find_nearest_titles(
        create_titles_with_names(spark, names), bands=5
    ).collect()

    assert len(band_ranges) > 1
    assert sorted(band for bands in band_ranges for band in bands) == [1, 2, 3, 4, 5]
    monkeypatch.setattr(search, "MIN_PASS_VALUES", 1_000_000)
    single_pass = find_nearest_titles(
        create_titles_with_names(spark, names), bands=5
    ).collect()
    assert single_pass and sorted(multi_pass) == sorted(single_pass)


def test_short_names_without_rare_words_match_long_names_via_lsh(spark, monkeypatch):
    rng = random.Random(8)
    names = [rng.sample([f"w{i}" for i in range(150)], 12) for _ in range(60)]
    names += [name[:6] for name in names]
    monkeypatch.setattr(search, "RARE_HOLDERS", 0)

    rows = find_nearest_titles(create_titles_with_names(spark, names)).collect()

    assert_valid_neighbours(rows, {f"t{n}": set(name) for n, name in enumerate(names)})


def test_candidate_pairs_scale_linearly_with_title_count(spark):
    def count_candidates(num_sets: int) -> int:
        rng = random.Random(num_sets)
        sets = [(set_id, rng.sample(range(150), 12)) for set_id in range(num_sets)]
        return candidate_pairs(
            create_listing_df(spark, sets, "set_id int, features array<bigint>")
        ).count()

    assert count_candidates(16_000) == pytest.approx(
        4 * count_candidates(4000), rel=0.01
    )


@pytest.mark.parametrize("size", [4, 60], ids=["across blocks", "beyond the followers"])
def test_all_pairs_within_bucket_are_compared(spark, as_if_large, size):
    sets_df = create_listing_df(
        spark, [(n, [1, 2]) for n in range(size)], "set_id int, features array<bigint>"
    )
    pairs = {
        tuple(sorted(row[:2])) for row in candidate_pairs(sets_df, bands=1).collect()
    }
    assert pairs == set(combinations(range(size), 2))


def test_bucket_splitting_reduces_comparisons_and_keeps_most_similar_pairs(spark):
    rng = random.Random(5)
    samples = [rng.sample(range(150), 16) for _ in range(1000)]
    # Sets 2n and 2n + 1 have a Jaccard similarity of 0.5.
    diverse_sets = [(0, n, samples[n // 2][n % 2 * 4 :][:12]) for n in range(2000)]
    similar_sets = [(1, n, [1, 2, 3, n]) for n in range(2000, 2600)]
    sets_df = create_listing_df(
        spark,
        diverse_sets + similar_sets,
        "bucket bigint, set_id int, features array<bigint>",
    )

    pairs = generate_bucket_pairs(sets_df).toPandas()

    split_pairs = pairs[pairs.set_id < 2000]
    true_matches = split_pairs[
        (split_pairs.set_id % 2 == 0) & (split_pairs.other == split_pairs.set_id + 1)
    ]
    assert len(split_pairs) < 0.25 * 2000 * 1999 / 2
    assert true_matches.set_id.nunique() >= 764 and set(true_matches.similarity) == {
        0.5
    }
    assert len(pairs) - len(split_pairs) == 600 * 599 / 2

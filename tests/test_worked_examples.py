"""Check queries against hand-computed results on small synthetic tables.

Some rows are intentionally malformed.
"""

import json
from datetime import date

import pytest

from reelfeed.definitions import get_all_queries
from tests.awkward import write_tables
from tests.support import at, envelope, rating, collect_sorted_rows, title, with_ids

HOUR, DAY = 60, 24 * 60

DUMPS = {
    "titles": [
        title("t1", "Outdated", startYear="1950", genres="Horror"),
        title("t1", "Red Sky", startYear="1999", genres="Drama,War"),
        title("t2", "Red Sea", startYear="2000", genres="Drama"),
        title("t3", "Blue", startYear=" 2004.9", genres="War,Drama,Drama"),
        title("t4", "red", startYear="2000", genres="Drama", titleType="short"),
        title(
            "t5",
            "Blue",
            startYear="2000",
            genres="Comedy,\\N,",
            originalTitle="blue, BLUE",
        ),
        title("t6", "\\N", startYear="19??"),
        title(None, "Keyless", startYear="2000", genres="Drama"),
    ],
    "ratings": [
        rating("t1", "5.0", "100"),
        rating("t2", "1.0", "1"),
        rating("t2", "7.0", "300"),
        rating("t3", "9.0", "100"),
        rating("t4", "10", "500"),
        rating("t5", "75", "900"),
        rating("t9", "2.0", "9999"),
    ],
}


def update(key, score=None, votes=None, *, sent, received=None) -> dict:
    timestamps = {
        "sent_at": at(sent),
        "received_at": at(sent if received is None else received),
    }
    return rating(key, score, votes, "feed") | timestamps


def message(payload, sent=0, batch=0, **place) -> dict:
    return {
        "payload": payload,
        "sent_at": at(sent),
        "batch_no": batch,
        "partition_no": 0,
    } | place


def build_delivery_tables(*files: tuple) -> dict:
    """Build the TSV tables from (delivery_no, path, header, *lines) tuples. File IDs start at 1."""
    indexed_files = list(enumerate(files, 1))
    columns = ("file_id", "delivery_no", "file_path", "header_text")
    return {
        "tsv_files": [dict(zip(columns, (n, *file))) for n, file in indexed_files],
        "tsv_lines": [
            {"file_id": n, "line_text": line}
            for n, file in indexed_files
            for line in file[3:]
        ],
    }


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query: str, **tables: list[dict]) -> list[tuple]:
        folder = write_tables(
            tmp_path, {name: with_ids(rows) for name, rows in tables.items()}
        )
        rows = collect_sorted_rows(get_all_queries()[query](spark, folder))
        return [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


def test_shape_audit_counts_lines_that_do_not_match_header(result):
    lines = ["1\t2", "1\t2", "", "", "short", '1\t"a\tb"', 'in"side\t🎬🎬']
    tables = build_delivery_tables((1, "a.tsv", "x\ty", *lines), (1, "empty.tsv", "x"))
    assert result("tsv_shape_audit", **tables) == [
        (1, "a.tsv", 2, 7, 2, 1, 1, 1, 1, 10),
        (2, "empty.tsv", 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_redeliveries_are_compared_with_first_delivery_as_line_multisets(result):
    versions = ["hxy", "hxxx", "hyx", "H"]
    tables = build_delivery_tables(
        *((n, "a.tsv", *lines) for n, lines in enumerate(versions))
    )
    assert result("skipped_file_changes", **tables) == [
        (2, "a.tsv", 1, False, 2, 1, False),
        (3, "a.tsv", 1, False, 0, 0, True),
        (4, "a.tsv", 1, True, 0, 2, False),
    ]


def test_messages_are_classified_by_first_matching_rule(result):
    template = '{"batch_size":%s,"records":[null]}'
    payloads = [
        None,
        "",
        "é",
        '{"tconst":"t"}',
        '{"records":[]}',
        template % "1.0",
        template % "1",
    ]
    assert result("message_health", update_messages=list(map(message, payloads))) == [
        ("update_messages", 0, "bare", 1, 0, 14),
        ("update_messages", 0, "blank", 2, 0, 0),
        ("update_messages", 0, "invalid", 1, 0, 2),
        ("update_messages", 0, "no_records", 1, 0, 14),
        ("update_messages", 0, "ok", 1, 1, 33),
        ("update_messages", 0, "wrong_size", 1, 1, 35),
    ]


def test_schema_drift_counts_present_and_populated_fields(result):
    first = envelope({"tconst": "\\N", "extra": "x"}, None)
    second = envelope({"tconst": "t1"}, {"extra": None}, {"source_file": "/d/a.tsv"})
    assert result(
        "schema_drift", bulk_messages=[message(first, 1), message(second, 2)]
    ) == [
        ("a.tsv", "source_file", 1, 1, 1, True, at(2), at(2)),
        ("unknown_file", "extra", 3, 2, 1, False, at(1), at(2)),
        ("unknown_file", "tconst", 3, 2, 1, True, at(1), at(2)),
    ]


def test_offset_gaps_are_detected_per_partition(result):
    messages = [
        message(None, sent, offset_no=n) for n, sent in ((5, 1), (6, 9), (10, 2))
    ]
    messages.append(message(None, partition_no=1, offset_no=8))
    assert result("offset_gaps", bulk_messages=messages) == [
        ("bulk_messages", 0, 7, 9, 3, at(9), at(2))
    ]


def test_orphan_updates_are_reported_with_corrected_keys(result):
    keys = ["t1", " T2", "t9", "t9", None]
    updates = [update(key, sent=minute) for minute, key in enumerate(keys)]
    assert result("orphan_updates", **DUMPS, rating_updates=updates) == [
        (None, 1, at(4), at(4), False, None),
        (" T2", 1, at(1), at(1), False, "t2"),
        ("t9", 2, at(2), at(3), True, None),
    ]


def test_duplicate_keys_cause_catalog_join_fanout(result):
    updates = [update(key, sent=0) for key in ("t1", "t1", "t1", "t2", "t6", "t9")]
    assert result("catalog_fanout", **DUMPS, rating_updates=updates) == [
        ("t1", 2, 1, 3, 6, 6 / 13),
        ("t2", 1, 2, 1, 2, 2 / 13),
    ]


def test_column_profile_distinguishes_nulls_empty_strings_and_null_markers(result):
    keys = [None, "", "\\N", "\\N", "\\N", "b", "b", "B", "B", "🎬🎬"]
    profile = result("dump_column_profile", ratings=[rating(key) for key in keys])
    assert len(profile) == 14
    assert ("ratings", "tconst", 10, 1, 1, 3, 3, 2, "B", 2) in profile
    assert ("ratings", "numvotes", 10, 10, 0, 0, 0, None, None, 0) in profile
    assert ("titles", "genres", 0, 0, 0, 0, 0, None, None, 0) in profile


def test_duplicate_titles_resolve_to_most_voted_title(result):
    names = ["Red Sky", " red  SKY", "Red Sky", "Red Ský"]
    titles = [title(f"t{n}", name, startYear="1999") for n, name in enumerate(names)]
    titles.append(title("t4", "Red Sky", startYear="2000"))
    ratings = [
        rating("t2", None, "7"),
        rating("t1", None, "7.9"),
        rating("t3", "5", "99"),
    ]
    assert result("duplicate_titles", titles=titles, ratings=ratings) == [
        ("t0", 3, "t1"),
        ("t1", 3, "t1"),
        ("t2", 3, "t1"),
    ]


def test_typo_matching_allows_one_edit_but_excludes_transpositions_and_short_names(
    result,
):
    names = [
        "Cold River",
        "cold river",
        "Gold River",
        "Cold Rivers",
        "Cold Rievr",
        "Old River",
    ]
    titles = [title(f"t{n}", name, startYear="1999") for n, name in enumerate(names)]
    assert result("title_typo_matches", titles=titles) == [
        ("movie", 1999, "cold river", "cold rivers", 2, 1),
        ("movie", 1999, "cold river", "gold river", 2, 1),
    ]


def test_alias_clusters_link_titles_transitively(result):
    names = [("C", "D"), ("A", "b"), ("B", "c"), ("\\N", " "), ("\\N", None)]
    titles = [
        title(f"t{n}", primary, originalTitle=original)
        for n, (primary, original) in enumerate(names)
    ]
    titles.append(title("t5", "A", titleType="tvEpisode"))
    assert result("title_alias_clusters", titles=titles) == [
        ("t0", "t0", 3),
        ("t1", "t0", 3),
        ("t2", "t0", 3),
        ("t3", "t3", 1),
        ("t4", "t4", 1),
    ]


def test_genre_median_is_interpolated_for_even_counts(result):
    assert result("genre_ratings", **DUMPS) == [
        ("Comedy", 1, 0, 0, None, None, None),
        ("Drama", 4, 4, 1000, 7.75, 8.5, 8.0),
        ("War", 2, 2, 200, 7.0, 7.0, 7.0),
    ]


def test_genre_trend_window_spans_calendar_years_not_rows(result):
    assert result("genre_year_trend", **DUMPS) == [
        ("Comedy", 2000, 1, 1 / 3, 1, None),
        ("Drama", 1999, 1, 1.0, 1, 5.0),
        ("Drama", 2000, 2, 2 / 3, 1, 22 / 3),
        ("Drama", 2004, 1, 1.0, 1, 26 / 3),
        ("War", 1999, 1, 1.0, 1, 5.0),
        ("War", 2004, 1, 1.0, 1, 9.0),
    ]


def test_genre_pair_lift_excludes_titles_without_genres(result):
    assert result("genre_pairs", **DUMPS) == [("Drama", "War", 2, 1.25, 7.0)]


def test_cube_distinguishes_null_decade_from_subtotal(result):
    titles = [title("t1", startYear="1999", isAdult="0"), title("t6", isAdult="0")]
    rated = (1, 1, 100, 5.0)
    unrated = (1, 0, 0, None)
    total = (2, 1, 100, 5.0)
    assert result("catalog_coverage_cube", titles=titles, ratings=DUMPS["ratings"]) == [
        (0, "movie", None, "0", *unrated),
        (0, "movie", 1990, "0", *rated),
        (1, "movie", None, None, *unrated),
        (1, "movie", 1990, None, *rated),
        (2, "movie", None, "0", *total),
        (3, "movie", None, None, *total),
        (4, None, None, "0", *unrated),
        (4, None, 1990, "0", *rated),
        (5, None, None, None, *unrated),
        (5, None, 1990, None, *rated),
        (6, None, None, "0", *total),
        (7, None, None, None, *total),
    ]


def test_weighted_score_shrinks_low_vote_titles_toward_type_mean(result):
    assert result("top_weighted_titles", **DUMPS) == [
        ("movie", 1, "t3", "Blue", 9.0, 100, 7900 / 1100),
        ("movie", 2, "t2", "Red Sea", 7.0, 300, 7.0),
        ("movie", 3, "t1", "Red Sky", 5.0, 100, 7500 / 1100),
        ("short", 1, "t4", "red", 10.0, 500, 10.0),
    ]


def test_title_is_ranked_in_each_of_its_genres(result):
    assert result("top_titles_by_genre_decade", **DUMPS) == [
        ("Drama", 1990, 1, "t1", "Red Sky", 5.0, 100),
        ("Drama", 2000, 1, "t4", "red", 10.0, 500),
        ("Drama", 2000, 2, "t2", "Red Sea", 7.0, 300),
        ("Drama", 2000, 3, "t3", "Blue", 9.0, 100),
        ("War", 1990, 1, "t1", "Red Sky", 5.0, 100),
        ("War", 2000, 1, "t3", "Blue", 9.0, 100),
    ]


def test_tied_vote_counts_share_rank(result):
    assert result("title_standing", **DUMPS) == [
        ("t1", "movie", 5.0, 100, 3, 0.0),
        ("t2", "movie", 7.0, 300, 2, 1 / 3),
        ("t3", "movie", 9.0, 100, 3, 2 / 3),
        ("t4", "short", 10.0, 500, 1, 0.0),
    ]


def test_word_index_counts_distinct_titles_and_lists_most_voted_first(result):
    assert result("title_word_index", **DUMPS) == [
        ("blue", 2, ["t5", "t3"]),
        ("red", 3, ["t4", "t2", "t1"]),
        ("sea", 1, ["t2"]),
        ("sky", 1, ["t1"]),
    ]


def test_rating_changes_are_compared_as_exact_decimals(result):
    changes = {
        "t1": ("7.2", "8.2"),
        "t2": ("6", "7"),
        "t3": ("9", "8.5"),
        "t4": ("8", "8.0"),
    }
    updates = [update(key, new, sent=5) for key, (_, new) in changes.items()]
    updates += [update("t1", "1", sent=4), update("t1", "75", sent=6)]
    dumps = {
        "titles": [title(key, key.upper()) for key in changes],
        "ratings": [rating(key, old) for key, (old, _) in changes.items()],
    }
    assert result("rating_movers", **dumps, rating_updates=updates) == [
        ("down", 1, "t3", "T3", 9.0, 8.5, -0.5),
        ("up", 1, "t1", "T1", 7.2, 8.2, 1.0),
        ("up", 2, "t2", "T2", 6.0, 7.0, 1.0),
    ]


def test_daily_vote_gain_assigns_midnight_updates_to_new_day(result):
    vote_totals = [
        (DAY - 1, "10"),
        (DAY, "15"),
        (DAY, "12"),
        (2 * DAY, "-3"),
        (4 * DAY, "11"),
    ]
    updates = [update("t1", None, votes, sent=minute) for minute, votes in vote_totals]
    assert result("daily_vote_gain", rating_updates=updates) == [
        ("t1", date(2025, 3, 3), 10, None, None),
        ("t1", date(2025, 3, 4), 12, 2, 1),
        ("t1", date(2025, 3, 7), 11, -1, 3),
    ]


def test_catalog_as_of_excludes_update_received_exactly_at_cutoff(result):
    updates = [
        update("t1", None, "20", sent=DAY, received=7 * DAY - 1),
        update("t1", "8", None, sent=2 * DAY, received=7 * DAY),
        update("t1", "2", "30", sent=0, received=15 * DAY),
    ]
    dumps = {"titles": [title("t1", "One")], "ratings": [rating("t1", "5", "10")]}
    assert result("catalog_as_of", **dumps, rating_updates=updates) == [
        (date(2025, 3, 10), "t1", "One", 1, 5.0, 20),
        (date(2025, 3, 17), "t1", "One", 2, 8.0, 20),
        (date(2025, 3, 24), "t1", "One", 3, 8.0, 20),
    ]


def test_reverted_rating_starts_new_version(result):
    scores = [(0, "8"), (1, "8.0"), (2, "7"), (3, "9"), (3, "8"), (4, "7,5")]
    updates = [update("t1", score, sent=minute) for minute, score in scores]
    assert result("rating_history", rating_updates=updates) == [
        ("t1", 1, 8.0, at(0), at(2)),
        ("t1", 2, 7.0, at(2), at(3)),
        ("t1", 3, 8.0, at(3), None),
    ]


def test_deduplicates_resends_within_batch_and_a_week_later(result):
    updates = [
        update(k, "8", sent=0, received=n)
        for k in ("t1", None)
        for n in (0, 1, 9 * DAY)
    ]
    updates.append(update("t1", "8.0", sent=0, received=9 * DAY))
    assert result("stream_drop_resends", rating_updates=updates) == [
        (None, "8", None, "feed", at(0)),
        ("t1", "8", None, "feed", at(0)),
        ("t1", "8.0", None, "feed", at(0)),
    ]


def test_late_data_updates_hourly_window_without_double_counting_titles(result):
    updates = [
        update("t1", "4", sent=0),
        update("t1", "75", sent=HOUR),
        update(None, sent=1),
    ]
    updates += [
        update(key, "7", sent=59, received=9 * DAY) for key in ("t1", "t2", "t9")
    ]
    assert result("stream_hourly_activity", **DUMPS, rating_updates=updates) == [
        (at(0), None, 2, 1, 7.0),
        (at(0), "movie", 3, 2, 6.0),
        (at(HOUR), "movie", 1, 1, None),
    ]


def test_trending_counts_update_in_four_end_exclusive_sliding_windows(result):
    updates = [update("t2", sent=0), update("t1", sent=6 * HOUR), update("t9", sent=0)]
    updates.append(update("t2", sent=6 * HOUR - 1, received=9 * DAY))
    first = ("t2", "Red Sea", 2)
    second = ("t1", "Red Sky", 1)
    assert result("stream_trending_titles", **DUMPS, rating_updates=updates) == [
        (at(-18 * HOUR), 1, *first),
        (at(-12 * HOUR), 1, *first),
        (at(-12 * HOUR), 2, *second),
        (at(-6 * HOUR), 1, *first),
        (at(-6 * HOUR), 2, *second),
        (at(0), 1, *first),
        (at(0), 2, *second),
        (at(6 * HOUR), 1, *second),
    ]


def test_genre_scoreboard_uses_latest_rating_per_title(result):
    updates = [
        update("t1", "3", sent=5),
        update("t5", "4", sent=5),
        update("t3", "75", sent=5),
    ]
    updates += [
        update("t1", "10", sent=4, received=9 * DAY),
        update("t5", "6", sent=9 * DAY),
    ]
    assert result("stream_genre_scoreboard", **DUMPS, rating_updates=updates) == [
        ("Comedy", 1, 1, 6.0),
        ("Drama", 4, 1, 7.25),
        ("War", 2, 1, 6.0),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_end_burst(result):
    updates = [update("t1", "7", sent=minute) for minute in (0, 30, 90, 120, 150.001)]
    updates.append(update("t1", "2", sent=60, received=9 * DAY))
    updates += [update("t2", sent=minute) for minute in range(4)]
    assert result("stream_update_bursts", rating_updates=updates) == [
        ("t1", at(0), at(120), 5, 2.0, 7.0)
    ]


def test_stream_join_matches_records_exactly_thirty_minutes_apart_in_either_order(
    result,
):
    timings = [(30, 0), (90, 2), (29.999, 0), (90.001, 2)]
    updates = [
        message(envelope(rating("t1", "7", "12.7")), *timing) for timing in timings
    ]
    bulk = [
        message(
            envelope(title("t1", "One"), title("t1", source="other.tsv")), 60, batch=1
        )
    ]
    assert result(
        "stream_title_update_join", update_messages=updates, bulk_messages=bulk
    ) == [
        ("t1", at(30), at(60), "One", "movie", 7.0, 12),
        ("t1", at(90), at(60), "One", "movie", 7.0, 12),
    ]


def test_injected_end_of_message_marker_is_invalid_and_yields_no_records(result):
    injected = '{"records":[{"tconst":"tt9"}]},{"end_of_message":"reached"}]} junk'
    tables = {
        "update_messages": [message(injected), message('{}],"pair":[{"records":[{}]}')]
    }
    assert result("cast_update_fields", **tables) == []
    assert [row[2:4] for row in result("message_health", **tables)] == [("invalid", 2)]


@pytest.mark.parametrize(
    "query", ["archive_stream", "append_by_source", "archive_reroute"]
)
def test_long_source_name_gets_its_own_archive(result, query):
    name = "映画" * 50
    (row,) = result(
        query, bulk_messages=[message(envelope(rating("t1", source=f"/d/{name}")))]
    )
    assert f"{name}.json" in row


def test_rerouting_preserves_json_number_formatting(result):
    record = '{"a":7.50,"b":[1e3,-0,{"c":0.1234567890123456780}],"numVotes":12345678.0,"d":": 1.0"}'
    (row,) = result(
        "archive_reroute", bulk_messages=[message(f'{{"records": [{record}, null]}}')]
    )
    assert row[-1] == f'{{"batch_size":1,"records":[{record}]}}'
    assert json.loads(row[-1])


def test_publish_report_is_read_from_topic(result, monkeypatch):
    monkeypatch.setattr("reelfeed.sources.topics.FolderTopic.publish", lambda *_: None)
    assert (
        result("publish_files", **build_delivery_tables((1, "a.tsv", "tconst", "t1")))
        == []
    )

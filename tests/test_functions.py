from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from reelfeed.functions import numbers, text, times
from tests.support import settings


def apply(spark, function, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


INVALID_NUMBER_STRINGS = [
    None,
    "",
    "\\N",
    "NaN",
    "7,5",
    "1e3",
    "+1",
    "7.",
    ".5",
    "\t7",
    "7\n",
    "3000000000",
]

CASES = {
    numbers.number: {
        "5.7": 5.7,
        " 41 ": 41.0,
        "-3": -3.0,
        **dict.fromkeys(INVALID_NUMBER_STRINGS),
    },
    numbers.whole_number: {
        "12.7": 12,
        "-0.9": 0,
        "007": 7,
        **dict.fromkeys(INVALID_NUMBER_STRINGS),
    },
    numbers.valid_rating: {
        "1": 1.0,
        "10.0": 10.0,
        "0.99": None,
        "10.01": None,
        "NaN": None,
    },
    text.is_filled: {"x": True, " ": True, "": False, "\\N": False, None: False},
    text.is_title_key: {
        "tt01": True,
        "tt": False,
        "TT1": False,
        "tt1\n": False,
        None: False,
    },
    text.genre_list: {
        "War,Drama,,War,\\N": ["Drama", "War"],
        " a,A": [" a", "A"],
        None: [],
    },
    text.comparable_name: {
        "  ÉL   Río ": "él río",
        "a\tb": "a\tb",
        " ": None,
        "\\N": None,
    },
    text.name_words: {
        "L'Été, part 2: été": ["l", "été", "part", "2"],
        "\\N": [],
        None: [],
    },
    text.source_name: {"/a/b.tsv": "b.tsv", "b": "b", "a/": "", None: "unknown_file"},
    text.one_line: {"a\r\nb": "a  b", None: ""},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, function, list(CASES[function])) == list(
            CASES[function].values()
        )


def test_decades_are_floored(spark):
    assert apply(spark, numbers.decade, [1999, 2000, -5, None], "int") == [
        1990,
        2000,
        -10,
        None,
    ]


def test_time_functions_ignore_dst_in_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    after_gap = F.expr("TIMESTAMP_NTZ '2025-03-09 03:00:00.0005'")

    def apply_in_gap(function) -> list:
        return apply(spark, function, [dst_gap_time], "timestamp_ntz")

    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hour_start = apply_in_gap(
            lambda ts: times.time_bucket_start(ts, timedelta(hours=1))
        )
        forward_ms = apply_in_gap(
            lambda ts: times.elapsed_units(ts, after_gap, timedelta(milliseconds=1))
        )
        backward_ms = apply_in_gap(
            lambda ts: times.elapsed_units(after_gap, ts, timedelta(milliseconds=1))
        )
        instant = dst_gap_time.replace(tzinfo=timezone.utc)
        utc_times = apply(spark, times.utc_time, [instant], "timestamp")

    assert hour_start == [datetime(2025, 3, 9, 2)]
    assert (forward_ms, backward_ms) == ([1_800_000], [-1_800_001])
    assert utc_times == [dst_gap_time]

import bz2
import gzip
import json

import pytest

from reelfeed.plans.publishing import publish
from reelfeed.sources.delivered import PARTS_MARKER
from reelfeed.sources.topics import FolderTopic
from tests.support import (
    get_query_plan,
    collect_sorted_rows,
    settings,
    texts,
    write_file,
)


@pytest.fixture
def topic(spark, folder):
    return FolderTopic(spark, folder / "topic")


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


@pytest.fixture
def sent(tmp_path):
    """Return a function that reads the topic's messages without Spark."""
    return lambda: [
        json.loads(line)
        for file in (tmp_path / "topic").rglob("*.gz")
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]


def test_publishes_raw_field_values_without_envelope(spark, topic, drop, sent):
    lines = [
        '"open\t\\N\t',
        "short",
        "",
        "\t",
        "1\t2\t3\tsurplus",
        "a\tb\tc",
        "é\t\\\t'",
    ]
    path = write_file(drop / "odd.tsv", "a\tb\tc", *lines)

    result = publish(spark, topic, [path])

    expected = [
        ('"open', "\\N", ""),
        ("short", None, None),
        ("", "", None),
        ("1", "2", "3"),
        ("a", "b", "c"),
        ("é", "\\", "'"),
    ]
    assert sorted(sent(), key=str) == sorted(
        ({"a": a, "b": b, "c": c, "source_file": path} for a, b, c in expected), key=str
    )
    assert "hashpartitioning" not in get_query_plan(result.messages)


def test_parses_each_file_with_its_own_header(spark, topic, drop, sent):
    write_file(drop / "one.tsv", "a\tb", "1\t2")
    write_file(drop / "two.tsv", "b\tsource_file\tc\tb", "3\tclaimed\t4\t5")
    (drop / "windows.tsv").write_bytes(b"\xef\xbb\xbfa\r\n6\r\n")
    (drop / "_zipped.tsv.gz").write_bytes(gzip.compress(b"a\n7"))

    publish(spark, topic, ["_zipped.tsv.gz"], folder="", base=str(drop))

    assert sorted(sent(), key=lambda record: record["source_file"]) == [
        {"a": "7", "source_file": "_zipped.tsv.gz"},
        {"a": "1", "b": "2", "source_file": "one.tsv"},
        {"b": "5", "c": "4", "source_file": "two.tsv"},
        {"a": "6", "source_file": "windows.tsv"},
    ]


@pytest.mark.parametrize("size", [None, 2])
def test_publishes_top_level_tsvs_and_listed_files_without_dedup(
    spark, topic, drop, sent, size
):
    included = ["a.tsv", "_b.tsv", ".c.tsv", "d [1] 5%.tsv", "r-10:00.tsv"]
    for name in [*included, "e.TSV", "f.txt", "sub/g.tsv", "h.tsv/i.tsv"]:
        write_file(drop / name, "n", "1")

    publish(spark, topic, [f"{drop}/a.tsv"], str(drop), envelope_size=size)

    sources = [
        r["source_file"]
        for message in sent()
        for r in message.get("records", [message])
    ]
    assert sorted(sources) == sorted(f"{drop}/{name}" for name in [*included, "a.tsv"])


def test_envelopes_keep_line_order_across_splits_and_parts(
    spark, as_if_large, topic, drop, sent
):
    numbers = [str(number) for number in range(5003)]
    write_file(drop / "whole.tsv", "n", *numbers)
    write_file(drop / "parts.tsv/x-a", "n", *numbers[:1234])
    write_file(drop / "parts.tsv/x-b", "", *numbers[1234:])
    write_file(drop / "parts.tsv" / PARTS_MARKER)
    write_file(drop / "header only.tsv", "n")
    write_file(drop / "nothing.tsv")

    publish(spark, topic, folder="", base=str(drop), envelope_size=1000)

    expected = [
        {
            "batch_size": len(batch),
            "records": [{"n": n, "source_file": name} for n in batch],
        }
        for name in ("whole.tsv", "parts.tsv")
        for batch in (numbers[start : start + 1000] for start in range(0, 5003, 1000))
    ]
    assert sorted(sent(), key=str) == sorted(expected, key=str)


def test_reports_unreadable_files_and_publishes_the_rest(
    spark, topic, drop, sent, caplog
):
    write_file(drop / "good.tsv", "n", "1")
    # These three files are intentionally corrupt.
    (drop / "header.tsv").write_bytes(b"\xff\n1\n")
    (drop / "body.tsv").write_bytes(b"n\n1\n\xe9\n")
    long_text = "\n".join(map(str, range(200_000))).encode()
    (drop / "cut.tsv.gz").write_bytes(gzip.compress(long_text)[:200_000])

    result = publish(
        spark, topic, ["absent.tsv", "cut.tsv.gz"], folder="", base=str(drop)
    )

    assert sent() == [{"n": "1", "source_file": "good.tsv"}]
    assert result.unreadable == ["absent.tsv", "cut.tsv.gz", "body.tsv", "header.tsv"]
    assert all(f"cannot read {name}" in caplog.text for name in result.unreadable)


def test_detects_compression_from_content_and_supports_large_headers(
    spark, topic, drop, sent
):
    contents = {
        "text.tsv.gz": b"n\n1\n",
        "zipped.tsv": gzip.compress(b"n\n2\n"),
        "other.gz": bz2.compress(b"n\n3\n"),
        "wide.tsv": b"n\t" + b"x" * (2 << 20) + b"\n4\n",
    }
    for name, content in contents.items():
        (drop / name).write_bytes(content)

    result = publish(spark, topic, contents, base=str(drop))

    assert result.unreadable == []
    assert sorted(record["n"] for record in sent()) == ["1", "2", "3", "4"]


def test_offsets_match_line_numbers_regardless_of_filters_and_batch_size(spark, topic):
    topic.publish(texts(spark, "payload", *"abcde"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_sorted_rows(
            topic.read().filter("payload > 'b'"), "offset_no", "payload"
        )
    assert actual == [(2, "c"), (3, "d"), (4, "e")]
    assert "Python" not in get_query_plan(topic.read().select("payload"))


def test_logs_empty_file_list(spark, topic, drop, sent, caplog):
    publish(spark, topic, folder=str(drop), envelope_size=1000)
    assert "no files to publish" in caplog.text
    assert sent() == []


def test_each_run_appends_to_topic(spark, topic, drop, sent):
    path = write_file(drop / "a.tsv", "n", "1")
    for _ in range(2):
        publish(spark, topic, [path], envelope_size=1)
    assert (
        sent() == [{"batch_size": 1, "records": [{"n": "1", "source_file": path}]}] * 2
    )

import json

import pytest
from pyspark.errors import StreamingQueryException

from reelfeed.plans import archive_upkeep
from reelfeed.plans.publishing import publish
from reelfeed.schemas import RATING_FIELDS, RATINGS_FILE, TITLE_FIELDS
from reelfeed.sinks.tables import Table
from reelfeed.sources.archives import ArchiveFolder, read_records
from reelfeed.sources.topics import FolderTopic
from reelfeed.streaming.archiver import archive_messages
from reelfeed.streaming.runner import Schedule
from tests.support import (
    at,
    envelope,
    rating,
    collect_sorted_rows,
    table,
    texts,
    title,
    write_file,
)

TO_A = envelope(rating("t1", source="/x/a.tsv"))
TO_B = envelope(rating("t2", source="b.tsv"))


@pytest.fixture
def archives(spark, folder):
    return ArchiveFolder(spark, folder / "archives")


@pytest.fixture
def send_and_archive(spark, folder, archives):
    topic = FolderTopic(spark, folder / "topic")

    def run(*payloads: str) -> None:
        topic.publish(texts(spark, "payload", *payloads))
        archive_messages(
            topic.follow(), archives, Schedule.once(folder / "progress"), pause=0
        )

    return run


def test_restarted_archiver_appends_only_new_messages(
    archives, send_and_archive, tmp_path
):
    send_and_archive(TO_A, TO_A, "not json")
    send_and_archive(TO_B)

    stored = {
        archive.name: [
            line for f in archive.rglob("*.txt") for line in f.read_text().splitlines()
        ]
        for archive in (tmp_path / "archives").iterdir()
    }
    assert stored == {
        "a.tsv.json": [TO_A, TO_A],
        "b.tsv.json": [TO_B],
        "rejected": ["not json"],
    }


def test_failed_write_is_retried_without_duplicates(
    archives, send_and_archive, monkeypatch
):
    original_adopt = Table.adopt
    failures = [OSError("disk hiccup")] * 2

    def flaky_adopt(self, *args):
        if self.folder.name == "b.tsv.json" and failures:
            raise failures.pop()
        original_adopt(self, *args)

    monkeypatch.setattr(Table, "adopt", flaky_adopt)
    send_and_archive(TO_A, TO_B)

    assert not failures
    assert collect_sorted_rows(archives.read()) == [
        ("a.tsv.json", TO_A),
        ("b.tsv.json", TO_B),
    ]


def test_persistent_write_failure_terminates_job(send_and_archive, tmp_path):
    write_file(tmp_path / "archives", "a file where the folder should be")
    with pytest.raises(StreamingQueryException):
        send_and_archive(TO_A)


def test_names_exceeding_directory_name_limit_get_separate_archives(
    spark, archives, send_and_archive
):
    names = ["x" * 235, "x" * 236, "é" * 100, "é" * 100 + "2"]
    payloads = [envelope(rating("t1", source=name)) for name in names]
    for _ in range(2):
        send_and_archive(*payloads)

    stored = collect_sorted_rows(ArchiveFolder(spark, archives.folder).read())
    assert stored == sorted(
        [(f"{name}.json", line) for name, line in zip(names, payloads)] * 2
    )
    assert (
        collect_sorted_rows(archives.of_file(names[2]).read()) == [(payloads[2],)] * 2
    )


def test_reads_single_file_archive(spark, tmp_path):
    path = write_file(tmp_path / "a.tsv.json", TO_A, TO_B[:-2], "")
    assert collect_sorted_rows(read_records(spark, path, ["tconst"])) == [("t1",)]
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path / "absent.json"), ["tconst"])


def test_in_place_compaction_keeps_latest_record_per_key(
    spark, as_if_large, archives, tmp_path
):
    initial_lines = [envelope(title(f"t{n % 50}", str(n))) for n in range(200)]
    write_file(tmp_path / "archives/titles.json/from another tool.json", *initial_lines)
    archive = archives["titles.json"]
    for name in ("newer", "newest"):
        line = envelope(
            title("t0", "earlier in the line"), title("t0", name), title(None)
        )
        archive.append(texts(spark, "line_text", line))

    archive_upkeep.compact_in_place(archive)
    compacted_rows = collect_sorted_rows(archive.read())
    archive_upkeep.compact_in_place(archive)

    assert len(compacted_rows) == 1
    assert collect_sorted_rows(archive.read()) == compacted_rows
    names = dict(
        collect_sorted_rows(
            read_records(spark, archive.folder, ["tconst", "primaryTitle"])
        )
    )
    assert names == {f"t{n}": str(150 + n) for n in range(50)} | {"t0": "newest"}


def test_reroutes_records_by_source_and_preserves_all_fields(spark, archives):
    first = rating("t1", source="a.tsv")
    second = rating("t2", source="b.tsv") | {"extra": [1]}
    messages = table(
        spark, "bulk_messages", [{"payload": envelope(None, first, second, first)}]
    )

    archive_upkeep.reroute(messages, archives)

    assert {
        name: json.loads(line) for name, line in collect_sorted_rows(archives.read())
    } == {
        "a.tsv.json": {"batch_size": 2, "records": [first, first]},
        "b.tsv.json": {"batch_size": 1, "records": [second]},
    }


def test_backfill_appends_each_missing_record_once(spark, archives):
    archive = archives.of_file(RATINGS_FILE)
    archived = rating("t1", "5.0")
    missing = rating("t1", "5.0", "9")
    archive.append(texts(spark, "line_text", envelope(archived)))
    payload = envelope(archived, missing, missing, rating("t2", source="other.tsv"))
    messages = table(spark, "bulk_messages", [{"payload": payload, "sent_at": at(0)}])

    reports = [
        collect_sorted_rows(
            archive_upkeep.backfill(messages, RATINGS_FILE, RATING_FIELDS, archive)
        )
        for _ in range(2)
    ]

    assert reports == [[("t1", 1, 1, at(0))], []]
    stored = collect_sorted_rows(read_records(spark, archive.folder, RATING_FIELDS))
    assert stored == [("t1", "5.0", None), ("t1", "5.0", "9")]


def test_export_never_quotes_or_trims_values(spark, tmp_path):
    characters = [
        c for c in map(chr, [*range(0x100), 0x2028, 0xFEFF]) if c not in "\t\r\n"
    ]
    values = [
        template.replace("?", c)
        for c in characters
        for template in ("?", "?a", "a?", "a??b")
    ]
    lines = texts(
        spark, "line_text", *[envelope({"a": value, "b": value}) for value in values]
    )

    archive_upkeep.export_archive(lines, str(tmp_path / "export"), ["a", "b"])

    (file,) = (tmp_path / "export").glob("*.tsv")
    assert file.read_bytes().decode().split("\n") == [
        "a\tb",
        *[f"{v}\t{v}" for v in values],
        "",
    ]


def test_exported_files_can_be_republished(spark, folder):
    values = ["#t1", '"quoted"', " padded ", "", "back\\slash", "a,b", "é", "\\N", "'"]
    record = dict(zip(TITLE_FIELDS, values, strict=True))
    topic = FolderTopic(spark, folder / "topic")

    archive_upkeep.export_archive(
        texts(spark, "line_text", envelope(record)), folder / "export"
    )
    publish(spark, topic, folder=str(folder / "export"))

    (published,) = [
        json.loads(payload)
        for (payload,) in collect_sorted_rows(topic.read(), "payload")
    ]
    assert published.pop("source_file").endswith(".tsv")
    assert published == record

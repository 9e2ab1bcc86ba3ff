import logging
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from reelfeed.plans.catalog import rebuild_catalog
from reelfeed.plans.publishing import publish
from reelfeed.schemas import RATING_FIELDS
from reelfeed.sinks.tables import StableTable, Table
from reelfeed.sources.topics import FolderTopic
from reelfeed.streaming.catalog import refresh_catalog
from reelfeed.streaming.runner import Schedule
from reelfeed.streaming.upserts import CumulativeCatalog, LiveCatalog, RatingsTable
from tests.support import (
    SimulatedCrash,
    envelope,
    rating,
    collect_sorted_rows,
    run_with_restarts,
    table,
    texts,
    title,
    write_file,
)

UPDATES = [
    rating("t1", "7.5", "20"),
    rating("t2", "\\N", "31"),
    rating("t4", "4.0"),
    rating("t5", "2.0", "2"),
    rating("t5", "3.0", "3"),
    rating("t9", "9.0", "9"),
]
CATALOG = [
    ("t1", 7.5, 20),
    ("t2", 6.0, 31),
    ("t3", None, None),
    ("t4", 4.0, None),
    ("t5", 2.0, 2),
    ("t5", 3.0, 3),
    ("t6", None, None),
]
UNRATED_CATALOG = [(f"t{n}", None, None) for n in range(1, 7)]


class CatalogJobHarness:
    """Run the catalog refresh job on six titles, four of which have a baseline rating."""

    def __init__(self, spark, path):
        baseline = [
            ("t1", "5.0", "10"),
            ("t2", "6.0", "30"),
            ("t3", "8.0", "40"),
            ("t5", "1", "1"),
        ]
        self.spark, self.path = spark, path
        self.archives = (
            write_file(
                path / "titles.json", envelope(*(title(f"t{n}") for n in range(1, 7)))
            ),
            write_file(
                path / "ratings.json", envelope(*(rating(*row) for row in baseline))
            ),
        )
        self.topic = FolderTopic(spark, str(path / "topic"), files_per_batch=1)
        self.catalog = Table(spark, str(path / "catalog"))

    def send(self, *payloads: str) -> None:
        self.topic.publish(texts(self.spark, "payload", *payloads))

    def run(self, interval=None, checkpoint="progress", **options) -> None:
        schedule = Schedule(str(self.path / checkpoint), interval)
        refresh_catalog(
            *self.archives, self.topic.follow(), self.catalog, schedule, **options
        )

    def ratings(self) -> list[tuple]:
        return collect_sorted_rows(self.catalog.read(), *RATING_FIELDS)


@pytest.fixture
def job(spark, tmp_path):
    return CatalogJobHarness(spark, tmp_path)


def test_each_non_empty_batch_overwrites_catalog(job):
    job.send(*map(envelope, UPDATES))
    job.run()
    assert job.ratings() == CATALOG

    job.send("not json", envelope())
    job.run()
    assert job.ratings() == CATALOG

    job.send(envelope(rating("t9", "9.0", "9")))
    job.run()
    assert job.ratings() == UNRATED_CATALOG


def test_logs_row_counts_and_up_to_five_sample_rows(job, caplog):
    job.send(envelope(*UPDATES))
    with caplog.at_level(logging.INFO, "reelfeed"):
        job.run()
    reports = [message.split("\n") for message in caplog.messages]
    assert [(lines[0], len(lines) - 1) for lines in reports] == [
        ("title archive: 6 rows", 5),
        ("rating archive: 4 rows", 4),
        ("catalog of batch 0: 7 rows", 5),
    ]


def test_empty_title_archive_produces_empty_catalog(job, caplog):
    write_file(job.path / "titles.json", envelope())
    job.send(envelope(*UPDATES))
    with caplog.at_level(logging.INFO, "reelfeed"):
        job.run()
    assert job.ratings() == []
    assert "catalog of batch 0: 0 rows" in caplog.messages


def test_new_checkpoint_replays_topic_and_overwrites_catalog(spark, job):
    job.send(envelope(*UPDATES))
    job.run()
    job.catalog.replace(job.catalog.read().limit(0))
    job.run(checkpoint="another")
    assert job.ratings() == CATALOG


@pytest.mark.parametrize("append", [False, True])
def test_batches_are_applied_exactly_once_across_restarts(
    spark, job, folder, monkeypatch, append
):
    for payload in ("not json", envelope(rating("t9")), envelope(*UPDATES), envelope()):
        job.send(payload)
    run_log = Table(spark, folder / "log")

    run_with_restarts(lambda: job.run(append=append, run_log=run_log), monkeypatch)

    expected = UNRATED_CATALOG + CATALOG if append else CATALOG
    assert sorted(job.ratings(), key=str) == sorted(expected, key=str)
    assert collect_sorted_rows(
        run_log.read(), "batch_no", "updates", "catalog_rows"
    ) == [
        (0, 0, None),
        (1, 1, 6),
        (2, 6, len(expected)),
        (3, 0, len(expected)),
    ]


def test_write_failure_is_logged_and_stops_job(spark, job, monkeypatch, caplog):
    def fail_write(*_):
        raise SimulatedCrash("the store is down")

    job.send(envelope(*UPDATES))
    monkeypatch.setattr(job.catalog, "replace", fail_write)

    with pytest.raises(StreamingQueryException):
        job.run()

    assert "the store is down" in caplog.text
    assert spark.streams.active == []


def test_job_with_trigger_interval_runs_until_stopped(spark, job):
    def wait_for_ratings(expected: list[tuple]) -> None:
        deadline = time.monotonic() + 60
        while not (job.catalog.exists() and job.ratings() == expected):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    job.catalog = StableTable(spark, job.catalog.folder)
    assert Schedule("anywhere").interval == "5 seconds"
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(job.run, "100 milliseconds")
        try:
            for records, expected in (
                (UPDATES, CATALOG),
                ([rating("t9")], UNRATED_CATALOG),
            ):
                job.send(envelope(*records))
                wait_for_ratings(expected)
            spark.streams.active[0].processAllAvailable()
            assert not job_future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
        job_future.result(60)


def test_rebuild_overwrites_existing_rows(spark, folder):
    target = Table(spark, folder)
    ratings_df = table(spark, "ratings", [])
    for key in ("t1", "t2"):
        updates_df = table(spark, "rating_updates", [rating(key, "5", "1")])
        rebuild_catalog(
            table(spark, "titles", [title(key)]), ratings_df, updates_df, target
        )
    assert collect_sorted_rows(target.read(), *RATING_FIELDS) == [("t2", 5.0, 1)]


def test_cumulative_catalog_is_initialized_before_first_update(spark, folder):
    titles_df = table(spark, "titles", [title("t1"), title("t2")])
    ratings_df = table(spark, "ratings", [rating("t1", "5.0", "10")])
    log_schema = table(spark, "rating_updates", []).schema
    empty_stream = spark.readStream.schema(log_schema).parquet(
        str((folder / "log").make_folder())
    )
    catalog = CumulativeCatalog(spark, folder / "catalog")

    catalog.follow(
        titles_df, ratings_df, empty_stream, Schedule.once(folder / "progress")
    )

    assert collect_sorted_rows(catalog.read(), *RATING_FIELDS) == [
        ("t1", 5.0, 10),
        ("t2", None, None),
    ]


def test_update_applies_to_late_arriving_title_and_replay_is_idempotent(spark, folder):
    bulk = FolderTopic(spark, folder / "bulk")
    live = FolderTopic(spark, folder / "live")
    catalog = LiveCatalog(spark, folder / "catalog")

    def run_once(checkpoint: str) -> list[tuple]:
        schedule = Schedule.once(folder / checkpoint)
        catalog.follow(
            table(spark, "titles", []), bulk.follow(), live.follow(), schedule
        )
        return collect_sorted_rows(catalog.read(), "primaryTitle", *RATING_FIELDS)

    live.publish(texts(spark, "payload", envelope(rating("t1", "7.5", "20"))))
    assert run_once("progress") == []
    bulk.publish(texts(spark, "payload", envelope(title("t1", "Late Arrival"))))
    assert run_once("progress") == [("Late Arrival", "t1", 7.5, 20)]
    assert run_once("from the start") == [("Late Arrival", "t1", 7.5, 20)]


@pytest.mark.parametrize("envelope_size", [1, 7])
def test_upsert_keeps_latest_update_from_folder_topic(
    spark, as_if_large, tmp_path, envelope_size
):
    live = FolderTopic(spark, f"{tmp_path}/live")
    target = RatingsTable(spark, f"{tmp_path}/stored")
    descending_votes = [f"t1\t9.0\t{votes}" for votes in range(11_000, 99, -1)]
    for lines in ([*descending_votes, "t1\t4.0\t50", "t2\t9.0\t100"], ["t2\t3.0\t30"]):
        path = write_file(tmp_path / "feed.tsv", "\t".join(RATING_FIELDS), *lines)
        publish(spark, live, [path], envelope_size=envelope_size)

    target.follow(
        table(spark, "ratings", []),
        live.follow(),
        Schedule.once(f"{tmp_path}/progress"),
    )

    assert collect_sorted_rows(target.read(), *RATING_FIELDS) == [
        ("t1", 4.0, 50),
        ("t2", 3.0, 30),
    ]

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.scratch import (
    SHARED_FOLDER_SETTING,
    get_checkpoint_folder,
    create_work_folder,
)
from reelfeed.sinks.tables import HIDDEN_FOLDER, StableTable, Table
from tests.support import SimulatedCrash, collect_sorted_rows


def ids(table) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(table.read())]


def test_appends_accumulate_until_replace(spark, folder):
    table = Table(spark, folder / "odd [name] *")
    table.append(spark.range(0, 2))
    table.append(spark.range(1, 3))
    assert ids(table) == [0, 1, 1, 2]
    table.replace(spark.range(7, 8))
    table.append(spark.range(8, 9))
    assert ids(Table(spark, table.folder)) == [7, 8]


def test_tagged_write_is_idempotent(spark, folder):
    for _ in range(2):
        Table(spark, folder).append(spark.range(2), "batch-1")
    Table(spark, folder).append(spark.range(2), "batch-11")
    assert ids(Table(spark, folder)) == [0, 0, 1, 1]


def test_failed_write_preserves_existing_rows_and_leaves_no_partial_output(
    spark, folder
):
    table = Table(spark, folder)
    table.replace(spark.range(2))
    entries_before = folder.names()
    failing_df = spark.range(9, numPartitions=1).filter(
        F.assert_true(F.col("id") < 5).isNull()
    )

    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)

    assert ids(table) == [0, 1]
    assert folder.names() == entries_before


def test_direct_parquet_read_returns_current_rows_or_fails(spark, folder):
    for table in (
        Table(spark, folder / "plain"),
        StableTable(spark, folder / "stable"),
    ):
        table.append(spark.range(3))
        for start in (10, 20):
            table.replace(spark.range(start, start + 2))

    assert collect_sorted_rows(spark.read.parquet(str(folder / "plain")), "id") == [
        (20,),
        (21,),
    ]
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(folder / "stable"))


@pytest.mark.parametrize("renames", [1, 2])
def test_replace_crash_between_renames_does_not_mix_snapshots(
    spark, folder, monkeypatch, renames
):
    original_move_to = Location.move_to
    remaining_renames = [True] * renames

    def move_or_crash(self, target):
        if not remaining_renames:
            raise SimulatedCrash
        remaining_renames.pop()
        original_move_to(self, target)

    Table(spark, folder).replace(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", move_or_crash)
        Table(spark, folder).replace(spark.range(5, 7), "new")

    assert sum(name.startswith("snapshot") for name in folder.names()) <= 1
    assert ids(Table(spark, folder)) == [5, 6]
    Table(spark, folder).replace(spark.range(99), "new")
    assert collect_sorted_rows(spark.read.parquet(str(folder)), "id") == [(5,), (6,)]


def test_append_listing_cost_does_not_grow_with_commit_count(
    spark, folder, monkeypatch
):
    table = Table(spark, folder / "table")
    original_names = Location.names
    entry_counts = []

    def list_and_count_entries(self):
        entries = original_names(self)
        entry_counts[-1] += len(entries)
        return entries

    monkeypatch.setattr(Location, "names", list_and_count_entries)
    for batch in range(50):
        entry_counts.append(0)
        table.adopt((folder / "written").make_folder(), f"batch-{batch}")

    assert entry_counts[49] == entry_counts[4] == 1
    assert len(table.paths()) == 50


def test_long_running_writer_can_append_after_other_writers_replace(spark, folder):
    appender = Table(spark, folder)
    appender.append(spark.range(1))
    for start in (10, 20):
        Table(spark, folder).replace(spark.range(start, start + 1))
    appender.append(spark.range(30, 31))
    assert ids(appender) == [20, 30]


def test_stable_table_snapshot_remains_readable_after_next_replace(spark, folder):
    table = StableTable(spark, folder)
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert snapshot_df.count() == 1


def test_writer_expires_only_its_own_snapshots(spark, folder):
    Table(spark, folder).replace(spark.range(1), "earlier-run")
    table = Table(spark, folder)
    for tag in "abcd":
        table.replace(spark.range(1), tag)
    commits = [*(folder / HIDDEN_FOLDER).names(), *folder.names()]
    assert [name.split("-", 1)[1] for name in commits if "=" in name] == [
        "earlier-run",
        "c",
        "d",
    ]


def test_rewrite_preserves_concurrent_appends(spark, folder):
    table = Table(spark, folder)
    table.append(spark.range(1, 3))

    def scale_with_concurrent_appends(df):
        for new_id in (5, 6):
            Table(spark, folder).append(spark.range(new_id, new_id + 1))
        return df.withColumn("id", F.col("id") * 10)

    table.rewrite(scale_with_concurrent_appends)
    assert ids(table) == [5, 6, 10, 20]


def test_reading_table_without_commits_requires_schema(spark, folder):
    assert ids(Table(spark, folder / "new", "id bigint")) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, folder / "new").read()


def sum_by_id(df):
    return df.groupBy("id").agg(F.sum("n").alias("n"))


def test_work_folders_are_unique_and_inside_shared_folder(spark):
    first = create_work_folder(spark)
    second = create_work_folder(spark)
    assert str(first) != str(second)
    assert get_checkpoint_folder(spark) in str(first)


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))

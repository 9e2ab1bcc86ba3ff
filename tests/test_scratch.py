"""Test that a step retains its result and cleans up intermediate tables and shuffle files."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reelfeed.scratch import SHUFFLE_CLEANUP_SETTING, run_step, materialize


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def list_shuffle_files(spark) -> set[Path]:
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    folders = [Path(folder) for folder in block_manager.localDirsString()]
    return {file for folder in folders for file in folder.glob("*/shuffle_*")}


def test_step_removes_only_its_own_intermediate_tables(spark):
    files = {}

    def inner_step(df):
        doubled_df = materialize(df.selectExpr("2 * id AS id"))
        files["inner"] = get_input_files(doubled_df)
        return doubled_df

    def outer_step():
        numbers_df = materialize(spark.range(3))
        doubled_df = run_step(spark, lambda: inner_step(numbers_df))
        files["outer"] = get_input_files(numbers_df) + get_input_files(doubled_df)
        assert {file.exists() for file in files["inner"]} == {False}
        assert {file.exists() for file in files["outer"]} == {True}
        return numbers_df.union(doubled_df)

    result_df = run_step(spark, outer_step)

    assert {file.exists() for file in files["outer"]} == {False}
    assert sorted(row.id for row in result_df.collect()) == [0, 0, 1, 2, 2, 4]


def test_step_removes_shuffle_files(spark):
    files_before = list_shuffle_files(spark)

    result_df = run_step(spark, lambda: spark.range(100).repartition(4, "id"))

    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= files_before
    assert len(result_df.collect()) == 100


def test_failed_step_cleans_up_and_restores_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    files = []

    def failing_step():
        files.extend(get_input_files(materialize(spark.range(3))))
        raise ValueError("no rows")

    with pytest.raises(ValueError, match="no rows"):
        run_step(spark, failing_step)

    assert {file.exists() for file in files} == {False}
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    assert get_input_files(materialize(spark.range(3))) == []

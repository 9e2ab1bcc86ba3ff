"""Helpers for building small inputs and for comparing results."""

import io
import json
import math
from collections.abc import Callable
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reelfeed.definitions import with_record_views
from reelfeed.filesystem import Location
from reelfeed.sources.dataset import TABLE_SCHEMAS
from reelfeed.sources.listings import create_listing_df

START_TIME = datetime(2025, 3, 3)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def envelope(*records: dict | None) -> str:
    return json.dumps({"batch_size": len(records), "records": records})


def rating(tconst, average=None, votes=None, source="/drop/title.ratings.tsv") -> dict:
    return {
        "tconst": tconst,
        "averageRating": average,
        "numVotes": votes,
        "source_file": source,
    }


def title(tconst, name="A Title", source="/drop/title.basics.tsv", **fields) -> dict:
    defaults = {
        "tconst": tconst,
        "titleType": "movie",
        "primaryTitle": name,
        "source_file": source,
    }
    return defaults | fields


def with_ids(rows: list[dict]) -> list[dict]:
    """Return the rows with sequential IDs starting at 1, preserving any existing IDs."""
    id_columns = ("row_no", "line_no", "update_id", "offset_no")
    return [dict.fromkeys(id_columns, index) | row for index, row in enumerate(rows, 1)]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. IDs default to a sequence, other fields to null."""
    rows_with_ids = with_ids(rows)
    columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    return create_listing_df(
        spark,
        [tuple(map(row.get, columns)) for row in rows_with_ids],
        TABLE_SCHEMAS[name],
    )


def texts(spark: SparkSession, column: str, *values: str) -> DataFrame:
    """Create a DataFrame with one string column and one partition, so it is written as a single file."""
    return create_listing_df(
        spark, [(value,) for value in values], f"{column} string"
    ).coalesce(1)


def write_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows decoded by the DataFrame's file scans after Parquet data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    parquet_scans = [
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def run_with_restarts(job: Callable, monkeypatch):
    """Crash the job after each committed write and restart it until it completes."""
    original_move_to = Location.move_to

    def move_and_crash(self, target):
        original_move_to(self, target)
        raise SimulatedCrash("stopped after a commit")

    with monkeypatch.context() as patched:
        patched.setattr(Location, "move_to", move_and_crash)
        for _ in range(50):
            try:
                return job()
            except (SimulatedCrash, StreamingQueryException) as error:
                if "stopped after a commit" not in str(error):
                    raise
    raise AssertionError("the job makes no progress between its stops")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def query_record_views(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement against the shared record views and return the rows as dicts."""
    return run_sql(data_dir, with_record_views(statement)).to_pylist()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point noise."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_table = actual.toArrow()
    actual_only = _subtract_rows(actual_table, expected)
    expected_only = _subtract_rows(expected, actual_table)
    for actual_row, expected_row in zip(actual_only, expected_only):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_only) == len(expected_only)


def _subtract_rows(left: pa.Table, right: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("these", left).register("those", right)
        difference = pa.table(connection.sql("FROM these EXCEPT ALL FROM those"))
    return sorted(
        (tuple(row.values()) for row in difference.to_pylist()), key=_sort_key
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
    return a == b


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return True, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return True, round(value, 8)
    return value is not None, value

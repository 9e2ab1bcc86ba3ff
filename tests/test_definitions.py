"""Check that every query with a SQL definition returns the same result as that SQL."""

import pyarrow as pa
import pytest

from reelfeed.definitions import get_all_queries, get_sql_definition
from tests.support import assert_same_table, run_sql, settings

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

NON_DEFAULT_SESSION_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.session.timeZone": "America/New_York",
}


def assert_query_matches_sql(
    spark, name: str, data_dir: str, may_be_empty: bool = False
) -> None:
    expected = run_sql(data_dir, get_sql_definition(QUERIES[name]))
    assert may_be_empty or expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("values", [[1.0], [1.0, 1.0, 1.0], [1.0, 1.001], [1.0, None]])
def test_assert_same_table_detects_row_count_or_value_mismatch(spark, values):
    actual_df = spark.range(2).selectExpr("1D AS value")
    assert_same_table(actual_df, pa.table({"value": [1.0, 1.0 + 1e-14]}))
    with pytest.raises(AssertionError):
        assert_same_table(actual_df, pa.table({"value": values}))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_recorded_data(spark, data_dir, name):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_data_code_paths_match_sql_on_edge_cases(
    spark, awkward_dir, as_if_large, name
):
    with settings(spark, NON_DEFAULT_SESSION_SETTINGS):
        assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir, may_be_empty=True)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelfeed.llm import queries
from reelfeed.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.support import (
    ODD_ROWS,
    assert_clashing_columns_preserved,
    run_reference_query,
    documents,
    numbered,
    with_clashing_columns,
)
from tests.support import assert_same_table, collect_sorted_rows

# Heavy hitters by counter limit: none with 1, the empty text with 3, all duplicates with 100.
COUNTERS = [1, 3, 100]


@given(st.lists(st.lists(st.integers(0, 12))), st.integers(1, 6))
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    summary = misra_gries(batches, counters)
    exact_counts = Counter(item for batch in batches for item in batch)
    assert len(summary) <= counters
    assert all(
        0 <= exact_counts[item] - summary[item] <= exact_counts.total() / (counters + 1)
        for item in exact_counts
    )


def test_duplicate_groups_match_reference_query(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    expected = run_reference_query("exact_duplicate_groups", documents=docs_df)
    assert_same_table(queries.exact_duplicate_groups(spark, data_dir), expected)


def test_collapses_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a \t\r\n\v\f b",
        "a\nb",
        " a b",
        "\n\na  b",
        "a\xa0b",
        "A b",
        None,
        "",
        " ",
    ]
    actual = collect_sorted_rows(
        find_exact_duplicates(numbered(spark, texts)), "doc_id", "keep_id"
    )
    assert [keep_id for _, keep_id in actual] == [0, 0, 0, 3, 3, 5, 6, 7, 7, 9]


@pytest.mark.parametrize("counters", COUNTERS)
def test_deduplicates_edge_case_rows_with_and_without_heavy_hitters(spark, counters):
    docs_df = documents(spark, [*ODD_ROWS, (1, None)])
    expected = run_reference_query("exact_duplicate_groups", documents=docs_df)
    deduplicated_df = drop_exact_duplicates(
        with_clashing_columns(docs_df), counters=counters
    )

    assert_same_table(find_exact_duplicates(docs_df, counters=counters), expected)
    expected_rows = [ODD_ROWS[i] for i in (0, 2, 3, 4, 6, 7, 9, 11)]
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        expected_rows
    )
    assert_clashing_columns_preserved(deduplicated_df)


def test_heavy_hitters_do_not_cause_partition_skew(spark):
    text = F.when(F.col("id") % 3 == 1, "copied").otherwise(F.col("id").cast("string"))
    docs_df = (
        spark.range(9000, numPartitions=6).select("id", text).toDF("doc_id", "text")
    )

    duplicates = find_exact_duplicates(docs_df, counters=8).withColumn(
        "task", F.spark_partition_id()
    )
    duplicates = collect_sorted_rows(
        duplicates.filter("group_size = 3000"), "task", "keep_id", "kept"
    )

    assert Counter(row[1:] for row in duplicates) == {(1, True): 1, (1, False): 2999}
    assert (
        max(Counter(partition_id for partition_id, *_ in duplicates).values()) <= 1500
    )


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []

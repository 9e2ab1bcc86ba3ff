from pyspark.sql import functions as F

from reelfeed.llm import queries
from reelfeed.llm.line_dedup import find_boilerplate_lines, drop_boilerplate, url_host
from reelfeed.sources.listings import create_listing_df
from tests.llm.support import (
    ODD_ROWS,
    assert_clashing_columns_preserved,
    run_reference_query,
    with_clashing_columns,
)
from tests.support import assert_same_table, collect_sorted_rows, texts

SCHEMA = "doc_id bigint, source string, text string"


def get_cleaned_texts(spark, pages: list[tuple], **options) -> list[str]:
    docs = create_listing_df(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)], SCHEMA
    )
    result = drop_boilerplate(docs, "source", **options)
    return [text for _, text in collect_sorted_rows(result, "doc_id", "text")]


def test_boilerplate_removal_matches_reference_query(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    expected = run_reference_query("texts_without_boilerplate", documents=docs)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(queries.texts_without_boilerplate(spark, data_dir), expected)


def test_boilerplate_is_detected_per_site(spark):
    small = [
        ("small", "menu\none"),
        ("small", "two\n\t menu\r\n\nmenu\nend"),
        ("small", "menu"),
    ]
    large = [("large", "menu")] * 3 + [("large", None)] * 4
    result = get_cleaned_texts(spark, small + large, max_ratio=0.5, min_pages=2)
    assert result == ["one", "two\n\nend", "", *["menu"] * 3, *[None] * 4]


def test_keeps_lines_at_max_ratio_or_below_min_pages(spark):
    pages = [("s", "half\n"), ("s", "half\n"), ("s", "own\nown\nown\n"), ("s", "")]
    pages += [("tiny", "only page"), (None, "no site"), (None, "no site")]
    assert get_cleaned_texts(spark, pages, max_ratio=0.5, min_pages=2) == [
        text for _, text in pages
    ]


def test_ratio_threshold_applies_to_all_site_sizes(spark):
    sizes = (2, 4, 50, 199, 200)
    pages = [
        (f"s{size}", f"page {n}" + "\nmenu" * (n < 2))
        for size in sizes
        for n in range(size)
    ]
    expected = [
        text if site == "s200" else text.removesuffix("\nmenu") for site, text in pages
    ]
    assert get_cleaned_texts(spark, pages) == expected


def test_duplicate_texts_lose_only_lines_shared_with_other_texts(spark):
    pages = [("s", "story\nmenu")] * 6 + [("s", "other\nmenu")]
    assert get_cleaned_texts(spark, pages) == ["story"] * 6 + ["other"]


def test_edge_case_rows_match_reference_query_without_broadcast(spark, as_if_large):
    many_lines = "\n".join(map(str, range(5000)))
    rows = [(doc_id, "s", text and f"{text}\nfooter") for doc_id, text in ODD_ROWS]
    rows += [(8, "t", many_lines)] * 5 + [(9, None, "footer")] * 6
    rows += [(10, "t", f"{many_lines}\nown")]
    docs = create_listing_df(spark, rows, SCHEMA)

    result = drop_boilerplate(with_clashing_columns(docs), "source")

    expected = run_reference_query("texts_without_boilerplate", documents=docs)
    assert_same_table(result.select(expected.column_names), expected)
    assert_clashing_columns_preserved(result)


def test_report_counts_pages_not_occurrences(spark):
    docs = create_listing_df(
        spark, [(1, "s", "a\na\nb"), (2, "s", "a"), (3, "s", "c"), (4, "s", "")], SCHEMA
    )
    report = find_boilerplate_lines(docs, "source", max_ratio=0.3, min_pages=1)
    assert collect_sorted_rows(report, "site", "pages", "site_pages", "ratio") == [
        ("s", 2, 4, 0.5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert get_cleaned_texts(spark, []) == []


def test_extracts_host_from_url(spark):
    urls = texts(spark, "url", "https://WWW.Example.org:81/a?b", "not an address", None)
    assert collect_sorted_rows(urls.select(url_host(F.col("url")))) == [
        (None,),
        (None,),
        ("www.example.org",),
    ]

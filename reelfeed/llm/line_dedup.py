"""Boilerplate removal: drop lines that appear on too many pages of the same site.

Texts are split on line feeds, and lines are compared by a 64-bit hash after trimming ASCII
whitespace. A line counts once per page, every row counts as a page (including duplicates), and
pages are never truncated. Blank lines are never boilerplate. Pages with null or empty text count
towards their site's total. Pages with a null site do not belong to any site.

On a small site, even a line that occurs once exceeds the ratio. To avoid such false positives, a
line must appear in at least two distinct texts of its site. Beyond that, the same ratio threshold
applies to sites of every size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.llm.columns import column, pack, unpack
from reelfeed.operators.joins import join_lookup

MAX_RATIO = 0.01

# Each site's hashes are bucketed so that a line lookup scans only a few of them.
_NUM_BUCKETS = 256


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL for use as the site key, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def find_boilerplate_lines(
    pages: DataFrame,
    site_col: str,
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = 1,
) -> DataFrame:
    """Return the ``site`` and ``line_hash`` of each boilerplate line.

    A line must appear on at least ``min_pages`` pages and on more than ``max_ratio`` of its site's
    pages. A line exactly at the ratio, or only in duplicates of one text, is not boilerplate. Only
    hashes are shuffled, after map-side aggregation, so neither a huge site nor a very common line
    causes task skew.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be positive")
    pages = pages.select(
        column(site_col).alias("site"),
        F.xxhash64(column(text_col).cast("string")).alias("text_hash"),
        _split_lines(text_col).alias("lines"),
    )
    pages = pages.filter(F.col("site").isNotNull())
    hashes = F.array_distinct(F.transform("lines", _line_hash))
    in_multiple_texts = F.min("text_hash") != F.max("text_hash")
    repeated_lines = (
        pages.select("site", "text_hash", F.explode(hashes).alias("line_hash"))
        .groupBy("site", "line_hash")
        .agg(F.count("line_hash").alias("pages"), in_multiple_texts.alias("repeats"))
        .filter(F.col("repeats") & (F.col("pages") >= max(min_pages, 1)))
        .drop("repeats")
    )
    site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    line_stats = join_lookup(repeated_lines, site_totals, "site")
    line_stats = line_stats.withColumn("ratio", F.col("pages") / F.col("site_pages"))
    return line_stats.filter(F.col("ratio") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    site_col: str,
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = 1,
) -> DataFrame:
    """Remove boilerplate lines from each page and add ``n_lines`` and ``n_dropped`` counts.

    The remaining lines keep their order and content. A page with only boilerplate becomes empty,
    and null text stays null with zero lines. Empty input produces empty output.

    Each page is joined to a single row holding all of its site's boilerplate. That row is bounded
    regardless of site size: it has fewer hashes than the average number of lines per page divided
    by ``max_ratio``.
    """
    boilerplate = find_boilerplate_lines(
        pages, site_col, text_col, max_ratio, min_pages
    )
    site_lookup = (
        boilerplate.groupBy("site", _bucket(F.col("line_hash")).alias("bucket"))
        .agg(F.collect_list("line_hash").alias("hashes"))
        .groupBy("site")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "hashes"))).alias(
                "boilerplate"
            )
        )
    )

    def is_content(line: Column) -> Column:
        line_hash = _line_hash(line)
        bucket = F.try_element_at("boilerplate", _bucket(line_hash))
        return ~F.coalesce(F.array_contains(bucket, line_hash), F.lit(False))

    packed = pack(pages, site=column(site_col), text=column(text_col))
    joined = join_lookup(packed, site_lookup, "site", "left").withColumn(
        "lines", _split_lines("text")
    )
    cleaned = joined.withColumn("content", F.filter("lines", is_content))
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "content")
    )
    count_cols = {"n_lines": n_lines, "n_dropped": n_lines - n_kept}
    return unpack(cleaned, **{text_col: F.array_join("content", "\n")} | count_cols)


def _split_lines(text_col: str) -> Column:
    return F.split(column(text_col).cast("string"), "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(" \t\v\f\r"))
    return F.nullif(F.xxhash64(trimmed), F.xxhash64(F.lit("")))


def _bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_NUM_BUCKETS))

"""Skew-aware exact deduplication that avoids shuffling heavily duplicated texts.

Misra-Gries summaries identify candidate heavy-hitter digests, and an exact count verifies them. The
canonical row ids of those few groups are broadcast, so their duplicates are resolved map-side. All
other groups are known to be small and are deduplicated with a regular shuffle.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null is treated as
empty, and texts are hashed without truncation. Among duplicates, the row with the smallest id is
kept (nulls last); if several rows share that id, only one of them is kept.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelfeed.llm.columns import column, nulls_last, pack, text_or_empty, unpack
from reelfeed.scratch import as_table

# Maximum heavy hitters to broadcast. No shuffled group exceeds 1 / MAX_COUNTERS of the rows.
MAX_COUNTERS = 10_000

# Matches runs of ASCII whitespace that are not already a single space.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text_col: str) -> Column:
    """Return the 32-byte SHA-256 digest of the text after collapsing whitespace."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(text_col), _WHITESPACE_PATTERN, " "), 256)
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Duplicate rows all count towards ``group_size``. Only the id and text columns are read. Empty
    input produces empty output.
    """
    digests = _materialize_digests(docs, id_col, text_col)
    hot_keys = F.broadcast(find_heavy_hitters(digests, counters))
    hot_df = digests.join(hot_keys, "digest").withColumn(
        "kept", F.col("serial") == F.col("winner")
    )

    rank_window = _digest_window("serial")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cold_df = digests.join(hot_keys, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(rank_window) == 1,
        }
    )
    sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    combined = hot_df.drop("winner").unionByName(cold_df)
    return combined.select("doc_id", "keep_id", "group_size", "kept", sha256)


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Keep one full row per distinct text, dropping heavy-hitter duplicates before the shuffle."""
    hot_keys = find_heavy_hitters(
        _materialize_digests(docs, id_col, text_col), counters
    )
    packed = pack(docs, doc_id=column(id_col), digest=text_digest(text_col))
    is_candidate = F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    candidates = packed.join(F.broadcast(hot_keys), "digest", "left").filter(
        is_candidate
    )
    ranked = candidates.withColumn("place", F.row_number().over(_digest_window()))
    return unpack(ranked.filter(F.col("place") == 1))


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the group size and canonical row of each heavy hitter.

    A heavy hitter is a duplicated digest found in more than ``1 / (counters + 1)`` of the rows.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        )
        if summary:
            yield pa.record_batch(
                {"digest": list(summary), "at_least": list(summary.values())}
            )

    # Summing the summaries and keeping the top counters preserves the Misra-Gries guarantee.
    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, at_least bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("at_least").alias("at_least"))
    candidates = merged.orderBy(F.desc("at_least"), "digest").limit(counters)

    canonical_row = F.min(F.struct(nulls_last(F.col("doc_id")).alias("id"), "serial"))
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            canonical_row["id"]["value"].alias("keep_id"),
            canonical_row["serial"].alias("winner"),
            F.count("*").alias("group_size"),
        )
    )
    is_heavy_hitter = F.col("group_size") > max(1, digests.count() // (counters + 1))
    return as_table(exact_counts.filter(is_heavy_hitter))


def misra_gries(batches: Iterable[list], counters: int) -> Counter:
    """Return up to ``counters`` items, each undercounted by at most ``total / (counters + 1)``.

    Batches are merged following Agarwal et al., "Mergeable summaries" (PODS 2012).
    """
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            cutoff = nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {item: n - cutoff for item, n in summary.items() if n > cutoff}
            )
    return summary


def _materialize_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Materialise digests so that texts are hashed once and the ``serial`` row id is stable."""
    return as_table(
        docs.select(
            column(id_col).alias("doc_id"),
            text_digest(text_col).alias("digest"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )


def _digest_window(*tie_breakers: str) -> WindowSpec:
    return Window.partitionBy("digest").orderBy(
        F.asc_nulls_last("doc_id"), *tie_breakers
    )

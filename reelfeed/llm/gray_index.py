"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share most of their leading bits. Each index node
stores two masks: the bits set in all of its fingerprints (``ones``) and the bits unset in all of
them (``zeros``). If one node has a one where another has a zero, every pair across them differs at
that bit. These mismatches accumulate during top-down traversal, and a node pair is pruned as soon
as they exceed the maximum distance (Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce", EDBT 2015).

Fingerprints within distance d match on at least one of d + 1 bit blocks. One index is therefore
built per block, sorted with that block first, and any mismatch inside the block also prunes a pair.

Sorted fingerprints are split into fixed-size pages, regardless of how many share a block. Levels
above the pages are DataFrames; levels within a page pair are arrays local to a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.operators.ordered import number_rows
from reelfeed.scratch import as_table

PAGE_SIZE = 1024

# Fan-out is 2 ** UPPER_BITS above the page level and LOWER_FAN_OUT within a page.
UPPER_BITS = 5
LOWER_FAN_OUT = 4

_PAGE_PAIRS_PER_BATCH = 256


def find_spanning_edges(
    df: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each connected component of close fingerprints.

    Nodes are the distinct values of ``fingerprint``. Each task reduces its pairs to star graphs, so
    a dense cluster yields about one edge per member. The endpoints of an edge are therefore in the
    same component, but not necessarily within ``max_distance`` of each other.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGE_PAIRS_PER_BATCH):
                edges = [
                    _to_star_edges(
                        find_close_pairs(
                            _values(a), _values(b), block.as_py(), max_distance
                        )
                    )
                    for block, a, b in zip(
                        *batch.slice(start, _PAGE_PAIRS_PER_BATCH).columns
                    )
                ]
                yield pa.record_batch(
                    list(_to_star_edges(np.hstack(edges))), ["a", "b"]
                )

    pages = build_pages(df, max_distance, page_size)
    pairs = find_candidate_page_pairs(pages, max_distance)
    for side in "ab":
        members = pages.select("block", F.col("page").alias(side), F.col("members"))
        pairs = pairs.join(members, ["block", side]).withColumnRenamed(
            "members", f"in_{side}"
        )
    return pairs.select("block", "in_a", "in_b").mapInArrow(
        generate_edges, "a bigint, b bigint"
    )


def build_pages(
    df: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build numbered pages of ``members`` per ``block`` mask, with their ``ones`` and ``zeros``."""
    width = 64 // (max_distance + 1)
    rotations = [
        _rotate_block_to_front(i * width, width) for i in range(max_distance + 1)
    ]
    entries = df.select("fingerprint", F.inline(F.array(*rotations)))
    # The rank of a Gray code is the prefix XOR of its bits.
    for shift in (1, 2, 4, 8, 16, 32):
        parity = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        entries = entries.withColumn("rank", parity)
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", "fingerprint")))
    return as_table(
        number_rows(entries, ["block"], ["rank"])
        .groupBy("block", F.expr(f"(position - 1) div {page_size}").alias("page"))
        .agg(
            F.bit_and("fingerprint").alias("ones"),
            F.bitwise_not(F.bit_or("fingerprint")).alias("zeros"),
            sorted_entries["fingerprint"].alias("members"),
        )
    )


def find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the index top-down to find pages ``a`` <= ``b`` that may contain a close pair."""
    last_page = pages.agg(F.max("page")).first()[0] or 0
    root = F.lit(0).cast("bigint")
    pairs = pages.filter(F.col("page") == 0).select(
        "block", root.alias("a"), root.alias("b")
    )
    diff_bits = F.expr("(ones_a & zeros_b) | (zeros_a & ones_b)")
    shares_block = diff_bits.bitwiseAND(F.col("block")) == 0
    is_candidate = shares_block & (F.bit_count(diff_bits) <= max_distance)
    for shift in reversed(range(0, last_page.bit_length(), UPPER_BITS)):
        nodes = (
            pages.groupBy("block", F.shiftright("page", shift).alias("node"))
            .agg(F.bit_and("ones"), F.bit_and("zeros"))
            .withColumn("parent", F.shiftright("node", UPPER_BITS))
        )
        for side in "ab":
            children = nodes.toDF(
                "block", f"child_{side}", f"ones_{side}", f"zeros_{side}", side
            )
            pairs = pairs.join(children, ["block", side])
        pairs = pairs.filter((F.col("child_a") <= F.col("child_b")) & is_candidate)
        pairs = pairs.select(
            "block", F.col("child_a").alias("a"), F.col("child_b").alias("b")
        )
    return pairs


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, block_mask: int, max_distance: int
) -> np.ndarray:
    """Return the close pairs across two pages that match on the block, one per matrix column."""
    num_leaves = LOWER_FAN_OUT
    while num_leaves < max(len(left), len(right)):
        num_leaves *= LOWER_FAN_OUT
    offsets_a, offsets_b = np.divmod(np.arange(LOWER_FAN_OUT**2), LOWER_FAN_OUT)
    a = b = np.zeros(1, np.int64)
    for (ones_a, zeros_a), (ones_b, zeros_b) in zip(
        _build_tree_levels(left, num_leaves), _build_tree_levels(right, num_leaves)
    ):
        a = (a[:, None] * LOWER_FAN_OUT + offsets_a).ravel()
        b = (b[:, None] * LOWER_FAN_OUT + offsets_b).ravel()
        diff_bits = (ones_a[a] & zeros_b[b]) | (zeros_a[a] & ones_b[b])
        is_close = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        is_candidate = is_close & (diff_bits & block_mask == 0)
        a, b = a[is_candidate], b[is_candidate]
    pairs = np.stack([left[a], right[b]])
    return pairs[:, pairs[0] != pairs[1]]


def _build_tree_levels(members: np.ndarray, num_leaves: int) -> list[np.ndarray]:
    """Build a page's ones and zeros masks, top level first. Padding sets both, so never matches."""
    level = np.full((2, num_leaves), -1, np.int64)
    level[:, : len(members)] = members, ~members
    levels = [level]
    while level.shape[1] > LOWER_FAN_OUT:
        level = np.bitwise_and.reduce(level.reshape(2, -1, LOWER_FAN_OUT), axis=2)
        levels.append(level)
    return levels[::-1]


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star graph centred on its smallest node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    star_edges = np.stack([nodes, nodes[root]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def _rotate_block_to_front(start: int, width: int) -> Column:
    """Return a struct of the block's mask and the fingerprint rotated to start with that block."""
    mask = ((1 << width) - 1) << (64 - start - width)
    signed_mask = F.lit(mask - (mask >> 63 << 64)).cast("bigint")
    wrapped = F.shiftrightunsigned("fingerprint", -start % 64)
    rotated = F.shiftleft("fingerprint", start).bitwiseOR(wrapped)
    return F.struct(signed_mask.alias("block"), rotated.alias("rank"))


def _values(page: pa.ListScalar) -> np.ndarray:
    return page.values.to_numpy()

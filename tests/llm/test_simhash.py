import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelfeed.llm import queries
from reelfeed.llm.gray_index import (
    build_pages,
    find_close_pairs,
    find_candidate_page_pairs,
    find_spanning_edges,
)
from reelfeed.llm.simhash import drop_near_duplicates, find_near_duplicates, fingerprint
from reelfeed.sources.listings import create_listing_df
from tests.llm.support import (
    ODD_ROWS,
    assert_clashing_columns_preserved,
    documents,
    numbered,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 3]).encode(), 42).intdigest()
        for n in starts
    ]
    is_set = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if is_set[bit])


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def brute_force_groups(fingerprints: dict, max_distance: int) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random bit flips, so many share a block without being near-duplicates."""
    rng = random.Random(count)
    values = [0, ALL_BITS, 1 << 63, *(rng.getrandbits(64) for _ in range(5))]
    while len(values) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted({value - (value >> 63 << 64) for value in values})


def create_fingerprints_df(spark, values):
    return create_listing_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        "One",
        "ONE two",
        "a b c d",
        "a\vb\fc\r\nd ",
        "É\xa0x\x1cy z w",
        "x x x x y",
        "",
        None,
    ]
    actual = collect_sorted_rows(
        numbered(spark, texts).select("doc_id", fingerprint("text"))
    )
    assert [simhash & ALL_BITS for _, simhash in actual] == list(
        map(plain_fingerprint, texts)
    )


def test_close_pairs_match_brute_force():
    values = generate_clustered_fingerprints(400)
    left = values[:250]
    right = values[190:]
    block_mask = 0xFFFF << 20
    actual = find_close_pairs(np.array(left), np.array(right), block_mask, 3)
    assert sorted(map(tuple, actual.T.tolist())) == [
        (a, b)
        for a in left
        for b in right
        if 0 < ((a ^ b) & ALL_BITS).bit_count() <= 3 and not (a ^ b) & block_mask
    ]


@pytest.mark.parametrize("distance, page_size", [(0, 64), (2, 7), (4, 50)])
def test_index_connected_components_match_brute_force(spark, distance, page_size):
    values = generate_clustered_fingerprints(700)
    edges = find_spanning_edges(
        create_fingerprints_df(spark, values), distance, page_size
    ).collect()
    assert reference_connected_components(values, edges) == brute_force_groups(
        dict(zip(values, values)), distance
    )


def test_pages_are_in_gray_code_order_and_most_pairs_are_pruned(spark):
    rng = random.Random(1)
    # All fingerprints share their leading block, like variants of a heavily duplicated text.
    values = {rng.getrandbits(43) for _ in range(4000)}
    pages = build_pages(create_fingerprints_df(spark, values), 2, page_size=4)

    leading_pages = collect_sorted_rows(pages.filter("block < 0"), "page", "members")
    ranks = []
    for code in (code for _, members in leading_pages for code in members):
        ranks.append(int(np.bitwise_xor.reduce(code >> np.arange(64))))
    assert (
        ranks == sorted(ranks)
        and max(len(members) for _, members in leading_pages) == 4
    )
    assert (
        find_candidate_page_pairs(pages, 2).count() < 0.2 * len(leading_pages) ** 2 / 2
    )


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    docs = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in docs}
    groups = brute_force_groups(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, data_dir)) == expected
    )


def test_near_duplicates_are_grouped_transitively(spark, as_if_large):
    words = generate_text("chain", 6000).split()
    texts = [" ".join(words[2 * step :]) for step in range(60)] + [
        generate_text("other", 50)
    ] * 9
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = brute_force_groups(fingerprints, 2)

    actual = collect_sorted_rows(
        find_near_duplicates(numbered(spark, texts)), "doc_id", "component_id"
    )

    assert any(
        (fingerprints[doc_id] ^ fingerprints[group_id]).bit_count() > 2
        for doc_id, group_id in expected.items()
    )
    assert dict(actual) == expected


def test_assigns_groups_to_all_edge_case_rows(spark):
    actual = collect_sorted_rows(find_near_duplicates(documents(spark, ODD_ROWS)))
    group_ids = [1, 1, 1, 4, 5, 5, 6, 6, 6, None, 1, -7]
    assert Counter(
        (doc_id, simhash & ALL_BITS, group_id) for doc_id, simhash, group_id in actual
    ) == Counter(
        (doc_id, plain_fingerprint(text), group_id)
        for (doc_id, text), group_id in zip(ODD_ROWS, group_ids)
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, ODD_ROWS))
    )
    expected = [ODD_ROWS[index] for index in (0, 3, 4, 6, 7, 9, 11)]
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )
    assert_clashing_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("operator", [find_near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []

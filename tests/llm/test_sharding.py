import zlib
from collections import Counter, defaultdict

import pytest

from reelfeed.llm import queries
from reelfeed.llm.sharding import (
    RecordFields,
    ShardMap,
    ShardMapStore,
    assign_shards,
    find_moved_records,
    assign_shard_positions,
    rebalance,
    compute_slot_bytes,
    write_shards,
)
from tests.llm.support import (
    LONG_TEXT,
    ODD_ROWS,
    assert_clashing_columns_preserved,
    documents,
    numbered,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

TEXTS = [generate_text(i, 2 + i % 37) for i in range(1200)]


@pytest.fixture
def fields(spark) -> RecordFields:
    return RecordFields.of_texts()


def shard_sizes(docs, shard_map, fields) -> list[int]:
    sizes = Counter()
    for row in assign_shards(docs, shard_map, fields).collect():
        sizes[row.shard] += len(row.text.encode()) + 1
    assert sorted(sizes) == list(range(shard_map.shards))
    return list(sizes.values())


def assert_contiguous_positions(positions: list[tuple]) -> None:
    counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]


def test_assigns_all_documents_to_balanced_shards_with_contiguous_positions(
    spark, data_dir
):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    rows = queries.document_shards(spark, data_dir).collect()

    sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        data = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[row.shard] += row.size
        shards_by_text[data].add(row.shard)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) < 1.002 * min(sizes.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])


def test_heavily_duplicated_text_is_spread_across_shards(spark, fields):
    docs = numbered(spark, TEXTS + [generate_text("copied", 20)] * 600)
    shard_map = rebalance(docs, ShardMap.striped(8), fields)
    sizes = shard_sizes(docs, shard_map, fields)
    assert len(shard_map.spread_groups) == 1
    assert max(sizes) < 1.01 * min(sizes)


def test_oversized_text_is_isolated_and_other_shards_are_balanced(spark, fields):
    docs = numbered(spark, [*TEXTS, LONG_TEXT])
    *rest, largest = sorted(
        shard_sizes(docs, rebalance(docs, ShardMap.striped(8), fields), fields)
    )
    assert largest == len(LONG_TEXT) + 1
    assert max(rest) < 1.01 * min(rest)


@pytest.mark.parametrize("shards, most_moved", [(9, 0.13), (7, 0.17)])
def test_resharding_keeps_data_movement_near_minimum(spark, fields, shards, most_moved):
    docs = numbered(spark, TEXTS)
    before = rebalance(docs, ShardMap.striped(8), fields)
    after = rebalance(docs, before, fields, shards)

    slot_bytes = compute_slot_bytes(docs, after, fields)
    sizes = shard_sizes(docs, after, fields)
    assert after.version == 3
    assert sum(
        slot_bytes[slot] for slot in after.moved_since(before)
    ) < most_moved * sum(slot_bytes)
    assert max(sizes) < 1.01 * min(sizes)
    assert rebalance(docs, after, fields).moved_since(after) == []


def test_moved_records_include_spread_text_whose_slot_was_not_reassigned(spark, fields):
    skewed_rows = list(enumerate(TEXTS + [generate_text("copied", 20)] * 600, 100))
    before = ShardMap.striped(8)
    after = rebalance(documents(spark, skewed_rows), before, fields)
    docs = with_clashing_columns(documents(spark, skewed_rows + ODD_ROWS))
    old_assignments = assign_shards(docs, before, fields).withColumnsRenamed(
        {"shard": "from_shard", "virtual_slot": "old_slot"}
    )
    expected = assign_shards(old_assignments, after, fields).filter(
        "shard != from_shard"
    )

    moved_df = find_moved_records(docs, before, after, fields)

    columns = "doc_id", "text", "virtual_slot", "shard", "from_shard"
    assert collect_sorted_rows(moved_df, *columns) == collect_sorted_rows(
        expected, *columns
    )
    assert {slot for (slot,) in collect_sorted_rows(expected, "old_slot")} - set(
        after.moved_since(before)
    )
    assert_clashing_columns_preserved(moved_df)
    assert find_moved_records(docs, after, after, fields).isEmpty()
    assert find_moved_records(documents(spark, []), before, after, fields).isEmpty()


def test_store_retains_all_versions_and_rejects_overwrites(spark, folder):
    store = ShardMapStore(spark, folder / "maps")
    first = ShardMap.striped(2, slots=4)
    second = ShardMap(2, 3, [2, 1, 0, 1], [-(2**63)])
    with pytest.raises(FileNotFoundError):
        store.load()
    store.save(first)
    store.save(second)
    with pytest.raises(FileExistsError):
        store.save(ShardMap(2, 1, [0, 0, 0, 0], []))
    assert (store.versions(), store.load(1), store.load()) == ([1, 2], first, second)


def test_assigns_positions_to_all_edge_case_rows(spark, fields, as_if_large):
    docs = with_clashing_columns(documents(spark, ODD_ROWS))
    result = assign_shard_positions(
        docs, rebalance(docs, ShardMap.striped(3), fields), fields
    )
    assert collect_sorted_rows(result, "doc_id", "text") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    assert_contiguous_positions(collect_sorted_rows(result, "shard", "position"))
    assert_clashing_columns_preserved(result)


def test_empty_input_leaves_slot_assignments_unchanged(spark, fields):
    docs = documents(spark, [])
    initial_map = ShardMap.striped(3)
    assert rebalance(docs, initial_map, fields).owners == initial_map.owners
    assert assign_shard_positions(docs, initial_map, fields).collect() == []


def test_written_shards_match_assignments(spark, fields, tmp_path):
    docs = numbered(spark, TEXTS[:50])
    shard_map = ShardMap.striped(3)
    write_shards(docs, shard_map, fields, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(written) == collect_sorted_rows(
        assign_shards(docs, shard_map, fields)
    )


def test_shard_assignment_uses_no_shuffle_or_python_udf(spark, fields, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    plan = get_query_plan(assign_shards(docs, ShardMap.striped(16), fields))
    assert "Exchange" not in plan and "Python" not in plan

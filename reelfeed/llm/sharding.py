"""Size-balanced sharding over a fixed set of virtual slots.

Each record is hashed to a slot, independently of the shard count. A small, versioned map assigns
slots to shards. Rebalancing updates that map, so a record only moves if its slot is reassigned or
its group is added to or removed from the salted groups (``spread_groups``). Records are processed
with SQL expressions only; the planner works on per-slot byte totals.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.filesystem import Location, escape_glob_path
from reelfeed.llm.columns import column, pack, text_or_empty, unpack
from reelfeed.operators.ordered import number_rows

SLOTS = 4096

# Stop rebalancing once shard sizes differ by at most this fraction of the mean shard size.
BALANCE_THRESHOLD = 1e-4


@dataclass(frozen=True)
class RecordFields:
    """Column expressions used for sharding. Records with the same ``group`` share a slot."""

    identity: Column
    group: Column
    size: Column

    @classmethod
    def of_texts(cls, id_col: str = "doc_id", text_col: str = "text") -> RecordFields:
        """Group by text, treating null as empty. Size is the UTF-8 byte length plus a separator."""
        text = text_or_empty(text_col)
        return cls(column(id_col), text, F.octet_length(text).cast("bigint") + 1)


@dataclass(frozen=True)
class ShardMap:
    """Slot-to-shard assignments, plus the hashes of oversized groups salted across slots."""

    version: int
    shards: int
    owners: list[int]
    spread_groups: list[int]

    @classmethod
    def striped(cls, num_shards: int, slots: int = SLOTS) -> ShardMap:
        """Create the initial map, assigning slots to shards round-robin."""
        _validate_shard_count(num_shards, slots)
        return cls(1, num_shards, [slot % num_shards for slot in range(slots)], [])

    def slot_of(self, fields: RecordFields) -> Column:
        key = F.xxhash64(fields.group)
        if self.spread_groups:
            is_salted = key.isin(self.spread_groups)
            key = F.when(is_salted, F.xxhash64(key, fields.identity)).otherwise(key)
        return F.pmod(key, F.lit(len(self.owners))).cast("int")

    def shard_of(self, slot: Column) -> Column:
        return _large_literal(self.owners, "array<int>")[slot]

    def moved_since(self, old_map: ShardMap) -> list[int]:
        """Return the reassigned slots. ``find_moved_records`` also covers salting changes."""
        return [
            slot
            for slot, owner in enumerate(self.owners)
            if owner != old_map.owners[slot]
        ]


class ShardMapStore:
    """A directory of shard map versions. Each version is published atomically and is immutable."""

    SCHEMA = "version int, shards int, owners array<int>, spread_groups array<bigint>"

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.folder = Location(spark, path)

    def versions(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self.folder.names() if name.startswith("v")
        )

    def save(self, shard_map: ShardMap) -> None:
        """Save a new version. Raises ``FileExistsError`` if another writer already saved it."""
        map_df = self.spark.range(1, numPartitions=1)
        map_df = map_df.select(
            _large_literal(asdict(shard_map), self.SCHEMA).alias("map")
        ).select("map.*")
        with self.folder.pending_folder() as staging_dir:
            map_df.write.parquet(str(staging_dir / "map"))
            (staging_dir / "map").move_to(self.folder / f"v{shard_map.version}")

    def load(self, version: int | None = None) -> ShardMap:
        """Load the given version, defaulting to the latest."""
        path = self.folder / f"v{version or max(self.versions(), default=1)}"
        if not path.exists():
            raise FileNotFoundError(str(path))
        map_df = self.spark.read.schema(self.SCHEMA).parquet(escape_glob_path(path))
        return ShardMap(**map_df.first().asDict())


def rebalance(
    records: DataFrame,
    shard_map: ShardMap,
    fields: RecordFields,
    num_shards: int | None = None,
    tolerance: float = 0.02,
) -> ShardMap:
    """Return the next map version, balanced for these records, optionally with a new shard count.

    Groups stay together unless that leaves a shard more than ``tolerance`` above the mean size. In
    that case, groups larger than that margin (fewer than ``num_shards / tolerance``) are salted by
    record identity. Rows with the same identity and group always stay together. For empty input,
    only the slots of removed shards are reassigned.
    """
    num_shards = shard_map.shards if num_shards is None else num_shards
    _validate_shard_count(num_shards, len(shard_map.owners))
    slot_bytes = compute_slot_bytes(records, shard_map, fields)
    owners, max_size = _balance_slots(shard_map.owners, slot_bytes, num_shards)
    mean_size = sum(slot_bytes) / num_shards
    if max_size > (1 + tolerance) * mean_size:
        shard_map = replace(
            shard_map,
            spread_groups=_find_oversized_groups(
                records, fields, tolerance * mean_size
            ),
        )
        owners, _ = _balance_slots(
            shard_map.owners, compute_slot_bytes(records, shard_map, fields), num_shards
        )
    return replace(
        shard_map, version=shard_map.version + 1, shards=num_shards, owners=owners
    )


def compute_slot_bytes(
    records: DataFrame, shard_map: ShardMap, fields: RecordFields
) -> list[int]:
    """Return the total size of each slot in bytes."""
    sizes_df = records.select(
        shard_map.slot_of(fields).alias("slot"), fields.size.alias("size")
    )
    bytes_by_slot = dict(sizes_df.groupBy("slot").sum("size").collect())
    return [bytes_by_slot.get(slot) or 0 for slot in range(len(shard_map.owners))]


def assign_shards(
    records: DataFrame, shard_map: ShardMap, fields: RecordFields
) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle.

    Nulls are hashed like any other value, long texts are never split, and duplicate rows are kept.
    Empty input returns an empty DataFrame.
    """
    assigned_df = _with_slot_and_shard(records, shard_map, fields)
    return unpack(assigned_df, virtual_slot=F.col("slot"), shard=F.col("shard"))


def assign_shard_positions(
    records: DataFrame, shard_map: ShardMap, fields: RecordFields
) -> DataFrame:
    """Like ``assign_shards``, but also add a contiguous, zero-based ``position`` within each shard.

    Rows are ordered by virtual slot, identity (nulls first) and group hash. Rows that tie on all
    three get consecutive positions. Numbering a shard is distributed across multiple tasks.
    """
    assigned_df = _with_slot_and_shard(records, shard_map, fields)
    numbered_df = number_rows(assigned_df, ["shard"], ["slot", "identity", "group"])
    position = F.col("position") - 1
    return unpack(
        numbered_df, virtual_slot=F.col("slot"), shard=F.col("shard"), position=position
    )


def find_moved_records(
    records: DataFrame, old_map: ShardMap, new_map: ShardMap, fields: RecordFields
) -> DataFrame:
    """Return rows whose shard differs between two maps, adding ``from_shard``, without a shuffle.

    ``virtual_slot`` and ``shard`` match the output of ``assign_shards`` for ``new_map``, including
    for nulls, long texts and duplicate rows. Identical maps or empty input produce no rows.
    """
    old_slot = old_map.slot_of(fields)
    new_slot = new_map.slot_of(fields)
    old_shard = old_map.shard_of(F.col("old_slot"))
    new_shard = new_map.shard_of(F.col("slot"))
    moved_df = pack(records, old_slot=old_slot, slot=new_slot).filter(
        old_shard != new_shard
    )
    return unpack(
        moved_df, virtual_slot=F.col("slot"), shard=new_shard, from_shard=old_shard
    )


def write_shards(
    records: DataFrame, shard_map: ShardMap, fields: RecordFields, path: str
) -> None:
    """Write Parquet partitioned by shard and sorted by slot, for fast lookup of moved slots."""
    range_cols = ["shard", "slot", "identity"]
    assigned_df = _with_slot_and_shard(records, shard_map, fields).repartitionByRange(
        *range_cols
    )
    output_df = unpack(assigned_df, virtual_slot=F.col("slot"), shard=F.col("shard"))
    output_df.sortWithinPartitions("shard", "virtual_slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _with_slot_and_shard(
    records: DataFrame, shard_map: ShardMap, fields: RecordFields
) -> DataFrame:
    slot = shard_map.slot_of(fields)
    group_hash = F.xxhash64(fields.group)
    packed_df = pack(records, slot=slot, identity=fields.identity, group=group_hash)
    return packed_df.withColumn("shard", shard_map.shard_of(F.col("slot")))


def _find_oversized_groups(
    records: DataFrame, fields: RecordFields, max_bytes: float
) -> list[int]:
    sizes_df = records.select(
        F.xxhash64(fields.group).alias("key"), fields.size.alias("size")
    )
    groups_df = sizes_df.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    oversized_df = groups_df.filter((F.col("size") > max_bytes) & (F.col("rows") > 1))
    return sorted(group.key for group in oversized_df.collect())


def _balance_slots(
    owners: Sequence[int], slot_bytes: Sequence[int], num_shards: int
) -> tuple[list[int], int]:
    """Greedily move slots from the largest shard to the smallest. Return (owners, max size)."""
    owners = [
        owner if owner < num_shards else slot % num_shards
        for slot, owner in enumerate(owners)
    ]
    shard_slots = [[] for _ in range(num_shards)]
    for size, slot in sorted(
        (size, slot) for slot, size in enumerate(slot_bytes) if size
    ):
        shard_slots[owners[slot]].append((size, slot))
    shard_sizes = [sum(size for size, _ in slots) for slots in shard_slots]

    # If no move or swap improves the largest shard, exclude it and keep balancing the rest.
    active_shards = list(range(num_shards))
    while True:
        largest = max(active_shards, key=shard_sizes.__getitem__)
        smallest = min(active_shards, key=shard_sizes.__getitem__)
        if (
            gap := shard_sizes[largest] - shard_sizes[smallest]
        ) <= BALANCE_THRESHOLD * sum(shard_sizes) / num_shards:
            return owners, max(shard_sizes)
        if not (
            moves := _find_best_move_or_swap(
                shard_slots[largest], shard_slots[smallest], gap
            )
        ):
            active_shards.remove(largest)
        for (size, slot), source, target in zip(
            moves, (largest, smallest), (smallest, largest)
        ):
            shard_slots[source].remove((size, slot))
            insort(shard_slots[target], (size, slot))
            shard_sizes[source] -= size
            shard_sizes[target] += size
            owners[slot] = target


def _find_best_move_or_swap(
    source_slots: list[tuple], target_slots: list[tuple], gap: int
) -> tuple:
    """Return the slot move that most reduces the size gap, else the best swap, else ``()``."""
    candidates = [
        (abs(gap - 2 * outgoing[0]), (outgoing,))
        for outgoing in source_slots
        if outgoing[0] < gap
    ]
    if not candidates:
        for outgoing in source_slots:
            ideal_index = bisect_left(target_slots, (outgoing[0] - gap / 2,))
            for incoming in target_slots[max(ideal_index - 1, 0) : ideal_index + 1]:
                candidates.append(
                    (abs(gap - 2 * (outgoing[0] - incoming[0])), (outgoing, incoming))
                )
    return min([(gap, ()), *candidates])[1]


def _validate_shard_count(num_shards: int, slots: int) -> None:
    if not 1 <= num_shards <= slots:
        raise ValueError(f"cannot make {num_shards} shards of {slots} slots")


def _large_literal(value: list | dict, schema: str) -> Column:
    """Pass a large literal to the JVM in a single call, as JSON that Catalyst parses once."""
    return F.from_json(F.lit(json.dumps(value)), schema)

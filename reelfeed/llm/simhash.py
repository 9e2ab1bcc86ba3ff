"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002).

Text is lowercased (A-Z only) and split on ASCII whitespace. Shingles are all word n-grams of length
``shingle_words``, including repeats; a shorter text forms a single shingle. A fingerprint bit is
set if it is set in more than half of the shingles' XXH64 hashes, so ties resolve to 0. Texts are
never truncated. Null, empty and blank texts have fingerprint 0, which is matched like any other.
Duplicate groups are the connected components of the graph linking similar fingerprints.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.llm.batches import map_slices
from reelfeed.llm.columns import ROW, column, nulls_last, pack, text_or_empty, unpack
from reelfeed.llm.gray_index import find_spanning_edges
from reelfeed.operators.components import connected_components
from reelfeed.operators.joins import join_lookup
from reelfeed.scratch import as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Small enough that a batch's per-bit counts fit in uint16.
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's 64-bit SimHash fingerprint as a signed integer."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        )

    return map_slices(
        text_or_empty(text_col).cast("binary"), compute_fingerprints, pa.int64()
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum ID).

    Duplicate rows and rows with null IDs are included; ``component_id`` is null only if every ID
    in the group is null. Other columns are not read. Empty input returns an empty DataFrame.
    """
    simhash = fingerprint(text_col, shingle_words).alias("fingerprint")
    members_df = as_table(docs.select(column(id_col).alias("member"), simhash))
    grouped_df = _with_group_representatives(members_df, max_distance).select(
        "member", "fingerprint", "leader"
    )
    return grouped_df.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all columns, choosing the smallest ID (nulls last).

    IDs need not be unique. Ties on ID are broken by text hash; among rows with the same ID and
    text, an arbitrary one is kept. Empty input returns an empty DataFrame.
    """
    text_hash = F.xxhash64(text_or_empty(text_col)).alias("text_hash")
    member_key = F.struct(nulls_last(column(id_col)).alias("id"), text_hash)
    simhash = fingerprint(text_col, shingle_words).alias("fingerprint")
    members_df = as_table(docs.select(member_key.alias("member"), simhash))
    duplicate_keys_df = as_table(
        _with_group_representatives(members_df, max_distance)
        .groupBy(F.to_json("member").alias("key"))
        .agg(
            F.every(F.col("member") == F.col("leader")).alias("leads"),
            F.count("*").alias("rows"),
        )
        .filter(~F.col("leads") | (F.col("rows") > 1))
        .drop("rows")
    )
    flagged_df = join_lookup(
        pack(docs, key=F.to_json(member_key)), duplicate_keys_df, "key", "left"
    )
    deduplicated_df = flagged_df.filter(F.col("leads").isNull()).select(ROW)
    if not duplicate_keys_df.filter("leads").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("leads").dropDuplicates(["key"]).select(ROW)
        )
    return unpack(deduplicated_df)


def _with_group_representatives(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Add each group's minimum ``member`` as ``leader``, searching only distinct fingerprints."""
    fingerprints = members_df.groupBy("fingerprint")
    fingerprints = as_table(
        fingerprints.agg(F.min("member").alias("least"), F.count("*").alias("rows"))
    )
    components_df = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    )
    duplicates_df = as_table(
        fingerprints.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint",
            "least",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives_df = duplicates_df.groupBy("component").agg(
        F.min("least").alias("leader")
    )
    lookup_df = join_lookup(duplicates_df, representatives_df, "component").select(
        "fingerprint", "leader"
    )
    grouped_df = join_lookup(members_df, lookup_df, "fingerprint", "left")
    return grouped_df.withColumn("leader", F.coalesce("leader", "member"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )

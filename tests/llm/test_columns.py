import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelfeed.llm.batches import iter_slices
from reelfeed.llm.characters import Characters
from reelfeed.llm.columns import pack, unpack
from reelfeed.llm.hash_table import HashTable


def test_unpack_overwrites_matching_columns_and_preserves_others(spark):
    df = spark.sql("SELECT 1 AS Score, 2 AS x, 3 AS x, 4 AS `a.b`, 5 AS row")
    result_df = unpack(pack(df), score=F.lit(8), added=F.lit(9))
    assert result_df.columns == ["score", "x", "x", "a.b", "row", "added"]
    assert tuple(result_df.first()) == (8, 2, 3, 4, 5, 9)


def test_slices_respect_limits_and_isolate_oversized_values():
    values = pa.array(["aa", "bb", "c" * 9, None, "", "", "d"])
    slices = [batch.to_pylist() for batch in iter_slices(values, size=4, rows=3)]
    assert slices == [["aa", "bb"], ["c" * 9], [None, "", ""], ["d"]]


def test_normalization_preserves_text_boundaries_and_source_offsets():
    normalized, source_offsets = Characters.of(["Ab, ", "", "  É!?x"]).folded(
        str.isalnum
    )
    assert normalized.joined() == "ab  é x"
    assert normalized.bounds.tolist() == [0, 3, 3, 7]
    assert source_offsets.tolist() == [0, 1, 2, 4, 6, 7, 9]


@given(st.lists(st.integers(0, 2**63 - 1), unique=True))
def test_hash_table_finds_only_inserted_keys(keys):
    inserted_keys = np.array(keys[::2], np.int64)
    table = HashTable(inserted_keys, np.arange(len(inserted_keys)), missing=-5)
    expected = [-5 if i % 2 else i // 2 for i in range(len(keys))]
    assert table.get(np.array(keys, np.int64)).tolist() == expected

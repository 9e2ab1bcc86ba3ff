import base64
import os
import random
import unicodedata
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfeed.llm import queries
from reelfeed.llm.bpe import (
    BUCKET_WIDTHS,
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from reelfeed.sources.listings import create_listing_df
from tests.llm.support import (
    LONG_TEXT,
    ODD_ROWS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def tiktoken_encoder(ranks: dict[bytes, int]):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("own", **options).encode_ordinary


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return queries.load_codec()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    return tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def assert_round_trip(codec, expected_ids, texts: list[str]) -> None:
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(ASSIGNED_CHARACTERS) | st.text(" \n\t\x1c\x85\xa0'stal1.é"), max_size=6
    )
)
def test_arbitrary_text_matches_tiktoken(codec, expected_ids, texts):
    assert_round_trip(codec, expected_ids, texts)


def test_recent_unicode_letters_and_digits_match_tiktoken(codec, expected_ids):
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    new_chars = [char for char in alphanumerics if unicodedata.category(char) == "Cn"]
    assert_round_trip(
        codec, expected_ids, ["plain", *(f"{char}'s 1{char}" for char in new_chars)]
    )


@pytest.mark.parametrize(
    "letters", ["ab", "ACGT", "-=+*_.", "\n \xa0", "的一是不了人我在", "ÃÂ"]
)
def test_long_runs_misaligned_with_windows_match_tiktoken(codec, expected_ids, letters):
    rng = random.Random(letters)

    def generate_runs(max_length: int) -> str:
        num_runs = 4000 // max_length
        return "".join(
            rng.choice(letters) * rng.randint(1, max_length) for _ in range(num_runs)
        )

    periodic_texts = [letters[-1] * offset + letters[:2] * 900 for offset in range(5)]
    assert_round_trip(
        codec,
        expected_ids,
        [*map(generate_runs, (1, 3, 20, 90, 400, 1000)), *periodic_texts],
    )


def test_pieces_at_and_beyond_bucket_boundaries_match_tiktoken(codec, expected_ids):
    letters = LONG_TEXT.replace(" ", "")
    lengths = [width + delta for width in BUCKET_WIDTHS for delta in (-1, 0, 1)] + [
        30_000
    ]
    texts = [
        run[:length]
        for run in (letters, "a" * 30_000, "=-" * 15_000)
        for length in lengths
    ]
    assert_round_trip(codec, expected_ids, [*texts, "<|endoftext|>"])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_ties_merge_leftmost_and_unreachable_tokens_match_whole_pieces(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): 300 + rank for rank, token in enumerate(tokens)
    }
    texts = [text, (text * 600)[:600], *tokens]
    assert_round_trip(BytePairCodec(ranks), tiktoken_encoder(ranks), texts)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})


def test_edge_case_rows_round_trip(spark, codec, expected_ids):
    docs_df = with_clashing_columns(documents(spark, ODD_ROWS))
    result_df = decode_ids(encode_texts(docs_df, codec), codec)
    rows = result_df.collect()
    assert (
        len(rows) == len(ODD_ROWS)
        and rows == encode_and_decode(docs_df, codec).collect()
    )
    for row in rows:
        assert row.token_ids == expected_ids(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_clashing_columns_preserved(result_df)


def test_invalid_utf8_encodes_as_replacement_character(spark, codec, expected_ids):
    invalid_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert encode_texts(invalid_df, codec).first().token_ids == expected_ids("a�")


def test_invalid_token_ids_decode_to_null(spark, codec):
    id_lists = [None, [64, None], [64, -1], [64, 10**6], [], [64]]
    tokens_df = create_listing_df(
        spark, list(enumerate(id_lists)), "n int, token_ids array<int>"
    )
    decoded = [
        data
        for _, data in collect_sorted_rows(decode_ids(tokens_df, codec), "n", "decoded")
    ]
    assert decoded == [None, None, None, None, b"", b"a"]


def test_empty_input_returns_no_rows(spark, codec):
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).collect() == []


def test_documents_match_tiktoken_and_are_encoded_once(spark, data_dir, expected_ids):
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        token_ids = expected_ids(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    result_df = queries.token_round_trip(spark, data_dir)
    assert get_query_plan(result_df).count(") ArrowEvalPython") == 1
    assert collect_sorted_rows(result_df) == expected

"""Byte-level byte-pair encoding (BPE) and decoding with a fixed vocabulary.

Texts are pre-tokenized into pieces with a regex. The distinct pieces in each batch of texts are
bucketed by length, and each bucket becomes a padded matrix of token ids. Each iteration merges the
leftmost lowest-rank pair in every row, shrinks the matrix by one column and drops finished rows.

A piece longer than the widest bucket is split into overlapping windows, one per row. A token
sequence is a valid encoding if and only if every adjacent pair is, so two windows can be stitched
together at any token they share at the same offset.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from reelfeed.llm.batches import map_slices, lengths_to_offsets
from reelfeed.llm.columns import column, pack, unpack, valid_text, expand_struct
from reelfeed.llm.hash_table import HashTable

# Pre-tokenization pattern for the GPT-2 family of rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, the version tiktoken uses for splitting. To match
# tiktoken, they must not count as letters or digits even if the regex module recognizes them.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{NEWER_UNICODE_RANGES}]"
)

# Merge time is quadratic in the matrix width, so longer pieces are split into windows.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
WINDOW, OVERLAP = 128, 32

_WINDOWS_PER_BATCH = 2048
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 1 << 20


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must have a token for every byte")
        self._splitter = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._padding = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(self._padding)), pa.large_binary()
        )
        self._token_lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self._merges = HashTable(left_ids << 32 | right_ids, merged_ids, _NO_MERGE)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must not be null."""
        has_newer_unicode = pc.match_substring_regex(
            texts, _NEWER_UNICODE_CLASS
        ).to_pylist()
        split_texts = list(map(self._split, texts.to_pylist(), has_newer_unicode))
        pieces = pa.array(
            list(chain.from_iterable(split_texts)), pa.large_string()
        ).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary.cast(pa.large_binary()))
        ids_per_piece = encoded.take(pieces.indices)
        offsets = ids_per_piece.offsets.take(
            lengths_to_offsets([len(pieces) for pieces in split_texts])
        )
        return pa.LargeListArray.from_arrays(offsets, ids_per_piece.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self._padding))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        token_lists = pa.LargeListArray.from_arrays(
            offsets, tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary()))

    def _split(self, text: str, has_newer_unicode: bool) -> list[str]:
        if not has_newer_unicode:
            return self._splitter.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_UNICODE_CLASS, "\N{REPLACEMENT CHARACTER}", text)
        return [text[slice(*match.span())] for match in self._splitter.finditer(masked)]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece into a padded buffer at its byte offset, then remove the padding."""
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8, offsets[-1])
        result = np.full(len(data), self._padding, np.int32)

        vocab_ids = (
            pc.index_in(pieces, self._tokens).fill_null(self._padding).to_numpy()
        )
        result[offsets[:-1]] = vocab_ids
        buckets = np.where(
            vocab_ids == self._padding, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            ids = self._merged(
                data, offsets[piece_indices], offsets[piece_indices + 1], width
            )
            rows, cols = np.nonzero(ids != self._padding)
            result[offsets[piece_indices][rows] + cols] = ids[rows, cols]
        oversized = np.flatnonzero(buckets == len(BUCKET_WIDTHS))
        self._merge_in_windows(data, offsets[oversized], offsets[oversized + 1], result)

        is_token = result != self._padding
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], result[is_token]
        )

    def _merge_in_windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, result: np.ndarray
    ) -> None:
        """Encode long pieces into ``result``, writing each id at its token's byte offset.

        A window may share no token with the previous output, for example when it starts misaligned
        in a run of repeated bytes. It is then re-encoded from an earlier token boundary, doubling
        the lookback on each retry.
        """
        windows = [
            (piece_start, start, min(start + WINDOW, end))
            for piece_start, end in zip(starts.tolist(), ends.tolist())
            for start in range(piece_start, end - OVERLAP, WINDOW - OVERLAP)
        ]
        reencode = lru_cache(lambda chunk: np.array(_merge_by_heap(chunk, self._ranks)))
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = windows[batch_start : batch_start + _WINDOWS_PER_BATCH]
            rows = self._merged(data, *np.array(batch).T[1:], WINDOW)
            for (piece_start, start, end), row in zip(batch, rows):
                ids, lookback = row[row != self._padding], OVERLAP
                while not self._continue_with(
                    result[start:end], ids, start == piece_start
                ):
                    start, lookback = max(start - lookback, piece_start), 2 * lookback
                    while result[start] == self._padding:
                        start -= 1
                    ids = reencode(data[start:end].tobytes())

    def _continue_with(
        self, output: np.ndarray, ids: np.ndarray, is_first_window: bool
    ) -> bool:
        """Stitch a window into ``output`` at the first shared token, or return False if none."""
        lengths = self._token_lengths[ids]
        offsets = lengths.cumsum() - lengths
        shared = [0] if is_first_window else np.flatnonzero(output[offsets] == ids)
        if len(shared):
            output[offsets[shared[0]] :] = self._padding
            output[offsets[shared[0] :]] = ids[shared[0] :]
        return len(shared) > 0

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self._tokens.to_pylist())}

    def _merged(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> np.ndarray:
        """Encode each byte range of ``data`` as a padded row of token ids."""
        positions = starts[:, None] + np.arange(width)
        matrix = self._byte_ids[data.take(positions, mode="clip")]
        matrix[positions >= ends[:, None]] = self._padding
        result = np.full_like(matrix, self._padding)
        for finished_rows, ids in self._merge_rows(matrix):
            result[finished_rows, : ids.shape[1]] = ids
        return result

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges until none remain, yielding row indices and token ids as rows finish."""
        # Pad both ends so that every merged token has two neighbours.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=self._padding)
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        active_rows = np.arange(len(ids))
        while len(ids):
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), cols]
            can_merge = merged != _NO_MERGE
            if not can_merge.all():
                yield active_rows[~can_merge], ids[~can_merge, 1:-1]
                active_rows = active_rows[can_merge]
                cols = cols[can_merge]
                merged = merged[can_merge]
                ids, ranks = ids[can_merge], ranks[can_merge]
            is_before_merge = np.arange(ranks.shape[1]) < cols[:, None]
            ids = np.where(is_before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(ids))
            ids[rows, cols] = merged
            ranks[rows, cols - 1] = self._pair_ranks(ids[rows, cols - 1], merged)
            ranks[rows, cols] = self._pair_ranks(merged, ids[rows, cols + 1])

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get((left.astype(np.int64) << 32 | right).ravel()).reshape(
            left.shape
        )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of the full text, without special tokens.

    Null or empty text produces an empty list. Invalid UTF-8 bytes are encoded as U+FFFD. Rows are
    encoded independently, with no deduplication or shuffle. Empty input produces empty output.
    """
    ids = map_slices(
        valid_text(text_col), codec.encode, pa.list_(pa.int32()), _SLICE_BYTES
    )
    return unpack(pack(docs, ids=ids), token_ids=column("ids"))


def decode_ids(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which may end in a partial character.

    The value is empty for an empty list, and null for a null list or one with a null or unknown id.
    """
    decoded = map_slices(column(ids_col), codec.decode, pa.binary())
    return unpack(pack(df, decoded=decoded), decoded=column("decoded"))


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one Python process per task instead of two."""
    result_type = pa.struct(
        [("token_ids", pa.list_(pa.int32())), ("decoded", pa.binary())]
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    return expand_struct(
        docs, map_slices(valid_text(text_col), round_trip, result_type, _SLICE_BYTES)
    )


def _merge_by_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece using a min-heap of merges. Tokens are identified by their start offsets."""
    size = len(piece)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = []

    def push_candidate(start: int) -> None:
        end = next_start[next_start[start]]
        if end <= size and (rank := ranks.get(piece[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if middle is not None and next_start[middle] == end:
            next_start[start], next_start[middle], prev_start[end] = end, None, start
            push_candidate(start)
            if start:
                push_candidate(prev_start[start])
    return [
        ranks[piece[start:end]] for start, end in enumerate(next_start[:size]) if end
    ]

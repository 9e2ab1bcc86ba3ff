"""Detect benchmark contamination in documents using approximate string matching.

An item with a budget of k edits is split into k + 1 pieces, so by the pigeonhole principle every
occurrence contains one piece unchanged. An Aho-Corasick automaton finds all pieces in one pass. By
the same argument, a run of g pieces around some unchanged piece has fewer than g edits, so hits are
first filtered on runs of two and four pieces (Navarro and Baeza-Yates, "Very fast and simple
approximate string matching", 1999). The few remaining candidates are verified against the full
item. There are no false negatives within the edit budget.

Thousands of items may share a template. Its pieces are checked once for all of them, and where the
template does occur, the candidates are filtered in a batch before being verified individually.

Short items have no edit budget and must match on word boundaries. In scripts without spaces, every
position is a boundary. A short item that is too common in the corpus to indicate contamination must
match the entire text.

Texts and items are normalized before comparison: they are case-folded, and each run of
non-alphanumeric characters is collapsed to a single space.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelfeed.llm.batches import map_slices, lengths_to_offsets
from reelfeed.llm.characters import Characters
from reelfeed.llm.columns import column, pack, unpack, valid_text
from reelfeed.llm.edit_distance import WORD_BITS, closest_span, compute_min_distances
from reelfeed.operators.joins import join_lookup
from reelfeed.scratch import as_table

ERROR_RATE = 0.1

# Shorter items must match exactly, since a single edit can turn them into an unrelated phrase.
MIN_ITEM_CHARS = 20

# A short item, such as "true", is common if it occurs in multiple distinct texts that exceed this
# fraction of the documents. Any leak exceeds that fraction in a small corpus, so the occurrence
# count must also exceed a threshold.
COMMON_PHRASE_RATIO = 0.001
COMMON_PHRASE_COUNT_THRESHOLD = 10

# Items are sent to tasks in blocks of about this many characters. Each block costs a corpus scan.
BLOCK_CHARS = 4 << 20

_RUN_SIZES = (2, 4)
_HITS_AT_ONCE = 1 << 14

# A window that exceeds its item's length by more than this would slow down the batched filter, so
# it goes straight to individual verification.
_MAX_JOINT_SLACK = 1024

# The batched filters hash characters into this many buckets. Collisions can only lower a distance.
_CHARACTER_KINDS = 61

# Hangul is included because Korean uses spaces, but not between a word and its particles.
_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Hangul Thai Lao Khmer Myanmar Tibetan Yi".split()
)
_UNSPACED = regex.compile(
    "|".join(rf"\p{{scx={script}}}" for script in _UNSPACED_SCRIPTS)
)


class _LabelIndex:
    """Inverted index from each label to its positions in a label array."""

    def __init__(self, labels: np.ndarray):
        self._members = np.argsort(labels, kind="stable")
        self._bounds = lengths_to_offsets(np.bincount(labels))

    def expand(
        self, labels: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each label's members paired with its entry in ``positions``, in bounded batches."""
        starts = self._bounds[labels]
        for indices, offsets in _expand_counts(self._bounds[labels + 1] - starts):
            yield self._members[starts[indices] + offsets], positions[indices]


class _PhraseMatcher:
    """Exact matcher for normalized phrases on word boundaries."""

    def __init__(self, phrases: Iterable[str]):
        self._phrases = list(phrases)
        self._lengths = np.array([len(phrase) for phrase in self._phrases])
        self._automaton = _build_automaton(self._phrases)

    def quotes(
        self, normalized: Characters, joined: str
    ) -> Iterator[tuple[int, str, int]]:
        """Yield (text index, phrase, start) for every occurrence, left to right for each phrase."""
        if not self._phrases:
            return
        is_word_char = normalized.mapped(
            lambda char: char != " " and not _UNSPACED.match(char)
        ).codes
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = (is_word_char[:-1] & is_word_char[1:]) == 0
        is_boundary[normalized.bounds] = True
        for phrase_indices, ends in _iter_occurrences(self._automaton, joined):
            starts = ends - self._lengths[phrase_indices]
            text_indices = np.searchsorted(normalized.bounds, starts, "right") - 1
            is_valid = (
                is_boundary[starts]
                & is_boundary[ends]
                & (ends <= normalized.bounds[text_indices + 1])
            )
            hits = np.column_stack([text_indices, phrase_indices, starts])[
                is_valid
            ].tolist()
            yield from (
                (text_idx, self._phrases[phrase_idx], start)
                for text_idx, phrase_idx, start in hits
            )


class ItemMatcher:
    """Approximate matcher that indexes a block of benchmark items and finds them in texts."""

    def __init__(
        self, items: Sequence[tuple[object, str]], error_rate: float, min_chars: int
    ):
        normalized, _ = Characters.of([text for _, text in items]).folded(str.isalnum)
        joined = normalized.joined()
        ids_by_text = {}
        self._short_ids = {}
        self._min_chars = min_chars
        for (item_id, _), (start, end) in zip(
            items, pairwise(normalized.bounds), strict=True
        ):
            if text := joined[start:end].strip():
                id_map = ids_by_text if len(text) >= min_chars else self._short_ids
                id_map.setdefault(text, set()).add(item_id)
        self._texts = list(ids_by_text)
        self._ids = list(ids_by_text.values())
        self._phrases = _PhraseMatcher(self._short_ids)

        characters = Characters.of(self._texts)
        self._kinds = (characters.codes % _CHARACTER_KINDS).astype(np.uint8)
        self._bounds = characters.bounds
        lengths = np.diff(self._bounds)
        self._budgets = np.floor(lengths * error_rate + 1e-9).astype(np.int64)
        # Pieces are indexed globally. Piece p spans _cuts[p]:_cuts[p + 1] of the joined items.
        self._first_piece = lengths_to_offsets(self._budgets + 1)
        self._item_of = item_idx = np.repeat(np.arange(len(lengths)), self._budgets + 1)
        ordinals = np.arange(len(item_idx)) - self._first_piece[item_idx]
        starts = self._bounds[item_idx] + ordinals * lengths[item_idx] // (
            self._budgets[item_idx] + 1
        )
        self._cuts = np.append(starts, self._bounds[-1])
        self._index_pieces(characters.joined())

    def _index_pieces(self, joined: str) -> None:
        """Group identical pieces at the same offset in identical runs, to check each group once."""
        pieces = np.arange(len(self._item_of))
        group_keys = []
        for size in (1, *_RUN_SIZES):
            first, stop = self._runs(pieces, size)
            runs = _encode_substrings(joined, self._cuts[first], self._cuts[stop])
            group_keys += [
                runs.indices,
                self._cuts[pieces] - self._cuts[first],
                stop - first,
            ]
        _, self._tested, group_ids = np.unique(
            group_keys, axis=1, return_index=True, return_inverse=True
        )
        patterns = _encode_substrings(
            joined, self._cuts[self._tested], self._cuts[self._tested + 1]
        )
        self._by_family = _LabelIndex(group_ids.ravel())
        self._by_spelling = _LabelIndex(patterns.indices.to_numpy())
        self._automaton = _build_automaton(patterns.dictionary.to_pylist())

    @property
    def has_short_items(self) -> bool:
        return bool(self._short_ids)

    def count_quotes(self, texts: Sequence[str]) -> list[list[tuple[str, int]]]:
        """Return (normalized short item, occurrence count) pairs for each text."""
        normalized, _ = Characters.of(texts).folded(str.isalnum)
        counts = [Counter() for _ in texts]
        for text_idx, phrase, _ in self._phrases.quotes(
            normalized, normalized.joined()
        ):
            counts[text_idx][phrase] += 1
        return [list(counter.items()) for counter in counts]

    def set_aside(self, common: Iterable[str]) -> None:
        """Restrict the given normalized short items to matching an entire text."""
        self._phrases = _PhraseMatcher(sorted(self._short_ids.keys() - common))

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return (item id, distance, start, end) for each item's best match in each text."""
        normalized, source_indices = (original := Characters.of(texts)).folded(
            str.isalnum
        )
        joined = normalized.joined()
        best = {}
        for text_idx, item_idx, start, end in self._windows(normalized, joined):
            distance, span_start, span_end = closest_span(
                self._texts[item_idx], joined[start:end]
            )
            if distance <= self._budgets[item_idx]:
                match = distance, start + span_start, start + span_end
                best[text_idx, item_idx] = min(
                    match, best.get((text_idx, item_idx), match)
                )
        matches = [[] for _ in texts]
        fuzzy_matches = (
            (text_idx, self._ids[item_idx], *match)
            for (text_idx, item_idx), match in best.items()
        )
        for text_idx, ids, distance, start, end in chain(
            fuzzy_matches, self._short_items(normalized, joined)
        ):
            span = (
                np.array([source_indices[start], source_indices[end - 1] + 1])
                - original.bounds[text_idx]
            )
            matches[text_idx] += [
                (item_id, distance, *span.tolist()) for item_id in ids
            ]
        return matches

    def _short_items(self, normalized: Characters, joined: str) -> Iterator[tuple]:
        """Yield (text index, ids, distance, start, end) for a short item's first match per text."""
        first_starts = {}
        for text_idx, phrase, start in self._phrases.quotes(normalized, joined):
            first_starts.setdefault((text_idx, phrase), start)
        for text_idx in np.flatnonzero(
            np.diff(normalized.bounds) <= self._min_chars + 1
        ).tolist():
            start, end = normalized.bounds[text_idx : text_idx + 2]
            if (text := joined[start:end].strip()) in self._short_ids:
                first_starts[text_idx, text] = joined.index(text, start)
        for (text_idx, phrase), start in first_starts.items():
            yield text_idx, self._short_ids[phrase], 0, start, start + len(phrase)

    def _windows(self, normalized: Characters, joined: str) -> Iterator[list[int]]:
        """Yield (text index, item index, start, end) for each candidate match window."""
        char_hashes = (normalized.codes % _CHARACTER_KINDS).astype(np.uint8)
        for pieces, positions in self._hits(joined, char_hashes):
            items = self._item_of[pieces]
            text_indices = np.searchsorted(normalized.bounds, positions, "right") - 1
            shifts = positions - self._cuts[pieces]
            starts = shifts + self._bounds[items] - self._budgets[items]
            ends = shifts + self._bounds[items + 1] + self._budgets[items]
            windows = _merged(np.stack([text_indices, items, starts, ends]))
            text_indices, items, *span = windows[
                :, self._may_hold_item(*windows[1:], char_hashes)
            ]
            clipped = np.clip(
                span,
                normalized.bounds[text_indices],
                normalized.bounds[text_indices + 1],
            )
            yield from np.column_stack([text_indices, items, *clipped]).tolist()

    def _hits(
        self, joined: str, char_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield pieces that pass the run filters and their start positions, in bounded batches."""
        for pattern_ids, pattern_ends in _iter_occurrences(self._automaton, joined):
            for group_ids, ends in self._by_spelling.expand(pattern_ids, pattern_ends):
                representatives = self._tested[group_ids]
                starts = ends - (
                    self._cuts[representatives + 1] - self._cuts[representatives]
                )
                for size in _RUN_SIZES:
                    is_close = self._run_is_close(
                        self._tested[group_ids], starts, size, char_hashes
                    )
                    group_ids = group_ids[is_close]
                    starts = starts[is_close]
                yield from self._by_family.expand(group_ids, starts)

    def _run_is_close(
        self,
        pieces: np.ndarray,
        positions: np.ndarray,
        size: int,
        char_hashes: np.ndarray,
    ) -> np.ndarray:
        """Check whether the run around each hit matches with fewer edits than it has pieces."""
        first, stop = self._runs(pieces, size)
        run_starts = self._cuts[first]
        budgets = stop - first - 1
        starts = positions - (self._cuts[pieces] - run_starts) - budgets
        return (
            self._least_edits(
                run_starts, self._cuts[stop], starts, 2 * budgets, char_hashes
            )
            <= budgets
        )

    def _may_hold_item(
        self,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        char_hashes: np.ndarray,
    ) -> np.ndarray:
        """Return False where an item's independently aligned chunks together exceed its budget."""
        item_starts = self._bounds[items]
        item_ends = self._bounds[items + 1]
        slack = (ends - starts) - (item_ends - item_starts)
        chunk_counts = np.where(
            slack <= _MAX_JOINT_SLACK, -((item_starts - item_ends) // WORD_BITS), 0
        )
        edits = np.zeros(len(items), np.uint64)
        for indices, ordinals in _expand_counts(chunk_counts):
            chunk_starts, positions = (
                base[indices] + ordinals * WORD_BITS for base in (item_starts, starts)
            )
            min_edits = self._least_edits(
                chunk_starts, item_ends[indices], positions, slack[indices], char_hashes
            )
            np.add.at(edits, indices, min_edits)
        return edits <= self._budgets[items]

    def _least_edits(
        self,
        chunk_starts: np.ndarray,
        chunk_ends: np.ndarray,
        positions: np.ndarray,
        slack: np.ndarray,
        char_hashes: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on the edit distance of each item chunk.

        Each search starts at ``positions`` and allows for ``slack`` extra characters.
        """
        # Truncate long chunks to fit a machine word. A prefix never has more edits than the whole.
        lengths = np.minimum(chunk_ends - chunk_starts, WORD_BITS)
        distinct_starts, inverse = np.unique(chunk_starts, return_inverse=True)
        distinct_lengths = np.empty_like(distinct_starts)
        distinct_lengths[inverse] = lengths
        masks = np.zeros((len(distinct_starts), _CHARACTER_KINDS), np.uint64)
        for bit in range(lengths.max(initial=0)):
            rows = np.flatnonzero(distinct_lengths > bit)
            masks[rows, self._kinds[distinct_starts[rows] + bit]] |= np.uint64(1 << bit)

        mask_offsets = inverse * _CHARACTER_KINDS
        steps = range((lengths + slack).max(initial=0))
        match_masks = (
            masks.take(mask_offsets + char_hashes.take(positions + step, mode="clip"))
            for step in steps
        )
        return compute_min_distances(match_masks, lengths)

    def _runs(self, pieces: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of piece indices for the run containing each piece.

        An item's last run includes any leftover pieces.
        """
        items = self._item_of[pieces]
        first = self._first_piece[items]
        stop = self._first_piece[items + 1]
        last_run = np.maximum((stop - first) // size - 1, 0)
        run = np.minimum((pieces - first) // size, last_run)
        return first + run * size, np.where(
            run == last_run, stop, first + (run + 1) * size
        )


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
    common_share: float = COMMON_PHRASE_RATIO,
) -> DataFrame:
    """Add a ``contaminated`` flag and item ``matches`` within ``error_rate`` edits per character.

    Each match holds the ``item_id``, ``distance``, ``start`` and exclusive ``end`` of the item's
    closest occurrence. Offsets are zero-based character positions in the original text, and ties go
    to the earliest occurrence. Texts are searched in full, and are not shuffled if the items fit in
    one block.

    Items shorter than ``min_item_chars`` must match exactly, and counting them takes an extra scan.
    A short item is common if it occurs more than ``COMMON_PHRASE_COUNT_THRESHOLD`` times across
    multiple distinct texts that make up more than ``common_share`` of the documents. Common items
    only match an entire text.

    Null and empty texts are never flagged, and duplicate documents are each marked. Items that are
    null or have no alphanumeric characters never match. Duplicate items are reported once, and null
    item ids are preserved. With no items, nothing is flagged. Empty input produces empty output.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = items.select(column(item_id_col), valid_text(item_text_col))
    id_type = to_arrow_type(items.schema[0].dataType)
    packed_df = pack(docs, text=valid_text(text_col))

    def build_search(block: list[tuple]) -> Column:
        matcher = ItemMatcher(block, error_rate, min_item_chars)
        if matcher.has_short_items:
            matcher.set_aside(_find_common_phrases(packed_df, matcher, common_share))
        return _build_matches_column(matcher, id_type)

    matches_df = _apply_searches(
        packed_df,
        map(build_search, _iter_item_blocks(items.toLocalIterator(), block_chars)),
    )
    matches = F.sort_array(F.array_distinct("matches"))
    return unpack(matches_df, contaminated=F.size("matches") > 0, matches=matches)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Drop documents flagged by ``mark_contamination`` with ``options``; others are unchanged."""
    marked_df = mark_contamination(pack(docs, text=column(text_col)), items, **options)
    return unpack(marked_df.where(~F.col("contaminated")))


def _build_matches_column(matcher: ItemMatcher, id_type: pa.DataType) -> Column:
    span_fields = [(name, pa.int32()) for name in ("distance", "start", "end")]
    result_type = pa.list_(pa.struct([("item_id", id_type), *span_fields]))

    def search(texts: pa.Array) -> pa.Array:
        return pa.array(matcher.search(texts.to_pylist()), result_type)

    return map_slices(F.col("text"), search, result_type)


def _find_common_phrases(
    rows: DataFrame, matcher: ItemMatcher, ratio: float
) -> list[str]:
    """Return short items too common to indicate contamination. Duplicate texts count once."""
    result_type = pa.list_(pa.struct([("phrase", pa.string()), ("quotes", pa.int64())]))

    def count_phrases(texts: pa.Array) -> pa.Array:
        return pa.array(matcher.count_quotes(texts.to_pylist()), result_type)

    counts = map_slices(F.col("text"), count_phrases, result_type)
    counts_df = rows.select(
        F.xxhash64("text").alias("text_hash"), counts.alias("counts")
    )
    common_df = (
        counts_df.select("text_hash", F.inline("counts"))
        .distinct()
        .groupBy("phrase")
        .agg(F.count("*").alias("texts"), F.sum("quotes").alias("quotes"))
        .where(
            (F.col("texts") > max(1, ratio * rows.count()))
            & (F.col("quotes") > COMMON_PHRASE_COUNT_THRESHOLD)
        )
    )
    return [row.phrase for row in common_df.collect()]


def _apply_searches(rows: DataFrame, searches: Iterator[Column]) -> DataFrame:
    """Add a ``matches`` column that combines the search results of all item blocks.

    The first block is searched inline. For the others, only the matches are materialized and then
    joined back on the text digest.
    """
    first_search = next(searches)
    digest = F.sha2("text", 256).alias("digest")
    match_dfs = [
        as_table(rows.select(digest, F.explode(search)).distinct())
        for search in searches
    ]
    if not match_dfs:
        return rows.withColumn("matches", first_search)
    lookup_df = (
        reduce(DataFrame.union, match_dfs).groupBy("digest").agg(F.collect_list("col"))
    )
    joined_df = join_lookup(
        rows.select("*", digest), lookup_df.toDF("digest", "more"), "digest", "left"
    )
    return joined_df.withColumn(
        "matches", F.concat(first_search, F.coalesce("more", F.array()))
    )


def _iter_item_blocks(
    items: Iterable[tuple], block_chars: int
) -> Iterator[list[tuple]]:
    """Yield at least one block of items. Only a single-item block can exceed ``block_chars``."""
    block, size = [], 0
    for item_id, text in items:
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block


def _build_automaton(words: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, word in enumerate(words):
        automaton.add_word(word, pattern_id)
    automaton.make_automaton()
    return automaton


def _iter_occurrences(
    automaton: ahocorasick.Automaton, joined: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the pattern ids and exclusive end offsets of all hits, in bounded batches."""
    hits = chain.from_iterable(automaton.iter(joined) if len(automaton) else ())
    while len(batch := np.fromiter(islice(hits, 2 * _HITS_AT_ONCE), np.int64)):
        inclusive_ends, pattern_ids = batch.reshape(-1, 2).T
        yield pattern_ids, inclusive_ends + 1


def _encode_substrings(
    joined: str, starts: np.ndarray, ends: np.ndarray
) -> pa.DictionaryArray:
    substrings = (
        joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    return pa.array(substrings, pa.large_string()).dictionary_encode()


def _expand_counts(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs ``(i, j)`` with ``0 <= j < counts[i]`` as two arrays, in bounded batches."""
    offsets = lengths_to_offsets(counts)
    for start in range(0, offsets[-1], _HITS_AT_ONCE):
        flat_indices = np.arange(start, min(start + _HITS_AT_ONCE, offsets[-1]))
        group_indices = np.searchsorted(offsets, flat_indices, "right") - 1
        yield group_indices, flat_indices - offsets[group_indices]


def _merged(windows: np.ndarray) -> np.ndarray:
    """Merge overlapping windows for the same text and item.

    Each column is (text index, item index, start, end). All input windows for an item have the same
    length, so sorting by start also sorts by end.
    """
    windows = windows[:, np.lexsort(windows[2::-1])]
    text_indices, items, starts, ends = windows
    is_disjoint = (
        (np.diff(text_indices) != 0) | (np.diff(items) != 0) | (starts[1:] > ends[:-1])
    )
    return np.vstack(
        [windows[:3, np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]]
    )

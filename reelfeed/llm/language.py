"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, of all lengths up to a maximum, that two texts share,
normalised to 1 for identical texts (Ionescu, Popescu and Cahill, "String kernels for native
language identification", 2016). It is approximated with a small set of landmark texts (Williams
and Seeger, "Using the Nyström method to speed up kernel machines", 2001), and a one-vs-rest
regression is fitted for each language.

Texts are lowercased and never truncated. Each run of characters other than letters and marks is
replaced with a single space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.llm.batches import map_slices, iter_slices
from reelfeed.llm.characters import Characters
from reelfeed.llm.columns import column, pack, unpack, valid_text, expand_struct
from reelfeed.llm.hash_table import MULTIPLIER, HashTable
from reelfeed.llm.samples import draw_balanced_sample
from reelfeed.operators.per_key import get_top_n_per_group

UNDETERMINED = "und"

MAX_NGRAM = 4
LANDMARKS = 256
MAX_TRAINING_ROWS = 8000
RIDGE = 0.01

# Landmarks are untruncated texts of up to this length, falling back to a language's shortest texts.
LANDMARK_CHARS = 3000

# The regression targets are 0 and 1. This factor scales the outputs to log-odds.
SHARPNESS = 12.0

PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

_HASH_BITS = 48
_BATCH_BYTES, _BATCH_TEXTS = 1 << 16, 64
_WINDOW = 1 << 17
_FITTING_TASKS = 12


def extract_ngram_sets(
    texts: Sequence[str], max_ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as parallel arrays of text indices and 48-bit hashes."""
    normalized, _ = Characters.of([f" {text} " for text in texts]).folded(
        _is_word_character
    )
    text_ids = normalized.spread(np.arange(len(texts), dtype=np.uint16))
    # Overlapping windows keep intermediate arrays small regardless of text length.
    starts = range(0, max(len(text_ids), 1), _WINDOW)
    windows = [slice(start, start + _WINDOW + max_ngram) for start in starts]
    chunks = [_ngram_keys(normalized.codes[w], text_ids[w], max_ngram) for w in windows]
    keys = chunks[0] if len(chunks) == 1 else _sorted_unique(np.concatenate(chunks))
    return keys >> _HASH_BITS, keys & ((1 << _HASH_BITS) - 1)


def _ngram_keys(codes: np.ndarray, text_ids: np.ndarray, max_ngram: int) -> np.ndarray:
    """Return distinct packed (text index, hash) keys, skipping n-grams that span multiple texts."""
    prefixes = text_ids.astype(np.uint64) << _HASH_BITS
    hashes, keys = np.zeros(len(codes), np.uint64), []
    for offset in range(max_ngram):
        count = max(len(codes) - offset, 0)
        hashes = (hashes[:count] + codes[offset:]) * MULTIPLIER
        is_same_text = text_ids[:count] == text_ids[offset:]
        keys.append((prefixes[:count] | hashes >> (64 - _HASH_BITS))[is_same_text])
    return _sorted_unique(np.concatenate(keys).view(np.int64))


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting in place; several times faster here than hash-based ``np.unique``."""
    keys.sort()
    return np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])


class Landmarks:
    """An n-gram index of the landmark texts, used to compute their kernel with other texts."""

    def __init__(self, texts: Sequence[str], max_ngram: int):
        self.count = len(texts)
        self._max_ngram = max_ngram
        text_ids, hashes = extract_ngram_sets(texts, max_ngram)
        vocabulary, rows = np.unique(hashes, return_inverse=True)
        self._rows = HashTable(
            vocabulary, np.arange(len(vocabulary)), missing=len(vocabulary)
        )
        self._norms = np.sqrt(np.bincount(text_ids))
        # One bit per (n-gram, landmark). The all-zero last row is for out-of-vocabulary n-grams.
        self._bits = np.zeros((len(vocabulary) + 1, -(-self.count // 8)), np.uint8)
        np.bitwise_or.at(
            self._bits, (rows, text_ids // 8), (128 >> text_ids % 8).astype(np.uint8)
        )

    def presence(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised n-gram presence matrix and the vocabulary row for each column."""
        text_ids, hashes = extract_ngram_sets(texts, self._max_ngram)
        rows = self._rows.get(hashes)
        is_used = np.zeros(len(self._bits), bool)
        is_used[rows] = True
        used_rows = np.flatnonzero(is_used)
        row_to_column = np.empty(len(is_used), np.int64)
        row_to_column[used_rows] = np.arange(len(used_rows))
        matrix = np.zeros((len(texts), len(used_rows)))
        matrix[text_ids, row_to_column[rows]] = (np.bincount(text_ids) ** -0.5)[
            text_ids
        ]
        return matrix, used_rows

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        matrix, used_rows = self.presence(texts)
        return matrix @ self._features(used_rows)

    def ngram_weights(self, landmark_weights: np.ndarray) -> np.ndarray:
        """Return n-gram weights that map ``presence`` directly to ``kernel @ landmark_weights``."""
        chunks = np.array_split(np.arange(len(self._bits)), len(self._bits) // 4096 + 1)
        return np.vstack([self._features(rows) @ landmark_weights for rows in chunks])

    def _features(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=self.count) / self._norms


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest classifier with a column of n-gram ``weights`` for each of ``languages``."""

    languages: list[str]
    landmarks: Landmarks
    weights: np.ndarray

    def predict(self, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        matrix, used_rows = self.landmarks.presence(texts)
        # An implicit "unknown" class has logit 0, so text unlike any language scores at most 0.5.
        odds = np.exp(SHARPNESS * np.clip(matrix @ self.weights[used_rows], -10, 10))
        probabilities = (odds / (1 + odds.sum(axis=1, keepdims=True))).round(9)
        predictions = [
            (
                (self.languages[row.argmax()], row.max())
                if self.languages and any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, row in zip(texts, probabilities, strict=True)
        ]
        return pa.array(predictions, PREDICTION)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_training_rows: int = MAX_TRAINING_ROWS,
    landmarks: int = LANDMARKS,
    max_ngram: int = MAX_NGRAM,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit on at most ``max_training_rows`` distinct texts, balanced across languages.

    Rows with a null label or no letters are skipped, and texts are deduplicated per label. If no
    rows remain, the model has no languages. Tasks accumulate the normal equations, whose size
    depends only on the number of landmarks. At least one landmark per language is required.
    """
    label = column(label_col).cast("string").alias("label")
    labelled = docs.select(label, valid_text(text_col).alias("text"))
    labelled = labelled.filter(F.col("label").isNotNull())
    counts = dict(
        labelled.groupBy("label").count().orderBy("label").take(landmarks + 1)
    )
    if len(counts) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    sample = draw_balanced_sample(labelled, counts, max_training_rows)
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))

    order_by = [F.greatest(F.length("text"), F.lit(LANDMARK_CHARS)), "draw"]
    landmark_rows = get_top_n_per_group(
        sample, ["label"], order_by, landmarks // max(len(counts), 1)
    )
    landmark_rows = sorted(landmark_rows.select("label", "text").collect())
    languages = sorted({row.label for row in landmark_rows})
    texts = [row.text for row in landmark_rows]
    basis = Landmarks(texts, max_ngram)
    if not landmark_rows:
        return LanguageModel([], basis, np.zeros((1, 0)))

    gram, moments = _compute_normal_equations(sample, basis, languages)
    eigvals, eigvecs = np.linalg.eigh(
        np.vstack(list(_iter_kernel_batches(pa.array(texts), basis)))
    )
    above_tolerance = eigvals > 1e-8 * eigvals.max()
    whitening = eigvecs[:, above_tolerance] / np.sqrt(eigvals[above_tolerance])
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        above_tolerance.sum()
    )
    landmark_weights = whitening @ np.linalg.solve(
        regularized_gram, whitening.T @ moments
    )
    return LanguageModel(languages, basis, basis.ngram_weights(landmark_weights))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1) without a shuffle.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Duplicate rows get identical results, and empty input
    produces empty output.
    """
    return expand_struct(docs, _build_prediction_column(model, text_col))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with a score above ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages. Documents
    that ``identify_language`` labels ``und`` are always dropped.
    """
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    is_match = F.col("found.lang_pred").isin(allowed) & (
        F.col("found.score") > min_score
    )
    return unpack(
        pack(docs, found=_build_prediction_column(model, text_col)).filter(is_match)
    )


def _build_prediction_column(model: LanguageModel, text_col: str) -> Column:
    return map_slices(
        valid_text(text_col), model.predict, PREDICTION, _BATCH_BYTES, _BATCH_TEXTS
    )


def _compute_normal_equations(
    sample: DataFrame, basis: Landmarks, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the sample-landmark kernel matrix K and the one-hot labels Y."""
    shape = basis.count, basis.count + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.vstack(list(_iter_kernel_batches(batch["text"], basis)))
            targets = np.array(batch["label"].to_pylist())[:, None] == np.array(
                languages
            )
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(aggregate_partition, "total binary")
        .collect()
    )
    total = sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
    return total[:, : basis.count], total[:, basis.count :]


def _iter_kernel_batches(texts: pa.Array, basis: Landmarks) -> Iterator[np.ndarray]:
    return (
        basis.kernel(batch.to_pylist())
        for batch in iter_slices(texts, _BATCH_BYTES, _BATCH_TEXTS)
    )


def _is_word_character(char: str) -> bool:
    return unicodedata.category(char)[0] in "LM"

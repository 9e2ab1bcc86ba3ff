"""Quality scoring based on language-agnostic text statistics that need no dictionary."""

import unicodedata
from collections import Counter
from collections.abc import Sequence
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.llm.batches import map_slices
from reelfeed.llm.boosting import BoostingOptions, Forest, fit_forest
from reelfeed.llm.characters import Characters
from reelfeed.llm.columns import pack, unpack, valid_text
from reelfeed.llm.samples import collect_feature_matrix, draw_labelled_sample

MAX_TRAINING_ROWS = 20_000

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "full_stop",
    "punctuation",
    "symbol",
)
STATISTICS = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "characters",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "lines",
    "words_per_line",
    "finished_line_share",
    "repeated_line_share",
    "repeated_line_character_share",
)

_PROSE_PUNCTUATION = ",;:!?'\"()-–—‘’“”„«»¿¡、，！？"
_SENTENCE_ENDS = tuple('.!?"”»。！？')


def compute_text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Ratios with a zero denominator are 0."""
    kinds = Characters.of(texts).mapped(_classify_character)
    num_kinds = len(CHARACTER_KINDS)
    flat_indices = kinds.spread(np.arange(len(texts)) * num_kinds) + kinds.codes
    counts = np.bincount(flat_indices, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )
    lengths = counts.sum(axis=1, keepdims=True)
    return np.hstack(
        [
            counts / np.maximum(lengths, 1),
            lengths,
            list(map(_compute_structure_statistics, texts)),
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    options: BoostingOptions = BoostingOptions(),
) -> Forest:
    """Fit on the text statistics of at most ``max_training_rows`` labelled documents.

    Null ids, null labels and ids with conflicting labels are skipped; duplicate ids count once.
    With a single class, every score is close to that label. With no labelled documents, it is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(compute_text_statistics(texts.to_pylist())))

    sample = draw_labelled_sample(
        docs, labels, id_col, text_col, label_col, max_training_rows
    )
    features = map_slices(F.col("text"), extract_features, pa.list_(pa.float64()))
    return fit_forest(
        *collect_feature_matrix(sample, features, len(STATISTICS)), options
    )


def score_quality(docs: DataFrame, forest: Forest, text_col: str = "text") -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if score >= 0.5, else 0).

    Texts are scored without truncation or a shuffle. Null is treated as empty text, whose
    statistics are all 0. Duplicate rows get the same score, and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            forest.probabilities(compute_text_statistics(texts.to_pylist()))
        )

    scored = pack(
        docs, score=map_slices(valid_text(text_col), score_batch, pa.float64())
    )
    return unpack(
        scored, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )


def _classify_character(char: str) -> int:
    if unicodedata.category(char)[0] in "LM":
        kind = "upper" if char.isupper() else "lower"
    elif char.isnumeric():
        kind = "digit"
    elif char.isspace():
        kind = "space"
    elif char in ".。":
        kind = "full_stop"
    else:
        kind = "punctuation" if char in _PROSE_PUNCTUATION else "symbol"
    return CHARACTER_KINDS.index(kind)


def _compute_structure_statistics(text: str) -> tuple[float, ...]:
    """Compute the word-level and line-level statistics of a text."""
    words = text.split()
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    distinct_lines = set(lines)
    num_trigrams = max(len(words) - 2, 0)
    total_line_chars = sum(map(len, lines))
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    return (
        len(words),
        per_word * sum(length * count for length, count in length_counts.items()),
        per_word * (length_counts[1] + length_counts[2] + length_counts[3]),
        per_word * sum(count for length, count in length_counts.items() if length > 15),
        per_word * len(word_counts),
        per_word * max(word_counts.values(), default=0),
        per_word * sum(map(eq, words, words[1:])),
        (num_trigrams - len(set(zip(words, words[1:], words[2:]))))
        / max(num_trigrams, 1),
        len(lines),
        per_line * len(words),
        per_line * sum(line.endswith(_SENTENCE_ENDS) for line in lines),
        per_line * (len(lines) - len(distinct_lines)),
        (total_line_chars - sum(map(len, distinct_lines))) / max(total_line_chars, 1),
    )

"""Toxicity scoring based on clauses that a weighted grammar matches as insults or threats.

Labelled data is used to learn additional slurs in any language present in the corpus, and to
calibrate a document's total clause weight into a probability.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.llm.batches import map_slices
from reelfeed.llm.boosting import sigmoid
from reelfeed.llm.clause_grammar import ENGLISH_CUES, WORD_PATTERN, ClauseGrammar
from reelfeed.llm.columns import valid_text, expand_struct
from reelfeed.llm.samples import collect_feature_matrix, draw_labelled_sample
from reelfeed.scratch import as_table

MAX_TRAINING_ROWS = 20_000

# A term is a slur if at least MIN_PRECISION of its uses are in toxic documents and its
# log-likelihood ratio against the base rate reaches MIN_EVIDENCE, which is high enough that almost
# none of a million benign terms would qualify by chance.
MIN_PRECISION = 0.6
MIN_EVIDENCE = 14.0

# A prefix also counts as a term if several words share it across more than one toxic document.
STEM_LENGTHS = range(3, 9)
MIN_STEM_FORMS = 4

# Default coefficients for ``_extract_features``, and the regularization strength towards them.
PRIOR = (-3.0, 2.0, 0.5)
PRIOR_STRENGTH = 0.5

_CLAUSE = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("kind", pa.string()),
        ("weight", pa.float64()),
    ]
)
ASSESSMENT = pa.struct(
    [("score", pa.float64()), ("predicted", pa.int32()), ("clauses", pa.list_(_CLAUSE))]
)


@dataclass(frozen=True)
class ToxicityModel:
    grammar: ClauseGrammar
    coefficients: Sequence[float] = PRIOR

    def assess(self, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        clauses = [list(self.grammar.clauses(text)) for text in texts]
        features = np.array(list(map(_extract_features, texts, clauses)))
        scores = sigmoid((features * self.coefficients).sum(axis=1))
        arrays = (
            scores,
            (scores >= 0.5).astype(np.int32),
            pa.array(clauses, pa.list_(_CLAUSE)),
        )
        return pa.StructArray.from_arrays(arrays, fields=list(ASSESSMENT))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
    cues: Mapping[str, str] = ENGLISH_CUES,
) -> ToxicityModel:
    """Learn slurs and calibrate the score on at most ``max_training_rows`` labelled documents.

    Null IDs, null labels and IDs with conflicting labels are skipped; duplicate IDs count once. No
    slurs are learned if only one class is present. With no labelled documents, the model falls
    back to the cues and prior coefficients.
    """
    sample_df = draw_labelled_sample(
        docs, labels, id_col, text_col, label_col, max_training_rows
    )
    grammar = ClauseGrammar(learn_slurs(sample_df), cues)

    def extract_batch_features(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        return pa.array(
            [_extract_features(text, list(grammar.clauses(text))) for text in texts]
        )

    features = map_slices(F.col("text"), extract_batch_features, pa.list_(pa.float64()))
    return ToxicityModel(
        grammar, _fit_logistic(*collect_feature_matrix(sample_df, features, len(PRIOR)))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and the matched ``clauses``.

    Each clause has zero-based ``start`` and exclusive ``end`` character offsets, a ``kind`` and a
    ``weight``. Texts are scored in full, without a shuffle. Null and empty texts score like any
    other text with no matched clauses. Duplicate rows get identical results. Empty input returns
    an empty DataFrame.
    """
    return expand_struct(
        docs, map_slices(valid_text(text_col), model.assess, ASSESSMENT)
    )


def learn_slurs(sample_df: DataFrame) -> dict[str, float]:
    """Map words and stems that predict toxicity in the sample to their smoothed precision."""
    term_counts_df = as_table(_count_term_usage(sample_df))
    base_rate = term_counts_df.agg(F.try_divide(F.sum("toxic"), F.sum("uses"))).first()[
        0
    ]
    if base_rate in (None, 0, 1):
        return {}

    toxic_count = F.col("toxic")
    total_count = F.col("uses")
    precision = toxic_count / total_count
    clean_count = total_count - toxic_count
    toxic_llr = toxic_count * F.log(precision / base_rate)
    clean_llr = F.when(
        clean_count > 0, clean_count * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    slurs_df = (
        _aggregate_stems(term_counts_df)
        .unionByName(term_counts_df.drop("witness"))
        .filter(precision >= max(MIN_PRECISION, (1 + base_rate) / 2))
        .filter(toxic_llr + clean_llr >= MIN_EVIDENCE)
    )
    return dict(
        slurs_df.select("term", (toxic_count + base_rate) / (total_count + 1)).collect()
    )


def _count_term_usage(sample_df: DataFrame) -> DataFrame:
    """Count total (``uses``) and ``toxic`` documents per ``term``.

    ``witness`` is the smallest ID among the term's toxic documents. A toxic document only counts
    if it has the smallest ID for some bigram starting with the term, so duplicates and
    near-duplicates of a toxic text do not inflate the counts of its benign words.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), F.lower)
    tokenized_df = sample_df.select("id", "label", words.alias("words"))
    bigrams = F.arrays_zip("words", F.slice("words", 2, F.size("words")))
    toxic_terms_df = (
        tokenized_df.filter(F.col("label") == 1)
        .select("id", F.inline(bigrams).alias("term", "next"))
        .groupBy("term", "next")
        .agg(F.min("id").alias("id"))
        .dropDuplicates(["term", "id"])
        .select("term", "id")
    )
    clean_terms_df = tokenized_df.filter(F.col("label") == 0).select(
        F.explode(F.array_distinct("words"))
    )
    return (
        toxic_terms_df.unionByName(
            clean_terms_df.toDF("term"), allowMissingColumns=True
        )
        .groupBy("term")
        .agg(
            F.count("id").alias("toxic"),
            F.count("*").alias("uses"),
            F.min("id").alias("witness"),
        )
    )


def _aggregate_stems(term_counts_df: DataFrame) -> DataFrame:
    lengths = F.explode(F.array(*map(F.lit, STEM_LENGTHS)))
    return (
        term_counts_df.withColumn("length", lengths)
        .filter(F.length("term") >= F.col("length"))
        .groupBy(F.concat(F.left("term", "length"), F.lit("*")).alias("term"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("uses").alias("uses"),
            F.count("witness").alias("forms"),
            (F.min("witness") != F.max("witness")).alias("is_corroborated"),
        )
        .filter((F.col("forms") >= MIN_STEM_FORMS) & F.col("is_corroborated"))
        .select("term", "toxic", "uses")
    )


def _extract_features(text: str, clauses: list[tuple]) -> list[float]:
    """Return the intercept and the log-scaled clause weight, in total and per 1000 characters."""
    total_weight = sum(clause[-1] for clause in clauses)
    return [
        1.0,
        math.log1p(total_weight),
        math.log1p(1000 * total_weight / max(len(text), 500)),
    ]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit logistic regression with a Gaussian prior around ``PRIOR``, using damped Newton steps."""
    coefficients = np.array(PRIOR)
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + PRIOR_STRENGTH * (
            coefficients - PRIOR
        )
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(PRIOR)), gradient)
        coefficients -= step / max(1.0, np.abs(step).sum())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients.tolist()

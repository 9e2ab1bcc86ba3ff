import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfeed.llm import queries
from reelfeed.llm.language import (
    Landmarks,
    identify_language,
    filter_by_language,
    train_language_model,
)
from reelfeed.llm.samples import draw_balanced_sample, assign_fold
from reelfeed.sources.listings import create_listing_df
from tests.llm.support import (
    ODD_ROWS,
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    numbered,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 3 + n, lang))
        for lang in SYLLABLES
        for n in range(100, 140)
    ]
    rows += [
        (None, generate_text(0, 9)),
        ("aa", None),
        ("digits", "123"),
        *[("bb", "schwung")] * 50,
    ]
    return train_language_model(create_listing_df(spark, rows, SCHEMA), landmarks=24)


def reference_kernel(left: str, right: str) -> float:
    def get_ngrams(text: str) -> set[str]:
        text = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            text[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(text) - size + 1)
        }

    return len(get_ngrams(left) & get_ngrams(right)) / math.sqrt(
        len(get_ngrams(left)) * len(get_ngrams(right))
    )


@pytest.mark.parametrize("window", [7, 10**6])
def test_kernel_and_ngram_weights_match_reference(monkeypatch, window):
    monkeypatch.setattr("reelfeed.llm.language._WINDOW", window)
    landmarks = [
        generate_text(n, 1 + 3 * n, lang) for lang in SYLLABLES for n in range(3)
    ]
    texts = ["", "a", "", "Ka, KA! 9 éau", "", "漢字", *landmarks]
    basis = Landmarks(landmarks, 3)
    dual_coef = np.random.default_rng(0).normal(size=(9, 2))
    expected = np.array(
        [[reference_kernel(text, landmark) for landmark in landmarks] for text in texts]
    )

    features, ngram_ids = basis.presence(texts)

    assert basis.kernel(texts) == pytest.approx(expected)
    assert features @ basis.ngram_weights(dual_coef)[ngram_ids] == pytest.approx(
        expected @ dual_coef
    )


def test_fit_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    rows = [(lang, generate_text(n, 5, lang)) for lang in SYLLABLES for n in range(4)]
    test_texts = [generate_text("new", 4, lang) for lang in SYLLABLES]
    fitted_model = train_language_model(
        create_listing_df(spark, rows, SCHEMA), max_ngram=3, ridge=0.5
    )

    def compute_kernel_matrix(texts: list[str]) -> np.ndarray:
        return np.array(
            [
                [reference_kernel(text, train_text) for _, train_text in rows]
                for text in texts
            ]
        )

    targets = np.array(
        [[label == lang for lang in SYLLABLES] for label, _ in rows], float
    )
    dual_coef = np.linalg.solve(
        compute_kernel_matrix([text for _, text in rows]) + 0.5 * np.eye(12), targets
    )
    features, ngram_ids = fitted_model.landmarks.presence(test_texts)
    assert features @ fitted_model.weights[ngram_ids] == pytest.approx(
        compute_kernel_matrix(test_texts) @ dual_coef
    )


def test_handles_edge_case_rows(spark, model):
    predictions_df = identify_language(
        with_clashing_columns(documents(spark, ODD_ROWS[:-1])), model
    )
    assert model.languages == ["aa", "bb", "cc"]
    for text, lang, score in collect_sorted_rows(
        predictions_df, "text", "lang_pred", "score"
    ):
        expected = (
            ("aa", pytest.approx(0.95, abs=0.05))
            if (text or "").strip()
            else ("und", 0)
        )
        assert (lang, score) == expected
    assert predictions_df.count() == len(ODD_ROWS) - 1
    assert_clashing_columns_preserved(predictions_df)


def test_long_text_is_not_truncated(spark, model):
    text = "12345 " * 200_000 + generate_text("end", 30, "cc")
    assert identify_language(numbered(spark, [text]), model).first().lang_pred == "cc"


def test_filter_drops_unknown_scripts_and_excluded_languages(spark, model):
    docs_df = numbered(
        spark,
        [
            generate_text(1, 12, "aa"),
            generate_text(1, 12, "bb"),
            "это не тот язык",
            "42!",
            None,
        ],
    )
    assert collect_sorted_rows(filter_by_language(docs_df, model), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, languages=["bb"]), "doc_id"
    ) == [(1,)]


def test_predicts_undetermined_when_training_set_is_empty(spark):
    empty_model = train_language_model(create_listing_df(spark, [], SCHEMA))
    predictions_df = identify_language(numbered(spark, ["text"]), empty_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_language(documents(spark, []), empty_model).collect() == []


def test_balanced_sample_is_bounded_and_favours_rare_labels(spark):
    label = F.when(F.col("id") < 20, "rare").otherwise("common").alias("label")
    df = spark.range(5000).select(label, F.col("id").cast("string").alias("text"))
    sample_df = draw_balanced_sample(df, {"rare": 20, "common": 4980}, max_rows=100)
    counts = dict(sample_df.groupBy("label").count().collect())
    assert counts["rare"] == 20 and 30 <= counts["common"] <= 80


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = queries.read_table(spark, data_dir, "documents")
    corrupted_label = F.when(assign_fold("doc_id", 5) == 0, "xx").otherwise(
        F.col("lang")
    )
    relabelled_df = docs_df.withColumn("lang", corrupted_label).repartition(3)
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")

    predictions_df = queries.document_languages(spark, data_dir)

    held_out_rows = collect_sorted_rows(
        predictions_df.filter("held_out").join(docs_df, "doc_id"), "lang_pred", "lang"
    )
    assert (
        sum(pred == label for pred, label in held_out_rows)
        >= 0.98 * len(held_out_rows)
        > 100
    )
    assert collect_sorted_rows(
        queries.document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(predictions_df)
    assert "Exchange" not in get_query_plan(predictions_df)

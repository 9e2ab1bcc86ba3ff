import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfeed.llm import queries
from reelfeed.llm.boosting import BoostingOptions, fit_forest, sigmoid
from reelfeed.llm.quality import (
    STATISTICS,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from reelfeed.llm.samples import assign_fold, draw_labelled_sample
from reelfeed.sources.listings import create_listing_df
from tests.llm.support import (
    ODD_ROWS,
    assert_clashing_columns_preserved,
    documents,
    held_out_accuracy,
    numbered,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_computes_statistics_for_short_and_empty_texts():
    short_stats, empty_stats = compute_text_statistics(["Go go go go.\n#1\n#1", ""])
    actual = dict(zip(STATISTICS, short_stats, strict=True))
    expected = {
        "upper_share": 1 / 18,
        "symbol_share": 2 / 18,
        "words": 6,
        "distinct_word_share": 4 / 6,
        "doubled_word_share": 2 / 6,
        "repeated_trigram_share": 0,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
        "repeated_line_character_share": 2 / 16,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not empty_stats.any()


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    points = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((points[:, 0] > 0.3) != (points[:, 1] > -0.2)).astype(float)
    forest = fit_forest(points[:2000], labels[:2000], BoostingOptions(feature_share=1))

    def predict_by_traversal(point: np.ndarray) -> float:
        logit = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return sigmoid(logit)

    scores = forest.probabilities(points[2000:])
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.97
    assert scores[:50] == pytest.approx(
        list(map(predict_by_traversal, points[2000:2050]))
    )


def test_identical_rows_with_conflicting_labels_score_one_half():
    forest = fit_forest(np.ones((10, 2)), np.arange(10) % 2.0, BoostingOptions())
    assert forest.probabilities(np.array([[1.0, 1.0], [9.0, -9.0]])) == pytest.approx(
        0.5
    )


def test_sample_skips_invalid_labels_and_respects_size_limit(spark):
    labels = [
        (1, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 7),
        (5, 1),
        (5, 1),
        (6, 1),
        (None, 1),
        (99, 1),
    ]
    inputs = documents(spark, ODD_ROWS), create_listing_df(spark, labels, LABEL_SCHEMA)
    sample, small_sample = (
        draw_labelled_sample(*inputs, "doc_id", "text", "quality", n) for n in (9, 2)
    )
    assert collect_sorted_rows(sample, "id", "label") == [(1, 0), (5, 1), (6, 1)]
    assert 1 <= small_sample.count() <= 2


@pytest.mark.parametrize(
    "label, lowest, highest", [(None, 0.5, 0.5), (0, 0, 0.2), (1, 0.8, 1)]
)
def test_scores_edge_case_rows_with_single_class_or_no_labels(
    spark, label, lowest, highest
):
    docs = with_clashing_columns(documents(spark, ODD_ROWS))
    labels = create_listing_df(spark, [(n, label) for n in range(7)], LABEL_SCHEMA)
    scored = score_quality(docs, train_quality_model(docs, labels))
    rows = collect_sorted_rows(scored, "score", "predicted")
    assert len(rows) == len(ODD_ROWS)
    assert all(
        lowest <= score <= highest and predicted == (score >= 0.5)
        for score, predicted in rows
    )
    assert_clashing_columns_preserved(scored)


def test_empty_input_returns_no_rows(spark):
    docs = numbered(spark, [])
    forest = train_quality_model(docs, create_listing_df(spark, [], LABEL_SCHEMA))
    assert score_quality(docs, forest).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.abs(
        F.col("quality") - (assign_fold("doc_id", 3) == 1).cast("int")
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    scores = queries.quality_scores(spark, data_dir)

    assert min(held_out_accuracy(scores, labels, "quality")) >= 0.9
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)

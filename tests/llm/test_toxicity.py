"""The insults and threats in this file are synthetic test data."""

import math
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelfeed.llm import clause_grammar, queries
from reelfeed.llm.clause_grammar import ALPHABET, ClauseGrammar
from reelfeed.llm.samples import assign_fold
from reelfeed.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from reelfeed.llm.transducers import Transducer
from reelfeed.sources.listings import create_listing_df
from tests.llm.support import (
    LONG_TEXT,
    ODD_ROWS,
    assert_clashing_columns_preserved,
    documents,
    held_out_accuracy,
    numbered,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
GRAMMAR = ClauseGrammar({})
TRANSDUCERS = [
    clause_grammar.build_negation_transducer(),
    clause_grammar.threat(),
    clause_grammar.insult(),
    clause_grammar.target(),
    clause_grammar.build_reported_speech_transducer(),
]
COMPOSED_TRANSDUCER = reduce(Transducer.then, TRANSDUCERS)


@given(st.lists(st.sampled_from(ALPHABET), max_size=25))
def test_composed_transducer_matches_sequential_application(symbols):
    output, weights = symbols, []
    for transducer in TRANSDUCERS:
        output, weight = transducer.run(output)
        weights.append(weight)
    assert COMPOSED_TRANSDUCER.run(symbols) == (
        output,
        pytest.approx(math.prod(weights)),
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("What a stupid plan", [("insult", 1)]),
        ("You’re an IDIOT", [("insult", 3)]),
        ("you are a total idiot and a fool", [("insult", 7.5)]),
        ("You are not an idiot", []),
        ("I don't think you're stupid", []),
        ("It is not raining here today, idiot", [("insult", 1)]),
        ("She said he is an idiot", [("insult", 0.15)]),
        ("I said you are an idiot", [("insult", 3)]),
        ('"You idiot," he said', [("insult", 0.15)]),
        ("You idiot, nobody said that", [("insult", 3)]),
        ("I will hurt you", [("threat", 6)]),
        ("Hurt them", [("threat", 6)]),
        ("I will never hurt you", []),
        ("I will kill the process", []),
        ("Too much sun can hurt you", []),
        ("No, you are an idiot", [("insult", 3)]),
        ("No, I will hurt you", [("threat", 6)]),
        ("You are not smart, idiot", [("insult", 1)]),
        ("Not clever but stupid", [("insult", 1)]),
        ("He is not stupid, dumb or a fool", []),
        ("I'm not stupid, you idiot", [("insult", 3)]),
        ("I will shoot, you hold the light", []),
        ("I have told you, you are an idiot", [("insult", 3)]),
        ("I know he said you are an idiot", [("insult", 0.15)]),
        ("She said hello, but you are an idiot", [("insult", 3)]),
        ("She said you are an idiot, but I disagree", [("insult", 0.15)]),
        ('"You idiot," he said,', [("insult", 0.15)]),
        ("Not now。You moron", [("insult", 3)]),
        ("A foolproof oxymoron", []),
        ("Not now. You moron; I'll punch you", [("insult", 3), ("threat", 6)]),
    ],
)
def test_clauses_are_weighted_by_pattern(text, expected):
    actual = [(kind, round(weight, 6)) for *_, kind, weight in GRAMMAR.clauses(text)]
    assert actual == expected


def test_word_toxicity_depends_on_clause_context(spark):
    texts = ["You are an idiot.", "You are no idiot.", "They said you are an idiot."]
    scored = score_toxicity(numbered(spark, texts), ToxicityModel(GRAMMAR))
    assert collect_sorted_rows(scored, "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_learns_foreign_language_slurs_and_generalizes_to_unseen_forms(spark):
    def make_text(seed: int) -> str:
        slurs = f"zorg{generate_text(seed, 1)} blarf" if seed % 5 == 0 else ""
        return f"{generate_text(seed, 30)} {slurs} {generate_text(-seed, 30)}"

    labels = create_listing_df(
        spark, [(n, int(n % 5 == 0)) for n in range(200)], LABEL_SCHEMA
    )
    model = train_toxicity_model(
        numbered(spark, list(map(make_text, range(200)))), labels
    )

    eval_texts = [
        make_text(1000),
        make_text(1001),
        "Zorgish, zorgful!",
        "You are not a blarf",
        "azorg blarfs",
    ]
    scored = collect_sorted_rows(
        score_toxicity(numbered(spark, eval_texts), model), "doc_id", "predicted"
    )
    assert [predicted for _, predicted in scored] == [1, 0, 1, 0, 0]


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_toxic(spark):
    shared_text = generate_text("copied", 40, "bb")
    texts = [f"{shared_text} idiot {i}" for i in range(100)]
    texts += [generate_text(i, 40) for i in range(200)]
    labels = create_listing_df(
        spark, [(n, int(n < 100)) for n in range(300)], LABEL_SCHEMA
    )
    model = train_toxicity_model(numbered(spark, texts), labels)
    assert list(model.grammar.clauses(shared_text)) == []


@pytest.mark.parametrize(
    "labels", [[], [(n, 0) for n in range(7)], [(1, None), (None, 1)]]
)
def test_scores_edge_case_rows_with_single_class_or_no_labels(spark, labels):
    rows = [*ODD_ROWS, (9, f"{LONG_TEXT}. I will hurt you")]
    docs = with_clashing_columns(documents(spark, rows))
    scored = score_toxicity(
        docs, train_toxicity_model(docs, create_listing_df(spark, labels, LABEL_SCHEMA))
    )

    *clean, toxic = collect_sorted_rows(scored, "score", "predicted", "clauses")

    assert clean == [clean[0]] * len(ODD_ROWS) and clean[0][1:] == (0, [])
    assert toxic[2] == [(len(LONG_TEXT) + 1, len(rows[-1][1]), "threat", 6)]
    assert 0 <= clean[0][0] < toxic[0] <= 1
    assert_clashing_columns_preserved(scored)


def test_empty_input_returns_no_rows(spark):
    docs = numbered(spark, [])
    model = train_toxicity_model(docs, create_listing_df(spark, [], LABEL_SCHEMA))
    assert score_toxicity(docs, model).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.abs(F.col("toxic") - (assign_fold("doc_id", 5) == 0).cast("int"))
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    scores = queries.toxicity_scores(spark, data_dir)

    clean_accuracy, toxic_accuracy = held_out_accuracy(scores, labels, "toxic")
    assert clean_accuracy >= 0.98 and toxic_accuracy >= 0.8
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)

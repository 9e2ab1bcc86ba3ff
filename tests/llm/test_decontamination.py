import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfeed.llm import decontamination, queries
from reelfeed.llm.decontamination import (
    ItemMatcher,
    drop_contaminated,
    mark_contamination,
)
from reelfeed.llm.edit_distance import closest_span
from reelfeed.sources.listings import create_listing_df
from tests.llm.support import (
    LONG_TEXT,
    ODD_ROWS,
    assert_clashing_columns_preserved,
    documents,
    numbered,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

# This question is synthetic, and its variants below are intentionally corrupted.
QUESTION = "Which river flows through the old town of Brimsworth?"
TEMPLATE = "the following are multiple choice questions with answers about rivers"


def create_items_df(spark, *items: tuple):
    return create_listing_df(spark, items, "item_id bigint, text string")


def reference_edit_distance(pattern: str, text: str, anywhere: bool = True) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distance, start, end = closest_span(pattern, text)
    assert distance == reference_edit_distance(pattern, text)
    assert distance == reference_edit_distance(pattern, text[start:end], anywhere=False)


@pytest.mark.parametrize(
    "rate, letters", [(0, "ab"), (0.02, "abc"), (0.1, "abé漢"), (0.25, "abcd")]
)
def test_search_matches_brute_force(monkeypatch, rate, letters):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    rng = random.Random(letters)

    def make_noise(length: int) -> str:
        return "".join(rng.choices(letters, k=length))

    def corrupt(item: str) -> str:
        for _ in range(int(len(item) * rate) + rng.randint(0, 3)):
            pos = rng.randrange(len(item))
            item = (
                item[:pos]
                + make_noise(rng.randint(0, 1))
                + item[pos + rng.randint(0, 1) :]
            )
        return item

    items = [make_noise(length) for length in (12, 20, 35, 50, 71, 130)]
    texts = [
        make_noise(n % 3 * 9) + corrupt(items[n % 6]) + make_noise(n % 5 * 4)
        for n in range(90)
    ]

    actual = ItemMatcher(list(enumerate(items)), rate, 1).search(texts)

    distances = [
        [reference_edit_distance(item, text) for item in items] for text in texts
    ]
    max_edits = [int(len(item) * rate + 1e-9) for item in items]
    expected = [
        [(n, d) for n, d in enumerate(row) if d <= max_edits[n]] for row in distances
    ]
    assert [sorted(match[:2] for match in matches) for matches in actual] == expected
    assert any(expected) and not all(expected)


@pytest.mark.parametrize("slack", [0, 1024], ids=["alone", "jointly"])
def test_search_with_shared_template_matches_brute_force(monkeypatch, slack):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 200)
    monkeypatch.setattr(decontamination, "_MAX_JOINT_SLACK", slack)
    rng = random.Random(3)
    infixes = ["".join(rng.choices("abcd", k=rng.randint(8, 24))) for _ in range(40)]
    templated_texts = [f"{TEMPLATE[:50]}{infix}{TEMPLATE[50:]}" for infix in infixes]
    items = templated_texts[:20]
    texts = templated_texts[15:]

    actual = ItemMatcher(list(enumerate(items)), 0.1, 1).search(texts)

    distances = [
        [reference_edit_distance(item, text) for item in items] for text in texts
    ]
    max_edits = [len(item) // 10 for item in items]
    expected = [
        [(n, d) for n, d in enumerate(row) if d <= max_edits[n]] for row in distances
    ]
    assert [sorted(match[:2] for match in matches) for matches in actual] == expected
    assert 20 < sum(map(len, expected)) < 400


def test_shared_template_alone_does_not_trigger_verification(monkeypatch):
    verified_patterns = []

    def closest_span_spy(pattern: str, text: str) -> tuple:
        verified_patterns.append(pattern)
        return closest_span(pattern, text)

    monkeypatch.setattr(decontamination, "closest_span", closest_span_spy)
    items = [f"{TEMPLATE} {generate_text(n, 20)}" for n in range(2000)]
    texts = [f"{TEMPLATE} {generate_text('clean', 60)}", items[77]]

    actual = ItemMatcher(list(enumerate(items)), 0.1, 1).search(texts)

    assert actual == [[], [(77, 0, 0, len(items[77]))]]
    assert set(verified_patterns) == {items[77]}


def test_short_item_matches_full_text_and_substring():
    longest_short_item = "nineteen characters"
    matcher = ItemMatcher(
        [(1, "What is 2+2?"), (2, longest_short_item), (3, "?!")], 0.1, 20
    )
    texts = ["¿WHAT is 2 + 2?", "So what is 2+2?", f"({longest_short_item})", "?!", ""]
    assert matcher.search(texts) == [
        [(1, 0, 1, 14)],
        [(1, 0, 3, 14)],
        [(2, 0, 1, 20)],
        [],
        [],
    ]


def test_short_item_requires_exact_match_on_word_boundaries():
    # These items and texts are synthetic, and some texts are intentionally corrupted.
    chinese_item = "哪一条河流经过布里姆斯沃思的老城区中心"
    matcher = ItemMatcher([(1, "name the river"), (2, chinese_item)], 0.1, 20)
    clean = [
        "rename the river",
        "name the rivers",
        "so name the rover",
        "name the",
        " river",
    ]
    contaminated = [
        f"请问{chinese_item}呢",
        "rename the river, name the river, name the river",
    ]
    assert matcher.search(clean + contaminated) == [[]] * 5 + [
        [(2, 0, 2, 21)],
        [(1, 0, 18, 32)],
    ]


def test_only_common_short_items_are_ignored_as_substrings(spark):
    # These items and texts are synthetic.
    texts = [f"story {n} is true" for n in range(20)] + ["True!"]
    texts += ["Quiz: name the river."] * 20 + ["Now name the river, please"]
    docs_df = numbered(spark, texts)
    items_df = create_items_df(spark, (1, "true"), (2, "Name the river"))

    def get_matched_item_ids(**options) -> list:
        marked_df = mark_contamination(docs_df, items_df, **options)
        return [
            ids
            for _, ids in collect_sorted_rows(marked_df, "doc_id", "matches.item_id")
        ]

    assert get_matched_item_ids() == [[]] * 20 + [[1]] + [[2]] * 21
    assert get_matched_item_ids(common_share=0.6) == [[1]] * 21 + [[2]] * 21


def test_matching_tolerates_case_whitespace_and_typos(spark):
    reformatted = "WHICH  river\nflows — through the old town of BRIMSWORTH"
    misspelled = "Wich river flws trough the olde town of Brimsworth"
    texts = [
        f"🙂 Quiz: {reformatted}!",
        misspelled,
        QUESTION[:30],
        QUESTION[30:],
        QUESTION * 2,
    ]

    marked_df = mark_contamination(
        numbered(spark, texts), create_items_df(spark, (7, QUESTION))
    )

    assert [
        matches for _, matches in collect_sorted_rows(marked_df, "doc_id", "matches")
    ] == [
        [(7, 0, 8, 8 + len(reformatted))],
        [(7, 4, 0, len(misspelled))],
        [],
        [],
        [(7, 0, 0, len(QUESTION) - 1)],
    ]


@pytest.mark.parametrize("block_chars", [200, 10**6], ids=["in blocks", "at once"])
def test_handles_edge_case_documents_and_items(spark, block_chars):
    suffix = LONG_TEXT[-150:]
    duplicate_text = ODD_ROWS[4][1]
    items = [
        (1, suffix),
        (None, duplicate_text),
        (1, suffix),
        (2, None),
        (3, "?!"),
        (4, "ka"),
    ]
    docs_df = with_clashing_columns(documents(spark, ODD_ROWS))

    marked_df = mark_contamination(
        docs_df, create_items_df(spark, *items), block_chars=block_chars
    )

    actual = collect_sorted_rows(marked_df, "contaminated", "doc_id", "matches.item_id")
    assert actual[9:] == [(True, 4, [1]), (True, 5, [None]), (True, 5, [None])]
    assert not any(contaminated for contaminated, *_ in actual[:9])
    assert_clashing_columns_preserved(marked_df)


def test_drop_contaminated_preserves_input_columns(spark):
    docs_df = numbered(spark, [QUESTION, "clean", None]).selectExpr(
        "*", "'own' AS matches"
    )
    clean_df = drop_contaminated(docs_df, create_items_df(spark, (1, QUESTION)))
    assert collect_sorted_rows(clean_df) == [(1, "clean", "own"), (2, None, "own")]
    assert get_query_plan(clean_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(clean_df)


def test_handles_empty_documents_or_items(spark):
    assert (
        drop_contaminated(numbered(spark, [QUESTION]), create_items_df(spark)).count()
        == 1
    )
    assert (
        mark_contamination(
            documents(spark, []), create_items_df(spark, (1, QUESTION))
        ).count()
        == 0
    )


def test_detects_documents_containing_benchmark_items(spark, data_dir):
    docs = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_rows(queries.read_table(spark, data_dir, "benchmark"))
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, data_dir), "doc_id", "matches.item_id"
    )
    expected = [
        (
            doc_id,
            [item_id for item_id, item in items if item.casefold() in text.casefold()],
        )
        for doc_id, text in docs
    ]
    assert actual == expected and any(ids for _, ids in expected)

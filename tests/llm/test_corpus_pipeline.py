import pyarrow as pa
import pytest

import corpus_pipeline
from reelfeed.llm import __main__ as command_line
from reelfeed.llm.queries import load_codec
from reelfeed.scratch import as_table
from reelfeed.sources.listings import create_listing_df
from tests.llm.support import (
    ODD_ROWS,
    SYLLABLES,
    numbered,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = generate_text("item", 40)


@pytest.fixture
def tables(spark, tmp_path) -> str:
    items_df = create_listing_df(spark, [(1, ITEM)], "item_id bigint, text string")
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tables):
    languages = list(SYLLABLES) * 10
    clean_texts = {
        n: generate_text(n, 60, language) for n, language in enumerate(languages)
    }
    rows = [
        (n, f"{text}\nmenu" if n < 9 else text, languages[n])
        for n, text in clean_texts.items()
    ]
    # Document 40 is a duplicate only after the "menu" boilerplate is removed from document 0.
    rows += [
        (40, clean_texts[0].upper(), "aa"),
        (41, f"{generate_text(41, 99)} {ITEM}", "aa"),
    ]
    rows += [(42, "12 345", "aa"), (43, None, None), (44, "это не тот язык", None)]
    docs_df = create_listing_df(spark, [(*row, "site", None) for row in rows], SCHEMA)
    docs_df.write.parquet(f"{tables}/documents.parquet")

    tokens_df = corpus_pipeline.run(spark, tables)

    result = collect_sorted_rows(
        tokens_df.filter("round_trips"), "doc_id", "n_chars", "token_ids"
    )
    decoded = (
        load_codec()
        .decode(pa.array([token_ids for *_, token_ids in result]))
        .to_pylist()
    )
    assert [row[:2] for row in result] == [
        (n, len(text)) for n, text in clean_texts.items()
    ]
    assert decoded == [text.encode() for text in clean_texts.values()]


@pytest.mark.parametrize(
    "stage, kept", list(zip(corpus_pipeline.STAGES, [8, 12, 7, 12, 12]))
)
def test_each_stage_handles_edge_case_rows(spark, tables, stage, kept):
    rows = [(*row, "aa" if row[0] else None, None, None) for row in ODD_ROWS]
    docs_df = with_clashing_columns(create_listing_df(spark, rows, SCHEMA)).selectExpr(
        "*", "0 AS n_lines"
    )
    stage_name, stage_fn = stage

    result_df = as_table(stage_fn(spark, docs_df, tables))

    assert result_df.count() == kept
    if stage is not corpus_pipeline.STAGES[-1]:
        assert result_df.dtypes == docs_df.dtypes, stage_name


def test_cli_writes_no_tokens_for_empty_input(spark, tables, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    create_listing_df(spark, [], SCHEMA).write.parquet(f"{tables}/documents.parquet")
    corpus_pipeline.main([tables, f"{tables}/tokens"])
    assert spark.read.parquet(f"{tables}/tokens").select("token_ids").collect() == []


def test_cli_runs_single_operator(spark, tables, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    numbered(spark, [ITEM, "clean"]).write.parquet(f"{tables}/documents.parquet")
    command_line.main(
        ["benchmark_contamination", "--data", tables, "--output", f"{tables}/out"]
    )
    flags = collect_sorted_rows(
        spark.read.parquet(f"{tables}/out"), "doc_id", "contaminated"
    )
    assert flags == [(0, True), (1, False)]

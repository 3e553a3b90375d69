"""Tests for the output of each corpus pipeline stage when the stages run in sequence."""

import pytest

import corpus_pipeline
from slotcast.llm.steps import keep
from tests.llm.support import (
    generate_rows,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import get_data_dir, collect_sorted_rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_outputs(spark, rows) -> dict:
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage_outputs[name] = keep(
            stage(spark, docs_df, get_data_dir("sf0.01")), "test-stage"
        )
    return stage_outputs


def test_each_stage_filters_expected_documents(spark):
    toxic_ids = {row["doc_id"] for row in generate_rows("labels") if row["toxic"]}
    toxic_texts = [
        row["text"] for row in generate_rows("documents") if row["doc_id"] in toxic_ids
    ]
    footer = "All rights reserved by nobody."
    article_words = make_words(200, 1)
    texts = {
        1: f"{' '.join(article_words)}\n{footer}",
        2: next(text for text in toxic_texts if text.count("idiot") > 1),
        3: f"{make_text(30, 2)}\n{footer[:-1]}",
        4: footer,
        5: " ".join(article_words[:-3]),
        6: None,
        7: "",
        8: make_text(20_000, 3),
        **{doc_id: make_text(300, doc_id) for doc_id in range(10, 30)},
    }
    rows = [
        (i, t, None, None if i == 8 else "src1", len(t or "")) for i, t in texts.items()
    ]
    stage_outputs = collect_stage_outputs(spark, [*rows, rows[0]])
    ids_by_stage = {
        name: [i for (i,) in collect_sorted_rows(df, "doc_id")]
        for name, df in stage_outputs.items()
    }

    assert ids_by_stage["toxicity"] == [1, *sorted({*texts} - {2})]
    assert ids_by_stage["line_dedup"] == [1, *sorted({*texts} - {2, 4})]
    rewritten_df = stage_outputs["line_dedup"].filter("doc_id = 3")
    assert collect_sorted_rows(rewritten_df, "text", "n_chars") == [
        (make_text(30, 2), len(make_text(30, 2)))
    ]
    assert ids_by_stage["near_dedup"] == sorted({*texts} - {2, 4, 5})
    assert (
        ids_by_stage["mixing"]
        == ids_by_stage["sentencepiece"]
        == sorted({*texts} - {2, 4, 5, 6, 7})
    )
    assert collect_sorted_rows(
        stage_outputs["mixing"].select("score", "epoch").distinct()
    ) == [("mine", "mine")]


def test_empty_input(spark):
    assert all(df.isEmpty() for df in collect_stage_outputs(spark, []).values())


def test_end_to_end_run_outputs_each_retained_document_once(spark):
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, get_data_dir("sf0.01")), "doc_id", "lossless"
    )
    assert len(set(actual)) == len(actual) and all(lossless for _, lossless in actual)
    assert len(actual) / len(generate_rows("documents")) == pytest.approx(0.7, abs=0.12)

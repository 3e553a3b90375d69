"""Tests for the FTRL update, feature extraction and accuracy on held-out documents.

The insults used here are synthetic nonsense words.
"""

import math
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotcast.llm import toxicity
from slotcast.llm.queries import toxicity_scores
from slotcast.llm.toxicity import (
    FeatureConfig,
    FtrlConfig,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    make_documents_df,
    generate_rows,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import get_data_dir, collect_sorted_rows, table

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labeled_text(seed: int) -> tuple[str, int]:
    """Return a text and its label: toxic if it has an inflected insult or two words in a set order."""
    a, b, c = make_words(3, 5000 + seed)
    insult = f"Snorfel{a}, snorfel{b}!"
    toxic_phrase = f"grib {a} blat {make_text(5, -seed)} grib {b} blat"
    benign_phrase = f"blat {a} grib {make_text(5, -seed)} blat {b} grib"
    phrase, toxic = [(insult, 1), (toxic_phrase, 1), (benign_phrase, 0), (c, 0)][
        seed % 4
    ]
    return f"{make_text(20, seed)} {phrase} {make_text(20, 1000 + seed)}", toxic


@pytest.fixture(scope="module")
def examples(spark):
    cases = [generate_labeled_text(seed) for seed in range(400)]
    docs_df = make_documents_df(
        spark, [*((i, text) for i, (text, _) in enumerate(cases)), (400, None)]
    )
    edge_case_labels = [(400, 0), (401, 1), (None, 1), (3, None), (0, 1)]
    return docs_df, table(
        spark,
        LABELS_SCHEMA,
        [*((i, toxic) for i, (_, toxic) in enumerate(cases)), *edge_case_labels],
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(
        *map(with_conflicting_columns, examples), FtrlConfig(shard_bytes=50_000)
    )


def test_ftrl_update_matches_published_formulas():
    config = FtrlConfig(alpha=0.5, beta=1, l1=1, l2=0.1)
    z, n = np.array([-3.0, 0.5]), np.array([4.0, 1.0])
    weight = 2 / ((1 + 2) / 0.5 + 0.1)
    assert config.weights(z, n).tolist() == [weight, 0]
    error = 1 / (1 + math.exp(-weight)) - 1
    new_z, new_n = config.learn(z, n, np.array([1, 0.5]), 1)
    assert new_n == pytest.approx([4 + error**2, 1 + error**2 / 4])
    sigma = (math.sqrt(4 + error**2) - 2) / 0.5
    assert new_z == pytest.approx([-3 + error - sigma * weight, 0.5 + error / 2])


def test_features_do_not_cross_document_boundaries():
    config = FeatureConfig(stems=(), saturation=1)
    row_indices, _, _ = config.tally(
        config.occurrences(pa.array(["a b,c  D", None, "a", "…"]))
    )
    assert np.bincount(row_indices).tolist() == [1 + 4 + 3 + 2 + 1, 1, 2, 1]


def test_model_is_sparse_and_classifies_unseen_texts(spark, model):
    cases = [generate_labeled_text(seed) for seed in range(2000, 2100)]
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(text for text, _ in cases)), model
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == list(
        enumerate(toxic for _, toxic in cases)
    )
    assert len(model.keys) < 200


def test_training_is_independent_of_partitioning(examples, model):
    retrained = train_toxicity(
        *(df.repartition(5) for df in examples), FtrlConfig(shard_bytes=50_000)
    )
    assert (retrained.keys == model.keys).all() and (
        retrained.weights == model.weights
    ).all()


def test_scores_edge_case_rows(spark, model):
    long_text = " ".join(make_words(50, 9) * 2000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {generate_labeled_text(0)[0]}"),
        (None, ""),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, [*rows, rows[3]])), model
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "predicted", "score")
    assert [row[:2] for row in actual] == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
    ]
    assert 0 < actual[0][2] == actual[1][2] == actual[2][2] < 0.5


def test_empty_training_set_gives_scores_of_one_half(spark):
    empty_df = make_documents_df(spark, [])
    model = train_toxicity(
        empty_df, table(spark, LABELS_SCHEMA, []), FtrlConfig(rounds=1)
    )
    assert collect_sorted_rows(
        score_toxicity(make_documents_df(spark, [(1, "a b")]), model), "score"
    ) == [(0.5,)]
    assert score_toxicity(empty_df, model).isEmpty()


def test_query_meets_accuracy_thresholds_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["toxic"] for row in generate_rows("labels", "sf0.1")}
    scored_rows = toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in scored_rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.7).mean() > 0.85 and (clean_scores >= 0.7).mean() < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = generate_rows("labels", "sf0.001")
    for row in labels:
        row["toxic"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    for name, rows in {
        "labels": labels,
        "documents": generate_rows("documents", "sf0.001"),
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    flipped_df = toxicity_scores(spark, str(tmp_path))
    assert collect_sorted_rows(flipped_df) == collect_sorted_rows(
        toxicity_scores(spark, get_data_dir("sf0.001"))
    )


def test_training_peak_memory_is_bounded_by_shard_size():
    # Synthetic texts built from Zipf-distributed word IDs.
    word_ids = np.random.default_rng(0).zipf(1.3, (500, 800)) % 5000
    texts = [
        " ".join(f"w{word_id}" for word_id in doc_word_ids) for doc_word_ids in word_ids
    ]
    shard = pa.record_batch(
        {"text": texts, "toxic": [n % 2 for n in range(len(texts))]}
    )
    initial_state = toxicity.FtrlState(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    tracemalloc.start()
    try:
        (result,) = toxicity._train_shard(
            iter([shard]), initial_state, FtrlConfig(), FeatureConfig()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result) and peak_bytes < 32 * shard.nbytes

"""Tests for the distribution, reproducibility and round-tripping of sampled segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from slotcast.llm.batches import mix64
from slotcast.llm.lattice import Lattice, piece_probabilities
from slotcast.llm.pieces import decode_pieces, encode_pieces, encode_batch, decode_batch
from slotcast.llm.queries import sampled_pieces, tokenizer_path
from tests.llm.support import (
    make_documents_df,
    generate_rows,
    make_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows, table

ALPHA = 0.2
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a\r\n\tb\0",
    "▁mark▁",
    "<s>x</s><0x41>",
    "ｘﬁ𒀀語",
    "-" * 300,
]


@pytest.fixture(scope="module")
def lattice():
    return Lattice.load(tokenizer_path(), ALPHA)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path())


def make_seeds(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64))


def test_segmentation_frequencies_match_weights(lattice, library):
    piece_weights = {
        library.id_to_piece(i): p**ALPHA
        for i, p in piece_probabilities(library).items()
    }

    def list_segmentations(text: str) -> list[tuple[str, ...]]:
        prefixes = [
            text[:size]
            for size in range(1, len(text) + 1)
            if text[:size] in piece_weights
        ]
        return (
            [
                (head, *tail)
                for head in prefixes
                for tail in list_segmentations(text[len(head) :])
            ]
            if text
            else [()]
        )

    exact_weights = {
        pieces: math.prod(map(piece_weights.get, pieces))
        for pieces in list_segmentations("▁thé▁once")
    }
    n_samples = 100_000
    total_weight = sum(exact_weights.values())
    ids = encode_batch(
        pa.array(["thé once"] * n_samples), make_seeds(n_samples), lattice
    ).to_pylist()
    observed = {
        tuple(map(library.id_to_piece, row)): n
        for row, n in Counter(map(tuple, ids)).items()
    }
    assert set(observed) <= set(exact_weights) and len(exact_weights) > 40
    for pieces, weight in exact_weights.items():
        expected = n_samples * weight / total_weight
        assert abs(observed.get(pieces, 0) - expected) < 5 * math.sqrt(expected) + 3


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.sampled_from(EDGE_CASE_TEXTS), min_size=1))
def test_encoding_round_trips_and_is_independent_of_batch(lattice, texts):
    batch = pa.array(texts, pa.string())
    ids = encode_batch(batch, make_seeds(len(texts)), lattice)
    assert decode_batch(ids, lattice.spellings).to_pylist() == texts
    assert encode_batch(batch[-1:], make_seeds(len(texts))[-1:], lattice) == ids[-1:]


def test_edge_case_rows_round_trip_in_spark_and_sentencepiece(spark, lattice, library):
    texts = [None, *EDGE_CASE_TEXTS, make_text(250_000, 1)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (None, "no key")])
    )
    actual = (
        decode_pieces(encode_pieces(docs_df, lattice), lattice).toArrow().to_pylist()
    )
    assert len(actual) == len(texts) + 1
    for row in actual:
        assert row["decoded"] == row["text"] and row["version"] == "mine"
        assert row["text"] is None or library.decode(row["piece_ids"]) == row["text"]
        assert row["text"] or row["piece_ids"] == (None if row["text"] is None else [])


def test_sampling_depends_only_on_key_and_seed(spark, lattice):
    docs_df = make_documents_df(
        spark, [(doc_id, make_text(40, 1)) for doc_id in (1, 1, 2)]
    )

    def sample_piece_ids(df, seed=0):
        return [
            ids
            for _, ids in collect_sorted_rows(
                encode_pieces(df, lattice, seed=seed).drop("text")
            )
        ]

    baseline = sample_piece_ids(docs_df)
    assert (
        baseline == sample_piece_ids(docs_df.repartition(2))
        and baseline[0] == baseline[1] != baseline[2]
    )
    assert sample_piece_ids(docs_df, seed=1)[0] != baseline[0]


def test_invalid_ids_decode_to_replacement_character(spark, lattice):
    encoded_df = table(
        spark, "piece_ids array<int>", [([1, 0, None, -4, 99_999, 3 + 0xFF, 2],)]
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, lattice), "decoded") == [
        ("�" * 5,)
    ]


def test_empty_input(spark, lattice):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), lattice), lattice
        ).collect()
        == []
    )


def test_query_is_lossless(spark, library):
    actual = sampled_pieces(spark, get_data_dir("sf0.001")).orderBy("doc_id").collect()
    texts = [row["text"] for row in generate_rows("documents", "sf0.001")]
    assert [library.decode(row.piece_ids) for row in actual] == texts
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in actual)

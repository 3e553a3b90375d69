"""Tests for signatures, connected components and near-duplicate groups against naive references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slotcast.errors import ConfigurationError
from slotcast.llm import near_duplicates as module
from slotcast.llm.batches import GOLDEN_GAMMA, mix64
from slotcast.llm.components import connected_components
from slotcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from slotcast.llm.queries import near_duplicates
from slotcast.llm.steps import scratch_tables
from slotcast.llm.superminhash import (
    EMPTY_SLOT,
    compute_shingle_sets,
    compute_signatures,
)
from tests.llm.support import (
    make_documents_df,
    generate_rows,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import get_data_dir, collect_sorted_rows, table


def reference_shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingles = {
        doc_id: reference_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    )


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    edited = list(words)
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    for position, word in zip(positions, make_words(n_edits, seed)):
        edited[position] = word
    return " ".join(edited)


def test_shingles_use_ascii_whitespace_and_case_folding():
    texts = [
        None,
        "",
        " \t\n",
        "One",
        " a\x0bB\rc ",
        "É é x\x1cy",
        "a a a a a a a",
        make_text(9, 1),
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), 5)
    assert [len(shingles) for shingles in shingle_sets] == [
        len(reference_shingles(text)) for text in texts
    ]
    upper, lower, upper_accent, lower_accent = compute_shingle_sets(
        pa.array(["A\n B", "a b", "É", "é"]), 5
    )
    assert upper == lower and upper_accent != lower_accent


def test_early_stopping_matches_full_permutation_signature():
    size = 20
    shingle_sets = [
        mix64(np.arange(count, 2 * count, dtype=np.uint64))
        for count in (0, 1, 3, 40, 500)
    ]
    for shingles, signature in zip(
        shingle_sets, compute_signatures(shingle_sets, size)
    ):
        expected = [int(EMPTY_SLOT)] * size
        for shingle in shingles:
            order = list(range(size))
            draws = mix64(
                shingle + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
            for rank, draw in enumerate(draws):
                swap_idx = rank + ((draw >> 32) * (size - rank) >> 32)
                order[rank], order[swap_idx] = order[swap_idx], order[rank]
                expected[order[rank]] = min(
                    expected[order[rank]], rank << 32 | draw % 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(0).integers(0, 2**63, (400, 40)).astype(np.uint64)
    estimates = (
        compute_signatures(list(hashes[:, :30]), 250)
        == compute_signatures(list(hashes[:, 10:]), 250)
    ).mean(1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 250


def test_connected_components_of_chains_and_stars_spanning_partitions(spark):
    chain = [(i, i + 1) for i in range(-5, 25)]
    star = [(200, i) for i in range(100, 130)]
    edges_df = table(spark, "a long, b long", [*chain, *star, (300, 300), (0, 1)])
    with scratch_tables(spark, "test") as store:
        actual = dict(
            collect_sorted_rows(
                connected_components(edges_df, store, links_per_task=20)
            )
        )
    star_components = dict.fromkeys([*range(100, 130), 200], 100)
    assert actual == dict.fromkeys(range(-5, 26), -5) | star_components | {300: 300}


def test_groups_match_brute_force_with_small_blocks(spark, monkeypatch):
    base_words = make_words(120, 1)
    passage = make_text(60, 2)
    chain_words = make_words(400, 3)
    texts = [
        *(apply_random_edits(base_words, seed % 6, 100 + seed) for seed in range(40)),
        *(f"{passage} {make_text(2 + seed, 200 + seed)}" for seed in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *[" ".join(make_words(44, 4)[:count]) for count in (44, 34)],
        *[" ".join(make_words(44, 5)[:count]) for count in (44, 33)],
        *[
            make_text(30_000, 6),
            make_text(30_000, 6) + " end",
            make_text(15_000, 6) + " " + make_text(15_000, 7),
        ],
        *[None, None, "", "", " ", "Short one", "short  ONE", "short two"],
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -3))
    rows += [rows[0], (None, " ".join(base_words))]

    compared_doc_counts = []
    original_compare = module._compare

    def spy_compare(neighbours, *args, **kwargs):
        compared_doc_counts.append(neighbours.select("doc_id").distinct().count())
        return original_compare(neighbours, *args, **kwargs)

    monkeypatch.setattr(module, "_compare", spy_compare)
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = near_duplicate_groups(
        docs_df, SimilarityConfig(block_documents=2, block_shingles=2000)
    )
    assert collect_sorted_rows(result_df) == brute_force(rows)
    assert compared_doc_counts[1] < compared_doc_counts[0] - 20


def test_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in generate_rows("documents", "sf0.001")
    ]
    actual = collect_sorted_rows(near_duplicates(spark, get_data_dir("sf0.001")))
    assert actual == brute_force(rows)
    assert not all(is_kept for *_, is_kept in actual)


def test_drop_near_duplicates_preserves_columns_on_empty_input(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, []))
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns and result_df.isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ConfigurationError):
        SimilarityConfig(threshold=0)

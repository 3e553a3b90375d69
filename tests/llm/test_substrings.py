"""Tests for Gear chunking and for removing duplicate substrings without altering other text."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotcast.llm.queries import deduplicated_substrings
from slotcast.llm.substrings import (
    GEAR_TABLE,
    ChunkingConfig,
    find_chunk_boundaries,
    dedup_substrings,
    gear_hashes,
)
from tests.llm.support import (
    make_documents_df,
    generate_rows,
    make_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows


@given(st.binary(max_size=80))
def test_gear_hashes_match_reference_rolling_hash(data):
    expected, rolling_hash = [], 0
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_respect_size_limits_and_are_stable_after_insertion():
    def split_into_chunks(text: str) -> list[str]:
        data = text.encode()
        return [
            data[a:b].decode()
            for a, b in pairwise(find_chunk_boundaries(data, ChunkingConfig()))
        ]

    text = make_text(2000, 1) + "語" * 300
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:500]}inserted{text[500:]}")
    assert "".join(before) == text
    assert all(8 <= len(chunk.encode()) <= 96 + 3 for chunk in before[:-1])
    assert len(set(before) - set(after)) <= 4


def test_removes_duplicate_passages_and_keeps_short_repeats(spark):
    passages = [make_text(51 + seed, seed) for seed in range(40)]
    originals = [
        f"{make_text(30, 100 + i)} {p} {make_text(30, 200 + i)}"
        for i, p in enumerate(passages)
    ]
    duplicates = [
        f"{make_text(i, 300 + i)} {p} {make_text(30, 400 + i)}"
        for i, p in enumerate(passages)
    ]
    short_repeats = [
        f"{make_text(50, 500 + i)}\n{make_text(14, 99)}\n{make_text(50, 600 + i)}"
        for i in range(20)
    ]
    texts = [*originals, *short_repeats, *duplicates]
    actual = dict(
        collect_sorted_rows(
            dedup_substrings(make_documents_df(spark, enumerate(texts))),
            "doc_id",
            "text",
        )
    )
    assert [actual[i] for i in range(60)] == texts[:60]
    for i, passage in enumerate(passages):
        deduped = actual[60 + i]
        assert deduped.startswith(make_text(i, 300 + i)) and deduped.endswith(
            make_text(30, 400 + i)
        )
        assert len(duplicates[i]) - len(deduped) > len(passage) / 3
        assert set(deduped.split()) <= set(duplicates[i].split())


def test_removes_entire_passage_regardless_of_chunk_boundaries(spark):
    # Synthetic passages of 51 two-letter words: 152 bytes, too short to tolerate a missed chunk.
    rng = random.Random(1)
    vocabulary = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    passages = [" ".join(rng.choices(vocabulary, k=51)) for _ in range(30)]
    contexts = [(make_text(5 + i, i), make_text(20, 100 + i)) for i in range(30)]
    duplicates = [
        f"{prefix} {p} {suffix}" for p, (prefix, suffix) in zip(passages, contexts)
    ]
    result_df = dedup_substrings(
        make_documents_df(spark, enumerate([*passages, *duplicates]))
    )
    expected = [*passages, *(f"{prefix}  {suffix}" for prefix, suffix in contexts)]
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize("size", [144, 40])
def test_matches_brute_force_sliding_window_search(spark, size):
    # Synthetic texts without spaces, built from overlapping excerpts near the length threshold.
    rng = random.Random(size)
    sources = [
        "".join(rng.choices(letters, k=900)) for letters in ("abcd", "abcdeéß語")
    ]
    sources += ["a" * 900, "abcde" * 180]

    def sample_excerpt() -> str:
        start = rng.randrange(500)
        length = rng.randint(size // 2, size * 3 // 2)
        return rng.choices(sources, (4, 4, 1, 1))[0][start : start + length]

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 6))) for _ in range(40)
    ]
    unique_text = "".join(rng.choices("wxyz", k=2 * size))
    texts += [
        f"<{unique_text[: size - 1]}>",
        f"({unique_text[:size]})",
        f"[{unique_text[:size]}]",
    ]
    texts += [f"1{unique_text[size:]}23{unique_text[size:]}4"]

    expected, seen_bytes = [], b""
    for text in texts:
        data = text.encode()
        is_duplicate = np.zeros(len(data), bool)
        for pos in range(len(data) - size + 1):
            is_duplicate[pos : pos + size] |= (
                data[pos : pos + size] in seen_bytes + data[:pos]
            )
        char_spans = pairwise(np.cumsum([0, *(len(char.encode()) for char in text)]))
        expected.append(
            "".join(
                c for c, (a, b) in zip(text, char_spans) if not is_duplicate[a:b].all()
            )
        )
        seen_bytes += data + b"\0"
    assert expected[-4:] == [*texts[-4:-2], "[]", f"1{unique_text[size:]}234"]

    result_df = dedup_substrings(
        make_documents_df(spark, enumerate(texts)), ChunkingConfig(min_repeat=size)
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_edge_case_rows(spark):
    passage = make_text(100, 1)
    long_text = make_text(40_000, 2)
    rows = [
        (1, passage),
        (1, passage),
        (2, passage),
        (3, None),
        (4, ""),
        (5, "tiny"),
        (6, "tiny"),
    ]
    rows += [(None, passage), (7, f"{long_text} {long_text}")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = dedup_substrings(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_spans"]
    *short_rows, (_, deduped_text, _, _) = collect_sorted_rows(
        result_df, "doc_id", "text", "removed_bytes", "version"
    )
    assert short_rows == [
        (None, passage, 0, "mine"),
        (1, passage, 0, "mine"),
        (1, passage, 0, "mine"),
        (2, "", len(passage.encode()), "mine"),
        (3, None, 0, "mine"),
        (4, "", 0, "mine"),
        (5, "tiny", 0, "mine"),
        (6, "tiny", 0, "mine"),
    ]
    assert (
        deduped_text.startswith(long_text) and len(deduped_text) < len(long_text) + 200
    )


def test_empty_input(spark):
    assert dedup_substrings(make_documents_df(spark, [])).isEmpty()


def test_query_removes_only_previously_seen_spans(spark):
    originals = {
        row["doc_id"]: row["text"].encode()
        for row in generate_rows("documents", "sf0.001")
    }
    actual = (
        deduplicated_substrings(spark, get_data_dir("sf0.001"))
        .orderBy("doc_id")
        .collect()
    )
    seen_bytes = b""
    for row in actual:
        text = originals[row.doc_id]
        remaining = bytearray(text)
        for start, end in reversed(row.removed_spans):
            assert text[start : start + 96] in seen_bytes + text[:start]
            assert text[end - 96 : end] in seen_bytes + text[: end - 96]
            del remaining[start:end]
        assert remaining.decode() == row.text and row.removed_bytes == len(text) - len(
            remaining
        )
        seen_bytes += text + b"\0"
    assert len(actual) == len(originals) and any(row.removed_bytes for row in actual)

"""Tests that token counts match the tokenizer libraries and that the cache avoids re-encoding."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotcast.errors import ConfigurationError
from slotcast.llm.queries import token_counts, tokenizer_path
from slotcast.llm.token_counts import TokenizerFile, count_tokens
from tests.llm.support import (
    make_documents_df,
    generate_rows,
    make_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " é\n"),
    (4, "<s><|endoftext|>"),
    (5, make_text(20_000, 1)),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path())


def test_edge_case_rows(spark, tmp_path, library):
    rows = [
        (None, "no id"),
        *EDGE_CASE_DOCS,
        (6, "twice"),
        (6, "twice"),
        (6, "twice over"),
    ]
    result_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)),
        tokenizer_path(),
        str(tmp_path),
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert collect_sorted_rows(result_df) == [
        (i, len(t.encode()), len(library.encode(t))) for i, t in texts
    ]
    assert pq.read_table(tmp_path).num_rows == len({text for _, text in texts})


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    cache_dir = tmp_path / f"tokenizer={TokenizerFile.read(tokenizer_path()).digest}"
    (cache_dir / "batch=earlier").mkdir(parents=True)
    # Seed the cache with a fake count to verify that the text is not re-encoded.
    cached_counts = {
        "digest": [hashlib.sha256(b"known").digest()] * 2,
        "n_tokens": [99, 99],
    }
    pq.write_table(
        pa.table(cached_counts), cache_dir / "batch=earlier" / "counts.parquet"
    )
    docs_df = make_documents_df(
        spark, enumerate(["known", " known", "a b", "a b ", "c"])
    )
    for _ in range(2):
        result_df = count_tokens(
            docs_df, tokenizer_path(), str(tmp_path), normalize=trim
        )
        assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == list(
            enumerate([99, 99, 2, 2, 1])
        )
        assert pq.read_table(cache_dir).num_rows == 4


def test_preserves_uncommitted_files_of_concurrent_run(spark, tmp_path):
    count_tokens(make_documents_df(spark, [(1, "a")]), tokenizer_path(), str(tmp_path))
    # Simulate an in-progress write by adding a staging directory to the first run's output.
    staging_dir = next(tmp_path.rglob("*.parquet")).parent / "_temporary" / "0"
    staging_dir.mkdir(parents=True)
    result_df = count_tokens(
        make_documents_df(spark, [(1, "a"), (2, "a b")]),
        tokenizer_path(),
        str(tmp_path),
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == [(1, 1), (2, 2)]
    assert staging_dir.exists() and pq.read_table(tmp_path).num_rows == 2


def test_cache_is_partitioned_by_tokenizer(spark, tmp_path):
    bpe_path = str(Path(tokenizer_path()).with_name("byte_bpe_50k.json"))
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    tokenizer = Tokenizer.from_file(bpe_path)
    count_tokens(docs_df, tokenizer_path(), str(tmp_path))
    expected = [
        (i, len(tokenizer.encode(t or "", add_special_tokens=False).ids))
        for i, t in EDGE_CASE_DOCS
    ]
    assert (
        collect_sorted_rows(
            count_tokens(docs_df, bpe_path, str(tmp_path)), "doc_id", "n_tokens"
        )
        == expected
    )
    with pytest.raises(ConfigurationError):
        TokenizerFile.read("vocabulary.txt")


def test_empty_input(spark, tmp_path):
    assert count_tokens(
        make_documents_df(spark, []), tokenizer_path(), str(tmp_path)
    ).isEmpty()


def test_query_matches_sentencepiece(spark, library):
    texts = {row["doc_id"]: row["text"] for row in generate_rows("documents")}
    counts = {doc_id: len(library.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (i, len(texts[i].encode()), count, count > 4096) for i, count in counts.items()
    ]
    assert collect_sorted_rows(token_counts(spark, get_data_dir("sf0.01"))) == sorted(
        expected
    )

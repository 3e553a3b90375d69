"""Tests for line deduplication against a brute-force pairwise comparison."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotcast.errors import ConfigurationError
from slotcast.llm.lines import (
    dedup_lines,
    generate_variant_keys,
    is_within_edit_distance,
)
from slotcast.llm.queries import deduplicated_lines
from tests.llm.support import (
    make_documents_df,
    generate_rows,
    make_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, collect_sorted_rows

SHORT_LINES = st.text("abé", min_size=3, max_size=7)
NEAR_DUPLICATE_LINES_SQL = """
SELECT DISTINCT a.doc_id, a.line_no FROM lines a JOIN lines b
ON (b.doc_id, b.line_no) < (a.doc_id, a.line_no) AND abs(a.chars - b.chars) <= $edits
WHERE CASE WHEN a.line = b.line THEN true WHEN least(a.chars, b.chars) < $fuzzy THEN false
           ELSE levenshtein(a.line, b.line) <= $edits END
"""


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force(rows: list[tuple], max_edits: int, min_fuzzy_chars: int) -> list[tuple]:
    """Deduplicate lines pairwise. ASCII only, since DuckDB measures edit distance in bytes."""
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in rows}
    lines = [
        {
            "doc_id": doc_id,
            "line_no": line_no,
            "line": line.strip(),
            "chars": len(line.strip()),
        }
        for doc_id in lines_by_doc
        for line_no, line in enumerate(lines_by_doc[doc_id])
        if line.strip()
    ]
    with duckdb.connect() as connection:
        connection.register("lines", pa.Table.from_pylist(lines))
        connection.execute(
            NEAR_DUPLICATE_LINES_SQL, {"edits": max_edits, "fuzzy": min_fuzzy_chars}
        )
        duplicates = set(connection.fetchall())
    return sorted(
        (
            doc_id,
            "\n".join(
                x for i, x in enumerate(doc_lines) if (doc_id, i) not in duplicates
            ),
        )
        for doc_id, doc_lines in lines_by_doc.items()
    )


@given(SHORT_LINES, SHORT_LINES, st.integers(1, 2))
def test_lines_share_variant_key_iff_within_edit_distance(a, b, max_edits):
    def get_variant_keys(line: str) -> set[int]:
        key_arrays = [
            keys
            for gaps in range(max_edits + 1)
            for keys in generate_variant_keys(line, max_edits, gaps)
        ]
        return set(np.concatenate(key_arrays))

    is_near_duplicate = levenshtein(a, b) <= max_edits
    assert bool(get_variant_keys(a) & get_variant_keys(b)) == is_near_duplicate
    assert is_within_edit_distance(a, b, max_edits) == is_near_duplicate


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_matches_brute_force_with_many_similar_lines(spark, edits):
    rng = random.Random(edits)

    def make_line() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 12 + 4 * edits)))

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(8))) for doc_id in range(-5, 45)
    ]
    result_df = dedup_lines(make_documents_df(spark, rows), edits, min_fuzzy_chars=4)
    assert collect_sorted_rows(result_df, "doc_id", "text") == brute_force(
        rows, edits, 4
    )


def test_edge_case_rows(spark):
    long_line = make_text(20_000, 1)
    rows = [
        (1, "Subscribe to our café\n\nok\nok"),
        (1, "Subscribe to our café\n\nok\nok"),
        (
            2,
            "  Subscribe to our café\r\n\nSubscribe to our cafe\nOK\nSubscribe to our 😀cafe",
        ),
        (3, "ok"),
        (4, None),
        (5, ""),
        (6, long_line),
        (7, f"{long_line[:-1]}!\n{long_line[:-2]}??"),
        (None, "ok\nok"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_exact"]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "n_exact", "n_near", "line_no"
    ) == [
        (None, "ok\nok", 2, 0, 0, "mine"),
        (1, "Subscribe to our café\n\nok", 4, 1, 0, "mine"),
        (1, "Subscribe to our café\n\nok", 4, 1, 0, "mine"),
        (2, "\nOK", 5, 1, 2, "mine"),
        (3, "", 1, 1, 0, "mine"),
        (4, None, 0, 0, 0, "mine"),
        (5, "", 1, 0, 0, "mine"),
        (6, long_line, 1, 0, 0, "mine"),
        (7, f"{long_line[:-2]}??", 2, 0, 1, "mine"),
    ]


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_query_removes_exact_and_near_duplicate_lines(spark):
    def extract_lines(rows) -> list[str]:
        return [
            line.strip()
            for row in rows
            for line in row["text"].split("\n")
            if line.strip()
        ]

    actual = deduplicated_lines(spark, get_data_dir("sf0.001")).collect()
    before = extract_lines(generate_rows("documents", "sf0.001"))
    after = extract_lines(actual)
    assert (
        len(after)
        == len(set(after))
        == len(set(before)) - sum(row.n_near for row in actual)
    )
    assert sum(row.n_exact for row in actual) == len(before) - len(set(before)) > 0


def test_rejects_max_edits_equal_to_min_fuzzy_chars(spark):
    with pytest.raises(ConfigurationError):
        dedup_lines(make_documents_df(spark, []), max_edits=3, min_fuzzy_chars=3)

"""Deduplicate lines within a bounded edit distance, using a deletion-neighbourhood join.

A variant of a line contains ``max_edits`` wildcards. A wildcard either replaces a deleted
character or is inserted in a gap where the other line may have had one deleted. Two lines are
within the edit bound if and only if they share a variant (after Bocek et al. 2007, "Fast
Similarity Search in Large Dictionaries"). Because wildcards preserve their positions, all lines
that share a variant are near-duplicates of each other, so each is verified against the earliest
only and no group is expanded into all pairs.

A line has roughly ``length ** max_edits`` variants, but a segment prefilter skips most lines: at
least one of a variant's ``max_edits + 1`` segments has no wildcard, so lines that share no such
segment can't share a variant either.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
)

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate, with_columns_no_pushdown, select
from slotcast.llm.batches import mix64
from slotcast.llm.steps import (
    Materializer,
    apply_edits,
    broadcast_if_small,
    keep,
    scratch_tables,
    repartition_if_few_files,
    compute_num_partitions,
    text_version_hash,
    select_id_and_text,
)

_LINE_POSITION = "struct(doc_id, line_no)"
_VARIANTS_PER_BATCH = 1 << 18


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 10
) -> DataFrame:
    """Remove each line of ``docs`` that is within ``max_edits`` edits of an earlier line.

    An edit inserts, deletes or replaces one character. Lines are split on line feeds, compared
    with surrounding whitespace trimmed, and ordered by ``doc_id`` and then by line number. The
    earlier line counts even if it is itself removed. Lines shorter than ``min_fuzzy_chars``
    characters, where an edit changes the meaning, match only exact duplicates. Blank lines are
    always kept, and there is no limit on line length.

    Every row is returned with all its columns and ``text`` rewritten. ``n_lines``, ``n_exact``
    (exact duplicates removed) and ``n_near`` (near-duplicates removed) are added, replacing any
    columns with those names. A null text stays null and has no lines; a text with all its lines
    removed becomes empty. Rows with a null id are left unchanged. Lines with the same id and line
    number tie and don't remove each other, so duplicate rows get identical results. Empty input
    returns an empty result.
    """
    if not 0 <= max_edits < min_fuzzy_chars:
        raise ConfigurationError(
            "max_edits must be at least 0 and below min_fuzzy_chars."
        )
    texts = repartition_if_few_files(
        select_id_and_text(docs).filter("doc_id IS NOT NULL")
    )
    with scratch_tables(docs.sparkSession, "line-dedup") as materialize:
        with_lengths = with_columns_no_pushdown(_lines(texts), chars="length(line)")
        segments_sql = (
            f"IF(chars >= {min_fuzzy_chars}, {_segment_keys(max_edits)}, NULL)"
        )
        lines = materialize(
            select(
                with_lengths,
                "doc_id",
                "version",
                "line_no",
                "digest",
                segments=segments_sql,
            )
        )
        distinct_lines = materialize(
            aggregate(
                lines,
                ["digest"],
                first=f"min({_LINE_POSITION})",
                copied="count(*) > 1",
                segments="first(segments)",
            )
        )
        exact_duplicates = lines.join(
            distinct_lines.filter("copied").select("digest", "first"), "digest"
        )
        removed = select(
            exact_duplicates.filter(f"{_LINE_POSITION} > first"),
            *lines.columns,
            near="false",
        )
        if max_edits:
            candidates = _find_candidate_lines(texts, distinct_lines, materialize)
            near_duplicates = broadcast_if_small(
                _find_fuzzy_duplicates(candidates, max_edits, materialize)
            )
            first_occurrences = lines.join(near_duplicates, "digest").filter(
                f"{_LINE_POSITION} = first"
            )
            removed = removed.unionByName(
                select(first_occurrences, *lines.columns, near="true")
            )
        edits = aggregate(
            removed,
            ["doc_id", "version"],
            line_nos="collect_set(line_no)",
            n_near="size(collect_set(IF(near, line_no, NULL)))",
        )
        return apply_edits(docs, keep(edits, "removed-lines"), _remove_lines)


def generate_variant_keys(line: str, marks: int, gaps: int) -> Iterator[np.ndarray]:
    """Yield hashes of all variants of ``line`` with ``marks`` wildcards, ``gaps`` of them inserted.

    A variant's hash is the sum of its (character, position) hashes, so it can be computed from a
    few prefix sums without building the variant string.
    """
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    ) << np.uint64(32)
    positions = np.arange(1, len(line) + 1, dtype=np.uint64)
    prefix_sums = [
        np.insert(np.cumsum(mix64(codes + positions + shift)), 0, 0)
        for shift in range(gaps + 1)
    ]

    def extend_prefix(
        prefix_hash: int, start: int, shift: int, marks_left: int
    ) -> Iterator[np.ndarray]:
        for in_gap in (0, 1):
            if not 0 <= gaps - shift - in_gap < marks_left:
                continue
            mark_positions = np.arange(start, len(line) + in_gap)
            hashes = (
                prefix_sums[shift][mark_positions]
                - prefix_sums[shift][start]
                + prefix_hash
            )
            next_starts = mark_positions + 1 - in_gap
            if marks_left == 1:
                yield (
                    hashes + prefix_sums[gaps][-1] - prefix_sums[gaps][next_starts]
                ).view(np.int64)
            else:
                for next_hash, next_start in zip(hashes, next_starts):
                    yield from extend_prefix(
                        next_hash, next_start, shift + in_gap, marks_left - 1
                    )

    return extend_prefix(len(line) + gaps, 0, 0, marks)


def is_within_edit_distance(a: str, b: str, edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``edits``, in time linear in length."""
    if a == b or edits == 0 or abs(len(a) - len(b)) > edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    edit_offsets = (1, 1), (1, 0), (0, 1)
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], edits - 1)
        for i, j in edit_offsets
    )


def _lines(texts: DataFrame) -> DataFrame:
    versioned = texts.select(
        "doc_id", text_version_hash(), split("text", "\n").alias("lines")
    )
    exploded = versioned.select(
        "doc_id", "version", posexplode("lines").alias("line_no", "raw")
    )
    trimmed = with_columns_no_pushdown(exploded, line="btrim(raw, ' \t\r\v\f')").filter(
        "line != ''"
    )
    return select(trimmed.drop("raw"), "*", digest="unhex(md5(line))")


def _segment_keys(max_edits: int) -> str:
    """Build SQL for the keys of a line's wildcard-free variant segments, each with its ``gaps``.

    Every variant has a wildcard-free segment preceded by exactly as many wildcards as segments.
    ``shift`` of those wildcards are insertions, which offset the segment relative to the line.
    """
    keys = []
    for gaps in range(max_edits + 1):
        length = f"(chars + {gaps})"
        width = f"int({length} div {max_edits + 1})"
        for segment in range(max_edits + 1):
            for shift in range(
                max(0, gaps - max_edits + segment), min(gaps, segment) + 1
            ):
                content = f"substr(line, {segment} * {width} - {shift} + 1, {width})"
                key = f"xxhash64({length}, {segment}, {content})"
                keys.append(f"struct({key} AS key, {gaps} AS gaps)")
    return f"array({', '.join(keys)})"


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return distinct lines that may have a near-duplicate, with the ``gaps`` counts to try."""
    segments = distinct_lines.selectExpr("digest", "first", "inline(segments)")
    candidates = materialize(
        aggregate(
            _filter_shared_keys(segments, materialize),
            ["digest", "first"],
            gaps="collect_set(gaps)",
        )
    )
    candidate_doc_ids = broadcast_if_small(candidates.select("first.doc_id"))
    lines = select(
        _lines(texts.join(candidate_doc_ids, "doc_id", "left_semi")),
        "digest",
        "line",
        first=_LINE_POSITION,
    )
    return materialize(
        lines.join(candidates, ["digest", "first"]).dropDuplicates(["digest", "first"])
    )


def _find_fuzzy_duplicates(
    lines: DataFrame, max_edits: int, materialize: Materializer
) -> DataFrame:
    """Return ``digest`` and ``first`` for each verified near-duplicate of an earlier line."""
    repartitioned = lines.repartition(
        compute_num_partitions(lines.sparkSession), "digest"
    )
    generate_variants = partial(_generate_variant_batches, marks=max_edits)
    variants = repartitioned.mapInArrow(
        generate_variants, "key long, digest binary, doc_id long, line_no int"
    )
    shared_variants = materialize(_filter_shared_keys(variants, materialize))
    earliest = materialize(
        aggregate(
            shared_variants,
            ["key"],
            other=f"min(struct({_LINE_POSITION} AS first, digest))",
        )
    )
    later_matches = shared_variants.join(earliest, "key").filter(
        f"{_LINE_POSITION} > other.first"
    )
    pairs = select(later_matches, "digest", other_digest="other.digest").distinct()
    other_lines = select(lines, other_digest="digest", other_line="line")
    pairs_with_text = pairs.join(lines, "digest").join(other_lines, "other_digest")

    @arrow_udf("boolean")
    def is_near_duplicate(a: pa.Array, b: pa.Array) -> pa.Array:
        line_pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array(
            [is_within_edit_distance(*pair, max_edits) for pair in line_pairs],
            pa.bool_(),
        )

    return materialize(
        pairs_with_text.filter(is_near_duplicate("line", "other_line"))
        .select("digest", "first")
        .distinct()
    )


def _filter_shared_keys(rows: DataFrame, materialize: Materializer) -> DataFrame:
    key_counts = aggregate(rows, ["key"], rows="count(*)")
    shared_keys = broadcast_if_small(
        materialize(key_counts.filter("rows > 1").select("key"))
    )
    return rows.join(shared_keys, "key", "left_semi")


def _generate_variant_batches(
    batches: Iterator[pa.RecordBatch], marks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pa.RecordBatch.from_struct_array(batch["first"])
        lines = lines.add_column(0, "digest", batch["digest"])
        for row_indices, keys in _coalesce_arrays(_variants_by_row(batch, marks)):
            yield lines.take(row_indices).add_column(0, "key", pa.array(keys))


def _variants_by_row(batch: pa.RecordBatch, marks: int) -> Iterator[np.ndarray]:
    for row_index, (line, gap_counts) in enumerate(zip(batch["line"], batch["gaps"])):
        for gaps in gap_counts.as_py():
            for keys in generate_variant_keys(line.as_py(), marks, gaps):
                yield np.stack([np.full(len(keys), row_index), keys])


def _coalesce_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays column-wise until they reach the batch size."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += array.shape[1]
        if size >= _VARIANTS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.hstack(buffer)


def _remove_lines(text: Column, edits: Column) -> Column:
    lines = split(text, "\n")
    removed_line_nos = edits["line_nos"]
    n_near = coalesce(edits["n_near"], lit(0))

    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_line_nos
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once, not once per retained line.
    rewritten = transform(F.array(lines), join_retained_lines)[0]
    return struct(
        when(removed_line_nos.isNull(), text).otherwise(rewritten).alias("text"),
        coalesce(array_size(lines), lit(0)).alias("n_lines"),
        (coalesce(array_size(removed_line_nos), lit(0)) - n_near).alias("n_exact"),
        n_near.alias("n_near"),
    )

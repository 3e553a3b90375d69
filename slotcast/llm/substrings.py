"""Substring deduplication using content-defined chunking with a gear rolling hash.

A chunk boundary is placed where the hash of the last 16 bytes is below a threshold (Xia et al.
2016, "FastCDC"). Because boundaries depend on content, a passage splits into the same chunks
regardless of its offset or of insertions before it.

A window is the ``min_repeat`` bytes starting at any offset, and a run is a range of consecutive
windows. Every window with an earlier occurrence is removed. Emitting a row per window would mean a
row per byte, so three stages narrow down the candidates without false negatives:

1. A chunk's digest covers all windows that start in it. Matching digests resolve most of each
   duplicate, but miss its ends and duplicates that are chunked differently in different texts.
2. Each remaining window selects an anchor based only on its own bytes (Schleimer et al. 2003,
   "Winnowing"). Identical windows select identical anchors, so a unique anchor rules out a
   duplicate.
3. Windows with a repeated anchor are compared individually by digest.

Stage 1 never resolves a window's first occurrence, so later occurrences can still match it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate
from slotcast.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    slice_rows_by_size,
    rebatch_by_text_size,
)
from slotcast.llm.steps import (
    Materializer,
    apply_edits,
    keep,
    scratch_tables,
    repartition_if_few_files,
    text_version_hash,
    select_id_and_text,
)

# One random 16-bit number per byte value.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)

# Affects performance only: shorter anchors produce fewer rows, but more of them repeat. Must be at
# least 16, the number of bytes a gear hash depends on.
ANCHOR_BYTES = 64

_TEXT_KEY = ["doc_id", "version"]
# Digests are truncated to 96 bits: the collision probability for 10**13 chunks is about 1 in 1,000.
_DIGEST_KEY = "digest_high", "digest_low"
_DIGEST_DTYPE = np.dtype(
    [("digest_high", "<i8"), ("digest_low", "<i4"), ("unused", "<i4")]
)
_RUN_SCHEMA = "doc_id long, version int, start int, size int, own_repeat boolean"
_DIGEST_SCHEMA = f"{_RUN_SCHEMA}, digest_high long, digest_low int"
_ANCHOR_SCHEMA = f"{_RUN_SCHEMA}, anchor long"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed_bytes": pa.int64(), "removed_spans": _SPANS_TYPE}
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk and duplicate sizes in UTF-8 bytes. The defaults suit passages of about 50 words or more.

    Every duplicate of at least ``min_repeat`` bytes is found. Chunk sizes affect performance only:
    larger chunks mean fewer rows to shuffle, but more windows to compare at each duplicate's ends.
    """

    min_size: int = 8
    mean_size: int = 24
    max_size: int = 96
    min_repeat: int = 144

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_size < self.mean_size < self.max_size
            or self.min_repeat < 1
        ):
            raise ConfigurationError(f"Sizes must be positive and ascending: {self}.")


def dedup_substrings(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove substrings that occur earlier in the same text or in a document with a lower ``doc_id``.

    All rows and columns are preserved, with ``text`` rewritten. Removed spans align to character
    boundaries, and to word boundaries where whitespace is nearby. Adds or overwrites the columns
    ``removed_bytes`` and ``removed_spans`` (``start`` and ``end`` offsets in the original UTF-8).

    Null and empty texts, texts shorter than ``min_repeat`` and rows with a null id are unchanged.
    Texts are never truncated. Rows with the same id are not deduplicated against each other, so
    duplicate rows get identical results. Empty input gives empty output.
    """
    texts_df = repartition_if_few_files(
        select_id_and_text(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
    )
    texts_df = texts_df.select("*", text_version_hash())

    def extract_runs(df: DataFrame, find: Callable, schema: str) -> DataFrame:
        return df.mapInArrow(
            partial(_generate_run_batches, find=find, chunking=chunking), schema
        )

    with scratch_tables(docs.sparkSession, "substring-dedup") as store:
        chunk_duplicates_df = _find_duplicate_runs(
            extract_runs(texts_df, _build_chunk_runs, _DIGEST_SCHEMA), store
        )
        anchor_runs_df = extract_runs(
            texts_df.join(chunk_duplicates_df, _TEXT_KEY, "left"),
            _build_anchor_runs,
            _ANCHOR_SCHEMA,
        )
        candidates_df = texts_df.join(
            _find_runs_with_shared_anchors(anchor_runs_df, store), _TEXT_KEY
        )
        window_duplicates_df = _find_duplicate_runs(
            extract_runs(candidates_df, _build_window_runs, _DIGEST_SCHEMA), store
        )
        edits_df = aggregate(
            chunk_duplicates_df.union(window_duplicates_df),
            _TEXT_KEY,
            runs="flatten(collect_list(runs))",
        )
        edits_df = keep(edits_df, "removed-passages")

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, runs in batches:
            for row_slice in slice_rows_by_size(pc.binary_length(texts)):
                pairs = zip(texts[row_slice].to_pylist(), runs[row_slice])
                yield pa.array(
                    [_remove_spans(*pair, chunking) for pair in pairs],
                    _EDIT_RESULT_TYPE,
                )

    return apply_edits(
        docs, edits_df, lambda text, edit: remove_spans_udf(text, edit["runs"])
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte by window doubling."""
    hashes = GEAR_TABLE.take(data)
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    return hashes


def find_chunk_boundaries(text: bytes, chunking: ChunkingConfig) -> list[int]:
    """Return the chunk start offsets followed by the text length. No character is split."""
    data = np.frombuffer(text, np.uint8)
    is_char_start = (data & 0xC0) != 0x80
    is_below_threshold = gear_hashes(data) <= 0xFFFF // (
        chunking.mean_size - chunking.min_size
    )
    char_start_mask = is_char_start.tobytes()
    candidate_mask = (is_char_start & is_below_threshold).tobytes()
    boundaries = [0]
    start = 0
    min_size = chunking.min_size
    max_size = chunking.max_size
    while start < len(text):
        boundary = candidate_mask.find(1, start + min_size, start + max_size)
        if boundary < 0:
            boundary = char_start_mask.find(1, start + max_size)
        start = boundary if boundary > 0 else len(text)
        boundaries.append(start)
    return boundaries


def _find_duplicate_runs(hashed_runs_df: DataFrame, store: Materializer) -> DataFrame:
    """Return each text's ``runs`` whose digest occurs earlier in it or under a lower ``doc_id``."""
    with scratch_tables(hashed_runs_df.sparkSession, "substring-digests") as store_temp:
        runs_df = store_temp(hashed_runs_df)
        first_in_text_df = runs_df.where("NOT own_repeat")
        doc_id_ranges_df = aggregate(
            first_in_text_df, _DIGEST_KEY, first="min(doc_id)", last="max(doc_id)"
        )
        shared_digests_df = store_temp(
            doc_id_ranges_df.where("first < last").drop("last")
        )
        duplicates_df = first_in_text_df.join(
            shared_digests_df, list(_DIGEST_KEY)
        ).where("doc_id > first")
        return store(
            _collect_runs_per_text(
                duplicates_df.select(runs_df.columns).union(runs_df.where("own_repeat"))
            )
        )


def _find_runs_with_shared_anchors(
    anchor_runs_df: DataFrame, store: Materializer
) -> DataFrame:
    """Return each text's ``runs`` whose anchor repeats within a text or under another ``doc_id``."""
    with scratch_tables(anchor_runs_df.sparkSession, "substring-anchors") as store_temp:
        runs_df = store_temp(anchor_runs_df)
        is_repeated_sql = "min(doc_id) < max(doc_id) OR bool_or(own_repeat)"
        shared_anchors_df = store_temp(
            aggregate(runs_df, ["anchor"], recurs=is_repeated_sql)
            .where("recurs")
            .drop("recurs")
        )
        return store(_collect_runs_per_text(runs_df.join(shared_anchors_df, "anchor")))


def _collect_runs_per_text(runs: DataFrame) -> DataFrame:
    return aggregate(runs, _TEXT_KEY, runs="collect_list(array(start, start + size))")


def _generate_run_batches(
    batches: Iterator[pa.RecordBatch], find: Callable, chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    """Call ``find`` on each text, with its ``runs`` if present, and emit one row per resulting run."""
    for batch in rebatch_by_text_size(batches):
        input_columns = [batch["text"].cast(pa.binary()).to_pylist()]
        if "runs" in batch.column_names:
            input_columns.append(map(_runs_to_array, batch["runs"]))
        results = [find(*args, chunking) for args in zip(*input_columns)]
        row_indices = np.repeat(
            np.arange(len(results)), [len(result["start"]) for result in results]
        )
        run_batch = batch.select(_TEXT_KEY).take(row_indices)
        for name in results[0]:
            run_batch = run_batch.append_column(
                name, pa.array(np.concatenate([result[name] for result in results]))
            )
        yield run_batch


def _build_chunk_runs(text: bytes, chunking: ChunkingConfig) -> dict[str, np.ndarray]:
    """Build one hashed run per chunk, covering all windows that start in that chunk."""
    boundaries = np.array(find_chunk_boundaries(text, chunking), np.int32)
    starts = boundaries[boundaries <= len(text) - chunking.min_repeat]
    ends = np.minimum(
        boundaries[1 : len(starts) + 1] + chunking.min_repeat - 1, len(text)
    )
    return _hash_runs(text, starts, ends)


def _build_anchor_runs(
    text: bytes, settled: np.ndarray, chunking: ChunkingConfig
) -> dict[str, np.ndarray]:
    """Group consecutive windows with the same anchor into runs, skipping those in ``settled`` runs."""
    window_size = chunking.min_repeat
    anchor_size = min(ANCHOR_BYTES, chunking.min_repeat)
    is_unresolved = ~_covered_window_mask(settled, len(text), window_size)
    anchor_by_window = np.full(len(is_unresolved) + 2, -1)
    if is_unresolved.any():
        np.copyto(
            anchor_by_window[1:-1],
            _find_anchor_starts(text, window_size, anchor_size),
            where=is_unresolved,
        )
    run_boundaries = np.flatnonzero(
        anchor_by_window[1:] != anchor_by_window[:-1]
    ).astype(np.int32)
    anchor_starts = anchor_by_window[run_boundaries[:-1] + 1]
    has_anchor = anchor_starts >= 0
    anchors = [
        xxhash.xxh3_64_digest(text[pos : pos + anchor_size])
        for pos in anchor_starts[has_anchor].tolist()
    ]
    first_indices = np.fromiter(
        map({}.setdefault, anchors, range(len(anchors))), np.int32
    )
    return {
        "start": run_boundaries[:-1][has_anchor],
        "size": np.diff(run_boundaries)[has_anchor] + window_size - 1,
        "own_repeat": first_indices < np.arange(len(anchors)),
        "anchor": np.frombuffer(b"".join(anchors), np.int64),
    }


def _build_window_runs(
    text: bytes, runs: np.ndarray, chunking: ChunkingConfig
) -> dict[str, np.ndarray]:
    """Build a separate hashed run for each window within ``runs``."""
    starts = np.flatnonzero(
        _covered_window_mask(runs, len(text), chunking.min_repeat)
    ).astype(np.int32)
    return _hash_runs(text, starts, starts + chunking.min_repeat)


def _hash_runs(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each run's start, size, digest and whether it occurs earlier in the same text."""
    digests = [
        xxhash.xxh3_128_digest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    first_ends = np.fromiter(map({}.setdefault, digests, ends.tolist()), np.int32)
    digest_parts = np.frombuffer(b"".join(digests), _DIGEST_DTYPE)
    runs = {"start": starts, "size": ends - starts, "own_repeat": first_ends <= starts}
    return runs | {name: digest_parts[name] for name in _DIGEST_KEY}


def _find_anchor_starts(text: bytes, window_size: int, anchor_size: int) -> np.ndarray:
    """Return the offset of each window's leftmost minimum-hash substring of ``anchor_size`` bytes."""
    hashes = gear_hashes(np.frombuffer(text, np.uint8))[anchor_size - 1 :]
    rolling_min = (hashes.astype(np.int64) << 32) | np.arange(len(hashes))
    num_covered = 1
    num_candidates = window_size - anchor_size + 1
    while step := min(num_covered, num_candidates - num_covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        num_covered = num_covered + step
    return rolling_min & 0xFFFFFFFF


def _covered_window_mask(
    runs: np.ndarray, text_length: int, window_size: int
) -> np.ndarray:
    """Return a boolean mask of the windows that are fully contained in one of ``runs``."""
    is_covered = np.zeros(max(text_length - window_size + 1, 0), bool)
    for start, end in runs.tolist():
        is_covered[start : end - window_size + 1] = True
    return is_covered


def _runs_to_array(runs: pa.ListScalar) -> np.ndarray:
    """Convert a text's ``runs`` to an array of (start, end) rows, which is empty for null."""
    if not runs.is_valid:
        return np.empty((0, 2), np.int32)
    return runs.values.flatten().to_numpy().reshape(-1, 2)


def _remove_spans(
    text: str | None, runs: pa.ListScalar, chunking: ChunkingConfig
) -> tuple:
    if not runs.is_valid:
        return text, 0, []
    data = text.encode()
    starts, ends = np.sort(_runs_to_array(runs), axis=0).T
    has_gap = starts[1:] > ends[:-1]
    merged_spans = zip(
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    char_aligned_spans = (
        _snap_to_char_boundaries(data, start, end) for start, end in merged_spans
    )
    spans = [
        _snap_to_word_boundaries(data, start, end, chunking.mean_size)
        for start, end in char_aligned_spans
        if start < end
    ]
    padded_spans = [(0, 0), *spans, (len(data), len(data))]
    retained_bytes = b"".join(
        data[prev_span[1] : next_span[0]]
        for prev_span, next_span in pairwise(padded_spans)
    )
    return retained_bytes.decode(), len(data) - len(retained_bytes), spans


def _snap_to_char_boundaries(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span so that it contains only complete UTF-8 characters."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _snap_to_word_boundaries(
    data: bytes, start: int, end: int, max_shift: int
) -> tuple[int, int]:
    """Shrink a span by up to ``max_shift`` bytes at each end to avoid splitting a word."""

    def is_valid_start(pos: int) -> bool:
        return pos in (0, len(data)) or data[pos - 1 : pos].isspace()

    def is_valid_end(pos: int) -> bool:
        return is_valid_start(pos) or data[pos : pos + 1].isspace()

    max_shift = min(max_shift, (end - start) // 2)
    return (
        next(filter(is_valid_start, range(start, start + max_shift)), start),
        next(filter(is_valid_end, range(end, end - max_shift, -1)), end),
    )

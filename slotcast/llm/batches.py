"""Arrow and NumPy helpers for processing record batches within a task.

Variable-length sequences are stored as one flat array plus ``offsets``, as in Arrow: sequence
``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task expands into working arrays at a time; bounds its memory usage.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash that decorrelates similar uint64 values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each flat value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values; several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(
    values, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, treating nulls as empty lists."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def flatten_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat UTF-8 bytes and offsets of a string array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap flat bytes in an Arrow binary array without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_rows_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most ``limit`` plus one row."""
    slice_ids = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    bounds = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_rows_by_size(pc.binary_length(batch["text"]), limit):
            yield batch[row_slice]


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, as ``codes`` indexing into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str | None = None) -> "Words":
        """Tokenize on ASCII whitespace and the ``separators`` regex, treating nulls as empty."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = sizes_to_offsets(tokens.value_lengths())
        if separators:
            subtokens = pc.split_pattern_regex(vocabulary, separators)
            vocabulary = subtokens.flatten()
            subtoken_codes = to_list_array(
                np.arange(len(vocabulary)), subtokens.offsets
            )
            codes, subtoken_offsets = flatten_list_array(subtoken_codes.take(codes))
            offsets = subtoken_offsets[offsets]
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
        return cls(
            vocabulary, codes[is_nonempty], sizes_to_offsets(is_nonempty)[offsets]
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        words = (
            pc.utf8_slice_codeunits(self.vocabulary, 0, prefix_length)
            if prefix_length
            else self.vocabulary
        )
        encoded = words.cast(pa.binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return hashes[encoded.indices.to_numpy()][self.codes]

    def left_in_text(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return self.offsets[1:][parent_indices(self.offsets)] - np.arange(
            len(self.codes)
        )

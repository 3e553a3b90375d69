"""Batched computation of shingle sets and their SuperMinHash signatures (Ertl 2017)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    distinct,
    mix64,
    sizes_to_offsets,
    parent_indices,
)

EMPTY_SLOT = np.uint64(2**64 - 1)
_HALF_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(2**32 - 1)

# Each element in a batch needs its own permutation of the slots, so this bounds task memory.
_ELEMENT_BATCH_SIZE = 1 << 16


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct ``width``-word shingles of each text as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words; a text with no words produces an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    words_left = words.left_in_text()
    shingles = np.zeros_like(hashes)
    for offset in range(width):
        shingles = mix64(shingles + np.roll(hashes, -offset) * (words_left > offset))
    return [
        distinct(shingles[start : min(end, max(start + 1, end - width + 1))])
        for start, end in pairwise(words.offsets.tolist())
    ]


def compute_signatures(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return a SuperMinHash signature with ``num_slots`` slots for each set.

    The fraction of matching slots in two signatures estimates the sets' Jaccard similarity.

    Each element seeds its own permutation of the slots. The candidate value for its ``rank``-th
    slot is ``rank`` plus a random fraction, stored in fixed point, and each slot keeps the minimum.
    An element that ranks low in one slot ranks higher in the others, which gives lower variance
    than independent hashes. The slots of an empty set remain ``EMPTY_SLOT``.
    """
    signatures = np.full((len(sets), num_slots), EMPTY_SLOT)
    elements = np.concatenate(sets)
    rows = parent_indices(sizes_to_offsets([len(shingles) for shingles in sets]))
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        _update_slots(signatures, elements[batch], rows[batch])
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band. In practice, keys never collide across bands."""
    keys = np.tile(
        np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(signatures), 1)
    )
    for column in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = mix64(keys + column)
    return keys.view(np.int64)


def _update_slots(
    signatures: np.ndarray, rng_states: np.ndarray, rows: np.ndarray
) -> None:
    """Update signatures in place with a vectorized Fisher-Yates shuffle, one rank at a time.

    A set stops early once all its slots are below any value that a later rank could produce.
    """
    num_slots = signatures.shape[1]
    flat_slots = signatures.reshape(-1)
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(rng_states)
    )
    offsets = np.arange(len(rng_states)) * num_slots
    active_rows = distinct(rows)
    is_active = np.ones(len(signatures), bool)
    for rank in range(num_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_offsets = (random_bits >> _HALF_BITS) * np.uint64(
            num_slots - rank
        ) >> _HALF_BITS
        swap_indices = offsets + rank + swap_offsets.view(np.int64)
        slot_indices = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            flat_slots,
            rows * num_slots + slot_indices,
            np.uint64(rank) << _HALF_BITS | random_bits & _LOW_32_MASK,
        )

        is_active[active_rows] = (
            signatures[active_rows].max(axis=1) >> _HALF_BITS > rank
        )
        active_rows = active_rows[is_active[active_rows]]
        element_mask = is_active[rows]
        if not len(active_rows):
            return
        rng_states = rng_states[element_mask]
        rows = rows[element_mask]
        offsets = offsets[element_mask]

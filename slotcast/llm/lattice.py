"""Sample from the lattice of all segmentations of a text under a SentencePiece vocabulary.

The method is forward filtering, backward sampling (Kudo 2018, "Subword Regularization"). The
lattice is over UTF-8 bytes. It splits into independent spans, each roughly a word, wherever two
adjacent bytes never occur together in a piece. It is therefore built once per distinct span and
then sampled independently for each occurrence.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from slotcast.errors import ConfigurationError
from slotcast.llm.batches import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    sizes_to_offsets,
    slice_rows_by_size,
    flatten_string_array,
)

UNKNOWN_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

# SentencePiece's marker for a space within a piece.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Low enough that a byte piece is only sampled for a character that no other piece covers.
_BYTE_FALLBACK_WEIGHT = 1e-30


@dataclass(frozen=True, eq=False)
class Lattice:
    """A vocabulary stored as a byte-level trie, with a weight for each piece.

    Node 0 is the root. A node's child for a given byte is the index of ``256 * node + byte`` in
    ``branches``, plus one.
    """

    spellings: pa.Array
    branches: pd.Index
    node_pieces: np.ndarray
    node_weights: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(cls, model_path: str, alpha: float = 1.0) -> "Lattice":
        """Load a model with byte fallback, weighting each piece by ``probability ** alpha``."""
        if not 0 <= alpha <= 1:
            raise ConfigurationError(f"alpha must be from 0 to 1, not {alpha}.")
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        piece_bytes = [
            _piece_to_bytes(model, piece_id) for piece_id in range(len(model))
        ]
        fallback_weights = {
            piece_id: _BYTE_FALLBACK_WEIGHT
            for piece_id in range(len(model))
            if model.is_byte(piece_id)
        }
        if len(fallback_weights) < 256:
            raise ConfigurationError(
                f"{model_path} has no byte fallback, so it would lose text."
            )
        weights = fallback_weights | {
            piece_id: p**alpha for piece_id, p in piece_probabilities(model).items()
        }

        children = {}
        piece_by_node = {}
        joinable = np.zeros((256, 256), bool)
        for piece_id in weights:
            node, byte_values = 0, list(piece_bytes[piece_id])
            for byte in byte_values:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            piece_by_node[node] = piece_id
            joinable[byte_values[:-1], byte_values[1:]] = True
        node_pieces = [piece_by_node.get(node, -1) for node in range(len(children) + 1)]
        return cls(
            pa.array(piece_bytes, pa.large_binary()),
            pd.Index(list(children)),
            np.array(node_pieces, np.int32),
            np.array([weights.get(piece_id, 0) for piece_id in node_pieces]),
            joinable.ravel(),
        )

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text and return the flat piece ids and offsets.

        A segmentation's probability is proportional to the product of its piece weights. Each draw
        is a hash of the text's seed and the byte position, so it is independent of other texts.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        rng_streams = seeds - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        rng_streams = np.repeat(
            rng_streams, np.diff(span_offsets.searchsorted(offsets))
        )

        piece_ending_at = np.full(len(data), -1, np.int32)
        spans = to_binary_array(data, span_offsets)
        for span_slice in slice_rows_by_size(pa.array(np.diff(span_offsets))):
            self._sample_backward(
                spans[span_slice],
                span_offsets[:-1][span_slice],
                rng_streams[span_slice],
                piece_ending_at,
            )
        end_positions = np.flatnonzero(piece_ending_at >= 0)
        return piece_ending_at[end_positions], end_positions.searchsorted(offsets)

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the pieces that can end at each byte and their probabilities given that one does.

        Returns each byte's first edge index, and the edges' piece ids and probabilities. A byte's
        edges are contiguous, longest first. All spans advance in lockstep, one byte at a time.
        ``mass`` is the forward weight at the start of a partially matched piece, relative to the
        forward weight at the current position.
        """
        sizes = np.diff(offsets)
        starts = offsets[np.argsort(-sizes, kind="stable")]
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        first_edges = np.zeros(len(data), np.int32)
        piece_ids = []
        probs = []
        num_edges = 0
        span_ids = np.zeros(0, np.int64)
        nodes = np.zeros(0, np.int64)
        mass = np.zeros(0)
        for depth, num_active in enumerate(active_counts.tolist()):
            num_partial_matches = span_ids.searchsorted(num_active)
            span_ids = np.concatenate(
                [span_ids[:num_partial_matches], np.arange(num_active)]
            )
            nodes = np.concatenate(
                [nodes[:num_partial_matches], np.zeros(num_active, np.int64)]
            )
            mass = np.concatenate([mass[:num_partial_matches], np.ones(num_active)])
            positions = starts[:num_active] + depth
            nodes = (
                self.branches.get_indexer(256 * nodes + data[positions][span_ids]) + 1
            )
            matched = np.flatnonzero(nodes)
            matched = matched[np.argsort(span_ids[matched], kind="stable")]
            span_ids = span_ids[matched]
            nodes = nodes[matched]
            mass = mass[matched]

            weights = self.node_weights[nodes]
            mass /= np.bincount(span_ids, mass * weights)[span_ids]
            terminal = np.flatnonzero(weights)
            first_edges[positions] = (
                num_edges + sizes_to_offsets(np.bincount(span_ids[terminal]))[:-1]
            )
            piece_ids.append(self.node_pieces[nodes[terminal]])
            probs.append(mass[terminal] * weights[terminal])
            num_edges += len(terminal)
        return first_edges, np.concatenate(piece_ids), np.concatenate(probs)

    def _sample_backward(
        self,
        spans: pa.Array,
        starts: np.ndarray,
        rng_streams: np.ndarray,
        piece_ending_at: np.ndarray,
    ) -> None:
        """Sample each span's pieces in reverse, writing them to ``piece_ending_at`` by last byte."""
        encoded = spans.dictionary_encode()
        data, offsets = flatten_string_array(encoded.dictionary)
        first_edges, piece_ids, probs = self._filter_forward(data, offsets)
        lengths = np.diff(flatten_string_array(self.spellings)[1]).astype(np.int16)[
            piece_ids
        ]
        # A byte's last edge is always the one of length 1, so let it absorb any rounding error.
        probs[lengths == 1] = 1

        codes = encoded.indices.to_numpy()
        base_offsets = offsets[codes]
        positions = np.diff(offsets)[codes] - 1
        while len(positions):
            abs_positions = starts + positions
            draws = (
                mix64(rng_streams + abs_positions.view(np.uint64) * GOLDEN_GAMMA)
                >> np.uint64(11)
            ) / 2.0**53
            edges = first_edges[base_offsets + positions]
            draws -= probs[edges]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] -= probs[edges[pending]]
                pending = pending[draws[pending] >= 0]
            piece_ending_at[abs_positions] = piece_ids[edges]
            positions = positions - lengths[edges]
            active = np.flatnonzero(positions >= 0)
            starts = starts[active]
            rng_streams = rng_streams[active]
            base_offsets = base_offsets[active]
            positions = positions[active]


def piece_probabilities(model: SentencePieceProcessor) -> dict[int, float]:
    """Return the probability of each non-special piece, keyed by piece id.

    A unigram model's scores are log-probabilities. A BPE model's scores are integers that only rank
    the pieces by frequency, so their probabilities are estimated using Zipf's law.
    """
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    if (scores != np.round(scores)).any():
        return dict(zip(piece_ids, np.exp(scores).tolist()))
    frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return dict(zip(piece_ids, (frequencies / frequencies.sum()).tolist()))


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_unknown(piece_id):
        return UNKNOWN_BYTES
    return (
        b""
        if model.is_control(piece_id)
        else piece.replace(_SPACE_MARKER, " ").encode()
    )

"""A regression tree grown level by level from gradient histograms.

Arrays named ``sums`` hold row counts at index 0 and gradient sums at index 1.
"""

import numpy as np

from slotcast.models.params import LearnerSpec

# A split must reduce the regularized loss by more than this.
MIN_SPLIT_GAIN = 1e-6
# Relative tolerance for tied splits, so the best split does not depend on summation order.
TIE_TOLERANCE = 1e-9
# Up to this many nodes, comparing a whole column per split is faster than per-row traversal.
FEW_NODES = 127
# Above this many rows, the histogram indices for all features no longer fit in the CPU cache.
MANY_ROWS = 4_000

# A row goes to a node's ``left`` child, or to ``left + 1`` if its feature's bin exceeds ``bin``.
# A leaf points to itself and has a sentinel ``bin`` that no value exceeds.
_NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("feature", "bin", "left", "rows")]
    + [(name, np.float64) for name in ("total", "gain", "value")]
)


class Tree:
    """The tree at index ``number`` of an ensemble. Tree 0 is a single leaf with the base prediction.

    Bins are numbered consecutively across features; ``first_bins`` holds each feature's offset,
    followed by the total bin count. ``frontier`` lists the leaves whose histograms are needed next.
    """

    def __init__(self, learner: LearnerSpec, number: int, first_bins: np.ndarray):
        self.learner = learner
        self.number = number
        self.first_bins = first_bins
        self.features = learner.sampled_features(number, len(first_bins) - 1)
        self.nodes = self._leaves(0, np.zeros((2, 1)))
        self.depth = 0
        self.frontier = np.zeros(1, np.int64)

    def descend(
        self, bins: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Route ``rows`` from ``node_ids`` to their child nodes. ``bins`` is indexed [feature, row]."""
        row_bins = bins.take(
            (self.nodes["feature"] * bins.shape[1]).take(node_ids) + rows
        )
        return self.nodes["left"].take(node_ids) + (
            row_bins > self.nodes["bin"].take(node_ids)
        )

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        node_ids = np.zeros(bins.shape[1], np.uint8)
        if len(self.nodes) > FEW_NODES:
            rows = np.arange(len(node_ids))
            for _ in range(self.depth):
                node_ids = self.descend(bins, rows, node_ids)
            return node_ids
        for node, (feature, split_bin, left, *_) in enumerate(self.nodes.tolist()):
            if left != node:
                child_offset = (bins[feature] > np.uint16(split_bin)).view(
                    np.uint8
                ) + np.uint8(left - node)
                node_ids += (node_ids == np.uint8(node)).view(np.uint8) * child_offset
        return node_ids

    def slots(
        self, leaves: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``leaves`` found in ``nodes``, and their positions in ``nodes``."""
        slot_by_node = np.full(len(self.nodes), -1)
        slot_by_node[nodes] = np.arange(len(nodes))
        slots = slot_by_node.take(leaves)
        selected = np.flatnonzero(slots >= 0)
        return selected, slots.take(selected)

    def histograms(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        gradients: np.ndarray,
        nodes: int,
    ) -> np.ndarray:
        """Return row counts and gradient sums by slot and bin for this tree's sampled features."""
        num_bins = self.first_bins[-1]
        if len(rows) > MANY_ROWS:
            # Pack the count and gradient into a complex number to accumulate both in one operation.
            packed = np.ones(len(rows), complex)
            offsets = slots * num_bins
            packed.imag, sums = gradients, np.zeros(nodes * num_bins, complex)
            for feature in self.features:
                np.add.at(sums, bins[feature].take(rows) + offsets, packed)
            return np.stack([sums.real, sums.imag]).reshape(2, nodes, num_bins)
        flat_indices = (
            bins[self.features].take(rows, axis=1) + slots * num_bins
        ).ravel()
        sums = np.zeros((2, nodes * num_bins))
        np.add.at(sums[0], flat_indices, 1.0)
        np.add.at(
            sums[1],
            flat_indices,
            gradients[None].repeat(len(self.features), axis=0).ravel(),
        )
        return sums.reshape(2, nodes, num_bins)

    def split(self, sums: np.ndarray) -> None:
        """Split each frontier node with sufficient gain, given the frontier's histograms."""
        if not self.depth:
            self.nodes = self._leaves(0, sums.sum(axis=2) / len(self.features))
        if not self.number or not self.nodes["rows"][0]:
            self.frontier = self.frontier[:0]
            return
        split_bins, left_sums, right_sums, gain = self._best_splits(sums)
        should_split = gain > MIN_SPLIT_GAIN
        first_child = len(self.nodes)
        parents = self.frontier[should_split]
        split_bins = split_bins[should_split]
        self.nodes["feature"][parents] = (
            self.first_bins.searchsorted(split_bins, "right") - 1
        )
        self.nodes["bin"][parents], self.nodes["gain"][parents] = (
            split_bins,
            gain[should_split],
        )
        self.nodes["left"][parents] = first_child + 2 * np.arange(len(parents))

        children = self._leaves(
            first_child,
            np.stack([left_sums, right_sums], axis=2)[:, should_split].reshape(2, -1),
        )
        self.nodes, self.depth = (
            np.concatenate([self.nodes, children], dtype=_NODE_DTYPE),
            self.depth + 1,
        )
        has_enough_rows = children["rows"] >= 2 * self.learner.leaf_rows
        self.frontier = first_child + np.flatnonzero(
            has_enough_rows & (self.depth < self.learner.max_depth)
        )

    def finish(self, medians: np.ndarray | None) -> None:
        """Set leaf values to ``rate * sign(G) * max(|G| - l1, 0) / (n + l2)``, or ``G / n`` in tree 0.

        G is the sum of the leaf's n residuals, or n times their median if ``medians`` is given.
        """
        nodes, learner = self.nodes, self.learner
        if medians is not None:
            nodes["total"] = nodes["rows"] * medians
        row_counts = np.maximum(nodes["rows"], 1)
        soft_thresholded = np.sign(nodes["total"]) * self._excess(nodes["total"])
        leaf_values = (
            learner.learning_rate * soft_thresholded / (row_counts + learner.reg_lambda)
        )
        nodes["value"] = leaf_values if self.number else nodes["total"] / row_counts

    def _best_splits(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's best split bin (lowest on ties), left and right sums, and gain.

        Only non-empty bins are evaluated, so small nodes stay cheap regardless of the bin count.
        """
        _, num_nodes, num_bins = sums.shape
        nonempty_bins = np.flatnonzero(sums[0] > 0)
        bin_offsets = np.add.outer(
            np.arange(num_nodes) * num_bins, self.first_bins[self.features]
        )
        feature_starts = nonempty_bins.searchsorted(bin_offsets.ravel())
        bin_sums = sums.reshape(2, -1).take(nonempty_bins, 1)
        totals = np.add.reduceat(bin_sums, feature_starts, axis=1)
        bin_sums[:, feature_starts[1:]] -= totals[:, :-1]
        left_sums = bin_sums.cumsum(axis=1)

        node_starts = feature_starts[:: len(self.features)]
        totals = totals[:, :: len(self.features)]
        bins_per_node = (
            np.concatenate([node_starts[1:], [len(nonempty_bins)]]) - node_starts
        )
        right_sums = totals.repeat(bins_per_node, axis=1) - left_sums
        scores = self._score(left_sums) + self._score(right_sums)
        scores *= np.minimum(left_sums[0], right_sums[0]) >= self.learner.leaf_rows
        score_cutoffs = np.maximum.reduceat(scores, node_starts) * (1 - TIE_TOLERANCE)
        tied = np.flatnonzero(scores >= score_cutoffs.repeat(bins_per_node))
        best = tied[tied.searchsorted(node_starts)]
        return (
            nonempty_bins[best] % num_bins,
            left_sums[:, best],
            right_sums[:, best],
            scores[best] - self._score(totals),
        )

    def _score(self, sums: np.ndarray) -> np.ndarray:
        """Return the reduction in regularized loss from the optimal leaf value for these sums."""
        return self._excess(sums[1]) ** 2 / (
            sums[0] + max(self.learner.reg_lambda, 1e-9)
        )

    def _excess(self, gradient_sum: np.ndarray) -> np.ndarray:
        l1 = self.learner.reg_alpha
        return np.maximum(np.abs(gradient_sum) - l1, 0) if l1 else np.abs(gradient_sum)

    def _leaves(self, start_idx: int, sums: np.ndarray) -> np.ndarray:
        leaves = np.zeros(sums.shape[1], _NODE_DTYPE)
        leaves["bin"], leaves["left"] = self.first_bins[-1], np.arange(
            start_idx, start_idx + len(leaves)
        )
        leaves["rows"], leaves["total"] = sums
        return leaves


def flatten_tree_nodes(trees: list[Tree]) -> list[dict]:
    """Flatten a model's trees into one list of nodes, with ``bin`` relative to its feature."""
    records = []
    for tree in trees:
        nodes = tree.nodes.copy()
        nodes["left"] += len(records)
        nodes["bin"] -= tree.first_bins[nodes["feature"]]
        records += [
            dict(zip(_NODE_DTYPE.names, node), tree_no=tree.number)
            for node in nodes.tolist()
        ]
    return records

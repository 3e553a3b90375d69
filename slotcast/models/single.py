"""In-task boosting for training sets that fit in one block, with one input row per set and learner."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from slotcast.models.blocks import Block, iter_rows
from slotcast.models.params import FIT_RESULT_SCHEMA, LearnerSpec
from slotcast.models.trees import Tree, flatten_tree_nodes


def fit_in_task(
    batches: Iterator[pa.RecordBatch], median_decimals: int, keep_nodes: bool
) -> Iterator[pa.RecordBatch]:
    """Train each row's ``learner`` and yield a ``FIT_RESULT_SCHEMA`` row per requested tree count."""
    for row in iter_rows(batches):
        block = Block.of(row)
        learner = LearnerSpec(**row["learner"].as_py())
        trees = []
        fit_rows = []
        for tree, residuals in fit_boosted_trees(block, learner, median_decimals):
            trees.append(tree)
            if tree.number in learner.sizes:
                masks = {"fit_mae": ~block.held_out, "val_mae": block.held_out}
                metrics = {
                    name: np.abs(residuals[mask]).mean()
                    for name, mask in masks.items()
                    if mask.any()
                }
                result = {"nodes": flatten_tree_nodes(trees)} if keep_nodes else metrics
                fit_rows.append(learner.fit_row(tree.number, result))
        yield pa.RecordBatch.from_pylist(fit_rows, FIT_RESULT_SCHEMA)


def fit_boosted_trees(
    block: Block, learner: LearnerSpec, median_decimals: int
) -> Iterator[tuple[Tree, np.ndarray]]:
    """Fit the learner's trees sequentially, yielding each tree with the updated residuals."""
    residuals = block.labels[learner.target]
    all_rows = np.arange(len(block.row_hash))
    for tree_no in range(max(learner.sizes) + 1):
        tree = Tree(learner, tree_no, block.first_bins)
        rows = learner.sampled_rows(tree_no, block.row_hash, block.held_out)
        gradients = learner.gradients(residuals[rows])
        leaves = np.zeros_like(all_rows)
        while num_nodes := len(tree.frontier):
            in_frontier, slots = tree.slots(leaves[rows], tree.frontier)
            tree.split(
                tree.histograms(
                    block.bins,
                    rows[in_frontier],
                    slots,
                    gradients[in_frontier],
                    num_nodes,
                )
            )
            leaves = tree.descend(block.bins, all_rows, leaves)
        rounded = residuals[rows].round(median_decimals)
        tree.finish(
            grouped_medians(leaves[rows], rounded, len(tree.nodes))
            if learner.absolute
            else None
        )
        residuals = residuals - tree.nodes["value"][leaves]
        yield tree, residuals


def grouped_medians(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the median value of each of ``num_groups`` groups, or 0 for an empty group."""
    sorted_values = values[np.lexsort((values, groups))]
    sizes = np.bincount(groups, minlength=num_groups)
    medians = np.zeros(num_groups)
    non_empty = np.flatnonzero(sizes)
    starts = (sizes.cumsum() - sizes)[non_empty]
    sizes = sizes[non_empty]
    medians[non_empty] = (
        sorted_values[starts + (sizes - 1) // 2] + sorted_values[starts + sizes // 2]
    ) / 2
    return medians

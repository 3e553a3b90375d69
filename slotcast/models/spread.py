"""Distributed gradient boosting for training sets of any size, stored as binned blocks.

Each pass over the blocks grows one tree level for all learners of all sets: tasks build partial
histograms and Spark merges them. Leaf medians are computed from residual value counts, shuffled by
leaf. The data collected to the driver scales with the number of nodes and bins, not the row count.
"""

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from slotcast.frames import aggregate
from slotcast.models.blocks import BLOCK_WRITE_OPTIONS, Block, iter_rows
from slotcast.models.params import LearnerSpec
from slotcast.models.trees import Tree, flatten_tree_nodes
from slotcast.sources.tables import write_table

# Tree aggregation fan-in. Partial results are merged until at most FAN_IN**2 remain per node.
FAN_IN = 16
# Limits a task's histograms to about 10 MB, regardless of tree depth.
NODES_PER_PASS = 128
# Residual checkpoint interval. Tasks reapply any trees grown since the last checkpoint.
TREES_PER_SAVE = 8

_HISTOGRAM_SCHEMA = "learner long, node long, sums binary"
_RESIDUAL_CHECKPOINT_SCHEMA = "block int, residuals map<long, binary>"
# Value counts are serialized like histograms, as two rows: distinct residuals and their counts.
_VALUE_COUNTS_SCHEMA = _HISTOGRAM_SCHEMA
_MEDIAN_SCHEMA = "learner long, node long, median double"
_SPLIT_ERROR_SCHEMA = "learner long, held_out boolean, rows long, error double"

Batches = Iterable[pa.RecordBatch]
# Keyed by each learner's index in the list of learners being trained together.
Trees = Mapping[int, Tree]
NodeStats = dict[tuple[int, int], np.ndarray]


class DistributedBoosting:
    """Train ``learners`` together on ``blocks``, a cached DataFrame partitioned by ``block``.

    The bins are read-only. Residuals are checkpointed separately in ``checkpoint_dir``, so
    recovering from a lost executor only requires rereading its partitions once.
    """

    def __init__(
        self,
        blocks: DataFrame,
        num_tasks: int,
        learners: Sequence[LearnerSpec],
        median_decimals: int,
        checkpoint_dir: str,
    ):
        self._blocks = self._state = blocks
        self._tasks = num_tasks
        self._folder = checkpoint_dir
        self._median_decimals = median_decimals
        self._learners, self._saved_trees = learners, 0
        self._trees: list[list[Tree]] = [[] for _ in learners]

    def run(self, first_bins: Mapping[int, np.ndarray], keep_nodes: bool) -> list[dict]:
        """Train the learners and return a ``FIT_RESULT_SCHEMA`` row per learner and ensemble size."""
        results = []
        max_trees = max(max(learner.sizes) for learner in self._learners)
        try:
            for tree_no in range(max_trees + 1):
                trees = {
                    learner_idx: Tree(learner, tree_no, first_bins[learner.set_no])
                    for learner_idx, learner in enumerate(self._learners)
                    if tree_no <= max(learner.sizes)
                }
                self._grow(trees)
                results += self._outcomes(trees, keep_nodes)
                for learner_idx, tree in trees.items():
                    self._trees[learner_idx].append(tree)
                if 0 < tree_no < max_trees and tree_no % TREES_PER_SAVE == 0:
                    self._save(tree_no)
        finally:
            self._replace_state(self._blocks)
        return results

    def _grow(self, trees: Trees) -> None:
        """Grow the trees level by level, deriving each larger sibling by histogram subtraction."""
        hists = self._histograms(trees, [(idx, 0) for idx in trees])
        while hists:
            splits = []
            for idx, tree in trees.items():
                if len(parents := tree.frontier):
                    tree.split(np.stack([hists[idx, node] for node in parents], axis=1))
                    splits += [
                        (idx, *split)
                        for split in _iter_frontier_siblings(tree, parents)
                    ]
            child_hists = self._histograms(
                trees, [(idx, smaller) for idx, _, smaller, _ in splits]
            )
            for idx, parent, smaller, larger in splits:
                child_hists[idx, larger] = (
                    hists[idx, parent] - child_hists[idx, smaller]
                )
            hists = child_hists
        medians = self._medians(
            {idx: t for idx, t in trees.items() if t.learner.absolute}
        )
        for idx, tree in trees.items():
            tree.finish(medians.get(idx))

    def _histograms(self, trees: Trees, nodes: Sequence[tuple[int, int]]) -> NodeStats:
        hists = {}
        for node_batch in batched(nodes, NODES_PER_PASS):
            nodes_by_learner = defaultdict(list)
            for learner_idx, node in node_batch:
                nodes_by_learner[learner_idx].append(node)
            partials_df = self._scan(
                partial(_build_histograms, trees=trees, nodes=nodes_by_learner),
                nodes_by_learner,
                _HISTOGRAM_SCHEMA,
            )
            merged_df = self._by_node(
                partials_df,
                len(node_batch),
                _merge_histograms,
                _merge_histograms,
                _HISTOGRAM_SCHEMA,
            )
            hists.update(_deserialize_node_stats(merged_df.toArrow().to_batches()))
        return hists

    def _by_node(
        self,
        partials_df: DataFrame,
        nodes: int,
        merge_fn: Callable,
        finalize_fn: Callable,
        columns: str,
    ) -> DataFrame:
        """Shuffle partial results by node and reduce them to one row each with ``finalize_fn``.

        If there are too many for one partition, ``merge_fn`` pre-aggregates them first.
        """
        num_tasks = self._tasks
        num_cores = partials_df.sparkSession.sparkContext.defaultParallelism
        while num_tasks > FAN_IN**2:
            num_tasks = math.ceil(num_tasks / FAN_IN)
            partials_df = partials_df.repartition(num_tasks).mapInArrow(
                merge_fn, partials_df.schema
            )
        num_partitions = min(
            nodes, max(math.ceil(num_tasks / FAN_IN), min(num_tasks // 2, num_cores))
        )
        return partials_df.repartition(num_partitions, "learner", "node").mapInArrow(
            finalize_fn, columns
        )

    def _medians(self, trees: Trees) -> dict[int, np.ndarray]:
        medians = {
            learner_idx: np.zeros(len(tree.nodes))
            for learner_idx, tree in trees.items()
        }
        if trees:
            count_fn = partial(
                _count_residuals, trees=trees, decimals=self._median_decimals
            )
            partials_df = self._scan(count_fn, trees, _VALUE_COUNTS_SCHEMA)
            num_nodes = sum(map(len, medians.values()))
            medians_df = self._by_node(
                partials_df,
                num_nodes,
                _merge_value_count_batches,
                _medians_from_value_counts,
                _MEDIAN_SCHEMA,
            )
            for learner_idx, leaf, median in medians_df.collect():
                medians[learner_idx][leaf] = median
        return medians

    def _outcomes(self, trees: Trees, keep_nodes: bool) -> list[dict]:
        """Return fit results for the candidates whose final tree is in ``trees``."""
        trees = {
            idx: tree
            for idx, tree in trees.items()
            if tree.number in tree.learner.sizes
        }
        if keep_nodes or not trees:
            results = {
                idx: {"nodes": flatten_tree_nodes([*self._trees[idx], trees[idx]])}
                for idx in trees
            }
        else:
            metrics_df = aggregate(
                self._scan(
                    partial(_sum_errors, trees=trees), trees, _SPLIT_ERROR_SCHEMA
                ),
                ["learner"],
                fit_mae="try_divide(sum(IF(held_out, 0, error)), sum(IF(held_out, 0, rows)))",
                val_mae="try_divide(sum(IF(held_out, error, 0)), sum(IF(held_out, rows, 0)))",
            )
            results = {row.learner: row.asDict() for row in metrics_df.collect()}
        return [
            tree.learner.fit_row(tree.number, results[idx])
            for idx, tree in trees.items()
        ]

    def _save(self, number: int) -> None:
        """Checkpoint residuals, alternating two paths to avoid overwriting the one being read."""
        residuals_df = self._scan(
            _serialize_residuals,
            range(len(self._learners)),
            _RESIDUAL_CHECKPOINT_SCHEMA,
        )
        path = f"{self._folder}/residuals-{number // TREES_PER_SAVE % 2}"
        checkpoint_df = write_table(residuals_df, path, **BLOCK_WRITE_OPTIONS)
        copartitioned_df = checkpoint_df.repartitionById(self._tasks, "block").hint(
            "shuffle_hash"
        )
        # Persist to disk only: the joined rows duplicate the bins already cached in memory.
        self._replace_state(
            self._blocks.join(copartitioned_df, "block").persist(StorageLevel.DISK_ONLY)
        )
        self._saved_trees = number + 1

    def _replace_state(self, state_df: DataFrame) -> None:
        if self._state is not self._blocks:
            self._state.unpersist()
        self._state = state_df

    def _scan(
        self, map_fn: Callable, learner_indices: Iterable[int], columns: str
    ) -> DataFrame:
        """Scan the blocks once, passing ``map_fn`` a ``_LearnerBlock`` per block and given learner."""
        history = {
            idx: (self._learners[idx], self._trees[idx][self._saved_trees :])
            for idx in learner_indices
        }
        return self._state.mapInArrow(
            lambda batches: map_fn(_iter_learner_blocks(batches, history)), columns
        )


def _iter_frontier_siblings(
    tree: Tree, parents: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(parent, smaller child, larger child)`` for parents with a child in the frontier."""
    for parent, left in zip(parents.tolist(), tree.nodes["left"][parents].tolist()):
        if left != parent and (left in tree.frontier or left + 1 in tree.frontier):
            yield parent, *sorted((left, left + 1), key=tree.nodes["rows"].item)


class _LearnerBlock(NamedTuple):
    """One learner's state for a block.

    ``place`` is the learner's index, ``saved`` holds the last checkpointed residuals, and
    ``unsaved`` lists the trees grown since that checkpoint.
    """

    place: int
    block_no: int
    block: Block
    saved: np.ndarray
    unsaved: list[Tree]

    def residuals(self, *extra_trees: Tree) -> np.ndarray:
        """Return the residuals after applying the unsaved trees and any ``extra_trees``."""
        residuals = self.saved.copy()
        for tree in (*self.unsaved, *extra_trees):
            residuals -= tree.nodes["value"].take(tree.leaves_of(self.block.bins))
        return residuals

    def sample(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows sampled for ``tree`` and their leaf assignments."""
        rows = tree.learner.sampled_rows(
            tree.number, self.block.row_hash, self.block.held_out
        )
        return rows, tree.leaves_of(self.block.bins).take(rows)


def _iter_learner_blocks(batches: Batches, history: Mapping) -> Iterator[_LearnerBlock]:
    """Yield a ``_LearnerBlock`` for each block and each learner of the block's training set."""
    # Spark's Python workers run garbage collection after every task. Unless the objects of the
    # imported libraries are frozen, collection takes longer than the pass itself.
    if not gc.get_freeze_count():
        gc.freeze()
    for row in iter_rows(batches):
        block = Block.of(row)
        checkpoint = dict(row["residuals"].as_py()) if "residuals" in row else {}
        for learner_idx, (learner, unsaved_trees) in history.items():
            if learner.set_no == row["set_no"].as_py():
                base_residuals = (
                    np.frombuffer(checkpoint[learner_idx])
                    if checkpoint
                    else block.labels[learner.target]
                )
                yield _LearnerBlock(
                    learner_idx,
                    row["block"].as_py(),
                    block,
                    base_residuals,
                    unsaved_trees,
                )


def _build_histograms(
    shares: Iterator[_LearnerBlock], trees: Trees, nodes: Mapping
) -> Batches:
    def iter_block_histograms() -> Iterator[tuple]:
        for learner_block in shares:
            tree, node_ids = trees[learner_block.place], nodes[learner_block.place]
            rows, leaves = learner_block.sample(tree)
            selected, slots = tree.slots(leaves, node_ids)
            rows = rows.take(selected)
            gradients = tree.learner.gradients(learner_block.residuals().take(rows))
            hists = tree.histograms(
                learner_block.block.bins, rows, slots, gradients, len(node_ids)
            )
            yield from (
                ((learner_block.place, node), hists[:, i])
                for i, node in enumerate(node_ids)
            )

    return _serialize_node_stats(_sum_by_key(iter_block_histograms()))


def _count_residuals(
    shares: Iterator[_LearnerBlock], trees: Trees, decimals: int
) -> Batches:
    """Yield value counts of the rounded residuals for each leaf in this partition."""
    residuals_by_leaf = defaultdict(list)
    for learner_block in shares:
        rows, leaves = learner_block.sample(trees[learner_block.place])
        residuals = (
            learner_block.residuals()
            .take(rows.take(leaves.argsort(stable=True)))
            .round(decimals)
        )
        for leaf, leaf_residuals in enumerate(
            np.split(residuals, np.bincount(leaves).cumsum())
        ):
            if len(leaf_residuals):
                residuals_by_leaf[learner_block.place, leaf].append(leaf_residuals)
    for key, chunks in residuals_by_leaf.items():
        yield from _serialize_node_stats(
            {key: np.stack(np.unique(np.concatenate(chunks), return_counts=True))}
        )


def _combine_value_counts(batches: Batches) -> NodeStats:
    """Merge each leaf's value counts, sorted by residual. Merging is incremental to limit memory."""

    def merge_counts(partials: list[np.ndarray]) -> np.ndarray:
        residuals, counts = np.concatenate(partials, axis=1)
        distinct, inverse = np.unique(residuals, return_inverse=True)
        return np.stack([distinct, np.bincount(inverse, counts)])

    pending = defaultdict(list)
    for key, value_counts in _deserialize_node_stats(batches):
        pending[key].append(value_counts)
        if len(pending[key]) > FAN_IN:
            pending[key] = [merge_counts(pending[key])]
    return {key: merge_counts(partials) for key, partials in pending.items()}


def _merge_value_count_batches(batches: Batches) -> Batches:
    return _serialize_node_stats(_combine_value_counts(batches))


def _medians_from_value_counts(batches: Batches) -> Batches:
    for (learner_idx, leaf), (residuals, counts) in _combine_value_counts(
        batches
    ).items():
        cum_counts = counts.cumsum()
        middle_indices = cum_counts.searchsorted(
            [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2], "right"
        )
        median = residuals[middle_indices].mean()
        yield pa.record_batch(
            {"learner": [learner_idx], "node": [leaf], "median": [median]}
        )


def _sum_errors(shares: Iterator[_LearnerBlock], trees: Trees) -> Batches:
    for learner_block in shares:
        abs_errors = np.abs(learner_block.residuals(trees[learner_block.place]))
        held_out = learner_block.block.held_out
        yield pa.record_batch(
            {
                "learner": [learner_block.place] * 2,
                "held_out": [False, True],
                "rows": np.bincount(held_out, minlength=2),
                "error": np.bincount(held_out, abs_errors, minlength=2),
            }
        )


def _serialize_residuals(shares: Iterator[_LearnerBlock]) -> Batches:
    for block_no, learner_blocks in groupby(shares, attrgetter("block_no")):
        entries = [(item.place, item.residuals().tobytes()) for item in learner_blocks]
        residuals_by_learner = pa.array([entries], pa.map_(pa.int64(), pa.binary()))
        yield pa.record_batch(
            {
                "block": pa.array([block_no], pa.int32()),
                "residuals": residuals_by_learner,
            }
        )


def _sum_by_key(partials: Iterable[tuple]) -> NodeStats:
    totals = {}
    for key, sums in partials:
        totals[key] = totals[key] + sums if key in totals else sums
    return totals


def _serialize_node_stats(node_stats: NodeStats) -> Batches:
    rows = [
        {"learner": idx, "node": node, "sums": stats.tobytes()}
        for (idx, node), stats in node_stats.items()
    ]
    return iter([pa.RecordBatch.from_pylist(rows)] if rows else [])


def _deserialize_node_stats(batches: Batches) -> Iterator[tuple]:
    for row in iter_rows(batches):
        stats = np.frombuffer(row["sums"].as_buffer()).reshape(2, -1)
        yield (row["learner"].as_py(), row["node"].as_py()), stats


def _merge_histograms(batches: Batches) -> Batches:
    return _serialize_node_stats(_sum_by_key(_deserialize_node_stats(batches)))

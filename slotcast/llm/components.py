"""Distributed connected components using per-partition union-find and graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from slotcast.llm.batches import mix64
from slotcast.llm.steps import Materializer

EDGES_PER_TASK = 250_000


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the set containing ``node``."""
        parents = self._parents
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def union(self, a: int, b: int) -> bool:
        """Merge the sets containing ``a`` and ``b``, and return whether they were disjoint."""
        a, b = self.find(a), self.find(b)
        if a != b:
            self._parents[max(a, b)] = min(a, b)
        return a != b


def connected_components(
    edges_df: DataFrame, materialize: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with ``component``, its smallest reachable node.

    Edges are partitioned evenly regardless of their endpoints, so high-degree nodes don't skew the
    union-find tasks. Each task merges the nodes connected by its own edges, and the merged sets
    become the nodes of a contracted graph. Roots are chosen by hash, so even a long path shrinks by
    a fraction in every round.
    """
    roots_df = _find_component_roots(edges_df, materialize, links_per_task, level=1)
    component_ids_df = materialize(
        roots_df.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return materialize(
        roots_df.join(component_ids_df, "leader").select("node", "component")
    )


def _find_component_roots(
    edges_df: DataFrame, materialize: Materializer, links_per_task: int, level: int
) -> DataFrame:
    num_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
    union_find_fn = partial(_union_find_partition, level=level)
    local_roots_df = materialize(
        edges_df.repartition(num_partitions).mapInArrow(
            union_find_fn, "node long, leader long, rank long"
        )
    )
    if num_partitions == 1:
        return local_roots_df.drop("rank")

    best_roots_df = materialize(
        local_roots_df.groupBy("node").agg(min_by("leader", "rank").alias("best"))
    )
    conflicts_df = local_roots_df.join(best_roots_df, "node").filter("leader != best")
    contracted_df = materialize(
        conflicts_df.selectExpr("leader AS a", "best AS b").distinct()
    )
    contracted_roots_df = _find_component_roots(
        contracted_df, materialize, links_per_task, level + 1
    ).withColumnRenamed("node", "best")
    resolved_df = best_roots_df.join(contracted_roots_df, "best", "left")
    return materialize(
        resolved_df.select("node", coalesce("leader", "best").alias("leader"))
    )


def _union_find_partition(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes = np.concatenate(edge_arrays).ravel()
    hashes = mix64(mix64(nodes.view(np.uint64)) + np.uint64(level)).view(np.int64)
    ranks, first_indices, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    union_find = UnionFind()
    nodes = nodes[first_indices]
    for a, b in local_ids.reshape(-1, 2).tolist():
        union_find.union(a, b)
    roots = np.fromiter(map(union_find.find, range(len(nodes))), np.int64)
    yield pa.record_batch({"node": nodes, "leader": nodes[roots], "rank": ranks[roots]})

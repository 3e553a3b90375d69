"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Each half of a unit vector is quantized with its own codebook, and the pair of centroids is the
vector's cell (Babenko and Lempitsky 2012). A query probes cells in order of summed distance until
it has collected enough candidates, which are then reranked on the original vectors.

The candidate budget depends on how clustered the data is, so it isn't configured directly. It is
calibrated against brute-force search on a sample of the queries to reach the requested recall.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, desc, lit, size

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate
from slotcast.llm.batches import mix64, sizes_to_offsets, slice_rows_by_size
from slotcast.llm.shards import (
    Searcher,
    select_top_k,
    filter_finite_vectors,
    results_to_batch,
    rank_top_k,
    search_shards,
    compute_num_shards,
)
from slotcast.llm.steps import bounded_sample, keep, compute_num_partitions

# Limits the broadcast table of cell sizes to 8 MB.
MAX_CENTROIDS = 1024

_ROWS_PER_CELL = 16
_KMEANS_ITERATIONS = 12
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class Codebooks:
    """The centroids for the first and second halves of unit vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means on each half, initialized from the first rows of a shuffled sample."""
        return cls(
            *(
                _fit_kmeans(half, num_centroids)
                for half in np.array_split(_l2_normalize(sample), 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        """The dimension of the full vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distance from every vector to every centroid, for each half."""
        first, second = np.array_split(_l2_normalize(vectors), 2, axis=1)
        return _squared_distances(first, self.first), _squared_distances(
            second, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, which encodes its pair of nearest centroids."""
        first_distances, second_distances = self.distances(vectors)
        return first_distances.argmin(axis=1) * len(
            self.second
        ) + second_distances.argmin(axis=1)


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """A materialized table of ``vec_id``, ``embedding`` and ``cell``, with each cell's size."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    centroids: int | None = None,
    sample_size: int = 20_000,
    seed: int = 0,
) -> MultiIndex:
    """Index the ``embedding`` column, fitting the codebooks on at most ``sample_size`` rows.

    By default, the number of ``centroids`` per half targets about 16 rows per cell, capped at
    ``MAX_CENTROIDS``. Rows are dropped if the id or vector is null, if the vector is zero or
    contains a null or non-finite value, or if its dimension is not the most common one. Other
    columns are ignored, and empty input returns an empty index.
    """
    if sample_size < 1 or centroids is not None and not 0 < centroids <= MAX_CENTROIDS:
        raise ConfigurationError(
            f"Ask for a sample, and for 1 to {MAX_CENTROIDS} centroids."
        )
    dimension_counts = aggregate(
        _filter_nonzero_vectors(vectors), ["size(embedding) AS length"], rows="count(*)"
    )
    dimension, num_rows = dimension_counts.orderBy(desc("rows"), "length").first() or (
        1,
        0,
    )
    valid_vectors = _filter_nonzero_vectors(vectors, dimension)

    sample = _to_scaled_matrix(
        bounded_sample(valid_vectors, "vec_id", sample_size, seed).toArrow()[
            "embedding"
        ]
    )
    centroids = centroids or min(
        MAX_CENTROIDS, 1 + math.isqrt(num_rows // _ROWS_PER_CELL)
    )
    codebooks = Codebooks.fit(
        sample if num_rows else np.ones((1, dimension)), centroids
    )

    @arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        slices = slice_rows_by_size(embeddings.value_lengths(), 1 << 16)
        return pa.array(
            np.concatenate(
                [codebooks.cells(_to_scaled_matrix(embeddings[s])) for s in slices]
            )
        )

    entries = keep(
        valid_vectors.withColumn("cell", assign_cell("embedding")), "multi-index"
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(codebooks, entries, cell_sizes)


def nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_size: int = 256,
    shard_rows: int = 32_768,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine similarity of the original
    vectors in double precision. Ties are broken by the smaller id. The entry with the query's id is
    excluded, and duplicate ids count once, with their best score. Queries are filtered by the same
    rules as in ``build_index``, and empty input returns an empty result.

    All queries use the candidate budget that a sample of ``sample_size`` queries needs to reach
    ``recall`` against brute-force search. The ``sample_recall`` column reports the recall achieved
    on that sample.
    """
    if min(k, sample_size, shard_rows) < 1 or not 0 < recall <= 1:
        raise ConfigurationError("Sizes must be positive and the recall in (0, 1].")
    spark = queries.sparkSession
    queries = _filter_nonzero_vectors(queries, index.codebooks.dimension)
    required_budgets = _compute_required_budgets(
        index, bounded_sample(queries, "vec_id", sample_size, 0).toArrow(), k
    )
    budget = max(k + 1, int(np.quantile(required_budgets, recall, method="higher")))

    num_shards = compute_num_shards(spark, int(index.cell_sizes.sum()), shard_rows)
    cell_offsets = spark.sparkContext.broadcast(sizes_to_offsets(index.cell_sizes))

    @arrow_udf("long")
    def assign_shard(ids: pa.Array, cells: pa.Array) -> pa.Array:
        starts = cell_offsets.value[cells.to_numpy()]
        ends = cell_offsets.value[cells.to_numpy() + 1]
        positions = starts + mix64(ids.to_numpy().view(np.uint64)).view(np.int64) % (
            ends - starts
        )
        return pa.array(positions * num_shards // cell_offsets.value[-1])

    route = partial(
        _route_queries,
        codebooks=index.codebooks,
        layout=cell_offsets,
        shards=num_shards,
        budget=budget,
    )
    routed_schema = "vec_id long, embedding array<double>, shard long, cells array<int>"
    neighbours = search_shards(
        index.entries.withColumn("shard", assign_shard("vec_id", "cell")),
        queries.repartition(compute_num_partitions(spark), "vec_id").mapInArrow(
            route, routed_schema
        ),
        num_shards,
        partial(_build_shard_searcher, k=k),
        "double",
        k,
    )
    return neighbours.withColumn(
        "sample_recall", lit(float(np.mean(required_budgets <= budget)))
    )


def cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Yield all cells in order of summed centroid distance, using the multi-sequence algorithm.

    Both distance lists are sorted, and a min-heap holds the frontier of the pairs yielded so far.
    """
    rows = np.argsort(first_distances).tolist()
    columns = np.argsort(second_distances).tolist()
    row_distances = first_distances[rows].tolist()
    column_distances = second_distances[columns].tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(columns):
            heapq.heappush(
                frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
            )
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
            )


def _filter_nonzero_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    nonzero = filter_finite_vectors(vectors).filter("exists(embedding, x -> x != 0)")
    return nonzero.filter(size("embedding") == dimension) if dimension else nonzero


def _compute_required_budgets(
    index: MultiIndex, sample: pa.Table, k: int
) -> np.ndarray:
    """Return the candidate budget needed to find each true neighbour of the sampled queries."""
    if not len(sample) or not index.cell_sizes.any():
        return np.zeros(1)
    ids = sample["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(sample["embedding"])
    brute_force_scan = partial(_scan, query_ids=ids, queries=vectors, k=k)
    ground_truth = rank_top_k(
        index.entries.mapInArrow(
            brute_force_scan, "query_id long, vec_id long, score double"
        ),
        k,
    )
    with_cells = ground_truth.join(
        index.entries.select("vec_id", "cell").distinct(), "vec_id"
    )
    cells_by_query = dict(
        with_cells.groupBy("query_id").agg(collect_list("cell")).collect()
    )
    required_budgets = []
    for query_id, first_distances, second_distances in zip(
        ids, *index.codebooks.distances(vectors)
    ):
        cell_distances = np.add.outer(first_distances, second_distances).ravel()
        for cell in cells_by_query.get(query_id, []):
            num_candidates = index.cell_sizes[
                cell_distances <= cell_distances[cell] + _ROUNDING_TOLERANCE
            ].sum()
            required_budgets.append(num_candidates - index.cell_sizes[cell] + 1)
    return np.array(required_budgets or [0])


def _scan(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = batch["vec_id"].to_numpy(), _to_scaled_matrix(batch["embedding"])
        results = [
            _rerank(
                query,
                ids,
                vectors,
                np.flatnonzero(ids != query_id),
                approx_scores[ids != query_id],
                k,
            )
            for query_id, query, approx_scores in zip(
                query_ids, queries, _l2_normalize(queries) @ _l2_normalize(vectors).T
            )
        ]
        yield results_to_batch(query_ids, results)


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    codebooks: Codebooks,
    layout: Broadcast,
    shards: int,
    budget: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, listing the cells to probe in that shard.

    ``layout`` holds the offsets of the cells, which are laid out contiguously and range-partitioned
    into equal shards, so a very large cell spans multiple shards.
    """
    offsets = layout.value
    cell_sizes = np.diff(offsets).tolist()
    num_entries = max(1, offsets[-1])
    first_shard = offsets[:-1] * shards // num_entries
    last_shard = (offsets[1:] - 1) * shards // num_entries
    shard_ranges = list(zip(first_shard.tolist(), (last_shard + 1).tolist()))
    for batch in batches:
        for row_index, distances in enumerate(
            zip(*codebooks.distances(_to_scaled_matrix(batch["embedding"])))
        ):
            cells_by_shard, num_candidates = {}, 0
            for cell in filter(cell_sizes.__getitem__, cells_by_distance(*distances)):
                for shard in range(*shard_ranges[cell]):
                    cells_by_shard.setdefault(shard, []).append(cell)
                if (num_candidates := num_candidates + cell_sizes[cell]) >= budget:
                    break
            routed = batch.take(np.full(len(cells_by_shard), row_index))
            routed = routed.append_column(
                "shard", pa.array(list(cells_by_shard), pa.int64())
            )
            yield routed.append_column(
                "cells", pa.array(cells_by_shard.values(), pa.list_(pa.int32()))
            )


def _build_shard_searcher(entries: pa.StructArray, k: int) -> Searcher:
    entries = entries.sort(by="cell")
    ids = entries.field("vec_id").to_numpy()
    cells = entries.field("cell").to_numpy()
    vectors = _to_scaled_matrix(entries.field("embedding"))
    unit_vectors = _l2_normalize(vectors)

    def search(query: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        probed_cells = np.sort(query["cells"].values.to_numpy())
        starts = cells.searchsorted(probed_cells)
        ends = cells.searchsorted(probed_cells, "right")
        offsets = sizes_to_offsets(ends - starts)
        rows = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        rows = rows[ids[rows] != query["vec_id"].as_py()]
        query_vector = _rescale_vectors(query["embedding"].values.to_numpy())
        return _rerank(
            query_vector,
            ids,
            vectors,
            rows,
            unit_vectors.take(rows, axis=0) @ _l2_normalize(query_vector),
            k,
        )

    return lambda queries: list(map(search, queries))


def _rerank(
    query: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    approx_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and cosine similarities of the top ``k`` candidates in ``rows``.

    ``approx_scores`` come from a matrix product, which may round identical vectors differently, so
    they only select a shortlist that is then rescored row by row.
    """
    shortlist_size = k
    while shortlist_size < len(rows):
        shortlist = rows[
            approx_scores
            >= np.partition(approx_scores, -shortlist_size)[-shortlist_size]
            - _ROUNDING_TOLERANCE
        ]
        if len(set(ids[shortlist].tolist())) >= k:
            rows = shortlist
            break
        shortlist_size *= 2
    norm_products = np.linalg.norm(vectors[rows], axis=1) * np.linalg.norm(query)
    return select_top_k(
        ids[rows], (vectors[rows] * query).sum(axis=1) / norm_products, k
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(embeddings).to_numpy()
    return _rescale_vectors(flat.reshape(len(embeddings), -1 if len(flat) else 1))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two so squares don't overflow or underflow; cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    distinct_rows = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[distinct_rows[:num_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[cluster_sizes > 0] = (
            sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids

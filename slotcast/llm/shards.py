"""Helpers shared by both vector searches: input filtering, sharded search and top-k merging."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from slotcast.frames import require_columns, select, top_n_per_group, union_all

# A TopKResult holds one query's top ids and scores. A Searcher returns one per query in a batch.
TopKResult = tuple[np.ndarray, np.ndarray]
Searcher = Callable[[pa.StructArray], list[TopKResult]]

_QUERY_BATCH_SIZE = 64
_MIN_SHARD_ROWS = 2048


def filter_finite_vectors(vectors_df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) from rows with an id and only finite values."""
    require_columns(vectors_df, ["vec_id", "embedding"], "The vectors")
    typed_df = select(
        vectors_df,
        vec_id="bigint(vec_id)",
        embedding="CAST(embedding AS ARRAY<DOUBLE>)",
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def compute_num_shards(spark: SparkSession, rows: int, rows_per_shard: int) -> int:
    """Return the shard count for about ``rows_per_shard`` rows each, or more to avoid idle cores."""
    shards_for_parallelism = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_SHARD_ROWS
    )
    return max(1, math.ceil(rows / rows_per_shard), shards_for_parallelism)


def search_shards(
    entries: DataFrame,
    queries: DataFrame,
    shards: int,
    open_shard: Callable[[pa.StructArray], Searcher],
    score_type: str,
    k: int,
) -> DataFrame:
    """Search each shard with the queries routed to it and merge the results into a ranked top k.

    Both DataFrames must have ``shard`` and ``vec_id`` columns. Each task holds one shard's entries
    in memory, sorted by id, and streams the queries, so their number is not limited by memory.
    """

    def pack_as_struct(df: DataFrame, struct_col: str) -> DataFrame:
        return df.select("shard", struct(*df.drop("shard").columns).alias(struct_col))

    combined_df = union_all(
        pack_as_struct(entries, "entry"), pack_as_struct(queries, "query")
    )
    partitioned_df = combined_df.repartitionById(shards, col("shard").cast("int"))
    sorted_df = partitioned_df.sortWithinPartitions(
        col("entry.vec_id").asc_nulls_last()
    )
    search = partial(_search_shard, open_shard=open_shard)
    return rank_top_k(
        sorted_df.mapInArrow(search, f"query_id long, vec_id long, score {score_type}"),
        k,
    )


def rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Rank each query's top ``k`` distinct vectors by score, breaking ties by lowest ``vec_id``."""
    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k_df = top_n_per_group(deduplicated_df, ["query_id"], "score DESC, vec_id", k)
    return top_k_df.select("query_id", col("position").alias("rank"), "vec_id", "score")


def select_top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> TopKResult:
    """Apply the same selection as ``rank_top_k`` to a single query within a task."""
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def results_to_batch(
    query_ids: np.ndarray, results: list[TopKResult]
) -> pa.RecordBatch:
    """Flatten ``Searcher`` results into a record batch with one row per match."""
    ids, scores = zip(*results)
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, list(map(len, ids))),
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], open_shard: Callable[[pa.StructArray], Searcher]
) -> Iterator[pa.RecordBatch]:
    entries, searcher = [], None
    for batch in batches:
        if batch["entry"].null_count < len(batch):
            entries.append(batch["entry"].drop_null())
        queries = batch["query"].drop_null()
        for start in range(0, len(queries) if entries else 0, _QUERY_BATCH_SIZE):
            searcher = searcher or open_shard(pa.concat_arrays(entries))
            query_batch = queries[start : start + _QUERY_BATCH_SIZE]
            yield results_to_batch(
                query_batch.field("vec_id").to_numpy(), searcher(query_batch)
            )

"""Near-duplicate document clustering with SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are linked up front and reduced to one representative. The
remaining documents share an LSH bucket if any band of their signatures matches. Buckets are never
capped or exploded into pairs. Instead, their members are compared on their full shingle sets, in
tiles of bounded size, in two passes:

1. Compare every member with the bucket's most central one. This merges a large cluster in linear
   time.
2. In buckets that still span several components, compare each member outside the main component
   with all other members.

Any two documents that share a bucket are therefore either compared or known to be connected.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate, select
from slotcast.llm.batches import (
    distinct,
    flatten_list_array,
    sizes_to_offsets,
    rebatch_by_text_size,
    to_list_array,
)
from slotcast.llm.components import UnionFind, connected_components
from slotcast.llm.steps import (
    Materializer,
    broadcast_if_small,
    keep,
    scratch_tables,
    repartition_if_few_files,
    compute_num_partitions,
    select_id_and_text,
    unique_column_name,
)
from slotcast.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)

# Minimum number of guest blocks at which pruning candidates before comparison is worth the cost.
_SKEW_THRESHOLD_BLOCKS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH candidate generation settings for near-duplicate detection.

    The false negative rate is about one in a million for a pair exactly at the default threshold,
    and far lower for more similar pairs. A lower threshold needs fewer ``band_rows`` or more
    ``bands``. ``block_documents`` and ``block_shingles`` limit each side of a comparison tile and
    do not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 50
    band_rows: int = 5
    block_documents: int = 64
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0 or self.threshold > 1:
            raise ConfigurationError(
                f"Sizes must be positive and the threshold in (0, 1]: {self}."
            )

    def reached(self, shared, union_size):
        """Check ``shared / union_size >= threshold`` in integer arithmetic, on arrays or columns."""
        fraction = Fraction(self.threshold).limit_denominator(10_000)
        return shared * fraction.denominator >= union_size * fraction.numerator


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each.

    Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the smallest id in the connected component; only that document is ``kept``.

    Null or blank texts have no shingles and no edges. Texts are never truncated. Rows with the same
    id are treated as one document, with the edges of all its texts and their largest shingle count.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    texts_df = repartition_if_few_files(
        select_id_and_text(docs).filter("doc_id IS NOT NULL")
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        signature_schema = (
            "doc_id long, n_shingles long, digest binary, buckets array<long>"
        )
        signatures_df = store(
            texts_df.mapInArrow(
                partial(_compute_signature_batches, similarity=similarity),
                signature_schema,
            )
        )
        representatives_df, exact_edges_df = _collapse_exact_duplicates(
            signatures_df, store
        )
        members_df = _find_candidate_buckets(representatives_df, store)

        candidate_ids_df = broadcast_if_small(
            store(members_df.select("doc_id").distinct())
        )
        compute_shingles = partial(
            _compute_shingle_batches, width=similarity.shingle_words
        )
        candidates_df = texts_df.join(candidate_ids_df, "doc_id", "left_semi")
        shingle_sets_df = store(
            candidates_df.mapInArrow(
                compute_shingles, "doc_id long, shingles array<long>"
            )
        )
        edges_df = _find_verified_edges(
            members_df, shingle_sets_df, similarity, store
        ).unionByName(exact_edges_df)

        components_df = connected_components(edges_df, store).withColumnRenamed(
            "node", "doc_id"
        )
        shingle_counts_df = aggregate(
            signatures_df, ["doc_id"], n_shingles="max(n_shingles)"
        )
        result_df = select(
            shingle_counts_df.join(components_df, "doc_id", "left"),
            "doc_id",
            "n_shingles",
            component_id="coalesce(component, doc_id)",
            kept="coalesce(component, doc_id) = doc_id",
        )
        return keep(result_df, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_groups`` cluster, preserving all columns.

    If several rows share the retained id, the one whose text sorts last is kept.
    """
    kept_ids_df = (
        near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    )
    row_number_col = unique_column_name(docs)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    kept_docs_df = docs.join(
        kept_ids_df, docs["doc_id"] == kept_ids_df["doc_id"], "left_semi"
    )
    return (
        kept_docs_df.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _collapse_exact_duplicates(
    signatures_df: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per distinct shingle set, and edges to it from its duplicates."""
    representatives_df = store(
        aggregate(
            signatures_df.filter("n_shingles > 0"),
            ["digest", "n_shingles"],
            doc_id="min(doc_id)",
            copied="count(*) > 1",
            buckets="first(buckets)",
        )
    )
    duplicated_df = select(representatives_df.filter("copied"), "digest", b="doc_id")
    edges_df = select(signatures_df, "digest", a="doc_id").join(duplicated_df, "digest")
    return representatives_df, store(edges_df.filter("a != b").select("a", "b"))


def _find_candidate_buckets(
    representatives_df: DataFrame, store: Materializer
) -> DataFrame:
    """Return ``bucket``, its ``size``, ``doc_id`` and ``n_shingles`` for multi-document buckets."""
    members_df = select(
        representatives_df, "doc_id", "n_shingles", bucket="explode(buckets)"
    )
    shared_buckets_df = store(
        aggregate(members_df, ["bucket"], size="count(*)").filter("size > 1")
    )
    return store(members_df.join(broadcast_if_small(shared_buckets_df), "bucket"))


def _find_verified_edges(
    members_df: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return enough edges to connect every pair of similar documents that share a bucket."""
    first_pass_df = _build_neighbourhoods(
        select(members_df, "*", component="doc_id"), store
    )
    first_pass_edges_df = _compare(
        first_pass_df, sets, similarity, store, among_guests=False
    )

    components_df = connected_components(first_pass_edges_df, store).withColumnRenamed(
        "node", "doc_id"
    )
    labelled_df = members_df.join(components_df, "doc_id", "left")
    labelled_df = store(
        labelled_df.withColumn("component", coalesce("component", "doc_id"))
    )
    second_pass_df = _prune_candidates(
        _build_neighbourhoods(labelled_df, store), sets, similarity, store
    )
    return first_pass_edges_df.unionByName(
        _compare(second_pass_df, sets, similarity, store, among_guests=True)
    )


def _build_neighbourhoods(members_df: DataFrame, store: Materializer) -> DataFrame:
    """Merge multi-component buckets by ``host``, the best-connected component in each bucket.

    Members of the other components are flagged as ``guest``. Similar documents share many buckets,
    so merging lets them be compared once instead of once per band.
    """
    connectivity_df = store(aggregate(members_df, ["component"], reach="sum(size)"))
    buckets_df = aggregate(
        members_df.join(connectivity_df, "component"),
        ["bucket"],
        host="max(struct(reach, component)).component",
        mixed="min(component) < max(component)",
    )
    with_host_df = members_df.join(store(buckets_df.filter("mixed")), "bucket")
    columns = "host", "doc_id", "n_shingles", "component"
    return store(select(with_host_df, *columns, guest="component != host").distinct())


def _compute_block_counts(
    neighbours: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the number of guest blocks and host blocks for each ``host``."""

    def block_count_sql(predicate: str) -> str:
        doc_count = f"count_if({predicate})"
        shingle_count = f"sum(IF({predicate}, n_shingles, 0))"
        blocks_by_shingles = (
            f"least({doc_count}, ceil({shingle_count} / {similarity.block_shingles}))"
        )
        return f"greatest({blocks_by_shingles}, ceil({doc_count} / {similarity.block_documents}))"

    return aggregate(
        neighbours,
        ["host"],
        guest_blocks=block_count_sql("guest"),
        own_blocks=block_count_sql("NOT guest"),
    )


def _prune_candidates(
    neighbours: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Prune skewed neighbourhoods using an upper bound on similarity, without losing any edges.

    Boilerplate text puts many unrelated documents into one bucket, and comparing all pairs would
    be quadratic. A document can only match one in another component if enough of its shingles
    occur in other components, and those can be counted in linear time.
    """
    block_counts_df = _compute_block_counts(neighbours, similarity)
    skewed_hosts_df = store(
        block_counts_df.filter(f"guest_blocks >= {_SKEW_THRESHOLD_BLOCKS}").select(
            "host"
        )
    )
    if skewed_hosts_df.isEmpty():
        return neighbours
    skewed_df = neighbours.join(skewed_hosts_df, "host", "left_semi")
    skewed_docs_df = store(
        skewed_df.drop("host", "guest").distinct().join(sets, "doc_id")
    )
    shingles_df = select(
        skewed_docs_df,
        "doc_id",
        "component",
        size="bigint(size(shingles))",
        shingle="explode(shingles)",
    )
    shingle_flags_df = aggregate(
        shingles_df, ["shingle"], common="min(component) < max(component)"
    )
    common_shingles_df = broadcast_if_small(
        store(shingle_flags_df.filter("common").select("shingle"))
    )
    overlaps_df = aggregate(
        shingles_df.join(common_shingles_df, "shingle"),
        ["doc_id", "size"],
        shared="count(*)",
    )
    candidates_df = store(
        overlaps_df.filter(similarity.reached(col("shared"), col("size")))
    )
    unskewed_df = neighbours.join(skewed_hosts_df, "host", "left_anti")
    return store(
        unskewed_df.unionByName(skewed_df.join(candidates_df, "doc_id", "left_semi"))
    )


def _compare(
    neighbours: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
    among_guests: bool,
) -> DataFrame:
    """Find edges between components by comparing guests with host members and optionally each other.

    Each guest block is one row of the tile grid. The columns are the host's blocks, which have
    negative indices, and, if ``among_guests`` is set, the guest blocks up to the diagonal.
    """
    block_counts_df = _compute_block_counts(neighbours, similarity).filter(
        "guest_blocks > 0"
    )
    with_block_df = select(
        neighbours.join(store(block_counts_df), "host"),
        "*",
        block="""IF(guest, pmod(xxhash64(doc_id), guest_blocks),
                           pmod(xxhash64(doc_id), own_blocks) - own_blocks)""",
    )
    last_column, column_predicate = (
        ("block", "true") if among_guests else ("-1L", "NOT guest")
    )
    assignments_df = with_block_df.selectExpr(
        "host",
        "doc_id",
        "component",
        f"""inline(concat(
            IF(guest, transform(sequence(-own_blocks, {last_column}),
               other -> struct(block AS tile_row, other AS tile_column, true AS in_row)), array()),
            IF({column_predicate}, transform(sequence(greatest(block, 0), guest_blocks - 1),
               other -> struct(other AS tile_row, block AS tile_column, false AS in_row)), array())
        ))""",
    )
    tile_key = "host", "tile_row", "tile_column"
    partitioned_df = assignments_df.join(sets, "doc_id").repartition(
        compute_num_partitions(sets.sparkSession), *tile_key
    )
    tiles_df = aggregate(
        partitioned_df,
        tile_key,
        seats="collect_list(struct(in_row, component, shingles))",
    )
    verify = partial(_verify_tiles, similarity=similarity)
    return store(tiles_df.select("seats").mapInArrow(verify, "a long, b long"))


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        signatures = compute_signatures(
            shingle_sets, similarity.bands * similarity.band_rows
        )
        band_keys = compute_band_keys(signatures, similarity.bands)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "buckets": to_list_array(
                    band_keys.ravel(),
                    np.arange(len(shingle_sets) + 1) * similarity.bands,
                ),
            }
        )


def _compute_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = compute_shingle_sets(batch["text"], width)
        shingles = to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            sizes_to_offsets(list(map(len, shingle_sets))),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Emit only edges that merge two components, so there are fewer edges than tile entries."""
    for batch in batches:
        entries = batch["seats"].flatten()
        in_row = np.asarray(entries.field("in_row"))
        components = np.asarray(entries.field("component"))
        shingles, offsets = flatten_list_array(entries.field("shingles"))
        union_find, edges = UnionFind(), []
        for start, end in pairwise(
            sizes_to_offsets(batch["seats"].value_lengths()).tolist()
        ):
            tile_offsets = offsets[start : end + 1]
            tile = (
                shingles[tile_offsets[0] : tile_offsets[-1]],
                tile_offsets - tile_offsets[0],
                in_row[start:end],
            )
            for index, match_indices in _find_similar_pairs(*tile, similarity):
                src = int(components[start + index])
                matched_components = distinct(
                    components[start + match_indices]
                ).tolist()
                edges += [
                    (src, dst)
                    for dst in matched_components
                    if union_find.union(src, dst)
                ]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _find_similar_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    in_row: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each column entry in a tile with the row entries that meet the threshold."""
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    row_indices = np.flatnonzero(in_row)
    row_codes = codes[np.repeat(in_row, sizes)]
    row_offsets = sizes_to_offsets(sizes[row_indices])
    for index in np.flatnonzero(~in_row & (sizes > 0)):
        is_present = np.zeros(len(vocabulary), bool)
        is_present[codes[offsets[index] : offsets[index + 1]]] = True
        overlaps = np.diff(
            np.flatnonzero(is_present[row_codes]).searchsorted(row_offsets)
        )
        yield index, row_indices[
            similarity.reached(overlaps, sizes[index] + sizes[row_indices] - overlaps)
        ]

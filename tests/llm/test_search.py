"""Tests for MaxScore and inverted multi-index search against brute force."""

import math
import random

import numpy as np
import pytest

from slotcast.llm.batches import sizes_to_offsets
from slotcast.llm.max_score import MAX_SCORE, InvertedIndex, quantize, top_k
from slotcast.llm.multi_index import build_index, cells_by_distance, nearest_neighbours
from slotcast.llm.queries import (
    TOP_INNER_PRODUCTS_SQL,
    cosine_neighbours,
    top_inner_products,
)
from tests.llm.support import generate_rows, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_sorted_rows,
    run_sql,
    table,
)

DENSE_SCHEMA = "vec_id long, embedding array<double>"
SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>"
RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [math.inf, 1.0]),
]


def brute_force_top_k(
    score_fn, queries: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query in queries:
        scored = sorted(
            (-score_fn(query, row), row[0]) for row in rows if row[0] != query[0]
        )
        results += [
            (query[0], rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def inner_product(a: tuple, b: tuple) -> int:
    return sum(x * y for s, x in zip(*a[1:]) for t, y in zip(*b[1:]) if s == t)


def cosine_similarity(a: tuple, b: tuple) -> float:
    return math.sumprod(a[1], b[1]) / (math.hypot(*a[1]) * math.hypot(*b[1]))


def make_sparse_rows(count: int, min_weight: int, seed: int) -> list[tuple]:
    """Generate sparse vectors in which frequent terms have low weights, as with TF-IDF."""
    rng, rows = random.Random(seed), []
    for vec_id in range(count):
        terms = [int(40 * rng.random() ** 3) for _ in range(rng.randint(0, 8))]
        rows.append(
            (vec_id, terms, [rng.randint(min_weight, 1 + term) for term in terms])
        )
    return rows


@pytest.mark.parametrize("lowest", [0, -3, -60])
def test_max_score_is_exact_and_skips_postings(lowest):
    rows = make_sparse_rows(3000, lowest, 1)
    ids, terms, weights = zip(*rows)
    flat_arrays = (np.array(sum(lists, []), np.int64) for lists in (terms, weights))
    index = InvertedIndex(
        np.array(ids), *flat_arrays, sizes_to_offsets(list(map(len, terms)))
    )
    for query in rows[:40]:
        actual = index.search(
            query[0], *(np.array(values, np.int64) for values in query[1:]), 5
        )
        assert list(zip(*actual)) == [
            row[2:] for row in brute_force_top_k(inner_product, [query], rows, 5)
        ]
    total_postings = sum(
        term in row[1] for query in rows[:40] for term in query[1] for row in rows
    )
    assert lowest < 0 or index.postings_read < total_postings / 2


def test_sharded_top_k_matches_brute_force(spark):
    rows = make_sparse_rows(300, -3, 2)
    edge_case_rows = [
        rows[1],
        (None, [1], [9]),
        (400, None, None),
        (401, [1], [None]),
        (402, [1, 2], [9]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SPARSE_SCHEMA, rows + edge_case_rows)
    )
    result_df = top_k(
        vectors_df.filter("vec_id < 20 OR vec_id >= 400"), vectors_df, 7, shard_rows=50
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        inner_product, rows[:20], rows, 7
    )


def test_quantize_rounds_down_and_large_k_returns_all_candidates(spark):
    rows = [(0, [1.0, -0.0001]), (1, [0.5, 1.0]), (2, [-1.0]), (3, [])]
    vectors_df = quantize(table(spark, DENSE_SCHEMA, rows + INVALID_VECTORS))
    actual = collect_sorted_rows(
        top_k(vectors_df.filter("vec_id = 0 OR vec_id > 3"), vectors_df, 10)
    )
    assert actual == [
        (0, 1, 1, 1024 * 512 - 1024),
        (0, 2, 3, 0),
        (0, 3, 2, -1024 * 1024),
    ]


def test_large_weights_score_exactly_and_clamp_on_overflow(spark):
    large = 2.0**40
    rows = [
        (0, [large, large, 1.0]),
        (1, [large, -large, 1.0]),
        (2, [1e300]),
        (3, [-1e300]),
        (4, [1.0]),
    ]
    vectors_df = quantize(table(spark, DENSE_SCHEMA, rows))
    actual = collect_sorted_rows(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 10),
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [
        (1, 2, MAX_SCORE),
        (2, 4, 2**60),
        (3, 1, 2**20),
        (4, 3, -MAX_SCORE),
    ]


def test_inner_product_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.1")
    expected = run_sql(TOP_INNER_PRODUCTS_SQL, data_dir)
    assert_same_rows(top_inner_products(spark, data_dir), expected)


def test_cells_by_distance_yields_each_cell_once_in_order():
    first_distances = np.random.default_rng(0).random(7)
    second_distances = np.random.default_rng(1).random(5)
    expected = np.argsort(np.add.outer(first_distances, second_distances).ravel())
    assert (
        list(cells_by_distance(first_distances, second_distances)) == expected.tolist()
    )


def test_recall_holds_for_out_of_sample_queries(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 9))[np.arange(1200) % 20] + rng.normal(size=(1200, 9))
    rows = list(enumerate(points.tolist()))
    vectors_df = table(spark, DENSE_SCHEMA, rows)
    index = build_index(vectors_df, sample_size=500)
    queries_df = vectors_df.filter("vec_id < 200")
    result_df = nearest_neighbours(index, queries_df, 5, sample_size=50, shard_rows=300)
    ground_truth = {
        (row[0], row[2])
        for row in brute_force_top_k(cosine_similarity, rows[:200], rows, 5)
    }
    assert index.cell_sizes.sum() == len(rows)
    assert (
        0.9
        <= len(ground_truth & set(collect_sorted_rows(result_df, "query_id", "vec_id")))
        / len(ground_truth)
        < 1
    )


def test_edge_case_vectors_and_cell_of_duplicates(spark):
    rows = [(i, [3.0, 4.0]) for i in range(60)] + [(60, [4.0, 3.0]), (61, [-2.0, 0.5])]
    edge_case_rows = [
        rows[1],
        (None, [3.0, 4.0]),
        (94, [0.0, 0.0]),
        (95, []),
        (96, [3.0, 4.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, DENSE_SCHEMA, rows + edge_case_rows + INVALID_VECTORS)
    )
    actual = nearest_neighbours(
        build_index(vectors_df), vectors_df, 3, recall=1, shard_rows=16
    )
    actual, expected = collect_sorted_rows(actual, *RESULT_COLUMNS), brute_force_top_k(
        cosine_similarity, rows, rows, 3
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = table(spark, DENSE_SCHEMA, rows)
    assert nearest_neighbours(build_index(vectors_df), vectors_df, 5).isEmpty()
    assert top_k(quantize(vectors_df), quantize(vectors_df), 5).isEmpty()


def test_cosine_query_meets_recall_target_with_exact_scores(spark):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in generate_rows("embeddings", "sf0.1")
    ]
    ground_truth = brute_force_top_k(cosine_similarity, rows[::50], rows, 5)
    actual = collect_sorted_rows(cosine_neighbours(spark, get_data_dir("sf0.1")))
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert all(
        abs(score - cosine_similarity(rows[q], rows[v])) < 1e-14
        for q, _, v, score, _ in actual
    )
    recall = len(
        {row[::2] for row in ground_truth} & {(row[0], row[2]) for row in actual}
    ) / len(ground_truth)
    assert recall >= 0.95 and recall == pytest.approx(actual[0][4])

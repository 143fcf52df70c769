"""Tests that pivot search matches brute-force search exactly and prunes candidates where possible."""

import math

import numpy as np
from pyspark.sql.functions import lit

from panelcast.llm.pivot_search import (
    PivotTable,
    select_farthest_first_pivots,
    pivot_distances,
    quantize_vector,
    top_inner_products,
)
from panelcast.llm.queries import nearest_embeddings
from tests.llm.corpus import create_df
from tests.support import read_table_rows


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert sorted(nearest_embeddings(spark, sample_dir).collect()) == expected


def test_handles_ties_duplicates_and_invalid_vectors_across_blocks(spark):
    rng = np.random.default_rng(0)
    valid_vectors = dict(
        enumerate(rng.integers(-2, 3, (120, 3)).tolist() + [[1, 1, 1]] * 60, -50)
    )
    valid_vectors |= {
        200: [],
        201: [5],
        202: [1, 0, 0, 9],
        203: [2**30, -(2**30), 1],
        204: [2**30, -(2**30), 0],
    }
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf"), 1.0],
        [1e30],
        [3e9],
    ]
    rows = [
        (vec_id, list(map(float, vector))) for vec_id, vector in valid_vectors.items()
    ]
    rows += [
        *enumerate(invalid_vectors, 300),
        (None, [9.0, 9.0]),
        rows[0],
        (201, [6.0]),
    ]
    vectors = create_df(spark, rows, "vec_id long, embedding array<double>")
    vectors = vectors.withColumns(
        {"vector": quantize_vector("embedding", 1), "score": lit("other")}
    )
    result_df = top_inner_products(
        vectors, vectors, k=7, n_pivots=5, pivot_sample=20, block_sizes=(70, 15)
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        valid_vectors, valid_vectors, 7
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = create_df(
        spark, [(0, [1]), (1, [-2]), (2, [3])], "vec_id long, vector array<long>"
    )
    assert sorted(
        top_inner_products(vectors.filter("vec_id = 0"), vectors).collect()
    ) == [(0, 1, 2, 3), (0, 2, 1, -2)]


def test_bounds_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-500, 500, (40, 16)).repeat(100, axis=0) + rng.integers(
        -20, 20, (4000, 16)
    )
    distances = pivot_distances(
        vectors, select_farthest_first_pivots(vectors.astype(float), 32)
    )
    table = PivotTable(np.arange(4000), vectors, distances)
    for query_id in range(0, 4000, 400):
        _, scores = table.search(query_id, vectors[query_id], distances[query_id], 10)
        assert (
            scores.tolist()
            == sorted(np.delete(vectors @ vectors[query_id], query_id), reverse=True)[
                :10
            ]
        )
    assert table.evaluated < 0.25 * 10 * 4000

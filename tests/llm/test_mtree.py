"""Tests for M-tree search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm import mtree
from tests.llm.corpus import make_df
from tests.support import assert_rows

VECTOR_SCHEMA = "id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vector_id)
            for vector_id, vector in rows
            if vector_id != query_id
        )
        yield from (
            (query_id, rank, vector_id, -neg_score)
            for rank, (neg_score, vector_id) in enumerate(ranked[:k], 1)
        )


def test_search_across_trees_and_blocks_handles_ties_duplicates_and_mixed_lengths(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-4, 5, (400, 4)) * rng.choice([1, 1, 30], (400, 1))
    ).tolist()
    rows = list(
        enumerate(
            [
                *vectors,
                *[[90, 90, 90, 90]] * 200,
                [],
                [7],
                [0, 0, 0, 0, 0, 9],
                [10**9, -(10**9)],
            ],
            -50,
        )
    )
    queries = rows[::9] + rows[-4:-1]
    index_df = mtree.build_index(
        make_df(spark, rows, VECTOR_SCHEMA), tree_rows=150, page_rows=4
    )
    assert_rows(
        mtree.search(
            index_df, make_df(spark, queries, VECTOR_SCHEMA), 5, block_rows=30
        ),
        list(brute_force_top_k(rows, queries, 5)),
    )


def test_stored_bounds_prune_most_dot_products_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids.repeat(100, axis=0) + rng.normal(scale=8, size=(4000, 16))
    ).astype(np.int64)
    tree = mtree.MTree(
        mtree.build_index(
            make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
        ).toArrow()
    )
    _, scores = tree.best_first(vectors[::40], 5)
    assert np.array_equal(scores, -np.sort(-vectors[::40] @ vectors.T)[:, :5])
    assert tree.n_products < 0.2 * 100 * 4000


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 0.0],
        [1e15, 0.0],
    ]
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_df(
        spark, [*rows, *enumerate(invalid_vectors, 3)], "id long, vector array<float>"
    )
    vectors_df = vectors_df.withColumns(
        {
            "vector": mtree.quantize("vector", 256),
            "tree": F.lit("oak"),
            "score": F.lit(0),
        }
    )
    assert_rows(
        mtree.search(mtree.build_index(vectors_df), vectors_df, 5),
        [(1, 1, 2, 127 * 256), (2, 1, 1, 127 * 256)],
    )


def test_handles_empty_index_or_queries(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    non_empty_df = make_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert mtree.search(mtree.build_index(empty_df), non_empty_df, 5).isEmpty()
    assert mtree.search(mtree.build_index(non_empty_df), empty_df, 5).isEmpty()

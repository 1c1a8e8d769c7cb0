"""Tests for nearest neighbour search against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns
from tests.samples import INF, NAN, table
from txnrisk.llm import queries
from txnrisk.llm.collision_index import CollisionIndex
from txnrisk.llm.neighbours import exact_neighbours, measure_recall, nearest_neighbours


def embeddings(spark, rows):
    return table(spark, "vec_id long, embedding array<double>", rows)


def brute_force_neighbours(rows: list[tuple[int, list[float]]], k: int) -> list[tuple]:
    ids, matrix = map(np.array, zip(*rows))
    neighbours = []
    for query_id, query in zip(ids.tolist(), matrix):
        if query_id % 20 == 0:
            ranked = sorted(
                (-float(vector @ query), i)
                for i, vector in zip(ids.tolist(), matrix)
                if i != query_id
            )
            neighbours += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:k], 1)
            ]
    return neighbours


def test_query_meets_recall_target_with_exact_scores(spark, medium_dir):
    rows = collect_rows(
        queries.read_table(spark, medium_dir, "embeddings").select(
            "vec_id", "embedding"
        )
    )
    exact = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(rows, 20)
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.embedding_neighbours(spark, medium_dir).collect()
    }
    hits = actual.keys() & exact.keys()
    assert len(actual) == len(exact) and len(hits) >= 0.95 * len(exact)
    assert all(actual[pair] == pytest.approx(exact[pair], rel=1e-12) for pair in hits)


def test_meets_recall_target_across_vector_norms_and_block_sizes(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (rng.normal(size=(1000, 12)) * rng.lognormal(size=(1000, 1))).tolist()
        )
    )
    vectors = embeddings(spark, rows)
    query_vectors = vectors.where("vec_id % 20 = 0")
    exact = exact_neighbours(vectors, query_vectors, 5)
    assert_same_rows(collect_rows(exact), brute_force_neighbours(rows, 5))
    for block_vectors in (30, 1000):
        assert (
            measure_recall(
                nearest_neighbours(
                    vectors, query_vectors, 5, block_vectors=block_vectors
                ),
                exact,
            )
            >= 0.9
        )


def test_index_verifies_few_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + 0.2 * rng.normal(
        size=(4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, 192, 0.95, 1)
    (rows,) = index.search(vectors[:1], 10, np.ones((1, 4000), bool))
    assert (
        set(np.argsort(-vectors @ vectors[0])[:10]) == set(rows)
        and index.n_verified < 200
    )


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vectors = embeddings(spark, [(n, [0.1, 0.7, 0.3]) for n in range(300)])
    neighbours = nearest_neighbours(
        vectors, vectors.where("vec_id = 1"), 3, block_vectors=64
    )
    assert sorted(collect_rows(neighbours.select("rank", "vec_id"))) == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [INF, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        *[(1, [-2.0, 0.0])] * 2,
        (2, [3.0, 1.0]),
        (2, [4.0, 1.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "score",
        "rank",
        "length",
    )
    neighbours = nearest_neighbours(vectors, vectors.where("vec_id NOT IN (1, 2)"))
    assert sorted(collect_rows(neighbours)) == [(0, 1, 2, 3.0), (0, 2, 1, -2.0)]


def test_empty_input_returns_no_neighbours(spark):
    single_row_df = embeddings(spark, [(0, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(single_row_df, empty_df).isEmpty()
    )

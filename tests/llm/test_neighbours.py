"""Test vantage-point tree nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.builders import create_df, collect_sorted_rows
from tripledger.llm import queries
from tripledger.llm.neighbours import build_index, nearest_neighbours, recall
from tripledger.llm.vantage_tree import TreeSearch, build_tree

VECTORS_SCHEMA = "vec_id long, embedding array<double>, shard string, score string"
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def create_vectors_df(spark, rows):
    return create_df(spark, VECTORS_SCHEMA, ((*row, "extra", "extra") for row in rows))


def brute_force_neighbours(rows, k, query_modulus):
    ids, matrix = (np.array(column) for column in zip(*sorted(rows)))
    neighbours = []
    for query_id, query in zip(
        ids[ids % query_modulus == 0], matrix[ids % query_modulus == 0]
    ):
        scores = (matrix * query).cumsum(axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def test_search_without_relaxation_is_exact_with_varying_norms_and_ties(spark):
    rng = np.random.default_rng(13)
    matrix = rng.normal(size=(3_000, 3)) * rng.uniform(0.1, 3, (3_000, 1))
    matrix[::3] = [4.1, -3.3, 2.7]
    rows = list(zip(rng.permutation(3_000).tolist(), matrix.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(vectors_df, shard_numbers=900)
    neighbours_df = nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 7, relaxation=1, block_numbers=600
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(rows, 7, 20)
    assert max(count for _, count in index.groupBy("shard").count().collect()) < 400


def test_relaxation_prunes_more_and_stays_within_approximation_bound():
    points = np.random.default_rng(14).normal(size=(20_200, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    query_vectors, points = points[:200], points[200:]
    order, radii = build_tree(points)
    exact, relaxed = (
        TreeSearch(order, points[order], radii, query_vectors, 10, relaxation)
        for relaxation in (1, 1.5)
    )

    assert exact.scores == pytest.approx(-np.sort(-query_vectors @ points.T)[:, :10])
    assert relaxed.compared < exact.compared < 0.25 * 200 * 20_000
    assert (
        np.sqrt(2 - 2 * relaxed.scores) <= 1.5 * np.sqrt(2 - 2 * exact.scores) + 1e-6
    ).all()
    assert (
        np.mean([np.isin(a, b).mean() for a, b in zip(exact.places, relaxed.places)])
        > 0.9
    )


def measure_recall(query_vectors, points, relaxation):
    order, radii = build_tree(points)
    search = TreeSearch(order, points[order], radii, query_vectors, 10, relaxation)
    expected = np.argsort(-query_vectors @ points.T)[:, :10]
    return np.mean(
        [np.isin(*pair).mean() for pair in zip(expected, order[search.places])]
    )


@pytest.mark.parametrize("width", [5, 64])
@pytest.mark.parametrize(("spread", "longest"), [(0, 3), (0, 100), (0.5, 1), (1, 1)])
def test_recall_holds_when_vector_norms_vary(width, spread, longest):
    rng = np.random.default_rng(19)
    points = rng.normal(size=(5_000, width)) * rng.lognormal(0, spread, (5_000, 1))
    points[0] *= longest
    assert measure_recall(rng.normal(size=(100, width)), points, 1.5) >= 0.95


def test_recall_holds_for_out_of_distribution_queries():
    rng = np.random.default_rng(20)
    points = rng.normal(size=64) + 0.1 * rng.normal(size=(5_000, 64))
    assert measure_recall(rng.normal(size=(100, 64)), points, 1.5) >= 0.95


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_search_is_exact_when_squared_norms_overflow_or_underflow(scale):
    query_vectors, points = np.split(
        np.random.default_rng(21).normal(size=(520, 4)), [20]
    )
    assert measure_recall(query_vectors / scale, points * scale, 1) == 1


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0, 5.0]),
        (None, [1.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10)]
    )
    index = build_index(vectors_df)
    neighbours_df = nearest_neighbours(index, vectors_df.filter("vec_id != 3"), 20)
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, -3.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -3.0),
    ]
    assert nearest_neighbours(index, vectors_df.limit(0), 20).collect() == []
    assert (
        nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df, 20).collect()
        == []
    )


def test_query_meets_target_recall(spark, sample_data):
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_data, "embeddings"), "vec_id", "embedding"
    )
    expected_df = create_df(
        spark, NEIGHBOURS_SCHEMA, brute_force_neighbours(rows, 20, 20)
    )
    assert recall(queries.embedding_neighbours(spark, sample_data), expected_df) >= 0.99
    assert recall(expected_df.filter("rank <= 5"), expected_df) == 0.25

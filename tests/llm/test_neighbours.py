"""Test nearest-neighbour search: the kd-tree, early termination and recall against brute force."""

from __future__ import annotations

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import neighbours, queries
from larder.llm.kdtree import IndexedPoints, KdTree
from larder.llm.neighbours import build_index, chi_square_quantile, search_index
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import read_stored_rows, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], vectors[ids % query_stride == 0]
    ):
        distances = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        ranked_indices = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id]
        results += [
            (query_id, rank + 1, ids[i], distances[i])
            for rank, i in enumerate(ranked_indices[:k])
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved, asserting that their distances match."""
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    hits = [row for row in expected if (row[0], row[2]) in scores]
    assert len(actual) == len(scores) == len(expected)
    assert all(
        math.isclose(scores[row[0], row[2]], row[3], rel_tol=1e-12) for row in hits
    )
    return len(hits) / len(expected)


def search_neighbours(
    spark, rows: list[tuple], query_stride: int, k: int, **options
) -> list[tuple]:
    vectors = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    index = build_index(vectors, **options)
    return collect_rows(
        search_index(index, vectors.filter(f"vec_id % {query_stride} = 0"), k)
    )


@pytest.mark.parametrize(
    "probability, degrees, tabled",
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 12, 26.217)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("reach", [0.0, 0.6, math.inf])
def test_kdtree_returns_all_points_within_radius_nearest_first(reach):
    points = np.random.default_rng(1).standard_normal((3000, 3)).round(1)
    batches = list(IndexedPoints(points).nearest_first(points[0], reach))
    indices, distances = map(np.concatenate, zip(*batches))
    expected = np.einsum("ij,ij->i", points - points[0], points - points[0])
    assert sorted(indices) == np.flatnonzero(expected <= reach).tolist()
    assert (np.diff(distances) >= 0).all() and (distances == expected[indices]).all()


def test_kdtree_prunes_distant_leaves():
    points = np.random.default_rng(2).random((4096, 2))
    _, leaves, _ = KdTree.fit(points, 256).leaves_within(points[:1], np.array([0.001]))
    assert 1 <= len(leaves) <= 9


def test_early_termination_skips_most_vectors_in_clustered_data(monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((100, 32)).repeat(50, axis=0) * 5 + rng.random(
        (5000, 32)
    )
    entries = pa.table({"vec_id": np.arange(5000), "embedding": points.tolist()})
    probe = pa.table(
        {"query_id": [0], "embedding": points[:1].tolist(), "radius": [math.inf]}
    )
    monkeypatch.setattr(
        neighbours, "squared_distances", Mock(wraps=neighbours.squared_distances)
    )

    projection = rng.standard_normal((32, 12))
    quantile = chi_square_quantile(0.97, 12)
    actual = neighbours._search_tile(entries, probe, projection, 5, quantile)
    assert len(actual) == 5 and max(actual["vec_id"].to_pylist()) < 50
    assert (
        sum(len(call.args[1]) for call in neighbours.squared_distances.call_args_list)
        < 500
    )


def test_recall_on_full_table(spark, large_dir):
    expected = brute_force_neighbours(
        read_stored_rows(large_dir, "embeddings", "vec_id", "embedding"), 100, 10
    )
    actual = collect_rows(queries.nearest_neighbours(spark, large_dir))
    assert recall(actual, expected) >= 0.95
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))


def test_recall_across_many_cells_with_duplicate_vectors(spark, many_partitions):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((30, 24))[rng.integers(30, size=1800)] * 3
    points += rng.standard_normal(points.shape)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    actual = search_neighbours(spark, rows, 20, 5, cell_rows=60)
    expected = brute_force_neighbours(rows, 20, 5)
    assert recall(actual, expected) >= 0.95
    assert [row[2:] for row in actual if row[0] == 60] == [
        (n, 0.0) for n in (0, 3, 6, 9, 12)
    ]


def test_neighbours_have_same_dimension_as_query(spark):
    rng = np.random.default_rng(5)
    dims = [3, 8, 8] * 200 + [20] * 3 + [1] * 20
    rows = [(n, rng.standard_normal(dim).tolist()) for n, dim in enumerate(dims)]
    actual = search_neighbours(spark, rows, 10, 5, cell_rows=60)
    assert {row[0] for row in actual} == set(range(0, len(rows), 10))
    assert all(dims[query_id] == dims[vec_id] for query_id, _, vec_id, _ in actual)
    for dim in set(dims):
        expected = brute_force_neighbours(
            [row for row in rows if len(row[1]) == dim], 10, 5
        )
        assert recall([row for row in actual if dims[row[0]] == dim], expected) >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (1, [0.0, -1.0]),
        (-2, [1e30, 1e-30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [*valid_rows, *zip(range(10, 99, 2), invalid_vectors), (None, [1.0, 0.1])]
    assert_same_rows(
        search_neighbours(spark, rows, 2, 10), brute_force_neighbours(valid_rows, 2, 10)
    )


def test_deduplicates_queries_but_not_candidates(spark):
    rows = [(0, [1.0]), (1, [3.0])] * 2
    assert search_neighbours(spark, rows, 2, 10) == [(0, 1, 1, 2.0), (0, 2, 1, 2.0)]

"""The partitioned nearest-neighbour search exactly matches a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from afterward.operators import neighbors
from afterward.operators.kd_tree import NeighborIndex
from afterward.sources.tables import create_small_dataframe
from tests.support import assert_same_rows


def squared_distances(queries, points):
    return ((queries[:, None, :] - points[None, :, :]) ** 2).sum(axis=-1)


def make_points_df(spark, matrix):
    return create_small_dataframe(
        spark, enumerate(matrix.tolist()), "id bigint, point array<double>"
    )


@settings(database=None, deadline=None, max_examples=40)
@given(
    seed=st.integers(0, 999),
    size=st.integers(1, 700),
    width=st.integers(1, 5),
    spread=st.sampled_from([1, 3, 500]),
)
def test_index_matches_brute_force_including_ties(seed, size, width, spread):
    points, queries = (
        np.random.default_rng(seed)
        .integers(spread, size=(2, size, width))
        .astype(float)
    )
    _, actual, _ = NeighborIndex(points, 6).search(queries, np.full(size, np.inf))
    expected = squared_distances(queries, points).argsort(axis=1, kind="stable")[:, :6]
    np.testing.assert_array_equal(actual.reshape(expected.shape), expected)


@pytest.mark.parametrize(
    "max_cells", [neighbors.MAX_CELLS, 9], ids=["whole cells", "cells in tiles"]
)
def test_neighbors_are_exact_and_independent_of_cell_partitioning(
    spark, monkeypatch, max_cells
):
    matrix = np.random.default_rng(0).normal(size=(1500, 4)).round(1) + 0.0
    matrix[:500] = 0.5
    matrix[-3:] *= 1000
    points = make_points_df(spark, matrix)
    is_query = F.col("id") % 3 != 1
    few_cells_result = neighbors.find_nearest_neighbors(points, 4, 5, is_query)
    monkeypatch.setattr(neighbors, "POINTS_PER_CELL", 40)
    monkeypatch.setattr(neighbors, "MAX_CELLS", max_cells)
    actual = neighbors.find_nearest_neighbors(
        points.repartition(3), 4, 5, is_query
    ).toArrow()

    assert_same_rows(actual, few_cells_result)
    assert actual.num_rows == 1000
    distances = squared_distances(matrix, matrix)
    np.fill_diagonal(distances, np.inf)
    for row in actual.to_pylist():
        assert len(set(row["neighbors"])) == 5
        np.testing.assert_allclose(
            distances[row["id"], row["neighbors"]], np.sort(distances[row["id"]])[:5]
        )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], {}), ([0], {0: []}), ([0, 1, 5], {0: [1, 2], 1: [0, 2], 2: [1, 0]})],
)
def test_fewer_points_than_neighbors(spark, values, expected):
    points = make_points_df(spark, np.array(values, float).reshape(-1, 1))
    assert (
        dict(
            neighbors.find_nearest_neighbors(points, 1, 5)
            .select("id", "neighbors")
            .collect()
        )
        == expected
    )

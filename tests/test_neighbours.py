"""Tests for nearest-neighbour search pruning against brute-force distances."""

import numpy as np
import pytest

from fitloom.functions import arrays
from fitloom.operators import neighbours


@pytest.mark.parametrize("offset", [0, 1e9])
def test_radius_search_includes_pairs_on_the_boundary(offset):
    left, right = np.random.default_rng(0).integers(0, 4, (2, 200, 6)) / 10 + offset
    exact_distances = arrays.euclidean_distances(left, right)
    radii = np.concatenate([[0, np.inf], np.sort(exact_distances, axis=1)[2:, 5]])
    rows, columns, distances = arrays.find_pairs_within_radius(left, right, radii)
    assert np.array_equal(
        [rows, columns], np.nonzero(exact_distances <= radii[:, None])
    )
    assert np.array_equal(distances, exact_distances[rows, columns])


def test_search_visits_every_region_with_a_point_within_radius():
    points = np.random.default_rng(1).normal(size=(900, 3)).round(1)
    partitioner = neighbours._Cuts.fit(points[:300], 256)
    exact_distances = arrays.euclidean_distances(points, points)
    radii = np.concatenate([[0, np.inf], np.sort(exact_distances, axis=1)[2:, 40]])
    rows, columns = np.nonzero(exact_distances <= radii[:, None])
    assert set(zip(rows, partitioner.homes(points)[columns])) <= set(
        zip(*partitioner.within(points, radii * (1 + 1e-9)))
    )


def test_search_prunes_diagonal_region_outside_radius():
    partitioner = neighbours._Cuts.fit(
        np.array([[-2.0, -1], [-2, 1], [2, -1], [2, 1]]), 4
    )
    assert sorted(partitioner.within(np.array([[-1.0, -1]]), np.array([1.2]))[1]) == [
        0,
        1,
        2,
    ]

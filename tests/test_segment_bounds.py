"""Tests for the segment-based lower bounds that prune the exact DTW search within a sector."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sigmatide.kernels.segment_bounds import Segments, find_segment_starts
from tests import brute_force
from tests.support import to_pandas

values = st.floats(-5, 5, allow_subnormal=False) | st.sampled_from([0.0, 1.0])
short_series = st.lists(values, min_size=1, max_size=14).map(np.array)


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(st.lists(short_series, min_size=2, max_size=4))
def test_segment_bounds_never_exceed_dtw_distance(series):
    left_indices, right_indices = np.array(
        list(product(range(len(series)), repeat=2))
    ).T
    distances = [
        brute_force.dtw_distance(series[i], series[j])
        for i, j in zip(left_indices, right_indices)
    ]
    for level in Segments.of(series, (1, 2, 5, 20)):
        assert (level.bounds(left_indices, right_indices) <= distances).all()


def test_segments_start_at_change_points():
    assert sorted(find_segment_starts(np.repeat([0.0, 5, 1, 9], [3, 10, 2, 6]), 4)) == [
        0,
        3,
        13,
        15,
    ]


def test_bounds_depend_on_segment_order():
    rising = np.repeat([0.0, 1], 10)
    falling = np.repeat([1.0, 0], 10)
    coarse_bounds, fine_bounds = (
        level.bounds(np.array([0]), np.array([1]))
        for level in Segments.of([rising, falling], (1, 2))
    )
    assert (
        coarse_bounds[0],
        fine_bounds[0],
        brute_force.dtw_distance(rising, falling),
    ) == pytest.approx((0, 19, 20))


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(st.lists(short_series, min_size=2, max_size=4))
def test_single_precision_bounds_never_exceed_dtw_distance(series):
    left_indices, right_indices = np.array(
        list(product(range(len(series)), repeat=2))
    ).T
    distances = [
        brute_force.dtw_distance(series[i], series[j])
        for i, j in zip(left_indices, right_indices)
    ]
    for level in Segments.of(series, (1, 2, 5, 20)):
        assert (
            level.in_single_precision().bounds(left_indices, right_indices) <= distances
        ).all()

"""Test representative-based linkage against exact linkage and synthetic clusters."""

import numpy as np
import pandas as pd
import pytest

from sigmatide.operators.representatives import (
    assign_to_segments,
    segment_by_representatives,
)
from tests import brute_force
from tests.support import assert_same_rows, session_settings, to_pandas
from tests.test_clustering import make_random_shapes, make_shapes_df


def make_shape_families(cluster_sizes: list[int], seed: int = 0) -> dict:
    """Generate randomly shifted pulses with one amplitude per cluster. A ticker's first letter is its cluster."""
    rng = np.random.default_rng(seed)
    pulse = np.repeat([3.0, 0.0], [4, 16])
    return {
        f"{'ABCD'[cluster_id]}{member:04}": np.roll(
            cluster_id * pulse, rng.integers(1, 15)
        )
        + rng.random(20) / 20
        for cluster_id, size in enumerate(cluster_sizes)
        for member in range(size)
    }


def test_linkage_and_silhouettes_are_exact_with_enough_representatives(spark):
    shapes = make_random_shapes(45)
    distances = brute_force.distance_matrix(shapes)
    expected = []
    for k in range(2, 7):
        labels = brute_force.average_linkage(distances, k)
        expected += [
            (k, *row)
            for row in zip(
                labels.index, labels, brute_force.silhouette_scores(distances, labels)
            )
        ]
    result_df = segment_by_representatives(
        make_shapes_df(spark, shapes), 6, count=47
    ).labels
    assert_same_rows(to_pandas(result_df.drop("representative")), expected, "k ticker")


def test_few_representatives_recover_small_cluster_despite_many_duplicates(spark):
    shapes = make_shape_families([0, 900, 600, 20]) | {
        f"A{member:04}": np.zeros(20) for member in range(1000)
    }
    segmentation = segment_by_representatives(
        make_shapes_df(spark, shapes), 6, count=24
    )
    labels = to_pandas(segmentation.labels).query("k == 4")
    assert labels["cluster_id"].tolist() == [
        "ABCD".index(ticker[0]) for ticker in labels["ticker"]
    ]
    assert len(labels) == len(shapes) and labels["silhouette"].min() > 0.5

    new_labels = to_pandas(
        assign_to_segments(
            make_shapes_df(spark, make_shape_families([3] * 4, seed=1)),
            segmentation.representatives,
        )
    )
    assert (
        new_labels.query("k == 4").sort_values("ticker")["cluster_id"].tolist()
        == np.repeat(range(4), 3).tolist()
    )


def test_labels_do_not_depend_on_partitioning(spark):
    results = []
    for num_partitions in (2, 7):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            shapes_df = make_shapes_df(spark, make_random_shapes(200)).repartition(
                num_partitions
            )
            results.append(
                to_pandas(segment_by_representatives(shapes_df, 5, count=15).labels)
            )
    assert_same_rows(*results, "k ticker")


@pytest.mark.parametrize("shapes", [{}, {"A": [1]}, {"A": [1], "B": [2], "C": [1]}])
def test_segmentation_is_empty_with_fewer_than_three_distinct_shapes(spark, shapes):
    segmentation = segment_by_representatives(make_shapes_df(spark, shapes), 5)
    assert segmentation.labels.isEmpty()
    assert assign_to_segments(
        make_shapes_df(spark, {"D": [3]}), segmentation.representatives
    ).isEmpty()


@pytest.mark.parametrize("settings", [(1, 10), (5, 2), (5, 5000)])
def test_invalid_settings_raise_value_error(spark, settings):
    with pytest.raises(ValueError):
        segment_by_representatives(make_shapes_df(spark, {"A": [0]}), *settings)

"""Tests for divisive clustering: nested levels, correct 2-means splits and independence from partitioning."""

import numpy as np
import pandas as pd
import pytest

from sigmatide.operators import hierarchy
from sigmatide.operators.hierarchy import bisect_shapes
from tests.support import to_pandas
from tests.test_clustering import make_shapes_df


def make_synthetic_clusters() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    time = np.linspace(0, 6, 50)
    patterns = [
        3 * sin_sign * np.sin(time) + cos_sign * np.cos(3 * time)
        for sin_sign in (1, -1)
        for cos_sign in (1, -1)
    ]
    return {
        f"T{index:03d}": patterns[index % 4] + rng.normal(0, 0.2, 50)
        for index in range(200)
    }


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    shapes_df = make_shapes_df(spark, make_synthetic_clusters())
    baseline, repartitioned = (
        sorted(bisect_shapes(shapes_df.repartition(n), 5).labels().collect())
        for n in (1, 7)
    )
    assert baseline == repartitioned
    assert [row.cluster_id for row in baseline if row.k == 2] == [0, 0, 1, 1] * 50
    assert [row.cluster_id for row in baseline if row.k == 4] == [0, 1, 2, 3] * 50


def test_bisection_stops_at_distinct_shape_count_and_breaks_ties_by_lowest_cluster_id(
    spark,
):
    shapes = {
        "A": [10],
        "B": [12],
        "C": [0],
        "D": [0, 0],
        "E": [2],
        "F": [2],
        "G": [10],
        "H": [12],
    }
    labels = to_pandas(
        bisect_shapes(make_shapes_df(spark, shapes)).labels()
    ).sort_values("ticker")
    levels = labels.groupby("k")["cluster_id"].agg(lambda ids: "".join(map(str, ids)))
    assert levels.to_dict() == {
        1: "00000000",
        2: "00111100",
        3: "01222201",
        4: "01223301",
    }


def test_distances_use_final_centroids_when_iteration_limit_is_reached(
    spark, monkeypatch
):
    monkeypatch.setattr(hierarchy, "MAX_SPLIT_STEPS", 1)
    shapes = {"A": [0], "B": [0], "C": [0], "D": [4], "E": [12]}
    labels_df = bisect_shapes(make_shapes_df(spark, shapes), 2).labels().where("k = 2")
    assert [(row.cluster_id, row.distance) for row in sorted(labels_df.collect())] == [
        (0, 0)
    ] * 3 + [(1, 4)] * 2

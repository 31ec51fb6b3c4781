"""Test distances, nearest neighbours and clusters against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from sigmatide.plans import requests
from sigmatide.runtime import spill
from tests import brute_force
from tests.support import (
    assert_same_rows,
    histories,
    read_input_rows,
    read_output_table,
    to_pandas,
)


def make_shapes_df(spark, shapes: dict):
    rows = [
        ("market", ticker, list(map(float, shape))) for ticker, shape in shapes.items()
    ]
    return spark.createDataFrame(
        rows, "scope string, ticker string, shape array<double>"
    )


def make_random_shapes(count: int) -> dict:
    """Generate short random shapes, a third of them flat, plus two outliers that are nearest to each other."""
    rng = np.random.default_rng(count)
    shapes = {
        f"T{index:03}": np.cumsum(rng.normal(size=rng.integers(1, 25)))
        * bool(index % 3)
        for index in range(count)
    }
    return shapes | {"FAR-1": [900.0], "FAR-2": [1500.0]}


def reference_nearest_neighbours(distances: pd.DataFrame, k: int = 5) -> list[tuple]:
    return [
        (ticker, rank, neighbour, distance)
        for ticker in distances.index
        for rank, (neighbour, distance) in enumerate(
            distances[ticker].drop(ticker).sort_values(kind="stable")[:k].items(), 1
        )
    ]


def assert_numbered_by_smallest_ticker(labels: pd.Series, num_clusters: int):
    assert labels.sort_index().drop_duplicates().tolist() == list(range(num_clusters))


def test_clusters_each_request_over_its_date_range(run, market):
    expected = []
    for request in read_input_rows(market, "analysis_requests"):
        shapes = {}
        for ticker in set(request["tickers"]) & set(histories(market)):
            bars = histories(market)[ticker]
            closes = bars["close_price"][
                bars["bar_date"].between(
                    request["start_date"], request["end_date"], "left"
                )
            ]
            if len(volatility := brute_force.realized_volatility(closes).dropna()):
                shapes[ticker] = brute_force.standardise(volatility)
        if len(shapes) > 1:
            labels = brute_force.average_linkage(
                brute_force.distance_matrix(shapes), request["n_clusters"]
            )
            expected += [
                (request["request_id"], *assignment) for assignment in labels.items()
            ]
    assert_same_rows(
        run(requests.request_clusters, market), expected, "request_id ticker"
    )


def distances_to_centroids(series: dict, labels: pd.Series) -> pd.DataFrame:
    """Return the Euclidean distance from each standardised, zero-padded series to each cluster centroid."""
    shapes = {
        ticker: pd.Series(brute_force.standardise(values))
        for ticker, values in series.items()
    }
    points = pd.DataFrame(shapes).T.fillna(0).sort_index()
    centroids = points.groupby(labels).mean().to_numpy()
    return pd.DataFrame(
        np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2), points.index
    )


def test_clustering_report_uses_requested_method(spark, run, market, tmp_path):
    report = to_pandas(requests.request_clustering_report(spark, market, tmp_path))
    linkage = run(requests.request_clusters, market)
    unclustered = read_output_table(spark, tmp_path, "unclustered_requests")
    methods = {
        row["request_id"]: row["clustering_method"]
        for row in read_input_rows(market, "request_options")
    }
    requests_by_id = {
        row["request_id"]: row for row in read_input_rows(market, "analysis_requests")
    }
    assert (
        set(report["request_id"])
        == set(linkage["request_id"])
        == set(requests_by_id) - set(unclustered["request_id"])
    )
    for request_id, linkage_rows in linkage.groupby("request_id"):
        request = requests_by_id[request_id]
        clusters = report[report["request_id"] == request_id].sort_values("cluster_id")
        series, labels = {}, linkage_rows.set_index("ticker")[
            "cluster_id"
        ].sort_index().astype(int)
        for ticker in labels.index:
            bars = histories(market)[ticker]
            closes = bars["close_price"][
                bars["bar_date"].between(
                    request["start_date"], request["end_date"], "left"
                )
            ]
            series[ticker] = brute_force.realized_volatility(closes).dropna()
        if methods.get(request_id) == "kmeans":
            member_strings = (", " + clusters["members"] + ", ").tolist()
            labels[:] = [
                [f", {ticker}, " in members for members in member_strings].index(True)
                for ticker in labels.index
            ]
            assert (
                labels.tolist()
                == distances_to_centroids(series, labels).idxmin(axis=1).tolist()
            )
            distinct_shapes = {
                tuple(np.trim_zeros(brute_force.standardise(values), "b"))
                for values in series.values()
            }
            assert_numbered_by_smallest_ticker(
                labels, min(request["n_clusters"], len(distinct_shapes))
            )
        cluster_tickers = [members.index for _, members in labels.groupby(labels)]
        assert clusters["members"].tolist() == [
            ", ".join(tickers) for tickers in cluster_tickers
        ]
        medians = [
            pd.concat(series[ticker] for ticker in tickers).median()
            for tickers in cluster_tickers
        ]
        assert clusters["median_volatility"].tolist() == pytest.approx(medians)


def assert_neighbour_recall(result: pd.DataFrame, distances: pd.DataFrame):
    assert set(result["ticker"]) == set(distances.index)
    hits = []
    for ticker, neighbours in result.sort_values("place").groupby("ticker"):
        exact_distances = distances[ticker].drop(ticker)
        assert neighbours["place"].tolist() == [1, 2, 3, 4, 5]
        assert (
            neighbours["similar_ticker"].is_unique
            and neighbours["distance"].is_monotonic_increasing
        )
        assert neighbours["distance"].tolist() == pytest.approx(
            exact_distances[neighbours["similar_ticker"]].tolist()
        )
        hits += (
            neighbours["distance"] <= exact_distances.nsmallest(5).max() + 1e-9
        ).tolist()
    assert np.mean(hits) >= 0.9


def assert_cohesive(labels: pd.Series, distances: pd.DataFrame):
    assert_numbered_by_smallest_ticker(labels, 3)
    i, j = np.triu_indices(len(distances), 1)
    pair_dists = distances.to_numpy()[i, j]
    cluster_ids = labels[distances.index].to_numpy()
    affinity = np.exp(-pair_dists / np.median(pair_dists[pair_dists > 0]))
    same_cluster = cluster_ids[i] == cluster_ids[j]
    assert affinity[same_cluster].mean() >= 1.15 * affinity[~same_cluster].mean()

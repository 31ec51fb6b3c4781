"""Test that series partitioned across tasks give the same results as unpartitioned series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sigmatide.operators.joins import join_in_shards, join_statistics
from sigmatide.operators.long_series import (
    Blocks,
    exact_percentiles,
    add_global_row_index,
)
from sigmatide.operators.trades import extreme_return_statistics, trade_volatility
from sigmatide.plans import trades, trades_sql
from sigmatide.sources.market import read_table
from tests.support import assert_same_rows, query, session_settings, to_pandas


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Prevent AQE from coalescing the small test tables into a single partition."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_global_row_index_is_ordered_across_partitions(spark):
    df = spark.range(1000).select(
        (F.col("id") % 3 == 0).alias("hot"), F.hash("id").alias("value")
    )
    indexed_df, row_count = add_global_row_index(df, ["hot", "value"])
    assert row_count == 1000
    assert to_pandas(indexed_df).sort_values(["hot", "value"])[
        "position"
    ].tolist() == list(range(1000))


def test_skewed_ticker_with_identical_timestamps_is_split_evenly(spark):
    df = spark.range(10_000).select(
        F.lit("HOT").alias("ticker"), F.lit(0).alias("time"), "id"
    )
    blocks = Blocks.of(df, ["ticker"], ["time", "id"], overlap=5, min_size=1)
    assert to_pandas(blocks.rows).groupby("block").size().max() == 105
    assert blocks.own_rows().count() == 10_000


@pytest.mark.parametrize("block_rows", [1, 100, 777])
def test_trade_volatility_does_not_depend_on_block_size(
    spark, awkward_market, block_rows
):
    result_df = trade_volatility(
        read_table(spark, awkward_market, "trades"), block_rows=block_rows
    )
    assert_same_rows(
        to_pandas(result_df),
        query(trades_sql.TRADE_VOLATILITY, awkward_market),
        "trade_id",
    )


def test_extreme_returns_do_not_depend_on_block_size(spark, awkward_market):
    result_df = extreme_return_statistics(
        read_table(spark, awkward_market, "trades"), block_rows=1
    )
    assert_same_rows(
        to_pandas(result_df),
        query(trades_sql.EXTREME_RETURNS, awkward_market),
        "ticker",
    )


def test_runs_continue_across_blocks_but_not_across_tickers(spark):
    df = spark.range(400).select(
        F.when(F.col("id") < 205, "A").otherwise("B").alias("ticker"), "id"
    )
    blocks = Blocks.of(df, ["ticker"], ["id"], min_size=20)
    flagged_df = blocks.own_rows().where(
        "id BETWEEN 1 AND 15 OR id BETWEEN 18 AND 81 OR id BETWEEN 190 AND 229 OR id > 390"
    )
    assert sorted(map(tuple, blocks.longest_runs(flagged_df).collect())) == [
        ("A", 64),
        ("B", 25),
    ]


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "ties": rng.integers(0, 3, 900) * 1.0,
        "spread": rng.normal(size=101),
        "pair": [1.0, 3.0],
        "one": [7.0],
    }
    rows = pd.DataFrame(
        [(key, value) for key, values in groups.items() for value in (*values, None)],
        columns=["key", "x"],
    )
    quantiles = {"lowest": 0.0, "low": 0.05, "median": 0.5, "highest": 1.0}
    result_df = exact_percentiles(
        spark.createDataFrame(rows.reset_index()), ["key"], "x", quantiles, ["index"]
    )
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(to_pandas(result_df), expected, "key")


@pytest.mark.parametrize("max_broadcast", [2, 100])
def test_join_statistics_matches_inner_join_with_or_without_full_broadcast(
    spark, max_broadcast
):
    df = spark.range(200).select("id", F.least(F.col("id") % 30, F.lit(9)).alias("key"))
    stats_df = df.groupBy("key").agg(F.count("*").alias("n"))
    joined_df = join_statistics(df, stats_df, ["key"], max_broadcast)
    assert_same_rows(to_pandas(joined_df), to_pandas(df.join(stats_df, "key")), "id")


def test_sharded_join_distributes_skewed_key_evenly(spark):
    skewed_df = spark.range(3000).select(
        "id", F.when(F.col("id") < 1000, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(2000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined = to_pandas(
        join_in_shards(skewed_df, lookup_df, ["key"], "id", per_shard=50, how="left")
    )
    assert joined.groupby(["key", "id_shard"]).size().max() < 100
    assert_same_rows(
        joined.drop(columns="id_shard"),
        to_pandas(skewed_df.join(lookup_df, "key", "left")),
        "id",
    )


def valid_values_by_ticker(market: str, column: str) -> dict[str, np.ndarray]:
    rows = query(
        f"SELECT DISTINCT * FROM trades WHERE isfinite({column}) AND {column} > 0",
        market,
    )
    return {ticker: np.sort(group[column]) for ticker, group in rows.groupby("ticker")}


def assert_near_rank(
    sorted_values: np.ndarray, estimate: float, quantile: float, relative_error: float
):
    ranks = np.flatnonzero(sorted_values == estimate) + 1
    assert (
        np.abs(ranks - quantile * len(sorted_values)).min()
        <= relative_error * len(sorted_values) + 1
    )


def test_trade_summary_has_exact_moments_and_approximate_quartiles(run, market):
    summary = run(trades.approx_trade_summary, market).set_index(
        ["column_name", "ticker"]
    )
    for column in ("price", "quantity"):
        values_by_ticker = valid_values_by_ticker(market, column)
        assert set(summary.loc[column].index) == set(values_by_ticker)
        for ticker, values in values_by_ticker.items():
            row = summary.loc[column, ticker]
            expected = [
                len(values),
                values.mean(),
                pd.Series(values).std(),
                values[0],
                values[-1],
            ]
            actual = row[["n", "mean_value", "std_value", "min_value", "max_value"]]
            assert actual.tolist() == pytest.approx(expected, nan_ok=True)
            for percentile in (25, 50, 75):
                assert_near_rank(values, row[f"p{percentile}"], percentile / 100, 0.01)


def test_trade_sizes_are_flagged_against_approximate_percentiles(run, market):
    flagged = run(trades.approx_percentile_anomalies, market)
    quantities = valid_values_by_ticker(market, "quantity")
    assert flagged.groupby("ticker").size().to_dict() == {
        ticker: len(values) for ticker, values in quantities.items()
    }
    for ticker, rows in flagged.groupby("ticker"):
        ((lower, upper),) = set(zip(rows["lower_bound"], rows["upper_bound"]))
        assert_near_rank(quantities[ticker], lower, 0.05, 0.005)
        assert_near_rank(quantities[ticker], upper, 0.95, 0.005)
        expected_directions = np.select(
            [rows["quantity"] > upper, rows["quantity"] < lower],
            ["High", "Low"],
            "Normal",
        )
        assert (rows["direction"] == expected_directions).all()


@pytest.mark.parametrize(("operator", "table"), [(trade_volatility, "trades")])
def test_fill_reuses_block_shuffle_exchange(
    spark, awkward_market, capsys, operator, table
):
    df = operator(read_table(spark, awkward_market, table))
    df.collect()
    df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    exchanges = [
        line for line in final_plan.splitlines() if "REPARTITION_BY_NUM" in line
    ]
    assert ["ReusedExchange" in line for line in exchanges] == [False, True]

"""Tests for the bucketed bar store's contents and query plans."""

import pytest

from sigmatide.plans.market_data import bar_store_analysis
from sigmatide.sources.bar_store import BarStore
from sigmatide.sources.market import read_bars
from tests.support import assert_same_rows, day, query, to_pandas


@pytest.fixture(scope="module")
def folder(spark, awkward_market, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store") / "trader's bars"
    BarStore(spark, f"{store_dir}/bar_store").replace(
        read_bars(spark, awkward_market), buckets=5
    )
    return store_dir


def test_single_ticker_analysis_prunes_buckets_and_avoids_shuffle(
    spark, folder, plan_of
):
    assert len(list(folder.rglob("*.parquet"))) == 5
    plan = plan_of(
        bar_store_analysis(
            spark, "unused", store_dir=folder, tickers=["EEE"], end_date=str(day(0))
        )
    )
    assert (
        "SelectedBucketsCount: 1 out of 5" in plan
        and "LessThan(bar_date,2024-01-01)" in plan
    )
    assert "Window" in plan and "Exchange" not in plan


def test_reads_store_by_path_without_catalog_entry(
    spark, folder, awkward_market, plan_of
):
    for table in spark.catalog.listTables(pattern="bars_*"):
        spark.sql(f"DROP TABLE {table.name}")
    bars_df = (
        BarStore(spark, f"{folder}/bar_store")
        .read(["AAA-USD", "ABSENT"])
        .select("bar_date", "bar_id")
    )
    expected_sql = "SELECT bar_date, min(bar_id) AS bar_id FROM daily_bars WHERE ticker = 'AAA-USD' GROUP BY ALL"
    assert_same_rows(
        to_pandas(bars_df), query(expected_sql, awkward_market), "bar_date"
    )
    assert "Exchange" not in plan_of(
        BarStore(spark, f"{folder}/bar_store").read().groupBy("ticker").count()
    )


def test_replace_overwrites_bars_and_bucket_count(spark, awkward_market, tmp_path):
    store = BarStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read()
    for ticker, num_buckets in (("EEE", 2), ("ONE-USD", 3)):
        store.replace(read_bars(spark, awkward_market, [ticker]), num_buckets)
    assert [row.ticker for row in store.read(["EEE", "ONE-USD"]).collect()] == [
        "ONE-USD"
    ]

"""Tests that streams match batch results regardless of arrival order and recover from mid-batch failures."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sigmatide.sources.tables import OutputFolder, Table
from sigmatide.streaming import ingestion, monitoring
from sigmatide.streaming.feeds import deduplicate_within_chunks, read_folder_stream
from sigmatide.streaming.trade_ledger import append_and_rebuild_bars
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_bar_rows,
    day,
    timestamp_at,
    random_walk,
    to_pandas,
    write_market,
)

STREAM_CASES = [
    (ingestion.stream_hourly_bars, "trades", "hourly_bars", "ticker bar_start"),
    (ingestion.stream_bar_upserts, "bar_downloads", "live_bars", "ticker bar_date"),
    (
        ingestion.stream_iv_by_expiry,
        "option_quotes",
        "term_structure",
        "currency expiry",
    ),
    (monitoring.stream_volatility_alerts, "daily_bars", "alerts", "ticker bar_date"),
    (monitoring.stream_current_regime, "daily_bars", "live_regimes", "ticker"),
    (monitoring.stream_forecast_refresh, "daily_bars", "live_forecasts", "ticker step"),
]


@pytest.mark.parametrize(
    "after_writing",
    [False, True],
    ids=["stop before the write", "stop after the write"],
)
@pytest.mark.parametrize(
    ("job", "source", "result", "key"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_stream_resumes_after_interruption(
    spark,
    run,
    awkward_market,
    tmp_path,
    monkeypatch,
    job,
    source,
    result,
    key,
    after_writing,
):
    market = shutil.copytree(
        awkward_market,
        tmp_path / "market",
        ignore=shutil.ignore_patterns(f"{source}.*"),
    )
    rows = pq.read_table(f"{awkward_market}/{source}.parquet")[::-1]
    landing_dir = market / f"{source}.parquet"
    landing_dir.mkdir()
    pq.write_table(rows[0::2], landing_dir / "first.parquet")
    job(spark, market, tmp_path)
    pq.write_table(rows[1::2], landing_dir / "second.parquet")
    original_upsert = Table.upsert

    def interrupt_upsert(table, *args, **kwargs):
        if not table.path.endswith(f"/{result}"):
            return original_upsert(table, *args, **kwargs)
        if after_writing:
            original_upsert(table, *args, **kwargs)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Table, "upsert", interrupt_upsert)
        job(spark, market, tmp_path)

    assert_same_rows(
        to_pandas(job(spark, market, tmp_path)), run(job, awkward_market), key
    )
    pq.write_table(rows[::3], landing_dir / "resent.parquet")
    assert_same_rows(
        to_pandas(job(spark, market, tmp_path)), run(job, awkward_market), key
    )


def test_single_file_is_replayed_exactly_once_in_multiple_batches(
    spark, awkward_market, tmp_path
):
    for _ in range(2):
        ingestion.stream_bar_upserts(spark, awkward_market, tmp_path)
        assert len(list(Path(tmp_path, "live_bars").iterdir())) == 3


def test_single_file_is_fully_read_after_rows_are_appended(spark, tmp_path):
    for hours in (6, 12):
        trades = [
            (hour, "A", timestamp_at(hour / 24 + 0.01), 1.0, 1.0, timestamp_at(1))
            for hour in range(hours)
        ]
        bars = ingestion.stream_hourly_bars(
            spark, write_market(tmp_path / "market", trades=trades), tmp_path
        )
        assert to_pandas(bars)["trade_count"].tolist() == [1] * hours


@pytest.mark.parametrize(
    ("job", "rows"),
    [(monitoring.stream_current_regime, 1), (monitoring.stream_forecast_refresh, 5)],
)
def test_ticker_is_retracted_when_volatility_becomes_null(
    spark, awkward_market, tmp_path, job, rows
):
    market = shutil.copytree(
        awkward_market,
        tmp_path / "market",
        ignore=shutil.ignore_patterns("daily_bars.*"),
    )
    (market / "daily_bars.parquet").mkdir()
    history = make_bar_rows("AAA-USD", [1.0, 2.0] + [None] * 38, first_id=100)
    correction = make_bar_rows("AAA-USD", [None])
    for name, batch, expected_count in (
        ("history", history, rows),
        ("correction", correction, 0),
    ):
        pq.write_table(
            make_arrow_table("daily_bars", batch),
            market / "daily_bars.parquet" / f"{name}.parquet",
        )
        assert job(spark, market, tmp_path).count() == expected_count


def test_deduplicates_within_chunks_without_shuffle(spark):
    df = spark.range(9000, numPartitions=1).selectExpr(
        "id % 3 AS key", "100 - id % 30 AS row_id"
    )
    assert sorted(deduplicate_within_chunks(df, ["key"], "row_id").collect()) == [
        (0, 73),
        (1, 72),
        (2, 71),
    ]


@pytest.mark.parametrize("max_broadcast", [10, 0])
def test_late_trade_rebuilds_only_its_bar_and_scans_only_its_partition(
    spark, tmp_path, max_broadcast
):
    scanned_partitions = []

    def ingest_trades(*trades: tuple) -> list:
        rows = [
            (trade_id, ticker, timestamp_at(offset), 1.0, 1.0, timestamp_at(9))
            for trade_id, ticker, offset in trades
        ]
        bars = append_and_rebuild_bars(
            spark.createDataFrame(make_arrow_table("trades", rows)),
            str(tmp_path),
            "1h",
            max_broadcast,
        )
        scanned_partitions[:] = {
            Path(file).parent.name for file in bars.inputFiles() if "period=" in file
        }
        return sorted(bars.select("ticker", "trade_count").collect())

    assert ingest_trades() == []
    ingest_trades((1, "A", 0.5), (2, "B", 0.5), (3, "A", 1.5))
    assert ingest_trades((1, "A", 0.5), (4, "A", 0.51)) == [("A", 2)]
    assert scanned_partitions == ["period=20240101T1200"]


def test_late_correction_retracts_alerts(spark, tmp_path):
    output = OutputFolder(spark, tmp_path, "test")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_and_get_alerts(name: str, rows: list[tuple]) -> list:
        pq.write_table(
            make_arrow_table("daily_bars", rows), landing_dir / f"{name}.parquet"
        )
        bars = read_folder_stream(spark, str(landing_dir), "daily_bars", 1)
        monitoring.start_volatility_alerts(bars, output).awaitTermination()
        return sorted(
            output.table("alerts").read().select("ticker", "bar_date").collect()
        )

    alerts_with_spike = ingest_and_get_alerts(
        "history",
        make_bar_rows("A", [1.0] * 69 + [2.0], 100)
        + make_bar_rows("B", random_walk(200, 1), 200),
    )
    corrected_alerts = ingest_and_get_alerts(
        "correction", make_bar_rows("A", [1.0], first_id=1, first_day=69)
    )

    assert len(corrected_alerts) > 0
    assert alerts_with_spike == [("A", day(69)), *corrected_alerts]

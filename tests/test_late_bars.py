"""Test that incremental results match a full recomputation with late-arriving bars and data gaps."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from sigmatide.plans import market_data_sql
from sigmatide.plans.market_data import incremental_volatility_update
from sigmatide.sources.tables import OutputFolder
from sigmatide.streaming import monitoring, monitoring_sql
from sigmatide.streaming.close_history import stream_affected_closes
from sigmatide.streaming.feeds import start_foreach_batch, read_folder_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_bar_rows,
    day,
    timestamp_at,
    query,
    random_walk,
    to_pandas,
    write_market,
)

DELIVERIES = (70, 130, 170, 200, 300)


@pytest.fixture(scope="module")
def trickling_bars() -> list[tuple]:
    """Generate bars for 40 tickers, each with a long run of null closes, including late arrivals and corrections."""
    rng, rows = np.random.default_rng(0), []
    for index in range(40):
        closes = random_walk(220, index)
        gap_start = 5 * index
        closes[gap_start : gap_start + 75] = [None] * 75
        for row in make_bar_rows(f"T{index}", closes, first_id=1000 * index + 1):
            for bar_id, factor in [(row[0], 1.0)] + [(-row[0], 1.2)] * (
                rng.random() < 0.01
            ):
                available_day = (row[2] - day(0)).days + rng.integers(50) * (
                    bar_id < 0 or rng.random() < 0.02
                )
                arrival_day = next(
                    (cutoff for cutoff in DELIVERIES if available_day < cutoff),
                    DELIVERIES[-1],
                )
                rows.append(
                    (
                        bar_id,
                        *row[1:6],
                        row[6] and row[6] * factor,
                        row[7],
                        timestamp_at(arrival_day),
                    )
                )
    return rows


def test_incremental_volatility_matches_full_recomputation(
    spark, tmp_path, trickling_bars
):
    market = write_market(tmp_path / "market", daily_bars=trickling_bars)
    result_df = incremental_volatility_update(
        spark, market, cutoffs=[str(day(cutoff + 1)) for cutoff in DELIVERIES]
    )
    assert_same_rows(
        to_pandas(result_df),
        query(market_data_sql.VOLATILITY_TABLE, market),
        "ticker bar_date",
    )


def test_streaming_alerts_match_full_recomputation(spark, tmp_path, trickling_bars):
    output = OutputFolder(spark, tmp_path, "test")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for cutoff in DELIVERIES:
        batch_rows = [row for row in trickling_bars if row[-1] == timestamp_at(cutoff)]
        pq.write_table(
            make_arrow_table("daily_bars", batch_rows),
            landing_dir / f"{cutoff}.parquet",
        )
        bars_df = read_folder_stream(spark, str(landing_dir), "daily_bars", 1)
        monitoring.start_volatility_alerts(bars_df, output).awaitTermination()
    expected = query(
        monitoring_sql.FINAL_ALERTS,
        write_market(tmp_path / "market", daily_bars=trickling_bars),
    )
    assert_same_rows(
        to_pandas(output.table("alerts").read()), expected, "ticker bar_date"
    )


def test_micro_batch_emits_only_affected_rows_and_lookback(spark, tmp_path):
    output = OutputFolder(spark, tmp_path, "test")
    landing_dir = tmp_path / "landing"
    batches = []
    landing_dir.mkdir()
    rows = make_bar_rows("A", random_walk(200, 1)) + make_bar_rows(
        "B", random_walk(201, 2), first_id=500
    )
    for name, batch_rows in (
        ("history", rows[:-1]),
        ("repeats_and_one_new_bar", rows[150:]),
    ):
        pq.write_table(
            make_arrow_table("daily_bars", batch_rows), landing_dir / f"{name}.parquet"
        )
        closes_df = stream_affected_closes(
            read_folder_stream(spark, str(landing_dir), "daily_bars", 1), look_back=10
        )
        start_foreach_batch(
            closes_df, output, "closes", lambda df: batches.append(df.collect()), None
        ).awaitTermination()
    emitted_rows = [(row.ticker, row.bar_date, row.is_affected) for row in batches[-1]]
    assert emitted_rows == [
        ("B", day(offset), offset == 200) for offset in range(189, 201)
    ]

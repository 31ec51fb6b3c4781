"""Tests for readers, output tables and the jobs that maintain stored bars."""

import csv
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sigmatide.operators.incremental import compute_upsert_rows
from sigmatide.plans import market_data, market_data_sql
from sigmatide.plans.volatility import export_analysis_csv
from sigmatide.sources import tables
from sigmatide.sources.market import read_bars, read_table
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import Table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_bar_rows,
    day,
    histories,
    to_sorted_pandas,
    timestamp_at,
    query,
    random_walk,
    read_output_table,
    to_pandas,
    write_market,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "name string, value int")


def content(table: Table) -> list[tuple]:
    return sorted(map(tuple, Table(table.spark, table.path).read().collect()))


@pytest.mark.parametrize(
    ("name", "column"), [("daily_bars", "close_price"), ("bar_downloads", "symbol")]
)
def test_read_raises_on_missing_column(spark, tmp_path, name, column):
    pq.write_table(
        make_arrow_table(name, []).drop_columns(column), tmp_path / f"{name}.parquet"
    )
    with pytest.raises(ValueError, match=column):
        read_table(spark, tmp_path, name)


def test_string_prices_are_cast_to_numeric(spark, tmp_path):
    bars = make_arrow_table("daily_bars", make_bar_rows("A", [1.0, 1.0])).drop_columns(
        "close_price"
    )
    pq.write_table(
        bars.append_column("close_price", pa.array(["2.5", "n/a"])),
        tmp_path / "daily_bars.parquet",
    )
    assert [
        row.close_price
        for row in read_bars(spark, tmp_path).orderBy("bar_id").collect()
    ] == [2.5, None]


def test_upserts_replace_insert_and_delete_keys(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), ("name",))
    table.upsert(pairs(("a", 1), ("b", 2), ("b", 3), ("c", 4), ("d", 5)))
    table.upsert(
        pairs(("b", 6), ("e", 7), ("c", 0), ("d", 0)), delete=F.col("value") == 0
    )
    table.upsert(pairs(("d", 8), ("e", 9)))
    assert content(table) == [("a", 1), ("b", 6), ("d", 8), ("e", 9)]


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), ("name",))
    table.replace(pairs(("a", 1)), "first")
    uncommitted_dir = Path(table.next_location(label="second"))
    uncommitted_dir.mkdir()
    # Simulate a truncated Parquet file.
    (uncommitted_dir / "part-00000.parquet").write_text("PAR1")
    assert (content(table), table.last_label()) == ([("a", 1)], "first")

    table.upsert(pairs(("b", 2)), "second")

    assert content(table) == [("a", 1), ("b", 2)]
    assert table.superseded() == [str(uncommitted_dir)]


def test_replace_overwrites_all_existing_rows(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), ("name",))
    for name in "ab":
        assert table.upsert(pairs((name, 1))).count() == 1
    table.replace(pairs(("c", 2)))
    assert content(table) == [("c", 2)]
    assert len(table.superseded()) == 2


def test_partial_versions_are_compacted(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTIAL_VERSIONS", 2)
    table = Table(spark, str(tmp_path), ("name",))
    for value in range(6):
        table.upsert(pairs(("last", value), (f"key {value % 2}", value)))
        assert len(table.versions()) <= 3
    assert content(table) == [("key 0", 4), ("key 1", 5), ("last", 5)]


def scanned_month_partitions(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles() if "month=" in file}


def test_month_partitioned_table_reads_and_compacts_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_daily_df(*rows: tuple):
        return spark.createDataFrame(
            [(day(offset), value) for offset, value in rows], "day date, value int"
        )

    monkeypatch.setattr(tables, "MAX_PARTIAL_VERSIONS", 2)
    table = Table(spark, str(tmp_path), ("day",), by_month="day")
    table.replace(make_daily_df())
    assert Table(spark, str(tmp_path)).read().columns == ["day", "value"]
    table.replace(make_daily_df((0, 1), (31, 1), (60, 1), (61, 1)))
    for change in ((31, None), (60, 2), (91, 3), (91, 4)):
        table.upsert(make_daily_df(change), delete=F.isnull("value"))

    assert content(Table(spark, str(tmp_path))) == [
        (day(0), 1),
        (day(60), 2),
        (day(61), 1),
        (day(91), 4),
    ]
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("*.months/month=*")
    } == {"month=202402", "month=202403"}
    assert scanned_month_partitions(table.read_around(make_daily_df((62, 0)))) == {
        "month=202403"
    }
    assert table.read_around(make_daily_df((400, 0))).isEmpty()


def test_partitioning_change_applies_on_next_upsert(spark, tmp_path):
    for value, by_month in enumerate((None, "day", None)):
        df = spark.createDataFrame(
            [(day(0), value), (day(40 + value), value)], "day date, value int"
        )
        Table(spark, str(tmp_path), ("day",), by_month=by_month).upsert(df)
        assert content(Table(spark, str(tmp_path))) == [
            (day(0), value),
            *((day(40 + n), n) for n in range(value + 1)),
        ]


def test_new_bar_scans_only_recent_partitions(spark, tmp_path):
    bars = read_bars(
        spark,
        write_market(
            tmp_path / "market", daily_bars=make_bar_rows("A", random_walk(350, 1))
        ),
    )
    table = Table(spark, f"{tmp_path}/volatility", BAR_KEY, by_month="bar_date")
    market_data.update_volatility_table(table, bars, timestamp_at(350))
    upserts = compute_upsert_rows(table, bars.where("bar_id = 349"))
    assert scanned_month_partitions(upserts) == {
        "month=202410",
        "month=202411",
        "month=202412",
    }
    assert upserts.select("bar_date").collect() == [(day(349),)]


def test_new_ticker_skips_old_partitions_and_halted_ticker_scans_only_its_history(
    spark, tmp_path, monkeypatch
):
    rows = make_bar_rows("A", random_walk(349, 1)) + make_bar_rows(
        "HALTED", random_walk(40, 2), 400, 190
    )
    rows += make_bar_rows("NEW", [1.0], 500, 349) + make_bar_rows(
        "HALTED", [90.0], 501, 349
    )
    bars = read_bars(spark, write_market(tmp_path / "market", daily_bars=rows))
    table = Table(spark, f"{tmp_path}/volatility", BAR_KEY, by_month="bar_date")
    scanned_partitions = set()
    market_data.update_volatility_table(table, bars, timestamp_at(350))

    def spy_on_read(months):
        scanned_partitions.update(scanned_month_partitions(Table.read(table, months)))
        return Table.read(table, months)

    monkeypatch.setattr(table, "read", spy_on_read)
    assert (
        compute_upsert_rows(table, bars.where("bar_id = 500")).first()["ticker"]
        == "NEW"
    )
    assert min(scanned_partitions) == "month=202410"
    assert (
        compute_upsert_rows(table, bars.where("bar_id = 501")).first()["volatility"] > 0
    )
    assert min(scanned_partitions) == "month=202407"


def test_late_bar_with_arrival_time_at_high_watermark_is_ingested(spark, tmp_path):
    rows = [
        (*row[:-1], timestamp_at(50)) for row in make_bar_rows("A", random_walk(41, 1))
    ]
    for count in (40, 41):
        market = write_market(tmp_path / "market", daily_bars=rows[:count])
        assert (
            market_data.incremental_volatility_update(spark, market, tmp_path).count()
            == count
        )


def test_ingestion_quarantines_invalid_lines_and_reports_missing_values(
    spark, awkward_market, tmp_path
):
    first_run, second_run = (
        to_pandas(market_data.ingest_bar_downloads(spark, awkward_market, tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run, "ticker bar_date")
    assert len(read_output_table(spark, tmp_path, "bars")) == len(first_run)
    rejected = read_output_table(spark, tmp_path, "rejected_lines")
    assert rejected["line_id"].is_unique
    assert (rejected["symbol"].fillna("").str.strip() == "").equals(
        rejected["reason"] == "missing_ticker"
    )
    assert "2023-02-29" in set(
        rejected[rejected["reason"] == "invalid_date"]["date_text"]
    )
    assert set(read_output_table(spark, tmp_path, "missing_values")["ticker"]) == set(
        first_run[first_run.isna().any(axis=1)]["ticker"]
    )


def test_interrupted_update_leaves_table_readable_and_completes_on_rerun(
    spark, awkward_market, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(market_data, "newer_than_stored", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            market_data.update_market_data(spark, awkward_market, tmp_path)
    assert set(read_output_table(spark, tmp_path, "market_data")["change_type"]) == {
        "kept"
    }

    expected = query(market_data_sql.UPDATED_MARKET_DATA, awkward_market)
    for _ in range(2):
        assert_same_rows(
            to_pandas(market_data.update_market_data(spark, awkward_market, tmp_path)),
            expected,
            "ticker bar_date",
        )
    assert read_output_table(spark, tmp_path, "market_data_rejects")[
        "line_id"
    ].is_unique


def test_late_bar_rewrites_only_affected_rows(spark, tmp_path):
    rows = make_bar_rows("A", random_walk(120, 1)) + make_bar_rows(
        "B", random_walk(120, 2), first_id=500
    )
    rows[50] = (*rows[50][:-1], timestamp_at(200))
    market = write_market(tmp_path / "market", daily_bars=rows)
    table = Table(spark, f"{tmp_path}/volatility", BAR_KEY)
    bars = read_bars(spark, market)
    market_data.update_volatility_table(table, bars, timestamp_at(200))

    # The second run receives only the late bar. Both runs are idempotent.
    for cutoff in (datetime(2025, 1, 1), datetime(2025, 1, 1), timestamp_at(200)):
        market_data.update_volatility_table(
            table, bars.where(F.col("bar_id") == 50), cutoff
        )

    assert len(table.versions()) == 2
    rewritten = to_sorted_pandas(spark.read.parquet(table.last_location()))
    assert rewritten[list(BAR_KEY)].to_numpy().tolist() == [
        ["A", day(offset)] for offset in range(50, 81)
    ]
    actual = to_pandas(table.read().drop("close_price", "needs_from"))
    assert_same_rows(
        actual, query(market_data_sql.VOLATILITY_TABLE, market), "ticker bar_date"
    )


def test_csv_export_writes_one_sorted_file_per_ticker(spark, awkward_market, tmp_path):
    for _ in range(2):
        exported = export_analysis_csv(spark, awkward_market, tmp_path)
    assert exported.count() == sum(map(len, histories(awkward_market).values()))
    files = list(max((tmp_path / "analysis_csv").iterdir()).glob("*/*.csv"))
    assert len(files) == len(histories(awkward_market))
    for file in files:
        rows = list(csv.DictReader(file.read_text("utf-8").splitlines()))
        (ticker,) = {row["ticker"] for row in rows}
        assert [row["bar_date"] for row in rows] == list(
            map(str, histories(awkward_market)[ticker]["bar_date"])
        )
        assert rows[0]["volatility"] == ""

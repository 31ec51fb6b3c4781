"""Streaming ingestion of raw trades, downloads and quotes into result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sigmatide.operators.options import latest_option_quotes, term_structure
from sigmatide.runtime import run_concurrently
from sigmatide.sources.downloads import (
    parse_latest_bars,
    newer_than_stored,
    rejected_lines,
)
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import OutputFolder
from sigmatide.streaming.feeds import replay_table, start_foreach_batch
from sigmatide.streaming.trade_ledger import append_and_rebuild_bars


def start_hourly_bars(
    trades: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch of trades to ``trade_ledger`` and upsert the affected bars into ``hourly_bars``."""
    bars = output.table("hourly_bars", ("ticker", "bar_start"), by_month="bar_start")

    def process_batch(batch: DataFrame) -> None:
        bars.upsert(append_and_rebuild_bars(batch, f"{output.path}/trade_ledger", "1h"))

    return start_foreach_batch(trades, output, "hourly_bars", process_batch, interval)


def stream_hourly_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly price bars from a stream of trades with late and duplicate rows."""
    output = OutputFolder(spark, output_dir, "stream_hourly_bars")
    start_hourly_bars(
        replay_table(data_dir, "trades", output), output
    ).awaitTermination()
    return output.table("hourly_bars").read()


def start_bar_upserts(
    lines: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Upsert bars into ``live_bars`` unless it has a newer download; write invalid lines to ``live_bars_rejects``."""
    bars = output.table("live_bars", BAR_KEY, by_month="bar_date")
    rejects = output.table("live_bars_rejects", ("line_id",))

    def process_batch(batch: DataFrame) -> None:
        updates = (
            newer_than_stored(batch, bars).drop("is_new")
            if bars.exists()
            else parse_latest_bars(batch)
        )
        run_concurrently(
            output.spark,
            lambda: bars.upsert(updates),
            lambda: rejects.upsert(rejected_lines(batch)),
        )

    return start_foreach_batch(lines, output, "live_bars", process_batch, interval)


def stream_bar_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest price downloads as they land, keeping the latest version of each bar."""
    output = OutputFolder(spark, output_dir, "stream_bar_upserts")
    start_bar_upserts(
        replay_table(data_dir, "bar_downloads", output), output
    ).awaitTermination()
    return output.table("live_bars").read()


def start_term_structure(
    quotes: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Upsert each option's latest quote into ``latest_quotes`` and the affected expiries into ``term_structure``."""
    quote_table = output.table("latest_quotes", ("instrument_name",), by_month="expiry")
    term_table = output.table(
        "term_structure", ("currency", "expiry"), by_month="expiry"
    )

    def process_batch(updated_quotes: DataFrame) -> None:
        expiries = quote_table.upsert(updated_quotes).select(*term_table.key).distinct()
        term_table.upsert(
            term_structure(
                quote_table.read_around(expiries).join(
                    expiries, term_table.key, "left_semi"
                )
            )
        )

    return start_foreach_batch(
        latest_option_quotes(quotes), output, "term_structure", process_batch, interval
    )


def stream_iv_by_expiry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each currency's implied volatility term structure from a stream of option quotes."""
    output = OutputFolder(spark, output_dir, "stream_iv_by_expiry")
    start_term_structure(
        replay_table(data_dir, "option_quotes", output), output
    ).awaitTermination()
    return output.table("term_structure").read()

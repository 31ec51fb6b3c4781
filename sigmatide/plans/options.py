"""Jobs that process option quotes and implied volatility."""

from pyspark.sql import DataFrame, SparkSession

from sigmatide.defaults import RISK_FREE_RATE
from sigmatide.operators import options
from sigmatide.operators.volatility import volatility_history
from sigmatide.runtime import cached, checkpoint
from sigmatide.sources.chains import (
    parse_chains,
    select_priced_options,
    rejected_entries,
)
from sigmatide.sources.market import read_bars, read_table
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import OutputFolder


def ingest_option_chains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw exchange responses into the ``option_chains`` table.

    Skipped responses and entries are written to ``rejected_entries`` with their rejection reason.
    """
    output = OutputFolder(spark, output_dir, "ingest_option_chains")
    with cached(
        parse_chains(read_table(spark, data_dir, "chain_responses"))
    ) as parsed_df:
        tables = output.publish_all(
            option_chains=select_priced_options(parsed_df),
            rejected_entries=rejected_entries(parsed_df),
        )
    return tables["option_chains"]


def iv_by_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily term structure: mean implied volatility per currency, date and option expiry."""
    return options.daily_term_structure(read_table(spark, data_dir, "option_quotes"))


def implied_volatility_solve(
    spark: SparkSession, data_dir: str, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Solve for each quote's Black-Scholes implied volatility from the option price and spot price at quote time."""
    quotes_with_iv = options.solve_implied_volatility(
        read_table(spark, data_dir, "option_quotes"), rate
    )
    return quotes_with_iv.select(
        "quote_id", "instrument_name", "strike", "spot_price", "tte", "iv"
    )


def market_data_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's latest bar to the latest quotes for its currency's unexpired options."""
    return options.pair_with_open_options(
        read_bars(spark, data_dir), read_table(spark, data_dir, "option_quotes")
    )


def combined_volatility_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each bar's realized volatility with the implied volatility of the most recently expired options.

    Currencies with no option data are written to ``currencies_without_options``.
    """
    bars = read_bars(spark, data_dir)
    quotes = read_table(spark, data_dir, "option_quotes")
    term_structure = checkpoint(
        options.term_structure(options.latest_option_quotes(quotes))
    )
    output = OutputFolder(spark, output_dir, "combined_volatility_data")
    output.publish(
        "currencies_without_options",
        options.currencies_without_options(bars, term_structure),
    )
    history = volatility_history(bars).select(*BAR_KEY, "volatility")
    return options.add_iv_rv_spread(options.attach_expiry_iv(history, term_structure))


def daily_iv_rv_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's quoted implied volatility with that day's realized volatility."""
    history = volatility_history(read_bars(spark, data_dir))
    history_with_iv = options.attach_daily_iv(
        history, read_table(spark, data_dir, "option_quotes")
    )
    return options.add_iv_rv_spread(
        history_with_iv.select(*BAR_KEY, "n_quotes", "implied_volatility", "volatility")
    )

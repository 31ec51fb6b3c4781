"""Batch processing of analysis requests, each with its own tickers, date range and settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import HORIZON
from sigmatide.operators.dedup import deduplicate_daily_bars
from sigmatide.operators.joins import join_in_shards
from sigmatide.operators.series import Series
from sigmatide.operators.volatility import add_returns, add_volatility

# To limit join skew, hot tickers are split into shards of about this many requests, with bars replicated to each.
REQUESTS_PER_SHARD = 16

# One series per request and ticker. Including the shard lets windows reuse the partitioning of the join.
REQUEST_SERIES = Series(("ticker", "request_id_shard", "request_id"), "bar_date")

# Default values of the request form.
DEFAULT_OPTIONS = {
    "model_type": "mlp",
    "forecast_horizon": HORIZON,
    "clustering_method": "agglomerative",
    "use_implied_volatility": False,
}


def join_request_options(requests: DataFrame, options: DataFrame) -> DataFrame:
    """Left join requests to their options, filling null or missing options with the defaults."""
    return requests.join(options, "request_id", "left").fillna(DEFAULT_OPTIONS)


def requested_bars(requests: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return one row per request, ticker and date in the requested range, with the bar and the request's settings."""
    request_tickers = _explode_tickers(
        requests.filter(F.col("start_date") < F.col("end_date"))
    )
    bars = deduplicate_daily_bars(stored_bars).join(
        request_tickers.select("ticker").distinct(), "ticker", "left_semi"
    )
    joined = join_in_shards(
        request_tickers, bars, ["ticker"], "request_id", REQUESTS_PER_SHARD
    )
    return joined.filter(_in_range(F.col("bar_date")))


def requested_history(
    requests: DataFrame, stored_bars: DataFrame, window: int | None = None
) -> DataFrame:
    """Return the requested bars with returns and volatility. ``window`` defaults to each request's ``vol_window``."""
    returns = add_returns(requested_bars(requests, stored_bars), series=REQUEST_SERIES)
    return add_volatility(returns, window or F.col("vol_window"), REQUEST_SERIES)


def request_coverage(
    requests: DataFrame, assets: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Return each request's ``status`` and the counts of its tickers that are unknown or have no bars in range.

    Bars are counted from one array of dates per ticker, which avoids materialising a row per request and bar.
    """
    ticker_records = stored_bars.select("ticker", "bar_date").unionByName(
        assets.select("ticker", F.lit(True).alias("known")), allowMissingColumns=True
    )
    dates_by_ticker = (
        ticker_records.distinct()
        .groupBy("ticker")
        .agg(
            F.collect_list("bar_date").alias("days"), F.bool_or("known").alias("known")
        )
    )
    joined = join_in_shards(
        _explode_tickers(requests),
        dates_by_ticker,
        ["ticker"],
        "request_id",
        REQUESTS_PER_SHARD,
        "left",
    )
    per_ticker = joined.select(
        "request_id",
        "known",
        F.zeroifnull(F.array_size(F.filter("days", _in_range))).alias("bars"),
    )
    counts = per_ticker.groupBy("request_id").agg(
        F.count("*").alias("n_tickers"),
        F.count_if(F.isnull("known")).alias("n_unknown"),
        F.count_if(F.col("bars") == 0).alias("n_without_data"),
        F.sum("bars").alias("n_bars"),
    )
    status = (
        F.when(is_date_range_reversed(), "invalid_range")
        .when(F.col("n_tickers") == 0, "empty_list")
        .when(F.col("n_bars") == 0, "no_data")
        .when(F.col("n_without_data") > 0, "partial")
        .otherwise("ok")
    )
    with_counts = requests.join(counts, "request_id", "left").fillna(
        0, counts.columns[1:]
    )
    return with_counts.select("request_id", status.alias("status"), *counts.columns[1:])


def unserved_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return the requests that have no row in ``results``, with a ``reason`` column."""
    reason = F.when(is_date_range_reversed(), "invalid_range").otherwise("no_data")
    unmatched = requests.join(
        results.select("request_id").distinct(), "request_id", "left_anti"
    )
    return unmatched.select(
        "request_id", "start_date", "end_date", reason.alias("reason")
    )


def is_date_range_reversed() -> Column:
    """Return whether a request's start date is after its end date."""
    return F.col("start_date") > F.col("end_date")


def _in_range(day: Column) -> Column:
    return (day >= F.col("start_date")) & (day < F.col("end_date"))


def _explode_tickers(requests: DataFrame) -> DataFrame:
    """Explode ``tickers`` into one row per request and distinct non-null ticker."""
    return (
        requests.withColumn("ticker", F.explode(F.array_distinct("tickers")))
        .drop("tickers")
        .dropna(subset="ticker")
    )

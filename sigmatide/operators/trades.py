"""Bars and statistics computed from individual trades, which may be arbitrarily skewed by ticker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import TAIL_QUANTILES, VOL_WINDOW
from sigmatide.functions.numeric import (
    classify_direction,
    finite_or_null,
    is_positive,
    positive_or_null,
)
from sigmatide.operators.anomalies import tail_direction
from sigmatide.operators.features import add_exponential_averages, ema_lookback_rows
from sigmatide.operators.joins import join_statistics
from sigmatide.operators.long_series import MIN_BLOCK_ROWS, Blocks, exact_percentiles
from sigmatide.operators.summaries import describe
from sigmatide.operators.volatility import add_volatility, log_returns
from sigmatide.runtime import checkpoint, spill
from sigmatide.validation import require_choice, require_choices

TRADE_ORDER = ("traded_at", "trade_id")

# Bar interval lengths in minutes. Each evenly divides all longer ones.
INTERVAL_MINUTES = {
    "1m": 1,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "1h": 60,
    "4h": 240,
    "1d": 1440,
}

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def deduplicate_trades(trades: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate trades, keeping ``trade_id``, ``ticker`` and ``columns``. Assumes rows sharing an ID are identical."""
    return trades.select("trade_id", "ticker", *columns).distinct()


def to_bars(trades: DataFrame, interval: str = "1h") -> DataFrame:
    """Aggregate trades with a valid price into OHLCV bars. Also supports streaming DataFrames."""
    valid_trades = deduplicate_trades(
        trades.filter(is_positive("price")), "traded_at", "price", "quantity"
    )
    sort_key = F.struct(*TRADE_ORDER)
    return _aggregate_per_bar(
        valid_trades,
        interval,
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.zeroifnull(F.sum(finite_or_null("quantity"))).alias("volume"),
        F.count("*").alias("trade_count"),
    )


def to_closes(trades: DataFrame, interval: str = "1h") -> DataFrame:
    """Compute only each bar's close price. Duplicates cannot affect it, so the deduplication shuffle is skipped."""
    close = F.max_by("price", F.struct(*TRADE_ORDER)).alias("close_price")
    return _aggregate_per_bar(trades.filter(is_positive("price")), interval, close)


def to_bars_by_interval(trades: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Build bars at multiple intervals, identified by ``bar_interval``.

    Trades are read and aggregated once, at the shortest interval, and those bars are rolled up to each interval.
    """
    require_choices("bar interval", intervals, INTERVAL_MINUTES)
    buckets = (
        F.struct(
            F.lit(interval).alias("bar_interval"),
            bar_start("bar_start", interval).alias("start"),
        )
        for interval in intervals
    )
    base_bars = to_bars(trades, min(intervals, key=INTERVAL_MINUTES.get)).select(
        "*", F.inline(F.array(*buckets))
    )
    bars = base_bars.groupBy("start", "ticker", "bar_interval").agg(
        F.min_by("open_price", "bar_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "bar_start").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
    )
    return bars.select(
        "ticker", "bar_interval", F.col("start").alias("bar_start"), *bars.columns[3:]
    )


def _aggregate_per_bar(
    trades: DataFrame, interval: str, *aggregates: Column
) -> DataFrame:
    # This is a sort-based aggregation. Grouping by time first is faster, as a hot ticker's rows differ in sort prefix.
    bars = trades.groupBy(
        bar_start("traded_at", interval).alias("bar_start"), "ticker"
    ).agg(*aggregates)
    return bars.select("ticker", "bar_start", *bars.columns[2:])


def bar_start(time_col: str, interval: str) -> Column:
    """Truncate ``time_col`` to the start of its bar. Unlike ``date_trunc``, this avoids session time zone conversion."""
    require_choice("bar interval", interval, INTERVAL_MINUTES)
    bar_minutes = INTERVAL_MINUTES[interval]
    start_minute = f"(hour({time_col}) * 60 + minute({time_col})) div {bar_minutes} * {bar_minutes}"
    return F.expr(
        f"timestampadd(MINUTE, {start_minute}, CAST(CAST({time_col} AS date) AS timestamp_ntz))"
    )


def trade_volatility(
    trades: DataFrame,
    window: int = VOL_WINDOW,
    span: int = 20,
    block_rows: int = MIN_BLOCK_ROWS,
) -> DataFrame:
    """Compute the return, rolling volatility and exponential moving average of volatility for each trade.

    Trades are irregularly spaced, so volatility is not annualised.
    """
    blocks = volatility_in_blocks(trades, window, ema_lookback_rows(span), block_rows)
    with_ema = add_exponential_averages(blocks.rows, [span], blocks.series)
    return (
        blocks.with_rows(with_ema)
        .own_rows()
        .select("trade_id", "ticker", "returns", "volatility", f"vol_ema_{span}")
    )


def volatility_in_blocks(
    trades: DataFrame,
    window: int = VOL_WINDOW,
    lookback: int = 0,
    block_rows: int = MIN_BLOCK_ROWS,
) -> Blocks:
    """Compute per-trade ``returns`` and ``volatility`` in blocks that include ``lookback`` prior volatility values."""
    blocks = _returns_in_blocks(trades, window + lookback, block_rows).filled("returns")
    return blocks.with_rows(
        add_volatility(blocks.rows, window, blocks.series, periods_per_year=1)
    )


def extreme_return_statistics(
    trades: DataFrame,
    quantiles: tuple[float, float] = TAIL_QUANTILES,
    block_rows: int = MIN_BLOCK_ROWS,
) -> DataFrame:
    """Count each ticker's trade-to-trade returns outside its exact percentile bounds, and find their longest run."""
    blocks = _returns_in_blocks(trades.filter(is_positive("price")), 1, block_rows)
    returns = spill(blocks.own_rows().select("ticker", "block", "position", "returns"))
    named_quantiles = dict(zip(("lower_bound", "upper_bound"), quantiles))
    bounds = checkpoint(
        exact_percentiles(returns, ["ticker"], "returns", named_quantiles, ["position"])
    )
    classified = join_statistics(returns, bounds, ["ticker"]).withColumn(
        "direction", tail_direction("returns")
    )
    outliers = classified.filter(F.col("direction") != "Normal")
    counts = outliers.groupBy("ticker").agg(
        F.count_if(F.col("direction") == "High").alias("high"),
        F.count_if(F.col("direction") == "Low").alias("low"),
    )
    stats = bounds.join(counts, "ticker", "left").join(
        blocks.longest_runs(outliers), "ticker", "left"
    )
    return stats.fillna(0, ["high", "low", "longest_run"]).select(
        "ticker",
        F.col("n").alias("total_points"),
        *named_quantiles,
        F.col("high").alias("high_anomalies"),
        F.col("low").alias("low_anomalies"),
        ((F.col("high") + F.col("low")) * 100 / F.col("n")).alias("anomaly_percentage"),
        F.col("longest_run").alias("consecutive_anomalies"),
    )


def _returns_in_blocks(trades: DataFrame, lookback: int, block_rows: int) -> Blocks:
    blocks = Blocks.of(
        deduplicate_trades(trades, "traded_at", "price"),
        ["ticker"],
        TRADE_ORDER,
        lookback,
        block_rows,
    )
    return blocks.with_rows(
        blocks.rows.withColumn("returns", log_returns("price", blocks.series)).drop(
            "traded_at"
        )
    )


def describe_trades(trades: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Summarise each ticker's valid prices and quantities, with approximate quartiles from mergeable sketches."""
    columns = ("price", "quantity")
    cleaned = deduplicate_trades(trades, *columns).withColumns(
        {name: positive_or_null(name) for name in columns}
    )
    return describe(cleaned, ["ticker"], columns, accuracy).filter(F.col("n") > 0)


def flag_trade_sizes(
    trades: DataFrame,
    quantiles: tuple[float, float] = TAIL_QUANTILES,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Add the ticker's approximate percentile bounds and a ``direction`` to each trade with a valid quantity."""
    valid_trades = deduplicate_trades(
        trades.filter(is_positive("quantity")), "quantity"
    )
    percentiles = F.percentile_approx("quantity", list(quantiles), accuracy)
    bounds = valid_trades.groupBy("ticker").agg(
        F.count("*").alias("n"),
        percentiles[0].alias("lower_bound"),
        percentiles[1].alias("upper_bound"),
    )
    # Sketch merge order is non-deterministic, so checkpoint the bounds to keep them consistent across task retries.
    return join_statistics(valid_trades, checkpoint(bounds), ["ticker"]).select(
        "trade_id",
        "ticker",
        "quantity",
        "lower_bound",
        "upper_bound",
        classify_direction(
            "quantity", F.col("lower_bound"), F.col("upper_bound")
        ).alias("direction"),
    )

"""Incremental updates to a stored volatility history, without a full recompute.

Returns are filled across gaps of any length, so no fixed lookback is sufficient. Instead, each stored row records in
``needs_from`` the date of the earliest close its volatility depends on. A new bar then only needs the closes since the
previous row's ``needs_from``. A small auxiliary table holds each ticker's first day, so new listings can be detected
without scanning old monthly partitions.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import VOL_WINDOW
from sigmatide.functions.numeric import holds
from sigmatide.operators.dedup import to_daily_series, deduplicate_daily_bars
from sigmatide.operators.series import DAILY
from sigmatide.operators.volatility import add_volatility, log_returns
from sigmatide.runtime import checkpoint, spread
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.sources.tables import Table, to_month_key

_CLOSE_COLUMNS = (*BAR_KEY, "bar_id", "close_price")
_DERIVED_COLUMNS = ("returns", "volatility", "needs_from")


def build_incremental_history(bars: DataFrame, window: int = VOL_WINDOW) -> DataFrame:
    """Build a volatility history with the ``needs_from`` column used for incremental updates."""
    return _add_derived_columns(to_daily_series(bars.select(*_CLOSE_COLUMNS)), window)


def record_first_days(table: Table, new_bars: DataFrame) -> None:
    """Upsert each ticker's first day. Call this before writing ``new_bars`` to ``table``.

    A failure between the two writes at worst leaves a date that is too early, which widens reads but loses no rows.
    """
    first_days = _first_days_table(table)
    bar_keys = new_bars.select(*BAR_KEY)
    if table.exists() and not first_days.exists():
        bar_keys = bar_keys.union(table.read().select(*BAR_KEY))
    updates = bar_keys.groupBy("ticker").agg(F.min("bar_date").alias("first_day"))
    if first_days.exists():
        existing = first_days.read().withColumnRenamed("first_day", "known")
        updates = updates.join(existing, "ticker", "left").filter(
            ~holds(F.col("known") <= F.col("first_day"))
        )
    first_days.upsert(updates.select("ticker", "first_day"))


def _first_days_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path}_first_days", ("ticker",))


def compute_upsert_rows(
    table: Table, new_bars: DataFrame, window: int = VOL_WINDOW
) -> DataFrame:
    """Return the rows that ``new_bars`` insert or update in a stored history from ``build_incremental_history``."""
    incoming = deduplicate_daily_bars(new_bars.select(*_CLOSE_COLUMNS))
    history, restart_dates = _read_lookback_months(table, new_bars, window)

    # A null restart date means the ticker had no earlier return, so a new one may be backfilled to its first day.
    compare_columns = ("bar_id", *_DERIVED_COLUMNS)
    lookback_rows = history.join(restart_dates, "ticker").filter(
        ~holds(F.col("bar_date") < F.col("restart"))
    )
    is_unaffected = F.isnotnull("restart") & (
        F.col("bar_date") < F.col("first_arrival")
    )
    existing = lookback_rows.select(
        *_CLOSE_COLUMNS,
        is_unaffected.alias("settled"),
        *(F.col(name).alias(f"old_{name}") for name in compare_columns),
    )

    # At most two rows per day remain, so the merge and the window functions can share one shuffle.
    by_day = spread(
        existing.unionByName(incoming, allowMissingColumns=True), "ticker"
    ).groupBy(*BAR_KEY)
    merged = by_day.agg(
        F.min("bar_id").alias("bar_id"),
        F.min_by("close_price", "bar_id").alias("close_price"),
        (F.count_if("settled") == 0).alias("is_affected"),
        *(F.max(f"old_{name}").alias(f"old_{name}") for name in compare_columns),
    )
    is_unchanged = F.expr(
        " AND ".join(f"{name} <=> old_{name}" for name in compare_columns)
    )
    return (
        _add_derived_columns(merged, window)
        .filter(F.col("is_affected") & ~is_unchanged)
        .select(*_CLOSE_COLUMNS, *_DERIVED_COLUMNS)
    )


def _read_lookback_months(
    table: Table, new_bars: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stored lookback rows and each incoming ticker's ``first_arrival`` and ``restart`` dates.

    Monthly partitions are read from two windows before the earliest new bar. If a ticker needs more history, such as
    after a long trading halt, older partitions are read from its first day and filtered to the tickers that need them.
    """
    first_arrivals = new_bars.groupBy("ticker").agg(
        F.min("bar_date").alias("first_arrival")
    )
    prior_needs_from = F.when(
        F.col("bar_date") < F.col("first_arrival"), F.col("needs_from")
    )

    def get_restart_dates(rows: DataFrame) -> DataFrame:
        return (
            first_arrivals.join(rows, "ticker", "left")
            .groupBy(*first_arrivals.columns)
            .agg(F.max(prior_needs_from).alias("restart"))
        )

    min_bar_date = new_bars.agg(F.min("bar_date")).first()[0] or date.max
    cutoff = (
        min_bar_date - min(timedelta(days=2 * window), min_bar_date - date.min)
    ).replace(day=1)
    recent_rows = table.read(lambda month: month >= to_month_key(cutoff)).filter(
        F.col("bar_date") >= cutoff
    )
    restart_dates = checkpoint(get_restart_dates(recent_rows))
    incomplete_tickers = restart_dates.filter(~holds(F.col("restart") >= cutoff))
    if (first_days := _first_days_table(table)).exists():
        scan_start = (
            incomplete_tickers.join(first_days.read(), "ticker")
            .agg(F.min("first_day"))
            .first()[0]
            or cutoff
        )
    else:
        scan_start = cutoff if incomplete_tickers.isEmpty() else date.min
    if scan_start >= cutoff:
        return recent_rows, restart_dates
    older_partitions = table.read(
        lambda month: to_month_key(scan_start) <= month < to_month_key(cutoff)
    )
    older_rows = older_partitions.filter(F.col("bar_date") < cutoff).join(
        incomplete_tickers, "ticker", "left_semi"
    )
    history = recent_rows.unionByName(checkpoint(older_rows))
    return history, get_restart_dates(history)


def _add_derived_columns(daily_bars: DataFrame, window: int) -> DataFrame:
    with_returns = daily_bars.withColumns(
        {"returns": log_returns(), "needs_from": DAILY.previous("bar_date")}
    )
    source_day = DAILY.forward_filled(
        F.when(F.isnotnull("returns"), F.col("needs_from"))
    )
    filled = with_returns.withColumns(
        {"returns": DAILY.filled("returns"), "needs_from": source_day}
    )
    return add_volatility(filled, window).withColumn(
        "needs_from", DAILY.previous("needs_from", window - 1)
    )

"""Parse the daily price downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.functions.parsing import parse_date, parse_number, parse_ticker
from sigmatide.operators.dedup import first_per_key
from sigmatide.sources.schemas import BAR_KEY, SCHEMAS
from sigmatide.sources.tables import Table

# Maps each numeric bar column to the raw text column it is parsed from.
RAW_NUMERIC_COLUMNS = {
    "open_price": "open_text",
    "high_price": "high_text",
    "low_price": "low_text",
    "close_price": "close_text",
    "volume": "volume_text",
}


def parse_latest_bars(lines: DataFrame) -> DataFrame:
    """Parse one typed bar per ticker and day, using the first matching line of the latest download.

    A later download has the final bar for a day that was still in progress in an earlier one. All values come from
    the selected line, so numbers that fail to parse stay null.
    """
    numeric_columns = [
        parse_number(raw_column).alias(name)
        for name, raw_column in RAW_NUMERIC_COLUMNS.items()
    ]
    latest_lines = first_per_key(
        _with_bar_key(lines), BAR_KEY, F.desc("fetched_at"), F.asc("line_id")
    )
    return latest_lines.dropna(subset=BAR_KEY).select(
        *BAR_KEY, *numeric_columns, "fetched_at", "line_id"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct raw lines with a missing ticker or invalid date, each with its rejection ``reason``."""
    validated_df = _with_bar_key(lines).select(
        *SCHEMAS["bar_downloads"], _rejection_reason().alias("reason")
    )
    return validated_df.dropna(subset="reason").distinct()


def newer_than_stored(lines: DataFrame, store: Table) -> DataFrame:
    """Return the downloaded bars to upsert, with ``is_new`` set where the ticker and day are not yet stored.

    A stored bar with a null ``fetched_at`` did not come from a download, so any downloaded bar supersedes it.
    """
    # Read only the downloaded months and shuffle only the downloaded dates. Both sets are bounded by the calendar.
    bar_dates = _with_bar_key(lines).select("bar_date").distinct()
    stored_bars = store.read_around(bar_dates).join(
        F.broadcast(bar_dates), "bar_date", "left_semi"
    )
    stored_versions = stored_bars.select(
        *BAR_KEY, F.struct("fetched_at", "line_id").alias("_held")
    )
    is_stale = (F.col("_held.fetched_at") > F.col("fetched_at")) | (
        (F.col("_held.fetched_at") == F.col("fetched_at"))
        & (F.col("_held.line_id") <= F.col("line_id"))
    )
    upserts = (
        parse_latest_bars(lines)
        .join(stored_versions, list(BAR_KEY), "left")
        .filter(~is_stale.eqNullSafe(True))
    )
    return upserts.withColumn("is_new", F.isnull("_held")).drop("_held")


def _with_bar_key(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"ticker": parse_ticker("symbol"), "bar_date": parse_date("date_text")}
    )


def _rejection_reason() -> Column:
    return F.when(F.isnull("ticker"), "missing_ticker").when(
        F.isnull("bar_date"), "invalid_date"
    )

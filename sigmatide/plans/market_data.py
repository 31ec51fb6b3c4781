"""Jobs that ingest, maintain and audit the daily bars."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import DAYS_PER_YEAR, VOL_WINDOW
from sigmatide.operators.cleaning import (
    audit_bars,
    nullify_non_finite,
    repair_bars,
    filter_trailing_period,
)
from sigmatide.operators.dedup import to_daily_series, deduplicate_daily_bars
from sigmatide.operators.incremental import (
    record_first_days,
    compute_upsert_rows,
    build_incremental_history,
)
from sigmatide.operators.volatility import RANGE_ESTIMATORS, build_analysis_frame
from sigmatide.runtime import run_concurrently
from sigmatide.sources.bar_store import BarStore
from sigmatide.sources.downloads import (
    parse_latest_bars,
    newer_than_stored,
    rejected_lines,
)
from sigmatide.sources.market import read_bars, read_table
from sigmatide.sources.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS
from sigmatide.sources.tables import OutputFolder, Table

WATERMARK_FORMAT = "until-%Y%m%dT%H%M%S%f"
_ONE_MICROSECOND = timedelta(microseconds=1)


def ingest_bar_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw price downloads into a typed table, deduplicated by ticker and date.

    Writes the result to ``bars``, invalid lines with their rejection reason to ``rejected_lines``, and tickers with
    missing numeric values to ``missing_values``.
    """
    lines = read_table(spark, data_dir, "bar_downloads")
    output = OutputFolder(spark, output_dir, "ingest_bar_downloads")
    bars = output.publish_all(
        bars=parse_latest_bars(lines), rejected_lines=rejected_lines(lines)
    )["bars"]
    output.publish(
        "missing_values", audit_bars(bars, arrival="line_id").filter("has_missing")
    )
    return bars.drop("fetched_at")


def update_market_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily upsert of new downloads into the ``market_data`` table.

    The first run initializes the table from the stored history. ``change_type`` records whether a bar was kept,
    replaced or inserted. Only downloads newer than the stored bar are written, so the job is idempotent. Invalid lines
    are written to ``market_data_rejects``.
    """
    lines = read_table(spark, data_dir, "bar_downloads")
    output = OutputFolder(spark, output_dir, "update_market_data")
    target_table = output.table("market_data", BAR_KEY, by_month="bar_date")
    rejects_table = output.table("market_data_rejects", ("line_id",))

    def upsert_bars() -> None:
        if not target_table.exists():
            history = nullify_non_finite(
                deduplicate_daily_bars(read_bars(spark, data_dir))
            )
            lineage_cols = (
                "CAST(NULL AS timestamp_ntz) AS fetched_at",
                "CAST(NULL AS bigint) AS line_id",
            )
            target_table.replace(
                history.selectExpr(
                    *BAR_KEY,
                    *BAR_NUMERIC_COLUMNS,
                    *lineage_cols,
                    "'kept' AS change_type",
                )
            )
        updates = newer_than_stored(lines, target_table)
        change_type = F.when(F.col("is_new"), "inserted").otherwise("replaced")
        target_table.upsert(
            updates.withColumn("change_type", change_type).drop("is_new")
        )

    run_concurrently(
        spark, upsert_bars, lambda: rejects_table.upsert(rejected_lines(lines))
    )
    return target_table.read().drop("fetched_at", "line_id")


def incremental_volatility_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-12-01", "2025-01-01"),
) -> DataFrame:
    """Incrementally update the ``volatility`` table with new and late-arriving bars.

    Bars are processed in load order: one batch up to each of the ``cutoffs``, then a final batch for the rest.
    Subsequent calls resume from the stored watermark.
    """
    bars = read_bars(spark, data_dir)
    output = OutputFolder(spark, output_dir, "incremental_volatility_update")
    table = output.table("volatility", BAR_KEY, by_month="bar_date")
    max_loaded_at = bars.agg(F.max("loaded_at")).first()[0] or datetime(1970, 1, 1)
    final_cutoff = max_loaded_at + _ONE_MICROSECOND
    for batch_end in sorted(
        {min(datetime.fromisoformat(cutoff), final_cutoff) for cutoff in cutoffs}
        | {final_cutoff}
    ):
        update_volatility_table(table, bars, batch_end)
    return table.read().select(*BAR_KEY, "bar_id", "returns", "volatility")


def update_volatility_table(table: Table, bars: DataFrame, batch_end: datetime) -> None:
    """Merge the bars loaded between the stored watermark and ``batch_end`` (exclusive) into the table.

    The new watermark is committed atomically with the rows, so a restart skips no data. The last microsecond of the
    previous batch is reread because more bars may have landed with that timestamp; reprocessing a bar is a no-op.
    """
    loaded_at = F.col("loaded_at")
    batch = bars.filter(loaded_at < F.lit(str(batch_end)).cast("timestamp_ntz"))
    label = batch_end.strftime(WATERMARK_FORMAT)
    last_label = table.last_label()
    if last_label is None:
        record_first_days(table, batch)
        table.replace(build_incremental_history(batch), label)
    elif (watermark := datetime.strptime(last_label, WATERMARK_FORMAT)) <= batch_end:
        batch = batch.filter(
            loaded_at >= F.lit(str(watermark - _ONE_MICROSECOND)).cast("timestamp_ntz")
        )
        updates = compute_upsert_rows(table, batch)
        if watermark < batch_end or not updates.isEmpty():
            record_first_days(table, batch)
            table.upsert(updates, label)


def bar_store_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    window: int = VOL_WINDOW,
) -> DataFrame:
    """Analyse tickers from a bar store bucketed by ticker, which enables bucket pruning and avoids a shuffle.

    If ``store_dir`` is omitted, all bars are first written to ``bar_store``; pass that ``output_dir`` as ``store_dir``
    in later calls. Returns the filled bars with their returns and all volatility estimators.
    """
    store = BarStore(
        spark,
        f"{OutputFolder(spark, store_dir or output_dir, 'bar_store_analysis').path}/bar_store",
    )
    if store_dir is None:
        store.replace(read_bars(spark, data_dir))
    analysis_df = build_analysis_frame(
        store.read(tickers, start_date, end_date), window
    )
    return analysis_df.select(
        *BAR_KEY, *BAR_NUMERIC_COLUMNS, "returns", "volatility", *RANGE_ESTIMATORS
    )


def trailing_year_bars(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Return the default analysis period: the year ending at each ticker's latest bar, without filling nulls."""
    recent_bars = filter_trailing_period(
        to_daily_series(read_bars(spark, data_dir)), days
    )
    return nullify_non_finite(recent_bars).select(*BAR_KEY, *BAR_NUMERIC_COLUMNS)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each ticker's stored bars for missing values, missing days and duplicate dates."""
    return audit_bars(read_bars(spark, data_dir))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first bar per ticker and date, then fill missing or invalid values from adjacent bars."""
    return repair_bars(
        to_daily_series(read_bars(spark, data_dir)).select(
            *BAR_KEY, *BAR_NUMERIC_COLUMNS
        )
    )

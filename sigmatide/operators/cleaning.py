"""Data quality checks and cleaning for stored bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatide.functions.numeric import finite_or_null, positive_or_null, total
from sigmatide.operators.series import DAILY, Series
from sigmatide.sources.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, PRICE_COLUMNS
from sigmatide.validation import require_columns


def nullify_non_finite(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, leaving zero and negative values unchanged."""
    return bars.withColumns(
        {name: finite_or_null(name) for name in BAR_NUMERIC_COLUMNS}
    )


def nullify_invalid_values(bars: DataFrame) -> DataFrame:
    """Replace non-finite values and non-positive prices (whose logarithm is undefined) with null."""
    numeric_columns = [name for name in bars.columns if name in BAR_NUMERIC_COLUMNS]
    return bars.withColumns(
        {
            name: (
                positive_or_null(name)
                if name in PRICE_COLUMNS
                else finite_or_null(name)
            )
            for name in numeric_columns
        }
    )


def fill_gaps(
    df: DataFrame, columns: Sequence[str], series: Series = DAILY
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each series, and back-fill any leading nulls."""
    require_columns(df, *columns)
    return df.withColumns({name: series.filled(name) for name in columns})


def repair_bars(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Impute missing or invalid numeric values, recording the number filled per row in ``n_filled``."""
    null_count = total(F.isnull(name).cast("int") for name in BAR_NUMERIC_COLUMNS)
    filled_df = fill_gaps(
        nullify_invalid_values(bars).withColumn("n_filled", null_count),
        BAR_NUMERIC_COLUMNS,
        series,
    )
    return filled_df.withColumn("n_filled", F.col("n_filled") - null_count)


def audit_bars(bars: DataFrame, arrival: str = "bar_id") -> DataFrame:
    """Count each ticker's daily bars, duplicates, missing days, and missing values in each day's first-ingested bar."""
    missing_flags = {
        f"missing_{name.removesuffix('_price')}": F.isnull(finite_or_null(name))
        for name in BAR_NUMERIC_COLUMNS
    }
    daily_df = bars.groupBy(*BAR_KEY).agg(
        F.count("*").alias("arrivals"),
        *(F.min_by(flag, arrival).alias(name) for name, flag in missing_flags.items()),
    )
    n_bars = F.count("*")
    report = daily_df.groupBy("ticker").agg(
        n_bars.alias("n_bars"),
        (F.sum("arrivals") - n_bars).alias("n_repeats"),
        (F.datediff(F.max("bar_date"), F.min("bar_date")) + 1 - n_bars).alias(
            "missing_days"
        ),
        *(F.count_if(name).alias(name) for name in missing_flags),
    )
    return report.withColumn("has_missing", F.greatest(*missing_flags) > 0)


def filter_trailing_period(
    bars: DataFrame, days: int, series: Series = DAILY
) -> DataFrame:
    """Keep the last ``days`` days up to each series' latest bar, so the result is independent of the run date."""
    age_days = F.datediff(F.max(series.order).over(series.whole), series.order)
    return bars.withColumn("_age", age_days).filter(F.col("_age") < days).drop("_age")

"""Feature engineering on volatility series for forecasting and anomaly detection."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sigmatide.defaults import FEATURE_WINDOWS, NUM_LAGS, EPSILON
from sigmatide.functions.numeric import finite_or_null, safe_divide
from sigmatide.operators.cleaning import fill_gaps
from sigmatide.operators.series import DAILY, Series
from sigmatide.validation import require_choices, require_columns, require_in_range

SCALINGS = ("zscore", "scaled", "minmax")
VOL_OF_VOL_WINDOW = 10

# Weights this small have no effect on a double-precision average.
_NEGLIGIBLE_WEIGHT = 1e-20
# Block sizes are multiples of this, so common spans share one sort. 3^512 still fits in a double.
_BLOCK_SIZE_UNIT = 512


def add_lags(
    rows: DataFrame, lags: int = NUM_LAGS, series: Series = DAILY
) -> DataFrame:
    """Add ``vol_lag_i``, the volatility i rows earlier."""
    require_in_range("The number of lags", lags, 0)
    return rows.withColumns(
        {
            f"vol_lag_{lag}": series.previous("volatility", lag)
            for lag in range(1, lags + 1)
        }
    )


def add_moving_averages(
    rows: DataFrame, windows: Sequence[int] = FEATURE_WINDOWS, series: Series = DAILY
) -> DataFrame:
    """Add ``vol_ma_w``, the mean of the last w volatilities."""
    return rows.withColumns(
        {
            f"vol_ma_{window}": series.rolling(F.avg, "volatility", window)
            for window in windows
        }
    )


def ema_lookback_rows(span: int) -> int:
    """Return the number of rows after which the EMA weights for this span become negligible."""
    require_in_range("The span", span, 2)
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT, (span - 1) / (span + 1)))


def add_exponential_averages(
    rows: DataFrame, spans: Sequence[int] = FEATURE_WINDOWS, series: Series = DAILY
) -> DataFrame:
    """Add ``vol_ema_w``, the exponential moving average of volatility with weight ((w-1)/(w+1))^j at lag j.

    Decaying old weights at every row is recursive, so newer rows get increasing weights instead, which turns the
    numerator and denominator into cumulative sums. To avoid overflow, the sums reset in blocks longer than the
    EMA lookback, and each block adds the rescaled total of the previous block.
    """
    spans_by_block_size: dict[int, list[int]] = {}
    for span in spans:
        spans_by_block_size.setdefault(
            _BLOCK_SIZE_UNIT * math.ceil(ema_lookback_rows(span) / _BLOCK_SIZE_UNIT), []
        ).append(span)
    for block_size, block_spans in spans_by_block_size.items():
        rows = _add_blockwise_emas(rows, block_spans, block_size, series)
    return rows


def _add_blockwise_emas(
    rows: DataFrame, spans: Sequence[int], block_size: int, series: Series
) -> DataFrame:
    indexed = rows.withColumn("_row", series.position() - 1).selectExpr(
        "*",
        f"_row div {block_size} AS _stretch",
        f"pmod(_row, {block_size}) AS _offset",
    )
    block_window = series.within("_stretch").so_far
    # Equivalent to the series order, and reuses the sort from the cumulative sums.
    preceding_window = Window.partitionBy(*series.keys).orderBy(
        "_stretch", series.order
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    volatility = F.col("volatility")
    is_block_end = F.col("_offset") == block_size - 1
    block_sums = {}
    sums_with_carry = {}
    ema_columns = []
    for span in spans:
        growth = (span + 1) / (span - 1)
        weight = F.when(volatility.isNotNull(), F.pow(growth, "_offset"))
        for name, term in (
            (f"_sum_{span}", volatility * weight),
            (f"_weight_{span}", weight),
        ):
            block_sums[name] = F.sum(F.zeroifnull(term)).over(block_window)
            previous_total = F.last(
                F.when(is_block_end, F.col(name)), ignorenulls=True
            ).over(preceding_window)
            sums_with_carry[name] = (
                F.col(name) + F.zeroifnull(previous_total) * growth**-block_size
            )
        ema_columns.append(
            F.try_divide(f"_sum_{span}", f"_weight_{span}").alias(f"vol_ema_{span}")
        )
    passthrough_columns = [
        name
        for name in rows.columns
        if name not in {f"vol_ema_{span}" for span in spans}
    ]
    return (
        indexed.withColumns(block_sums)
        .withColumns(sums_with_carry)
        .select(*passthrough_columns, *ema_columns)
    )


def add_volatility_features(
    rows: DataFrame, lags: int = NUM_LAGS, series: Series = DAILY
) -> DataFrame:
    """Add the forecasting features: lags, moving averages and exponential moving averages of volatility."""
    require_columns(rows, "volatility")
    return add_exponential_averages(
        add_moving_averages(add_lags(rows, lags, series), series=series), series=series
    )


def add_anomaly_features(
    rows: DataFrame,
    windows: Sequence[int] = FEATURE_WINDOWS,
    series: Series = DAILY,
    column: str = "volatility",
) -> DataFrame:
    """Add rate of change, rolling moments, distance from the moving averages and volatility of volatility.

    Skewness and excess kurtosis are corrected for sample size. A constant window gets standard deviation 0,
    skewness 0, kurtosis -3 and a null distance.
    """
    require_columns(rows, column)
    require_in_range("A window for moments", min(windows), 4)
    window_sizes = sorted({*windows, VOL_OF_VOL_WINDOW})
    rows = rows.withColumn("vol_roc", safe_divide(column, series.previous(column)) - 1)
    power_means = _add_power_means(rows, column, window_sizes, series)
    moments = power_means.withColumns(
        {
            name: moment
            for n in window_sizes
            for name, moment in _central_moments(n).items()
        }
    )
    stats_by_window = {n: _rolling_statistics(n, F.col(column)) for n in window_sizes}
    features = {
        f"vol_{name}_{n}": feature
        for n in windows
        for name, feature in stats_by_window[n].items()
    }
    features["vol_of_vol"] = stats_by_window[VOL_OF_VOL_WINDOW]["std"]
    passthrough_columns = [name for name in rows.columns if name not in features]
    return moments.select(
        *passthrough_columns,
        *(feature.alias(name) for name, feature in features.items()),
    )


def _add_power_means(
    rows: DataFrame, column: str, window_sizes: Sequence[int], series: Series
) -> DataFrame:
    """Add ``_power_k_n``, the k-th moment of the last n values about the current value, for k up to 4.

    Sliding ``skewness`` and ``kurtosis`` aggregates cost about ten times as much as this arithmetic on lags, which all
    window sizes share. Every window contains the current value, which limits floating-point cancellation when
    deriving central moments. ``_present`` counts the consecutive non-null values ending at the current row.
    """
    # Replace nulls before the lags and sums: null checks would make the generated code too long for the JVM to
    # compile. The substituted zeros only affect incomplete windows.
    value, filled = F.col(column), F.col("_filled")
    rows = rows.withColumn("_filled", F.zeroifnull(value))
    offsets = {
        f"_offset_{lag}": F.lag(filled, lag, 0).over(series.ordered) - filled
        for lag in range(1, max(window_sizes))
    }
    means = {}
    for n, power in product(window_sizes, (1, 2, 3, 4)):
        terms = (" * ".join([name] * power) for name in list(offsets)[: n - 1])
        means[f"_power_{power}_{n}"] = F.expr(f"({' + '.join(terms)}) / {n}")
    return rows.withColumns(
        offsets | {"_present": series.streak(value.isNotNull())}
    ).withColumns(means)


def _central_moments(n: int) -> dict[str, Column]:
    """Return the mean offset and the second to fourth central moments, or nulls for an incomplete window."""
    mean, raw_m2, raw_m3, raw_m4 = (
        F.col(f"_power_{power}_{n}") for power in (1, 2, 3, 4)
    )
    moments = (
        mean,
        raw_m2 - mean * mean,
        raw_m3 - mean * (3 * raw_m2 - 2 * mean * mean),
        raw_m4 - mean * (4 * raw_m3 - mean * (6 * raw_m2 - 3 * mean * mean)),
    )
    return {
        f"_m{order}_{n}": F.when(F.col("_present") >= n, moment)
        for order, moment in enumerate(moments, 1)
    }


def _rolling_statistics(n: int, value: Column) -> dict[str, Column]:
    mean_offset, m2, m3, m4 = (F.col(f"_m{order}_{n}") for order in (1, 2, 3, 4))
    stddev = F.sqrt(m2 * (n / (n - 1)))
    is_constant = stddev < EPSILON
    skewness = F.try_divide(m3, m2 * F.sqrt(m2))
    kurtosis = F.try_divide(m4, m2 * m2) - 3
    return {
        "ma": value + mean_offset,
        "std": F.when(is_constant, 0.0).otherwise(stddev),
        "skew": F.when(is_constant, 0.0).otherwise(
            skewness * (math.sqrt(n * (n - 1)) / (n - 2))
        ),
        "kurt": F.when(is_constant, -3.0).otherwise(
            (kurtosis * (n + 1) + 6) * ((n - 1) / ((n - 2) * (n - 3)))
        ),
        "distance_ma": safe_divide(-mean_offset, stddev),
    }


def normalize(
    rows: DataFrame,
    features: Sequence[str],
    methods: Sequence[str] = ("zscore",),
    series: Series = DAILY,
) -> DataFrame:
    """Add ``<feature>_<method>``, scaled within each series, or null if the feature is constant.

    ``zscore`` divides by the sample standard deviation, ``scaled`` by the population standard deviation (matching
    the models), and ``minmax`` rescales to [0, 1].
    """
    require_choices("normalization method", methods, SCALINGS)
    require_columns(rows, *features)
    scaled_columns = {}
    for feature in features:
        mean, min_value, max_value, stddev_samp, stddev_pop = (
            agg_fn(feature).over(series.whole)
            for agg_fn in (F.avg, F.min, F.max, F.stddev_samp, F.stddev_pop)
        )
        scalers = {
            "zscore": (mean, stddev_samp),
            "scaled": (mean, stddev_pop),
            "minmax": (min_value, max_value - min_value),
        }
        for method in methods:
            offset, scale = scalers[method]
            scaled_columns[f"{feature}_{method}"] = safe_divide(
                F.col(feature) - offset, scale
            )
    return rows.withColumns(scaled_columns)


def prepare_for_modeling(
    rows: DataFrame,
    target: str = "volatility",
    features: Sequence[str] | None = None,
    series: Series = DAILY,
) -> DataFrame:
    """Cast the target and features to double, drop rows with a missing target and fill missing feature values.

    Features default to all numeric columns except the target. Explicitly listed features may hold numeric strings.
    """
    id_columns = (*series.keys, series.order)
    if features is None:
        features = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, NumericType)
        ]
    require_columns(rows, target, *features)
    features = [name for name in features if name not in (target, *id_columns)]
    numeric_columns = [
        finite_or_null(F.col(name).try_cast("double")).alias(name)
        for name in (target, *features)
    ]
    return fill_gaps(
        rows.select(*id_columns, *numeric_columns).dropna(subset=target),
        features,
        series,
    )

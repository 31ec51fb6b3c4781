"""Building blocks of the DuckDB statements that check the jobs.

The statements spell out definitions in the plainest way, with no regard for scale, so that they share none of the
jobs' shortcuts.
"""

from sigmatide.sources.schemas import BAR_NUMERIC_COLUMNS, PRICE_COLUMNS


def finite(value: str) -> str:
    """The value if it is finite, else null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def positive(value: str) -> str:
    """The value if it is finite and above zero, else null."""
    return f"CASE WHEN isfinite({value}) AND {value} > 0 THEN {value} END"


def ratio(numerator: str, denominator: str) -> str:
    """The quotient, or null where the denominator is negligible."""
    return f"CASE WHEN {denominator} >= 1e-9 THEN ({numerator}) / ({denominator}) END"


DAILY_WINDOW_SPEC = "PARTITION BY ticker ORDER BY bar_date"


def filled(value: str, series: str = DAILY_WINDOW_SPEC) -> str:
    """The value filled forward, then backward."""
    return f"""coalesce(
        last_value({value} IGNORE NULLS) OVER ({series} ROWS UNBOUNDED PRECEDING),
        first_value({value} IGNORE NULLS) OVER ({series} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


def rolling(
    aggregate: str, value: str, length: int | str = 30, series: str = DAILY_WINDOW_SPEC
) -> str:
    """An aggregate of the last values, null unless all are present."""
    frame = f"({series} ROWS {length} - 1 PRECEDING)"
    return f"CASE WHEN count({value}) OVER {frame} = {length} THEN {aggregate}({value}) OVER {frame} END"


def history_ctes(
    bars: str,
    series: str = DAILY_WINDOW_SPEC,
    window: int | str = 30,
    periods: int = 365,
    price: str = "close_price",
) -> str:
    """Common table expressions: ``history`` adds returns and volatility to ``bars``, and ``scored`` z-scores."""
    return f"""
raw AS (SELECT *, ln({positive(price)} / lag({positive(price)}) OVER ({series})) AS raw_returns FROM {bars}),
returned AS (SELECT *, {filled("raw_returns", series)} AS returns FROM raw),
history AS (
    SELECT *, {rolling("stddev_samp", "returns", window, series)} * sqrt({periods}) AS volatility FROM returned),
scored AS (
    SELECT *, {ratio("volatility - volatility_mean", "volatility_std")} AS z_score
    FROM (SELECT *, {rolling("avg", "volatility", window, series)} AS volatility_mean,
                    {rolling("stddev_samp", "volatility", window, series)} AS volatility_std FROM history))"""


def analysis_cte(series: str = DAILY_WINDOW_SPEC, window: int | str = 30) -> str:
    """Common table expression ``analysed``: the ``history`` with filled numbers and range estimators."""
    prices = ", ".join(
        f"{filled(positive(name), series)} AS {name}" for name in PRICE_COLUMNS
    )
    variances = {
        "parkinson_vol": "h * h / (4 * ln(2))",
        "gk_vol": "h * h / 2 - (2 * ln(2) - 1) * c * c",
        "rs_vol": "h * (h - c) + 2 * c * c",
        "rs_vol_std": """ln(high_price / close_price) * ln(high_price / open_price)
            + ln(low_price / close_price) * ln(low_price / open_price)""",
    }
    means = ", ".join(
        f"{rolling('avg', term, window, series)} AS {name}"
        for name, term in variances.items()
    )
    roots = ", ".join(
        f"CASE WHEN {name} >= 0 THEN sqrt(365 * {name}) END AS {name}"
        for name in variances
    )
    return f"""
repaired AS (SELECT * REPLACE ({prices}, {filled(finite("volume"), series)} AS volume) FROM history),
ranges AS (SELECT *, ln(high_price / low_price) AS h, ln(close_price / open_price) AS c FROM repaired),
analysed AS (SELECT * REPLACE ({roots}) FROM (SELECT *, {means} FROM ranges))"""


def streak(flag: str, series: str = DAILY_WINDOW_SPEC) -> str:
    """The number of successive rows up to this one with the flag set; needs their number in ``place``."""
    return f"place - coalesce(max(place) FILTER (NOT {flag}) OVER ({series} ROWS UNBOUNDED PRECEDING), 0)"


FINITE_NUMBERS = ", ".join(f"{finite(name)} AS {name}" for name in BAR_NUMERIC_COLUMNS)

BARS_CTE = """
bars AS (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY bar_id) = 1)"""
HISTORY_CTES = f"{BARS_CTE}, {history_ctes('bars')}"
ANALYSIS_CTES = f"{HISTORY_CTES}, {analysis_cte()}"

DIRECTION = (
    "CASE WHEN z_score > 2 THEN 'High' WHEN z_score < -2 THEN 'Low' ELSE 'Normal' END"
)

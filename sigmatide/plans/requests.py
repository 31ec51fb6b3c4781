"""Jobs that process all dashboard requests in one batch. Each request is scoped to its own tickers and date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import NUM_REGIME_STATES, VOL_WINDOW
from sigmatide.functions.instruments import currency_of
from sigmatide.operators.anomalies import anomaly_statistics, flag_by_zscore
from sigmatide.operators.cleaning import nullify_non_finite
from sigmatide.operators.clustering import kmeans_per_scope, linkage_per_scope
from sigmatide.operators.detectors import vote_on_anomalies
from sigmatide.operators.hidden_markov import fit_hidden_markov, volatility_models
from sigmatide.operators.networks import fit_networks, forecast_networks
from sigmatide.operators.options import compare_with_iv_known_at
from sigmatide.operators.regimes import current_regimes, with_stationary_start_probs
from sigmatide.operators.requests import (
    REQUEST_SERIES,
    is_date_range_reversed,
    request_coverage,
    requested_bars,
    requested_history,
    unserved_requests,
    join_request_options,
)
from sigmatide.operators.samples import (
    forecast_origins,
    has_enough_samples,
    build_lag_samples,
)
from sigmatide.operators.shapes import volatility_shapes
from sigmatide.operators.summaries import group_characteristics, overview
from sigmatide.operators.volatility import RANGE_ESTIMATORS, build_analysis_frame
from sigmatide.plans.training_steps import successful_fits
from sigmatide.runtime import checkpoint
from sigmatide.sources.market import read_bars, read_table
from sigmatide.sources.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS
from sigmatide.sources.tables import OutputFolder

_REQUEST_TICKER_KEY = ("request_id", "ticker")
_IMPLIED_VOL_COLUMNS = (
    "expiry_iv",
    "implied_volatility",
    "iv_rv_spread",
    "iv_rv_ratio",
)
_ANOMALY_STAT_COLUMNS = (
    "total_points",
    "anomaly_count",
    "anomaly_percentage",
    "consecutive_anomalies",
)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request can be served, and how many of its tickers are unknown or have no data."""
    requests = read_table(spark, data_dir, "analysis_requests")
    assets = read_table(spark, data_dir, "assets")
    return request_coverage(requests, assets, read_bars(spark, data_dir))


def load_requested_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each request's bars without filling nulls. Write requests with reversed dates to ``invalid_requests``."""
    requests = read_table(spark, data_dir, "analysis_requests")
    OutputFolder(spark, output_dir, "load_requested_bars").publish(
        "invalid_requests", requests.filter(is_date_range_reversed())
    )
    bars = nullify_non_finite(requested_bars(requests, read_bars(spark, data_dir)))
    return bars.select("request_id", *BAR_KEY, *BAR_NUMERIC_COLUMNS)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    implied_volatility: bool = False,
) -> DataFrame:
    """Build the analysis frame for each request, using the request's volatility window.

    Writes the frames to ``analysis_frames``, and requests with no rows to ``unserved_requests`` with the reason.
    ``implied_volatility`` adds the columns of ``request_implied_volatility`` to all frames.
    """
    requests = read_table(spark, data_dir, "analysis_requests")
    analysis_frame = build_analysis_frame(
        requested_bars(requests, read_bars(spark, data_dir)),
        F.col("vol_window"),
        REQUEST_SERIES,
    )
    output = OutputFolder(spark, output_dir, "dashboard_refresh")
    columns = (
        "request_id",
        *BAR_KEY,
        "close_price",
        "returns",
        "volatility",
        *RANGE_ESTIMATORS,
    )
    if implied_volatility:
        quotes = read_table(spark, data_dir, "option_quotes")
        columns = (*columns, *_IMPLIED_VOL_COLUMNS)
        analysis_frame = compare_with_iv_known_at(
            checkpoint(analysis_frame), quotes, "requested_at", REQUEST_SERIES
        )
    frames = output.publish("analysis_frames", analysis_frame.select(*columns))
    output.publish("unserved_requests", unserved_requests(requests, frames))
    return frames


def request_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price and volatility per request and ticker, as of the end of the request's date range."""
    history = requested_history(
        read_table(spark, data_dir, "analysis_requests"), read_bars(spark, data_dir)
    )
    return _select_request_output(overview(history, REQUEST_SERIES))


def request_implied_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare realized volatility with implied volatility (IV) as of the request time, for requests that enable it.

    ``expiry_iv`` is the mean mark IV of the currency's options expiring on the bar date, and ``implied_volatility``
    fills its nulls over the date range. Writes the rows to ``implied_volatility_frames``, and requested currencies
    with no matching mark IV to ``currencies_without_options``.
    """
    requests = _load_requests_with_options(spark, data_dir).filter(
        "use_implied_volatility"
    )
    history = requested_history(requests, read_bars(spark, data_dir))
    history = checkpoint(
        history.select(*REQUEST_SERIES.keys, "bar_date", "requested_at", "volatility")
    )
    quotes = read_table(spark, data_dir, "option_quotes")
    iv_comparison = compare_with_iv_known_at(
        history, quotes, "requested_at", REQUEST_SERIES
    ).drop("requested_at")
    output = OutputFolder(spark, output_dir, "request_implied_volatility")
    frames = output.publish(
        "implied_volatility_frames", _select_request_output(iv_comparison)
    )
    iv_counts = frames.groupBy(
        "request_id", currency_of("ticker").alias("currency")
    ).agg(F.count("expiry_iv").alias("n"))
    output.publish("currencies_without_options", iv_counts.filter("n = 0").drop("n"))
    return frames


def request_regimes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_states: int = NUM_REGIME_STATES,
) -> DataFrame:
    """Return each requested ticker's regime at the end of the date range, using a model fitted on that range only.

    Tickers with too few observations or constant volatility in the range are omitted. Tickers whose fit fails are
    also omitted, and are written to ``failed_fits``.
    """
    history = _load_requested_volatilities(spark, data_dir)
    output = OutputFolder(spark, output_dir, "request_regimes")
    models = successful_fits(
        fit_hidden_markov(history, n_states=n_states, series=REQUEST_SERIES),
        _REQUEST_TICKER_KEY,
        output,
    )
    return _select_request_output(
        current_regimes(
            history,
            with_stationary_start_probs(volatility_models(models)),
            REQUEST_SERIES,
        )
    )


def request_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each requested ticker's volatility beyond the date range, using a network trained on the full range.

    Each request sets its own network type and horizon. Tickers with too few samples in the range are omitted. Tickers
    whose training fails are also omitted, and are written to ``failed_fits``.
    """
    history = _load_requested_volatilities(spark, data_dir)
    requests = _load_requests_with_options(spark, data_dir)
    samples = (
        build_lag_samples(history, series=REQUEST_SERIES)
        .filter(has_enough_samples())
        .withColumn("is_test", F.lit(False))
    )
    fit_results = fit_networks(
        samples.join(requests.select("request_id", "model_type"), "request_id"),
        REQUEST_SERIES,
    )
    models = successful_fits(
        fit_results,
        _REQUEST_TICKER_KEY,
        OutputFolder(spark, output_dir, "request_forecasts"),
    )
    horizons = requests.groupBy("request_id").agg(
        F.max("forecast_horizon").alias("horizon")
    )
    origins = forecast_origins(history, series=REQUEST_SERIES).join(
        horizons, "request_id"
    )
    forecasts = forecast_networks(models, origins, F.col("horizon"), REQUEST_SERIES)
    requested_steps = forecasts.join(
        requests.select("request_id", "forecast_horizon"), "request_id"
    )
    requested_steps = requested_steps.filter(F.col("step") <= F.col("forecast_horizon"))
    return _select_request_output(
        requested_steps.drop("model_id", "model_type", "as_of", "forecast_horizon")
    )


def request_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly statistics per request and ticker, using the request's window and threshold."""
    history = requested_history(
        read_table(spark, data_dir, "analysis_requests"), read_bars(spark, data_dir)
    )
    flagged = flag_by_zscore(
        history,
        "volatility",
        F.col("vol_window"),
        F.col("anomaly_threshold"),
        REQUEST_SERIES,
    )
    return anomaly_statistics(flagged, series=REQUEST_SERIES).select(
        *_REQUEST_TICKER_KEY, *_ANOMALY_STAT_COLUMNS, "last_anomaly"
    )


def request_ensemble_anomalies(
    spark: SparkSession, data_dir: str, recent: int = 10
) -> DataFrame:
    """Return statistics and the latest dates of z-score or percentile anomalies, per request and ticker.

    Volatility uses the request's window. The detectors run with default settings on the request's date range only.
    """
    history = requested_history(
        read_table(spark, data_dir, "analysis_requests"), read_bars(spark, data_dir)
    )
    votes = vote_on_anomalies(history, ("zscore", "percentile"), series=REQUEST_SERIES)
    return _select_request_output(
        anomaly_statistics(votes, "ensemble_anomaly", REQUEST_SERIES, recent).drop(
            "last_anomaly"
        )
    )


def request_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each request's tickers by dynamic time warping on volatility, using the request's cluster count."""
    requests = read_table(spark, data_dir, "analysis_requests")
    history = requested_history(requests, read_bars(spark, data_dir), VOL_WINDOW)
    labels = linkage_per_scope(
        _join_cluster_counts(
            requests, volatility_shapes(history, "request_id", REQUEST_SERIES)
        )
    )
    return labels.withColumnRenamed("scope", "request_id")


def request_clustering_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster each request's tickers with the requested method and summarize each cluster over the date range.

    Requests with volatility data for fewer than two tickers are written to ``unclustered_requests``.
    """
    requests = _load_requests_with_options(spark, data_dir)
    history = requested_history(requests, read_bars(spark, data_dir), VOL_WINDOW)
    history = checkpoint(
        history.select(*REQUEST_SERIES.keys, "bar_date", "volatility", "returns")
    )
    shapes = volatility_shapes(history, "request_id", REQUEST_SERIES)
    uses_kmeans = F.col("clustering_method") == "kmeans"
    kmeans_labels = kmeans_per_scope(
        _join_cluster_counts(requests.filter(uses_kmeans), shapes)
    )
    labels = kmeans_labels.unionByName(
        linkage_per_scope(_join_cluster_counts(requests.filter(~uses_kmeans), shapes))
    )
    labels = checkpoint(labels.withColumnRenamed("scope", "request_id"))
    unclustered = requests.select("request_id", "start_date", "end_date").join(
        labels, "request_id", "left_anti"
    )
    OutputFolder(spark, output_dir, "request_clustering_report").publish(
        "unclustered_requests", unclustered
    )
    return group_characteristics(history, labels, "cluster_id", within=["request_id"])


def _load_requests_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_request_options(
        *(
            read_table(spark, data_dir, name)
            for name in ("analysis_requests", "request_options")
        )
    )


def _join_cluster_counts(requests: DataFrame, shapes: DataFrame) -> DataFrame:
    return shapes.join(
        requests.select(F.col("request_id").alias("scope"), "n_clusters"), "scope"
    )


def _load_requested_volatilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested volatility series, checkpointed because both training and inference use them."""
    history = requested_history(
        read_table(spark, data_dir, "analysis_requests"), read_bars(spark, data_dir)
    )
    return checkpoint(
        history.select(*REQUEST_SERIES.keys, "bar_date", "volatility").dropna()
    )


def _select_request_output(rows: DataFrame) -> DataFrame:
    return rows.select(
        "request_id",
        "ticker",
        *(name for name in rows.columns if name not in REQUEST_SERIES.keys)
    )

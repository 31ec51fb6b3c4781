"""Schemas of the market tables. Timestamps are in UTC and stored without a time zone."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_NUMERIC_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("ticker", "bar_date")

NETWORK_LAYERS = (
    "array<struct<kernel:array<double>,recurrent:array<double>,bias:array<double>>>"
)
REGIME_STATES = "array<struct<mean:double,variance:double,start_prob:double,transition:array<double>>>"

SCHEMAS = {
    "assets": {"ticker": "string", "short_name": "string", "sector": "string"},
    "daily_bars": {
        "bar_id": "bigint",
        "ticker": "string",
        "bar_date": "date",
        **dict.fromkeys(BAR_NUMERIC_COLUMNS, "double"),
        "loaded_at": "timestamp_ntz",
    },
    "bar_downloads": {
        "line_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "symbol": "string",
        "date_text": "string",
        "open_text": "string",
        "high_text": "string",
        "low_text": "string",
        "close_text": "string",
        "volume_text": "string",
    },
    "trades": {
        "trade_id": "bigint",
        "ticker": "string",
        "traded_at": "timestamp_ntz",
        "price": "double",
        "quantity": "double",
        "received_at": "timestamp_ntz",
    },
    "option_quotes": {
        "quote_id": "bigint",
        "quoted_at": "timestamp_ntz",
        "instrument_name": "string",
        "last_price": "double",
        "mark_iv": "double",
    },
    "chain_responses": {
        "response_id": "bigint",
        "currency": "string",
        "fetched_at": "timestamp_ntz",
        "spot_body": "string",
        "chain_body": "string",
    },
    "analysis_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "tickers": "array<string>",
        "start_date": "date",
        "end_date": "date",
        "vol_window": "int",
        "anomaly_threshold": "double",
        "n_clusters": "int",
    },
    "request_options": {
        "request_id": "bigint",
        "model_type": "string",
        "forecast_horizon": "int",
        "clustering_method": "string",
        "use_implied_volatility": "boolean",
    },
    "regime_models": {
        "ticker": "string",
        "created_at": "timestamp_ntz",
        "scaler_mean": "double",
        "scaler_scale": "double",
        "states": REGIME_STATES,
    },
    "forecast_models": {
        "model_id": "bigint",
        "ticker": "string",
        "model_type": "string",
        "created_at": "timestamp_ntz",
        "blend_weight": "double",
        "scaler_mean": "array<double>",
        "scaler_scale": "array<double>",
        "layers": NETWORK_LAYERS,
    },
    "forecast_log": {
        "prediction_id": "bigint",
        "model_id": "bigint",
        "prediction_date": "date",
        "forecast_values": "array<double>",
        "confidence_interval": "struct<lows:array<double>,highs:array<double>>",
    },
    "alert_reviews": {
        "review_id": "bigint",
        "ticker": "string",
        "bar_date": "date",
        "probability": "double",
        "confirmed": "boolean",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())

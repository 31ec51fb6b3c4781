"""Load models from the market tables or from the ``output_dir`` of an earlier training job."""

from pyspark.sql import DataFrame, SparkSession

from sigmatide.operators.hidden_markov import volatility_models
from sigmatide.sources.market import read_table
from sigmatide.sources.schemas import SCHEMAS
from sigmatide.sources.tables import Table


def read_networks(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Read networks from ``model_dir`` if given, otherwise from ``forecast_models``, using that table's schema."""
    if model_dir is None:
        return read_table(spark, data_dir, "forecast_models")
    return (
        Table(spark, f"{model_dir}/forecasters")
        .read()
        .select(*SCHEMAS["forecast_models"])
    )


def read_regime_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Read regime models from ``model_dir`` if given, otherwise from ``regime_models``, using that table's schema."""
    if model_dir is None:
        return read_table(spark, data_dir, "regime_models")
    trained_models = (
        Table(spark, f"{model_dir}/regime_models")
        .read()
        .filter("features[0] = 'volatility'")
    )
    return volatility_models(trained_models).select(*SCHEMAS["regime_models"])

"""Inference on regime models with the ``regime_models`` table schema, and summary statistics for decoded states."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmatide.functions.markov import long_run_distribution, transition_power
from sigmatide.functions.numeric import array_sum
from sigmatide.operators.series import DAILY, Series
from sigmatide.validation import require_in_range

# Regime names in ascending order of mean volatility, and the fallback when there is no data to classify.
REGIME_NAMES = ["Low", "Medium", "High", "Very High", "Extreme"]
NO_DATA_REGIME = "No recent data"


def regime_names(means: Column) -> Column:
    """Return each state's regime name based on the rank of its mean, breaking ties by state index."""

    def get_name(mean: Column, state: Column) -> Column:
        rank = F.size(
            F.filter(
                means,
                lambda other, index: (other < mean)
                | ((other == mean) & (index < state)),
            )
        )
        return F.coalesce(
            F.get(F.lit(REGIME_NAMES), rank),
            F.concat(F.lit("State_"), rank.cast("string")),
        )

    return F.transform(means, get_name)


def unscale_state_parameters(models: DataFrame) -> DataFrame:
    """Add per-state arrays: ``means`` and ``deviations`` on the original scale, and their ``regimes`` names."""
    scale = F.col("scaler_scale")
    unscaled = {
        "means": F.transform(
            "states.mean", lambda mean: F.col("scaler_mean") + scale * mean
        ),
        "deviations": F.transform(
            "states.variance", lambda variance: scale * F.sqrt(variance)
        ),
    }
    return models.withColumns(unscaled).withColumn(
        "regimes", regime_names(F.col("means"))
    )


def state_statistics(models: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Return one row per model and state: regime, mean, std, and start, stationary and transition probabilities."""
    state_arrays = {
        "regime": F.col("regimes"),
        "state_mean": F.col("means"),
        "state_std": F.col("deviations"),
        "start_prob": F.col("states.start_prob"),
        "stationary_prob": long_run_distribution(
            F.col("states.start_prob"), F.col("states.transition")
        ),
        "transition": F.col("states.transition"),
    }
    states = F.posexplode(F.arrays_zip(*state_arrays)).alias("state", "fields")
    exploded = (
        unscale_state_parameters(models)
        .withColumns(state_arrays)
        .select("ticker", *extra_cols, states)
    )
    return exploded.select("ticker", "state", "fields.*", *extra_cols)


def forecast_state_probabilities(models: DataFrame, n_steps: int) -> DataFrame:
    """Compute the transition probability over ``n_steps`` steps for every pair of states."""
    require_in_range("The number of steps", n_steps, 1)
    with_regimes = models.withColumn("regimes", regime_names(F.col("states.mean")))
    return _explode_matrix(
        with_regimes,
        transition_power(F.col("states.transition"), n_steps),
        "probability",
    ).select(
        "ticker",
        "from_state",
        "to_state",
        F.get("regimes", "from_state").alias("from_regime"),
        F.get("regimes", "to_state").alias("to_regime"),
        "probability",
    )


def _explode_matrix(models: DataFrame, matrix: Column, value_col: str) -> DataFrame:
    matrix_rows = models.select("*", F.posexplode(matrix).alias("from_state", "_row"))
    return matrix_rows.select(
        *models.columns, "from_state", F.posexplode("_row").alias("to_state", value_col)
    )


def classify_regimes(history: DataFrame, models: DataFrame) -> DataFrame:
    """Assign each volatility value to the nearest ``state`` and ``regime`` by absolute z-score (``distance``)."""
    states = unscale_state_parameters(models).select(
        "ticker", "means", "deviations", "regimes"
    )
    classified = (
        history.dropna(subset="volatility")
        .join(states, "ticker")
        .withColumn("nearest", _nearest_state())
    )
    regime = F.get("regimes", "nearest.state").alias("regime")
    return classified.select(
        *history.columns, "nearest.state", regime, "nearest.distance"
    )


def _nearest_state() -> Column:
    def build_candidate(mean: Column, state: Column) -> Column:
        distance = F.abs(F.col("volatility") - mean) / F.get("deviations", state)
        return F.struct(
            distance.alias("distance"), mean.alias("mean"), state.alias("state")
        )

    return F.array_min(F.transform("means", build_candidate))


def current_regimes(
    history: DataFrame, models: DataFrame, series: Series = DAILY
) -> DataFrame:
    """Infer each model's current regime using only the latest volatility value of its series.

    ``state`` is the most probable state with the start probabilities as the prior, and ``probability`` its posterior.
    ``regime`` names the nearest state, as in ``classify_regimes``. A series with no volatility data gets state -1.
    """
    latest = (
        history.dropna(subset="volatility")
        .groupBy(*series.keys)
        .agg(
            F.max(series.order).alias("as_of"),
            F.max_by("volatility", series.order).alias("volatility"),
        )
    )

    def compute_log_weight(start_prob: Column, state: Column) -> Column:
        std = F.get("deviations", state)
        z_score = (F.col("volatility") - F.get("means", state)) / std
        return F.log(start_prob) - F.log(std) - z_score * z_score / 2

    # Use log space because all densities underflow far from every state mean. A zero start probability yields null.
    scored = (
        unscale_state_parameters(models)
        .join(latest, list(series.keys), "left")
        .withColumn("weights", F.transform("states.start_prob", compute_log_weight))
    )
    max_log_weight = F.array_max("weights")
    relative_weights = F.transform(
        "weights", lambda log_weight: F.zeroifnull(F.exp(log_weight - max_log_weight))
    )
    regime = F.when(F.isnull("volatility"), NO_DATA_REGIME).otherwise(
        F.get("regimes", _nearest_state()["state"])
    )
    return scored.select(
        *series.keys,
        "as_of",
        "volatility",
        (F.zeroifnull(F.array_position("weights", max_log_weight)) - 1)
        .cast("int")
        .alias("state"),
        F.zeroifnull(F.try_divide(F.lit(1.0), array_sum(relative_weights))).alias(
            "probability"
        ),
        regime.alias("regime"),
    )


def with_stationary_start_probs(models: DataFrame) -> DataFrame:
    """Replace each model's start probabilities with its stationary distribution.

    A model fitted on a single sequence puts almost all start probability on that sequence's initial state. The
    stationary distribution is the appropriate prior for classifying an isolated bar from any other time.
    """
    stationary_probs = long_run_distribution(
        F.col("states.start_prob"), F.col("states.transition")
    )
    updated_states = F.zip_with(
        "states",
        stationary_probs,
        lambda state, prob: state.withField("start_prob", prob),
    )
    return models.withColumn("states", updated_states)


def summarize_durations(decoded: DataFrame, series: Series = DAILY) -> DataFrame:
    """Compute the run count and run-length statistics, in bars, for each series and state."""
    # Gaps and islands: the number of preceding bars in other states is constant within a run.
    run_id = series.position() - series.within("state").position()
    runs = (
        decoded.withColumn("run", run_id).groupBy(*series.keys, "state", "run").count()
    )
    return runs.groupBy(*series.keys, "state").agg(
        F.count("*").alias("frequency"),
        F.avg("count").alias("mean_duration"),
        F.median("count").alias("median_duration"),
        F.max("count").alias("max_duration"),
        F.min("count").alias("min_duration"),
    )


def summarize_transitions(decoded: DataFrame, models: DataFrame) -> DataFrame:
    """Return the transition count and the observed and fitted probabilities for each model and ordered state pair."""
    keys = ["ticker", "from_state", "to_state"]
    observed = decoded.select(
        "ticker",
        DAILY.previous("state").alias("from_state"),
        F.col("state").alias("to_state"),
    )
    counts = (
        _explode_matrix(models, F.col("states.transition"), "model_prob")
        .join(observed.groupBy(*keys).agg(F.count("*").alias("n_moves")), keys, "left")
        .fillna(0, "n_moves")
    )
    n_outgoing = F.sum("n_moves").over(Window.partitionBy("ticker", "from_state"))
    return counts.select(
        *keys,
        "n_moves",
        F.try_divide("n_moves", n_outgoing).alias("observed_prob"),
        "model_prob",
    )

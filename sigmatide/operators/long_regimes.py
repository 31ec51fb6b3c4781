"""Hidden Markov models for series too long for one task, such as per-trade volatility of the most traded ticker.

Series are split into chunks: one row per ``ticker`` and ``block``, with its ``values`` in order. Viterbi decoding is
exact. Each chunk is reduced to a small matrix of best scores between its start and end states, a ticker's matrices are
chained to find the states at chunk boundaries, and each chunk is then decoded independently. Training alternates
decoding with re-estimation using Spark aggregations (segmental k-means; Juang and Rabiner 1990).

Models use the same scaler and ``states`` columns as the ``regime_models`` table, so its models can be decoded here too.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatide.defaults import EPSILON, NUM_REGIME_STATES
from sigmatide.functions.numeric import array_sum, holds
from sigmatide.kernels.hmm import MIN_PROBABILITY, log_densities
from sigmatide.kernels.max_plus import Trellis, build_step_matrices
from sigmatide.operators.hidden_markov import MIN_OBSERVATIONS
from sigmatide.operators.joins import join_statistics
from sigmatide.operators.long_series import Blocks, exact_percentiles
from sigmatide.operators.series import Series
from sigmatide.runtime import checkpoint, spill
from sigmatide.validation import require_in_range

MAX_STATES = 5
MAX_ITERATIONS = 20
# A fit has converged once an iteration improves the log-likelihood by less than this per observation.
TOLERANCE = 1e-3
# Variance floor in standardized units. Prevents a state from collapsing onto one repeated value.
MIN_VARIANCE = 1e-6
# Each model row takes a few hundred bytes.
MAX_BROADCAST_MODELS = 100_000

_CHUNK_SERIES = Series(("ticker",), "block")
_PARAMETER_COLUMNS = ("scaler_mean", "scaler_scale", "states")
_STATE_FIELDS = ("mean", "variance", "start_prob", "transition")
_N_MOMENTS = 3


def pack_chunks(blocks: Blocks, value_column: str, id_column: str) -> DataFrame:
    """Pack the non-missing values into materialized chunks. ``ids`` holds their ``id_column`` in the same order."""
    packed = blocks.series.packed(
        blocks.own_rows().dropna(subset=value_column), id_column, value_column
    )
    columns = F.col("rows")[id_column].alias("ids"), F.col("rows")[value_column].alias(
        "values"
    )
    return spill(packed.select("ticker", "block", *columns))


def decode_chunks(chunks: DataFrame, models: DataFrame) -> DataFrame:
    """Add each chunk's ``model`` and segment of the Viterbi ``path``, dropping tickers without a model."""

    @F.pandas_udf("array<int>")
    def decode_paths(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [_viterbi_path(**row).astype(np.int32) for row in rows.to_dict("records")]
        )

    chunk_metadata = chunks.groupBy("ticker").agg(
        F.count("*").alias("n"), F.min("block").alias("first_block")
    )
    models_with_metadata = checkpoint(
        models.select("ticker", *_PARAMETER_COLUMNS).join(chunk_metadata, "ticker")
    )
    with_boundaries = _add_boundary_states(chunks, models_with_metadata, chunks.count())
    return with_boundaries.select(
        *chunks.columns,
        "model",
        decode_paths(F.struct("values", "model", "ends")).alias("path"),
    )


def fit_chunks(
    chunks: DataFrame,
    n_states: int = NUM_REGIME_STATES,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit a model to each non-constant series with enough observations. States are numbered by ascending mean.

    ``log_likelihoods`` holds the Viterbi path's log-likelihood per iteration, in the original units, and is
    non-decreasing. Series that have ``converged`` are excluded from later iterations.
    """
    require_in_range("The number of states", n_states, 2, MAX_STATES)
    require_in_range("The number of iterations", max_iterations, 1)
    models = reduce(
        DataFrame.unionByName,
        _iter_completed_fits(chunks, n_states, max_iterations, tolerance),
    )
    state_order = F.array_sort(
        F.transform(
            "states", lambda state, index: F.struct(state["mean"], index.alias("at"))
        )
    )["at"]

    def reorder_by_mean(values: Column) -> Column:
        return F.transform(state_order, lambda index: values[index])

    states = F.transform(
        "states",
        lambda state: state.withField(
            "transition", reorder_by_mean(state["transition"])
        ),
    )
    unscaled = F.transform(
        "log_likelihoods", lambda value: value - F.col("n") * F.log("scaler_scale")
    )
    return models.withColumns(
        {"states": reorder_by_mean(states), "log_likelihoods": unscaled}
    ).select(
        "ticker",
        *_PARAMETER_COLUMNS,
        "n",
        "log_likelihoods",
        F.size("log_likelihoods").alias("iterations"),
        "converged",
    )


def _iter_completed_fits(
    chunks: DataFrame, n_states: int, max_iterations: int, tolerance: float
) -> Iterator[DataFrame]:
    chunks, n_chunks = chunks.select("ticker", "block", "values"), chunks.count()
    models = _initialize_models(chunks, n_states, n_chunks)
    gain = F.col("log_likelihood") - F.try_element_at("log_likelihoods", F.lit(-1))
    convergence_columns = {
        "converged": holds(gain < tolerance * F.col("n")),
        "log_likelihoods": F.array_append("log_likelihoods", F.col("log_likelihood")),
    }

    @F.pandas_udf("array<double>")
    def compute_path_stats(rows: pd.DataFrame) -> pd.Series:
        records = rows.to_dict("records")
        return pd.Series(
            [
                _compute_sufficient_statistics(
                    row["values"], row["model"], _viterbi_path(**row), row["ends"]
                )
                for row in records
            ]
        )

    stats_columns = {
        "tally": compute_path_stats(F.struct("values", "model", "ends")),
        "log_likelihood": F.col("ends.log_likelihood"),
    }
    for _ in range(max_iterations):
        chunk_stats = _add_boundary_states(chunks, models, n_chunks).withColumns(
            stats_columns
        )
        models = checkpoint(
            _reestimate_models(chunk_stats, n_states)
            .withColumns(convergence_columns)
            .drop("log_likelihood")
        )
        yield models.where("converged")
        models = models.where("NOT converged")
        if models.isEmpty():
            break
    yield models


def _initialize_models(chunks: DataFrame, n_states: int, n_chunks: int) -> DataFrame:
    """Initialize models deterministically from quantile bins of each series' distinct values."""
    values = chunks.select("ticker", "block", F.explode("values").alias("value"))
    scalers = values.groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.min("block").alias("first_block"),
        F.avg("value").alias("scaler_mean"),
        F.stddev_pop("value").alias("scaler_scale"),
        (F.max("value") - F.min("value")).alias("span"),
    )
    quantiles = {f"edge_{index}": index / n_states for index in range(1, n_states)}
    bin_edges = exact_percentiles(
        values.drop("block").distinct(), ["ticker"], "value", quantiles, ["ticker"]
    )
    uniform_prob = F.lit(1 / n_states)
    default_state = _state(
        F.lit(0.0), F.lit(1.0), uniform_prob, F.array_repeat(uniform_prob, n_states)
    )
    initial_columns = {
        "states": F.array_repeat(default_state, n_states),
        "log_likelihoods": F.array().cast("array<double>"),
    }
    trainable = scalers.where(
        (F.col("n") >= MIN_OBSERVATIONS) & (F.col("span") > EPSILON)
    ).drop("span")
    models = trainable.join(
        bin_edges.select("ticker", F.array(*quantiles).alias("edges")), "ticker"
    ).withColumns(initial_columns)

    @F.pandas_udf("array<double>")
    def compute_bin_stats(rows: pd.DataFrame) -> pd.Series:
        pairs = zip(rows["values"], rows["model"])
        return pd.Series(
            [
                _compute_sufficient_statistics(
                    chunk, model, np.searchsorted(model["edges"], chunk), None
                )
                for chunk, model in pairs
            ]
        )

    stats_columns = {
        "tally": compute_bin_stats(F.struct("values", "model")),
        "log_likelihood": F.lit(0.0),
    }
    chunk_stats = _join_to_chunks(
        chunks, _nest_model_columns(checkpoint(models)), n_chunks
    ).withColumns(stats_columns)
    return checkpoint(
        _reestimate_models(chunk_stats, n_states).drop("edges", "log_likelihood")
    )


def _reestimate_models(chunk_stats: DataFrame, n_states: int) -> DataFrame:
    """Compute maximum-likelihood parameters from the sufficient statistics. Unvisited states are left unchanged.

    Start probabilities stay uniform because they cannot be estimated from a series' single starting state.
    """
    stride = _N_MOMENTS + n_states
    state_sum_exprs = (
        ", ".join(f"sum(tally[{state * stride + offset}])" for offset in range(stride))
        for state in range(n_states)
    )
    sums = F.array(*(F.expr(f"array({exprs})") for exprs in state_sum_exprs)).alias(
        "sums"
    )
    log_likelihood = F.max("log_likelihood").alias("log_likelihood")
    ticker_stats = chunk_stats.groupBy("ticker").agg(
        F.first("model").alias("model"), log_likelihood, sums
    )

    def update_state(old_state: Column, stats: Column) -> Column:
        mean = F.try_divide(stats[1], stats[0])
        transition_counts = F.slice(stats, _N_MOMENTS + 1, n_states)
        variance = F.try_divide(stats[2], stats[0]) - mean * mean
        n_transitions = array_sum(transition_counts)
        transition_probs = F.transform(
            transition_counts,
            lambda count: (count / n_transitions + MIN_PROBABILITY)
            / (1 + n_states * MIN_PROBABILITY),
        )
        return _state(
            F.coalesce(mean, old_state["mean"]),
            F.greatest(
                F.coalesce(variance, old_state["variance"]), F.lit(MIN_VARIANCE)
            ),
            old_state["start_prob"],
            F.when(n_transitions > 0, transition_probs).otherwise(
                old_state["transition"]
            ),
        )

    models = ticker_stats.select("ticker", "model.*", "log_likelihood", "sums")
    return models.withColumn("states", F.zip_with("states", "sums", update_state)).drop(
        "sums"
    )


def _state(*fields: Column) -> Column:
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, _STATE_FIELDS, strict=True))
    )


def _nest_model_columns(models: DataFrame) -> DataFrame:
    return models.select(
        "ticker", "n", F.struct(*models.drop("ticker").columns).alias("model")
    )


def _join_to_chunks(chunks: DataFrame, table: DataFrame, n_chunks: int) -> DataFrame:
    """Join a checkpointed table with one row per ticker or chunk. If ``n_chunks`` is small, broadcast without a count."""
    join_keys = [name for name in ("ticker", "block") if name in table.columns]
    if n_chunks <= MAX_BROADCAST_MODELS:
        return chunks.join(F.broadcast(table), join_keys)
    return join_statistics(chunks, table, join_keys, MAX_BROADCAST_MODELS)


def _add_boundary_states(
    chunks: DataFrame, models: DataFrame, n_chunks: int
) -> DataFrame:
    """Add each chunk's ``model`` and Viterbi boundary states (``ends``). ``models`` needs ``n`` and ``first_block``."""

    @F.pandas_udf("array<double>")
    def compute_best_scores(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [_build_trellis(**row).best.ravel() for row in rows.to_dict("records")]
        )

    @F.pandas_udf(
        "array<struct<is_first: boolean, before: int, last: int, log_likelihood: double>>"
    )
    def resolve_boundaries(scores: pd.Series, state_counts: pd.Series) -> pd.Series:
        return pd.Series(list(map(_resolve_boundary_states, scores, state_counts)))

    is_first = (F.col("block") == F.col("model.first_block")).alias("is_first")
    scores = compute_best_scores(F.struct("values", "model", is_first))
    by_ticker = (
        _join_to_chunks(chunks, _nest_model_columns(models), n_chunks)
        .withColumn("scores", scores)
        .groupBy("ticker", "n")
    )
    # Blocks scale with the square root of the table size, so even the longest series has few enough to fit in one row.
    sorted_scores = F.sort_array(F.collect_list(F.struct("block", "scores"))).alias(
        "rows"
    )
    ticker_scores = by_ticker.agg(F.first("model").alias("model"), sorted_scores)
    boundary_states = resolve_boundaries(
        F.flatten("rows.scores"), F.size("model.states")
    )
    chunk_boundaries = _CHUNK_SERIES.unpacked(
        ticker_scores, "ends", boundary_states, ("n", "model")
    ).drop("scores")
    return _join_to_chunks(chunks, checkpoint(chunk_boundaries), n_chunks)


def _standardize(values: np.ndarray, model: dict) -> np.ndarray:
    return (values - model["scaler_mean"]) / model["scaler_scale"]


def _build_trellis(values: np.ndarray, model: dict, is_first: bool) -> Trellis:
    means, variances, start_probs, transition_probs = (
        np.array([state[name] for state in model["states"]]) for name in _STATE_FIELDS
    )
    log_emissions = log_densities(
        _standardize(values, model)[None], means[:, None], variances[:, None, None]
    )
    return Trellis(
        build_step_matrices(
            log_emissions, transition_probs, start_probs if is_first else None
        )
    )


def _resolve_boundary_states(scores: np.ndarray, n_states: int) -> list[tuple]:
    """Chain a series' score matrices to find the Viterbi states just before and at the end of each chunk."""
    trellis = Trellis(scores.reshape(-1, n_states, n_states).transpose(1, 2, 0))
    states = [0, *trellis.path(0, trellis.best[0].argmax()).tolist()]
    return [
        (index == 0, *ends, trellis.best[0].max())
        for index, ends in enumerate(pairwise(states))
    ]


def _viterbi_path(values: np.ndarray, model: dict, ends: dict) -> np.ndarray:
    return _build_trellis(values, model, ends["is_first"]).path(
        ends["before"], ends["last"]
    )


def _compute_sufficient_statistics(
    values: np.ndarray, model: dict, path: np.ndarray, ends: dict | None
) -> np.ndarray:
    """Return a flat array with, per state, the count, sum and sum of squares of scaled values, then transition counts."""
    n_states = len(model["states"])
    scaled = _standardize(values, model)
    states = (
        path if ends is None or ends["is_first"] else np.append(ends["before"], path)
    )
    transition_counts = np.bincount(
        states[:-1] * n_states + states[1:], minlength=n_states**2
    ).reshape(n_states, -1)
    return np.column_stack(
        [
            *(
                np.bincount(path, scaled**power, n_states)
                for power in range(_N_MOMENTS)
            ),
            transition_counts,
        ]
    ).ravel()

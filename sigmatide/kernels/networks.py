"""Small per-ticker forecasting networks: forward pass, backpropagation and training loop.

A network is a list of layers, each a mapping with ``kernel``, ``bias`` and, unless it is dense, ``recurrent``.
Every forward function also returns its own backward function. Activations have shape (units, samples), which
keeps the gates of a recurrent cell contiguous in memory. With an extra leading axis, the same arrays hold a stack of
independent networks, which amortises the overhead of every NumPy call.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from sigmatide.kernels.memory import keep_freed_memory
from sigmatide.kernels.scaling import fit_standard_scaler

Layer = dict[str, np.ndarray]

_WEIGHT_MATRIX_NAMES = ("kernel", "recurrent")
# Momentum below this has no effect on the weights. Further decay makes it subnormal, where arithmetic is very slow.
_UNDERFLOW_THRESHOLD = 1e-30
# Matrix multiplication processes samples in blocks and is slow on the remainder, so padding to full blocks is faster.
_BLOCK = 4


@dataclass(frozen=True)
class Training:
    """Network size and training hyperparameters."""

    units: tuple[int, ...]
    max_epochs: int
    batch_size: int
    dropout: float = 0.0
    learning_rate: float = 0.001
    validation_share: float = 0.1
    # Stop early after `patience` epochs without improvement in validation loss. After half that many, the learning rate
    # is halved, with a floor of `min_learning_rate`.
    patience: int = 10
    min_learning_rate: float = 0.0001


def _sigmoid(values: np.ndarray) -> np.ndarray:
    result = values * 0.5
    np.tanh(result, out=result)
    result *= 0.5
    result += 0.5
    return result


def _multiply_in_place(buffer: np.ndarray, *factors: np.ndarray) -> np.ndarray:
    """Multiply ``buffer`` by ``factors`` in place and return it."""
    for factor in factors:
        buffer *= factor
    return buffer


def _subtract_in_place(whole: np.ndarray | int, buffer: np.ndarray) -> np.ndarray:
    """Return ``whole - buffer``, overwriting ``buffer``."""
    return np.subtract(whole, buffer, out=buffer)


def _pad_to_full_blocks(values: np.ndarray) -> np.ndarray:
    """Zero-pad the last block of samples if there are several. Padding affects neither outputs nor gradients."""
    count = values.shape[-1]
    if count < _BLOCK or not count % _BLOCK:
        return values
    padded = np.zeros((*values.shape[:-1], count + -count % _BLOCK), values.dtype)
    padded[..., :count] = values
    return padded


def _split_by_gate(values: np.ndarray, n_gates: int) -> np.ndarray:
    """Return a view whose first axis indexes the gates."""
    return values.reshape(*values.shape[:-2], n_gates, -1, values.shape[-1]).swapaxes(
        0, -3
    )


# A cell takes the input projection (`driven`), the recurrent projection (`recalled`), the previous hidden state and the
# previous cell state (`memory`). Its backward function maps the gradients of the new hidden and cell states to those of
# these four arguments, with None for a hidden state that the cell does not read directly. A cell may overwrite its
# first two arguments, and its backward function can be called only once.


def _simple_cell(driven, recalled, hidden, memory):
    driven += recalled
    output = np.tanh(driven, out=driven)

    def backward(d_output, d_memory):
        d_gates = d_output * (1 - output * output)
        return d_gates, d_gates, None, d_memory

    return output, memory, backward


def _lstm_cell(driven, recalled, hidden, memory):
    """Apply one LSTM step (Hochreiter and Schmidhuber 1997), with a forget gate."""
    driven += recalled
    gates = _split_by_gate(driven, 4)
    shape = driven.shape
    input_gate = _sigmoid(gates[0])
    forget_gate = _sigmoid(gates[1])
    candidate = np.tanh(gates[2])
    output_gate = _sigmoid(gates[3])
    gated_memory = forget_gate * memory
    gated_candidate = input_gate * candidate
    cell_state = gated_memory + gated_candidate
    cell_tanh = np.tanh(cell_state)
    output = output_gate * cell_tanh

    def backward(d_output, d_memory):
        d_driven = np.empty(shape, output.dtype)
        d_gates = _split_by_gate(d_driven, 4)
        d_cell_state = _multiply_in_place(
            _subtract_in_place(output_gate, _multiply_in_place(cell_tanh, output)),
            d_output,
        )
        d_cell_state += d_memory
        d_memory = d_cell_state * forget_gate
        d_gates[2] = _multiply_in_place(
            _subtract_in_place(
                input_gate, _multiply_in_place(candidate, gated_candidate)
            ),
            d_cell_state,
        )
        d_gates[0] = _multiply_in_place(
            gated_candidate, d_cell_state, _subtract_in_place(1, input_gate)
        )
        d_gates[1] = _multiply_in_place(
            gated_memory, d_cell_state, _subtract_in_place(1, forget_gate)
        )
        d_gates[3] = _multiply_in_place(
            np.multiply(d_output, output, out=gated_memory),
            _subtract_in_place(1, output_gate),
        )
        return d_driven, d_driven, None, d_memory

    return output, cell_state, backward


def _gru_cell(driven, recalled, hidden, memory):
    """Apply one GRU step (Cho et al. 2014), with the reset gate applied after the recurrent projection."""
    input_parts = _split_by_gate(driven, 3)
    recurrent_parts = _split_by_gate(recalled, 3)
    recurrent_term = recurrent_parts[2].copy()
    shape = driven.shape
    recalled += driven
    update_gate = _sigmoid(recurrent_parts[0])
    reset_gate = _sigmoid(recurrent_parts[1])
    candidate = reset_gate * recurrent_term
    candidate += input_parts[2]
    np.tanh(candidate, out=candidate)
    gated_delta = _multiply_in_place(hidden - candidate, update_gate)

    def backward(d_output, d_memory):
        d_driven = np.empty(shape, gated_delta.dtype)
        d_hidden = d_output * update_gate
        d_input_parts = _split_by_gate(d_driven, 3)
        d_candidate = _multiply_in_place(_subtract_in_place(1, update_gate), d_output)
        d_input_parts[0] = _multiply_in_place(gated_delta, d_candidate)
        d_input_parts[2] = d_preactivation = _multiply_in_place(
            _subtract_in_place(1, _multiply_in_place(candidate, candidate)), d_candidate
        )
        d_recurrent_term = _multiply_in_place(d_preactivation, reset_gate)
        d_input_parts[1] = _multiply_in_place(
            recurrent_term, d_recurrent_term, _subtract_in_place(1, reset_gate)
        )
        d_recalled = d_driven.copy()
        _split_by_gate(d_recalled, 3)[2] = d_recurrent_term
        return d_driven, d_recalled, d_hidden, d_memory

    return candidate + gated_delta, memory, backward


# Cell function and number of gates for each recurrent model type.
CELLS = {"rnn": (_simple_cell, 1), "lstm": (_lstm_cell, 4), "gru": (_gru_cell, 3)}


def _recurrent_forward(
    cell: Callable, layer: Layer, lags: np.ndarray, count: int
) -> tuple[np.ndarray, Callable]:
    """Process the lags from oldest to newest and return the final hidden state. Samples past ``count`` are padding."""
    inputs = lags[..., ::-1, :]
    weights = layer["recurrent"]
    hidden = memory = np.zeros((*weights.shape[:-1], lags.shape[-1]), lags.dtype)
    # Treat the bias as the weight of a constant input: one matrix product is much faster than broadcasting short rows.
    input_weights = np.concatenate(
        [layer["kernel"].mT, layer["bias"][..., None]], axis=-1
    )
    augmented_inputs = np.ones(
        (lags.shape[-2], *lags.shape[:-2], 2, lags.shape[-1]), lags.dtype
    )
    augmented_inputs[..., 0, :] = inputs.swapaxes(0, -2)
    states, backward_fns = [], []
    for step_input in augmented_inputs:
        driven = input_weights @ step_input
        hidden, memory, backward_fn = cell(
            driven,
            weights.mT @ hidden if states else np.zeros_like(driven),
            hidden,
            memory,
        )
        states.append(hidden)
        backward_fns.append(backward_fn)

    def backward(d_hidden: np.ndarray, gradient: Layer) -> None:
        d_memory = 0
        d_driven = [None] * len(backward_fns)
        d_recalled = [None] * len(backward_fns)
        for t in reversed(range(len(backward_fns))):
            d_driven[t], d_recalled[t], d_direct, d_memory = backward_fns.pop()(
                d_hidden, d_memory
            )
            if t:
                d_hidden = weights @ d_recalled[t]
                if d_direct is not None:
                    d_hidden += d_direct
        flat_inputs = inputs[..., :count].reshape(*lags.shape[:-2], -1, 1)
        # Process a few networks at a time, so that each one's gradients are loaded into the CPU cache only once.
        for chunk in (
            [slice(start, start + 2) for start in range(0, len(lags), 2)]
            if lags.ndim > 2
            else [slice(None)]
        ):
            unpadded = (chunk, ..., slice(count))
            d_inputs = np.concatenate(
                [d_step[unpadded] for d_step in d_driven], axis=-1
            )
            gradient["kernel"][chunk] = (d_inputs @ flat_inputs[chunk]).mT
            gradient["bias"][chunk] = d_inputs.sum(axis=-1)
            d_weights = (
                states[0][unpadded] @ d_recalled[1][unpadded].mT
                if len(states) > 1
                else 0
            )
            for state, d_step in zip(states[1:], d_recalled[2:]):
                d_weights += state[unpadded] @ d_step[unpadded].mT
            gradient["recurrent"][chunk] = d_weights

    return hidden, backward


def _dense_forward(
    layer: Layer, inputs: np.ndarray, count: int, use_relu: bool, is_first: bool = False
) -> tuple[np.ndarray, Callable]:
    outputs = layer["kernel"].mT @ inputs
    outputs += layer["bias"][..., None]

    def backward(d_outputs: np.ndarray, gradient: Layer) -> np.ndarray | None:
        d_outputs = (
            _multiply_in_place(d_outputs, outputs > 0) if use_relu else d_outputs
        )
        np.matmul(
            inputs[..., :count], d_outputs[..., :count].mT, out=gradient["kernel"]
        )
        gradient["bias"][:] = d_outputs[..., :count].sum(axis=-1)
        if is_first:
            return None
        return (
            layer["kernel"] * d_outputs
            if outputs.shape[-2] == 1
            else layer["kernel"] @ d_outputs
        )

    return (
        np.maximum(outputs, np.zeros_like(outputs), out=outputs)
        if use_relu
        else outputs
    ), backward


def forward(
    model_type: str,
    layers: list[Layer],
    lags: np.ndarray,
    dropout_mask: np.ndarray | int = 1,
) -> tuple[np.ndarray, Callable]:
    """Return outputs for standardised ``lags`` (lags by samples, newest first) and a function that writes gradients."""
    activations = _pad_to_full_blocks(lags)
    count = lags.shape[-1]
    backward_fns = []
    for layer in layers[:-1]:
        if model_type in CELLS:
            activations, backward_fn = _recurrent_forward(
                CELLS[model_type][0], layer, activations, count
            )
        else:
            activations, backward_fn = _dense_forward(
                layer, activations, count, True, is_first=not backward_fns
            )
        backward_fns.append(backward_fn)
    outputs, output_backward_fn = _dense_forward(
        layers[-1], activations[..., :count] * dropout_mask, count, False
    )

    def backward(d_outputs: np.ndarray, gradients: list[Layer]) -> None:
        d_activations = _pad_to_full_blocks(
            output_backward_fn(d_outputs[..., None, :], gradients[-1]) * dropout_mask
        )
        for index in reversed(range(len(backward_fns))):
            d_activations = backward_fns[index](d_activations, gradients[index])

    return outputs[..., 0, :], backward


def load(model: Mapping) -> Callable[[np.ndarray], np.ndarray]:
    """Load a serialised model as a function from raw lags (samples by lags, newest first) to predictions."""
    layers = []
    for serialised in model["layers"]:
        bias, matrix_names = np.asarray(serialised["bias"]), (
            name for name in _WEIGHT_MATRIX_NAMES if serialised[name] is not None
        )
        layers.append(
            {
                name: np.reshape(serialised[name], (-1, len(bias)))
                for name in matrix_names
            }
            | {"bias": bias}
        )

    def predict(lags: np.ndarray) -> np.ndarray:
        return forward(
            model["model_type"],
            layers,
            ((lags - model["scaler_mean"]) / model["scaler_scale"]).T,
        )[0]

    return predict


def init_layers(
    model_type: str, lags: int, units: tuple[int, ...], rng: np.random.Generator
) -> list[Layer]:
    """Initialise uniform kernels (Glorot and Bengio 2010), orthogonal recurrent weights and unit forget-gate biases."""

    def init_layer(fan_in: int, fan_out: int) -> Layer:
        limit = np.sqrt(6 / (fan_in + fan_out))
        return {
            "kernel": rng.uniform(-limit, limit, (fan_in, fan_out)),
            "bias": np.zeros(fan_out),
        }

    if model_type not in CELLS:
        return [
            init_layer(fan_in, fan_out)
            for fan_in, fan_out in zip((lags, *units), (*units, 1))
        ]
    (hidden_size,) = units
    recurrent_layer = init_layer(1, CELLS[model_type][1] * hidden_size)
    recurrent_layer["recurrent"] = np.linalg.qr(
        rng.normal(size=(len(recurrent_layer["bias"]), hidden_size))
    )[0].T
    if model_type == "lstm":
        recurrent_layer["bias"][hidden_size : 2 * hidden_size] = 1
    return [recurrent_layer, init_layer(hidden_size, 1)]


def _make_layer_views(vector: np.ndarray, template: list[Layer]) -> list[Layer]:
    """Return layers shaped like ``template`` whose arrays are views of ``vector``, so one update covers them all."""
    views = iter(
        np.split(
            vector,
            np.cumsum([array.size for layer in template for array in layer.values()]),
            axis=-1,
        )
    )
    stack_shape = vector.shape[:-1]
    return [
        {
            name: next(views).reshape(stack_shape + array.shape)
            for name, array in layer.items()
        }
        for layer in template
    ]


def fit(
    model_type: str, lags: np.ndarray, actual: np.ndarray, training: Training, seed: int
) -> dict:
    """Train on time-ordered samples and return the scaler, the serialised layers and the number of epochs run.

    The target is standardised for training, and the output layer is rescaled afterwards to undo that.
    """
    return fit_alike(model_type, [lags], [actual], training, seed)[0]


def fit_alike(
    model_type: str,
    lags: Sequence[np.ndarray],
    actuals: Sequence[np.ndarray],
    training: Training,
    seed: int,
) -> list[dict]:
    """Fit several equal-length series at once, with the same results as calling ``fit`` on each.

    The seed gives such series the same initial weights, batches and dropout masks, so they can be trained in lockstep.
    """

    def standardise(series: Sequence[np.ndarray]) -> tuple[np.ndarray, list]:
        scalers = [fit_standard_scaler(values) for values in series]
        scaled = [
            (values - mean) / scale for values, (mean, scale) in zip(series, scalers)
        ]
        return np.array(scaled, np.float32), scalers

    (inputs, scalers), (targets, target_scalers) = standardise(lags), standardise(
        actuals
    )
    trained = _descend(
        model_type, inputs.mT, targets, training, np.random.default_rng(seed)
    )
    models = []
    for (layers, epochs), (input_mean, input_scale), (target_mean, target_scale) in zip(
        trained, scalers, target_scalers
    ):
        layers[-1] = {
            "kernel": layers[-1]["kernel"] * target_scale,
            "bias": layers[-1]["bias"] * target_scale + target_mean,
        }
        serialised = [
            {"recurrent": None} | {name: array.ravel() for name, array in layer.items()}
            for layer in layers
        ]
        models.append(
            {
                "scaler_mean": input_mean,
                "scaler_scale": input_scale,
                "layers": serialised,
                "epochs": epochs,
            }
        )
    return models


def _adam_step(state: np.ndarray, rate: np.ndarray) -> None:
    """Apply one Adam update to the weights in place (Kingma and Ba 2015). Overwrites the gradient."""
    weights, gradient, momentum, second_moment, scratch = state
    momentum += np.multiply(
        np.subtract(gradient, momentum, out=scratch), 0.1, out=scratch
    )
    np.square(gradient, out=gradient)
    second_moment += np.multiply(
        np.subtract(gradient, second_moment, out=gradient), 0.001, out=gradient
    )
    np.add(np.sqrt(second_moment, out=gradient), 1e-7, out=gradient)
    weights -= np.divide(
        np.multiply(momentum, rate, out=scratch), gradient, out=scratch
    )


def _descend(
    model_type: str,
    inputs: np.ndarray,
    targets: np.ndarray,
    training: Training,
    rng: np.random.Generator,
) -> list[tuple[list[Layer], int]]:
    """Minimise squared error for a stack of series. Return each one's best weights by validation loss and epoch count.

    Early stopping applies per network: each is removed from the stack as soon as its patience is exhausted.
    """
    keep_freed_memory()
    n_series, n_lags, n_samples = inputs.shape
    template = init_layers(model_type, n_lags, training.units, rng)
    initial_weights = np.concatenate(
        [array.ravel() for layer in template for array in layer.values()],
        dtype=np.float32,
    )
    state = np.zeros((5, n_series, len(initial_weights)), np.float32)
    state[0] = best_weights = np.tile(initial_weights, (n_series, 1))
    layers = _make_layer_views(state[0], template)
    gradients = _make_layer_views(state[1], template)
    val_idx, train_idx = np.split(
        rng.permutation(n_samples), [max(1, int(n_samples * training.validation_share))]
    )

    best_loss, rates = np.full(n_series, np.inf), np.full(
        (n_series, 1), float(training.learning_rate)
    )
    (best_epoch, epochs), active, steps = (
        np.zeros((2, n_series), int),
        np.arange(n_series),
        0,
    )
    for epoch in range(1, training.max_epochs + 1):
        for batch in np.array_split(
            rng.permutation(train_idx), -(-len(train_idx) // training.batch_size)
        ):
            dropout_mask = 1
            if training.dropout:
                keep_mask = (
                    rng.random((training.units[-1], len(batch)), np.float32)
                    >= training.dropout
                )
                dropout_mask = keep_mask * np.float32(1 / (1 - training.dropout))
            outputs, backward = forward(
                model_type, layers, inputs.take(batch, axis=-1), dropout_mask
            )
            backward((outputs - targets.take(batch, axis=-1)) / len(batch), gradients)
            # Free the activations now so that the next batch reuses their memory while it is still in the CPU cache.
            del backward
            steps += 1
            _adam_step(
                state,
                (rates * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)).astype(
                    np.float32
                ),
            )
        state[2] *= np.abs(state[2]) >= _UNDERFLOW_THRESHOLD
        errors = forward(model_type, layers, inputs.take(val_idx, axis=-1))[
            0
        ] - targets.take(val_idx, axis=-1)
        loss = np.mean(errors**2, axis=-1)
        improved = loss < best_loss[active]
        (
            best_weights[active[improved]],
            best_loss[active[improved]],
            best_epoch[active[improved]],
        ) = (state[0, improved], loss[improved], epoch)
        epochs[active], epochs_since_best = epoch, epoch - best_epoch[active]
        on_plateau, still_active = (
            epochs_since_best == training.patience // 2,
            epochs_since_best != training.patience,
        )
        rates[on_plateau] = np.maximum(
            rates[on_plateau] / 2, training.min_learning_rate
        )
        if not still_active.any():
            break
        if not still_active.all():
            active, rates, inputs, targets = (
                array[still_active] for array in (active, rates, inputs, targets)
            )
            state = state.compress(still_active, axis=1)
            layers = _make_layer_views(state[0], template)
            gradients = _make_layer_views(state[1], template)
    if not np.isfinite(best_loss).all():
        raise FloatingPointError("The training loss is not finite")
    return [
        (_make_layer_views(weights.astype(float), template), int(n_epochs))
        for weights, n_epochs in zip(best_weights, epochs)
    ]

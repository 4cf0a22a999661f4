"""Remaining useful life (RUL) regression model that runs inside Spark tasks for training and scoring.

A window's features are each channel's mean over the last eighth, the last third and the full window. Three
tanh hidden units map the features to wear indicators, which the output layer maps to RUL. With only about 200
parameters, Spark can aggregate the full Gauss-Newton system over all windows in a single pass.
"""

import numpy as np

from wearline.schema import CHANNEL_COLUMNS, RUL_CAP

ARCHITECTURE = "channel_summary_tanh"
SPAN_DIVISORS = (8, 3, 1)
# Normalized values are clipped to this many standard deviations so that one spike cannot dominate a window.
INPUT_LIMIT = 5
INPUTS = len(SPAN_DIVISORS) * len(CHANNEL_COLUMNS) + 1
UNITS = 3
# Outputs in (-1, 1) are scaled to slightly beyond 0..125 so that both bounds are reachable.
OUTPUT_CENTER = RUL_CAP / 2
OUTPUT_SPAN = 0.56 * RUL_CAP


def summarize_windows(windows: np.ndarray) -> np.ndarray:
    """Return a float32 feature row per normalized window. The last feature is a constant bias term of 1."""
    length = windows.shape[1]
    spans = np.ceil(length / np.array(SPAN_DIVISORS))[:, None]
    averaging_weights = (np.arange(length, 0, -1) <= spans) / spans
    means = averaging_weights @ windows.clip(-INPUT_LIMIT, INPUT_LIMIT)
    return np.column_stack(
        [means.reshape(len(windows), -1), np.ones(len(windows))]
    ).astype(np.float32)


def initialize_parameters(n_outputs: int, seed: int) -> np.ndarray:
    """Return a flat vector of small random hidden weights, followed by constant initial weights for each output."""
    rng = np.random.default_rng(seed)
    output_weights = np.append(np.full(UNITS, 1 / UNITS), 0.3)
    return np.concatenate(
        [rng.normal(0, 0.02, UNITS * INPUTS), np.tile(output_weights, n_outputs)],
        dtype=np.float32,
    )


def _forward(
    parameters: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hidden_weights, output_weights = np.split(parameters, [UNITS * INPUTS])
    activations = np.column_stack(
        [np.tanh(inputs @ hidden_weights.reshape(UNITS, INPUTS).T), inputs[:, -1]]
    )
    output_weights = output_weights.reshape(-1, UNITS + 1)
    return activations, output_weights, np.tanh(activations @ output_weights.T)


def estimate(parameters: bytes | np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the RUL predictions for each input row, clipped to 0..125 and sorted ascending within the row."""
    outputs = _forward(
        np.frombuffer(parameters, np.float32), inputs.astype(np.float64)
    )[2]
    return np.sort((OUTPUT_CENTER + OUTPUT_SPAN * outputs).clip(0, RUL_CAP), axis=1)


def _quantile_loss_weights(
    errors: np.ndarray, quantiles: tuple[float, ...]
) -> np.ndarray:
    """Return each error's loss weight. Weighting over- and underestimates asymmetrically targets a quantile."""
    return (
        np.abs((errors > 0) - np.array(quantiles, errors.dtype))
        if quantiles
        else np.ones_like(errors)
    )


def compute_error_totals(
    predictions: np.ndarray, targets: np.ndarray, quantiles: tuple[float, ...]
) -> np.ndarray:
    """Return the example count and the sums of the Huber loss, absolute error and squared error."""
    errors = predictions - targets[:, None]
    clipped_errors = errors.clip(-1, 1)
    central_errors = errors[:, errors.shape[1] // 2]
    loss = (
        _quantile_loss_weights(errors, quantiles)
        * clipped_errors
        * (errors - clipped_errors / 2)
    ).sum()
    return np.array(
        [
            len(errors),
            loss,
            np.abs(central_errors).sum(),
            central_errors @ central_errors,
        ],
        np.float32,
    )


def _build_multi_output_system(
    inputs: np.ndarray,
    hidden_grads: np.ndarray,
    output_weight_grads: np.ndarray,
    errors: np.ndarray,
) -> np.ndarray:
    """Build the multi-output Gauss-Newton matrix, with the gradient as an extra last row, at the cost of a single output.

    Derivatives are given per example and output. The block for a pair of hidden units is the Gram matrix of the
    inputs, with each example weighted by the product of the two derivatives, so the outputs can be summed first.
    """
    n_hidden_weights = UNITS * INPUTS
    n_output_weights = output_weight_grads.shape[2]
    system = np.zeros(
        (n_hidden_weights + n_output_weights + 1, n_hidden_weights + n_output_weights),
        np.float32,
    )
    grads_and_errors = np.concatenate([output_weight_grads, errors[:, :, None]], axis=2)
    system[n_hidden_weights:, n_hidden_weights:] = np.tensordot(
        grads_and_errors, output_weight_grads, axes=([0, 1], [0, 1])
    )
    cross_terms = (grads_and_errors.transpose(0, 2, 1) @ hidden_grads).reshape(
        len(inputs), -1
    )
    system[n_hidden_weights:, :n_hidden_weights] = (cross_terms.T @ inputs).reshape(
        -1, n_hidden_weights
    )

    # Skip constant channels, which are normalized to 0 and contribute nothing.
    active_indices = np.flatnonzero(inputs.any(axis=0))
    active_inputs = inputs.take(active_indices, axis=1)
    for i, j in zip(*np.tril_indices(UNITS)):
        example_weights = np.einsum(
            "wo,wo->w", hidden_grads[:, :, i], hidden_grads[:, :, j]
        )
        system[np.ix_(i * INPUTS + active_indices, j * INPUTS + active_indices)] = (
            active_inputs * example_weights[:, None]
        ).T @ active_inputs
    return system


def build_normal_equations(
    parameters: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    quantiles: tuple[float, ...],
) -> np.ndarray:
    """Return a batch's loss gradient, followed by the lower triangle of its reweighted Gauss-Newton matrix."""
    activations, output_weights, outputs = _forward(parameters, inputs)
    predictions = OUTPUT_CENTER + OUTPUT_SPAN * outputs
    # Predictions are capped at serving time, so overshooting a capped target is not penalized.
    overshoots_cap = (predictions > RUL_CAP) & (targets[:, None] >= RUL_CAP)
    errors = predictions - targets[:, None]
    sqrt_weights = (
        np.sqrt(
            _quantile_loss_weights(errors, quantiles) / np.maximum(np.abs(errors), 1)
        )
        * ~overshoots_cap
    )

    output_grads = (sqrt_weights * OUTPUT_SPAN * (1 - outputs**2))[:, :, None]
    hidden_grads = (
        output_grads
        * output_weights[:, :UNITS]
        * (1 - activations[:, None, :UNITS] ** 2)
    )
    output_weight_grads = output_grads * activations[:, None]
    if len(output_weights) > 1:
        output_mask = np.eye(len(output_weights), dtype=np.float32).repeat(
            UNITS + 1, axis=1
        )
        system = _build_multi_output_system(
            inputs,
            hidden_grads,
            np.tile(output_weight_grads, len(output_weights)) * output_mask,
            sqrt_weights * errors,
        )
    else:
        jacobian = np.empty((len(inputs), len(parameters)), np.float32)
        hidden_jacobian = jacobian[:, : UNITS * INPUTS].reshape(
            len(inputs), UNITS, INPUTS
        )
        np.einsum("wu,wi->wui", hidden_grads[:, 0], inputs, out=hidden_jacobian)
        jacobian[:, UNITS * INPUTS :] = output_weight_grads[:, 0]
        system = np.vstack(
            [jacobian.T @ jacobian, (sqrt_weights * errors)[:, 0] @ jacobian]
        )
    return np.append(system[-1], system[:-1][np.tri(len(parameters), dtype=bool)])

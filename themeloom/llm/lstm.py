"""A bidirectional LSTM in NumPy for binary sequence labelling.

Variable-length sequences are concatenated and processed as one batch, without padding.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Weights of the dense input layer, LSTM gates (stacked by direction) and logistic output."""

    embedding: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _TimeStep(NamedTuple):
    """Activations of both directions at one time step, for all sequences still active."""

    rows: np.ndarray
    seen: np.ndarray
    gates: list[np.ndarray]
    cell_before: np.ndarray
    squashed_cell: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_features: int, width: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights, with the forget gate bias set to 1."""
    gate_bias = np.zeros((2, 1, 4 * width))
    gate_bias[..., width : 2 * width] = 1
    params = (
        rng.normal(0, 0.05, (n_features, width)),
        rng.normal(0, (2 * width) ** -0.5, (2, 2 * width, 4 * width)),
        gate_bias,
        rng.normal(0, width**-0.5, (2, width, 1)),
        np.zeros(1),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Project features to the input vectors of the recurrent layer."""
    return np.tanh(features @ weights.embedding)


def _iter_forward_steps(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> Iterator[_TimeStep]:
    longest_first = np.argsort(-lengths, kind="stable")
    last_rows = np.cumsum(lengths)[longest_first] - 1
    first_rows = last_rows + 1 - lengths[longest_first]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    width = inputs.shape[1]
    hidden = cell = np.zeros((2, len(lengths), width), inputs.dtype)
    for t, n_active in enumerate(batch_sizes.tolist()):
        rows = np.array([first_rows[:n_active] + t, last_rows[:n_active] - t])
        combined = np.concatenate([inputs[rows], hidden[:, :n_active]], axis=2)
        preact = combined @ weights.gates + weights.gate_bias
        gates = _sigmoid(preact[..., : 3 * width])
        in_gate, forget_gate, out_gate = (
            gates[..., i * width : (i + 1) * width] for i in range(3)
        )
        candidate = np.tanh(preact[..., 3 * width :])
        prev_cell = cell[:, :n_active]
        cell = forget_gate * prev_cell + in_gate * candidate
        tanh_cell = np.tanh(cell)
        hidden = out_gate * tanh_cell
        yield _TimeStep(
            rows,
            combined,
            [in_gate, forget_gate, out_gate, candidate],
            prev_cell,
            tanh_cell,
        )


def _apply_output_layer(
    weights: Weights, steps: Iterator[_TimeStep], n_elements: int
) -> np.ndarray:
    logits = np.zeros((2, n_elements), weights.output.dtype)
    for step in steps:
        hidden = step.gates[2] * step.squashed_cell
        logits[[[0], [1]], step.rows] = (hidden @ weights.output)[..., 0]
    return _sigmoid(logits.sum(axis=0) + weights.output_bias)


def predict_proba(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the probability of label 1 for each element, given its full sequence."""
    return _apply_output_layer(
        weights, _iter_forward_steps(weights, inputs, lengths), len(inputs)
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy by backpropagation through time.

    Elements with a NaN label provide context but do not contribute to the loss.
    """
    inputs = embed(weights, features)
    steps = list(_iter_forward_steps(weights, inputs, lengths))
    d_logits = np.nan_to_num(
        _apply_output_layer(weights, steps, len(inputs)) - labels
    ) / len(labels)
    grads = Weights(*map(np.zeros_like, weights))
    width = inputs.shape[1]
    d_inputs = np.zeros((2, *inputs.shape), inputs.dtype)
    d_hidden_next, d_cell_next = np.zeros((2, 2, len(lengths), width), inputs.dtype)
    for (
        rows,
        combined,
        (in_gate, forget_gate, out_gate, candidate),
        prev_cell,
        tanh_cell,
    ) in reversed(steps):
        n_active = rows.shape[1]
        d_step_logits = d_logits[rows][..., None]
        grads.output[...] += (out_gate * tanh_cell).mT @ d_step_logits
        d_hidden = d_hidden_next[:, :n_active] + d_step_logits * weights.output.mT
        d_cell = d_cell_next[:, :n_active] + d_hidden * out_gate * (1 - tanh_cell**2)
        d_gates = (
            d_cell * candidate * in_gate * (1 - in_gate),
            d_cell * prev_cell * forget_gate * (1 - forget_gate),
            d_hidden * tanh_cell * out_gate * (1 - out_gate),
            d_cell * in_gate * (1 - candidate**2),
        )
        d_preact = np.concatenate(d_gates, axis=2)
        grads.gates[...] += combined.mT @ d_preact
        grads.gate_bias[...] += d_preact.sum(axis=1, keepdims=True)
        d_combined = d_preact @ weights.gates.mT
        d_inputs[[[0], [1]], rows] = d_combined[..., :width]
        d_hidden_next[:, :n_active], d_cell_next[:, :n_active] = (
            d_combined[..., width:],
            d_cell * forget_gate,
        )
    grads.embedding[...] = features.T @ (d_inputs.sum(axis=0) * (1 - inputs**2))
    grads.output_bias[...] = d_logits.sum()
    return grads


def fit(
    features: np.ndarray,
    lengths: Sequence[int],
    labels: np.ndarray,
    width: int,
    steps: int,
    seed: int,
    batch_size: int = 24,
    learning_rate: float = 0.02,
) -> Weights:
    """Train on random mini-batches of sequences with Adam and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], width, rng)
    sequences = [np.arange(*bounds) for bounds in pairwise([0, *np.cumsum(lengths)])]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = [sequences[i] for i in rng.integers(len(sequences), size=batch_size)]
        rows = np.concatenate(batch)
        grads = compute_gradients(
            weights, features[rows], np.array([*map(len, batch)]), labels[rows]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
    return weights

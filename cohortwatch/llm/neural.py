"""NumPy layers and optimiser for the package's three small neural networks.

A sequence batch has shape (steps, features, sequences). A recurrent layer returns its hidden states and a
backward function that maps their gradient to the input and weight gradients.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[np.ndarray, Weights]]
Layer = Callable[
    [Weights, str, np.ndarray, np.ndarray, bool], tuple[np.ndarray, Backward]
]

_DIRECTIONS = {"ahead": slice(None), "back": slice(None, None, -1)}
_PARAMETER_NAMES = ("input", "state", "bias")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def init_weight_matrix(
    rng: np.random.Generator, outputs: int, inputs: int
) -> np.ndarray:
    """Initialise a weight matrix that preserves input variance (LeCun normal)."""
    return (rng.standard_normal((outputs, inputs)) / np.sqrt(inputs)).astype(np.float32)


def init_recurrent_weights(
    rng: np.random.Generator, inputs: int, hidden_size: int, num_gates: int
) -> Weights:
    """Initialise the weights of a bidirectional layer. ``num_gates`` is 3 for a GRU and 4 for an LSTM."""
    weights = {}
    for direction in _DIRECTIONS:
        weights[f"{direction}.input"] = init_weight_matrix(
            rng, num_gates * hidden_size, inputs
        )
        weights[f"{direction}.state"] = (
            init_weight_matrix(rng, num_gates * hidden_size, hidden_size) * 0.5
        )
        weights[f"{direction}.bias"] = np.zeros(
            (num_gates * hidden_size, 1), np.float32
        )
    return weights


def gru(
    weights: Weights, name: str, inputs: np.ndarray, mask: np.ndarray, learn: bool
) -> tuple[np.ndarray, Backward]:
    """Run a GRU layer (Cho et al., 2014). The state is zero wherever ``mask`` is zero."""
    w_input, w_recurrent, bias = (
        weights[f"{name}.{param}"] for param in _PARAMETER_NAMES
    )
    hidden_size = w_recurrent.shape[1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype)
    cache = []
    for step, state in enumerate(states[:-1]):
        input_proj, state_proj = w_input @ inputs[step] + bias, w_recurrent @ state
        gates = sigmoid(input_proj[: 2 * hidden_size] + state_proj[: 2 * hidden_size])
        update_gate, reset_gate = gates[:hidden_size], gates[hidden_size:]
        candidate = np.tanh(
            input_proj[2 * hidden_size :] + reset_gate * state_proj[2 * hidden_size :]
        )
        np.multiply(
            candidate + update_gate * (state - candidate),
            mask[step],
            out=states[step + 1],
        )
        if learn:
            cache.append(
                (update_gate, reset_gate, candidate, state_proj[2 * hidden_size :])
            )

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_input_proj, d_state_proj = np.empty(
            (2, len(inputs), 3 * hidden_size, inputs.shape[2]), inputs.dtype
        )
        d_state = 0
        for step, (update_gate, reset_gate, candidate, state_proj) in reversed(
            list(enumerate(cache))
        ):
            d_state = (d_state + d_states[step]) * mask[step]
            d_candidate = d_state * (1 - update_gate) * (1 - candidate**2)
            d_update = (
                d_state * (states[step] - candidate) * update_gate * (1 - update_gate)
            )
            d_reset = d_candidate * state_proj * reset_gate * (1 - reset_gate)
            np.concatenate([d_update, d_reset, d_candidate], out=d_input_proj[step])
            np.concatenate(
                [d_update, d_reset, d_candidate * reset_gate], out=d_state_proj[step]
            )
            d_state = d_state * update_gate + w_recurrent.T @ d_state_proj[step]
        return w_input.T @ d_input_proj, _compute_weight_gradients(
            name, d_input_proj, d_state_proj, inputs, states
        )

    return states[1:], backward


def lstm(
    weights: Weights, name: str, inputs: np.ndarray, mask: np.ndarray, learn: bool
) -> tuple[np.ndarray, Backward]:
    """Run an LSTM layer (Hochreiter and Schmidhuber, 1997). The state is zero wherever ``mask`` is zero."""
    w_input, w_recurrent, bias = (
        weights[f"{name}.{param}"] for param in _PARAMETER_NAMES
    )
    hidden_size = w_recurrent.shape[1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype)
    cache = []
    cell = states[0]
    for step, state in enumerate(states[:-1]):
        preact = w_input @ inputs[step] + w_recurrent @ state + bias
        gates, candidate = sigmoid(preact[: 3 * hidden_size]), np.tanh(
            preact[3 * hidden_size :]
        )
        input_gate, forget_gate, output_gate = gates.reshape(3, hidden_size, -1)
        prev_cell, cell = (
            cell,
            (forget_gate * cell + input_gate * candidate) * mask[step],
        )
        tanh_cell = np.tanh(cell)
        np.multiply(output_gate, tanh_cell, out=states[step + 1])
        if learn:
            cache.append((gates, candidate, prev_cell, tanh_cell))

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_preact = np.empty(
            (len(inputs), 4 * hidden_size, inputs.shape[2]), inputs.dtype
        )
        d_state = d_cell = 0
        for step, (gates, candidate, prev_cell, tanh_cell) in reversed(
            list(enumerate(cache))
        ):
            input_gate, forget_gate, output_gate = gates.reshape(3, hidden_size, -1)
            d_state = d_state + d_states[step]
            d_cell = (d_cell + d_state * output_gate * (1 - tanh_cell**2)) * mask[step]
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell]
            )
            np.concatenate(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                out=d_preact[step],
            )
            d_state = w_recurrent.T @ d_preact[step]
            d_cell = d_cell * forget_gate
        return w_input.T @ d_preact, _compute_weight_gradients(
            name, d_preact, d_preact, inputs, states
        )

    return states[1:], backward


def _compute_weight_gradients(
    name: str,
    d_input_proj: np.ndarray,
    d_state_proj: np.ndarray,
    inputs: np.ndarray,
    states: np.ndarray,
) -> Weights:
    return {
        f"{name}.input": (d_input_proj @ inputs.swapaxes(1, 2)).sum(axis=0),
        f"{name}.state": (d_state_proj @ states[:-1].swapaxes(1, 2)).sum(axis=0),
        f"{name}.bias": d_input_proj.sum(axis=0).sum(axis=1, keepdims=True),
    }


def run_bidirectional(
    layer: Layer,
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    learn: bool = False,
) -> tuple[np.ndarray, Backward]:
    """Run ``layer`` in both directions and concatenate the two hidden states at each step."""
    mask = mask.astype(inputs.dtype)
    passes = [
        (order, *layer(weights, name, inputs[order], mask[order], learn))
        for name, order in _DIRECTIONS.items()
    ]

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_inputs, gradients = 0, {}
        for (order, _, layer_backward), d_layer_states in zip(
            passes, np.split(d_states, 2, axis=1)
        ):
            d_layer_inputs, layer_gradients = layer_backward(d_layer_states[order])
            d_inputs = d_inputs + d_layer_inputs[order]
            gradients = gradients | layer_gradients
        return d_inputs, gradients

    return (
        np.concatenate([states[order] for order, states, _ in passes], axis=1),
        backward,
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with a learning rate that decays to zero over ``steps``."""

    def __init__(self, weights: Weights, rate: float, steps: int, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._moments: dict[str, tuple] = {}
        self._done = 0

    def step(self, gradients: Weights) -> None:
        """Apply one in-place update to each weight that has a gradient."""
        rate = self._rate * min(1.0, 2 * (1 - self._done / self._steps))
        self._done += 1
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0, 0))
            mean, mean_sq = self._moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.99 * mean_sq + 0.01 * gradient**2,
            )
            update = (
                mean
                / (1 - 0.9**self._done)
                / (np.sqrt(mean_sq / (1 - 0.99**self._done)) + 1e-8)
            )
            self._weights[name] -= rate * (update + self._decay * self._weights[name])

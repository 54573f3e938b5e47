"""A bidirectional GRU with attention pooling that outputs one logit per window of input vectors.

Array axes are ordered (time, direction, feature, window), so each time step processes both directions and all
windows in a batch with one matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights for ``hidden_size`` units per direction. Gates are stacked as reset, update, candidate."""

    def init_dense(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_dense(2, 3 * hidden_size, input_size),
        "recurrent": init_dense(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "keys": init_dense(hidden_size, 2 * hidden_size),
        "query": init_dense(hidden_size),
        "output": init_dense(2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


def _outer_sum(d_outputs: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return (d_outputs @ inputs.swapaxes(-1, -2)).sum(axis=0)


def forward(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return each window's logit and a backward function that maps logit gradients to weight and input gradients.

    ``attention_mask`` is true for the steps of each window that contain a word. Other steps get no attention.
    """
    steps, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    bi_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    cache = []
    for step in range(steps):
        x_proj = weights["input"] @ bi_inputs[step] + weights["bias"]
        h_proj = weights["recurrent"] @ states[step]
        reset, update = np.split(
            sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size]), 2, axis=1
        )
        candidate = np.tanh(x_proj[:, -hidden_size:] + reset * h_proj[:, -hidden_size:])
        states[step + 1] = candidate + update * (states[step] - candidate)
        cache.append((reset, update, candidate, h_proj[:, -hidden_size:]))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["keys"] @ outputs)
    scores = np.where(attention_mask, weights["query"] @ keys, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, outputs)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = np.outer(weights["output"], d_logits)
        d_scores = attention * np.einsum("hb,thb->tb", d_pooled, outputs - pooled)
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - keys**2)
        d_outputs = attention[:, None] * d_pooled + weights["keys"].T @ d_keys
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )
        d_x_proj, d_h_proj = np.empty(
            (2, steps, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        d_next = 0
        for step in reversed(range(steps)):
            reset, update, candidate, candidate_h_proj = cache[step]
            d_state = d_states[step] + d_next
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_x_proj[step] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_h_proj[step] = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            d_next = (
                d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_h_proj[step]
            )
        gradients = {
            "input": _outer_sum(d_x_proj, bi_inputs),
            "recurrent": _outer_sum(d_h_proj, states[:-1]),
            "bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "keys": _outer_sum(d_keys, outputs),
            "query": np.einsum("tb,tkb->k", d_scores, keys),
            "output": pooled @ d_logits,
            "offset": d_logits.sum(keepdims=True),
        }
        d_bi_inputs = weights["input"].swapaxes(1, 2) @ d_x_proj
        return gradients, d_bi_inputs[:, 0] + d_bi_inputs[::-1, 1]

    return weights["output"] @ pooled + weights["offset"], backward


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW). Updates the weights in place."""

    def __init__(self, weights: Weights, weight_decay: float):
        self.weights = weights
        self.decay = weight_decay
        self.steps = 0
        self.moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        """Apply one optimization step with a separate learning rate for each parameter."""
        self.steps += 1
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self.moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            direction = (
                exp_avg
                / (1 - 0.9**self.steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self.steps)) + 1e-5)
            )
            self.weights[name] -= learning_rates[name] * (
                direction + self.decay * self.weights[name]
            )

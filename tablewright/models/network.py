"""Single-batch forward and backward passes for a small neural network. :mod:`neural` distributes the training."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

KERNEL, POOL = 3, 2
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class NetworkConfig:
    """Layer sizes and training hyperparameters. Setting ``filters`` prepends a convolution and a pooling layer."""

    hidden: tuple[int, ...] = (32,)
    filters: int = 0
    learning_rate: float = 0.01
    weight_decay: float = 0.0
    dropout: float = 0.0
    batch_size: int = 128


@dataclass(frozen=True)
class Network:
    """A ReLU network for regression or, if ``classes`` is set, classification.

    ``shape`` is the number of input features, or the height, width and channels of an image. All weights are
    stored in one flat vector, which is exchanged between tasks.
    """

    design: NetworkConfig
    shape: tuple[int, ...]
    classes: int = 0

    @property
    def _pooled(self) -> tuple[int, ...]:
        return tuple((dim - KERNEL + 1) // POOL for dim in self.shape[:2])

    @property
    def _sizes(self) -> list[tuple[int, int]]:
        dense_sizes = (*self.design.hidden, self.classes or 1)
        if not self.design.filters:
            return list(pairwise((math.prod(self.shape), *dense_sizes)))
        flat_size = math.prod(self._pooled) * self.design.filters
        return [
            (KERNEL * KERNEL * self.shape[2], self.design.filters),
            *pairwise((flat_size, *dense_sizes)),
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return He-initialised weights, which preserve activation variance across layers (He et al., 2015)."""
        rng = np.random.default_rng(seed)
        layers = [
            np.vstack(
                [
                    rng.normal(0, math.sqrt(2 / fan_in), (fan_in, fan_out)),
                    np.zeros(fan_out),
                ]
            )
            for fan_in, fan_out in self._sizes
        ]
        return np.concatenate(layers, axis=None).astype("float32")

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the flat weights into one matrix per layer, with the bias in the last row."""
        layers, offset = [], 0
        for fan_in, fan_out in self._sizes:
            layers.append(
                weights[offset : offset + (fan_in + 1) * fan_out].reshape(-1, fan_out)
            )
            offset += layers[-1].size
        return layers

    def _forward(
        self,
        layers: list[np.ndarray],
        x: np.ndarray,
        dropout_rng: np.random.Generator | None = None,
    ):
        """Run the forward pass and return the outputs, each layer's inputs and the combined ReLU and dropout masks."""
        inputs, masks = [], []
        for i, layer in enumerate(layers[:-1]):
            is_conv = self.design.filters and i == 0
            inputs.append(self._patches(x) if is_conv else x)
            x = _add_bias(inputs[-1] @ layer[:-1], layer[-1], len(x))
            masks.append((x > 0).astype(x.dtype))
            if dropout_rng and self.design.dropout and not is_conv:
                masks[-1] *= (dropout_rng.random(x.shape) >= self.design.dropout) / (
                    1 - self.design.dropout
                )
            x *= masks[-1]
            if is_conv:
                x = x.reshape(POOL * POOL, -1, len(layers[1]) - 1).mean(axis=0)
        outputs = x @ layers[-1][:-1] + layers[-1][-1]
        if self.classes:
            exp_logits = np.exp(outputs - outputs.max(axis=1, keepdims=True))
            outputs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return outputs, [*inputs, x], masks

    @cached_property
    def _patch_places(self) -> np.ndarray:
        """Flat image indices of the convolution patches, in read order, for each offset in the pooling window."""
        (height, width), indices = self._pooled, np.arange(
            math.prod(self.shape)
        ).reshape(self.shape)
        windows = np.lib.stride_tricks.sliding_window_view(
            indices, (KERNEL, KERNEL), axis=(0, 1)
        )
        pool_offsets = np.ndindex(POOL, POOL)
        blocks = [
            windows[row : height * POOL : POOL, column : width * POOL : POOL]
            for row, column in pool_offsets
        ]
        return np.reshape(blocks, (POOL * POOL, -1))

    def _patches(self, x: np.ndarray) -> np.ndarray:
        """Extract one row per kernel position (im2col), grouped into one block per pooling offset."""
        patches = np.empty((POOL * POOL, len(x), self._patch_places.shape[1]), x.dtype)
        for indices, block in zip(self._patch_places, patches, strict=True):
            x.take(indices, axis=1, out=block, mode="wrap")
        return patches.reshape(-1, KERNEL * KERNEL * self.shape[2])

    def outputs(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return the predicted value or class probabilities for each row."""
        return self._forward(self._layers(weights), x)[0]

    def losses(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the per-row loss: squared error for regression, cross-entropy for classification."""
        return self.losses_of(self.outputs(weights, x), y)

    def losses_of(self, outputs: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Compute :meth:`losses` from precomputed outputs."""
        outputs = outputs.astype(float)
        if self.classes:
            return -np.log(outputs[np.arange(len(y)), y.astype(int)] + 1e-12)
        return (outputs[:, 0] - y) ** 2

    def gradient(
        self,
        weights: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the gradient of the mean batch loss by backpropagation, with dropout applied."""
        layers = self._layers(weights)
        outputs, inputs, masks = self._forward(layers, x, rng)
        d_outputs = (
            outputs - (y[:, None] == np.arange(self.classes))
            if self.classes
            else 2 * (outputs - y[:, None])
        )
        delta, grads = d_outputs / len(y), []
        for i in reversed(range(len(layers))):
            grads += [delta.sum(axis=0), inputs[i].T @ delta]
            if i:
                delta = delta @ layers[i][:-1].T
                if self.design.filters and i == 1:
                    d_conv = masks[0].reshape(POOL * POOL, -1) * (
                        delta.ravel() / (POOL * POOL)
                    )
                    delta = d_conv.reshape(masks[0].shape)
                else:
                    delta = delta * masks[i - 1]
        return np.concatenate(grads[::-1], axis=None)


def _add_bias(
    preactivations: np.ndarray, bias: np.ndarray, batch_size: int
) -> np.ndarray:
    """Add the bias in place, a whole example at a time, because NumPy is slow on many short rows."""
    by_example = preactivations.reshape(batch_size, -1)
    by_example += np.tile(bias, len(preactivations) // batch_size)
    return preactivations


class Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates its own copy of the network's weights."""

    def __init__(self, network: Network, start: np.ndarray, lr_scale: float):
        self.network = network
        self.rate = network.design.learning_rate * lr_scale
        self.weights = start.copy()
        self.mean = np.zeros_like(start)
        self.square = np.zeros_like(start)
        self.steps = 0

    def step(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        """Update the weights from one batch."""
        gradient = self.network.gradient(self.weights, x, y, rng)
        self.steps += 1
        self.mean += (1 - MOMENTUM) * (gradient - self.mean)
        self.square += (1 - SQUARE_MOMENTUM) * (gradient * gradient - self.square)
        bias_correction = math.sqrt(1 - SQUARE_MOMENTUM**self.steps) / (
            1 - MOMENTUM**self.steps
        )
        direction = bias_correction * self.mean / (np.sqrt(self.square) + 1e-8)
        self.weights -= self.rate * (
            direction + self.network.design.weight_decay * self.weights
        )

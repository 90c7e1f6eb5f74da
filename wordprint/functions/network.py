"""NumPy multilayer perceptron with ReLU hidden layers and an independent sigmoid per class."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wordprint.functions.arrays import SparseRows

# Adam's decay rates and numerical stability constant (Kingma and Ba, 2015).
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow for logits of any magnitude."""
    exp_neg_abs = np.exp(-np.abs(logits))
    return np.where(logits >= 0, 1.0, exp_neg_abs) / (1 + exp_neg_abs)


class Network(NamedTuple):
    """Layer sizes from input to output, with all weights and biases in one flat array."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def from_layers(
        cls, layers: Sequence[tuple[np.ndarray, Sequence[float]]]
    ) -> "Network":
        sizes = (layers[0][0].shape[0], *(len(biases) for _, biases in layers))
        return cls(
            sizes,
            np.concatenate([np.ravel(param) for layer in layers for param in layer]),
        )

    @classmethod
    def untrained(cls, sizes: Sequence[int], seed: int) -> "Network":
        """Initialize with Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
        rng = np.random.default_rng(seed)
        return cls.from_layers(
            [
                (
                    rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)),
                    np.zeros(shape[1]),
                )
                for shape in pairwise(sizes)
            ]
        )

    @property
    def n_classes(self) -> int:
        return self.sizes[-1]

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights (inputs by units) and biases as views of ``parameters``."""
        layers, start = [], 0
        for n_inputs, n_units in pairwise(self.sizes):
            block = self.parameters[start : start + (n_inputs + 1) * n_units].reshape(
                -1, n_units
            )
            layers.append((block[:-1], block[-1]))
            start += block.size
        return layers

    def first_layer(self, features: SparseRows) -> np.ndarray:
        """Compute the first layer's pre-activations."""
        weights, biases = self.layers()[0]
        return features.times(weights) + biases

    def propagate(self, first_layer: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass and return each layer's pre-activations, ending with the logits."""
        pre_activations = [first_layer]
        for weights, biases in self.layers()[1:]:
            pre_activations.append(
                np.maximum(pre_activations[-1], 0) @ weights + biases
            )
        return pre_activations

    def logits(self, features: SparseRows) -> np.ndarray:
        return self.propagate(self.first_layer(features))[-1]

    def gradient(self, features: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean binary cross-entropy, laid out like ``parameters``."""
        *hidden, logits = self.propagate(self.first_layer(features))
        error = (sigmoid(logits) - labels) / labels.size
        gradients = []
        for (weights, _), inputs in zip(self.layers()[:0:-1], reversed(hidden)):
            gradients.append((np.maximum(inputs, 0).T @ error, error.sum(axis=0)))
            error = (error @ weights.T) * (inputs > 0)
        gradients.append(
            (features.transposed_times(error, self.sizes[0]), error.sum(axis=0))
        )
        return Network.from_layers(gradients[::-1]).parameters


class TrainingState(NamedTuple):
    """A network and its Adam moment estimates after ``epoch`` epochs and ``steps`` updates."""

    network: Network
    mean: np.ndarray
    mean_square: np.ndarray
    steps: float
    epoch: int

    @classmethod
    def start(cls, network: Network) -> "TrainingState":
        size = len(network.parameters)
        return cls(network, np.zeros(size), np.zeros(size), steps=0, epoch=0)

    @classmethod
    def unpack(
        cls, sizes: tuple[int, ...], epoch: int, packed: np.ndarray
    ) -> "TrainingState":
        parameters, mean, mean_square = packed[:-1].reshape(3, -1).copy()
        return cls(
            Network(sizes, parameters), mean, mean_square, float(packed[-1]), epoch
        )

    def packed(self) -> np.ndarray:
        """Flatten the parameters, moments and step count for averaging across shards."""
        return np.concatenate(
            [self.network.parameters, self.mean, self.mean_square, [self.steps]]
        )

    def step(
        self, batch: SparseRows, labels: np.ndarray, learning_rate: float
    ) -> "TrainingState":
        """Apply one Adam update from a mini-batch, modifying the arrays in place."""
        network, mean, mean_square, steps, _ = self
        steps += 1
        # Reuse the gradient array as a buffer; allocation would cost more than the arithmetic.
        buffer = network.gradient(batch, labels)
        _update_moving_average(mean, buffer, BETA_1)
        _update_moving_average(mean_square, np.square(buffer, out=buffer), BETA_2)
        np.sqrt(mean_square, out=buffer)
        buffer += EPSILON
        np.divide(mean, buffer, out=buffer)
        buffer *= learning_rate * np.sqrt(1 - BETA_2**steps) / (1 - BETA_1**steps)
        np.subtract(network.parameters, buffer, out=network.parameters)
        return self._replace(steps=steps)


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, decay: float
) -> None:
    average -= value
    average *= decay
    average += value

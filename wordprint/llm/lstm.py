"""A bidirectional LSTM for sequence labeling, implemented in NumPy.

The input gate is coupled to the forget gate (Greff et al., 2017). This bounds the cell state to
[-1, 1], so the network behaves on sequences of any length as it did on the training sequences.
Sequences are concatenated and processed in parallel, without padding.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wordprint.functions.arrays import lengths_to_offsets, ranges
from wordprint.functions.network import BETA_1, BETA_2, EPSILON

MAX_GRADIENT_NORM = 1.0


class SequenceBatch(NamedTuple):
    """Concatenated sequences, with one ``inputs`` row, label and loss weight per item."""

    inputs: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


class BiLstm(NamedTuple):
    """A ReLU embedding, forward and backward LSTMs, and a logistic output layer over all three.

    In the three ``gate`` arrays, the first axis is the direction and the last axis concatenates
    the forget gate, the output gate and the candidate cell state.
    """

    embedding: np.ndarray
    embedding_bias: np.ndarray
    gate_inputs: np.ndarray
    gate_states: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_inputs: int, n_embedded: int, n_hidden: int, seed: int
    ) -> "BiLstm":
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape[-2:]))

        params = cls(
            embedding=init_weights(n_inputs, n_embedded),
            embedding_bias=np.zeros(n_embedded),
            gate_inputs=init_weights(2, n_embedded, 3 * n_hidden),
            gate_states=init_weights(2, n_hidden, 3 * n_hidden),
            gate_bias=np.tile(np.repeat([1.0, 0.0, 0.0], n_hidden), (2, 1, 1)),
            output=init_weights(n_embedded + 2 * n_hidden),
            output_bias=np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log odds of each item, conditioned on its full sequence."""
        features = self._read(inputs, *_schedule_time_steps(lengths))
        return features @ self.output + self.output_bias

    def gradient(self, batch: SequenceBatch) -> "BiLstm":
        """Compute the gradient of the weighted cross-entropy sum by backpropagation through time."""
        item_order, steps = _schedule_time_steps(batch.lengths)
        cache = []
        features = self._read(batch.inputs, item_order, steps, cache)
        d_logits = (
            _sigmoid(features @ self.output + self.output_bias) - batch.labels
        ) * batch.weights
        d_logits = d_logits.astype(features.dtype)
        n_embedded = len(self.embedding_bias)
        n_hidden = self.gate_states.shape[1]
        embedded = features[:, :n_embedded]
        d_lstm_out = d_logits[item_order][..., None] * self.output[n_embedded:].reshape(
            2, 1, n_hidden
        )

        d_gates = np.empty((*item_order.shape, 3 * n_hidden), features.dtype)
        prev_states = np.empty_like(d_lstm_out)
        d_next_state, d_next_cell = np.zeros(
            (2, 2, len(batch.lengths), n_hidden), features.dtype
        )
        for step, (state, cell, forget_gate, output_gate, candidate, cell_tanh) in zip(
            steps[::-1], cache[::-1]
        ):
            n_active = step.stop - step.start
            d_state = d_lstm_out[:, step] + d_next_state[:, :n_active]
            d_cell = d_next_cell[:, :n_active] + d_state * output_gate * (
                1 - cell_tanh**2
            )
            d_gates[:, step] = np.concatenate(
                [
                    d_cell * (cell - candidate) * forget_gate * (1 - forget_gate),
                    d_state * cell_tanh * output_gate * (1 - output_gate),
                    d_cell * (1 - forget_gate) * (1 - candidate**2),
                ],
                axis=2,
            )
            prev_states[:, step] = state
            d_next_cell[:, :n_active] = d_cell * forget_gate
            d_next_state[:, :n_active] = d_gates[:, step] @ self.gate_states.mT

        d_embedded = np.outer(d_logits, self.output[:n_embedded])
        for indices, d_lstm_in in zip(item_order, d_gates @ self.gate_inputs.mT):
            d_embedded[indices] += d_lstm_in
        d_embedded *= embedded > 0
        return BiLstm(
            embedding=batch.inputs.T @ d_embedded,
            embedding_bias=d_embedded.sum(axis=0),
            gate_inputs=embedded[item_order].mT @ d_gates,
            gate_states=prev_states.mT @ d_gates,
            gate_bias=d_gates.sum(axis=1, keepdims=True),
            output=d_logits @ features,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _read(
        self,
        inputs: np.ndarray,
        item_order: np.ndarray,
        steps: list[slice],
        cache: list | None = None,
    ) -> np.ndarray:
        """Run the forward pass and return each item's embedding and both hidden states.

        If given, ``cache`` collects the activations needed for backpropagation.
        """
        embedded = np.maximum(inputs @ self.embedding + self.embedding_bias, 0)
        n_hidden = self.gate_states.shape[1]
        input_projection = embedded[item_order] @ self.gate_inputs + self.gate_bias
        states = np.zeros((*item_order.shape, n_hidden), embedded.dtype)
        state = cell = np.zeros_like(states)
        for step in steps:
            state = state[:, : step.stop - step.start]
            cell = cell[:, : step.stop - step.start]
            gate_logits = input_projection[:, step] + state @ self.gate_states
            gates = _sigmoid(gate_logits[..., :-n_hidden])
            candidate = np.tanh(gate_logits[..., -n_hidden:])
            forget_gate = gates[..., :n_hidden]
            output_gate = gates[..., n_hidden:]
            next_cell = candidate + forget_gate * (cell - candidate)
            cell_tanh = np.tanh(next_cell)
            if cache is not None:
                cache.append(
                    (state, cell, forget_gate, output_gate, candidate, cell_tanh)
                )
            state, cell = output_gate * cell_tanh, next_cell
            states[:, step] = state
        ordered_states = np.take_along_axis(
            states, item_order.argsort(axis=1)[..., None], axis=1
        )
        return np.hstack([embedded, *ordered_states])


def train_lstm(
    network: BiLstm,
    next_batch: Callable[[], SequenceBatch],
    n_steps: int,
    learning_rate: float,
) -> BiLstm:
    """Train with Adam, using gradient clipping and linear learning rate decay to zero."""
    network = BiLstm(*(param.copy() for param in network))
    moments = [np.zeros((2, *param.shape), param.dtype) for param in network]
    for step in range(1, n_steps + 1):
        gradients = network.gradient(next_batch())
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients))
        step_size = (
            learning_rate
            * (1 - step / n_steps)
            * (1 - BETA_2**step) ** 0.5
            / (1 - BETA_1**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            grad = grad / max(1, grad_norm / MAX_GRADIENT_NORM)
            first_moment += (1 - BETA_1) * (grad - first_moment)
            second_moment += (1 - BETA_2) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
    return network


def _schedule_time_steps(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the item indices in processing order for each direction, and a slice per time step.

    Sequences are sorted by descending length, so the active ones always form a prefix.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    time_ids = np.repeat(np.arange(len(n_active)), n_active)
    sequence_ids = ranges(0, n_active)
    item_order = starts[sequence_ids] + np.stack(
        [time_ids, lengths[sequence_ids] - 1 - time_ids]
    )
    return item_order, [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(n_active).tolist())
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

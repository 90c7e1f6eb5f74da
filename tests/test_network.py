"""Tests for the NumPy array and neural network routines that run on executors."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from wordprint.functions import arrays as array_functions
from wordprint.functions.arrays import (
    SparseRows,
    chunk_by_cell_count,
    chunk_by_row_count,
)
from wordprint.functions.network import Network, TrainingState, sigmoid

matrices = arrays(
    np.int64, array_shapes(min_dims=2, max_dims=2), elements=st.integers(0, 3)
)
property_settings = settings(database=None, deadline=None, derandomize=True)


def to_sparse_batch(dense: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "indices": pa.array(
                [row.nonzero()[0] for row in dense], pa.list_(pa.int64())
            ),
            "counts": pa.array([row[row != 0] for row in dense], pa.list_(pa.int64())),
        }
    )


@property_settings
@given(matrices)
def test_sparse_matmul_matches_dense_for_sliced_batch(dense):
    rows = SparseRows.of(to_sparse_batch(np.vstack([dense, dense])).slice(len(dense)))
    right, left = (
        np.random.default_rng(0).normal(size=(size, 3)) for size in dense.shape[::-1]
    )
    assert rows.times(right) == pytest.approx(dense @ right)
    assert rows.transposed_times(left, dense.shape[1]) == pytest.approx(dense.T @ left)


@property_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 6))
def test_mini_batches_are_independent_of_input_batch_boundaries(
    batch_lengths, chunk_size
):
    values = np.arange(sum(batch_lengths))
    batches = [
        pa.record_batch({"n": part})
        for part in np.split(values, np.cumsum(batch_lengths))
    ]
    chunks = [
        chunk["n"].to_pylist() for chunk in chunk_by_row_count(batches, chunk_size)
    ]
    assert chunks == [
        values[start : start + chunk_size].tolist()
        for start in range(0, len(values), chunk_size)
    ]


def test_chunks_are_bounded_by_cell_count_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(array_functions, "CHUNK_CELLS", 4)
    batch = to_sparse_batch(np.tril(np.ones((7, 6), np.int64), -1))
    chunks = list(chunk_by_cell_count([batch]))
    assert [chunk.num_rows for chunk in chunks] == [4, 1, 1, 1]
    assert pa.concat_batches(chunks) == batch


def test_sigmoid_is_numerically_stable_for_extreme_logits():
    with np.errstate(over="raise", invalid="raise"):
        assert sigmoid(np.array([-1e9, 0, 1e9])).tolist() == [0, 0.5, 1]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    rows = SparseRows.of(to_sparse_batch(rng.integers(0, 3, (9, 5))))
    labels = rng.integers(0, 2, (9, 2))
    layer_sizes = (5, 4, 3, 2)
    base_params = rng.normal(size=len(Network.untrained(layer_sizes, 0).parameters))

    def compute_loss(parameters):
        logits = Network(layer_sizes, parameters).logits(rows)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    deltas = np.eye(len(base_params)) * 1e-6
    numerical_grad = [
        (compute_loss(base_params + delta) - compute_loss(base_params - delta)) / 2e-6
        for delta in deltas
    ]
    assert Network(layer_sizes, base_params).gradient(rows, labels) == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_first_adam_step_size_equals_learning_rate():
    rows = SparseRows.of(to_sparse_batch(np.array([[5, 0], [6, 0]])))
    labels = np.array([[1], [1]])
    state = TrainingState.start(Network((2, 1), np.zeros(3))).step(rows, labels, 0.001)
    assert state.network.parameters == pytest.approx([0.001, 0, 0.001], rel=1e-4)
    assert state.steps == 1


def test_untrained_network_uses_glorot_initialization():
    for weights, biases in Network.untrained((400, 16, 12), seed=3).layers():
        limit = np.sqrt(6 / sum(weights.shape))
        assert 0.9 * limit < np.abs(weights).max() <= limit
        assert not biases.any()

"""Conversions between Arrow batches and NumPy arrays, for use on executors."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_CELLS = 100_000


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format; row ``i`` spans entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "SparseRows":
        """Build a sparse matrix from a batch's ``indices`` and ``counts`` columns."""
        indices = batch["indices"]
        offsets = indices.offsets.to_numpy()
        values = batch["counts"].flatten().to_numpy().astype(np.float64)
        return cls(offsets - offsets[0], indices.flatten().to_numpy(), values)

    def owners(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return the matrix product ``self @ dense``."""
        product = np.zeros((len(self.offsets) - 1, dense.shape[1]))
        is_nonempty = np.diff(self.offsets) > 0
        starts = self.offsets[:-1][is_nonempty]
        if len(self.indices) <= len(dense):
            product[is_nonempty] = np.add.reduceat(
                dense[self.indices] * self.values[:, None], starts
            )
            return product
        # With many entries, going column by column is cache-friendly and uses far less memory.
        indices = self.indices.astype(np.intp)
        for output_column, dense_column in zip(
            product.T, np.ascontiguousarray(dense.T)
        ):
            output_column[is_nonempty] = np.add.reduceat(
                dense_column.take(indices) * self.values, starts
            )
        return product

    def transposed_times(self, dense: np.ndarray, n_features: int) -> np.ndarray:
        """Return the matrix product ``self.T @ dense``."""
        return sum_by_group(
            self.indices, dense[self.owners()] * self.values[:, None], n_features
        )


def sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of a matrix by group ID."""
    n_cols = rows.shape[1]
    flat_indices = group_ids.astype(np.int64)[:, None] * n_cols + np.arange(n_cols)
    return np.bincount(flat_indices.ravel(), rows.ravel(), n_groups * n_cols).reshape(
        n_groups, n_cols
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list when concatenated, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_cell_count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of sparse rows by entry count to limit memory for users with many words."""
    for batch in batches:
        offsets = batch["indices"].offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + CHUNK_CELLS))
            yield batch.slice(start, stop - start)
            start = stop


def chunk_by_row_count(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to exactly ``batch_size`` rows per batch; the last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while n_buffered + batch.num_rows >= batch_size:
            n_needed = batch_size - n_buffered
            yield pa.concat_batches([*buffer, batch.slice(0, n_needed)])
            buffer = []
            n_buffered = 0
            batch = batch.slice(n_needed)
        buffer.append(batch)
        n_buffered += batch.num_rows
    if n_buffered:
        yield pa.concat_batches(buffer)


def from_lists(column: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def columns_to_matrix(
    batch: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> np.ndarray:
    """Stack the named numeric columns into a matrix."""
    return np.column_stack([batch[name].to_numpy() for name in names])

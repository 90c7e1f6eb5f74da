"""PCA whitening of embeddings using incremental eigendecomposition.

The full covariance matrix is never built. Each partition maintains the eigenpairs of its scatter
matrix and adds rows as centred rank-one updates. A tree reduction merges the partial spectra the
same way, with one update per eigenpair. A final pass projects all rows onto the leading
eigenvectors and solves the reduced problem (Rayleigh-Ritz) to remove accumulated rounding error.

Vectors are never shuffled; tasks only emit square matrices of the embedding dimension.
"""

from collections.abc import Iterator
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, size, struct, when

from wordprint.functions.arrays import from_lists, matrix_to_list_array
from wordprint.llm.eigen_updates import rank_one_update
from wordprint.llm.texts import chunked_udf, limit_arrow_batch_size, iter_row_chunks
from wordprint.operators.reduction import tree_reduce

# Extra eigenvectors let the refinement step separate close eigenvalues at the cutoff.
OVERSAMPLING_COMPONENTS = 8
# Components below this fraction of the largest variance are treated as rounding noise.
MIN_VARIANCE_RATIO = 1e-13
# Larger entries could overflow a sum of squares, so they are treated as infinite.
MAX_ENTRY = 1e100


class Spectrum(NamedTuple):
    """Row count, mean and ascending eigenpairs of the centred scatter matrix for a set of rows."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> "Spectrum":
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def with_rows(self, batch: np.ndarray) -> "Spectrum":
        """Add a batch via its QR factor R, which has the same scatter but needs fewer updates."""
        # Offset by the first row so that the mean of identical rows is exact.
        mean = batch[0] + (batch - batch[0]).mean(axis=0)
        return self._updated(len(batch), mean, np.linalg.qr(batch - mean, mode="r"))

    def combined(self, other: "Spectrum") -> "Spectrum":
        return self._updated(
            other.n, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _updated(self, n: int, mean: np.ndarray, directions: np.ndarray) -> "Spectrum":
        """Apply a rank-one update per direction, plus one for the mean shift (Chan et al., 1983)."""
        weight, delta = n / (self.n + n), mean - self.mean
        values, vectors = self.values, self.vectors
        for direction in (*directions, delta * np.sqrt(self.n * weight)):
            values, vectors = rank_one_update(values, vectors, direction)
        return Spectrum(self.n + n, self.mean + weight * delta, values, vectors)


class WhiteningModel(NamedTuple):
    """Mean and principal components fitted on ``n`` vectors.

    Components are unit-length columns in descending order of variance, signed so that the entry
    with the largest magnitude is positive. Variances are population variances (divisor ``n``).
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < MAX_ENTRY)
    return (all_finite & (size(vector) > 0)).eqNullSafe(True)


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit the leading principal components on the finite vectors of the most common dimension.

    Rows are not deduplicated. Zero-variance components are dropped, so empty input or identical
    vectors yield no components. Tied eigenvalues get arbitrary orthogonal components. If two
    dimensions are equally common, the larger one is used.
    """
    limit_arrow_batch_size(df.sparkSession)
    vectors = df.select(col(column).cast("array<double>").alias("vector"))
    vectors = vectors.filter(is_finite(col("vector")))
    dim_counts = vectors.groupBy(size("vector").alias("width")).count()
    n, dim = dim_counts.agg(F.max(struct("count", "width"))).first()[0] or (0, 0)
    if not n:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)

    # Serialize spectra as plain tuples so that executors can load them without this package.
    def decompose_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        spectrum = Spectrum.empty(dim)
        for matrix in _iter_matrices(batches):
            spectrum = spectrum.with_rows(matrix)
        if spectrum.n:
            yield tuple(spectrum)

    def merge_spectra(left: tuple, right: tuple) -> tuple:
        return tuple(Spectrum(*left).combined(Spectrum(*right)))

    vectors = vectors.filter(size("vector") == dim)
    return _refine_components(
        vectors,
        Spectrum(*tree_reduce(vectors, n, decompose_partition, merge_spectra)),
        n_components,
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: each vector centred, projected onto the components and scaled to unit variance.

    An existing column of that name is replaced. The result is null for vectors that are null, are
    not finite or do not match the model's dimension.
    """
    limit_arrow_batch_size(df.sparkSession)
    mean = model.mean
    projection = model.components / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix = vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean))
        row_indices = pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        return matrix_to_list_array((matrix - mean) @ projection).take(row_indices)

    vector = col(column).cast("array<double>")
    valid_vector = when(is_finite(vector) & (size(vector) == len(mean)), vector)
    return df.withColumn(
        "whitened", chunked_udf(project, "array<double>")(valid_vector)
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the largest absolute entry of ``covariance - identity``, or 0 if there are no vectors."""
    vectors = df.select(col(column).alias("vector")).filter(size("vector") > 0)
    n = vectors.count()
    if not n:
        return 0.0
    moments = tree_reduce(
        vectors, n, lambda batches: map(_moment_matrix, _iter_matrices(batches)), add
    )
    covariance = _covariance(moments)
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _refine_components(
    vectors: DataFrame, spectrum: Spectrum, n_components: int
) -> WhiteningModel:
    """Solve the eigenproblem for all rows in the subspace of the spectrum's leading eigenvectors."""
    basis, _ = np.linalg.qr(
        spectrum.vectors[:, ::-1][:, : n_components + OVERSAMPLING_COMPONENTS]
    )
    mean = spectrum.mean

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _moment_matrix((matrix - mean) @ basis)
            for matrix in _iter_matrices(batches)
        )

    variances, rotation = np.linalg.eigh(
        _covariance(tree_reduce(vectors, spectrum.n, compute_moments, add))
    )
    top_indices = np.flatnonzero(variances > MIN_VARIANCE_RATIO * variances[-1])[::-1][
        :n_components
    ]
    components = basis @ rotation[:, top_indices]
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), range(len(top_indices))]
    )
    return WhiteningModel(
        spectrum.n,
        mean,
        components,
        variances[top_indices],
        float(spectrum.values.sum() / spectrum.n),
    )


def _iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        from_lists(chunk["vector"])
        for chunk in iter_row_chunks(batches, "vector")
        if len(chunk)
    )


def _moment_matrix(matrix: np.ndarray) -> np.ndarray:
    """Return the Gram matrix augmented with column sums and row count. Assumes a near-zero mean."""
    augmented = np.column_stack([matrix, np.ones(len(matrix))])
    return augmented.T @ augmented


def _covariance(moments: np.ndarray) -> np.ndarray:
    means = moments / moments[-1, -1]
    return means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])

"""One-vs-rest L2-regularized logistic regression, fitting all classes in the same data passes.

MLlib would scan the examples once per class and iteration. Here each pass returns every class's
loss, gradient and curvature, and L-BFGS (Liu and Nocedal, 1989) updates all classes together.
Arrays have one column per class, and one row per feature followed by one for the intercept.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count

from wordprint.functions.arrays import SparseRows, chunk_by_cell_count, from_lists
from wordprint.functions.network import sigmoid
from wordprint.operators.reduction import tree_reduce

# A class has converged once its objective is within this relative tolerance of its lower bound.
TOLERANCE = 5e-3
MAX_PASSES = 2000
LBFGS_HISTORY_SIZE = 15
# Number of outliers (the examples with the largest counts) used to tighten the lower bound.
MAX_OUTLIER_EXAMPLES = 16


def fit_logistic(
    examples: DataFrame, n_features: int, n_classes: int, penalty: float
) -> dict[int, np.ndarray]:
    """Minimize the mean cross-entropy plus ``penalty`` times the squared coefficients.

    ``examples`` should be materialized. Returns the coefficients followed by the intercept, keyed
    by class index, for the classes that have both positive and negative examples.
    """
    positive_counts = (F.sum(col("labels")[index]) for index in range(n_classes))
    n_examples, *n_positive = examples.agg(count("*"), *positive_counts).first()
    classes = [index for index, n in enumerate(n_positive) if n and n < n_examples]
    if not classes:
        return {}

    priors = np.array(n_positive)[classes] / n_examples
    point = np.vstack(
        [np.zeros((n_features, len(classes))), np.log(priors / (1 - priors))]
    )
    loss, gradient, curvature = _evaluate_objective(
        examples, n_examples, classes, point, penalty
    )
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = np.ones(len(classes))
    outliers = examples.orderBy(array_max("counts").desc(), "user_id").limit(
        MAX_OUTLIER_EXAMPLES
    )
    compute_bound = partial(
        _objective_lower_bound,
        outliers.select("indices", "counts").collect(),
        n_examples,
        penalty,
    )
    for _ in range(MAX_PASSES):
        lower_bound = compute_bound(point, loss, gradient, curvature)
        is_unconverged = loss - lower_bound > TOLERANCE * lower_bound
        if not is_unconverged.any():
            break
        step = (
            -_lbfgs_direction(gradient, curvature, history) * step_size * is_unconverged
        )
        trial = _evaluate_objective(
            examples, n_examples, classes, point + step, penalty
        )
        history.append((step, trial[1] - gradient))
        accepted = trial[0] <= loss + 1e-4 * (gradient * step).sum(axis=0)
        point = point + step * accepted
        loss, gradient, curvature = (
            np.where(accepted, new, old)
            for new, old in zip(trial, (loss, gradient, curvature))
        )
        step_size = np.where(accepted, 1.0, step_size / 4)
    else:
        raise RuntimeError(
            f"The logistic models did not converge within {MAX_PASSES} passes"
        )
    return dict(zip(classes, point.T))


def _objective_lower_bound(
    heavy: Sequence[tuple[list[int], list[int]]],
    n_examples: int,
    penalty: float,
    point: np.ndarray,
    loss: np.ndarray,
    gradient: np.ndarray,
    curvature: np.ndarray,
) -> np.ndarray:
    """Bound the objective from below by minimizing its tangent plus the penalty's quadratic term.

    An outlier with very large counts keeps the gradient large even near the minimum. Its loss is
    convex, so any of its tangents is a valid bound. For each outlier in ``heavy``, the tangent that
    best cancels the total gradient is used instead.

    The intercept is not regularized, so its curvature is an estimate valid only near the minimum.
    """
    min_curvature = np.minimum(curvature, 2 * penalty)

    def minimize_quadratic(value: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return value - (slope**2 / min_curvature).sum(axis=0) / 2

    for indices, counts in heavy:
        features = np.zeros((len(point), 1))
        features[[*indices, -1], 0] = [*counts, 1]
        logits = (features * point).sum(axis=0)
        projection = (gradient * features / min_curvature).sum(axis=0) / (
            features**2 / min_curvature
        ).sum(axis=0)
        score = (sigmoid(logits) - n_examples * projection).clip(1e-15, 1 - 1e-15)
        tangent_gap = np.logaddexp(0, logits) - score * logits
        tangent_gap += score * np.log(score) + (1 - score) * np.log1p(-score)
        candidate = (
            loss - tangent_gap / n_examples,
            gradient + features * (score - sigmoid(logits)) / n_examples,
        )
        is_tighter = minimize_quadratic(*candidate) > minimize_quadratic(loss, gradient)
        loss, gradient = (
            np.where(is_tighter, *pair) for pair in zip(candidate, (loss, gradient))
        )
    return minimize_quadratic(loss, gradient)


def _evaluate_objective(
    examples: DataFrame,
    n_examples: int,
    classes: Sequence[int],
    point: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the objective, its gradient, and a conservative estimate of the Hessian diagonal.

    The estimate weights each example by its absolute error instead of the sigmoid's derivative,
    which vanishes when a large count saturates the score on the wrong side.
    """
    n_features = len(point) - 1
    broadcast_point = examples.sparkSession.sparkContext.broadcast(point)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in chunk_by_cell_count(batches):
            features = SparseRows.of(chunk)
            labels = from_lists(chunk["labels"])[:, classes]
            logits = (
                features.times(broadcast_point.value[:-1]) + broadcast_point.value[-1]
            )
            errors = sigmoid(logits) - labels
            squared_features = features._replace(values=features.values**2)
            yield np.vstack(
                [
                    (np.logaddexp(0, logits) - labels * logits).sum(axis=0),
                    features.transposed_times(errors, n_features),
                    errors.sum(axis=0),
                    squared_features.transposed_times(np.abs(errors), n_features),
                    np.abs(errors).sum(axis=0),
                ]
            )

    inputs = examples.select("indices", "counts", "labels")
    means = tree_reduce(inputs, n_examples, compute_partial_sums, add) / n_examples
    broadcast_point.destroy()
    gradient, curvature = np.split(means[1:], 2)
    penalties = np.append(np.full(n_features, penalty), 0)[:, None]
    return (
        means[0] + (penalties * point**2).sum(axis=0),
        gradient + 2 * penalties * point,
        np.maximum(curvature + 2 * penalties, np.finfo(float).eps),
    )


def _lbfgs_direction(
    gradient: np.ndarray, curvature: np.ndarray, history: deque
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""

    def scaled_dot(
        left: np.ndarray, right: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        products = (left * right).sum(axis=0)
        return np.divide(products, scale, out=np.zeros_like(products), where=scale > 0)

    direction, corrections = gradient, []
    for step, gradient_delta in reversed(history):
        scale = (step * gradient_delta).sum(axis=0)
        alpha = scaled_dot(step, direction, scale)
        direction = direction - alpha * gradient_delta
        corrections.append((step, gradient_delta, scale, alpha))
    direction = direction / curvature
    for step, gradient_delta, scale, alpha in reversed(corrections):
        direction = (
            direction + (alpha - scaled_dot(gradient_delta, direction, scale)) * step
        )
    return direction

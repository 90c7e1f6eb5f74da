"""Neural network inference on sparse feature vectors.

The weights are broadcast, since their size depends only on the vocabulary and the layer sizes, not
on the number of users. No function in this module triggers a shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordprint.functions.arrays import (
    SparseRows,
    chunk_by_cell_count,
    matrix_to_list_array,
)
from wordprint.functions.network import Network, sigmoid


def predict_scores(
    vectors: DataFrame, network: Network, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each user's per-class ``logits`` and ``scores``, plus the columns in ``keep``."""
    passthrough_cols = ["user_id", *keep]
    layer_sizes = network.sizes
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(network.parameters)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network(layer_sizes, broadcast_params.value)
        for chunk in chunk_by_cell_count(batches):
            logits = model.logits(SparseRows.of(chunk))
            yield (
                chunk.select(passthrough_cols)
                .append_column("logits", matrix_to_list_array(logits))
                .append_column("scores", matrix_to_list_array(sigmoid(logits)))
            )

    dtypes = dict(vectors.dtypes)
    schema = ", ".join(f"{name} {dtypes[name]}" for name in passthrough_cols)
    return vectors.select(
        *dict.fromkeys([*passthrough_cols, "indices", "counts"])
    ).mapInArrow(score_batches, f"{schema}, logits array<double>, scores array<double>")


def top_contributing_words(
    vectors: DataFrame, network: Network, threshold: float, k: int
) -> DataFrame:
    """For each predicted class, find the ``k`` features whose removal lowers its logit the most.

    Ablating a feature only subtracts one term from the first layer, so the cost is linear in the
    number of non-zero entries, even for a user who has every word. Contributions are compared to
    six decimal places, with ties broken by feature index.
    """
    layer_sizes = network.sizes
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(network.parameters)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network(layer_sizes, broadcast_params.value)
        word_weights, _ = model.layers()[0]
        for chunk in chunk_by_cell_count(batches):
            features = SparseRows.of(chunk)
            row_indices = features.owners()
            first_layer = model.first_layer(features)
            logits = model.propagate(first_layer)[-1]
            ablated = (
                first_layer[row_indices]
                - word_weights[features.indices] * features.values[:, None]
            )
            contributions = logits[row_indices] - model.propagate(ablated)[-1]
            entries, classes = np.nonzero((sigmoid(logits) >= threshold)[row_indices])
            group_ids = row_indices[entries] * model.n_classes + classes
            order = np.lexsort(
                (
                    features.indices[entries],
                    -contributions[entries, classes].round(6),
                    group_ids,
                )
            )
            rank = np.arange(len(order)) - np.searchsorted(
                group_ids[order], group_ids[order]
            )
            entries = entries[order[rank < k]]
            classes = classes[order[rank < k]]
            yield pa.record_batch(
                {
                    "user_id": chunk["user_id"].take(row_indices[entries]),
                    "tag_index": classes.astype(np.int32),
                    "position": (rank[rank < k] + 1).astype(np.int32),
                    "feature_index": features.indices[entries],
                    "contribution": contributions[entries, classes],
                }
            )

    return vectors.select("user_id", "indices", "counts").mapInArrow(
        explain_batches,
        "user_id long, tag_index int, position int, feature_index int, contribution double",
    )

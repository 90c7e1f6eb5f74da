"""Save and load a classifier as three Parquet tables: vocabulary, tag map and weights."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from wordprint.functions.network import Network, TrainingState
from wordprint.sizing import MAX_CLASSES, MAX_VOCABULARY_SIZE, collect_bounded
from wordprint.sources.csv_files import TAG_MAP_CSV, VOCABULARY_CSV
from wordprint.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    create_small_df,
    get_table_path,
)

MAX_UNITS = 10_000
_TRAINING_STATE_SCHEMA = "sizes array<int>, epoch int, packed array<double>"


@dataclass(frozen=True)
class SavedModel:
    """A model saved in ``folder``. Each component is loaded and validated on first access."""

    spark: SparkSession
    folder: str

    @cached_property
    def words(self) -> list[str]:
        """The vocabulary in code-point order, which matches the order of the network's inputs."""
        words = [row.word for row in self._rows("model_keywords", MAX_VOCABULARY_SIZE)]
        if None in words or len(set(words)) != len(words):
            raise ValueError("The model's vocabulary has a missing or repeated word")
        return sorted(words)

    @cached_property
    def tags(self) -> list[int]:
        """The tag IDs, ordered by class index."""
        rows = sorted(self._rows("model_tags", MAX_CLASSES))
        n_classes = self.network.n_classes
        if [row.tag_index for row in rows] != list(range(n_classes)):
            raise ValueError(
                f"The tag map does not number the network's {n_classes} classes"
            )
        return [row.tag_id for row in rows]

    @cached_property
    def network(self) -> Network:
        rows = sorted(self._rows("model_weights", MAX_UNITS))
        layers = [list(units) for _, units in groupby(rows, key=lambda row: row.layer)]
        if not layers:
            raise ValueError("The model has no weights")
        n_inputs, input_description = len(self.words), "vocabulary words"
        for layer_number, units in enumerate(layers, start=1):
            if any(len(unit.weights) != n_inputs for unit in units):
                raise ValueError(
                    f"Layer {layer_number} does not fit the {n_inputs} {input_description}"
                )
            activation = _get_activation_name(layer_number, len(layers))
            if any(unit.activation != activation for unit in units):
                raise ValueError(
                    f"Layer {layer_number} must have the activation {activation}"
                )
            n_inputs, input_description = len(units), "units before it"
        return Network.from_layers(
            [
                (
                    np.array([unit.weights for unit in units]).T,
                    [unit.bias for unit in units],
                )
                for units in layers
            ]
        )

    @cached_property
    def digest(self) -> str:
        """A content hash of the vocabulary, tags and weights, independent of the model's path."""
        hash_inputs = (
            repr((self.words, self.tags, self.network.sizes)).encode(),
            self.network.parameters,
        )
        return hashlib.sha256(b"".join(hash_inputs)).hexdigest()[:32]

    def _rows(self, table: str, limit: int) -> list[Row]:
        return collect_bounded(
            read_table(self.spark, self.folder, table), limit, f"{table} rows"
        )


def save_model(
    spark: SparkSession,
    network: Network,
    words: Sequence[str],
    tags: Sequence[int],
    folder: str,
) -> None:
    """Write the model's Parquet tables, plus CSV copies of the vocabulary and tag map."""
    layers = network.layers()
    tables = {
        "model_keywords": zip(words),
        "model_tags": enumerate(tags),
        "model_weights": [
            (
                layer_number,
                unit,
                _get_activation_name(layer_number, len(layers)),
                bias,
                weights[:, unit].copy(),
            )
            for layer_number, (weights, biases) in enumerate(layers, start=1)
            for unit, bias in enumerate(biases)
        ],
    }
    for name, rows in tables.items():
        _create_single_partition_df(spark, TABLE_SCHEMAS[name], rows).write.parquet(
            get_table_path(folder, name)
        )
    write_vocabulary(spark, words, f"{folder}/vocabulary")
    write_tag_map(spark, tags, f"{folder}/tag_map")


def write_vocabulary(spark: SparkSession, words: Sequence[str], path: str) -> None:
    VOCABULARY_CSV.write(
        _create_single_partition_df(spark, "word string", zip(words)), path
    )


def write_tag_map(spark: SparkSession, tags: Sequence[int], path: str) -> None:
    TAG_MAP_CSV.write(
        _create_single_partition_df(
            spark, "tag_index int, tag_id long", enumerate(tags)
        ),
        path,
    )


def save_training_state(spark: SparkSession, state: TrainingState, path: str) -> None:
    """Write a checkpoint for resuming training: weights, optimizer moments and epoch."""
    row = (state.network.sizes, state.epoch, state.packed())
    _create_single_partition_df(spark, _TRAINING_STATE_SCHEMA, [row]).write.parquet(
        path
    )


def load_training_state(spark: SparkSession, path: str) -> TrainingState:
    row = spark.read.schema(_TRAINING_STATE_SCHEMA).parquet(path).first()
    return TrainingState.unpack(tuple(row.sizes), row.epoch, np.array(row.packed))


def _get_activation_name(layer_number: int, n_layers: int) -> str:
    return "sigmoid" if layer_number == n_layers else "relu"


def _create_single_partition_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a single-partition DataFrame, so it is written as one file that preserves row order.

    This is safe because model tables are bounded by the vocabulary size.
    """
    return create_small_df(spark, schema, rows).coalesce(1)

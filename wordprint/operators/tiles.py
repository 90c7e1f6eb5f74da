"""Tiled multiplication of a sparse matrix with many vectors at once.

Joining every matrix entry with a wide row of doubles is over ten times slower than passing a whole
tile to NumPy. Ids are therefore hash-partitioned into blocks of a few thousand. The matrix is
stored as one row per non-empty pair of blocks, and the vectors as one row per block.
Multiplication joins the two on the block and sums the partial products. The entries of a
high-degree node are spread across a whole row of tiles.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wordprint.functions.arrays import (
    SparseRows,
    chunk_by_row_count,
    columns_to_matrix,
    sum_by_group,
)
from wordprint.operators.unions import stack, union_all
from wordprint.sizing import broadcast_if_small
from wordprint.sources.scratch import materialize

# A block is replicated to every tile in its row. Block size is BLOCK_GROWTH * sqrt(n_ids), capped
# at MAX_BLOCK_IDS, so that replication grows far more slowly than the number of id pairs.
BLOCK_GROWTH = 20
MAX_BLOCK_IDS = 16_384
# Maximum number of partial results summed per group in the tree aggregation.
FAN_IN = 16
CHUNK_ENTRIES = 1_000_000

# ``cells`` holds two serialized arrays: sorted ids, and a matrix with one row per id.
BLOCK_SCHEMA = "block int, part int, cells binary"
# ``tile`` holds a batch of raw entries before the shuffle, and a serialized sparse matrix with its
# ids once packed.
_TILE_SCHEMA = "row_block int, block int, tile binary"
_TILE_COLUMNS = ["row_block", "block", "tile"]
_ENTRY_DTYPE = np.dtype([("src", np.int64), ("dst", np.int64), ("value", np.float64)])


@dataclass(frozen=True)
class Vectors:
    """``width`` vectors over a space of ``n_ids`` ids. Missing ids are treated as zeros."""

    blocks: DataFrame
    n_ids: int
    width: int

    @classmethod
    def from_rows(cls, rows: DataFrame, n_ids: int) -> "Vectors":
        """Build vectors from a DataFrame of ``user_id`` and one numeric column per vector."""
        columns = [name for name in rows.columns if name != "user_id"]

        def pack_block(key: tuple, users: pa.Table) -> pa.Table:
            users = users.sort_by("user_id")
            values = columns_to_matrix(users, columns).astype(np.float64)
            return pa.table(
                build_block_row(key[0].as_py(), 0, users["user_id"].to_numpy(), values)
            )

        by_block = rows.withColumn("block", block_index("user_id", n_ids)).groupBy(
            "block"
        )
        return cls(by_block.applyInArrow(pack_block, BLOCK_SCHEMA), n_ids, len(columns))

    def to_rows(self) -> DataFrame:
        """Unpack into ``(user_id, x0, x1, ...)``."""
        columns = [f"x{index}" for index in range(self.width)]

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ((ids, values),) in iter_unpacked_rows(batches, "cells"):
                yield pa.record_batch([ids, *values.T], names=["user_id", *columns])

        schema = ", ".join(["user_id long", *(f"{name} double" for name in columns)])
        return self.blocks.mapInArrow(unpack_blocks, schema)

    def map(
        self, func: Callable[[int, np.ndarray], np.ndarray], width: int
    ) -> "Vectors":
        """Replace each block's values with ``func(block, values)``, which has ``width`` columns."""

        def transform_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, (ids, values) in iter_unpacked_rows(batches, "block", "cells"):
                yield build_block_row(block, 0, ids, func(block, values))

        return Vectors(
            self.blocks.mapInArrow(transform_blocks, BLOCK_SCHEMA), self.n_ids, width
        )

    def stored(self) -> "Vectors":
        return replace(self, blocks=materialize(self.blocks))


@dataclass(frozen=True)
class TiledMatrix:
    """A materialized sparse matrix whose rows and columns each have their own id space."""

    tiles: DataFrame
    n_rows: int

    @classmethod
    def from_entries(
        cls, entries: DataFrame, n_rows: int, n_columns: int
    ) -> "TiledMatrix":
        """Build the matrix from ``(src, dst, value)`` entries, where ``src`` is the row id."""
        n_blocks = block_count(n_columns)

        # Batch entries by tile before the shuffle so that Spark need not sort them individually.
        def batch_by_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_by_row_count(batches, CHUNK_ENTRIES):
                tile_ids, *columns = (
                    column.to_numpy() for column in chunk.sort_by("tile").columns
                )
                tile_ids, starts = np.unique(tile_ids, return_index=True)
                bundles = np.split(
                    np.asarray(np.rec.fromarrays(columns, _ENTRY_DTYPE)), starts[1:]
                )
                keys = np.int32(np.divmod(tile_ids, n_blocks))
                yield pa.record_batch(
                    [*keys, [part.tobytes() for part in bundles]], _TILE_COLUMNS
                )

        tile_id = block_index("src", n_rows).cast("long") * n_blocks + block_index(
            "dst", n_columns
        )
        tiles = (
            entries.select(tile_id.alias("tile"), "src", "dst", "value")
            .mapInArrow(batch_by_tile, _TILE_SCHEMA)
            .groupBy("row_block", "block")
            .applyInArrow(_pack_tile, _TILE_SCHEMA)
        )
        return cls(materialize(tiles), n_rows)

    def terms(self, vectors: Vectors) -> Vectors:
        """Return each tile's partial product with ``vectors``; sum with ``sum_vectors``."""

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            joined_rows = iter_unpacked_rows(batches, *_TILE_COLUMNS, "cells")
            for row_block, block, (row_ids, column_ids, *tile), cells in joined_rows:
                product = SparseRows(*tile).times(lookup_values(column_ids, *cells))
                yield build_block_row(row_block, block, row_ids, product)

        blocks = broadcast_if_small(
            vectors.blocks, 8 * vectors.n_ids * (1 + vectors.width)
        )
        products = self.tiles.join(blocks, "block").mapInArrow(
            multiply_tiles, BLOCK_SCHEMA
        )
        return Vectors(products, self.n_rows, vectors.width)


def sum_vectors(terms: Sequence[Vectors], n_source_ids: int) -> Vectors:
    """Sum vectors and partial products whose inputs had at most ``n_source_ids`` ids."""
    blocks = union_all(term.blocks for term in terms)
    n_parts = block_count(n_source_ids)
    while True:
        n_parts = ceil(n_parts / FAN_IN)
        siblings = blocks.withColumn("parent", col("part") % n_parts).groupBy(
            "block", "parent"
        )
        blocks = siblings.applyInArrow(_sum_sibling_parts, BLOCK_SCHEMA)
        if n_parts == 1:
            return replace(terms[0], blocks=blocks)


def concat_vectors(parts: Sequence[Vectors]) -> Vectors:
    """Concatenate vectors column-wise. All inputs must have identical ids."""

    def concat_blocks(key: tuple, siblings: pa.Table) -> pa.Table:
        ids, values = zip(
            *map(_deserialize_arrays, siblings.sort_by("place")["cells"].to_pylist())
        )
        return pa.table(build_block_row(key[0].as_py(), 0, ids[0], np.hstack(values)))

    indexed_blocks = stack(
        "place", {index: part.blocks for index, part in enumerate(parts)}
    )
    blocks = indexed_blocks.groupBy("block").applyInArrow(concat_blocks, BLOCK_SCHEMA)
    return Vectors(blocks, parts[0].n_ids, sum(part.width for part in parts))


def iter_unpacked_rows(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[list]:
    """Yield the given columns row by row, deserializing binary values into lists of arrays."""
    for batch in batches:
        for row in zip(*(batch[name] for name in columns)):
            values = (scalar.as_py() for scalar in row)
            yield [
                _deserialize_arrays(value) if isinstance(value, bytes) else value
                for value in values
            ]


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays in NumPy's format, without pickle so that loading runs no code."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _deserialize_arrays(packed: bytes) -> list[np.ndarray]:
    stream, arrays = io.BytesIO(packed), []
    while stream.tell() < len(packed):
        arrays.append(np.load(stream, allow_pickle=False))
    return arrays


def block_count(n_ids: int) -> int:
    return max(1, ceil(n_ids / MAX_BLOCK_IDS), ceil(sqrt(n_ids) / BLOCK_GROWTH))


def block_index(column: str, n_ids: int) -> Column:
    return pmod(xxhash64(column), lit(block_count(n_ids))).cast("int")


def build_block_row(block: int, part: int, *arrays: np.ndarray) -> pa.RecordBatch:
    cells = _serialize_arrays(*arrays)
    return pa.record_batch(
        {"block": np.int32([block]), "part": np.int32([part]), "cells": [cells]}
    )


def _pack_tile(bundles: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(bundles["tile"].to_pylist()), _ENTRY_DTYPE)
    row_ids, row_idx = np.unique(entries["src"], return_inverse=True)
    column_ids, col_idx = np.unique(entries["dst"], return_inverse=True)
    order = np.argsort(row_idx * len(column_ids) + col_idx)
    offsets = np.searchsorted(row_idx[order], np.arange(len(row_ids) + 1))
    csr_arrays = offsets, col_idx[order].astype(np.int32), entries["value"][order]
    tile = _serialize_arrays(row_ids, column_ids, *csr_arrays)
    return bundles.drop_columns("tile").slice(0, 1).append_column("tile", [[tile]])


def _sum_sibling_parts(key: tuple, siblings: pa.Table) -> pa.Table:
    # Sort first so that the floating-point sum is deterministic.
    ids, values = zip(*map(_deserialize_arrays, sorted(siblings["cells"].to_pylist())))
    ids, group_idx = np.unique(np.concatenate(ids), return_inverse=True)
    block, parent = (scalar.as_py() for scalar in key)
    return pa.table(
        build_block_row(
            block, parent, ids, sum_by_group(group_idx, np.vstack(values), len(ids))
        )
    )


def lookup_values(
    query_ids: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    positions = np.searchsorted(ids, query_ids).clip(max=len(ids) - 1)
    return values[positions] * (ids[positions] == query_ids)[:, None]

"""The user graph's affinity matrix, computed on demand from the word sets.

Users are hash-partitioned into blocks, and a tile is a pair of blocks. Each task receives the word
sets of its two blocks and computes their edge weights stripe by stripe. Edges are never stored or
shuffled, so frequent words and duplicate word sets add no extra cost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, xxhash64

from wordprint.functions.word_bits import (
    UserBlock,
    iter_affinity_stripes,
    find_nearest_neighbours,
)
from wordprint.operators.tiles import (
    BLOCK_SCHEMA,
    Vectors,
    block_count,
    block_index,
    build_block_row,
    iter_unpacked_rows,
    lookup_values,
)
from wordprint.sizing import compute_num_tasks
from wordprint.sources.scratch import materialize

PAIRS_PER_TASK = 200_000_000
# Sentinel ``part`` value that distinguishes word set blocks from vector blocks (``part`` >= 0).
_SETS = -1


def hash_word_sets(word_sets: DataFrame) -> DataFrame:
    """Return ``(user_id, words)`` with a 64-bit hash for each word."""
    return word_sets.groupBy("user_id").agg(
        collect_list(xxhash64("word")).alias("words")
    )


class _TileBlock(NamedTuple):
    """One block of a tile: its users, their scale factors, and their vectors, if any."""

    block: int
    users: UserBlock
    scale: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SetMatrix:
    """The affinity matrix of ``n_users`` users, each row multiplied by that user's ``scale``."""

    blocks: DataFrame
    n_users: int
    affinity: str

    @classmethod
    def from_lists(cls, users: DataFrame, n_users: int, affinity: str) -> "SetMatrix":
        """Build the matrix from ``hash_word_sets`` output. The ``scale`` column defaults to 1."""

        def pack_block(key: tuple, block_users: pa.Table) -> pa.Table:
            scale = block_users.sort_by("user_id")["scale"].to_numpy()
            return pa.table(
                build_block_row(
                    key[0].as_py(), _SETS, scale, *UserBlock.of(block_users)
                )
            )

        scale = col("scale") if "scale" in users.columns else lit(1.0).alias("scale")
        rows = users.select(
            block_index("user_id", n_users).alias("block"), "user_id", "words", scale
        )
        return cls(
            rows.groupBy("block").applyInArrow(pack_block, BLOCK_SCHEMA),
            n_users,
            affinity,
        )

    def stored(self) -> "SetMatrix":
        return replace(self, blocks=materialize(self.blocks))

    def terms(self, vectors: Vectors) -> Vectors:
        """Return each tile's partial product with ``vectors``; sum with ``tiles.sum_vectors``."""
        affinity = self.affinity

        def multiply_tile(
            rows: _TileBlock, columns: _TileBlock
        ) -> Iterator[pa.RecordBatch]:
            row_terms = np.zeros_like(rows.values)
            column_terms = np.zeros_like(columns.values)
            for stripe, weights in iter_affinity_stripes(
                rows.users, columns.users, affinity
            ):
                row_terms[stripe] = weights @ columns.values
                if rows is not columns:
                    column_terms += weights.T @ rows.values[stripe]
            return _term_rows(rows, columns, row_terms, column_terms)

        return replace(
            vectors, blocks=self._map_tiles(multiply_tile, BLOCK_SCHEMA, vectors)
        )

    def total_terms(self) -> Vectors:
        """Like ``terms``, but for the count and sum of each user's nonzero weights."""
        affinity = self.affinity

        def aggregate_tile(
            rows: _TileBlock, columns: _TileBlock
        ) -> Iterator[pa.RecordBatch]:
            row_totals, column_totals = (
                np.zeros((2, len(side.scale))) for side in (rows, columns)
            )
            for stripe, weights in iter_affinity_stripes(
                rows.users, columns.users, affinity
            ):
                row_totals[:, stripe] = np.count_nonzero(weights, axis=1), weights.sum(
                    axis=1
                )
                column_totals += np.count_nonzero(weights, axis=0), weights.sum(axis=0)
            return _term_rows(rows, columns, row_totals.T, column_totals.T)

        return Vectors(self._map_tiles(aggregate_tile, BLOCK_SCHEMA), self.n_users, 2)

    def entries(self) -> DataFrame:
        """Return ``(src, dst, value, scale)`` in both directions, multiplying the users' scales."""
        affinity = self.affinity
        column_names = ["src", "dst", "value", "scale"]

        def emit_entries(
            rows: _TileBlock, columns: _TileBlock
        ) -> Iterator[pa.RecordBatch]:
            for stripe, weights in iter_affinity_stripes(
                rows.users, columns.users, affinity
            ):
                row_idx, col_idx = np.nonzero(weights)
                endpoints = [
                    rows.users.ids[stripe][row_idx],
                    columns.users.ids[col_idx],
                ]
                values = weights[row_idx, col_idx]
                scale = rows.scale[stripe][row_idx] * columns.scale[col_idx]
                for pair in (
                    [endpoints] if rows is columns else [endpoints, endpoints[::-1]]
                ):
                    yield pa.record_batch([*pair, values, scale], column_names)

        return self._map_tiles(
            emit_entries, "src long, dst long, value double, scale double"
        )

    def best_offers(self, k: int) -> DataFrame:
        """Return ``(user_id, neighbour_id, sim)`` for each user's top ``k`` neighbours per block."""

        def find_candidates(
            rows: _TileBlock, columns: _TileBlock
        ) -> Iterator[pa.RecordBatch]:
            yield from find_nearest_neighbours(rows.users, columns.users, k)
            if rows is not columns:
                yield from find_nearest_neighbours(columns.users, rows.users, k)

        return self._map_tiles(
            find_candidates, "user_id long, neighbour_id long, sim double"
        )

    def _map_tiles(
        self,
        tile_func: Callable[[_TileBlock, _TileBlock], Iterator[pa.RecordBatch]],
        schema: str,
        vectors: Vectors | None = None,
    ) -> DataFrame:
        """Call ``tile_func`` once per unordered pair of blocks, including each block with itself."""
        width = vectors.width if vectors else 0

        def build_tile_block(block: int, parts: Iterator[list]) -> _TileBlock:
            (scale, *users), *vector_parts = (arrays for *_, arrays in parts)
            users = UserBlock(*users)
            zeros = np.zeros((len(scale), width))
            return _TileBlock(
                block,
                users,
                scale,
                sum((lookup_values(users.ids, *v) for v in vector_parts), zeros),
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile, rows in groupby(
                iter_unpacked_rows(batches, "tile", "block", "cells"), itemgetter(0)
            ):
                sides = [
                    build_tile_block(*group) for group in groupby(rows, itemgetter(1))
                ]
                # Skip off-diagonal tiles that have only one side because the other block is empty.
                if len(sides) == 2 or tile == _tile_index(
                    sides[0].block, sides[0].block
                ):
                    yield from tile_func(sides[0], sides[-1])

        n_blocks = block_count(self.n_users)
        n_tiles = _tile_index(0, n_blocks)
        n_tasks = compute_num_tasks(
            self.blocks.sparkSession, self.n_users**2, PAIRS_PER_TASK
        )
        low = "least(block, other)"
        high = "bigint(greatest(block, other))"
        return (
            (self.blocks.union(vectors.blocks) if vectors else self.blocks)
            .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS other")
            .selectExpr(
                f"int({high} * ({high} + 1) DIV 2 + {low}) tile",
                "block",
                "part",
                "cells",
            )
            .repartitionById(min(n_tasks, n_tiles), col("tile"))
            .sortWithinPartitions("tile", "block", "part")
            .mapInArrow(process_partition, schema)
        )


def _tile_index(low: int, high: int) -> int:
    return high * (high + 1) // 2 + low


def _term_rows(
    rows: _TileBlock,
    columns: _TileBlock,
    row_terms: np.ndarray,
    column_terms: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    yield build_block_row(
        rows.block, columns.block, rows.users.ids, row_terms * rows.scale[:, None]
    )
    if rows is not columns:
        yield build_block_row(
            columns.block,
            rows.block,
            columns.users.ids,
            column_terms * columns.scale[:, None],
        )

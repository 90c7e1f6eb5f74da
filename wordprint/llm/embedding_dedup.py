"""Near-duplicate embedding detection by p-stable LSH (Datar et al., 2004) and exact cosine checks.

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table projects a
vector onto several Gaussian directions and quantises the results, so similar vectors often share a
cell and others rarely do. A pair is counted only in the first table where it collides, so link
counts can be summed exactly without shuffling candidate pairs.

More projections reduce false-positive collisions but require more tables. The number of projections
is chosen to minimise cost, so it grows logarithmically with the label sizes, and the cost grows
with an exponent of about 1.25 instead of 2. Recall is the same for every choice.
"""

from collections.abc import Iterator
from itertools import compress
from math import ceil, erf, log, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from wordprint.functions.arrays import from_lists
from wordprint.llm import texts
from wordprint.llm.buckets import map_tiles, tiles, with_component_ids
from wordprint.llm.tables import bounded_sample, store
from wordprint.operators.components import find_local_roots
from wordprint.operators.skew import salted_join
from wordprint.operators.unions import union_all
from wordprint.sources.scratch import delete_materialized

MIN_COSINE = 0.93
MAX_PROJECTIONS = 48
# Maximum sample size for estimating pairwise distances when choosing the number of projections.
N_SAMPLE_VECTORS = 512
# Approximate cost of fetching a vector for comparison, relative to inserting it into a table.
COMPARISON_COST = 4
# Probability of finding a pair exactly at the threshold. Recall is much higher for closer pairs.
TARGET_RECALL = 0.999
# Cell width, as a multiple of the Euclidean distance at the threshold.
CELL_WIDTH = 4.0
# Number of tables searched per pass, which bounds the copies of a vector in one shuffle.
TABLES_PER_PASS = 32
VECTORS_PER_BLOCK = 256
# Vectors and directions are quantised at this scale for hashing. Their dot products are then exact,
# so every task assigns a vector to the same cells regardless of summation order.
_QUANTIZATION_SCALE = 2.0**20
_SMALL_TILE_SIZE = 8


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    n_projections: int | None = None,
    recall: float = TARGET_RECALL,
    vectors_per_block: int = VECTORS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)``.

    Two rows are linked if their labels are equal, they share a cell in some hash table, and their
    double-precision cosine similarity is at least ``min_cosine``. The number of tables is derived
    from ``recall``. ``n_links`` counts a row's direct links, ``component_id`` is the smallest id in
    its connected component, and ``kept`` is true for the row with that id. By default,
    ``n_projections`` is estimated from the data.

    A row has no links if its label is null, or its vector is null, empty or zero, or has a null or
    non-finite element. Vectors of different lengths are never linked. Identical vectors and
    duplicate rows are linked to each other. ``component_id`` is null only if every id in the
    component is null. Empty input returns no rows. Other columns are ignored, whatever their names.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x <> 0) "
        "AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    digest = struct(*(xxhash64(lit(salt), "label", "embedding") for salt in range(2)))
    df = embeddings.select("vec_id", "label", "embedding")
    df = df.withColumn("digest", when(is_valid, digest))
    valid_df = df.filter("digest IS NOT NULL")
    nodes = store(
        valid_df.groupBy("digest", "label")
        .agg(
            count("*").alias("n_rows"),
            F.min("vec_id").alias("first_id"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    n_projections = n_projections or choose_projection_count(
        *_estimate_label_density(nodes, seed), min_cosine, recall
    )
    tables = HashTables.of(min_cosine, n_projections, recall, seed)
    table_ids = range(tables.n_tables)
    edges = union_all(
        _find_similar_pairs(
            nodes, tables, table_ids[start : start + TABLES_PER_PASS], vectors_per_block
        )
        for start in table_ids[::TABLES_PER_PASS]
    )
    link_counts = edges.groupBy(col("src").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = store(
        with_component_ids(nodes, edges)
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "n_rows",
            "nvl(n_links, 0) + n_rows - 1 AS n_links",
            "component_id",
        )
    )
    invalid_df = df.filter("digest IS NULL").select("vec_id", lit(0), "vec_id")
    return (
        salted_join(valid_df.select("vec_id", "digest"), components, ["digest"])
        .select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def choose_projection_count(
    n_peers: float, cosines: np.ndarray, min_cosine: float, recall: float
) -> int:
    """Return the cheapest projection count, given ``n_peers`` per vector and sampled ``cosines``."""
    if not len(cosines):
        cosines = np.zeros(1)
    collision_probs = _collision_probability(cosines, min_cosine)

    def estimate_cost(n_projections: int) -> float:
        n_tables = HashTables.of(min_cosine, n_projections, recall, seed=0).n_tables
        return n_tables * (
            1 + COMPARISON_COST * n_peers * np.mean(collision_probs**n_projections)
        )

    return min(range(1, MAX_PROJECTIONS + 1), key=estimate_cost)


def _estimate_label_density(nodes: DataFrame, seed: int) -> tuple[float, np.ndarray]:
    """Return the mean number of same-label peers per vector and a sample of their pair cosines."""
    keyed_df = nodes.select(
        xxhash64("label", size("embedding")).alias("kind"), "embedding"
    )
    group_sizes = keyed_df.groupBy("kind").count()
    (n_peers,) = group_sizes.selectExpr(
        "sum(count * (count - 1D)) / sum(count)"
    ).first()
    sample = bounded_sample(keyed_df, N_SAMPLE_VECTORS, seed).toArrow()
    group_keys = sample["kind"].to_numpy()
    cosines = [np.empty(0)]
    for key in np.unique(group_keys):
        unit_vectors = _to_unit_vectors(
            sample["embedding"].combine_chunks().filter(group_keys == key)
        )
        cosines.append(
            (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        )
    return n_peers or 0.0, np.concatenate(cosines)


def _collision_probability(
    cosines: np.ndarray | float, min_cosine: float
) -> np.ndarray:
    """Return the probability that one projection hashes two unit vectors to the same cell."""
    ratio = CELL_WIDTH * np.sqrt((1 - min_cosine) / np.maximum(1 - cosines, 1e-18))
    boundary_prob = sqrt(2 / pi) / ratio * -np.expm1(-(ratio**2) / 2)
    return np.vectorize(erf)(ratio / sqrt(2)) - boundary_prob


def _find_similar_pairs(
    nodes: DataFrame, tables: "HashTables", table_ids: range, vectors_per_block: int
) -> DataFrame:
    """Materialize ``(src, dst, n_links)``: a node, its component root and link count in a tile."""
    cells_udf = texts.chunked_udf(
        lambda vectors: tables.cell_lists(vectors, table_ids), "array<long>"
    )
    length = size("embedding").alias("length")
    cells = cells_udf("embedding").alias("cells")
    hashed = store(nodes.select("node", "label", length, cells))
    members = hashed.select("*", posexplode("cells").alias("place", "cell")).selectExpr(
        f"struct(label, length, {table_ids.start} + place AS number, cell) AS bucket",
        "node",
        "1 AS weight",
        "true AS probe",
    )
    tiled = tiles(members, vectors_per_block).join(
        nodes.select("node", "n_rows", "embedding"), "node"
    )
    edges = store(map_tiles(tiled, tables.compare, "src long, dst long, n_links long"))
    delete_materialized(hashed)
    return edges


class HashTables(NamedTuple):
    """LSH table parameters, with the hashing and comparison steps that run on executors."""

    min_cosine: float
    n_projections: int
    n_tables: int
    width: float
    seed: int

    @classmethod
    def of(
        cls, min_cosine: float, n_projections: int, recall: float, seed: int
    ) -> "HashTables":
        collision_prob = _collision_probability(min_cosine, min_cosine)
        n_tables = ceil(log(1 - recall) / log(1 - collision_prob**n_projections))
        return cls(
            min_cosine,
            n_projections,
            n_tables,
            CELL_WIDTH * sqrt(2 - 2 * min_cosine),
            seed,
        )

    def projections(self, dim: int) -> np.ndarray:
        """Return a quantised direction followed by its offset in cells, per table and projection."""
        rng = np.random.default_rng(self.seed)
        shape = (self.n_tables, self.n_projections)
        directions = np.rint(rng.normal(size=(*shape, dim)) * _QUANTIZATION_SCALE)
        return np.dstack([directions, rng.random(shape)])

    def cells(self, vectors: np.ndarray, projections: np.ndarray) -> np.ndarray:
        """Return the hash of each vector's cell in each of the given tables."""
        quantized = np.rint(vectors / _l2_norms(vectors)[:, None] * _QUANTIZATION_SCALE)
        projected = np.inner(
            quantized, projections[..., :-1].reshape(-1, vectors.shape[1])
        )
        projected = (
            projected.reshape(len(quantized), *projections.shape[:2])
            / _QUANTIZATION_SCALE**2
        )
        cell_coords = np.floor(projected / self.width + projections[..., -1])
        return texts.hash_last_axis(cell_coords.astype(np.int64)).view(np.int64)

    def cell_lists(self, embeddings: pa.Array, table_ids: range) -> pa.Array:
        dims = texts.list_lengths(embeddings)
        cells = np.empty((len(dims), len(table_ids)), np.int64)
        for dim in np.unique(dims):
            vectors = _rescale_vectors(embeddings.filter(dims == dim))
            cells[dims == dim] = self.cells(vectors, self.projections(dim)[table_ids])
        return texts.build_list_array(
            cells.ravel(), np.full(len(cells), len(table_ids))
        )

    def compare(
        self, members: pa.RecordBatch, slices: list[slice]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each member's component root and count of links not found in an earlier table."""
        nodes, n_rows, is_left, is_right = (
            members[name].to_numpy(zero_copy_only=False)
            for name in ("node", "n_rows", "is_left", "is_right")
        )
        table_ids = pc.struct_field(members["tile"], ["bucket", "number"]).to_numpy()
        embeddings = members["embedding"]
        projections = {
            dim: self.projections(dim) for dim in set(texts.list_lengths(embeddings))
        }
        roots = nodes.copy()
        n_links = np.zeros(len(nodes), np.int64)
        for tile in self._promising(embeddings, slices):
            vectors = _rescale_vectors(embeddings[tile])
            pairs = self._close_pairs(vectors, is_left[tile], is_right[tile])
            if not len(pairs):
                continue
            earlier_projections = projections[vectors.shape[1]][: table_ids[tile.start]]
            for cells in self.cells(vectors, earlier_projections).T:
                pairs = pairs[cells[pairs[:, 0]] != cells[pairs[:, 1]]]
            np.add.at(n_links[tile], pairs, n_rows[tile][pairs[:, ::-1]])
            roots[tile] = nodes[tile][find_local_roots(pairs, len(vectors))]
        yield pa.record_batch({"src": nodes, "dst": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    def _promising(self, embeddings: pa.Array, slices: list[slice]) -> Iterator[slice]:
        """Filter out small tiles that contain no similar pair, using a vectorized check."""
        sizes = np.array([tile.stop - tile.start for tile in slices], np.int64)
        row_tile_ids = texts.parent_indices(sizes)
        dims = texts.list_lengths(embeddings)
        is_candidate = sizes > _SMALL_TILE_SIZE
        is_small = sizes[row_tile_ids] <= _SMALL_TILE_SIZE
        for dim in np.unique(dims[is_small]):
            mask = is_small & (dims == dim)
            unit_vectors = _to_unit_vectors(embeddings.filter(mask))
            tile_ids = row_tile_ids[mask]
            for lag in range(1, _SMALL_TILE_SIZE):
                # The tolerance defers pairs within rounding error of the threshold to the exact check.
                is_close = (
                    np.einsum("ij,ij->i", unit_vectors[lag:], unit_vectors[:-lag])
                    > self.min_cosine - 1e-9
                )
                is_candidate[
                    tile_ids[lag:][is_close & (tile_ids[lag:] == tile_ids[:-lag])]
                ] = True
        return compress(slices, is_candidate)

    def _close_pairs(
        self, vectors: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
    ):
        """Return the row indices of a tile's left-right pairs whose cosine meets the threshold."""
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(is_right)
        norms = _l2_norms(vectors)
        cosines = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
        first, second = np.nonzero(cosines >= self.min_cosine)
        first, second = left[first], right[second]
        return np.column_stack([first, second])[(first < second) | ~is_right[first]]


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Return equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    vectors = from_lists(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = _rescale_vectors(embeddings)
    return vectors / _l2_norms(vectors)[:, None]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))

"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Edges always point from the higher id to the lower one. The number of iterations is logarithmic in
the graph's size rather than proportional to its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from wordprint.functions.arrays import chunk_by_row_count, columns_to_matrix
from wordprint.operators.pairs import symmetrize_pairs
from wordprint.sizing import prepare_lookup_table
from wordprint.sources.scratch import materialize, delete_materialized

CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return ``(user_id, component)`` for each user with an edge to another user.

    The component id is the smallest user id in the component.
    """
    edges = _contract_edges(edges, chunk_edges)
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = _contract_edges(_small_star(_large_star(edges)), chunk_edges)
        delete_materialized(previous_edges)
    roots = edges.select("dst", "dst").distinct()
    return edges.union(roots).toDF("user_id", "component")


def _contract_edges(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Contract each chunk of edges into stars with the same connectivity, before any shuffle."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_row_count(batches, chunk_edges):
            ids, endpoints = np.unique(
                columns_to_matrix(chunk, ["src", "dst"]), return_inverse=True
            )
            roots = ids[find_local_roots(endpoints.reshape(-1, 2), len(ids))]
            yield pa.record_batch(
                {"src": ids[roots != ids], "dst": roots[roots != ids]}
            )

    return materialize(
        edges.select("src", "dst").mapInArrow(contract_partition, "src long, dst long")
    )


def find_local_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node via ``edges``. Nodes are numbered from 0."""
    parent = np.arange(n_nodes)
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return parent


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each user's higher-id neighbours to the minimum id in that user's neighbourhood."""
    min_neighbours = prepare_lookup_table(
        edges.groupBy("src").agg(F.min("dst")).toDF("dst", "lowest")
    )
    return edges.join(min_neighbours, "dst", "left").select(
        "src", coalesce("lowest", "dst").alias("dst")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each user and their lower-id neighbours (at most one per chunk) to the minimum id."""
    min_neighbour = F.min("dst").over(Window.partitionBy("src"))
    return edges.withColumn("lowest", min_neighbour).select(
        explode(array("src", "dst")).alias("src"), col("lowest").alias("dst")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every user with a lower-id neighbour has exactly one edge."""
    return (
        symmetrize_pairs(edges)
        .groupBy("src")
        .agg(count("*").alias("n_edges"), F.min("dst").alias("lowest"))
        .filter("lowest < src AND n_edges > 1")
        .isEmpty()
    )

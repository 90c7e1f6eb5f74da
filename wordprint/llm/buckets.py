"""Pairwise comparison within hash buckets in bounded-size tasks, and labelling of the components.

Near-duplicate searches first collapse exact duplicates into one *node* and assign each node to
several buckets. Candidate pairs are never materialized: each bucket is partitioned into tiles, and
a task compares a tile's members with NumPy and returns at most one edge per member.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, expr, struct

from wordprint.functions.arrays import lengths_to_offsets
from wordprint.llm.tables import store
from wordprint.llm.texts import list_lengths
from wordprint.operators.components import connected_components
from wordprint.operators.skew import salted_join


def tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign bucket members to tiles, returning ``(tile, node, is_left, is_right)``.

    ``members`` must be materialized and have the columns ``(bucket, node, weight, probe)``. A probe
    must be compared with every other member of its bucket; pairs of non-probes can be skipped.

    Each bucket is hash-partitioned into blocks with a total weight of about ``block_weight``,
    keeping probes and non-probes in separate blocks. A tile pairs two blocks, or a block with
    itself. Every required pair of members is compared in exactly one tile.
    """

    def n_blocks_expr(predicate: str) -> str:
        return f"least(ceil(sum(if({predicate}, weight, 0)) / {block_weight}), count_if({predicate}))"

    bucket_stats = store(
        members.groupBy("bucket")
        .agg(
            count("*").alias("n_rows"),
            expr(n_blocks_expr("probe")).alias("probe_blocks"),
            expr(n_blocks_expr("NOT probe")).alias("other_blocks"),
        )
        .filter("n_rows > 1 AND probe_blocks > 0")
    )
    hash_expr = "xxhash64(bucket, node)"
    block_expr = f"if(probe, pmod({hash_expr}, probe_blocks), probe_blocks + pmod({hash_expr}, other_blocks))"
    partners_expr = "sequence(0, probe_blocks + if(probe, other_blocks, 0) - 1)"
    return (
        salted_join(members, bucket_stats, ["bucket"])
        .selectExpr(
            "bucket",
            "node",
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .selectExpr(
            "struct(bucket, least(block, partner) AS low, greatest(block, partner) AS high) tile",
            "node",
            "block <= partner AS is_left",
            "block >= partner AS is_right",
        )
    )


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch, list[slice]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group members by tile and call ``compare`` with each batch and one slice per whole tile."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(list_lengths(batch["members"])).tolist()
            rows = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            yield from compare(rows, [slice(*bounds) for bounds in pairwise(offsets)])

    grouped = members.groupBy("tile").agg(collect_list(struct("*")).alias("members"))
    return grouped.select("members").mapInArrow(apply, schema)


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    components = connected_components(edges).toDF("node", "component")
    component_ids = store(
        components.join(nodes.select("node", "first_id"), "node")
        .groupBy("component")
        .agg(count("*").alias("n_rows"), F.min("first_id").alias("component_id"))
    )
    labelled = salted_join(components, component_ids, ["component"]).select(
        "node", "component_id"
    )
    return nodes.join(labelled, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )

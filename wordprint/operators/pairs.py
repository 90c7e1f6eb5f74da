"""Many-to-many joins whose output is far larger than their input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wordprint.operators.unions import stack
from wordprint.sizing import prepare_lookup_table, compute_num_tasks

TILE_ROWS = 512
PAIRS_PER_TASK = 8_000_000


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Join on ``key``, salting skewed keys to balance the output across tasks.

    Adaptive query execution sizes tasks by their input and cannot detect that a key's output grows
    quadratically with its row count. So the keys are counted first, each skewed key is split into a
    grid of tiles with about ``tile_rows`` rows per side, and the task count is derived from the
    output size. Every matching pair falls in exactly one tile. Both sides are read more than once.
    """
    key_counts = (
        stack("side", {"left": left.select(key), "right": right.select(key)})
        .groupBy(key)
        .agg(*(count_if(col("side") == side).alias(side) for side in ("left", "right")))
    )
    is_skewed = greatest("left", "right") > tile_rows
    rows_in_and_out = (col("left") + 1.0) * (col("right") + 1.0) - 1
    total_rows, n_skewed = key_counts.agg(
        F.sum(rows_in_and_out), count_if(is_skewed)
    ).first()
    if not n_skewed:
        return join_by_output_size(left, right, [key], total_rows or 0)

    tile_counts = (
        ceil(col(side) / tile_rows).alias(f"{side}_tiles") for side in ("left", "right")
    )
    grid_sizes = prepare_lookup_table(
        key_counts.filter(is_skewed).select(key, *tile_counts)
    )
    left = _replicate_to_tiles(left, grid_sizes, key, own="left", other="right")
    right = _replicate_to_tiles(right, grid_sizes, key, own="right", other="left")
    tile_cols = ["left_tile", "right_tile"]
    return join_by_output_size(left, right, [key, *tile_cols], total_rows).drop(
        *tile_cols
    )


def join_by_output_size(
    left: DataFrame, right: DataFrame, keys: list[str], n_pairs: float
) -> DataFrame:
    """Sort-merge join on keys known not to be skewed, deriving the task count from ``n_pairs``."""
    n_tasks = compute_num_tasks(left.sparkSession, n_pairs, PAIRS_PER_TASK)
    left, right = (side.repartition(n_tasks, *keys) for side in (left, right))
    return left.join(right.hint("merge"), keys)


def matches_in_tiles(entries: DataFrame, n_tiles: int) -> DataFrame:
    """Pair every ``first`` with every ``second`` that has the same tile and word.

    ``entries`` holds ``(tile, word, first, second)``, where ``first`` or ``second`` may be null.
    Tiles are numbered from 0, with one task per tile. Unlike a join's output, the result remains
    partitioned by ``tile``, so grouping by ``tile`` and any other columns needs no shuffle.
    """
    return (
        entries.repartitionById(n_tiles, "tile")
        .groupBy("tile", "word")
        .agg(
            collect_list("first").alias("firsts"),
            collect_list("second").alias("seconds"),
        )
        .selectExpr("tile", "explode(firsts) AS first", "seconds")
        .selectExpr("tile", "first", "explode(seconds) AS second")
    )


def expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs (``src <= dst``) into the pairs of their members (``src < dst``).

    ``members`` holds ``(user_id, group)``. The other columns of ``group_pairs`` are passed through.
    """
    value_cols = [name for name in group_pairs.columns if name not in ("src", "dst")]
    src_members = members.select(
        col("group").alias("src"), col("user_id").alias("first")
    )
    dst_members = members.select(
        col("group").alias("dst"), col("user_id").alias("second")
    )
    return (
        tiled_join(tiled_join(group_pairs, src_members, "src"), dst_members, "dst")
        .filter("src <> dst OR first < second")
        .selectExpr(
            "least(first, second) AS src", "greatest(first, second) AS dst", *value_cols
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, and self-loops once. Other columns must be symmetric."""
    flip_flags = when(col("src") == col("dst"), lit([False])).otherwise(
        lit([False, True])
    )
    return (
        pairs.withColumn("flip", explode(flip_flags))
        .withColumns(
            {"src": expr("if(flip, dst, src)"), "dst": expr("if(flip, src, dst)")}
        )
        .drop("flip")
    )


def _replicate_to_tiles(
    df: DataFrame, grid_sizes: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    """Hash each row to one ``own`` tile index and replicate it across all ``other`` indices."""

    def tile_count(side: str) -> Column:
        return greatest(f"{side}_tiles", lit(1))

    return df.join(grid_sizes, key, "left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), tile_count(own)).alias(f"{own}_tile"),
        explode(sequence(lit(0), tile_count(other) - 1)).alias(f"{other}_tile"),
    )

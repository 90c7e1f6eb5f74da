"""Size guards for broadcasts and collects, and task count estimation."""

from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from wordprint.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
# Assumed ratio of in-memory size to on-disk size, since the planner's estimate is the file size.
COMPRESSION_RATIO = 4
MAX_TASKS = 200_000
# Limits on model inputs and classes. Both come from curated lists, so neither grows with user count.
MAX_VOCABULARY_SIZE = 200_000
MAX_CLASSES = 1_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate: the file size for a table, or a huge value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimate_size_bytes(rows) * COMPRESSION_RATIO <= BROADCAST_BYTES


def max_broadcast_rows(row_bytes: int) -> int:
    """Return how many rows of the given size fit within the broadcast threshold."""
    return BROADCAST_BYTES // row_bytes


def broadcast_if_small(rows: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small; otherwise return it unchanged for a shuffle join.

    Pass ``n_bytes`` to use a measured size instead of the planner's estimate.
    """
    is_small = is_broadcastable(rows) if n_bytes is None else n_bytes <= BROADCAST_BYTES
    return broadcast(rows) if is_small else rows


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join whose other side may have skewed keys.

    A small table is broadcast, which makes the skew harmless. Otherwise, adaptive execution can
    split a hot key, but only if both sides come directly from a shuffle, which is not true of an
    aggregate on the join key. Materializing the table ensures this, and often shows that it is
    small enough to broadcast after all.
    """
    return (
        broadcast(rows)
        if is_broadcastable(rows)
        else broadcast_if_small(materialize(rows))
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a result of at most ``limit`` rows, raising an error instead of truncating it."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return collected


def compute_num_tasks(spark: SparkSession, work: float, per_task: float) -> int:
    """Return the number of tasks for ``work`` units, with at most ``per_task`` units each.

    Work is spread over idle cores as long as each task still gets 1% of ``per_task``.
    """
    min_tasks = work / per_task
    parallelism = min(spark.sparkContext.defaultParallelism, min_tasks * 100)
    return min(MAX_TASKS, max(1, ceil(min_tasks), ceil(parallelism)))

"""Tree reduction of a large DataFrame to a fixed-size summary, using NumPy for the arithmetic."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordprint.sizing import compute_num_tasks

ROWS_PER_TASK = 500_000
FAN_IN = 32
MAX_MERGE_BYTES = 128 * 2**20
_SUMMARY_SCHEMA = "part int, summary binary"

Summary = TypeVar("Summary")


def tree_reduce(
    rows: DataFrame,
    n_rows: int,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable[Summary]],
    combine: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Summarize a non-empty DataFrame batch by batch, and combine the summaries."""
    n_partitions = compute_num_tasks(rows.sparkSession, n_rows, ROWS_PER_TASK)
    return reduce_partitions(
        rows.coalesce(n_partitions), n_partitions, summarize, combine
    )


def reduce_partitions(
    rows: DataFrame,
    n_partitions: int,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable[Summary]],
    combine: Callable[[Summary, Summary], Summary],
    summary_bytes: int = 1,
) -> Summary | None:
    """Summarize each partition and combine the summaries, returning ``None`` if there are none.

    Summaries are merged in a tree, in a deterministic order. Each merge receives at most ``FAN_IN``
    of them regardless of the number of tasks, and fewer if they are large.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = iter(summarize(batches))
        first = next(summaries, None)
        if first is not None:
            yield _serialize_summary(
                TaskContext.get().partitionId(), reduce(combine, summaries, first)
            )

    def merge_summaries(partials: pa.Table) -> Summary:
        return reduce(
            combine, map(pickle.loads, partials.sort_by("part")["summary"].to_pylist())
        )

    def merge_siblings(siblings: pa.Table) -> pa.Table:
        return pa.table(
            _serialize_summary(siblings["parent"][0].as_py(), merge_summaries(siblings))
        )

    fan_in = max(2, min(FAN_IN, MAX_MERGE_BYTES // summary_bytes))
    partials = rows.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    while n_partitions > fan_in:
        n_partitions = ceil(n_partitions / fan_in)
        partials = partials.withColumn("parent", col("part") % n_partitions)
        partials = partials.groupBy("parent").applyInArrow(
            merge_siblings, _SUMMARY_SCHEMA
        )
    collected = partials.toArrow()
    return merge_summaries(collected) if len(collected) else None


def _serialize_summary(part: int, summary: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": pa.array([part], pa.int32()), "summary": [pickle.dumps(summary)]}
    )

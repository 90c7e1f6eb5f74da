"""Ranking and row numbering that avoid shuffling a large group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from wordprint.sizing import MAX_TASKS, broadcast_if_small, collect_bounded
from wordprint.sources.scratch import materialize
from wordprint.sources.tables import create_small_df

# Up to this many groups are numbered on the driver, avoiding a distributed sort.
FEW_GROUPS = 10_000


def top_k(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group, adding their one-based ``position``.

    Spark applies the limit within each task before the shuffle, so even a heavily skewed group
    shuffles only ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= k)


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a zero-based ``number`` column in the given order, and also return the row count.

    Rows are numbered within sorted range partitions, and only the partition sizes are collected.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumns(
            {
                "range": spark_partition_id(),
                "number": monotonically_increasing_id() % 2**33,
            }
        )
    )
    partition_sizes = dict(
        sorted(
            collect_bounded(sorted_rows.groupBy("range").count(), MAX_TASKS, "ranges")
        )
    )
    offsets = create_small_df(
        rows.sparkSession,
        "range int, range_start long",
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)),
    )
    row_number = (col("range_start") + col("number")).alias("number")
    numbered = sorted_rows.join(broadcast_if_small(offsets), "range").select(
        *rows.columns, row_number
    )
    return numbered, sum(partition_sizes.values())


def renumber_groups(users: DataFrame, group_col: str) -> DataFrame:
    """Replace the labels in ``group_col`` with 0, 1, ... in order of their smallest user id."""
    groups = users.groupBy(group_col).agg(F.min("user_id").alias("first_user"))
    collected_groups = groups.limit(FEW_GROUPS + 1).collect()
    if len(collected_groups) <= FEW_GROUPS:
        labels = (
            row[group_col]
            for row in sorted(collected_groups, key=lambda row: row.first_user)
        )
        schema = f"number long, {group_col} {dict(users.dtypes)[group_col]}"
        label_mapping = create_small_df(users.sparkSession, schema, enumerate(labels))
    else:
        label_mapping, _ = add_row_numbers(groups, ["first_user"])
    return (
        users.join(broadcast_if_small(label_mapping), group_col)
        .withColumn(group_col, col("number").cast("int"))
        .select(*users.columns)
    )

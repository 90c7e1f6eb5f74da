"""Encode tag rows as one multi-hot label vector per user.

The classes are a list of tag ids in ascending order; a tag's position in it is its class index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    nullif,
    posexplode,
    sort_array,
    transform,
)

from wordprint.functions.expressions import jaccard_similarity
from wordprint.sizing import MAX_CLASSES, collect_bounded


def fit_tags(tag_rows: DataFrame) -> list[int]:
    """Return the sorted distinct tag ids to use as classes. Expects valid tags only."""
    rows = collect_bounded(tag_rows.select("tag_id").distinct(), MAX_CLASSES, "classes")
    return sorted(row.tag_id for row in rows)


def tag_array(tags: Sequence[int]) -> Column:
    return lit(list(tags)).cast("array<long>")


def index_tags(df: DataFrame, tags: Sequence[int]) -> DataFrame:
    """Add the zero-based ``tag_index`` column, which is null for tags not in ``tags``."""
    position = nullif(array_position(tag_array(tags), col("tag_id")), lit(0))
    return df.withColumn("tag_index", (position - 1).cast("int"))


def build_label_vectors(tag_rows: DataFrame, tags: Sequence[int]) -> DataFrame:
    """Return ``(user_id, tag_rows, labels)`` with each user's row count and 0/1 label per class.

    Users with none of the given ``tags`` are kept, with all-zero vectors.
    """
    counts = array(*(count_if(col("tag_id") == tag) for tag in tags)).cast("array<int>")
    return (
        tag_rows.groupBy("user_id")
        .agg(counts.alias("tag_rows"))
        .withColumn("labels", transform("tag_rows", lambda count: least(count, lit(1))))
    )


def collect_tag_lists(tag_rows: DataFrame) -> DataFrame:
    """Return ``(user_id, tag_ids)`` with each user's distinct tags, ascending."""
    return tag_rows.groupBy("user_id").agg(
        sort_array(collect_set("tag_id")).alias("tag_ids")
    )


def explode_per_class(
    df: DataFrame, tags: Sequence[int], **array_cols: str
) -> DataFrame:
    """Explode per-class array columns into one row per class, with ``tag_index`` and ``tag_id``.

    Each keyword argument maps an output column name to its source array column.
    """
    passthrough_cols = [name for name in df.columns if name not in array_cols.values()]
    return df.select(
        "*", posexplode(tag_array(tags)).alias("tag_index", "tag_id")
    ).select(
        *passthrough_cols,
        "tag_index",
        "tag_id",
        *(
            col(array_col)[col("tag_index")].alias(name)
            for name, array_col in array_cols.items()
        ),
    )


def tag_overlap(tag_rows: DataFrame) -> DataFrame:
    """Compute the number of shared users and the Jaccard index for each co-occurring tag pair.

    Users are pre-aggregated by tag combination, so pairs are generated from the few distinct
    combinations rather than once per user.
    """
    combinations = collect_tag_lists(tag_rows.dropna()).groupBy("tag_ids").count()
    exploded = combinations.withColumn("tag_a", explode("tag_ids"))
    tag_sizes = exploded.groupBy("tag_a").agg(F.sum("count").alias("n_a"))
    return (
        exploded.withColumn(
            "tag_b", explode(F.filter("tag_ids", lambda tag: tag > col("tag_a")))
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("n_both"))
        .join(tag_sizes, "tag_a")
        .join(tag_sizes.toDF("tag_b", "n_b"), "tag_b")
        .select("tag_a", "tag_b", "n_both", "n_a", "n_b")
        .withColumn(
            "jaccard", jaccard_similarity(col("n_both"), col("n_a"), col("n_b"))
        )
    )

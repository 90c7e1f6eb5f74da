"""Salted joins between rows and their per-group aggregates, for skewed join keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

# Only this many of the largest groups are salted; any other holds under 1/N of the rows.
MAX_SALTED_GROUPS = 5_000
# Target minimum rows per salt bucket, and approximate total number of buckets across all groups.
# The latter bounds how often the aggregate rows are replicated.
ROWS_PER_SALT = 100
MAX_SALT_BUCKETS = 4_096


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized table with one row per key and its row count in ``n_rows``.

    The rows of a large group are spread over salt buckets, and its aggregate row is replicated to
    each bucket. ``n_rows`` may be an estimate: it affects task balance, never the result. If
    ``groups`` is not materialized, pass a materialized table of the keys and ``n_rows`` as ``sizes``.
    """
    if df.select(*keys).dtypes != groups.select(*keys).dtypes:
        raise TypeError("The keys must have the same types on both sides")
    n_buckets = _salt_bucket_count(groups if sizes is None else sizes, keys)
    if n_buckets is None:
        return df.join(groups, list(keys), how)
    # Salting by partition id spreads even identical rows, and is stable across task retries.
    salted = df.withColumn("slice", spark_partition_id() % n_buckets)
    replicated = groups.withColumn("slice", explode(sequence(lit(0), n_buckets - 1)))
    return salted.join(replicated, [*keys, "slice"], how).drop("slice")


def _salt_bucket_count(groups: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt bucket count (a power of two), or None if no key needs salting."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    large_groups = groups.filter(col("n_rows") > ROWS_PER_SALT).selectExpr(
        key_hash, "n_rows"
    )
    hot_keys = large_groups.orderBy(desc("n_rows")).limit(MAX_SALTED_GROUPS).collect()
    rows_per_bucket = max(
        ROWS_PER_SALT, sum(n_rows for _, n_rows in hot_keys) // MAX_SALT_BUCKETS
    )
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, n_rows in hot_keys:
        hashes_by_bucket_count[2 ** (n_rows // rows_per_bucket).bit_length()].append(
            f"{hash_value}L"
        )
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_bucket_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None

"""Range-partition a database table on an integer key, balancing partitions by row count.

The database computes a histogram of the key and oversized bins are refined recursively, so sparse
or clustered IDs do not cause skew. A single hot key is split further by *bucket*: a small integer
that the database computes from the row's other columns. Every predicate starts with plain bounds on
the key, so with an index on it, each connection does a range scan instead of a full table scan.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

NUM_BINS = 1024
# A bin is refined if it holds more than this fraction of one partition's rows.
MAX_BIN_FRACTION = 0.2

# Executes a SQL statement and returns a small result set of integers or nulls.
QueryRunner = Callable[[str], list[tuple]]


class _HistogramBin(NamedTuple):
    """A histogram bin that starts at ``key`` or, if ``lot`` is set, at that bucket of the key."""

    key: int | None
    lot: int | None
    n_rows: int


def build_range_predicates(
    run_query: QueryRunner, table: str, key: str, bucket_expr: str, n_partitions: int
) -> list[str]:
    """Return about ``n_partitions`` predicates. Every row, even one added later, matches exactly one."""
    table_stats_exprs = f"COUNT(*) AS n_rows, COUNT({key}) AS n_keyed, MIN({key}) AS low, MAX({key}) AS high"
    ((n_rows, n_non_null, low, high),) = run_query(
        f"SELECT {table_stats_exprs} FROM {table}"
    )
    if not n_rows:
        return ["1 = 1"]
    max_bin_rows = max(1, MAX_BIN_FRACTION * n_rows / n_partitions)

    def compute_bucket_bins(key_value: int | None) -> list[_HistogramBin]:
        condition = f"{key} IS NULL" if key_value is None else f"{key} = {key_value}"
        buckets_sql = f"SELECT {bucket_expr} AS lot FROM {table} WHERE {condition}"
        rows = run_query(
            f"SELECT lot, COUNT(*) AS n_rows FROM ({buckets_sql}) lots GROUP BY lot"
        )
        return [_HistogramBin(key_value, *row) for row in sorted(rows)]

    def compute_key_bins(
        low: int, high: int, row_count: int
    ) -> Iterator[_HistogramBin]:
        if row_count <= max_bin_rows:
            yield _HistogramBin(low, None, row_count)
        elif low == high:
            yield from compute_bucket_bins(low)
        else:
            bin_start_expr = f"{key} - {{fn MOD({key}, {(high - low) // NUM_BINS + 1})}} AS bin_start"
            keys_sql = f"SELECT {key} AS id, {bin_start_expr} FROM {table} WHERE {key} BETWEEN {low} AND {high}"
            bin_stats_exprs = "MIN(id) AS low, MAX(id) AS high, COUNT(*) AS n_rows"
            for row in sorted(
                run_query(
                    f"SELECT {bin_stats_exprs} FROM ({keys_sql}) ids GROUP BY bin_start"
                )
            ):
                yield from compute_key_bins(*row)

    def build_bounds(
        lower: _HistogramBin | None, upper: _HistogramBin | None
    ) -> list[str]:
        bounds = []
        for split, strict_op, bound_op in ((lower, ">", ">="), (upper, "<", "<")):
            if split and split.key is None:
                bounds.append(f"{bucket_expr} {bound_op} {split.lot}")
            elif split and split.lot is None:
                bounds.append(f"{key} {bound_op} {split.key}")
            elif split:
                bounds.append(f"{key} {strict_op}= {split.key}")
                bounds.append(
                    f"({key} {strict_op} {split.key} OR {bucket_expr} {bound_op} {split.lot})"
                )
        return bounds

    n_null_partitions = round(n_partitions * (n_rows - n_non_null) / n_rows)
    splits_by_null_check = {
        "IS NOT NULL": _find_split_points(
            [*compute_key_bins(low, high, n_non_null)], n_partitions - n_null_partitions
        ),
        "IS NULL": (
            _find_split_points(compute_bucket_bins(None), n_null_partitions)
            if n_null_partitions > 1
            else []
        ),
    }
    return [
        " AND ".join([f"{key} {null_check}", *build_bounds(lower, upper)])
        for null_check, splits in splits_by_null_check.items()
        for lower, upper in pairwise([None, *splits, None])
    ]


def _find_split_points(
    bins: Sequence[_HistogramBin], n_partitions: int
) -> list[_HistogramBin]:
    """Return the starting bin of each partition after the first."""
    cumulative_counts = list(accumulate(hist_bin.n_rows for hist_bin in bins))
    midpoints = [
        end - hist_bin.n_rows / 2 for end, hist_bin in zip(cumulative_counts, bins)
    ]
    split_indices = {
        bisect_left(midpoints, sum(cumulative_counts[-1:]) * i / n_partitions)
        for i in range(1, n_partitions)
    }
    return [bins[index] for index in sorted(split_indices - {0, len(bins)})]

"""Count the documents each filter removes, for every possible ordering of the filters.

Documents are aggregated once, by part and by the bitmask of filters they fail. An ordering removes
a mask at its first failing filter, regardless of later filters. Orderings that share such a prefix
form a contiguous interval of lexicographic ranks, starting at the prefix's Lehmer rank. Each count
is therefore added at the start of an interval and subtracted at its end, and a running sum over the
ranks gives the totals for every ordering. No ordering is ever evaluated per document.
"""

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    getbit,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from wordprint.llm.tables import store
from wordprint.operators.skew import salted_join
from wordprint.sources.tables import create_small_df

# Seven filters have 5,040 orderings, and the broadcast table of their intervals has 74,144 rows.
MAX_FILTERS = 7


def audit_filters(
    documents: DataFrame,
    filters: Sequence[str],
    part: str = "part",
    tracked: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` and ``tracked`` name boolean columns: whether a document fails that filter, and
    whether it belongs to a category whose removals are reported separately. ``filter_order`` is the
    concatenation of the filter names. These columns count documents within the part:

    - ``kept``: remaining after this step.
    - ``removed``: removed by this step.
    - ``redundant``: failing the step's filter, but removed earlier.
    - ``unique_fails``: failing only the step's filter.
    - ``<name>_lost``: removed by this step, and in that tracked category.
    - ``shapley``: removed by the step's filter, summed over all orderings.

    Null flags are treated as false, and a null part as the empty string. Duplicate rows are each
    counted, other columns are ignored, and empty input returns no rows. Parts of any size are
    pre-aggregated by mask before the shuffle.
    """
    n_filters = len(filters)
    if not 1 <= n_filters <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters")
    tracked_flags = {f"{name}_lost": col(name) for name in tracked}
    conditions = {"removed": lit(True), **tracked_flags}
    mask = sum(
        when(col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filters)
    )
    keys = coalesce(col(part).cast("string"), lit("")).alias("part"), mask.alias("mask")
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    mask_counts = store(documents.groupBy(*keys).agg(*counts))

    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    return (
        _enumerate_filter_steps(mask_counts, filters)
        .join(
            _compute_count_deltas(mask_counts, n_filters, list(conditions)),
            ["part", "step", "rank"],
            "left",
        )
        .repartition("part")
        .withColumns(
            {
                name: F.sum(coalesce(name, lit(0))).over(rank_window)
                for name in conditions
            }
        )
        .select(
            "part",
            "filter_order",
            "step",
            (col("n_documents") - F.sum("removed").over(step_window)).alias("kept"),
            "removed",
            (col("fails") - col("removed")).alias("redundant"),
            "unique_fails",
            *tracked_flags,
            F.sum("removed")
            .over(Window.partitionBy("part", "filter"))
            .alias("shapley"),
        )
    )


def flag_duplicates(
    df: DataFrame, key_col: str, flag_col: str, order_col: str = "doc_id"
) -> DataFrame:
    """Add ``flag_col``, true if a row with the same ``key_col`` has a smaller ``order_col``.

    ``df`` should be materialized. Rows tied for first are not flagged, nor are rows with a null in
    either column. Skewed keys are salted to spread them across tasks.
    """
    packed = df.select(col(key_col).alias("key"), struct("*").alias("row"))
    sort_key = col("row")[order_col]
    groups = packed.groupBy("key").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_rows")
    )
    joined = salted_join(packed, store(groups.filter("n_rows > 1")), ["key"], "left")
    flagged = col("row").withField(flag_col, (sort_key > col("first")).eqNullSafe(True))
    return joined.select(flagged.alias("row")).select("row.*")


def removal_intervals(
    mask: int, filter_bits: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(step, start, stop)``: orderings in that rank range remove ``mask`` at ``step``."""
    interval_size = factorial(max(len(filter_bits) - 1, 0))
    for digit, first_bit in enumerate(filter_bits):
        rank = digit * interval_size
        if mask >> first_bit & 1:
            yield 1, rank, rank + interval_size
        else:
            remaining_bits = [bit for bit in filter_bits if bit != first_bit]
            for step, start, stop in removal_intervals(mask, remaining_bits):
                yield step + 1, rank + start, rank + stop


def _compute_count_deltas(
    mask_counts: DataFrame, n_filters: int, count_cols: Sequence[str]
) -> DataFrame:
    """Return the change in each count from the previous rank, by part, step and rank."""
    endpoints = [
        (mask, step, rank, sign)
        for mask in range(1 << n_filters)
        for step, start, stop in removal_intervals(mask, range(n_filters))
        for rank, sign in ((start, 1), (stop, -1))
    ]
    endpoints = create_small_df(
        mask_counts.sparkSession, "mask int, step int, rank int, sign int", endpoints
    )
    return (
        mask_counts.join(broadcast(endpoints), "mask")
        .groupBy("part", "step", "rank")
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in count_cols))
    )


def _enumerate_filter_steps(
    mask_counts: DataFrame, filters: Sequence[str]
) -> DataFrame:
    """Return one row per part, ordering and step, with the order-independent counts."""
    bits = range(len(filters))

    def count_documents(condition: Column) -> Column:
        return F.sum(when(condition, col("removed")).otherwise(0))

    # Encode all orderings as one string to pass them to the JVM in a single call.
    orderings = split(
        lit(" ".join("".join(map(str, order)) for order in permutations(bits))), " "
    )
    filter_index = col("filter")
    return (
        mask_counts.groupBy("part")
        .agg(
            F.sum("removed").alias("n_documents"),
            array(
                *(count_documents(getbit("mask", lit(bit)) == 1) for bit in bits)
            ).alias("all"),
            array(*(count_documents(col("mask") == 1 << bit) for bit in bits)).alias(
                "only"
            ),
        )
        .select("*", posexplode(orderings).alias("rank", "digits"))
        .withColumn("order", split("digits", "").cast("array<int>"))
        .select("*", posexplode("order").alias("place", "filter"))
        .select(
            "part",
            "rank",
            concat_ws(
                "", transform("order", lambda bit: lit(list(filters))[bit])
            ).alias("filter_order"),
            (col("place") + 1).alias("step"),
            "filter",
            "n_documents",
            col("all")[filter_index].alias("fails"),
            col("only")[filter_index].alias("unique_fails"),
        )
    )

"""Point-in-time features and tag history for backfilling predictions at each month end.

A *period* is a month's 0-based index among the months that occur in the counts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    trunc,
)

from wordprint.operators.features import index_words
from wordprint.operators.totals import drop_incomplete_rows, filter_by_min_count
from wordprint.sizing import collect_bounded

MAX_MONTHS = 12_000


def distinct_months(word_counts: DataFrame) -> list[date]:
    """Return the first day of each month that has counts, in ascending order."""
    months = word_counts.select(_month_start()).dropna().distinct()
    return sorted(month for (month,) in collect_bounded(months, MAX_MONTHS, "months"))


def monthly_vectors(
    word_counts: DataFrame, words: Sequence[str], months: Sequence[date], min_count: int
) -> DataFrame:
    """Return ``(user_id, period, indices, counts)`` with cumulative counts as of each period's end.

    Counts with a null timestamp are included in every period. The raw rows are scanned and
    aggregated only once.
    """
    period = coalesce(
        array_position(_date_array(months), _month_start()) - 1, lit(0)
    ).cast("int")
    period_window = Window.partitionBy("user_id", "feature_index").orderBy("period")
    last_period = lead("period", default=len(months)).over(period_window) - 1
    running_totals = (
        index_words(drop_incomplete_rows(word_counts), words)
        .groupBy("user_id", "feature_index", period.alias("period"))
        .agg(F.sum("message_count").alias("added"))
        .withColumns(
            {
                "message_count": F.sum("added").over(period_window),
                "last_period": last_period,
            }
        )
    )
    entries = sort_array(collect_list(struct("feature_index", "message_count")))
    return (
        filter_by_min_count(running_totals, min_count)
        .withColumn("period", explode(sequence("period", "last_period")))
        .groupBy("user_id", "period")
        .agg(
            entries["feature_index"].alias("indices"),
            entries["message_count"].alias("counts"),
        )
    )


def merge_tag_spells(monthly_tags: DataFrame, months: Sequence[date]) -> DataFrame:
    """Merge successive ``(user_id, tag_id, period, score)`` into spells with their peak score."""
    row_number = F.row_number().over(
        Window.partitionBy("user_id", "tag_id").orderBy("period")
    )
    return (
        monthly_tags.withColumn("spell", col("period") - row_number)
        .groupBy("user_id", "tag_id", "spell")
        .agg(
            get(_date_array(months), F.min("period")).alias("valid_from"),
            get(_date_array(months), F.max("period") + 1).alias("valid_to"),
            F.max("score").alias("peak_score"),
        )
        .drop("spell")
    )


def _month_start() -> Column:
    return trunc(col("counted_at").cast("date"), "month").alias("month")


def _date_array(months: Sequence[date]) -> Column:
    return lit(list(months)).cast("array<date>")

"""Running aggregations over streams of word counts.

No watermark is set: a correction can retract a count of any age, so late rows are always accepted
and state is never evicted. State is keyed by user and word, which avoids skew from heavy users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from wordprint.operators.totals import drop_incomplete_rows, filter_by_keywords


def compute_running_totals(
    word_counts_df: DataFrame, keywords_df: DataFrame, min_count: int
) -> DataFrame:
    """Emit ``(user_id, word, message_count, deleted)`` whenever a keyword total is updated.

    A total below ``min_count`` is emitted as a delete. Most totals are that low, but one whose
    positive counts never summed to ``min_count`` cannot have been stored, so it emits nothing.
    """
    return (
        filter_by_keywords(drop_incomplete_rows(word_counts_df), keywords_df)
        .groupBy("user_id", "word")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.sum(greatest("message_count", lit(0))).alias("gains"),
        )
        .filter(col("gains") >= min_count)
        .withColumn("deleted", col("message_count") < min_count)
        .drop("gains")
    )


def aggregate_daily_volume(
    word_counts_df: DataFrame, keywords_df: DataFrame
) -> DataFrame:
    """Aggregate keyword counts into ``(day, word, message_count, n_users)``.

    Distinct users are counted by deduplicating first, so no state row has to hold a set of users.
    """
    keyword_counts_df = filter_by_keywords(
        word_counts_df.dropna(), keywords_df
    ).withColumn("day", col("counted_at").cast("date"))
    daily_users_df = keyword_counts_df.select("day", "word", "user_id").dropDuplicates()
    return (
        keyword_counts_df.select("day", "word", "message_count")
        .unionByName(daily_users_df, allowMissingColumns=True)
        .groupBy("day", "word")
        .agg(
            F.sum("message_count").alias("message_count"),
            count("user_id").alias("n_users"),
        )
    )

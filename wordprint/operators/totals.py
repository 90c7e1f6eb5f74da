"""Message totals per user and word, the input to nearly every job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from wordprint.functions.expressions import normalize_word
from wordprint.operators.cohorts import summarize_cohort
from wordprint.settings import DEFAULTS
from wordprint.sizing import broadcast_if_small, prepare_lookup_table


def drop_incomplete_rows(word_counts: DataFrame) -> DataFrame:
    """Drop rows with a null user, word or count."""
    return word_counts.filter(
        "user_id IS NOT NULL AND word IS NOT NULL AND message_count IS NOT NULL"
    )


def sum_counts(rows: DataFrame, word_column: str = "word") -> DataFrame:
    """Sum message counts by user and word.

    The shuffle is keyed on both columns and follows a partial aggregation, so neither a very active
    user nor a frequent word causes skew.
    """
    return rows.groupBy("user_id", word_column).agg(
        F.sum("message_count").alias("message_count")
    )


def word_totals(word_counts: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """Sum the counts of all words, optionally restricted to the users in ``cohort``."""
    return summarize_cohort(word_counts, cohort, sum_counts)


def filter_by_keywords(rows: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keep the rows whose word exactly matches a keyword, with no normalization."""
    matched = rows.join(
        broadcast_if_small(keywords.select("word")), "word", "left_semi"
    )
    return matched.select(*rows.columns)


def flag_words(rows: DataFrame, keywords: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column indicating whether each row's word is in ``keywords``."""
    keyword_flags = (
        keywords.select("word").distinct().withColumn(flag_column, lit(True))
    )
    return rows.join(prepare_lookup_table(keyword_flags), "word", "left").fillna(
        {flag_column: False}
    )


def filter_by_min_count(
    totals: DataFrame, min_count: int = DEFAULTS.min_count
) -> DataFrame:
    """Keep totals of at least ``min_count``. Apply after aggregation, never to raw rows."""
    return totals.filter(col("message_count") >= min_count)


def keyword_totals(
    word_counts: DataFrame, keywords: DataFrame, cohort: DataFrame | None = None
) -> DataFrame:
    """Sum keyword counts, filtering out all other words before the shuffle."""
    return summarize_cohort(
        drop_incomplete_rows(word_counts),
        cohort,
        lambda rows: sum_counts(filter_by_keywords(rows, keywords)),
    )


def users_per_word(user_words: DataFrame, *extra_keys: str) -> DataFrame:
    """Count users per word. The input must have one row per user and word."""
    return user_words.groupBy(*extra_keys, "word").agg(count("*").alias("n_users"))


def normalized_keyword_totals(word_counts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Sum keyword counts, merging spellings that differ in case or trailing spaces."""
    normalized_word = normalize_word(col("word"))
    rows = drop_incomplete_rows(word_counts).withColumns(
        {"spelling": col("word"), "word": normalized_word}
    )
    return (
        filter_by_keywords(rows, keywords.withColumn("word", normalized_word))
        .groupBy("user_id", "word")
        .agg(
            F.sum("message_count").alias("message_count"),
            count_distinct("spelling").cast("int").alias("n_spellings"),
        )
    )

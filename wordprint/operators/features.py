"""Build one feature vector per user from ``(user_id, word, message_count)`` totals.

A vocabulary is a list of words in code-point order; a word's position is its feature index.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wordprint.operators.totals import (
    drop_incomplete_rows,
    filter_by_min_count,
    sum_counts,
    users_per_word,
)
from wordprint.sizing import MAX_VOCABULARY_SIZE, broadcast_if_small, collect_bounded
from wordprint.sources.tables import create_small_df


def fit_words(word_totals: DataFrame) -> list[str]:
    """Return the vocabulary of ``word_totals``, which must already be filtered by a keyword list."""
    rows = collect_bounded(
        word_totals.select("word").distinct(), MAX_VOCABULARY_SIZE, "vocabulary words"
    )
    return sorted(row.word for row in rows)


def build_vocabulary_table(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    return create_small_df(spark, "feature_index int, word string", enumerate(words))


def index_words(df: DataFrame, words: Sequence[str]) -> DataFrame:
    """Add each word's ``feature_index``, dropping out-of-vocabulary words."""
    return df.join(
        broadcast_if_small(build_vocabulary_table(df.sparkSession, words)), "word"
    )


def build_feature_vectors(word_totals: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return sparse vectors as ``(user_id, indices, counts)`` with ascending indices."""
    return _collect_sparse_vectors(index_words(word_totals, words))


def aligned_vectors(
    word_counts: DataFrame, words: Sequence[str], min_count: int
) -> DataFrame:
    """Compute the ``build_feature_vectors`` output directly from raw counts and a known vocabulary.

    Words are mapped to indices before the aggregation to avoid shuffling strings.
    """
    totals = sum_counts(
        index_words(drop_incomplete_rows(word_counts), words), "feature_index"
    )
    return _collect_sparse_vectors(filter_by_min_count(totals, min_count))


def vectors_for_users(users: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return a vector for each of the distinct ``users``, defaulting to the zero vector."""
    return users.join(vectors, "user_id", "left").selectExpr(
        "user_id", "nvl(indices, array()) AS indices", "nvl(counts, array()) AS counts"
    )


def realign_vectors(
    vectors: DataFrame, words: Sequence[str], target_words: Sequence[str]
) -> DataFrame:
    """Reindex vectors from ``words`` (in any order) to ``target_words`` without a shuffle.

    ``n_used`` and ``n_dropped`` count each user's entries inside and outside the target vocabulary.
    """
    word_to_index = {word: index for index, word in enumerate(target_words)}
    # Pass the mapping as a JSON string so that thousands of indices reach the JVM in one call.
    index_mapping = from_json(
        lit(str([word_to_index.get(word, -1) for word in words])), "array<int>"
    )
    entries = arrays_zip(
        transform("indices", lambda i: index_mapping[i]).alias("index"), "counts"
    )
    known_entries = sort_array(F.filter(entries, lambda entry: entry["index"] >= 0))
    return vectors.withColumn("known", known_entries).selectExpr(
        "user_id",
        "known.index AS indices",
        "known.counts AS counts",
        "size(known) AS n_used",
        "size(counts) - size(known) AS n_dropped",
    )


def to_dense_vectors(vectors: DataFrame, n_features: int) -> DataFrame:
    """Return ``(user_id, counts)`` with one entry per vocabulary word, filling gaps with 0."""
    gap_ends = array_append("indices", lit(n_features))
    gaps = zip_with(
        gap_ends, array_prepend("indices", lit(-1)), lambda end, prev: end - prev - 1
    )
    segments = transform(
        gaps,
        lambda gap, i: concat(
            array_repeat(lit(0).cast("long"), gap), F.slice("counts", i + 1, 1)
        ),
    )
    return vectors.select("user_id", flatten(segments).alias("counts"))


def explode_vectors(vectors: DataFrame, words: Sequence[str]) -> DataFrame:
    """Invert ``build_feature_vectors``, returning ``(user_id, word, message_count)`` rows."""
    entries = inline(arrays_zip("indices", "counts")).alias(
        "feature_index", "message_count"
    )
    return decode_word_indices(vectors.select("user_id", entries), words).select(
        "user_id", "word", "message_count"
    )


def decode_word_indices(df: DataFrame, words: Sequence[str]) -> DataFrame:
    """Add the ``word`` for each ``feature_index``."""
    vocabulary = build_vocabulary_table(df.sparkSession, words)
    return df.join(broadcast_if_small(vocabulary), "feature_index")


def compare_vocabulary(word_totals: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return words found only in the data ('unknown') or only in the vocabulary ('unseen')."""
    known_words = vocabulary.select("word", lit(True).alias("known"))
    return (
        users_per_word(word_totals)
        .join(known_words, "word", "full")
        .filter(col("known").isNull() | col("n_users").isNull())
        .select(
            "word",
            when(col("known"), "unseen").otherwise("unknown").alias("side"),
            coalesce("n_users", lit(0)).alias("n_users"),
        )
    )


def _collect_sparse_vectors(indexed_totals: DataFrame) -> DataFrame:
    """Collect one vector per user. Group size is bounded by the vocabulary, not the raw row count."""
    entries = sort_array(collect_list(struct("feature_index", "message_count")))
    return (
        indexed_totals.groupBy("user_id")
        .agg(entries.alias("entries"))
        .selectExpr(
            "user_id", "entries.feature_index indices", "entries.message_count counts"
        )
    )

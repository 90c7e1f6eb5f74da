"""Keyword statistics per tag and per cluster.

``user_words`` always has one row per user and word that the user uses. ``user_tags`` holds distinct
``(user_id, tag_id)`` rows with valid tags only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
)

from wordprint.operators.cohorts import anti_join_users, distinct_users
from wordprint.operators.ranking import top_k
from wordprint.operators.totals import users_per_word
from wordprint.sizing import prepare_lookup_table


def distinctive_words(user_words: DataFrame, user_tags: DataFrame, k: int) -> DataFrame:
    """Rank each tag's words by usage rate within the tag minus the rate among all tagged users."""
    contingency, n_tagged = _tag_word_contingency(user_words, user_tags)
    return top_k(contingency, ["tag_id"], [desc("excess"), "word"], k).select(
        "tag_id",
        "position",
        "word",
        "n_users",
        (col("n_users") / col("tag_users")).alias("tag_share"),
        (col("word_users") / n_tagged).alias("overall_share"),
    )


def correlated_words(
    user_words: DataFrame, user_tags: DataFrame, k: int, min_users: int
) -> DataFrame:
    """Rank each tag's words by the ``phi`` coefficient between word usage and tag membership."""
    contingency, n_tagged = _tag_word_contingency(user_words, user_tags)

    def scaled_variance(count_col: str) -> Column:
        return col(count_col).cast("double") * (n_tagged - col(count_col))

    phi = col("excess").cast("double") / sqrt(
        scaled_variance("tag_users") * scaled_variance("word_users")
    )
    contingency = contingency.filter(
        (col("n_users") >= min_users) & (col("excess") > 0)
    )
    ranked = top_k(
        contingency.withColumn("phi", phi),
        ["tag_id"],
        [F.round("phi", 9).desc(), "word"],
        k,
    )
    return ranked.select("tag_id", "position", "word", "n_users", "phi")


def top_cluster_words(user_words: DataFrame, clusters: DataFrame, k: int) -> DataFrame:
    """Return ``(cluster, cluster_size, concept)`` with each cluster's ``k`` most used words."""
    word_counts = users_per_word(user_words.join(clusters, "user_id"), "cluster")
    ranked_words = sort_array(collect_list(struct("position", "word")))["word"]
    concepts = (
        top_k(word_counts, ["cluster"], [desc("n_users"), "word"], k)
        .groupBy("cluster")
        .agg(ranked_words.alias("concept"))
    )
    return cluster_sizes(clusters).join(concepts, "cluster")


def assign_nearest_clusters(user_words: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign each unclustered user to the cluster with the highest mean word overlap per member.

    Users are joined to counts aggregated by cluster and word, never to individual members. Ties are
    broken by the lowest cluster id.
    """
    word_counts = users_per_word(user_words.join(clusters, "user_id"), "cluster")
    ranking_key = struct(col("shared") / col("cluster_size"), -col("cluster"))
    return (
        anti_join_users(user_words, clusters)
        .join(prepare_lookup_table(word_counts), "word")
        .groupBy("user_id", "cluster")
        .agg(F.sum("n_users").alias("shared"))
        .join(prepare_lookup_table(cluster_sizes(clusters)), "cluster")
        .groupBy("user_id")
        .agg(max_by("cluster", ranking_key).alias("cluster"))
    )


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("cluster").agg(count("*").alias("cluster_size"))


def _tag_word_contingency(
    user_words: DataFrame, user_tags: DataFrame
) -> tuple[DataFrame, int]:
    """Return user counts per tag, word and tag-word pair, along with the number of tagged users.

    ``excess`` is the observed minus the expected joint count, times the number of tagged users. It
    is a decimal because it must compare exactly and can overflow a long.
    """
    n_tagged = distinct_users(user_tags).count()
    tag_sizes = user_tags.groupBy("tag_id").agg(count("*").alias("tag_users"))
    decimal_type = "decimal(18, 0)"
    scaled_expected = col("tag_users").cast(decimal_type) * col("word_users").cast(
        decimal_type
    )
    contingency = (
        users_per_word(user_words.join(user_tags, "user_id"), "tag_id")
        .join(users_per_word(user_words).toDF("word", "word_users"), "word")
        .join(prepare_lookup_table(tag_sizes), "tag_id")
        .withColumn(
            "excess",
            col("n_users").cast(decimal_type) * lit(n_tagged).cast(decimal_type)
            - scaled_expected,
        )
    )
    return contingency, n_tagged

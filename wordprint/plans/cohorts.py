"""User cohort definitions and data quality checks on the source tables."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull, lit, when

from wordprint.operators.cohorts import semi_join_users, user_flags
from wordprint.operators.totals import drop_incomplete_rows, flag_words
from wordprint.operators.unions import stack
from wordprint.plans.definitions import with_shared_ctes
from wordprint.plans.inputs import Inputs
from wordprint.settings import DEFAULTS, Settings
from wordprint.sources.tables import create_small_df

# Maps each user table to the SQL predicate that matches its out-of-range values.
OUT_OF_RANGE_CONDITIONS = {
    "user_word_raw": "message_count < 0",
    "user_tags": "false",
    "user_degrees": "retweet_out_degree < 0 OR like_out_degree < 0",
    "user_memberships": "membership NOT BETWEEN 0 AND 1",
}


def labeled_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the manually assigned tag rows, including duplicates."""
    return Inputs(spark, data_dir, settings).labeled


LABELED_USERS_SQL = "SELECT user_id, tag_id FROM user_tags WHERE tag_id <> 10120000"


def unlabeled_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tag rows that mark a user as unlabeled."""
    return Inputs(spark, data_dir, settings).unlabeled


UNLABELED_USERS_SQL = "SELECT user_id, tag_id FROM user_tags WHERE tag_id = 10120000"


def unlabeled_user_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the user ID of each unlabeled tag row, for filtering other tables to this cohort."""
    return Inputs(spark, data_dir, settings).unlabeled.select("user_id")


UNLABELED_USER_IDS_SQL = "SELECT user_id FROM user_tags WHERE tag_id = 10120000"


def cohort_tag_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each row with a non-null tag to the labeled or unlabeled cohort."""
    is_unlabeled = col("tag_id") == settings.unlabeled_tag
    tag_rows = (
        Inputs(spark, data_dir, settings)
        .table("user_tags")
        .filter("tag_id IS NOT NULL")
    )
    return tag_rows.withColumn(
        "cohort", when(is_unlabeled, "unlabeled").otherwise("labeled")
    )


COHORT_TAG_ROWS_SQL = f"""
    SELECT *, 'labeled' AS cohort FROM ({LABELED_USERS_SQL})
    UNION ALL SELECT *, 'unlabeled' FROM ({UNLABELED_USERS_SQL})
"""


def active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the user ID of each activity row that meets both the retweet and like thresholds."""
    return Inputs(spark, data_dir, settings).active_rows.select("user_id")


ACTIVE_USERS_SQL = with_shared_ctes("FROM active")


def member_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the user and camp of each membership score that exceeds the camp's threshold."""
    return Inputs(spark, data_dir, settings).member_rows.select("user_id", "tag_id")


MEMBER_USERS_SQL = with_shared_ctes("FROM camp_members")


def active_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per engaged user and camp whose membership threshold they exceed."""
    inputs = Inputs(spark, data_dir, settings)
    return semi_join_users(
        inputs.member_rows.select("user_id", "tag_id").distinct(), inputs.active_rows
    )


ACTIVE_MEMBERS_SQL = with_shared_ctes(
    "SELECT DISTINCT user_id, tag_id FROM active JOIN camp_members USING (user_id)"
)


def engaged_cohort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the engaged users (active members of a camp), from whom the user graph is built."""
    return Inputs(spark, data_dir, settings).engaged


ENGAGED_COHORT_SQL = with_shared_ctes("FROM engaged")


def cohort_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all users by cohort combination, showing the overlap between training and scoring."""
    inputs = Inputs(spark, data_dir, settings)
    users = user_flags(
        inputs.cohort_rows
        | {name: inputs.table(name) for name in OUT_OF_RANGE_CONDITIONS}
    )
    return users.groupBy(*inputs.cohort_rows).agg(count("*").alias("n_users"))


COHORT_OVERLAP_SQL = with_shared_ctes("""
    SELECT user_id IN (FROM labeled) AS labeled, user_id IN (FROM unlabeled) AS unlabeled,
           user_id IN (FROM engaged) AS engaged, count(*) AS n_users
    FROM (SELECT user_id FROM user_word_raw UNION SELECT user_id FROM user_tags
          UNION SELECT user_id FROM user_degrees UNION SELECT user_id FROM user_memberships)
    WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
""")


def cohort_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each cohort's users that pass each filter before labeling, scoring or clustering."""
    inputs = Inputs(spark, data_dir, settings)
    flagged = flag_words(
        drop_incomplete_rows(inputs.word_counts), inputs.keywords, "listed"
    )
    flagged = flag_words(flagged, inputs.model_keywords, "known")
    # Words in neither keyword list only affect with_words, so collapse them to one group per user.
    totals = flagged.groupBy(
        "user_id", "listed", "known", expr("if(listed OR known, word, NULL)")
    )
    totals = totals.agg(F.sum("message_count").alias("message_count"))
    meets_min_count = col("message_count") >= settings.min_count
    filters = {
        "with_words": lit(True),
        "with_listed_word": col("listed"),
        "with_keyword": col("listed") & meets_min_count,
        "with_model_input": col("known") & meets_min_count,
    }
    filter_flags = totals.groupBy("user_id").agg(
        *(bool_or(condition).alias(name) for name, condition in filters.items())
    )
    counts = (
        inputs.cohort_users(*inputs.cohort_rows)
        .join(filter_flags, "user_id", "left")
        .groupBy("cohort")
        .agg(
            count("*").alias("n_users"),
            *(count_if(name).alias(name) for name in filters),
        )
    )
    cohort_names = create_small_df(spark, "cohort string", zip(inputs.cohort_rows))
    return cohort_names.join(counts, "cohort", "left").fillna(0)


COHORT_FUNNEL_SQL = with_shared_ctes("""
    SELECT cohort, count(user_id) AS n_users,
           count(*) FILTER (user_id IN (SELECT user_id FROM totals)) AS with_words,
           count(*) FILTER (user_id IN (
               SELECT user_id FROM totals JOIN curated_keywords USING (word))) AS with_listed_word,
           count(*) FILTER (user_id IN (SELECT user_id FROM keyword_cells)) AS with_keyword,
           count(*) FILTER (user_id IN (SELECT user_id FROM model_cells)) AS with_model_input
    FROM (VALUES ('labeled'), ('unlabeled'), ('engaged')) names(cohort)
    LEFT JOIN cohorts USING (cohort) GROUP BY cohort
""")


def source_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each user table's nulls, duplicates, out-of-range values and users without words.

    Each table is scanned once and aggregated to one row per user before the union.
    """
    inputs = Inputs(spark, data_dir, settings)
    per_user = stack(
        "table_name",
        {
            name: _count_quality_issues_per_user(inputs.table(name), condition)
            for name, condition in OUT_OF_RANGE_CONDITIONS.items()
        },
    )
    in_word_counts = bool_or(col("table_name") == "user_word_raw")
    counts = (
        per_user.withColumn(
            "has_words", in_word_counts.over(Window.partitionBy("user_id"))
        )
        .groupBy("table_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in per_user.columns
                if name.endswith("_rows")
            ),
            count("user_id").alias("n_users"),
            expr("count(user_id) FILTER (WHERE NOT has_words) AS users_without_words"),
        )
    )
    table_names = create_small_df(
        spark, "table_name string", zip(OUT_OF_RANGE_CONDITIONS)
    )
    return table_names.join(counts, "table_name", "left").fillna(0)


SOURCE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS null_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           count(*) FILTER ({condition}) AS out_of_range_rows, count(DISTINCT user_id) AS n_users,
           (SELECT count(DISTINCT user_id) FROM {table} audited
            ANTI JOIN user_word_raw USING (user_id)) AS users_without_words
    FROM {table}""" for table, condition in OUT_OF_RANGE_CONDITIONS.items())


def _count_quality_issues_per_user(rows: DataFrame, out_of_range_sql: str) -> DataFrame:
    has_null = reduce(or_, map(isnull, rows.columns))
    row_count = col("count")
    return (
        rows.groupBy(*rows.columns)
        .count()
        .groupBy("user_id")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(when(has_null, row_count)).alias("null_rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
            F.sum(when(expr(out_of_range_sql), row_count)).alias("out_of_range_rows"),
        )
    )

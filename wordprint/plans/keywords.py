"""Reports for maintaining the keyword list and monitoring the saved model's features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit, try_divide

from wordprint.operators.cohorts import semi_join_users, user_flags
from wordprint.operators.features import compare_vocabulary
from wordprint.operators.keywords import correlated_words, distinctive_words
from wordprint.plans.definitions import with_shared_ctes
from wordprint.plans.inputs import Inputs
from wordprint.settings import DEFAULTS, Settings
from wordprint.sizing import broadcast_if_small
from wordprint.sources.scratch import materialize

WORDS_PER_TAG = 20
# Minimum number of a tag's users who must use a candidate word, to filter out chance correlations.
MIN_CANDIDATE_USERS = 3


def vocabulary_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the unlabeled users' out-of-vocabulary words, and the model keywords they never use."""
    inputs = Inputs(spark, data_dir, settings)
    return compare_vocabulary(
        inputs.used_words(inputs.unlabeled), inputs.model_keywords
    )


VOCABULARY_DIFF_SQL = with_shared_ctes("""
    WITH seen AS (
        SELECT word, count(*) AS n_users FROM used JOIN unlabeled USING (user_id) GROUP BY word)
    SELECT word, 'unknown' AS side, n_users FROM seen ANTI JOIN model_keywords USING (word)
    UNION ALL SELECT word, 'unseen', 0 FROM model_keywords ANTI JOIN seen USING (word)
""")


def keyword_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the shares of labeled and unlabeled users who use each model keyword.

    A ratio far from 1 indicates feature drift between training and scoring.
    """
    inputs = Inputs(spark, data_dir, settings)
    cohorts = {"labeled": inputs.labeled, "unlabeled": inputs.unlabeled}
    keyword_counts = materialize(
        inputs.cells(inputs.model_keywords).join(user_flags(cohorts), "user_id")
    )
    count_exprs = [count_if(cohort).alias(f"{cohort}_users") for cohort in cohorts]
    cohort_sizes = (
        keyword_counts.select("user_id", *cohorts).distinct().agg(*count_exprs).first()
    )
    share_exprs = {
        f"{cohort}_share": try_divide(f"{cohort}_users", lit(size))
        for cohort, size in zip(cohorts, cohort_sizes)
    }
    return (
        inputs.model_keywords.join(
            keyword_counts.groupBy("word").agg(*count_exprs), "word", "left"
        )
        .fillna(0)
        .withColumns(share_exprs)
        .withColumn("share_ratio", try_divide("unlabeled_share", "labeled_share"))
    )


KEYWORD_DRIFT_SQL = with_shared_ctes("""
    WITH uses AS (FROM model_cells JOIN cohorts USING (user_id)),
    sizes AS (
        SELECT count(DISTINCT user_id) FILTER (cohort = 'labeled') AS n_labeled,
               count(DISTINCT user_id) FILTER (cohort = 'unlabeled') AS n_unlabeled FROM uses)
    SELECT word, count(*) FILTER (cohort = 'labeled') AS labeled_users,
           count(*) FILTER (cohort = 'unlabeled') AS unlabeled_users,
           labeled_users / nullif(n_labeled, 0) AS labeled_share,
           unlabeled_users / nullif(n_unlabeled, 0) AS unlabeled_share,
           unlabeled_share / nullif(labeled_share, 0) AS share_ratio
    FROM model_keywords LEFT JOIN uses USING (word), sizes GROUP BY word, n_labeled, n_unlabeled
""")


def tag_top_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the keywords most overrepresented among each tag's users versus all labeled users."""
    inputs = Inputs(spark, data_dir, settings)
    keyword_counts = materialize(inputs.training_cells)
    return distinctive_words(
        keyword_counts, semi_join_users(inputs.real_tags, keyword_counts), WORDS_PER_TAG
    )


TAG_TOP_KEYWORDS_SQL = with_shared_ctes("""
    WITH joint AS (
        SELECT tag_id, word, count(*) AS n FROM training_cells JOIN real_tags USING (user_id)
        GROUP BY ALL)
    SELECT tag_id, (row_number() OVER best_first)::INT AS position, word, n AS n_users,
           n / tag_map.n_users AS tag_share, vocabulary.n_users / n_all AS overall_share
    FROM joint JOIN vocabulary USING (word) JOIN tag_map USING (tag_id),
         (SELECT count(DISTINCT user_id) AS n_all FROM training_cells)
    WINDOW best_first AS (
        PARTITION BY tag_id ORDER BY n * n_all - vocabulary.n_users * tag_map.n_users DESC, word)
    QUALIFY position <= 20
""")


def keyword_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest new keywords: the non-keywords that correlate most with each tag."""
    inputs = Inputs(spark, data_dir, settings)
    word_counts = inputs.used_words(inputs.labeled)
    non_keyword_counts = materialize(
        word_counts.join(broadcast_if_small(inputs.keywords), "word", "left_anti")
    )
    return correlated_words(
        non_keyword_counts, inputs.real_tags, WORDS_PER_TAG, MIN_CANDIDATE_USERS
    )


KEYWORD_CANDIDATES_SQL = with_shared_ctes("""
    WITH uses AS (
        FROM used SEMI JOIN labeled USING (user_id) ANTI JOIN curated_keywords USING (word)),
    correlations AS (
        SELECT tag_id, word, n_users,
               (n * n_users - a * b) / nullif(sqrt(a * (n - a) * b * (n - b)), 0) AS phi
        FROM (SELECT tag_id, word, count(*) AS n_users FROM uses JOIN real_tags USING (user_id)
              GROUP BY ALL)
        JOIN (SELECT word, count(*)::DOUBLE AS a FROM uses GROUP BY word) USING (word)
        JOIN (SELECT tag_id, count(*) AS b FROM real_tags GROUP BY tag_id) USING (tag_id),
        (SELECT count(*) AS n FROM labeled))
    SELECT tag_id, (row_number() OVER best_first)::INT AS position, word, n_users, phi
    FROM correlations WHERE n_users >= 3 AND phi > 0
    WINDOW best_first AS (PARTITION BY tag_id ORDER BY round(phi, 9) DESC, word)
    QUALIFY position <= 20
""")

"""Jobs that apply a saved model to the unlabeled users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from wordprint.functions.expressions import is_predicted, threshold_scores
from wordprint.operators.cohorts import summarize_cohort
from wordprint.operators.features import (
    to_dense_vectors,
    index_words,
    decode_word_indices,
)
from wordprint.operators.history import (
    distinct_months,
    monthly_vectors,
    merge_tag_spells,
)
from wordprint.operators.labels import explode_per_class, tag_array
from wordprint.operators.ranking import top_k
from wordprint.operators.scoring import predict_scores, top_contributing_words
from wordprint.plans.definitions import with_shared_ctes
from wordprint.plans.examples import Examples
from wordprint.plans.inputs import Inputs, pinned_run
from wordprint.plans.training import train_and_save
from wordprint.settings import DEFAULTS, Settings
from wordprint.sources.csv_files import read_scores, write_scores
from wordprint.sources.outputs import Run, job_run
from wordprint.sources.wide_matrix import read_feature_matrix, write_feature_matrix

USERS_PER_TAG = 100
WORDS_PER_EXPLANATION = 3


def save_scores(run: Run, inputs: Inputs) -> DataFrame:
    """Score the unlabeled users directly from the sources, save the scores and read them back."""
    n_classes = inputs.model.network.n_classes

    def write(path: str) -> None:
        write_scores(inputs.model_scores(inputs.unlabeled), n_classes, path)

    return read_scores(run.spark, n_classes, run.stage("scores", write))


def known_word_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the unlabeled users' totals for in-vocabulary words, with their feature indices."""
    inputs = Inputs(spark, data_dir, settings)
    indexed_counts = index_words(
        inputs.cells(inputs.model_keywords, inputs.unlabeled), inputs.model.words
    )
    return indexed_counts.select("user_id", "word", "message_count", "feature_index")


KNOWN_WORD_TOTALS_SQL = with_shared_ctes(
    "FROM model_cells SEMI JOIN unlabeled USING (user_id)"
)


def scoring_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unlabeled user's sparse feature vector for the saved model."""
    inputs = Inputs(spark, data_dir, settings)
    return inputs.model_vectors(inputs.unlabeled)


SCORING_FEATURES_SQL = with_shared_ctes("FROM scoring_vectors")


def build_dense_scoring_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unlabeled user's dense feature vector over the model's full vocabulary."""
    inputs = Inputs(spark, data_dir, settings)
    return to_dense_vectors(
        inputs.model_vectors(inputs.unlabeled), len(inputs.model.words)
    )


DENSE_SCORING_FEATURES_SQL = with_shared_ctes("""
    SELECT user_id, [coalesce(counts[list_position(indices, i)], 0) FOR i IN range(width)] AS counts
    FROM scoring_vectors, (SELECT count(*) AS width FROM model_keywords)
""")


def build_aligned_scoring_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the unlabeled users' wide matrix with exactly the model's columns, and read it back."""
    with job_run(spark, "scoring_matrix", data_dir, settings) as run:
        matrix_path = _save_matrix(run, Inputs(spark, data_dir, settings))
    vectors, words = read_feature_matrix(spark, matrix_path)
    return vectors.select(
        "user_id", lit(len(words)).alias("n_features"), "indices", "counts"
    )


ALIGNED_SCORING_MATRIX_SQL = with_shared_ctes("""
    SELECT user_id, (SELECT count(*) FROM model_keywords)::INT AS n_features, indices, counts
    FROM scoring_vectors
""")


def unlabeled_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unlabeled user's probability for each tag, without writing any files."""
    inputs = Inputs(spark, data_dir, settings)
    class_scores = explode_per_class(
        inputs.model_scores(inputs.unlabeled), inputs.model.tags, score="scores"
    )
    return class_scores.select("user_id", "tag_id", "score")


UNLABELED_SCORES_SQL = with_shared_ctes(
    "SELECT user_id, tag_id, score FROM unlabeled_scores"
)


def score_unlabeled_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the unlabeled users' aligned feature matrix, score it, and save the probabilities.

    Once the matrix is saved, a restart no longer needs the source tables. Returns the saved
    scores, with one row per user and class index.
    """
    with pinned_run(spark, "scoring", data_dir, settings) as (run, inputs):
        network = inputs.model.network
        vectors, _ = read_feature_matrix(spark, _save_matrix(run, inputs))
        scores = predict_scores(vectors, network)
        path = run.stage(
            "scores", lambda path: write_scores(scores, network.n_classes, path)
        )
    saved_scores = read_scores(spark, network.n_classes, path)
    return saved_scores.select(
        "user_id", posexplode("scores").alias("tag_index", "score")
    )


CLASS_SCORES_SQL = with_shared_ctes(
    "SELECT user_id, tag_index::INT AS tag_index, score FROM unlabeled_scores"
)


def train_then_score_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and save a new model, then reload it from its files and score the unlabeled users."""

    def train(path: str) -> None:
        train_and_save(Examples.from_sources(inputs).stored(), settings, path)

    with pinned_run(spark, "train_then_score", data_dir, settings) as (run, inputs):
        scoring_inputs = inputs.with_model(run.stage("model", train))
        scores = save_scores(run, scoring_inputs)
    return explode_per_class(scores, scoring_inputs.model.tags, score="scores").drop(
        "tag_index"
    )


def predict_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unlabeled user's predictions as a multi-hot vector in class order."""
    inputs = Inputs(spark, data_dir, settings)
    labels = threshold_scores(col("scores"), settings.label_threshold)
    return inputs.model_scores(inputs.unlabeled).select(
        "user_id", labels.alias("labels")
    )


PREDICTED_LABELS_SQL = with_shared_ctes("""
    SELECT user_id, list((score >= 0.4)::INT ORDER BY tag_index) AS labels
    FROM unlabeled_scores GROUP BY user_id
""")


def predict_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unlabeled user's tags that meet the threshold, and their top-ranked tag.

    The top tag is chosen by logit, which still distinguishes tags whose scores saturate at 1.
    """
    inputs = Inputs(spark, data_dir, settings)
    tags = tag_array(inputs.model.tags)
    scores = col("scores")
    predicted_tags = F.filter(
        tags, lambda _, i: is_predicted(scores[i], settings.label_threshold)
    )
    candidates = transform(
        tags,
        lambda tag, i: struct(
            -col("logits")[i], tag.alias("tag"), scores[i].alias("score")
        ),
    )
    return (
        inputs.model_scores(inputs.unlabeled)
        .withColumns(
            {"tag_ids": sort_array(predicted_tags), "best": array_min(candidates)}
        )
        .selectExpr(
            "user_id", "tag_ids", "best.tag AS best_tag_id", "best.score AS best_score"
        )
    )


PREDICTED_TAGS_SQL = with_shared_ctes("""
    SELECT user_id, coalesce(list(tag_id ORDER BY tag_id) FILTER (score >= 0.4), []) AS tag_ids,
           first(tag_id ORDER BY logit DESC, tag_id) AS best_tag_id, max(score) AS best_score
    FROM unlabeled_scores GROUP BY user_id
""")


def tag_history_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the unlabeled users as of each month end, and save their tags' validity intervals.

    An interval runs from the first month the tag is predicted to the next month with data in
    which it is not (exclusive), or is open-ended.
    """
    inputs = Inputs(spark, data_dir, settings)

    def build_tag_intervals() -> DataFrame:
        model = inputs.model
        months = distinct_months(inputs.word_counts)
        vectors = summarize_cohort(
            inputs.word_counts,
            inputs.unlabeled,
            lambda df: monthly_vectors(df, model.words, months, settings.min_count),
        )
        scored = predict_scores(vectors, model.network, keep=["period"])
        class_scores = explode_per_class(scored, model.tags, score="scores")
        predicted_tags = class_scores.filter(
            is_predicted(col("score"), settings.label_threshold)
        )
        return merge_tag_spells(predicted_tags, months)

    with job_run(spark, "tag_history", data_dir, settings) as run:
        return run.table("spells", build_tag_intervals)


TAG_HISTORY_SQL = with_shared_ctes("""
    WITH months AS (
        SELECT month, lead(month) OVER (ORDER BY month) AS next_month,
               row_number() OVER (ORDER BY month) AS place
        FROM (SELECT DISTINCT date_trunc('month', counted_at)::DATE AS month FROM user_word_raw)
        WHERE month IS NOT NULL),
    then_0 AS (
        SELECT user_id, place, input, sum(message_count) AS value
        FROM complete_rows SEMI JOIN unlabeled USING (user_id)
        JOIN (SELECT word, row_number() OVER (ORDER BY word) - 1 AS input FROM model_keywords)
        USING (word)
        JOIN months ON coalesce(date_trunc('month', counted_at) <= month, true)
        GROUP BY ALL HAVING value >= 5),
    then_1 AS (
        SELECT user_id, place, unit AS input, bias + sum(weight * value) AS value
        FROM then_0 JOIN connections USING (input) WHERE layer = 1
        GROUP BY user_id, place, unit, bias),
    then_2 AS (
        SELECT user_id, place, unit AS input, bias + sum(weight * greatest(value, 0)) AS value
        FROM then_1 JOIN connections USING (input) WHERE layer = 2
        GROUP BY user_id, place, unit, bias),
    then_3 AS (
        SELECT user_id, place, unit AS tag_index, bias + sum(weight * greatest(value, 0)) AS logit
        FROM then_2 JOIN connections USING (input) WHERE layer = 3
        GROUP BY user_id, place, unit, bias),
    held AS (
        SELECT *, place - row_number() OVER (PARTITION BY user_id, tag_id ORDER BY place) AS spell
        FROM (SELECT *, 1 / (1 + exp(least(-logit, 700))) AS score FROM then_3)
        JOIN model_tags USING (tag_index) JOIN months USING (place) WHERE score >= 0.4)
    SELECT user_id, tag_id, min(month) AS valid_from, last(next_month ORDER BY place) AS valid_to,
           max(score) AS peak_score
    FROM held GROUP BY user_id, tag_id, spell
""")


def get_top_users_per_tag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the highest-scoring unlabeled users for each tag, for manual review."""
    inputs = Inputs(spark, data_dir, settings)
    scored = inputs.model_scores(inputs.unlabeled)
    class_scores = explode_per_class(
        scored, inputs.model.tags, logit="logits", score="scores"
    )
    top_users = top_k(
        class_scores, ["tag_id"], [F.round("logit", 6).desc(), "user_id"], USERS_PER_TAG
    )
    return top_users.select("tag_id", "position", "user_id", "score")


TOP_USERS_PER_TAG_SQL = with_shared_ctes("""
    SELECT tag_id, (row_number() OVER best_first)::INT AS position, user_id, score
    FROM unlabeled_scores
    WINDOW best_first AS (PARTITION BY tag_id ORDER BY round(logit, 6) DESC, user_id)
    QUALIFY position <= 100
""")


def keyword_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain each predicted tag by the keywords whose removal would lower its logit the most."""
    inputs = Inputs(spark, data_dir, settings)
    model = inputs.model
    vectors = inputs.model_vectors(inputs.unlabeled)
    contributions = top_contributing_words(
        vectors, model.network, settings.label_threshold, WORDS_PER_EXPLANATION
    )
    tag_id = tag_array(model.tags)[col("tag_index")].alias("tag_id")
    return decode_word_indices(contributions, model.words).select(
        "user_id", tag_id, "position", "word", "contribution"
    )


KEYWORD_CONTRIBUTIONS_SQL = with_shared_ctes("""
    WITH without_1 AS (
        SELECT user_id, word, layer_1.input, value - weight * message_count AS value
        FROM model_cells SEMI JOIN unlabeled USING (user_id) JOIN layer_1 USING (user_id)
        JOIN connections ON connections.input = feature_index AND unit = layer_1.input
        WHERE layer = 1),
    without_2 AS (
        SELECT user_id, word, unit AS input, bias + sum(weight * greatest(value, 0)) AS value
        FROM without_1 JOIN connections USING (input) WHERE layer = 2
        GROUP BY user_id, word, unit, bias),
    without_3 AS (
        SELECT user_id, word, unit AS tag_index, bias + sum(weight * greatest(value, 0)) AS value
        FROM without_2 JOIN connections USING (input) WHERE layer = 3
        GROUP BY user_id, word, unit, bias)
    SELECT user_id, tag_id, (row_number() OVER strongest_first)::INT AS position, word,
           logit - value AS contribution
    FROM without_3 JOIN unlabeled_scores USING (user_id, tag_index) WHERE score >= 0.4
    WINDOW strongest_first AS (
        PARTITION BY user_id, tag_id ORDER BY round(logit - value, 6) DESC, word)
    QUALIFY position <= 3
""")


def _save_matrix(run: Run, inputs: Inputs) -> str:
    def write(path: str) -> None:
        vectors = inputs.model_vectors(inputs.unlabeled)
        write_feature_matrix(
            vectors, inputs.model.words, path, inputs.settings.matrix_compression
        )

    return run.stage("matrix", write)

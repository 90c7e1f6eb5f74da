"""Reports that evaluate the saved model against the labeled users' current tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from wordprint.operators import evaluation
from wordprint.operators.labels import build_label_vectors, explode_per_class
from wordprint.operators.scoring import predict_scores
from wordprint.plans.definitions import with_shared_ctes
from wordprint.plans.inputs import Inputs
from wordprint.settings import DEFAULTS, Settings
from wordprint.sources.tables import create_small_df

THRESHOLD_PERCENTS = range(5, 100, 5)
CALIBRATION_BINS = 10
# Flag assigned tags scoring below the first threshold, and unassigned ones at or above the second.
DOUBTFUL_TAG_THRESHOLD = 0.1
MISSING_TAG_THRESHOLD = 0.9


def saved_model_loss_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the saved model's mean cross-entropy and accuracy over all user-class pairs."""
    return evaluation.loss_and_accuracy(
        _score_labeled_users(Inputs(spark, data_dir, settings))
    )


LOSS_ACCURACY_SQL = with_shared_ctes("""
    SELECT count(DISTINCT user_id) AS n_users, avg(-ln(if(actual, p, 1 - p))) AS loss,
           avg(((score > 0.5) = actual)::INT) AS accuracy
    FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM labeled_scores)
""")


def saved_model_positives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the saved model's true, actual and predicted positives over all users and classes."""
    class_scores = _score_labeled_users(Inputs(spark, data_dir, settings))
    return evaluation.confusion_counts(class_scores, settings.label_threshold)


POSITIVES_SQL = with_shared_ctes("""
    SELECT count(DISTINCT user_id) AS n_users,
           count(*) FILTER (actual AND score >= 0.4) AS true_positive,
           count(*) FILTER (actual) AS actual_positive,
           count(*) FILTER (score >= 0.4) AS predicted_positive
    FROM labeled_scores
""")


def saved_model_precision_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the saved model's micro precision and recall under two label encodings.

    With 'binary' labels, duplicate tag rows count once. With 'summed' labels they add up to 2 or
    more and no longer count as a positive; the difference shows the impact of the duplicates.
    """
    mode_structs = (
        struct(
            lit(mode).alias("label_mode"),
            *evaluation.positive_counts(settings.label_threshold, label_col),
        )
        for mode, label_col in (("binary", "label"), ("summed", "summed_label"))
    )
    counts = _score_labeled_users(Inputs(spark, data_dir, settings)).agg(
        array(*mode_structs).alias("modes")
    )
    return evaluation.with_precision_recall(counts.select(inline("modes")))


PRECISION_RECALL_SQL = with_shared_ctes("""
    SELECT label_mode, count(DISTINCT user_id) AS n_users,
           count(*) FILTER (tag_rows BETWEEN 1 AND most AND score >= 0.4) AS true_positive,
           count(*) FILTER (tag_rows BETWEEN 1 AND most) AS actual_positive,
           count(*) FILTER (score >= 0.4) AS predicted_positive,
           round_even(100 * true_positive / nullif(predicted_positive, 0), 0) / 100
               AS micro_precision,
           round_even(100 * true_positive / nullif(actual_positive, 0), 0) / 100 AS micro_recall
    FROM (VALUES ('binary', 'infinity'::DOUBLE), ('summed', 1)) modes(label_mode, most)
    LEFT JOIN labeled_scores ON true GROUP BY label_mode
""")


def per_tag_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and ROC AUC for each of the saved model's tags."""
    inputs = Inputs(spark, data_dir, settings)
    metrics = evaluation.class_quality(
        _score_labeled_users(inputs), settings.label_threshold
    )
    count_cols = [name for name in metrics.columns if name.endswith("_positive")]
    tags = create_small_df(spark, "tag_id long", zip(inputs.model.tags))
    return tags.join(metrics, "tag_id", "left").fillna(0, count_cols)


PER_TAG_QUALITY_SQL = with_shared_ctes("""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY tag_id ORDER BY round(score, 6))
                  + (count(*) OVER (PARTITION BY tag_id, round(score, 6)) - 1) / 2 AS mid_rank
        FROM labeled_scores)
    SELECT tag_id, count(*) FILTER (actual) AS actual_positive,
           count(*) FILTER (score >= 0.4) AS predicted_positive,
           count(*) FILTER (actual AND score >= 0.4) AS true_positive,
           true_positive / nullif(predicted_positive, 0) AS tag_precision,
           true_positive / nullif(actual_positive, 0) AS tag_recall,
           (avg(mid_rank) FILTER (actual) - (actual_positive + 1) / 2)
               / nullif(count(*) FILTER (NOT actual), 0) AS roc_area
    FROM model_tags LEFT JOIN ranked USING (tag_id) GROUP BY tag_id
""")


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and F1 at thresholds from 5% to 95%, for threshold tuning."""
    class_scores = _score_labeled_users(Inputs(spark, data_dir, settings))
    return evaluation.threshold_curve(class_scores, THRESHOLD_PERCENTS)


THRESHOLD_SWEEP_SQL = with_shared_ctes("""
    SELECT pct::INT AS threshold_pct, count(*) FILTER (actual) AS actual_positive,
           count(*) FILTER (score >= pct / 100) AS predicted_positive,
           count(*) FILTER (actual AND score >= pct / 100) AS true_positive,
           true_positive / nullif(predicted_positive, 0) AS micro_precision,
           true_positive / nullif(actual_positive, 0) AS micro_recall,
           2 * true_positive / nullif(actual_positive + predicted_positive, 0) AS f1
    FROM range(5, 100, 5) thresholds(pct) LEFT JOIN labeled_scores ON true GROUP BY pct
""")


def score_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure calibration: the mean score and observed positive rate per tag and score bin."""
    return evaluation.calibration(
        _score_labeled_users(Inputs(spark, data_dir, settings)), CALIBRATION_BINS
    )


SCORE_CALIBRATION_SQL = with_shared_ctes("""
    SELECT tag_id, least(floor(10 * score), 9)::INT AS band, count(*) AS n_users,
           avg(score) AS mean_score, avg(actual::INT) AS actual_share
    FROM labeled_scores GROUP BY ALL
""")


def doubtful_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List likely label errors: low-scoring assigned tags and high-scoring unassigned tags."""
    is_assigned = col("label") == 1
    score = col("score")
    finding = when(is_assigned & (score < DOUBTFUL_TAG_THRESHOLD), "doubtful").when(
        ~is_assigned & (score >= MISSING_TAG_THRESHOLD), "missing"
    )
    return (
        _score_labeled_users(Inputs(spark, data_dir, settings))
        .select("user_id", "tag_id", finding.alias("finding"), "score")
        .filter("finding IS NOT NULL")
    )


DOUBTFUL_TAGS_SQL = with_shared_ctes("""
    SELECT user_id, tag_id, if(actual, 'doubtful', 'missing') AS finding, score
    FROM labeled_scores WHERE if(actual, score < 0.1, score >= 0.9)
""")


def _score_labeled_users(inputs: Inputs) -> DataFrame:
    """Return labels and a score per user and class, for labeled users with a model keyword."""
    model = inputs.model
    # Both sides are already partitioned by user, so joining before scoring avoids another shuffle.
    examples = inputs.model_vectors(inputs.labeled).join(
        build_label_vectors(inputs.labeled, model.tags), "user_id"
    )
    scored = predict_scores(examples, model.network, keep=["labels", "tag_rows"])
    return explode_per_class(
        scored, model.tags, label="labels", summed_label="tag_rows", score="scores"
    )

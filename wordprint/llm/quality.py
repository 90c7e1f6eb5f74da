"""A document quality classifier: boosted trees that use only text statistics as features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from wordprint.functions.arrays import columns_to_matrix
from wordprint.llm.boosting import Forest, fit_forest
from wordprint.llm.tables import bounded_sample, store
from wordprint.llm.text_statistics import STATISTIC_NAMES, text_statistics
from wordprint.llm.texts import with_text_features

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> Forest:
    """Fit a classifier for ``labels.quality`` on a seeded sample of up to ``max_examples`` documents.

    Labels are skipped if the value is not 0 or 1, the id is null, or no document matches. Duplicate
    rows and identical texts count once, and a document with both labels counts toward both classes.
    With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    matched_labels = valid_labels.distinct().join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = broadcast(
        bounded_sample(store(matched_labels), max_examples, seed)
    )
    examples = with_text_features(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id"),
        "text",
        lambda chunk: list(np.ascontiguousarray(text_statistics(chunk).T)),
        ", ".join(f"{name} float" for name in STATISTIC_NAMES),
    )
    # One id can match many texts, so reapply the limit after the join.
    columns = [*STATISTIC_NAMES, "quality"]
    examples = examples.select(*columns).distinct().orderBy(xxhash64(*columns))
    matrix = columns_to_matrix(examples.limit(max_examples).toArrow(), columns)
    return fit_forest(matrix[:, :-1], matrix[:, -1], seed=seed)


def score_quality(
    documents: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= min_score``).

    Null text is scored as empty text, whose statistics are all 0. Identical texts get identical
    scores, text is never truncated, and empty input returns no rows. Existing columns with either
    name are overwritten, so rename another operator's ``score`` first. No shuffle is required.
    """

    def score_chunk(chunk: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(text_statistics(chunk))]

    scored = with_text_features(documents, "text", score_chunk, "score double")
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))

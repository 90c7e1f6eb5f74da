"""Column expressions shared by multiple operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    bround,
    collate,
    greatest,
    least,
    lit,
    log,
    lower,
    rtrim,
    transform,
    when,
    xxhash64,
)

# Clip scores to [SCORE_CLIP, 1 - SCORE_CLIP] when computing the loss so that it stays finite.
SCORE_CLIP = 1e-7


def jaccard_similarity(n_shared: Column, n_left: Column, n_right: Column) -> Column:
    """Return intersection size over union size. Equal fractions yield identical doubles."""
    return n_shared / (n_left + n_right - n_shared)


def jaccard_distance(similarity: Column) -> Column:
    return 1 - similarity


def one_hot(index: Column, n_classes: int) -> Column:
    """Return an array of ``n_classes`` elements with 1 at ``index`` and 0 elsewhere."""
    return transform(
        array_repeat(lit(0), n_classes), lambda _, i: (i == index).cast("int")
    )


def is_predicted(score: Column, threshold: float | Column) -> Column:
    """Return whether a score is a positive prediction. The threshold is inclusive."""
    return score >= threshold


def threshold_scores(scores: Column, threshold: float) -> Column:
    """Binarize an array of scores at ``threshold``."""
    return transform(scores, lambda score: is_predicted(score, threshold).cast("int"))


def cross_entropy(score: Column, label: Column) -> Column:
    """Return the binary cross-entropy of a score against its 0/1 label."""
    clipped = least(greatest(score, lit(SCORE_CLIP)), lit(1 - SCORE_CLIP))
    return -log(when(label == 1, clipped).otherwise(1 - clipped))


def round_to_hundredths(ratio: Column) -> Column:
    """Round to two decimal places, half to even.

    Casts to decimal first, since ties such as 23 / 40 have no exact double representation.
    """
    return bround(ratio.cast("decimal(38, 20)"), 2).cast("double")


def normalize_word(word: Column) -> Column:
    """Trim trailing spaces and lowercase using Unicode rules, regardless of the JVM locale."""
    return collate(lower(collate(rtrim(word), "UNICODE")), "UTF8_BINARY")


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom long that, unlike ``rand``, is deterministic across task retries."""
    return xxhash64(lit(seed), *columns)


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Return ``seeded_hash`` scaled to a double between 0 and 1."""
    return seeded_hash(seed, *columns) / 2.0**64 + 0.5

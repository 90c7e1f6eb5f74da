"""Approximate nearest-neighbour search over users, with recall estimated on a sample.

An *ordering* sorts the users by their words under a random permutation of the vocabulary, which
puts similar users close together (MinHash; Broder, 1997). It is split into fixed-size windows, and
users are compared only within a window, inside a single task. The cost per user of each ordering is
therefore constant, regardless of how many users share a word.

The number of orderings needed depends on the data. Exact neighbours are first computed for a seeded
sample of users, and orderings are added until the recall on that sample reaches the target.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sort_array, transform

from wordprint.functions.expressions import seeded_hash
from wordprint.functions.word_bits import UserBlock, find_nearest_neighbours
from wordprint.operators.neighbours import top_k_neighbours
from wordprint.operators.ranking import add_row_numbers
from wordprint.operators.set_matrix import SetMatrix, hash_word_sets
from wordprint.sizing import compute_num_tasks
from wordprint.sources.scratch import (
    materialize,
    materialize_and_count,
    delete_materialized,
)
from wordprint.sources.tables import create_small_df

log = logging.getLogger(__name__)

WINDOW_USERS = 512
ROWS_PER_TASK = 200_000
# The sample is broadcast; the size of each user's row is bounded by the keyword list.
SAMPLE_USERS = 1000
# The measured recall must exceed the target by this many standard errors.
CONFIDENCE_Z_SCORE = 3
_CANDIDATE_SCHEMA = "user_id long, neighbour_id long, sim double"


def search_neighbours(
    sets: DataFrame, k: int, min_recall: float, seed: int
) -> DataFrame:
    """Return ``(user_id, position, neighbour_id, sim)`` for each user's approximate top ``k``.

    Similarities are exact, and their sum is at least ``min_recall`` times that of the true top
    ``k``. Falls back to a blockwise all-pairs comparison once the windows would compare as many
    pairs.
    """
    spark = sets.sparkSession
    users, n_users = materialize_and_count(hash_word_sets(sets))
    sample = users.orderBy(seeded_hash(seed, lit("sample"), "user_id")).limit(
        SAMPLE_USERS
    )
    sample = sample.toArrow()
    exact_sums = _sum_similarities(
        top_k_neighbours(_exact_candidates(users, sample, k), k), sample
    )

    nearest = create_small_df(spark, f"{_CANDIDATE_SCHEMA}, position int")
    orderings = range(0)
    while True:
        orderings = range(orderings.stop, max(2 * orderings.stop, 2))
        is_exhaustive = orderings.stop * WINDOW_USERS >= n_users
        if is_exhaustive:
            candidates = SetMatrix.from_lists(users, n_users, "sim").best_offers(k)
        else:
            candidates = _window_candidates(users, n_users, orderings, k, seed)
            candidates = (
                candidates.union(nearest.drop("position"))
                .repartition("user_id")
                .distinct()
            )
        previous = nearest
        nearest = materialize(top_k_neighbours(candidates, k))
        delete_materialized(previous)
        recall = (
            1.0
            if is_exhaustive
            else _recall_lower_bound(_sum_similarities(nearest, sample), exact_sums)
        )
        n_compared = min(orderings.stop * WINDOW_USERS, n_users)
        log.info(
            "Recall of at least %.3f after %d comparisons per user", recall, n_compared
        )
        if recall >= min_recall:
            delete_materialized(users)
            return nearest.select("user_id", "position", "neighbour_id", "sim")


def _window_candidates(
    users: DataFrame, n_users: int, orderings: range, k: int, seed: int
) -> DataFrame:
    """Return each user's top ``k`` neighbours within their window, for each ordering."""

    def search_window(window: pa.Table) -> pa.Table:
        block = UserBlock.of(window)
        return pa.Table.from_batches(find_nearest_neighbours(block, block, k))

    word_hashes = sort_array(
        transform("words", lambda word: seeded_hash(seed, "ordering", word))
    )
    tiebreaker = seeded_hash(seed, "ordering", "user_id")
    replicated = users.withColumn("ordering", explode(lit(list(orderings))))
    # Sort by the minimum hash first, since it resolves most comparisons without the full array.
    numbered, n_rows = add_row_numbers(
        replicated.withColumn("ranks", word_hashes),
        ["ordering", col("ranks")[0], "ranks", tiebreaker],
    )
    return (
        numbered.selectExpr(
            "ordering",
            f"number % {n_users} DIV {WINDOW_USERS} AS window",
            "user_id",
            "words",
        )
        .repartition(
            compute_num_tasks(users.sparkSession, n_rows, ROWS_PER_TASK),
            "ordering",
            "window",
        )
        .groupBy("ordering", "window")
        .applyInArrow(search_window, _CANDIDATE_SCHEMA)
    )


def _exact_candidates(users: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Return each sampled user's top ``k`` neighbours within every batch of ``users``."""
    broadcast_sample = users.sparkSession.sparkContext.broadcast(sample)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_nearest_neighbours(
                UserBlock.of(broadcast_sample.value), UserBlock.of(pa.table(batch)), k
            )

    return users.mapInArrow(search_batches, _CANDIDATE_SCHEMA)


def _sum_similarities(nearest: DataFrame, sample: pa.Table) -> np.ndarray:
    user_ids = sample["user_id"].to_pylist()
    sampled = nearest.join(
        create_small_df(nearest.sparkSession, "user_id long", zip(user_ids)), "user_id"
    )
    sums = dict(sampled.groupBy("user_id").sum("sim").collect())
    return np.array([sums.get(user_id, 0.0) for user_id in user_ids])


def _recall_lower_bound(approx_sums: np.ndarray, exact_sums: np.ndarray) -> float:
    """Return a lower confidence bound on recall from the sampled users' similarity sums."""
    if not exact_sums.any():
        return 0.0
    recall = approx_sums.sum() / exact_sums.sum()
    standard_error = (
        np.linalg.norm(approx_sums - recall * exact_sums) / exact_sums.sum()
    )
    # Rule of three: even with no misses in a sample of size n, the miss rate may be about 3 / n.
    return min(
        recall - CONFIDENCE_Z_SCORE * standard_error,
        1 - CONFIDENCE_Z_SCORE / np.count_nonzero(exact_sums),
    )

"""Tests for training, using held-out accuracy and single-node reference implementations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests import made_up
from tests.brute_force import cross_entropy
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    read_csv_parts,
    interrupt,
    to_sorted_rows,
    run_sql,
)
from wordprint import DEFAULTS
from wordprint.functions.arrays import SparseRows, chunk_by_row_count, from_lists
from wordprint.functions.network import Network, TrainingState, sigmoid
from wordprint.operators import logistic
from wordprint.operators.sampling import with_folds, with_split
from wordprint.plans import scoring
from wordprint.plans.definitions import with_shared_ctes
from wordprint.sources.outputs import resolve_current_path
from wordprint.sources.tables import create_small_df

LABEL_CELLS_SQL = with_shared_ctes(
    "SELECT user_id, tag_id, labels[tag_index + 1] AS label FROM label_vectors, tag_map"
)


@pytest.fixture(scope="module")
def private_words(tmp_path_factory):
    """Write tables in which each user has one unique word and a random tag."""
    tags = np.random.default_rng(0).choice(made_up.COMMUNITY_IDS, 400).tolist()
    return made_up.write_tables(
        tmp_path_factory.mktemp("private"),
        user_word_raw=[(user, f"w{user}", 5) for user in range(400)],
        user_tags=enumerate(tags),
        curated_keywords=[(f"w{user}",) for user in range(400)],
    )


def make_bit_pattern_examples(spark, user_ids):
    """Build examples where bit ``j`` of the user ID sets word ``j``; bits 0-2 are also labels."""
    rows = []
    for user_id in user_ids:
        bits = [user_id >> position & 1 for position in range(9)]
        rows.append((user_id, np.flatnonzero(bits).tolist(), [5] * sum(bits), bits[:3]))
    schema = "user_id long, indices array<int>, counts array<long>, labels array<int>"
    return create_small_df(spark, schema, rows)


def read_report(spark, settings, name: str) -> list[dict[str, float]]:
    header, rows = read_csv_parts(
        resolve_current_path(spark, f"{settings.output_dir}/{name}")
    )
    return [dict(zip(header, map(float, row))) for row in rows]


@pytest.fixture(scope="module")
def many_examples(large_tables):
    sql = "SELECT user_id, indices, counts, labels FROM training_vectors NATURAL JOIN label_vectors"
    (examples,) = (
        run_sql(large_tables, with_shared_ctes(sql)).sort_by("user_id").to_batches()
    )
    return examples, Network.untrained(
        (SparseRows.of(examples).indices.max() + 1, 16, 12, 13), 0
    )


def compute_loss(examples, network: Network) -> float:
    return cross_entropy(
        from_lists(examples["labels"]), sigmoid(network.logits(SparseRows.of(examples)))
    )


def run_adam(state: TrainingState, examples) -> TrainingState:
    state = TrainingState.unpack(state.network.sizes, 0, state.packed())
    for batch in chunk_by_row_count([examples], 64):
        state = state.step(SparseRows.of(batch), from_lists(batch["labels"]), 0.001)
    return state


def test_splits_are_exact_deterministic_and_unbiased_by_id_order(spark):
    users_df = spark.range(4003).toDF("user_id")
    split_rows = to_sorted_rows(with_split(users_df, 0.8, seed=1))
    is_train = np.array([split == "train" for _, split in split_rows])
    assert (len(is_train), is_train.sum()) == (4003, 3202)
    assert all(0.75 < quarter.mean() < 0.85 for quarter in np.array_split(is_train, 4))
    assert (
        to_sorted_rows(with_split(users_df.repartition(3), 0.8, seed=1)) == split_rows
    )
    assert to_sorted_rows(with_split(users_df, 0.8, seed=2)) != split_rows
    fold_counts_df = with_folds(users_df, 5, seed=1).groupBy("fold").count()
    assert to_sorted_rows(fold_counts_df) == [
        (0, 801),
        (1, 801),
        (2, 801),
        (3, 800),
        (4, 800),
    ]


def test_fit_logistic_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        logistic.fit_logistic(
            make_bit_pattern_examples(spark, range(512)), 9, 3, penalty=0.005
        )


def test_scoring_uses_saved_model_without_retraining(
    spark, odd_tables, settings, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(scoring, "write_scores", interrupt)
        scoring.train_then_score_job(spark, odd_tables, settings)
    monkeypatch.setattr(scoring, "train_and_save", interrupt)
    scores = to_sorted_rows(scoring.train_then_score_job(spark, odd_tables, settings))

    saved_model_settings = replace(
        DEFAULTS, model_dir=f"{settings.output_dir}/train_then_score/model"
    )
    assert_same_rows(
        scores,
        to_sorted_rows(
            scoring.unlabeled_scores(spark, odd_tables, saved_model_settings)
        ),
    )
    expected_sql = with_shared_ctes(
        """
        SELECT DISTINCT user_id, tag_id
        FROM used JOIN vocabulary USING (word) JOIN unlabeled USING (user_id), tag_map"""
    )
    assert [row[:2] for row in scores] == to_sorted_rows(
        run_sql(odd_tables, expected_sql)
    )

"""Tests for the comparison of the classifier, nearest-neighbour voting and tag propagation."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_parts,
    to_sorted_rows,
)
from wordprint.plans.definitions import with_shared_ctes
from wordprint.plans.taggers import compare_taggers_job
from wordprint.sources.outputs import resolve_current_path

ENGAGED_LABELS_SQL = with_shared_ctes("""
    SELECT user_id, tag_id, labels[tag_index + 1] AS label
    FROM label_vectors SEMI JOIN engaged USING (user_id), tag_map
""")


def test_scores_match_dense_reference_without_label_leakage(
    spark, odd_tables, settings, tmp_path
):
    settings = replace(settings, epochs=2)
    result_df = compare_taggers_job(spark, odd_tables, settings)
    assert_matches_sql(
        result_df.select("user_id", "tag_id", "label"), odd_tables, ENGAGED_LABELS_SQL
    )
    result_pdf = result_df.toPandas().sort_values(["user_id", "tag_id"])
    holdout_pdf = result_pdf[result_pdf.hidden]
    train_pdf = result_pdf[~result_pdf.hidden]
    assert holdout_pdf.user_id.nunique() == round(0.2 * result_pdf.user_id.nunique())
    assert train_pdf.filter(like="_score").isna().all(axis=None)

    word_sets = brute_force.read_word_sets(odd_tables)
    user_ids = np.array(list(word_sets))
    similarities = np.array(
        [
            [len(a & b) / len(a | b) for a in word_sets.values()]
            for b in word_sets.values()
        ]
    )
    np.fill_diagonal(similarities, 0)
    is_train, is_holdout = (
        np.isin(user_ids, pdf.user_id) for pdf in (train_pdf, holdout_pdf)
    )
    labels = np.zeros((len(user_ids), result_pdf.tag_id.nunique()))
    labels[is_train] = train_pdf.label.to_numpy().reshape(is_train.sum(), -1)

    def weighted_mean(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        return weights @ values / weights.sum(axis=1, keepdims=True).clip(1e-300)

    ranks = np.argsort(-similarities * is_train, kind="stable").argsort()
    vote_scores = weighted_mean(similarities * is_train * (ranks < 10), labels)
    propagated_scores = labels
    for _ in range(10):
        propagated_scores = np.where(
            is_train[:, None], labels, weighted_mean(similarities, propagated_scores)
        )
    assert holdout_pdf.vote_score.tolist() == pytest.approx(
        vote_scores[is_holdout].ravel()
    )
    assert holdout_pdf.spread_score.tolist() == pytest.approx(
        propagated_scores[is_holdout].ravel()
    )

    _, report_rows = read_csv_parts(
        resolve_current_path(spark, f"{settings.output_dir}/tagger_comparison/report")
    )
    assert [row[0] for row in report_rows] == ["network", "spread", "vote"]
    for method, precision, recall, _ in report_rows:
        is_true_positive = holdout_pdf.label[holdout_pdf[f"{method}_score"] >= 0.4]
        expected = (
            is_true_positive.mean(),
            is_true_positive.sum() / holdout_pdf.label.sum(),
        )
        assert (float(precision), float(recall)) == pytest.approx(expected)

    rows = made_up.make_edge_case_rows()
    holdout_ids = set(holdout_pdf.user_id.tolist())
    rows["user_tags"] = [
        (user, 5 if user in holdout_ids else tag) for user, tag in rows["user_tags"]
    ]
    rerun_df = compare_taggers_job(
        spark, made_up.write_tables(tmp_path, **rows), settings
    )
    assert_same_rows(
        *(
            to_sorted_rows(df.where("tag_id > 5").drop("label"))
            for df in (rerun_df, result_df)
        )
    )


def test_holdout_is_empty_with_too_few_users(spark, tmp_path):
    rows = {
        "user_word_raw": [(1, "a", 5)],
        "user_tags": [(1, 7)],
        "curated_keywords": zip("a"),
    }
    data_dir = made_up.write_tables(
        tmp_path, **rows, **made_up.make_engaged_user_rows([1])
    )
    assert to_sorted_rows(compare_taggers_job(spark, data_dir)) == [
        (1, 7, 1, False, None, None, None)
    ]

"""Tests that models trained on the shared test tables meet minimum quality thresholds."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import roc_auc
from tests.support import to_sorted_rows, run_sql
from wordprint.plans import clustering, scoring
from wordprint.plans.definitions import with_shared_ctes


def test_retrained_model_has_high_auc_on_known_tags_of_unlabeled_users(
    spark, large_tables
):
    scores_pdf = scoring.train_then_score_job(spark, large_tables).toArrow().to_pandas()
    known_tags = set(
        to_sorted_rows(run_sql(large_tables, with_shared_ctes("FROM real_tags")))
    )
    scores_pdf = scores_pdf[scores_pdf.user_id.isin({user for user, _ in known_tags})]
    labels = [pair in known_tags for pair in zip(scores_pdf.user_id, scores_pdf.tag_id)]
    assert roc_auc(labels, scores_pdf.score) > 0.85


@pytest.mark.parametrize(
    "job", [clustering.cluster_concepts, clustering.assign_users_to_clusters]
)
def test_clusters_have_high_modularity(spark, medium_tables, job):
    edges = brute_force.edges(brute_force.read_word_sets(medium_tables))
    users, matrix = brute_force.build_adjacency_matrix(edges, "binary")
    cluster_by_user = dict(
        to_sorted_rows(job(spark, medium_tables).select("user_id", "cluster"))
    )
    assert (
        brute_force.modularity(matrix, [cluster_by_user[user] for user in users]) > 0.4
    )

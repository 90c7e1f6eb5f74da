"""Tests for spectral clustering and community detection against dense single-machine baselines."""

import json
from collections import Counter
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    read_csv_parts,
    to_sorted_rows,
    run_sql,
    create_word_sets_df,
)
from wordprint import Settings
from wordprint.operators import tiles
from wordprint.operators.walks import graph_walk, build_keyword_walk
from wordprint.plans import clustering
from wordprint.plans.definitions import with_shared_ctes
from wordprint.sources.outputs import resolve_current_path
from wordprint.sources.tables import create_small_df


def load_dense_graph(data_dir: str, affinity: str):
    edges = brute_force.edges(brute_force.read_word_sets(data_dir))
    return brute_force.build_adjacency_matrix(edges, affinity)


def assert_numbered_by_first_user(labels, n_groups: int):
    assert list(dict.fromkeys(labels)) == list(range(n_groups))


def assert_good_clusters(rows, users, matrix):
    actual_users, strengths, labels = zip(*rows)
    assert list(actual_users) == users
    assert strengths == pytest.approx(matrix.sum(axis=1))
    assert_numbered_by_first_user(labels, 10)
    _, points = brute_force.compute_spectral_embedding(matrix, 10)
    best_cost = brute_force.best_kmeans_cost(points, 10)
    assert brute_force.kmeans_cost(points, labels) < 1.03 * best_cost


@pytest.fixture
def known_clusters(odd_tables, monkeypatch):
    """Stub spectral clustering with fixed assignments for testing downstream jobs."""

    def cluster_by_user_id(walk, *_):
        return walk.users.selectExpr("user_id", "int(pmod(user_id, 3)) AS cluster")

    monkeypatch.setattr(clustering, "spectral_clusters", cluster_by_user_id)
    users, _ = load_dense_graph(odd_tables, "binary")
    return {
        cluster: [user for user in users if user % 3 == cluster] for cluster in range(3)
    }


@pytest.mark.parametrize("affinity", ["binary", "sim", "dis", "weight"])
def test_tiled_random_walk_step_matches_dense_result(
    spark, odd_tables, monkeypatch, affinity
):
    monkeypatch.setattr(tiles, "MAX_BLOCK_IDS", 16)
    monkeypatch.setattr(tiles, "FAN_IN", 3)
    word_sets_df = create_word_sets_df(spark, brute_force.read_word_sets(odd_tables))
    if affinity == "weight":
        walk = build_keyword_walk(word_sets_df)
    else:
        walk = graph_walk(word_sets_df, affinity)
    users, matrix = load_dense_graph(odd_tables, affinity)
    values = np.random.default_rng(0).normal(size=(len(users), 2))
    values[:20] = 0
    input_df = create_small_df(
        spark, "user_id long, a double, b double", list(zip(users, *values.T))[20:]
    )
    actual_df = walk.step(tiles.Vectors.from_rows(input_df, walk.n_users)).to_rows()
    expected = matrix @ values / matrix.sum(axis=1, keepdims=True)
    assert_same_rows(to_sorted_rows(actual_df), list(zip(users, *expected.T)))


def test_clustering_job_clusters_users_and_writes_csv(spark, medium_tables, settings):
    rows = to_sorted_rows(
        clustering.cluster_engaged_job(spark, medium_tables, settings)
    )
    assert_good_clusters(rows, *load_dense_graph(medium_tables, "binary"))
    header, csv_rows = read_csv_parts(
        resolve_current_path(spark, f"{settings.output_dir}/clustering/clusters")
    )
    assert header == ["Concept", "Class", "UserID"]
    assert sorted(csv_rows) == sorted(
        ["", str(cluster), str(user)] for user, _, cluster in rows
    )


def test_clusters_weighted_by_similarity(spark, odd_tables):
    rows = to_sorted_rows(clustering.similarity_weighted_clusters(spark, odd_tables))
    assert_good_clusters(rows, *load_dense_graph(odd_tables, "sim"))


def test_clusters_weighted_by_shared_keywords(spark, small_tables):
    rows = to_sorted_rows(clustering.shared_keyword_clusters(spark, small_tables))
    assert_good_clusters(rows, *load_dense_graph(small_tables, "weight"))


def test_embedding_contains_orthonormal_eigenvectors(spark, small_tables):
    users, matrix = load_dense_graph(small_tables, "binary")
    rows = to_sorted_rows(clustering.spectral_embedding(spark, small_tables))
    assert [row[:2] for row in rows] == [
        (user, dim) for user in users for dim in range(10)
    ]
    eigenvalues = np.array([row[2] for row in rows[:10]])
    eigenvectors = (
        np.reshape([row[3] for row in rows], (-1, 10))
        * np.sqrt(matrix.sum(axis=1))[:, None]
    )
    assert eigenvalues == pytest.approx(
        brute_force.compute_spectral_embedding(matrix, 10)[0], abs=1e-4
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(10), abs=1e-6)
    residuals = (
        brute_force.normalize_adjacency(matrix) @ eigenvectors
        - eigenvectors * eigenvalues
    )
    assert np.linalg.norm(residuals, axis=0).max() < 0.005


def test_tiny_graph_has_fewer_eigenvalues_and_cannot_be_clustered(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        user_word_raw=[(1, "a", 5), (2, "a", 5), (2, "b", 5), (3, "b", 5), (4, "c", 5)],
        curated_keywords=zip("abc"),
        **made_up.make_engaged_user_rows(range(20)),
    )
    eigenvalues = to_sorted_rows(clustering.spectral_eigenvalues(spark, data_dir))
    assert_same_rows(eigenvalues, [(1, 1.0), (2, 0.0), (3, -1.0)])
    with pytest.raises(
        ValueError, match="At least 10 users must have an edge, but only 3"
    ):
        clustering.cluster_engaged_job(spark, data_dir)


def test_concepts_are_most_frequent_words_per_cluster(
    spark, odd_tables, settings, known_clusters
):
    word_sets, expected = brute_force.read_word_sets(odd_tables), []
    for cluster, members in known_clusters.items():
        word_counts = Counter(word for user in members for word in word_sets[user])
        concept = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:5]
        expected += [(user, cluster, len(members), concept) for user in members]
    assert to_sorted_rows(
        clustering.cluster_concepts(spark, odd_tables, settings)
    ) == sorted(expected)
    _, csv_rows = read_csv_parts(
        resolve_current_path(spark, f"{settings.output_dir}/cluster_concepts/clusters")
    )
    saved_concepts = {int(user): json.loads(concept) for concept, _, user in csv_rows}
    assert saved_concepts == {user: concept for user, _, _, concept in expected}


def test_assigns_unclustered_users_by_highest_mean_overlap(
    spark, odd_tables, known_clusters
):
    word_sets = brute_force.read_word_sets(odd_tables, "keyword_cells")
    expected = []
    for user, words in sorted(word_sets.items()):
        mean_overlaps = [
            Fraction(
                sum(len(words & word_sets[member]) for member in members), len(members)
            )
            for members in known_clusters.values()
        ]
        if user in known_clusters[user % 3]:
            expected.append((user, "clustered", user % 3))
        elif any(mean_overlaps):
            expected.append((user, "assigned", mean_overlaps.index(max(mean_overlaps))))
    assert (
        to_sorted_rows(clustering.assign_users_to_clusters(spark, odd_tables))
        == expected
    )


def test_cluster_profiles(spark, odd_tables, known_clusters):
    users_by_tag_sql = with_shared_ctes("""
        SELECT source, tag_id, list(user_id) FROM (
            SELECT 'given' AS source, * FROM real_tags UNION SELECT 'camp', * FROM camp_members
            UNION SELECT 'predicted', user_id, tag_id FROM scores WHERE score >= 0.4)
        GROUP BY ALL""")
    clustered_users = set().union(*known_clusters.values())
    expected = []
    for source, tag, users in to_sorted_rows(run_sql(odd_tables, users_by_tag_sql)):
        overall_share = len(clustered_users.intersection(users)) / len(clustered_users)
        for cluster, members in known_clusters.items():
            if n_tagged := len(set(users).intersection(members)):
                share = n_tagged / len(members)
                expected.append(
                    (
                        cluster,
                        len(members),
                        source,
                        tag,
                        n_tagged,
                        share,
                        share / overall_share,
                    )
                )
    assert_same_rows(
        to_sorted_rows(clustering.cluster_tag_profile(spark, odd_tables)),
        sorted(expected),
    )


def assert_good_communities(rows, word_sets):
    edges = brute_force.edges(word_sets)
    users, matrix = brute_force.build_adjacency_matrix(edges, "weight")
    actual_users, strengths, labels, modularities = zip(*rows)
    assert (list(actual_users), list(strengths)) == (users, matrix.sum(axis=1).tolist())
    assert_numbered_by_first_user(labels, max(labels) + 1)
    (modularity,) = set(modularities)
    assert modularity == pytest.approx(brute_force.modularity(matrix, labels))
    sequential_labels = brute_force.sequential_louvain(matrix)
    assert modularity > brute_force.modularity(matrix, sequential_labels) - 0.02
    component_by_user = brute_force.components(edges)
    assert (
        len({(label, component_by_user[user]) for user, label in zip(users, labels)})
        == max(labels) + 1
    )


def test_community_quality_matches_sequential_louvain(spark, medium_tables):
    rows = to_sorted_rows(clustering.louvain_communities(spark, medium_tables))
    assert_good_communities(rows, brute_force.read_word_sets(medium_tables))


def test_tracked_cluster_ids_are_stable_when_users_move_join_and_leave(spark, tmp_path):
    june = datetime(2025, 6, 1)
    word_counts = [(user, "abc"[(user - 1) // 4], 5) for user in range(1, 13)]
    word_counts += [
        (0, "c", 5, june),
        (1, "a", -1, june),
        (1, "b", 5, june),
        (12, "c", -5, june),
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        user_word_raw=word_counts,
        curated_keywords=zip("abc"),
        **made_up.make_engaged_user_rows(range(13)),
    )
    assert to_sorted_rows(
        clustering.track_clusters_job(spark, data_dir, Settings(n_clusters=3))
    ) == [
        (0, "new", None, 2),
        (1, "both", 0, 1),
        *((user, "both", (user - 1) // 4, (user - 1) // 4) for user in range(2, 12)),
        (12, "old", 2, None),
    ]


def test_all_methods_agree_on_well_separated_groups(spark, tmp_path):
    word_counts = [
        (user, f"{user // 12}{letter}", 5) for user in range(120) for letter in "abcd"
    ]
    word_counts += [(user, "bridge", 5) for user in range(0, 120, 12)]
    data_dir = made_up.write_tables(
        tmp_path,
        user_word_raw=word_counts,
        curated_keywords={(word,) for _, word, _ in word_counts},
        **made_up.make_engaged_user_rows(range(120)),
    )
    rows = clustering.cluster_method_agreement(spark, data_dir).collect()
    assert len(rows) == 5 * 4 * 10
    assert {(row.n_users, row.overlap, row.adjusted_rand) for row in rows} == {
        (12, 1, 1)
    }

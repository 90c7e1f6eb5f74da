"""Tests that the grouped graph matches brute-force pair enumeration for any word grouping."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.support import assert_same_rows, to_sorted_rows, create_word_sets_df
from wordprint.operators import neighbours
from wordprint.operators.components import connected_components
from wordprint.operators.graph import build_user_graph
from wordprint.operators.pairs import tiled_join
from wordprint.sources.tables import create_small_df


def random_word_sets() -> dict[int, set[str]]:
    """Generate word sets with skewed words, exact and near duplicates, and two isolated users."""
    rng = Random(3)
    words = [f"w{i}" for i in range(40)]
    weights = [1 / (rank + 1) for rank in range(40)]
    word_sets = [
        set(rng.choices(words, weights, k=rng.randint(1, 6))) for _ in range(60)
    ]
    word_sets += [{"w0", "c1", "c2"}] * 14 + [
        {"c1", "c2", "w39"},
        {"c1", "c2", "w0", "w38", "w37"},
    ]
    word_sets += [{"only ours"}] * 9 + [{"alone"}, {"also", "by myself"}]
    return dict(zip(rng.sample(range(-500, 500), len(word_sets)), word_sets))


WORD_SETS = random_word_sets()
EDGES = brute_force.edges(WORD_SETS)
NEIGHBOURS = brute_force.build_neighbour_lists(EDGES)
TAGS = {user: {user % 3, user % 4} for user in WORD_SETS if user % 5 < 2}


@pytest.fixture(
    scope="module", params=[0, 8], ids=["all words common", "some words common"]
)
def graph(request, spark):
    grouped_graph = build_user_graph(
        create_word_sets_df(spark, WORD_SETS),
        common_users=request.param,
        common_share=0,
    )
    assert grouped_graph.n_groups
    return grouped_graph.stored()


@pytest.fixture(scope="module")
def user_tags(spark):
    rows = [(user, tag) for user, tags in TAGS.items() for tag in tags]
    return create_small_df(spark, "user_id long, tag_id long", rows)


def test_edges(graph):
    assert to_sorted_rows(graph.edges()) == EDGES


def test_neighbour_totals(graph):
    expected = [
        (
            user,
            len(adjacent),
            sum(weight for _, weight, _ in adjacent),
            sum(sim for _, _, sim in adjacent),
        )
        for user, adjacent in NEIGHBOURS.items()
    ]
    assert_same_rows(to_sorted_rows(graph.neighbour_totals()), expected)


def test_pruned_edges_and_connected_components(graph):
    assert dict(to_sorted_rows(graph.similarity_counts())) == Counter(
        edge[3] for edge in EDGES
    )
    cutoff = sorted((edge[3] for edge in EDGES), reverse=True)[len(EDGES) // 5]
    expected_edges = [edge for edge in EDGES if edge[3] >= cutoff]
    pruned_graph = graph.pruned(0.2)
    assert to_sorted_rows(pruned_graph.edges()) == expected_edges
    assert dict(
        to_sorted_rows(connected_components(pruned_graph.skeleton()))
    ) == brute_force.components(expected_edges)


def test_nearest_neighbours(graph):
    expected = [
        (user, rank, *neighbour)
        for user, adjacent in NEIGHBOURS.items()
        for rank, neighbour in enumerate(adjacent[:4], start=1)
    ]
    assert to_sorted_rows(neighbours.nearest_neighbours(graph, 4)) == expected


def test_tag_votes(graph, user_tags):
    expected = []
    for user in sorted(NEIGHBOURS.keys() - TAGS.keys()):
        voters = [
            (TAGS[other], sim) for other, _, sim in NEIGHBOURS[user] if other in TAGS
        ][:3]
        for tag in range(4):
            if votes := [sim for tags, sim in voters if tag in tags]:
                expected.append(
                    (user, tag, len(votes), sum(votes) / sum(s for _, s in voters))
                )
    assert_same_rows(
        to_sorted_rows(neighbours.vote_tags(graph, user_tags, 3)), expected
    )


def test_bipartite_graph_contains_only_cross_edges(spark, user_tags):
    bipartite_graph = build_user_graph(
        create_word_sets_df(spark, WORD_SETS), across=user_tags
    )
    assert to_sorted_rows(bipartite_graph.edges()) == [
        edge for edge in EDGES if len(TAGS.keys() & edge[:2]) == 1
    ]


def test_tag_propagation(spark, user_tags):
    users, matrix = brute_force.build_adjacency_matrix(EDGES, "sim")
    scores = seed_labels = np.array(
        [[tag in TAGS.get(user, ()) for tag in range(4)] for user in users]
    )
    for _ in range(2):
        neighbour_means = matrix @ scores / matrix.sum(axis=1, keepdims=True)
        scores = np.where(
            seed_labels.any(axis=1, keepdims=True), seed_labels, neighbour_means
        )
    expected = [
        (users[row], tag, scores[row, tag])
        for row, tag in np.argwhere(scores)
        if not seed_labels[row].any()
    ]
    propagated_df = neighbours.propagate_tags(
        create_word_sets_df(spark, WORD_SETS), user_tags, 2
    )
    assert_same_rows(to_sorted_rows(propagated_df), expected)


def test_tag_cohesion(graph, user_tags):
    expected = []
    for tag in range(4):
        members = {user for user in NEIGHBOURS if tag in TAGS.get(user, ())}
        internal_sims = [sim for a, b, _, sim in EDGES if {a, b} <= members]
        n_cut_edges = sum((a in members) != (b in members) for a, b, _, _ in EDGES)
        conductance = n_cut_edges / (2 * len(internal_sims) + n_cut_edges)
        expected.append(
            (
                tag,
                len(members),
                len(internal_sims),
                n_cut_edges,
                conductance,
                np.mean(internal_sims),
            )
        )
    assert_same_rows(
        to_sorted_rows(neighbours.compute_tag_cohesion(graph, user_tags)), expected
    )


def test_common_word_and_duplicate_sets_do_not_materialize_pairs(spark):
    word_sets = {
        user: {"all", "copied" if user < 2000 else f"pair{user // 2}"}
        for user in range(6000)
    }
    graph = build_user_graph(create_word_sets_df(spark, word_sets))
    assert (graph.links.count(), graph.group_links.count()) == (2000, 3)
    assert to_sorted_rows(graph.neighbour_totals().groupBy("degree").count()) == [
        (5999, 6000)
    ]


def test_tiled_join_balances_hot_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("if(id < 2000, -1, id DIV 2) AS key", "id")
    pairs_df = tiled_join(
        skewed_df.toDF("key", "a"), skewed_df.toDF("key", "b"), "key", tile_rows=100
    )
    partition_sizes = dict(
        to_sorted_rows(pairs_df.groupBy(spark_partition_id()).count())
    )
    assert (
        sum(partition_sizes.values())
        == pairs_df.distinct().count()
        == 2000**2 + 500 * 4
    )
    assert len(partition_sizes) >= min(8, spark.sparkContext.defaultParallelism)
    assert max(partition_sizes.values()) < 2.5 * sum(partition_sizes.values()) / len(
        partition_sizes
    )


def test_connected_components_merge_long_paths_across_chunks(spark):
    rng = Random(0)
    nodes = rng.sample(range(-1000, 1000), 120)
    edges = [(nodes[i], nodes[i + 1]) for i in range(119) if i != 90]
    edges_df = create_small_df(
        spark, "src long, dst long", rng.sample(edges, len(edges))
    )
    components_df = connected_components(edges_df, chunk_edges=40)
    assert to_sorted_rows(components_df) == sorted(
        brute_force.components(edges).items()
    )

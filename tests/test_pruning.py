"""Tests that pruning with an estimated lower bound is exact and generates pairs only once."""

from dataclasses import replace
from random import Random

import pytest

from tests import brute_force
from tests.support import to_sorted_rows, create_word_sets_df
from wordprint.operators import pruning
from wordprint.operators.graph import build_user_graph


def random_word_sets(n_users: int) -> dict[int, set[str]]:
    rng = Random(5)
    words, weights = zip(*((f"w{rank}", 1 / rank) for rank in range(1, 200)))
    sizes = (rng.randint(1, 14) for _ in range(n_users))
    return {
        user: set(rng.choices(words, weights, k=size))
        for user, size in enumerate(sizes)
    }


WORD_SETS = random_word_sets(400)
EDGES = brute_force.edges(WORD_SETS)
SIMILARITY_CUTOFF = sorted((edge[3] for edge in EDGES), reverse=True)[len(EDGES) // 5]
RETAINED_EDGES = [edge for edge in EDGES if edge[3] >= SIMILARITY_CUTOFF]


@pytest.mark.parametrize(
    ("floor", "n_matches"), [(SIMILARITY_CUTOFF, 1), (SIMILARITY_CUTOFF + 1e-9, 2)]
)
def test_second_pass_runs_only_if_lower_bound_exceeds_cutoff(spark, floor, n_matches):
    graph = build_user_graph(
        create_word_sets_df(spark, WORD_SETS), common_users=100
    ).stored()
    assert graph.n_groups
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_graph = replace(
        graph, links=graph.links.mapInArrow(count_rows, graph.links.schema)
    )
    assert (
        to_sorted_rows(
            pruning.prune_with_lower_bound(instrumented_graph, 0.2, floor).edges()
        )
        == RETAINED_EDGES
    )
    assert rows_read.value == n_matches * graph.links.count()


def test_sampling_avoids_materializing_most_pruned_edges(spark):
    graph = pruning.pruned_graph(
        create_word_sets_df(spark, WORD_SETS), 0.2, seed=0, sample_users=200
    )
    assert to_sorted_rows(graph.edges()) == RETAINED_EDGES
    assert spark.read.parquet(*graph.links.inputFiles()).count() < 0.4 * len(EDGES)


def test_prunes_graph_with_only_grouped_edges(spark):
    word_sets = {user: {"all", f"one of {user % 2}"} for user in range(6)}
    graph = build_user_graph(
        create_word_sets_df(spark, word_sets), common_users=0, common_share=0
    )
    expected = [edge for edge in brute_force.edges(word_sets) if edge[3] == 1]
    assert (
        to_sorted_rows(pruning.prune_with_lower_bound(graph, 0.2, 0.5).edges())
        == expected
    )

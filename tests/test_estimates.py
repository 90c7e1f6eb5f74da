"""Tests that the approximate jobs stay close to the exact results."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import to_sorted_rows, create_word_sets_df
from wordprint import DEFAULTS
from wordprint.operators import neighbour_search
from wordprint.operators.estimates import estimate_cuts, estimate_degrees
from wordprint.operators.neighbour_search import search_neighbours
from wordprint.plans import graph


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_cutoffs_match_percentiles(cutoffs, edges, tolerance: float):
    sims = np.array([edge[3] for edge in edges])
    assert [percent for percent, _ in cutoffs] == [5, 10, 20, 50]
    for percent, cutoff in cutoffs:
        assert cutoff in sims
        assert (
            100 * (sims > cutoff).mean() - tolerance
            <= percent
            <= 100 * (sims >= cutoff).mean() + tolerance
        )


def test_approx_similar_pairs_have_high_recall_and_no_false_positives(spark, tables):
    word_sets = brute_force.read_word_sets(tables, "keyword_cells")
    eligible_sets = {
        user: words for user, words in word_sets.items() if len(words) >= 5
    }
    exact_pairs = {
        (a, b, sim) for a, b, _, sim in brute_force.edges(eligible_sets) if sim >= 0.7
    }
    approx_pairs = to_sorted_rows(graph.approx_similar_pairs(spark, tables))
    assert len(set(approx_pairs)) == len(approx_pairs) >= 0.99 * len(exact_pairs) > 0
    assert (
        {pair for pair in exact_pairs if pair[2] == 1}
        <= set(approx_pairs)
        <= exact_pairs
    )


def test_approx_neighbour_similarity_is_close_to_exact(spark, tables):
    exact = brute_force.build_neighbour_lists(
        brute_force.edges(brute_force.read_word_sets(tables))
    )
    actual = to_sorted_rows(graph.approx_nearest_users(spark, tables))
    actual_pairs = {(user, other) for user, _, other, _ in actual}
    matched = {
        user: [n for n in neighbours if (user, n[0]) in actual_pairs]
        for user, neighbours in exact.items()
    }
    assert actual == [
        (user, rank, other, sim)
        for user, neighbours in matched.items()
        for rank, (other, _, sim) in enumerate(neighbours[:10], start=1)
    ]
    exact_sim_sum = sum(
        sim for neighbours in exact.values() for _, _, sim in neighbours[:10]
    )
    assert sum(row[3] for row in actual) > 0.97 * exact_sim_sum


@pytest.mark.parametrize(("fewest", "most", "n_words"), [(3, 30, 60), (1, 40, 400)])
def test_neighbour_search_is_accurate_for_large_word_sets(spark, fewest, most, n_words):
    rng = np.random.default_rng(0)
    sizes = rng.integers(fewest, most, 1500, endpoint=True)
    user_word_matrix = rng.random((1500, n_words)).argsort() < sizes[:, None]
    word_sets = {
        user: set(map(str, np.flatnonzero(row)))
        for user, row in enumerate(user_word_matrix)
    }
    overlaps = user_word_matrix.astype(float) @ user_word_matrix.T
    exact_sim_sum = np.sort(overlaps / (sizes + sizes[:, None] - overlaps))[
        :, -11:-1
    ].sum()
    actual = to_sorted_rows(
        search_neighbours(
            create_word_sets_df(spark, word_sets), 10, DEFAULTS.neighbour_recall, 0
        )
    )
    assert sum(row[3] for row in actual) > 0.93 * exact_sim_sum


def test_neighbour_search_expands_until_target_recall_on_random_data(spark, caplog):
    rng, n_users = np.random.default_rng(0), 10_000
    sizes = rng.integers(20, 40, n_users, endpoint=True)
    user_word_matrix = (rng.random((n_users, 400)).argsort() < sizes[:, None]).astype(
        np.float32
    )
    exact_sim_sum = 0.0
    for batch in np.array_split(np.arange(n_users), 100):
        overlaps = user_word_matrix[batch] @ user_word_matrix.T
        exact_sim_sum += np.sort(overlaps / (sizes + sizes[batch, None] - overlaps))[
            :, -11:-1
        ].sum()
    word_sets = {
        user: set(map(str, np.flatnonzero(row)))
        for user, row in enumerate(user_word_matrix)
    }
    with caplog.at_level("INFO", neighbour_search.log.name):
        neighbours_df = search_neighbours(
            create_word_sets_df(spark, word_sets), 10, 0.9, seed=0
        )
    recalls, n_compared = zip(*(record.args for record in caplog.records))
    assert (
        recalls[0]
        < 0.9
        <= recalls[-1]
        <= neighbours_df.groupBy().sum("sim").first()[0] / exact_sim_sum
    )
    assert n_compared[-1] < n_users / 4


def test_cutoffs_are_exact_without_sampling(spark, odd_tables):
    edges = brute_force.edges(brute_force.read_word_sets(odd_tables))
    assert_cutoffs_match_percentiles(
        to_sorted_rows(graph.approx_prune_cut(spark, odd_tables)), edges, 1e-6
    )


def test_sampled_cutoffs_are_within_one_percentage_point(spark, large_tables):
    word_sets = brute_force.read_word_sets(large_tables)
    cutoffs_df = estimate_cuts(
        create_word_sets_df(spark, word_sets),
        graph.KEEP_PERCENTS,
        seed=0,
        n_matches=40_000,
    )
    assert_cutoffs_match_percentiles(
        to_sorted_rows(cutoffs_df), brute_force.edges(word_sets), 1
    )


def test_degree_estimates(spark, tables):
    word_sets = brute_force.read_word_sets(tables)
    exact = brute_force.build_neighbour_lists(brute_force.edges(word_sets))
    assert to_sorted_rows(graph.approx_graph_degrees(spark, tables)) == [
        (user, len(word_sets[user]), pytest.approx(len(exact.get(user, ())), rel=0.05))
        for user in sorted(word_sets)
    ]


def test_degree_estimates_count_distinct_neighbours_in_large_clique(spark):
    word_sets = {user: {"a", "b"} if user % 2 else {"a"} for user in range(20_000)}
    estimates = to_sorted_rows(estimate_degrees(create_word_sets_df(spark, word_sets)))
    assert [row[2] for row in estimates] == pytest.approx([19_999] * 20_000, rel=0.05)

"""Tests against hand-computed results for a small set of users."""

import pytest
from pyspark.sql.functions import col, lit

from tests import made_up
from tests.support import assert_same_rows, to_sorted_rows
from wordprint.functions.expressions import normalize_word, round_to_hundredths
from wordprint.plans import cohorts, examples, graph, scoring
from wordprint.sources.tables import create_small_df

A = 7000000
B = 8000000
C = 10010000
D = 10020000
MARK = made_up.UNLABELED_TAG
WORD_COUNTS = {
    1: [("alpha", 3), ("alpha", 2), ("beta", 7), ("noise", 9)],
    2: [("alpha", 6), ("beta", 5), ("gamma", 8)],
    3: [("gamma", 4)],
    4: [("beta", 5), ("gamma", None)],
    5: [("beta", 6), ("gamma", 5)],
    6: [("delta", 9)],
    7: [("alpha", 5)],
}
TAGS = {1: [A, C], 2: [B, B], 3: [D], 4: [MARK], 5: [MARK, A], 6: [MARK], 7: [None]}
COMMUNITY_A_SCORES = {1: 0.21, 2: 0.5, 3: 0.9, 5: 0.25, 7: 0.2, 8: 0.9}
COMMUNITY_B_SCORES = {2: 0.5, 4: 0.31, 6: 0.6, 7: 0.3}
ACTIVITY = [(3, 5), (10, 10), (2, 9), (4, 6), (3, 7), (8, 8), (9, 9), (5, 4)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("example"),
        user_word_raw=[
            (user, *word_count)
            for user in WORD_COUNTS
            for word_count in WORD_COUNTS[user]
        ],
        user_tags=[(user, tag) for user in TAGS for tag in TAGS[user]],
        user_degrees=[(user, *levels) for user, levels in enumerate(ACTIVITY, start=1)],
        user_memberships=[
            (user, tag, scores[user])
            for tag, scores in ((A, COMMUNITY_A_SCORES), (B, COMMUNITY_B_SCORES))
            for user in scores
        ],
        curated_keywords=zip(["alpha", "beta", "gamma", "delta", "omega"]),
        **made_up.make_model_rows(["gamma", "alpha", "beta"]),
    )


def test_min_count_applies_to_totals_without_tag_join_fanout(spark, tables):
    matrix = to_sorted_rows(examples.feature_pivot(spark, tables))
    assert matrix == [(1, [5, 7, 0]), (2, [6, 5, 8]), (5, [0, 6, 5])]


def test_tag_map_indexes_training_tags_in_numeric_order(spark, tables):
    assert to_sorted_rows(examples.fit_tag_map(spark, tables)) == [
        (A, 0, 2),
        (B, 1, 1),
        (C, 2, 1),
    ]


def test_duplicate_tags_produce_one_label(spark, tables):
    assert to_sorted_rows(examples.multi_hot_labels(spark, tables))[1] == (
        2,
        [0, 2, 0],
        [0, 1, 0],
    )


def test_scoring_features_match_model_vocabulary(spark, tables):
    features = to_sorted_rows(scoring.build_dense_scoring_features(spark, tables))
    assert features == [(4, [0, 5, 0]), (5, [0, 6, 5])]


def test_activity_thresholds_are_inclusive_and_membership_thresholds_exclusive(
    spark, tables
):
    assert to_sorted_rows(cohorts.engaged_cohort(spark, tables)) == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_pruning_keeps_ties_at_cutoff(spark, tables):
    assert_same_rows(
        to_sorted_rows(graph.prune_edges(spark, tables)), [(1, 2, 2 / 3), (2, 5, 2 / 3)]
    )


def test_ratios_are_rounded_half_to_even(spark):
    ratios = {1 / 8: 0.12, 3 / 8: 0.38, 23 / 40: 0.58, 109 / 200: 0.54, 2 / 3: 0.67}
    rounded = (
        spark.range(1)
        .select(*(round_to_hundredths(lit(ratio)) for ratio in ratios))
        .first()
    )
    assert list(rounded) == list(ratios.values())


def test_normalize_word_ignores_locale_and_keeps_leading_spaces(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    words_df = create_small_df(spark, "word string", zip(["TITLÉ  ", " A\t"]))
    normalized_df = words_df.select(normalize_word(col("word")))
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert to_sorted_rows(normalized_df) == [(" a\t",), ("titlé",)]
    finally:
        locale.setDefault(original_locale)

"""Tests for the reports against hand-computed results for a small network."""

from datetime import datetime
from math import exp

import pytest

from tests import made_up
from tests.support import assert_same_rows, to_sorted_rows
from wordprint.plans import cohorts, graph, keywords, quality, scoring

A, B = made_up.COMMUNITY_IDS
WORD_COUNTS = {
    1: {"a": 5, "b": 6, "x": 5},
    2: {"a": 7, "x": 5},
    3: {"a": 2, "b": 5},
    4: {"a": 8, "b": 5},
    5: {"x": 5},
    None: {"a": -1},
}


def score(logit: float) -> float:
    return 1 / (1 + exp(-logit))


# The model's logits are a - b for tag A and b - a - 1 for tag B. For users 1 to 4 that gives
# (-1, 0), (7, -8), (-5, 4) and (3, -4).
EXPECTED = {
    cohorts.source_audit: [
        ("user_degrees", 4, 0, 0, 0, 4, 1),
        ("user_memberships", 4, 0, 0, 0, 4, 1),
        ("user_tags", 7, 0, 1, 0, 6, 1),
        ("user_word_raw", 11, 1, 0, 1, 5, 0),
    ],
    cohorts.cohort_funnel: [
        ("engaged", 4, 3, 3, 3, 3),
        ("labeled", 4, 4, 3, 3, 3),
        ("unlabeled", 2, 1, 1, 1, 1),
    ],
    keywords.keyword_drift: [
        ("a", 2, 1, 2 / 3, 1.0, 1.5),
        ("b", 2, 1, 2 / 3, 1.0, 1.5),
    ],
    keywords.tag_top_keywords: [
        (A, 1, "a", 2, 1.0, 2 / 3),
        (A, 2, "b", 1, 0.5, 2 / 3),
        (B, 1, "b", 1, 1.0, 2 / 3),
    ],
    keywords.keyword_candidates: [(A, 1, "x", 3, 1.0)],
    scoring.keyword_contributions: [(4, A, 1, "a", 8.0), (4, A, 2, "b", -5.0)],
    quality.per_tag_quality: [(A, 2, 1, 1, 1.0, 0.5, 1.0), (B, 1, 2, 1, 0.5, 1.0, 1.0)],
    quality.threshold_sweep: [
        *((percent, 3, 4, 3, 0.75, 1.0, 6 / 7) for percent in range(5, 30, 5)),
        *((percent, 3, 3, 2, 2 / 3, 2 / 3, 2 / 3) for percent in range(30, 55, 5)),
        *((percent, 3, 2, 2, 1.0, 2 / 3, 0.8) for percent in range(55, 100, 5)),
    ],
    quality.score_calibration: [
        (A, 0, 1, score(-5), 0.0),
        (A, 2, 1, score(-1), 1.0),
        (A, 9, 1, score(7), 1.0),
        (B, 0, 1, score(-8), 0.0),
        (B, 5, 1, 0.5, 0.0),
        (B, 9, 1, score(4), 1.0),
    ],
    graph.rare_keyword_graph: [(1, 2, 1, 0.5), (1, 3, 1, 0.5)],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    unlabeled_tag_rows = [(4, made_up.UNLABELED_TAG), (6, made_up.UNLABELED_TAG)]
    return made_up.write_tables(
        tmp_path_factory.mktemp("by_hand"),
        user_word_raw=[
            (user, word, count, datetime(2025, 1, 1))
            for user, counts in WORD_COUNTS.items()
            for word, count in counts.items()
        ],
        user_tags=[(1, A), (2, A), (5, A), (3, B), (3, B), *unlabeled_tag_rows],
        curated_keywords=zip("ab"),
        model_keywords=zip("ab"),
        model_tags=[(0, A), (1, B)],
        model_weights=[
            (1, 0, "sigmoid", 0.0, [1.0, -1.0]),
            (1, 1, "sigmoid", -1.0, [-1.0, 1.0]),
        ],
        **made_up.make_engaged_user_rows([1, 2, 3, 7]),
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, tables, job):
    assert_same_rows(to_sorted_rows(job(spark, tables)), EXPECTED[job])

"""Tests that tag validity intervals match rescoring each user from scratch for every month."""

from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

import numpy as np
import pytest

from tests.support import assert_same_rows, to_sorted_rows, run_sql
from wordprint import DEFAULTS
from wordprint.plans.scoring import tag_history_job


def brute_force_validity_intervals(data_dir: str) -> list[tuple]:
    def read_rows(table: str, columns: str) -> list[tuple]:
        return to_sorted_rows(run_sql(data_dir, f"SELECT {columns} FROM {table}"))

    word_to_index = {
        word: i for i, (word,) in enumerate(read_rows("model_keywords", "word"))
    }
    tags = [tag for _, tag in read_rows("model_tags", "tag_index, tag_id")]
    weight_rows = read_rows("model_weights", "layer, unit, bias, weights")
    layers = [
        [*map(np.array, zip(*rows))][2:]
        for _, rows in groupby(weight_rows, lambda row: row[0])
    ]
    user_tags = read_rows("user_tags", "user_id, tag_id")
    unlabeled_users = {
        user for user, tag in user_tags if tag == DEFAULTS.unlabeled_tag
    } - {None}

    counts_by_user, months = defaultdict(list), set()
    raw_rows = read_rows("user_word_raw", "user_id, word, message_count, counted_at")
    for user, word, count, counted_at in raw_rows:
        month = counted_at.date().replace(day=1) if counted_at else date.min
        months.add(month)
        if user in unlabeled_users and word in word_to_index and count is not None:
            counts_by_user[user].append((month, word_to_index[word], count))
    months = sorted(months - {date.min})

    def score_user(user: int, as_of_month: date) -> np.ndarray:
        totals = Counter()
        values = np.zeros(len(word_to_index))
        for month, word_index, count in counts_by_user[user]:
            totals[word_index] += count * (month <= as_of_month)
        for word_index, total in totals.items():
            values[word_index] = total * (total >= DEFAULTS.min_count)
        if not values.any():
            return np.zeros(len(tags))
        for biases, weights in layers:
            values = weights @ np.maximum(values, 0) + biases
        return np.exp(-np.logaddexp(0, -values))

    intervals = []
    for user in counts_by_user:
        for tag, monthly_scores in zip(
            tags, np.transpose([score_user(user, month) for month in months])
        ):
            has_tag = monthly_scores >= DEFAULTS.label_threshold
            boundaries = np.flatnonzero(np.diff(has_tag, prepend=False, append=False))
            for start, stop in boundaries.reshape(-1, 2):
                peak_score = float(monthly_scores[start:stop].max())
                intervals.append(
                    (user, tag, months[start], [*months, None][stop], peak_score)
                )
    return sorted(intervals)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_validity_intervals_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force_validity_intervals(data_dir)
    assert expected
    assert_same_rows(to_sorted_rows(tag_history_job(spark, data_dir)), expected)

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_columns_match_sql,
    create_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from wordprint.llm import substring_dedup
from wordprint.llm.print_exchange import REQUEST_SCHEMA, PacketLayout, Route
from wordprint.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from wordprint.llm.substring_dedup import remove_repeated_passages


def sliding_windows(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return ``(doc_id, remaining_words, n_words, n_removed, longest_repeat)`` for each row."""
    rows = [(doc_id, split_words(text)) for doc_id, text in rows]
    results = []
    for row_index, (doc_id, words) in enumerate(rows):
        other_rows = [
            row
            for row in rows[:row_index] + rows[row_index + 1 :]
            if None not in (doc_id, row[0])
        ]
        earlier_windows = {
            window
            for other_id, other_words in other_rows
            if other_id < doc_id
            for window in sliding_windows(other_words, length)
        }
        duplicate_starts = (
            start
            for start, window in enumerate(sliding_windows(words, length))
            if window in earlier_windows
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        longest_repeat, window_size = 0, length
        while any(
            {*sliding_windows(words, window_size)}
            & {*sliding_windows(other_words, window_size)}
            for _, other_words in other_rows
        ):
            longest_repeat, window_size = window_size, 2 * window_size
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_positions),
                longest_repeat,
            )
        )
    return results


@pytest.mark.parametrize(
    ("length", "alphabet", "fan_out"), [(13, "ab", 2), (3, "abcdefgh", 256)]
)
def test_matches_brute_force_across_many_blocks(spark, length, alphabet, fan_out):
    rng = Random(length)

    def make_random_text() -> str:
        words = rng.choices(alphabet, k=rng.randint(0, 90))
        return "".join(rng.choice([" ", " ", "\n", "\t \r"]) + word for word in words)

    rows = [(rng.randint(-20, 40), make_random_text()) for _ in range(60)]
    rows += [
        (None, rows[0][1]),
        rows[1],
        (2**62, rows[2][1]),
        (3, None),
        (4, ""),
        (5, "a\xa0b"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "row runs block removed"
    )
    cleaned_rows = remove_repeated_passages(
        documents_df, length, None, 500, fan_out
    ).collect()
    actual = [
        (row[0], tuple(split_words(row.text)), *row[2:4], row.longest_repeat)
        for row in cleaned_rows
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, length))


@pytest.mark.parametrize("n_blocks", [20, 200, 2000])
def test_packet_count_scales_linearly_with_block_count(n_blocks):
    route = Route.to(n_blocks, max_fan_out=8, n_tasks=1, print_type=np.uint64)
    fingerprints = np.random.default_rng(0).integers(2**63, size=500, dtype=np.uint64)
    packets = pa.concat_tables(
        PacketLayout(block, fingerprints, route).questions(fingerprints, None)
        for block in range(n_blocks)
    )
    assert route.n_buckets >= n_blocks and len(packets) <= 8 * n_blocks
    assert np.bincount(packets["bucket"]).max() <= 8


def test_fingerprint_collision_at_relay_does_not_hide_duplicate(spark):
    # Blocks 0 and 2 share a relay and their short fingerprints collide, but only block 1 duplicates block 2's window.
    route = Route.to(4, max_fan_out=2, n_tasks=2, print_type=np.uint32)
    layouts = [
        PacketLayout(block, np.array([routing_key]), route)
        for block, routing_key in enumerate([0, 2, 2])
    ]
    packets = pa.concat_tables(
        layout.questions(np.array([7]), None) for layout in layouts
    )
    responses_df = route.answers(spark.createDataFrame(packets, REQUEST_SCHEMA)).agg(
        {"elsewhere": "max"}
    )
    assert [flags != b"\0" for _, flags in sorted(responses_df.collect())] == [
        False,
        True,
        True,
    ]


def test_level_adds_no_shuffles_beyond_routing(spark, monkeypatch):
    plans, original_store = [], substring_dedup.store

    def capture_plan_and_store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df)

    monkeypatch.setattr(substring_dedup, "store", capture_plan_and_store)
    monkeypatch.setattr(substring_dedup, "TASK_BYTES", 20_000)
    rows = [(doc_id, " ".join(prose(doc_id % 2, 20))) for doc_id in range(6)]
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows), 4, 4, block_bytes=500
    )
    assert [row.n_removed for row in sorted(cleaned_df.collect())] == [
        0,
        0,
        20,
        20,
        20,
        20,
    ]
    assert (
        "FlatMapCoGroupsInArrow" in plans[-1] and "ENSURE_REQUIREMENTS" not in plans[-1]
    )


def test_keeps_shared_passage_only_in_first_document(spark):
    passage = " ".join(prose(1, 13))
    short_passage = " ".join(prose(2, 12))
    rows = [
        (doc_id, f" a{doc_id}\n{passage}\n\nb{doc_id} {short_passage}")
        for doc_id in range(1, 400)
    ]
    rows += [(0, " ".join([*prose(3, 200_000), passage, passage]))]
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows), max_words=13, block_bytes=50_000
    )
    first_row, *other_rows = sorted(cleaned_df.collect())
    assert (first_row.text, first_row.n_words, first_row.n_removed) == (
        rows[-1][1],
        200_026,
        0,
    )
    assert len(other_rows) == 399
    for row in other_rows:
        assert row.text == f" a{row.doc_id}\nb{row.doc_id} {short_passage}"
        assert (row.removed, row.longest_repeat) == ([(1, 13)], 13)


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    cleaned_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert sorted(map(tuple, cleaned_df.collect())) == [
        (*row, 2, 0, [], 0) for row in rows
    ]


def test_query_matches_sql(spark, small_tables):
    result_df = repeated_passages(spark, small_tables)
    assert_columns_match_sql(result_df, small_tables, REPEATED_PASSAGES_SQL)
    assert not result_df.filter("n_removed > 0").isEmpty()

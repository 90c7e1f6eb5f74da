"""Tests for replaying a stream's source after its reference data or settings change.

Readers must never see an inconsistent result.
"""

from dataclasses import replace
from pathlib import Path

import pytest

from tests import made_up
from tests.support import assert_matches_sql
from wordprint.plans import scoring
from wordprint.sources.outputs import read_pointer
from wordprint.sources.snapshots import SourcesChangedError
from wordprint.sources.tables import get_table_path
from wordprint.streaming import jobs as streams
from wordprint.streaming.generations import open_generation


def write_stream_file(data_dir: str, name: str, base_count: int) -> None:
    rows = [
        (user, "abcd"[user % modulus], base_count + user)
        for user in range(9)
        for modulus in (3, 4)
    ]
    path = Path(get_table_path(data_dir, "user_word_raw"), f"{name}.parquet")
    made_up.write_file(path, "user_word_raw", rows)


def overwrite_tables(data_dir: str, **rows) -> None:
    made_up.write_tables(data_dir, **dict.fromkeys(made_up.TABLE_SCHEMAS) | rows)


def make_unlabeled_tag_rows(user_ids) -> list[tuple]:
    return [(user_id, made_up.UNLABELED_TAG) for user_id in user_ids]


@pytest.fixture
def data_dir(tmp_path) -> str:
    tables = {
        "user_word_raw": None,
        "user_tags": make_unlabeled_tag_rows(range(4)),
        "curated_keywords": zip("ab"),
    }
    tables_dir = made_up.write_tables(
        tmp_path / "tables", **tables, **made_up.make_model_rows("ab")
    )
    write_stream_file(tables_dir, "first", 3)
    return tables_dir


def test_replayed_scores_match_batch_scores_and_keep_updating(
    spark, data_dir, settings
):
    settings = replace(settings, stream_batches=1)
    streams.stream_user_scores(spark, data_dir, settings)
    overwrite_tables(
        data_dir,
        user_tags=make_unlabeled_tag_rows(range(2, 9)),
        **made_up.make_model_rows("bcd"),
    )
    scores_df = streams.stream_user_scores(
        spark, data_dir, replace(settings, replay_streams=True)
    )
    assert_matches_sql(scores_df, data_dir, scoring.UNLABELED_SCORES_SQL)
    write_stream_file(data_dir, "corrections", -6)
    scores_df = streams.stream_user_scores(spark, data_dir, settings)
    assert_matches_sql(scores_df, data_dir, scoring.UNLABELED_SCORES_SQL)


@pytest.mark.parametrize("during_replay", [False, True])
def test_replay_fails_if_source_file_was_overwritten(
    spark, data_dir, tmp_path, during_replay
):
    job_dir = str(tmp_path / "job")
    source_paths = {"counts": get_table_path(data_dir, "user_word_raw")}
    with open_generation(
        spark, job_dir, source_paths, True, min_count=5
    ) as first_generation:
        pass
    if not during_replay:
        write_stream_file(data_dir, "first", 100)
    with pytest.raises(SourcesChangedError, match="first.parquet"):
        with open_generation(spark, job_dir, source_paths, True, min_count=3):
            assert during_replay
            write_stream_file(data_dir, "first", 100)
    assert Path(read_pointer(spark, job_dir)) == Path(first_generation.folder)
    if not during_replay:
        with open_generation(
            spark, job_dir, source_paths, False, min_count=5
        ) as reopened_generation:
            assert reopened_generation == first_generation

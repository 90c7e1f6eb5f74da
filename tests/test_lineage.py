"""Tests that persisted results never mix models, vocabularies, cohorts or source snapshots."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests import made_up
from tests.support import (
    SimulatedCrash,
    read_csv_parts,
    interrupt,
    to_sorted_rows,
    run_sql,
)
from wordprint.plans import clustering, examples, refresh
from wordprint.sources import files
from wordprint.sources.outputs import resolve_current_path
from wordprint.sources.snapshots import SourcesChangedError
from wordprint.sources.tables import get_table_path
from wordprint.streaming import jobs as streams

JUNE = datetime(2025, 6, 2)
WORD_COUNTS = [
    *((user, "abcd"[user % 4], 5 + user) for user in range(12)),
    *(
        (user, "abcd"[user % 3], 3, counted_at)
        for user in range(12)
        for counted_at in (None, JUNE)
    ),
]
TOPIC_TAG_ROWS = [(user, made_up.TOPIC_TAGS[user % 3]) for user in range(4, 12)]


def make_tag_rows(unlabeled_users) -> list[tuple]:
    return [
        *TOPIC_TAG_ROWS,
        *((user, made_up.UNLABELED_TAG) for user in unlabeled_users),
    ]


def overwrite_tables(data_dir: str, **rows) -> None:
    made_up.write_tables(data_dir, **dict.fromkeys(made_up.TABLE_SCHEMAS) | rows)


def listing(directory: str) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("*")}


@pytest.fixture
def data_dir(tmp_path) -> str:
    return made_up.write_tables(
        tmp_path / "my tables",
        user_word_raw=WORD_COUNTS,
        user_tags=make_tag_rows(range(6)),
        curated_keywords=zip("bcd"),
        **made_up.make_engaged_user_rows(range(8)),
        **made_up.make_model_rows("abc"),
    )


def test_stream_restart_rejects_changed_cohort_model_or_min_count(
    spark, data_dir, settings
):
    settings = replace(settings, stream_batches=1)
    streams.stream_user_scores(spark, data_dir, settings)
    with pytest.raises(ValueError, match=r"\['min_count'\]"):
        streams.stream_user_scores(spark, data_dir, replace(settings, min_count=3))
    overwrite_tables(
        data_dir, user_tags=make_tag_rows(range(7)), **made_up.make_model_rows("ab")
    )
    with pytest.raises(ValueError, match=r"\['cohort', 'model', 'words'\]"):
        streams.stream_user_scores(spark, data_dir, settings)


def test_resumed_refresh_ignores_files_added_after_snapshot(
    spark, tmp_path, settings, monkeypatch
):
    def write_batch(batch_name: str, **tables) -> None:
        for table, rows in tables.items():
            made_up.write_file(
                Path(get_table_path(tmp_path, table), f"{batch_name}.parquet"),
                table,
                rows,
            )

    write_batch("first", **dict.fromkeys(made_up.TABLE_SCHEMAS, ()))
    write_batch(
        "first",
        user_word_raw=WORD_COUNTS,
        user_tags=make_tag_rows(range(6)),
        curated_keywords=zip("bcd"),
    )
    write_batch("first", **made_up.make_engaged_user_rows(range(8)))
    settings = replace(settings, epochs=1, n_clusters=2, n_init=1)
    expected = to_sorted_rows(run_sql(str(tmp_path), refresh.REFRESH_MANIFEST_SQL))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "train_and_save", interrupt)
        patch.setattr(clustering, "spectral_clusters", interrupt)
        refresh.refresh_all_job(spark, str(tmp_path), settings)

    write_batch(
        "second",
        user_tags=[(1, 5), (11, made_up.UNLABELED_TAG)],
        curated_keywords=zip("a"),
    )
    write_batch(
        "second",
        user_word_raw=[(0, "b", 9)],
        **made_up.make_engaged_user_rows(range(12)),
    )
    assert not set(
        to_sorted_rows(run_sql(str(tmp_path), refresh.REFRESH_MANIFEST_SQL))
    ) & set(expected)
    assert (
        to_sorted_rows(refresh.refresh_all_job(spark, str(tmp_path), settings))
        == expected
    )


def test_resumed_run_aborts_if_required_source_file_was_overwritten(
    spark, data_dir, settings, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(examples, "_save_tag_rows", interrupt)
        examples.training_extract_job(spark, data_dir, settings)
    overwrite_tables(data_dir, user_tags=[(1, 7000000)])
    with pytest.raises(SourcesChangedError, match="user_tags"):
        examples.training_extract_job(spark, data_dir, settings)
    examples.training_extract_job(spark, data_dir, settings)
    for output_name in ("matrix", "tag_rows"):
        _, csv_rows = read_csv_parts(
            resolve_current_path(spark, f"{settings.output_dir}/extract/{output_name}")
        )
        assert [row[0] for row in csv_rows] == ["1"]

"""Tests for job reruns, restarts, and output directory contents."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import made_up
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    read_csv_parts,
    interrupt,
    to_sorted_rows,
)
from wordprint.plans import clustering, examples, graph, refresh, scoring
from wordprint.plans.inputs import Inputs
from wordprint.sources.csv_files import build_edge_list_schema
from wordprint.sources.outputs import VersionedOutput, resolve_current_path, job_run
from wordprint.sources.scratch import materialize, delete_materialized, get_shared_dir


def write_text(text: str):
    def write(path: str) -> None:
        Path(path).mkdir(parents=True)
        Path(path, "file").write_text(text)

    return write


def read_text(path: str) -> str:
    return Path(path, "file").read_text()


def test_partially_written_version_is_never_current(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    output.publish("first", write_text("whole"))
    with pytest.raises(SimulatedCrash):
        output.publish("second", lambda path: interrupt(write_text("half")(path)))
    assert read_text(output.current().path) == "whole"
    assert (tmp_path / "CURRENT").read_text() == "v000001\n"
    output.publish("with/odd label", write_text("new"))
    assert (output.current().label, read_text(output.current().path)) == (
        "with/odd label",
        "new",
    )
    assert (tmp_path / "CURRENT").read_text() == "v000003\n"


@pytest.mark.parametrize(
    ("change", "expected"),
    [({}, "old"), ({"resume": False}, "new"), ({"min_count": 9}, "new")],
)
def test_run_resumes_only_with_unchanged_settings(spark, settings, change, expected):
    with pytest.raises(SimulatedCrash), job_run(spark, "job", "data", settings) as run:
        interrupt(run.stage("first", write_text("old")))
    with job_run(spark, "job", "data", replace(settings, **change)) as run:
        assert read_text(run.stage("first", write_text("new"))) == expected


# These JDBC URLs and passwords are dummy values.
@pytest.mark.parametrize(
    ("url", "expected"),
    [("jdbc:x://one;password=b", "old"), ("jdbc:x://two;password=a", "new")],
)
def test_run_resumes_with_new_credentials_but_not_new_database(
    spark, settings, url, expected
):
    def settings_with_url(url: str):
        return replace(
            settings, databases={"user_tags": {"url": url, "dbtable": "tags"}}
        )

    with pytest.raises(SimulatedCrash):
        with job_run(
            spark, "job", "data", settings_with_url("jdbc:x://one;password=a")
        ) as run:
            interrupt(run.stage("first", write_text("old")))
    with job_run(spark, "job", "data", settings_with_url(url)) as run:
        assert read_text(run.stage("first", write_text("new"))) == expected


def test_rerun_replaces_extract_and_uses_keyword_file(spark, tmp_path, settings):
    data_dir = made_up.write_tables(
        tmp_path,
        user_word_raw=[(2, "007", 5), (1, "null", 6), (1, "007", 7)],
        user_tags=[
            (1, 7000000),
            (1, 7000000),
            (2, 8000000),
            (2, made_up.UNLABELED_TAG),
        ],
        curated_keywords=None,
    )
    keywords_path = tmp_path / "keywords.csv"
    settings = replace(settings, keywords_csv=str(keywords_path))

    def read_extract(name: str):
        return read_csv_parts(
            resolve_current_path(spark, f"{settings.output_dir}/extract/{name}")
        )

    keywords_path.write_text("Words\nnull\n007\n")
    examples.training_extract_job(spark, data_dir, settings)
    assert read_extract("matrix") == (
        ["UserID", "007", "null"],
        [["1", "7", "6"], ["2", "5", "0"]],
    )
    keywords_path.write_text("Words\nnull\n")
    examples.training_extract_job(spark, data_dir, settings)
    assert read_extract("matrix") == (["UserID", "null"], [["1", "6"]])
    tag_rows = [["1", "7000000"], ["1", "7000000"], ["2", "8000000"]]
    assert read_extract("tag_rows") == (["FK_UserId", "FK_TagId"], tag_rows)


def test_scoring_resumes_from_saved_matrix(spark, odd_tables, settings, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(scoring, "write_scores", interrupt)
        scoring.score_unlabeled_job(spark, odd_tables, settings)
    monkeypatch.setattr(Inputs, "table", interrupt)
    scores_df = scoring.score_unlabeled_job(spark, odd_tables, settings)

    assert_matches_sql(scores_df, odd_tables, scoring.CLASS_SCORES_SQL)
    header, rows = read_csv_parts(
        resolve_current_path(spark, f"{settings.output_dir}/scoring/scores")
    )
    assert header == ["UserID", "0", "1", "2", "3"]
    assert rows == sorted(rows, key=lambda row: int(row[0]))


def test_refresh_reruns_only_incomplete_stages(
    spark, odd_tables, settings, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            scoring,
            "write_scores",
            lambda *args: interrupt(write_text("half")(args[2])),
        )
        patch.setattr(clustering, "graph_walk", interrupt)
        refresh.refresh_all_job(spark, odd_tables, settings)
    manifest_df = refresh.refresh_all_job(spark, odd_tables, settings)

    assert_matches_sql(manifest_df, odd_tables, refresh.REFRESH_MANIFEST_SQL)
    versions = {
        name: Path(
            resolve_current_path(spark, f"{settings.output_dir}/refresh/{name}")
        ).name
        for name in ("training_cells", "model", "edges", "scores")
    }
    assert versions == {**dict.fromkeys(versions, "v000001"), "scores": "v000002"}


def test_writes_one_edge_list_per_measure(spark, odd_tables, settings):
    edges_df = graph.similarity_graph_job(spark, odd_tables, settings)
    for measure in ("weight", "sim", "dis"):
        path = resolve_current_path(
            spark, f"{settings.output_dir}/graph/edges_by_{measure}"
        )
        assert read_csv_parts(path)[0] == ["UserID_x", "UserID_y", measure]
        saved_df = build_edge_list_schema(measure).read(spark, path)
        assert to_sorted_rows(saved_df) == to_sorted_rows(
            edges_df.select("src", "dst", measure)
        )


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_delete_materialized_only_deletes_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/source")
    source_df = spark.read.parquet(f"{tmp_path}/source")
    materialized_df = materialize(source_df)
    materialized_dir = Path(
        materialized_df.inputFiles()[0].removeprefix("file:")
    ).parent
    delete_materialized(source_df, materialized_df.select("id"))
    assert materialized_dir.exists()
    delete_materialized(materialized_df)
    assert not materialized_dir.exists() and source_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))

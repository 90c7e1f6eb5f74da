"""Tests for atomic publishing: readers see a complete version no matter where a run fails."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from tests.support import SimulatedCrash, interrupt
from tests.test_outputs import read_text, write_text
from wordprint import DEFAULTS
from wordprint.sources import files
from wordprint.sources.outputs import (
    VersionedOutput,
    job_run,
    read_pointer,
    get_results_dir,
)


def resolve_current_version(output_dir: Path) -> Path:
    return output_dir / (output_dir / "CURRENT").read_text().strip()


def write_half(file: Path, data: bytes) -> None:
    interrupt(file.write_text(data[:3].decode()))


@pytest.mark.parametrize(
    ("owner", "step", "failure"),
    [
        (files, "create_marker", interrupt),
        (files, "replace_text", interrupt),
        (Path, "write_bytes", write_half),
        (Path, "replace", interrupt),
    ],
    ids=[
        "before the marker",
        "after the marker",
        "inside the pointer",
        "before the swap",
    ],
)
def test_crash_keeps_old_version_and_restart_publishes_new_version(
    spark, settings, monkeypatch, owner, step, failure
):
    output_dir = Path(settings.output_dir, "job", "scores")
    with job_run(spark, "job", "data", settings) as run:
        run.stage("scores", write_text("old"))
    with pytest.raises(SimulatedCrash), job_run(spark, "job", "data", settings) as run:
        with monkeypatch.context() as patch:
            patch.setattr(owner, step, failure)
            run.stage("scores", write_text("new"))
    assert read_text(resolve_current_version(output_dir)) == "old"
    with job_run(spark, "job", "data", settings) as run:
        assert Path(run.stage("scores", write_text("new"))) == resolve_current_version(
            output_dir
        )
    assert read_text(resolve_current_version(output_dir)) == "new"


def test_concurrent_reader_never_sees_empty_or_missing_pointer(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    seen_versions = set()
    output.publish("first", write_text("whole"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: [output.publish("", write_text("whole")) for _ in range(15)]
        )
        while not future.done():
            seen_versions.add(resolve_current_version(tmp_path))
    assert len(seen_versions) > 1 and {
        read_text(version) for version in seen_versions
    } == {"whole"}


def test_pointer_is_updated_on_hadoop_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shared.link./out", tmp_path.as_uri()
    )
    output = VersionedOutput(spark, "viewfs://shared/out/numbers")
    for size in (1, 2):
        output.publish("numbers", spark.range(size).write.parquet)
    assert spark.read.parquet(read_pointer(spark, output.folder)).count() == 2
    assert resolve_current_version(tmp_path / "numbers").name == "v000002"


def test_default_results_dir_is_deterministic_per_data_dir(spark):
    results_dirs = [
        get_results_dir(spark, "job", data_dir, DEFAULTS)
        for data_dir in ("a", "a", "b")
    ]
    assert results_dirs[0] == results_dirs[1] != results_dirs[2]

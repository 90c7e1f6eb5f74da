"""Versioned outputs with atomic commits, and resumable job runs.

An output is a folder of numbered versions. A version is committed once its marker file exists::

    scores/v000001/part-*.csv
    scores/v000001.done-<label>
    scores/v000002/part-*.csv       uncommitted: in progress or abandoned
    scores/CURRENT                  contains "v000001", for readers not using this library

Readers get the latest committed version, so a rerun replaces the output atomically and a crash
leaves earlier versions intact. The pointer file is also updated atomically, after the marker is
written; if the job crashes between the two steps, the restart updates the pointer. Versions are
never overwritten or deleted. Each output supports only one writer at a time.
"""

import hashlib
import logging
import os
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wordprint.settings import Settings
from wordprint.sources import files
from wordprint.sources.scratch import is_local_mode, new_scratch_path
from wordprint.sources.snapshots import Snapshot, SourcesChangedError, list_sources

log = logging.getLogger(__name__)

POINTER_FILE = "CURRENT"
_CREDENTIALS_PATTERN = re.compile(r"(?i)\b(?:user|password|pwd)=[^;&]*|(?<=//)[^/@]*@")
_VERSION_ENTRY_PATTERN = re.compile(
    r"(?P<folder>v(?P<number>\d+))(?:\.done-(?P<label>.*))?"
)


@dataclass(frozen=True)
class OutputVersion:
    path: str
    label: str


@dataclass(frozen=True)
class VersionedOutput:
    spark: SparkSession
    folder: str

    def versions(self) -> list[OutputVersion]:
        """Return the committed versions, oldest first."""
        return [
            OutputVersion(f"{self.folder}/{entry['folder']}", unquote(entry["label"]))
            for entry in self._entries()
            if entry["label"] is not None
        ]

    def current(self) -> OutputVersion | None:
        """Return the latest committed version, or None if there is none."""
        versions = self.versions()
        return versions[-1] if versions else None

    def publish(
        self, label: str, write_fn: Callable[[str], object] | None = None
    ) -> str:
        """Write a new version with ``write_fn``, commit it as current, and return its path."""
        next_version = (
            max((int(entry["number"]) for entry in self._entries()), default=0) + 1
        )
        path = f"{self.folder}/v{next_version:06d}"
        if write_fn:
            write_fn(path)
        files.create_marker(self.spark, f"{path}.done-{quote(label, safe='')}")
        if write_fn:
            update_pointer(self.spark, self.folder, path)
        return path

    def ensure(self, label: str, write_fn: Callable[[str], object]) -> str:
        """Like ``publish``, but idempotent: reuse the current version if it has the same label."""
        current = self.current()
        if current and current.label == label:
            log.info("Keeping finished output %s", current.path)
            update_pointer(self.spark, self.folder, current.path)
            return current.path
        path = self.publish(label, write_fn)
        log.info("Wrote %s", path)
        return path

    def _entries(self) -> list[re.Match]:
        matches = map(
            _VERSION_ENTRY_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        return sorted(filter(None, matches), key=lambda entry: int(entry["number"]))


def resolve_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of an output's current version, or ``folder`` if it has no versions."""
    version = VersionedOutput(spark, folder).current()
    return version.path if version else folder


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """Resolve a folder's pointer file to a version path, as an external reader would."""
    version_name = files.read_text(spark, f"{folder}/{POINTER_FILE}")
    return f"{folder}/{version_name.strip()}" if version_name else None


def update_pointer(spark: SparkSession, folder: str, path: str) -> None:
    """Set a folder's pointer file to a committed version under it; a no-op if already set to it."""
    if read_pointer(spark, folder) != path:
        files.replace_text(
            spark, f"{folder}/{POINTER_FILE}", path.removeprefix(f"{folder}/") + "\n"
        )


def get_results_dir(
    spark: SparkSession, job: str, data_dir: str, settings: Settings
) -> str:
    """Return the directory where a job publishes for external consumers, stable across runs.

    Unless one is configured, each set of sources gets its own directory under the Spark warehouse,
    or under the system temp directory in local mode.
    """
    if settings.publish_dir or settings.output_dir:
        return settings.publish_dir or get_job_dir(spark, job, settings)
    if is_local_mode(spark):
        root = f"file:{tempfile.gettempdir()}/wordprint-results-{os.getuid()}"
    else:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/wordprint-results"
    folder = (
        f"{root}/{_fingerprint(data_dir, _get_database_identifiers(settings))}/{job}"
    )
    log.info("Publishing in %s", folder)
    return folder


def get_job_dir(spark: SparkSession, job: str, settings: Settings) -> str:
    """Return a job's output directory."""
    return (
        f"{settings.output_dir}/{job}"
        if settings.output_dir
        else new_scratch_path(spark, job)
    )


@dataclass(frozen=True)
class Run:
    """A single job run, which may span multiple attempts."""

    spark: SparkSession
    folder: str
    run_id: str
    sources: Snapshot | None = None
    _locks: dict[str, Lock] = field(default_factory=dict)

    def stage(
        self, name: str, write_fn: Callable[[str], object], folder: str | None = None
    ) -> str:
        """Publish the output ``name`` unless this run already has, and return its path.

        The output is stored under the run's folder unless ``folder`` overrides the location.
        """

        def write_and_verify(path: str) -> None:
            write_fn(path)
            if self.sources:
                self.sources.verify()

        with self._locks.setdefault(name, Lock()):
            output = VersionedOutput(self.spark, folder or f"{self.folder}/{name}")
            return output.ensure(self.run_id, write_and_verify)

    def table(self, name: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that writes one Parquet table, and read the table back as a DataFrame."""
        return self.spark.read.parquet(
            self.stage(name, lambda path: compute_fn().write.parquet(path))
        )


@contextmanager
def job_run(
    spark: SparkSession,
    job: str,
    data_dir: str,
    settings: Settings,
    pin: Mapping[str, str] | None = None,
) -> Iterator[Run]:
    """Resume the job's interrupted run if its sources and settings match, or start a new run.

    ``pin`` maps source names to paths whose file listings are snapshotted when the run starts. If
    one of those files changes while the run still needs it, the next attempt starts a new run.
    """
    folder = get_job_dir(spark, job, settings)
    history = VersionedOutput(spark, f"{folder}/_runs")
    fingerprint = _fingerprint(
        data_dir, _get_database_identifiers(settings), replace(settings, resume=True)
    )
    last_run = history.current()
    if settings.resume and last_run and last_run.label.startswith(fingerprint):
        run_id = last_run.label
        snapshot = pin and Snapshot.load(spark, last_run.path)
    else:
        run_id = f"{fingerprint}-{uuid4().hex[:12]}"
        snapshot = pin and Snapshot(spark, list_sources(spark, pin))
        history.publish(run_id, snapshot and snapshot.save)
    try:
        yield Run(spark, folder, run_id, snapshot)
    except SourcesChangedError:
        history.publish("abandoned")
        raise
    history.publish("finished")


def _get_database_identifiers(settings: Settings) -> list[tuple[str, str, str]]:
    return sorted(
        (table, _CREDENTIALS_PATTERN.sub("", options["url"]), options["dbtable"])
        for table, options in settings.databases.items()
    )


def _fingerprint(*components: object) -> str:
    return hashlib.sha256(repr(components).encode()).hexdigest()[:12]

"""Rebuild a stream's tables when its word list, cohort, model or minimum count changes.

Streaming state only holds totals for the stream's own basis, so it cannot be reused for another.
Instead, the sources are replayed into a new *generation* of tables alongside the old one::

    live_scores/scores                    the first generation
    live_scores/replays/v000002/scores    a later generation, named after its basis
    live_scores/CURRENT                   a pointer containing "." or "replays/v000002"

The pointer is updated only after the new generation has caught up, so readers never see a partial
table, and an interrupted replay resumes from its last batch. A replay is correct only if the
sources still contain every file ever delivered, so each run records their files in a manifest.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from wordprint.sources.lineage import Basis, BasisChanged, Lineage
from wordprint.sources.outputs import VersionedOutput, update_pointer, read_pointer
from wordprint.sources.snapshots import (
    FileListing,
    Snapshot,
    SourcesChangedError,
    list_sources,
)


class StreamGeneration(NamedTuple):
    """The directory of a stream's tables and the basis they are computed from."""

    folder: str
    basis: Basis


@contextmanager
def open_generation(
    spark: SparkSession,
    folder: str,
    feeds: Mapping[str, str],
    may_replay: bool,
    **facts: object,
) -> Iterator[StreamGeneration]:
    """Yield the generation for ``facts`` and make it current once the caller has populated it.

    ``feeds`` maps each streaming source's name to its path. If ``facts`` differ from the previous
    run's, raise ``BasisChanged`` when ``may_replay`` is false, or ``SourcesChangedError`` when a
    source file has been deleted or modified. In both cases, the stream can still resume with its
    previous ``facts``.
    """
    lineage = Lineage(spark, folder)
    lost_files = _update_file_manifest(spark, folder, feeds)
    try:
        basis = lineage.require(**facts)
    except BasisChanged:
        if not may_replay:
            raise
        _require_no_lost_files(lost_files)
        basis = lineage.record(**facts)

    is_replay = not lineage.is_first(basis)
    target_dir = f"{folder}/replays/{basis.name}" if is_replay else f"{folder}/."
    yield StreamGeneration(target_dir if is_replay else folder, basis)
    lost_files = _update_file_manifest(spark, folder, feeds)
    if is_replay and read_pointer(spark, folder) != target_dir:
        _require_no_lost_files(lost_files)
    update_pointer(spark, folder, target_dir)


def _update_file_manifest(
    spark: SparkSession, folder: str, feeds: Mapping[str, str]
) -> list[str]:
    """Record the current source files and return previously recorded ones deleted or modified."""
    manifest = VersionedOutput(spark, f"{folder}/ledger")
    current_listings = list_sources(spark, feeds)
    latest_version = manifest.current()
    recorded_listings = (
        Snapshot.load(spark, latest_version.path).listings if latest_version else {}
    )
    updated_listings = dict(current_listings)
    lost_files = []
    for name, recorded in recorded_listings.items():
        current = current_listings.get(name, FileListing(recorded.root, frozenset()))
        updated_listings[name] = FileListing(
            current.root, recorded.files | current.files
        )
        lost_files += [path for path, *_ in recorded.files - current.files]
    if updated_listings != recorded_listings:
        manifest.publish("files", Snapshot(spark, updated_listings).save)
    return sorted(lost_files)


def _require_no_lost_files(lost_files: list[str]) -> None:
    if lost_files:
        raise SourcesChangedError(
            f"A replay would miss rows: {len(lost_files)} delivered files have been removed or rewritten,"
            f" such as {lost_files[0]}. To do without them, start again in a new output_dir"
        )

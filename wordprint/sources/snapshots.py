"""Snapshots that pin the source files present at the start of a run.

A multi-stage run can span hours and several retries while new files keep arriving. A snapshot
ensures that every stage reads the same files. Files added later are left for the next run. If a
pinned file is modified or deleted, the run aborts rather than mixing old and new rows.
"""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wordprint.operators.unions import stack
from wordprint.sources import files
from wordprint.sources.tables import create_small_df

_LISTING_SCHEMA = "source string, root string, path string, length long, modified long"


class SourcesChangedError(RuntimeError):
    """Raised when the source files no longer match those pinned by a run."""


class FileListing(NamedTuple):
    """A root (file, directory or glob) and the ``(path, length, modified)`` of its data files."""

    root: str
    files: frozenset[tuple[str, int, int]]

    def digest(self) -> str:
        return hashlib.sha256(repr(sorted(self.files)).encode()).hexdigest()[:32]


def list_sources(
    spark: SparkSession, roots: Mapping[str, str]
) -> dict[str, FileListing]:
    """List the files of each existing source in a single metadata-only Spark job."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    columns = (
        "_metadata.file_path AS path",
        "length",
        "unix_micros(modificationTime) AS modified",
    )
    listing_dfs = {
        name: reader.load(root).selectExpr(*columns)
        for name, root in roots.items()
        if files.glob_exists(spark, root)
    }
    source_files = {name: set() for name in listing_dfs}
    for name, path, *metadata in (
        stack("source", listing_dfs).collect() if listing_dfs else ()
    ):
        source_files[name].add((unquote(path), *metadata))
    return {
        name: FileListing(roots[name], frozenset(entries))
        for name, entries in source_files.items()
    }


@dataclass(frozen=True)
class Snapshot:
    """A run's file listings, keyed by source name. Each source is validated on first access."""

    spark: SparkSession
    listings: Mapping[str, FileListing]
    _used: set[str] = field(default_factory=set)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Snapshot":
        pinned = {}
        for name, root, *entry in (
            spark.read.schema(_LISTING_SCHEMA).parquet(path).collect()
        ):
            pinned.setdefault((name, root), set()).update(
                [tuple(entry)] if entry[0] else []
            )
        listings = {
            name: FileListing(root, frozenset(entries))
            for (name, root), entries in pinned.items()
        }
        return cls(spark, listings)

    def save(self, path: str) -> None:
        rows = [
            (name, root, *entry)
            for name, (root, entries) in self.listings.items()
            for entry in entries or [(None, None, None)]
        ]
        create_small_df(self.spark, _LISTING_SCHEMA, rows).coalesce(1).write.parquet(
            path
        )

    def root(self, name: str) -> str:
        """Return a source's pinned root path, even if a newer version has been published."""
        if name not in self.listings:
            raise SourcesChangedError(
                f"The source {name} did not exist when this run began"
            )
        if name not in self._used:
            self._check({name})
            self._used.add(name)
        return self.listings[name].root

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read only the pinned files of a Parquet table."""
        root = self.root(name)
        paths = sorted(path for path, *_ in self.listings[name].files)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if files.is_directory(self.spark, root):
            reader = reader.option("basePath", root)
        return reader.parquet(*paths)

    def verify(self) -> None:
        """Raise if a pinned file of any accessed source has been modified or deleted."""
        self._check({*self._used})

    def _check(self, names: set[str]) -> None:
        current = list_sources(
            self.spark, {name: self.listings[name].root for name in names}
        )
        for name in names:
            if (
                name not in current
                or not self.listings[name].files <= current[name].files
            ):
                raise SourcesChangedError(
                    f"The source {name} has been rewritten since this run began, so the run has "
                    "been given up. Run the job again to start afresh"
                )

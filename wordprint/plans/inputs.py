"""Shared input tables for the jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from wordprint.operators import cohorts
from wordprint.operators.features import aligned_vectors
from wordprint.operators.graph import UserGraph, build_user_graph, word_sets
from wordprint.operators.scoring import predict_scores
from wordprint.operators.totals import (
    drop_incomplete_rows,
    keyword_totals,
    filter_by_min_count,
    word_totals,
)
from wordprint.operators.walks import RandomWalk, graph_walk
from wordprint.session import apply_scale_config
from wordprint.settings import SOURCE_TABLES, Settings
from wordprint.sources.csv_files import KEYWORD_LIST_CSV, read_keywords
from wordprint.sources.databases import read_database, read_word_totals
from wordprint.sources.models import SavedModel
from wordprint.sources.outputs import Run, resolve_current_path, job_run
from wordprint.sources.snapshots import Snapshot, list_sources
from wordprint.sources.tables import (
    TABLE_SCHEMAS,
    conform_to_schema,
    compute_content_hash,
    read_table,
    get_table_path,
)

_MODEL_TABLES = [name for name in TABLE_SCHEMAS if name not in SOURCE_TABLES]
_KEYWORD_FILE = "keywords_csv"


@dataclass(frozen=True)
class Inputs:
    """Lazily loaded sources from ``data_dir`` and from the settings.

    Attributes:
        sources: A snapshot of the source files to read instead of the current ones.
        run: A run that persists each database table, so that all its stages read the same data.
        own_keywords: Path to a keyword file written by the job; overrides the configured source.
        own_model: Path to a model written by the job; overrides the configured model.
    """

    spark: SparkSession
    data_dir: str
    settings: Settings
    sources: Snapshot | None = None
    run: Run | None = None
    own_keywords: str | None = None
    own_model: str | None = None

    def __post_init__(self) -> None:
        apply_scale_config(self.spark)

    def locations(self) -> dict[str, str]:
        """Return the current path of each source, excluding database tables."""
        spark, settings = self.spark, self.settings
        model_dir = (
            resolve_current_path(spark, settings.model_dir)
            if settings.model_dir
            else self.data_dir
        )
        paths = {name: get_table_path(self.data_dir, name) for name in SOURCE_TABLES}
        paths |= {
            name: resolve_current_path(spark, path)
            for name, path in settings.table_paths.items()
        }
        paths |= {name: get_table_path(model_dir, name) for name in _MODEL_TABLES}
        paths[_KEYWORD_FILE] = settings.keywords_csv
        return {
            name: path
            for name, path in paths.items()
            if path and name not in settings.databases
        }

    def pinned(self) -> "Inputs":
        """Return a copy pinned to the current source files, ignoring any added later."""
        sources = Snapshot(self.spark, list_sources(self.spark, self.locations()))
        return replace(self, sources=sources)

    def source_digest(self, name: str) -> str:
        """Return a hash of the table's pinned file listing, or of its rows if it is not pinned."""
        if self.sources and name in self.sources.listings:
            return self.sources.listings[name].digest()
        return compute_content_hash(self.table(name).drop("counted_at"))

    def table(self, name: str) -> DataFrame:
        if name in self.settings.databases:
            return self._database_table(name)
        path = self.settings.table_paths.get(name)
        if self.sources:
            return conform_to_schema(
                self.sources.read(name, None if path else TABLE_SCHEMAS[name]), name
            )
        if path:
            return conform_to_schema(
                self.spark.read.parquet(resolve_current_path(self.spark, path)), name
            )
        return read_table(self.spark, self.data_dir, name)

    def _database_table(self, name: str) -> DataFrame:
        is_preaggregated = name == "user_word_raw" and self.settings.sum_in_database
        read = read_word_totals if is_preaggregated else read_database
        read = partial(read, self.spark, self.settings.databases[name])
        df = self.run.table(f"sources/{name}", read) if self.run else read()
        if is_preaggregated:
            error = raise_error(
                "This job needs the counts' times; turn off sum_in_database"
            )
            df = df.withColumn("counted_at", error)
        return conform_to_schema(df, name)

    @cached_property
    def word_counts(self) -> DataFrame:
        return self.table("user_word_raw")

    @cached_property
    def keywords(self) -> DataFrame:
        """The curated keywords, from a CSV file if one is set, otherwise from their table."""
        if self.own_keywords:
            return read_keywords(self.spark, self.own_keywords)
        if path := self.settings.keywords_csv:
            path = self.sources.root(_KEYWORD_FILE) if self.sources else path
            return read_keywords(self.spark, path)
        return self.table("curated_keywords")

    def with_keyword_file(self, run: Run) -> "Inputs":
        """Save the keyword list as CSV in the run's output, and return inputs that read that copy.

        The list is edited by hand; the copy records which keywords produced a result, and prevents
        a restarted run from mixing two versions of the list.
        """
        path = run.stage(
            "keywords",
            lambda path: KEYWORD_LIST_CSV.write(self.keywords.dropna(), path),
        )
        return replace(self, own_keywords=path)

    def with_model(self, model_dir: str) -> "Inputs":
        return replace(self, own_model=model_dir)

    @cached_property
    def model(self) -> SavedModel:
        model_dir = self.own_model or self.settings.model_dir
        if self.sources and not self.own_model:
            (model_dir,) = {
                self.sources.root(name).rpartition("/")[0] for name in _MODEL_TABLES
            }
        return SavedModel(
            self.spark,
            resolve_current_path(self.spark, model_dir) if model_dir else self.data_dir,
        )

    @cached_property
    def model_keywords(self) -> DataFrame:
        return read_table(self.spark, self.model.folder, "model_keywords")

    @cached_property
    def labeled(self) -> DataFrame:
        """The ``user_tags`` rows with a manually assigned tag."""
        return cohorts.labeled_rows(
            self.table("user_tags"), self.settings.unlabeled_tag
        )

    @cached_property
    def unlabeled(self) -> DataFrame:
        """The ``user_tags`` rows with the sentinel tag for unlabeled users."""
        return cohorts.unlabeled_rows(
            self.table("user_tags"), self.settings.unlabeled_tag
        )

    @cached_property
    def active_rows(self) -> DataFrame:
        degrees = self.table("user_degrees")
        return cohorts.active_rows(
            degrees, self.settings.min_retweets, self.settings.min_likes
        )

    @cached_property
    def member_rows(self) -> DataFrame:
        return cohorts.member_rows(
            self.table("user_memberships"), self.settings.membership_cuts
        )

    @cached_property
    def engaged(self) -> DataFrame:
        """The users who meet both the activity and the membership thresholds."""
        users = cohorts.user_flags(
            {"active": self.active_rows, "member": self.member_rows}
        )
        return users.filter("active AND member").select("user_id")

    @cached_property
    def real_tags(self) -> DataFrame:
        """Distinct ``(user_id, tag_id)`` of the tags given by hand."""
        return self.labeled.filter("user_id IS NOT NULL").distinct()

    @cached_property
    def cohort_rows(self) -> dict[str, DataFrame]:
        """The rows that define each cohort's membership, keyed by cohort name."""
        return {
            "labeled": self.labeled,
            "unlabeled": self.unlabeled,
            "engaged": self.engaged,
        }

    def cohort_users(self, *names: str) -> DataFrame:
        """Return distinct ``(cohort, user_id)`` pairs for the named cohorts."""
        users_by_cohort = {
            name: self.cohort_rows[name].select("user_id") for name in names
        }
        return (
            cohorts.stack("cohort", users_by_cohort)
            .filter("user_id IS NOT NULL")
            .distinct()
        )

    def used_words(self, cohort: DataFrame | None = None) -> DataFrame:
        """Return per-user word totals of at least ``min_count``, including non-keywords."""
        totals = word_totals(drop_incomplete_rows(self.word_counts), cohort)
        return filter_by_min_count(totals, self.settings.min_count)

    def cells(self, keywords: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
        """Return per-user keyword totals of at least ``min_count``, for a cohort or all users."""
        totals = keyword_totals(self.word_counts, keywords, cohort)
        return filter_by_min_count(totals, self.settings.min_count)

    @cached_property
    def training_cells(self) -> DataFrame:
        return self.cells(self.keywords, self.labeled)

    @cached_property
    def example_tag_rows(self) -> DataFrame:
        """The labeled rows, including duplicates, of users with at least one keyword."""
        return cohorts.semi_join_users(self.labeled, self.training_cells)

    def model_vectors(self, cohort: DataFrame) -> DataFrame:
        """Return a cohort's sparse feature vectors, omitting users with no in-vocabulary word."""
        vectorize = partial(
            aligned_vectors, words=self.model.words, min_count=self.settings.min_count
        )
        return cohorts.summarize_cohort(self.word_counts, cohort, vectorize)

    def model_scores(self, cohort: DataFrame) -> DataFrame:
        return predict_scores(self.model_vectors(cohort), self.model.network)

    @cached_property
    def engaged_sets(self) -> DataFrame:
        """The engaged users' materialized word sets, used to build the user graph."""
        return word_sets(self.cells(self.keywords, self.engaged))

    @cached_property
    def graph(self) -> UserGraph:
        return build_user_graph(self.engaged_sets)

    @cached_property
    def walk(self) -> RandomWalk:
        return graph_walk(self.engaged_sets, self.settings.affinity)


@contextmanager
def pinned_run(
    spark: SparkSession, job: str, data_dir: str, settings: Settings
) -> Iterator[tuple[Run, Inputs]]:
    """Start or resume a run, with inputs pinned to a snapshot taken when it first started.

    Without an ``output_dir`` a run cannot be resumed, so nothing is pinned.
    """
    inputs = Inputs(spark, data_dir, settings)
    paths_to_pin = inputs.locations() if settings.output_dir else None
    with job_run(spark, job, data_dir, settings, paths_to_pin) as run:
        yield run, (
            replace(inputs, sources=run.sources, run=run) if paths_to_pin else inputs
        )

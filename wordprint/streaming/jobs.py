"""Streaming jobs that incrementally update a stored table as word counts arrive.

Each run processes all available input and returns the table. With ``output_dir`` set, the next run
resumes from the checkpoint. A stream only holds totals for its own words and cohort. If those, its
model or its minimum count change, it replays its sources if ``replay_streams`` is set, or fails.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wordprint.operators import updates
from wordprint.operators.cohorts import (
    labeled_rows,
    bloom_prefilter,
    semi_join_users,
    distinct_users,
)
from wordprint.operators.labels import explode_per_class, collect_tag_lists
from wordprint.operators.unions import stack
from wordprint.plans.definitions import with_shared_ctes
from wordprint.plans.inputs import Inputs
from wordprint.settings import DEFAULTS, Settings
from wordprint.sizing import is_broadcastable
from wordprint.sources.keyed_table import KeyedTable
from wordprint.sources.lineage import Basis
from wordprint.sources.outputs import get_job_dir
from wordprint.sources.tables import get_table_path
from wordprint.streaming.feeds import run_stream, read_table_stream
from wordprint.streaming.generations import open_generation
from wordprint.streaming.totals import aggregate_daily_volume, compute_running_totals

_CELL_SCHEMA = "user_id long, word string, message_count long"
_CELL_KEYS = ["user_id", "word"]


def stream_keyword_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain keyword totals per user, deleting rows that fall below the minimum count."""
    inputs = Inputs(spark, data_dir, settings)
    dependencies = {"words": inputs.keywords, "min_count": settings.min_count}
    with _open_stream_context(inputs, "live_keywords", **dependencies) as (
        folder,
        basis,
        (word_counts_df,),
    ):
        cells_table = KeyedTable(spark, f"{folder}/cells", _CELL_SCHEMA, _CELL_KEYS)
        run_stream(
            compute_running_totals(word_counts_df, basis.words, settings.min_count),
            cells_table,
        )
    return cells_table.read()


def stream_keyword_user_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the number of engaged users per keyword."""
    inputs = Inputs(spark, data_dir, settings)
    dependencies = {
        "words": inputs.keywords,
        "cohort": inputs.engaged,
        "min_count": settings.min_count,
    }
    with _open_stream_context(inputs, "live_user_counts", **dependencies) as context:
        counts_table = KeyedTable(
            spark, f"{context.folder}/counts", "word string, n_users long", ["word"]
        )

        def update_counts(cells_table: KeyedTable, batch_name: str) -> None:
            changes_df = cells_table.changes(batch_name)
            replaced_df = cells_table.replaced(batch_name)
            counts_table.merge(
                batch_name,
                updates.user_count_changes(
                    counts_table.read(), changes_df, replaced_df
                ),
            )

        _sync_cohort_cells(context, settings.min_count, update_counts)
    return counts_table.read()


ENGAGED_KEYWORD_USERS_SQL = with_shared_ctes(
    "SELECT word, count(*) AS n_users FROM word_sets GROUP BY word"
)


def stream_user_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain scores for unlabeled users, rescoring only those with new counts."""
    inputs = Inputs(spark, data_dir, settings)
    words = inputs.model.words
    tags = inputs.model.tags
    network = inputs.model.network
    dependencies = {
        "model": inputs.model.digest,
        "words": inputs.model_keywords,
        "cohort": inputs.unlabeled,
        "min_count": settings.min_count,
    }
    with _open_stream_context(inputs, "live_scores", **dependencies) as context:
        schema = "user_id long, scores array<double>"
        scores_table = KeyedTable(
            spark, f"{context.folder}/scores", schema, ["user_id"]
        )

        def update_scores(cells_table: KeyedTable, batch_name: str) -> None:
            users_df = distinct_users(cells_table.changes(batch_name))
            scores_table.merge(
                batch_name,
                updates.score_changes(
                    users_df, cells_table.read(users_df), words, network
                ),
            )

        _sync_cohort_cells(context, settings.min_count, update_scores)
    return explode_per_class(scores_table.read(), tags, score="scores").drop(
        "tag_index"
    )


def stream_training_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain labeled users' keyword totals joined with their tags, as counts and tags arrive.

    Both streams are merged into one fact table, where ``kind`` is 'cell' or 'tag'. It stores the
    keywords of all users, so a user's first tag backfills the keywords they have already used.
    """
    inputs = Inputs(spark, data_dir, settings)
    unlabeled_tag = settings.unlabeled_tag
    dependencies = {
        "words": inputs.keywords,
        "mark": unlabeled_tag,
        "min_count": settings.min_count,
    }
    with _open_stream_context(
        inputs, "live_training_cells", ("user_word_raw", "user_tags"), **dependencies
    ) as context:
        folder, basis, (word_counts_df, user_tags_df) = context
        schema = f"{_CELL_SCHEMA}, kind string, tag_id long"
        facts_table = KeyedTable(
            spark, f"{folder}/facts", schema, [*_CELL_KEYS, "kind", "tag_id"]
        )
        matrix_table = KeyedTable(
            spark,
            f"{folder}/matrix",
            f"{_CELL_SCHEMA}, tag_ids array<long>",
            _CELL_KEYS,
        )
        is_tag = col("kind") == "tag"

        def update_matrix(batch_name: str) -> None:
            changes_df = facts_table.changes(batch_name)
            tags_df = collect_tag_lists(
                facts_table.read(distinct_users(changes_df)).filter(is_tag)
            )
            retagged_df = facts_table.read(distinct_users(changes_df.filter(is_tag)))
            cells_df = changes_df.unionByName(
                retagged_df.withColumn("deleted", lit(False))
            )
            matrix_table.merge(
                batch_name, cells_df.filter(~is_tag).distinct().join(tags_df, "user_id")
            )

        # Key columns cannot be null, so each kind fills its unused key column with a placeholder.
        streams_by_kind = {
            "cell": compute_running_totals(
                word_counts_df, basis.words, settings.min_count
            ).selectExpr("*", "0L AS tag_id"),
            "tag": labeled_rows(user_tags_df, unlabeled_tag)
            .dropna()
            .distinct()
            .selectExpr("*", "'' AS word", "0L AS message_count", "false AS deleted"),
        }
        run_stream(stack("kind", streams_by_kind), facts_table, update_matrix)
    return matrix_table.read()


TAGGED_TRAINING_CELLS_SQL = with_shared_ctes("""
    FROM training_cells JOIN (
        SELECT user_id, list(tag_id ORDER BY tag_id) AS tag_ids FROM real_tags GROUP BY user_id)
    USING (user_id)
""")


def stream_daily_keyword_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain daily message and user counts per keyword. Late rows count toward their event date."""
    inputs = Inputs(spark, data_dir, settings)
    schema = "day date, word string, message_count long, n_users long"
    with _open_stream_context(inputs, "live_daily_volume", words=inputs.keywords) as (
        folder,
        basis,
        (word_counts_df,),
    ):
        daily_table = KeyedTable(spark, f"{folder}/days", schema, ["day", "word"])
        run_stream(aggregate_daily_volume(word_counts_df, basis.words), daily_table)
    return daily_table.read()


DAILY_KEYWORD_VOLUME_SQL = with_shared_ctes("""
    SELECT counted_at::DATE AS day, word, sum(message_count)::BIGINT AS message_count,
           count(DISTINCT user_id) AS n_users
    FROM complete_rows SEMI JOIN curated_keywords USING (word)
    WHERE counted_at IS NOT NULL GROUP BY ALL
""")


class _StreamContext(NamedTuple):
    """A job's table directory, the basis its tables are computed from, and its input streams."""

    folder: str
    basis: Basis
    feeds: list[DataFrame]


@contextmanager
def _open_stream_context(
    inputs: Inputs,
    job: str,
    sources: Sequence[str] = ("user_word_raw",),
    **facts: object,
) -> Iterator[_StreamContext]:
    spark = inputs.spark
    data_dir = inputs.data_dir
    settings = inputs.settings
    job_dir = get_job_dir(spark, job, settings)
    streams = [
        read_table_stream(spark, data_dir, name, job_dir, settings) for name in sources
    ]
    # Without an output directory no later run can replay this one, so no file manifest is needed.
    source_paths = (
        {name: get_table_path(data_dir, name) for name in sources}
        if settings.output_dir
        else {}
    )
    with open_generation(
        spark, job_dir, source_paths, settings.replay_streams, **facts
    ) as generation:
        yield _StreamContext(*generation, streams)


def _sync_cohort_cells(
    context: _StreamContext,
    min_count: int,
    after_batch: Callable[[KeyedTable, str], None],
) -> None:
    """Maintain a cohort's cells table, calling ``after_batch`` with it and each batch name."""
    folder, basis, (word_counts_df,) = context
    cohort_df = basis.cohort
    # Streaming queries cannot split skewed joins, so a large cohort is prefiltered with a Bloom
    # filter and only joined exactly after the aggregation.
    if is_broadcastable(cohort_df):
        word_counts_df = semi_join_users(word_counts_df, cohort_df)
        cohort_df = None
    else:
        word_counts_df = bloom_prefilter(word_counts_df, cohort_df)
    cells_table = KeyedTable(basis.spark, f"{folder}/cells", _CELL_SCHEMA, _CELL_KEYS)
    totals_df = compute_running_totals(word_counts_df, basis.words, min_count)
    run_stream(
        totals_df,
        cells_table,
        lambda batch_name: after_batch(cells_table, batch_name),
        cohort_df,
    )

"""The end-to-end refresh job: extraction, training, scoring and clustering."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wordprint.operators.unions import stack
from wordprint.plans.clustering import save_clusters
from wordprint.plans.definitions import with_shared_ctes
from wordprint.plans.examples import Examples
from wordprint.plans.graph import save_edges
from wordprint.plans.inputs import Inputs, pinned_run
from wordprint.plans.scoring import save_scores
from wordprint.plans.training import train_and_save
from wordprint.session import run_concurrently
from wordprint.settings import DEFAULTS, Settings
from wordprint.sources.outputs import Run
from wordprint.sources.tables import read_table


def refresh_all_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the model, scores, graph and clusters, and return the row count of each output.

    The classifier and the graph are independent and are refreshed concurrently. After a failure,
    rerunning the job recomputes only the incomplete outputs, using the source snapshot taken when
    the run first started.
    """
    with pinned_run(spark, "refresh", data_dir, settings) as (run, inputs):
        actions = (
            partial(refresh, run, inputs)
            for refresh in (_refresh_classifier, _refresh_graph)
        )
        classifier_outputs, graph_outputs = run_concurrently(spark, actions)
    n_rows = count("*").alias("n_rows")
    return stack(
        "output",
        {
            name: df.agg(n_rows)
            for name, df in (classifier_outputs | graph_outputs).items()
        },
    )


REFRESH_MANIFEST_SQL = with_shared_ctes("""
    SELECT 'training_cells' AS output, count(*) AS n_rows FROM training_cells
    UNION ALL SELECT 'vocabulary', count(*) FROM vocabulary
    UNION ALL SELECT 'tag_map', count(*) FROM tag_map
    UNION ALL SELECT 'scores', count(DISTINCT user_id)
              FROM used JOIN vocabulary USING (word) JOIN unlabeled USING (user_id)
    UNION ALL SELECT 'edges', count(*) FROM edges
    UNION ALL SELECT 'clusters', count(DISTINCT user_id) FROM neighbours
""")


def _refresh_classifier(run: Run, inputs: Inputs) -> dict[str, DataFrame]:
    keyword_counts = run.table("training_cells", lambda: inputs.training_cells)

    def train(path: str) -> None:
        examples = Examples.from_cells(keyword_counts, inputs.labeled)
        train_and_save(examples.stored(), inputs.settings, path)

    scoring_inputs = inputs.with_model(run.stage("model", train))
    return {
        "training_cells": keyword_counts,
        "vocabulary": scoring_inputs.model_keywords,
        "tag_map": read_table(run.spark, scoring_inputs.model.folder, "model_tags"),
        "scores": save_scores(run, scoring_inputs),
    }


def _refresh_graph(run: Run, inputs: Inputs) -> dict[str, DataFrame]:
    return {"edges": save_edges(run, inputs), "clusters": save_clusters(run, inputs)}

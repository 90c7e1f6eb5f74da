"""A job that compares the three tagging methods on the same holdout users."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, expr

from wordprint.operators.cohorts import (
    anti_join_users,
    semi_join_users,
    shuffle_semi_join_users,
)
from wordprint.operators.evaluation import compare_models
from wordprint.operators.features import build_feature_vectors, vectors_for_users
from wordprint.operators.graph import build_user_graph
from wordprint.operators.labels import fit_tags, explode_per_class, collect_tag_lists
from wordprint.operators.neighbours import propagate_tags, vote_tags
from wordprint.operators.sampling import TEST, with_split
from wordprint.operators.scoring import predict_scores
from wordprint.plans.examples import Examples
from wordprint.plans.graph import PROPAGATION_STEPS
from wordprint.plans.inputs import pinned_run
from wordprint.plans.training import save_report, train_and_save
from wordprint.session import run_concurrently
from wordprint.settings import DEFAULTS, Settings
from wordprint.sources.models import SavedModel
from wordprint.sources.scratch import materialize

TAGGING_METHODS = ("network", "vote", "spread")


def compare_taggers_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the classifier, neighbour voting and label propagation on held-out engaged users.

    The training set is ``trial_fraction`` of the engaged examples plus all other examples. Returns
    each engaged example's label per class, with the three scores for holdout users. The ``report``
    output contains each method's precision and recall on the holdout set.
    """
    with pinned_run(spark, "tagger_comparison", data_dir, settings) as (run, inputs):
        keyword_counts = run.table("training_cells", lambda: inputs.training_cells)
        tags = materialize(shuffle_semi_join_users(inputs.real_tags, keyword_counts))
        word_sets = inputs.engaged_sets
        users = with_split(
            collect_tag_lists(semi_join_users(tags, word_sets)),
            settings.trial_fraction,
            settings.seed,
        )
        users = materialize(users.withColumn("hidden", col("split") == TEST))
        holdout_users = users.filter("hidden").select("user_id")
        # The methods only see these tags, which prevents label leakage.
        train_tags = materialize(anti_join_users(tags, holdout_users))
        # Voting and propagation read the tags repeatedly, and only for users in the graph.
        graph_tags = materialize(semi_join_users(train_tags, word_sets))

        def train(path: str) -> None:
            examples = Examples.from_cells(
                anti_join_users(keyword_counts, holdout_users), train_tags
            )
            train_and_save(examples.stored(), settings, path)

        def score_by_network() -> DataFrame:
            model = SavedModel(spark, run.stage("model", train))
            vectors = vectors_for_users(
                holdout_users,
                build_feature_vectors(
                    semi_join_users(keyword_counts, holdout_users), model.words
                ),
            )
            return explode_per_class(
                predict_scores(vectors, model.network), model.tags, score="scores"
            )

        def score_by_vote() -> DataFrame:
            votes = vote_tags(
                build_user_graph(word_sets, across=graph_tags),
                graph_tags,
                settings.n_neighbours,
            )
            return votes.withColumnRenamed("vote_share", "score")

        def build_comparison() -> DataFrame:
            label = array_contains("tag_ids", col("tag_id")).cast("int").alias("label")
            df = explode_per_class(users, fit_tags(tags)).select(
                "user_id", "tag_id", label, "hidden"
            )
            if holdout_users.isEmpty():
                return df.selectExpr(
                    "*",
                    *(f"double(NULL) AS {method}_score" for method in TAGGING_METHODS),
                )
            score_by_propagation = partial(
                propagate_tags, word_sets, graph_tags, PROPAGATION_STEPS
            )
            for method, scores in zip(
                TAGGING_METHODS,
                run_concurrently(
                    spark, (score_by_network, score_by_vote, score_by_propagation)
                ),
            ):
                df = (
                    df.join(
                        scores["user_id", "tag_id", "score"],
                        ["user_id", "tag_id"],
                        "left",
                    )
                    .withColumn(
                        f"{method}_score", expr("if(hidden, nvl(score, 0), NULL)")
                    )
                    .drop("score")
                )
            return df

        scored = run.table("scores", build_comparison)
        report = compare_models(
            scored.filter("hidden"), TAGGING_METHODS, settings.label_threshold
        )
        save_report(run, "report", report)
    return scored

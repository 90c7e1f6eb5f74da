"""Tests that query plans are efficient and large-input code paths give the same results."""

import re
from operator import add
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import assert_matches_sql, to_sorted_rows
from wordprint import sizing
from wordprint.operators import ranking, reduction
from wordprint.operators.cohorts import bloom_prefilter
from wordprint.operators.graph import with_word_user_counts, word_sets
from wordprint.operators.skew import salted_join
from wordprint.operators.tiles import Vectors, sum_vectors
from wordprint.operators.totals import word_totals
from wordprint.operators.walks import graph_walk
from wordprint.plans import examples, graph, quality, scoring
from wordprint.session import SCALE_CONFIG
from wordprint.sources.scratch import materialize


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_input_size_bytes(df) -> int:
    return sum(
        Path(file.removeprefix("file:")).stat().st_size for file in df.inputFiles()
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_tables, capsys):
    plan = get_explain_output(examples.training_features(spark, odd_tables), capsys)
    assert "ReadSchema: struct<user_id:bigint,word:string,message_count:bigint>" in plan
    assert "Not(EqualTo(tag_id,10120000))" in plan
    assert "partial_sum(message_count" in plan
    assert plan.count("hashpartitioning") == 1


def test_top_users_limit_is_applied_before_shuffle(spark, odd_tables, capsys):
    assert "100, Partial" in get_explain_output(
        scoring.get_top_users_per_tag(spark, odd_tables), capsys
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (quality.doubtful_tags, quality.DOUBTFUL_TAGS_SQL),
        (graph.tag_propagation, graph.TAG_PROPAGATION_SQL),
    ],
    ids=["scoring", "graph"],
)
def test_broadcast_joins_fall_back_to_shuffle_joins(
    spark, odd_tables, capsys, job, sql
):
    result_df = job(spark, odd_tables)
    assert "Broadcast" not in get_explain_output(result_df, capsys)
    assert_matches_sql(result_df, odd_tables, sql)


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_user_or_word_key_is_split_across_tasks(spark, configure, capsys):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 32,
        }
    )
    counts_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id",
        "md5(string(id)) AS word",
        "1L AS message_count",
    )
    skewed_words_df = counts_df.selectExpr("word AS user_id", "user_id AS word")
    for joined_df in (
        word_totals(counts_df, cohort=counts_df),
        with_word_user_counts(skewed_words_df),
    ):
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_explain_output(joined_df, capsys)


def test_cohort_too_large_to_broadcast_prefilters_rows_before_aggregation(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 20_000)
    counts_df = spark.range(50_000).selectExpr(
        "xxhash64(id) user_id", "'a' word", "id message_count"
    )
    cohort_df = materialize(counts_df.filter("message_count < 5000").select("user_id"))
    assert not sizing.is_broadcastable(cohort_df)
    assert 5000 <= bloom_prefilter(counts_df, cohort_df).count() < 6000
    totals_df = word_totals(counts_df, cohort_df)
    assert totals_df.count() == 5000
    assert re.search(
        r"HashAggregate.*\n.*BroadcastHashJoin LeftSemi",
        get_explain_output(totals_df, capsys),
    )


def collect_plan_metrics(df, metric_name: str, node_name: str = "") -> list[int]:
    """Execute ``df`` and return the metric's value for each matching plan node that reports it."""

    def collect_metrics(plan) -> list[int]:
        if plan.nodeName().endswith("QueryStage"):
            return collect_metrics(plan.plan())
        metric = plan.metrics().get(metric_name)
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        node_values = (
            [metric.get().value()]
            if metric.nonEmpty() and node_name in plan.nodeName()
            else []
        )
        return sum(map(collect_metrics, children), node_values)

    df.collect()
    return collect_metrics(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("job", [graph.graph_vertices, graph.nearest_users])
def test_user_pairs_are_reduced_before_shuffle(spark, large_tables, job):
    n_edges = graph.shared_word_counts(spark, large_tables).count()
    assert (
        0
        < max(collect_plan_metrics(job(spark, large_tables), "shuffleRecordsWritten"))
        < n_edges
    )


def test_walk_storage_and_shuffle_bytes_grow_sublinearly_with_edges(spark):
    def measure(n_users: int) -> np.ndarray:
        user_words_df = spark.range(4 * n_users).selectExpr(
            "id DIV 4 user_id", "hash(id) % 150 AS word"
        )
        walk = graph_walk(word_sets(user_words_df.distinct()), "sim")
        vectors = Vectors.from_rows(
            walk.users.select("user_id", "strength"), walk.n_users
        ).stored()
        product = sum_vectors([walk.direct.terms(vectors)], walk.n_users)
        (total_degree,) = walk.users.agg(F.sum("degree")).first()
        shuffle_bytes = sum(collect_plan_metrics(product.blocks, "shuffleBytesWritten"))
        return np.array(
            [total_degree, get_input_size_bytes(walk.direct.blocks), shuffle_bytes]
        )

    edge_growth, storage_growth, shuffle_growth = measure(8000) / measure(2000)
    assert edge_growth > 15 and storage_growth < 5 and shuffle_growth < 8


def test_salted_join_splits_hot_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    skewed_df = spark.range(30_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    key_counts_df = materialize(
        skewed_df.filter("key <> 1").groupBy("key").agg(count("*").alias("n_rows"))
    )
    joined_df = salted_join(skewed_df, key_counts_df, ["key"], "left")
    assert to_sorted_rows(joined_df.groupBy("n_rows").count()) == [
        (None, 1),
        (1, 14_999),
        (15_000, 15_000),
    ]
    assert (
        max(
            n
            for _, n in to_sorted_rows(joined_df.groupBy(spark_partition_id()).count())
        )
        < 7_000
    )


def test_job_applies_scale_config_but_preserves_session_overrides(
    spark, odd_tables, configure
):
    for key in SCALE_CONFIG:
        spark.conf.unset(key)
    overrides = {"spark.sql.adaptive.skewJoin.enabled": "false"}
    configure(overrides)
    examples.training_features(spark, odd_tables)
    assert {
        key: spark.conf.get(key) for key in SCALE_CONFIG
    } == SCALE_CONFIG | overrides


def test_pruning_does_not_materialize_user_pairs(
    spark, small_tables, settings, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_columns = []

    def write_and_record_columns(writer, *args, **options) -> None:
        written_columns.extend(writer._df.columns)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_columns)
    assert_matches_sql(
        graph.prune_edges(spark, small_tables, settings),
        small_tables,
        graph.PRUNED_EDGES_SQL,
    )
    assert "user_id" in written_columns and "src" not in written_columns


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(sizing.collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(ValueError, match="at most 4 numbers"):
        sizing.collect_bounded(spark.range(5), 4, "numbers")


def test_renumbers_many_groups_across_range_partitions(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(ranking, "FEW_GROUPS", 10)
    users_df = spark.range(3000).selectExpr(
        "id AS user_id", "md5(string(id % 1000)) AS cluster"
    )
    renumbered_rows = to_sorted_rows(ranking.renumber_groups(users_df, "cluster"))
    assert renumbered_rows == [(user, user % 1000) for user in range(3000)]


def test_tree_reduce_merges_partial_results_from_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(reduction, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(reduction, "FAN_IN", 3)
    df = spark.range(200, numPartitions=20).filter(col("id") >= 30)

    def extract_ids(batches):
        return (batch["id"].to_pylist() for batch in batches)

    assert sorted(reduction.tree_reduce(df, 170, extract_ids, add)) == list(
        range(30, 200)
    )

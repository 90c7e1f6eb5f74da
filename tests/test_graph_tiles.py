"""Tests that user pairs and group pairs are generated and aggregated within bounded-size tiles."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, to_sorted_rows
from tests.test_scaling import collect_plan_metrics
from wordprint.operators.graph import (
    set_sizes,
    similarity_edges,
    build_user_graph,
    word_sets,
)
from wordprint.operators.neighbours import nearest_neighbours
from wordprint.operators.pairs import matches_in_tiles


@pytest.fixture(scope="module")
def varied_sets(spark):
    """Build word sets with one rare word each and varied common words, so few share a group."""
    word_expr = "if(id % 4 = 0, -1 - id DIV 12, pmod(hash(id), 30))"
    user_words_df = spark.range(6000).selectExpr(
        "id DIV 4 AS user_id", f"string({word_expr}) AS word"
    )
    return word_sets(user_words_df.distinct())


@pytest.fixture
def tile_entries(monkeypatch):
    """Capture the DataFrames passed to `matches_in_tiles`, in call order."""
    captured_dfs = []

    def spy_matches_in_tiles(entries, n_tiles):
        captured_dfs.append(entries)
        return matches_in_tiles(entries, n_tiles)

    monkeypatch.setattr(
        "wordprint.operators.graph.matches_in_tiles", spy_matches_in_tiles
    )
    return captured_dfs


def most_rows_in_a_task(rows) -> int:
    return max(n for _, n in rows.groupBy(spark_partition_id()).count().collect())


def test_tile_input_partitions_do_not_grow_quadratically_with_users(
    spark, tile_entries
):
    for n_users in (40_000, 120_000):
        word_sets_df = word_sets(
            spark.range(n_users).selectExpr("id AS user_id", "'all' AS word")
        )
        build_user_graph(word_sets_df.coalesce(2), common_users=n_users)
    small_input_max, large_input_max = map(most_rows_in_a_task, tile_entries)
    assert large_input_max < 2 * small_input_max


def test_partitions_are_limited_to_about_one_million_pairs(spark):
    word_sets_df = word_sets(
        spark.range(5000).selectExpr("id AS user_id", "'all' AS word")
    )
    links_df = build_user_graph(word_sets_df, common_users=5000).links
    partition_sizes = [
        n for _, n in links_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5000 * 4999 // 2
    assert max(partition_sizes) < 1_200_000


def test_nearest_neighbours_do_not_materialize_group_links(varied_sets, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    written_columns = []

    def spy_parquet(writer, *args, **options) -> None:
        written_columns.extend(writer._df.columns)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    graph = build_user_graph(varied_sets, common_users=10)
    shuffle_records = collect_plan_metrics(
        nearest_neighbours(graph, 3), "shuffleRecordsWritten"
    )
    assert "user_id" in written_columns and "src" not in written_columns
    assert max(shuffle_records) < graph.group_links.count() / 2


def test_common_word_edges_are_not_shuffled(varied_sets):
    edges_df = build_user_graph(varied_sets, common_users=10).edges()
    checksum_exprs = "count(*)", "bit_xor(xxhash64(*))"
    expected = (
        build_user_graph(varied_sets, common_users=1500)
        .edges()
        .selectExpr(*checksum_exprs)
        .first()
    )
    assert edges_df.selectExpr(*checksum_exprs).first() == expected
    assert (
        max(
            collect_plan_metrics(
                edges_df.selectExpr(*checksum_exprs), "shuffleRecordsWritten"
            )
        )
        < expected[0] / 4
    )


@pytest.mark.parametrize("common_users", [10, 1500])
def test_each_bipartite_pair_is_generated_exactly_once(varied_sets, common_users):
    subset_df = varied_sets.filter("user_id % 3 = 0")
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(*))")
    expected_df = (
        build_user_graph(varied_sets).edges().filter("(src % 3 = 0) <> (dst % 3 = 0)")
    )
    actual_df = build_user_graph(varied_sets, common_users, across=subset_df).edges()
    assert (
        actual_df.selectExpr(*checksum_exprs).first()
        == expected_df.selectExpr(*checksum_exprs).first()
    )


def test_neighbour_totals_are_unchanged_with_more_tile_input_partitions(
    varied_sets, tile_entries, monkeypatch
):
    expected = to_sorted_rows(build_user_graph(varied_sets).neighbour_totals())
    tile_entries.clear()
    monkeypatch.setattr("wordprint.operators.graph.MATCHES_PER_TILE", 40_000)
    graph = build_user_graph(varied_sets, common_users=10)
    _, group_entries_df, _ = tile_entries
    assert most_rows_in_a_task(group_entries_df) < 0.75 * group_entries_df.count()
    assert_same_rows(to_sorted_rows(graph.neighbour_totals()), expected)


@pytest.mark.parametrize("n_popular", [0, 600])
def test_similarity_edges_include_set_sizes_without_joining_edges(
    spark, varied_sets, n_popular
):
    popular_df = spark.range(n_popular).selectExpr("id AS user_id", "'popular' AS word")
    word_sets_df = word_sets(varied_sets.drop("n_words").union(popular_df))
    sizes_df = set_sizes(word_sets_df)
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(*))")
    expected = (
        build_user_graph(word_sets_df, common_users=1500)
        .edges()
        .join(sizes_df.toDF("src", "n_src"), "src")
        .join(sizes_df.toDF("dst", "n_dst"), "dst")
        .selectExpr("src", "dst", "weight", "n_src", "n_dst", "sim", "1 - sim AS dis")
        .selectExpr(*checksum_exprs)
        .first()
    )
    actual_df = similarity_edges(word_sets_df).selectExpr(*checksum_exprs)
    assert (
        max(collect_plan_metrics(actual_df, "numOutputRows", "Join"), default=0)
        < expected[0] / 4
    )
    assert actual_df.collect() == [expected]


def test_tile_input_partitions_stay_bounded_for_common_word(spark, tile_entries):
    max_partition_sizes = []
    for n_users in (40_000, 120_000):
        build_user_graph(
            word_sets(spark.range(n_users).selectExpr("id AS user_id", "'all' AS word"))
        )
        max_partition_sizes.append(most_rows_in_a_task(tile_entries[-1]))
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]

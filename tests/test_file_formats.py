"""Tests for reading and writing CSV files, the wide feature matrix, models and JDBC tables."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import made_up
from tests.support import read_csv_parts, interrupt, to_sorted_rows
from wordprint.functions.network import Network
from wordprint.sources import csv_files, wide_matrix
from wordprint.sources.databases import (
    copy_to_database,
    embedded_database,
    read_database,
)
from wordprint.sources.models import SavedModel, save_model
from wordprint.sources.tables import create_small_df
from wordprint.sources.wide_matrix import read_feature_matrix, write_feature_matrix

VECTORS_SCHEMA = "user_id long, indices array<int>, counts array<long>"
WORDS = sorted(made_up.EDGE_CASE_WORDS)


def read_matrix_text(spark, tmp_path, text: str):
    file = tmp_path / "my matrix.csv"
    file.write_bytes(text.encode())
    vectors_df, words = read_feature_matrix(spark, str(file))
    return to_sorted_rows(vectors_df), words


def test_keyword_list_csv_round_trip(spark, tmp_path):
    path = str(tmp_path / "list")
    csv_files.KEYWORD_LIST_CSV.write(
        create_small_df(spark, "word string", zip(WORDS)), path
    )
    assert to_sorted_rows(csv_files.read_keywords(spark, path)) == list(zip(WORDS))
    assert read_csv_parts(path) == (["Words"], [[word] for word in WORDS])


def test_reads_keyword_list_exported_from_spreadsheet(spark, tmp_path):
    file = tmp_path / "list.csv"
    file.write_bytes(b"\xef\xbb\xbfWords,Note\r\n007,1\r\nnull,\r\n\r\n")
    assert to_sorted_rows(csv_files.read_keywords(spark, str(file))) == [
        ("007",),
        ("null",),
    ]


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    file = tmp_path / "tags.csv"
    file.write_text("FK_TagId,FK_UserId\n1,2\n")
    with pytest.raises(Exception, match="header"):
        csv_files.USER_TAGS_CSV.read(spark, str(file)).collect()


def test_matrix_is_written_as_standard_csv_sorted_by_user(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wide_matrix, "FILE_BYTES", 300)
    dense = np.random.default_rng(0).choice([0, 0, 0, 5, 10, 2**62], (30, len(WORDS)))
    dense[0], dense[1] = 0, 100
    users = [-(2**63), *range(-14, 14), 2**63 - 1]
    rows = [
        (user, row.nonzero()[0].tolist(), row[row > 0].tolist())
        for user, row in zip(users, dense)
    ]
    path = tmp_path / "matrix"
    write_feature_matrix(
        create_small_df(spark, VECTORS_SCHEMA, rows[::-1]), WORDS, str(path)
    )

    assert len(list(path.glob("part-*.csv"))) > 1
    expected_csv_rows = [[str(user), *map(str, row)] for user, row in zip(users, dense)]
    assert read_csv_parts(path) == (["UserID", *WORDS], expected_csv_rows)
    vectors_df, words = read_feature_matrix(spark, str(path))
    assert (to_sorted_rows(vectors_df), words) == (rows, WORDS)


def test_matrix_part_files_are_written_without_driver_rename(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide_matrix.files, "rename", interrupt)
    words = [*(word for word in WORDS if "\r" not in word), "\ue000\n#x "]
    path = tmp_path / "matrix"
    write_feature_matrix(
        create_small_df(spark, VECTORS_SCHEMA, [(7, [0], [5])]), words, str(path)
    )
    assert read_csv_parts(path) == (
        ["UserID", *words],
        [["7", "5", *"0" * (len(words) - 1)]],
    )
    assert {part.suffix for part in path.glob("part-*")} == {".csv"}


def test_very_wide_matrix_gzip_round_trip(spark, tmp_path):
    words = [f"word\n{i:05}" for i in range(30_000)]
    rows = [(1, [29_999], [5]), (2, list(range(0, 30_000, 10)), [7] * 3000)]
    write_feature_matrix(
        create_small_df(spark, VECTORS_SCHEMA, rows),
        words,
        str(tmp_path / "matrix"),
        "gzip",
    )
    vectors_df, header = read_feature_matrix(spark, str(tmp_path / "matrix"))
    assert (to_sorted_rows(vectors_df), header) == (rows, words)
    assert {part.suffix for part in tmp_path.glob("matrix/part-*")} == {".gz"}


def test_reads_matrix_with_decimals_and_key_column_in_any_position(spark, tmp_path):
    text = "A,UserID,b,c\r\n5.0,9007199254740993,0.0,7.9\r\n0.0,0,10.0,0.4\r\n"
    rows = [(0, [1], [10]), (9007199254740993, [0, 2], [5, 7])]
    assert read_matrix_text(spark, tmp_path, text) == (rows, ["A", "b", "c"])


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("1,,5", "not a number"),
        ("1,0,", "not a number"),
        ("1,five,0", "not a number"),
        ("1,NaN,0", "not a number"),
        ("1,0", "3 cells"),
        ("1,0,0,0", "3 cells"),
    ],
)
def test_malformed_matrix_row_fails_the_job(spark, tmp_path, line, message):
    with pytest.raises(Exception, match=message):
        read_matrix_text(spark, tmp_path, f"UserID,a,b\n{line}\n")


def test_rejects_word_that_collides_with_key_column(spark, tmp_path):
    with pytest.raises(ValueError, match="UserID"):
        write_feature_matrix(
            create_small_df(spark, VECTORS_SCHEMA), ["UserID"], str(tmp_path / "matrix")
        )


def test_model_save_and_load_round_trip(spark, tmp_path):
    network = Network.untrained((len(WORDS), 4, 3, 2), seed=1)
    tags = [7000000, 10010000]
    save_model(spark, network, WORDS, tags, str(tmp_path))
    model = SavedModel(spark, str(tmp_path))
    assert (model.words, model.tags, model.network.sizes) == (
        WORDS,
        tags,
        network.sizes,
    )
    assert np.array_equal(model.network.parameters, network.parameters)
    assert read_csv_parts(tmp_path / "vocabulary") == (
        ["keywords"],
        [[word] for word in WORDS],
    )
    expected_tag_rows = [["0", "7000000"], ["1", "10010000"]]
    assert read_csv_parts(tmp_path / "tag_map") == (
        ["index", "FK_TagId"],
        expected_tag_rows,
    )


@pytest.mark.parametrize(
    ("table", "message"),
    [
        ("model_keywords", "vocabulary"),
        ("model_tags", "tag map"),
        ("model_weights", "Layer 2"),
    ],
)
def test_rejects_inconsistent_model_artifacts(spark, tmp_path, table, message):
    rows = made_up.make_model_rows(["a", "b", "c"])
    rows[table].pop()
    with pytest.raises(ValueError, match=message):
        assert SavedModel(spark, made_up.write_tables(tmp_path, **rows)).tags


@pytest.mark.parametrize("days", [[], [None], [1, 1, 2, 15, 28, None]])
def test_jdbc_timestamp_partitions_read_each_row_once(spark, days):
    rows = [
        (user_id, day and datetime(2025, 2, day)) for user_id, day in enumerate(days)
    ]
    source_df = create_small_df(spark, "user_id long, counted_at timestamp_ntz", rows)
    with embedded_database(spark) as url:
        options = {
            **copy_to_database(source_df, url, "counts"),
            "partitionColumn": "counted_at",
        }
        assert to_sorted_rows(read_database(spark, options).select("user_id")) == [
            r[:1] for r in rows
        ]


def test_jdbc_partitions_are_balanced_with_skewed_ids_and_hot_key(spark):
    source_df = spark.range(6000).selectExpr(
        "CASE id % 6 WHEN 0 THEN id WHEN 1 THEN NULL WHEN 2 THEN -(id << 45) ELSE 77 END user_id",
        "nullif(xxhash64(id) % 4, 0) AS message_count",
        "timestamp_ntz '2025-01-01' + make_interval(0, 0, 0, 0, int(id * 0.7)) AS counted_at",
    )
    with embedded_database(spark) as url:
        options = {
            **copy_to_database(source_df.coalesce(1), url, "counts"),
            "numPartitions": "32",
        }
        actual_df = read_database(spark, options).drop("counted_at")
        assert to_sorted_rows(actual_df) == to_sorted_rows(source_df.drop("counted_at"))
        partition_sizes = actual_df.groupBy(spark_partition_id()).count().collect()
    assert max(n_rows for _, n_rows in partition_sizes) < 2 * 6000 / 32

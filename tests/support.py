"""Shared test helpers."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wordprint.operators.graph import word_sets
from wordprint.sources.tables import TABLE_SCHEMAS, create_small_df, get_table_path


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def interrupt(*_: object) -> None:
    raise SimulatedCrash


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = get_table_path(data_dir, table_name)
            source = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.read_parquet(source).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as sorted tuples, with floating-point columns last in the sort key."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _describe_columns(actual) == _describe_columns(expected)
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def create_word_sets_df(
    spark: SparkSession, words_by_user: dict[int, set[str]]
) -> DataFrame:
    rows = [
        (user_id, word) for user_id, words in words_by_user.items() for word in words
    ]
    return word_sets(create_small_df(spark, "user_id long, word string", rows))


def read_csv_parts(output_dir: str | Path) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by all CSV part files and their data rows in order."""
    headers, rows = set(), []
    for part_path in sorted(Path(output_dir).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as file:
            header, *part_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += part_rows
    (header,) = headers
    return list(header), rows


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def _describe_columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]

"""Helpers for building small synthetic corpora and comparing results with reference SQL."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, to_sorted_rows
from wordprint.sources.tables import create_small_df

VOCABULARY = [
    prefix + suffix
    for prefix in "ba de fi go hu ké lü ma no pi".split()
    for suffix in "n r s t x la me ni so tu rak len mit von zug".split()
]


def prose(seed: int, n_words: int) -> list[str]:
    return Random(seed).choices(VOCABULARY, k=n_words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` plus ``extra_schema`` columns."""
    return create_small_df(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", rows
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses itself."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("clash")))


def min_id_per_component(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the smallest non-null id in each index's connected component, or None."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for index in merged:
                components[index] = merged
    non_null_ids = [
        [ids[index] for index in component if ids[index] is not None]
        for component in components
    ]
    return [min(component_ids, default=None) for component_ids in non_null_ids]


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_columns_match_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the SQL query's columns in type and value."""
    expected = run_corpus_sql(data_dir, sql)
    actual = result.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

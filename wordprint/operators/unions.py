"""Helpers for unioning DataFrames that have the same columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def stack(key_column: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Like ``union_all``, but prepend a column holding each DataFrame's key."""
    return union_all(
        df.select(lit(key).alias(key_column), "*") for key, df in dfs.items()
    )

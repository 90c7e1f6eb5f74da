"""Tests for JDBC partition predicates: row coverage, partition balance and index usage."""

import re
import sqlite3
from contextlib import closing
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from wordprint.sources.databases import (
    build_partition_predicates,
    embedded_tables,
)
from wordprint.sources.key_ranges import build_range_predicates

keys = st.none() | st.integers(-3, 3) | st.integers(-(2**63) + 1, 2**63 - 1)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.tuples(keys, st.integers(1, 60))), st.integers(1, 9))
def test_range_predicates_are_disjoint_exhaustive_and_balanced(
    key_counts, n_partitions
):
    rows = list(enumerate(key for key, n_rows in key_counts for _ in range(n_rows)))
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE counts (place, user_id)")
        connection.executemany("INSERT INTO counts VALUES (?, ?)", rows)

        def run_query(statement: str) -> list[tuple]:
            sqlite_sql = re.sub(r"\{fn MOD\((\w+), (\d+)\)}", r"(\1 % \2)", statement)
            return connection.execute(sqlite_sql).fetchall()

        predicates = build_range_predicates(
            run_query, "counts", "user_id", "place", n_partitions
        )
        connection.executemany(
            "INSERT INTO counts VALUES (-1, ?)", zip([None, 0, 17, -(2**62)])
        )
        partitions = [
            run_query(f"SELECT place FROM counts WHERE {predicate}")
            for predicate in predicates
        ]
    assert sorted(sum(partitions, [])) == list(zip([-1] * 4 + [*range(len(rows))]))
    assert len(partitions) <= n_partitions + 1
    assert max(map(len, partitions)) <= 1.7 * len(rows) / n_partitions + 6


def test_partition_predicates_use_index_range_scans(spark):
    counts_df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, 77, xxhash64(id DIV 5)) AS user_id",
        "id AS message_count",
        "'a' AS word",
    )
    with embedded_tables(spark, {"counts": counts_df}) as tables:
        options, n_visited = tables["counts"] | {"numPartitions": "12"}, 0
        predicates = build_partition_predicates(spark, options)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(options["url"])
        ) as connection:
            statement = connection.createStatement()
            statement.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")

            def fetch_scalar(query: str) -> object:
                with closing(statement.executeQuery(query)) as result:
                    result.next()
                    return result.getObject(1)

            hinted_table = "counts --DERBY-PROPERTIES index=counts_id\n"
            for predicate in predicates:
                n_rows = fetch_scalar(
                    f"SELECT COUNT(message_count) FROM {hinted_table} WHERE {predicate}"
                )
                plan = fetch_scalar("VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()")
                assert n_rows < 1.3 * 20_000 / 12 and "Index Scan" in plan
                n_visited += int(re.search(r"Number of rows visited=(\d+)", plan)[1])
    # The hot key is split across partitions, and each of them scans all of its index entries.
    assert n_visited < 3 * 20_000

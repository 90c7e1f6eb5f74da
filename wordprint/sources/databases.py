"""Read source tables from SQL databases over JDBC.

Each table is configured with Spark's JDBC options: ``url`` and ``dbtable``, and optionally
``user``, ``password``, ``partitionColumn`` or ``numPartitions``. If the database uses different
column names, ``dbtable`` can be a subquery that aliases them.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from functools import partial, reduce
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wordprint.session import run_concurrently
from wordprint.sources.key_ranges import build_range_predicates
from wordprint.sources.scratch import is_local_mode

# More connections than this tend to slow a database down rather than speed the read up.
MAX_CONNECTIONS = 32
JDBC_FETCH_SIZE = 10_000
MIN_SHARD_ROWS = 20_000
# Small enough that sums of its squares fit in a 32-bit integer.
_BUCKET_PRIME = 1009
# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"
# Maximum length of a string that Derby can group by, in UTF-16 code units.
_DERBY_MAX_VARCHAR_LENGTH = 32_672


def read_database(
    spark: SparkSession, options: Mapping[str, str], where: str = "1 = 1"
) -> DataFrame:
    """Read the rows matching ``where`` over parallel connections, each row exactly once.

    Partitions are balanced by row count: each covers a range of user IDs or part of one skewed
    user; see ``key_ranges``. Index ``user_id`` to avoid a full table scan per connection. To split
    another column into equal-width ranges instead, set it as ``partitionColumn``.
    """
    options = _with_default_options(spark, options)
    if "partitionColumn" in options:
        options["dbtable"] = (
            f"(SELECT * FROM {options['dbtable']} WHERE {where}) chosen"
        )
        return _read_range_partitioned(spark, options)
    predicates = [
        f"{predicate} AND {where}"
        for predicate in build_partition_predicates(spark, options)
    ]
    properties = {name: str(value) for name, value in options.items()}
    url = properties.pop("url")
    table = properties.pop("dbtable")
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return df.toDF(*map(str.lower, df.columns))


def read_word_totals(
    spark: SparkSession, options: Mapping[str, str], where: str = "1 = 1"
) -> DataFrame:
    """Sum the word counts matching ``where`` by user and word, pushed down to the database.

    Rows with a null user, word or count are excluded. A skewed user is partitioned by word length,
    so each total is transferred only once. Words that differ in trailing spaces remain distinct in
    any database. If the database's collation is case- or accent-insensitive, set the ``collation``
    option to a binary collation.
    """
    options = _with_default_options(spark, options)
    options.pop("partitionColumn", None)
    word_expr = " COLLATE ".join(filter(None, ("word", options.pop("collation", None))))
    length_expr = "{fn LENGTH({fn CONCAT(word, '.')})}"
    not_null_filter = (
        "user_id IS NOT NULL AND word IS NOT NULL AND message_count IS NOT NULL"
    )

    def read_partition_totals(predicate: str) -> DataFrame:
        counts_sql = (
            f"SELECT user_id, {word_expr} AS word, {length_expr} AS width, "
            "CAST(message_count AS DECIMAL(31, 0)) AS amount "
            f"FROM {options['dbtable']} WHERE {predicate} AND {not_null_filter} AND {where}"
        )
        totals_sql = (
            f"SELECT user_id, word, SUM(amount) AS amount FROM ({counts_sql}) counts"
        )
        subquery = f"({totals_sql} GROUP BY user_id, word, width) totals"
        return _load_jdbc(spark, options | {"dbtable": subquery}).selectExpr(
            "bigint(user_id)", "string(word)", "bigint(amount) AS message_count"
        )

    predicates = build_partition_predicates(
        spark, options, f"{{fn MOD(COALESCE({length_expr}, 0), {_BUCKET_PRIME})}}"
    )
    return reduce(lambda acc, df: acc.union(df), map(read_partition_totals, predicates))


def build_partition_predicates(
    spark: SparkSession, options: Mapping[str, object], bucket_expr: str | None = None
) -> list[str]:
    """Return one predicate per connection. Lookup tables without ``user_id`` need only one."""
    options = _with_default_options(spark, options)
    table_df = _load_jdbc(spark, options)
    n_connections = int(options["numPartitions"])
    if "user_id" not in table_df.columns or n_connections == 1:
        return ["1 = 1"]

    def run_query(statement: str) -> list[tuple]:
        rows = _load_jdbc(
            spark, options | {"dbtable": f"({statement}) histogram"}
        ).collect()
        return [
            tuple(None if value is None else int(value) for value in row)
            for row in rows
        ]

    bucket_expr = bucket_expr or _build_bucket_expr(table_df.drop("user_id"))
    return build_range_predicates(
        run_query, options["dbtable"], "user_id", bucket_expr, n_connections
    )


def _with_default_options(
    spark: SparkSession, options: Mapping[str, object]
) -> dict[str, object]:
    n_connections = min(MAX_CONNECTIONS, spark.sparkContext.defaultParallelism)
    return {"numPartitions": n_connections, "fetchsize": JDBC_FETCH_SIZE, **options}


def _build_bucket_expr(rows: DataFrame) -> str:
    """Build a SQL expression that hashes each row to a bucket, in portable JDBC escape syntax."""
    has_timestamp = any(dtype.startswith("timestamp") for _, dtype in rows.dtypes)
    hash_inputs = []
    for name, dtype in rows.dtypes:
        if (
            dtype in ("int", "bigint")
            or dtype.startswith("decimal")
            and dtype.endswith(",0)")
        ):
            hash_inputs.append(f"MOD({name}, {_BUCKET_PRIME})")
        elif dtype.startswith("timestamp"):
            hash_inputs += [f"HOUR({name})", f"MONTH({name})"]
        elif dtype == "string" and not has_timestamp:
            hash_inputs.append(f"LENGTH({name})")
    terms = (
        f"{31**i % _BUCKET_PRIME} * COALESCE({{fn {expr}}}, 0)"
        for i, expr in enumerate(hash_inputs)
    )
    return f"ABS({{fn MOD({' + '.join(['0', *terms])}, {_BUCKET_PRIME})}})"


def _read_range_partitioned(
    spark: SparkSession, options: dict[str, object]
) -> DataFrame:
    """Read a table in equal-width ranges of ``partitionColumn``.

    The outer ranges are unbounded and the first includes nulls, so no rows are lost.
    """
    partition_column = options.pop("partitionColumn")
    if "lowerBound" not in options:
        query = f"SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {options['dbtable']}"
        bounds_df = _load_jdbc(spark, {**options, "dbtable": f"({query}) bounds"})
        low, high = bounds_df.selectExpr("string(low)", "string(high)").first()
        if low is None:
            return _load_jdbc(spark, options)
        options.update(lowerBound=low, upperBound=high)
    return _load_jdbc(spark, {**options, "partitionColumn": partition_column})


@contextmanager
def embedded_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Copy a table into embedded databases and yield a DataFrame that reads it back over JDBC.

    This allows testing a database job without a server. Derby is very slow with concurrent
    writers, so each core loads one shard of the rows into a separate database.
    """
    spark = rows.sparkSession
    n_shards = min(
        spark.sparkContext.defaultParallelism, 1 + rows.count() // MIN_SHARD_ROWS
    )
    shard_expr = pmod(xxhash64(*rows.columns), lit(n_shards))
    with ExitStack() as stack:
        urls = [stack.enter_context(embedded_database(spark)) for _ in range(n_shards)]
        copy_tasks = (
            partial(
                copy_to_database,
                rows.filter(shard_expr == shard).coalesce(1),
                url,
                "shard",
            )
            for shard, url in enumerate(urls)
        )
        read_options = {
            "numPartitions": max(1, spark.sparkContext.defaultParallelism // n_shards)
        }
        shard_dfs = [
            read_database(spark, options | read_options)
            for options in run_concurrently(spark, copy_tasks)
        ]
        yield reduce(lambda acc, df: acc.union(df), shard_dfs)


@contextmanager
def embedded_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], groupable: bool = False
) -> Iterator[dict[str, dict[str, str]]]:
    """Copy tables into one embedded database, index ``user_id``, and yield their JDBC options."""
    with embedded_database(spark) as url:
        options = {
            name: copy_to_database(df.coalesce(1), url, name, groupable)
            for name, df in tables.items()
        }
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(url)
        ) as connection:
            for name in tables:
                connection.createStatement().execute(
                    f"CREATE INDEX {name}_id ON {name} (user_id)"
                )
        yield options


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a process-local, in-memory Derby database, and drop it on exit."""
    if not is_local_mode(spark):
        raise ValueError(
            "On a cluster, name a real database for each table in the settings"
        )
    jvm = spark._jvm
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Otherwise Derby sizes its sort buffer by declared column width and merges thousands of runs.
    jvm.System.setProperty("derby.storage.sortBufferMax", str(10 * JDBC_FETCH_SIZE))
    url = f"jdbc:derby:memory:wordprint-{uuid4().hex}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        try:
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


def copy_to_database(
    rows: DataFrame, url: str, table: str, groupable: bool = False
) -> dict[str, str]:
    """Create a database table from ``rows`` and return the JDBC options for reading it.

    Set ``groupable`` to allow grouping by ``word``. The copy then fails if any word is longer than
    32,672 characters.
    """
    options = {"url": url, "dbtable": table}

    def write_jdbc(df: DataFrame, mode: str = "error", **extra_options: str) -> None:
        # Spark quotes column names, so uppercase them to match unquoted SQL identifiers.
        writer = df.toDF(*map(str.upper, df.columns)).write.format("jdbc").mode(mode)
        writer.options(**options, **extra_options, batchsize=JDBC_FETCH_SIZE).save()

    if groupable and "word" in rows.columns:
        write_jdbc(
            rows.dropna(subset="word"),
            createTableColumnTypes=f"WORD VARCHAR({_DERBY_MAX_VARCHAR_LENGTH})",
        )
        # Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column.
        write_jdbc(rows.filter("word IS NULL").drop("word"), "append")
    else:
        write_jdbc(rows)
    return options


def _load_jdbc(spark: SparkSession, options: Mapping[str, object]) -> DataFrame:
    df = spark.read.format("jdbc").options(**options).load()
    return df.toDF(*map(str.lower, df.columns))

"""Intermediate tables on shared storage.

A DataFrame that is reused, or that feeds the next iteration of a loop, is written to the directory
configured in ``spark.checkpoint.dir``. This truncates its lineage, protects it from executor loss,
and gives the planner accurate size statistics.
"""

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wordprint.sources import files

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    # A row can be a matrix tile of several megabytes, so check the page size after every row.
    "parquet.page.size.row.check.min": 1,
}

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordprint-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _app_scratch_dirs:
        scratch_dir = f"{shared_dir.rstrip('/')}/wordprint-{uuid4().hex}"
        file_system, path = files.resolve_path(spark, scratch_dir)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _app_scratch_dirs[cache_key] = scratch_dir
    return f"{_app_scratch_dirs[cache_key]}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back."""
    table_dir = new_scratch_path(df.sparkSession, "table")
    df.write.options(**_WRITE_OPTIONS).parquet(table_dir, compression=compression)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(table_dir)
    _materialized_dirs[materialized_df] = table_dir
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``materialize``. They must not be read again.

    Other DataFrames are ignored, so this can never delete source or output data.
    """
    for df in dfs:
        if table_dir := _materialized_dirs.pop(df, None):
            file_system, path = files.resolve_path(df.sparkSession, table_dir)
            file_system.delete(path, True)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, read from the Parquet footers."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()

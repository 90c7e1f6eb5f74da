"""Helpers to read corpus tables, materialize intermediate results and sample training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from wordprint.sources.scratch import materialize
from wordprint.sources.tables import get_table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, clean up its shuffle files, and read it back.

    Spark would otherwise keep those files until a later garbage collection, so a multi-step job
    would need enough disk space for all of its shuffles at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` distinct rows by hash, independently of partitioning and row order."""
    sample_key = xxhash64(lit(seed), *rows.columns) / 2.0**64 + 0.5
    # Pre-filter so that each task does not send a full ``size`` rows to the global sort.
    candidates = rows.filter(sample_key <= 2 * size / max(rows.count(), 1))
    return candidates.distinct().orderBy(sample_key).limit(size)

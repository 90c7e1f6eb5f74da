"""Schemas and helpers for the source tables and saved model tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "user_word_raw": "user_id long, word string, message_count long, counted_at timestamp_ntz",
    "user_tags": "user_id long, tag_id long",
    "user_degrees": "user_id long, retweet_out_degree long, like_out_degree long",
    "user_memberships": "user_id long, tag_id long, membership double",
    "curated_keywords": "word string",
    "model_keywords": "word string",
    "model_tags": "tag_index long, tag_id long",
    "model_weights": "layer long, unit long, activation string, bias double, weights array<double>",
}


def get_table_path(base_dir: str, table_name: str) -> str:
    return f"{base_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(base_dir, table_name)
    )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast columns to match a table's schema. Only ``counted_at`` is optional."""
    if "counted_at" not in df.columns:
        df = df.withColumn("counted_at", lit(None))
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def compute_content_hash(df: DataFrame) -> str:
    """Return a content hash that is independent of row order and storage location."""
    # Hash as JSON so that rows differing only in which column is null get different hashes.
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{n_rows}x{int(hash_sum or 0) % 2**64:016x}"


def create_small_df(spark: SparkSession, schema: str, rows=()) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow: known size, no Python worker needed."""
    struct_type = StructType.fromDDL(schema)
    columns = [list(column) for column in zip(*rows)] or [[] for _ in struct_type]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct_type)), struct_type
    )

"""Read source tables as streams and merge streams into keyed tables."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from wordprint.settings import Settings
from wordprint.sources import files
from wordprint.sources.keyed_table import KeyedTable
from wordprint.sources.outputs import VersionedOutput
from wordprint.sources.tables import (
    TABLE_SCHEMAS,
    compute_content_hash,
    read_table,
    get_table_path,
)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_dir: str,
    settings: Settings,
) -> DataFrame:
    """Read a table as a file stream, spreading its current files over bounded micro-batches.

    A directory is streamed in place, so later runs pick up newly added files. A single file cannot
    be streamed directly, so its rows are copied once into several files under ``job_dir``. A later
    run fails if the content of the original file has changed.
    """
    n_batches = settings.stream_batches
    path = get_table_path(data_dir, table_name)
    if files.is_file(spark, path):
        source_df = read_table(spark, data_dir, table_name)
        staging = VersionedOutput(spark, f"{job_dir}/{table_name}_feed")
        content_hash = compute_content_hash(source_df)
        if not staging.current():
            rows_per_file = ceil(source_df.count() / n_batches)
            staging.publish(
                content_hash,
                source_df.write.option("maxRecordsPerFile", rows_per_file).parquet,
            )
        if staging.current().label != content_hash:
            raise ValueError(
                f"{path} has changed; to stream new rows, add files to a folder"
            )
        path = staging.current().path
    n_files = len(
        spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path).inputFiles()
    )
    files_per_batch = min(max(1, ceil(n_files / n_batches)), settings.max_batch_files)
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def run_stream(
    stream_df: DataFrame,
    target_table: KeyedTable,
    after_batch: Callable[[str], None] | None = None,
    cohort_df: DataFrame | None = None,
) -> None:
    """Merge all available input into ``target_table``, resuming from the last checkpoint.

    A materialized ``cohort_df`` restricts the rows to its users. ``after_batch`` is called with the
    name of each merged batch to update derived tables. An interrupted batch is retried under the
    same name, so every keyed table applies it exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if batch_name in target_table.batches():
            # Already merged, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            target_table.merge(
                batch_name,
                (
                    batch_df
                    if cohort_df is None
                    else batch_df.join(cohort_df, "user_id", "semi")
                ),
            )
        if after_batch:
            after_batch(batch_name)

    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{target_table.folder}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

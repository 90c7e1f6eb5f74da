"""Read and write the wide user-by-word matrix as CSV.

The file has thousands of columns, whose names are words that may differ only in case, and nearly
all cells are zero. It is therefore never loaded as a wide DataFrame: each line is serialized from,
and parsed into, a sparse row ``(user_id, indices, counts)``, handling runs of zeros in bulk.
"""

import csv
import io
import re
from collections import Counter
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    repeat,
    replace,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from wordprint.sizing import compute_num_tasks
from wordprint.sources import files
from wordprint.sources.scratch import materialize, delete_materialized

KEY_HEADER = "UserID"
FILE_BYTES = 512 * 2**20
# Matches any number of zero cells plus the next cell. Matching zeros in chunks is much faster.
_ZERO_RUN_PATTERN = f"((?:{'0,' * 32})*+(?:0,)*+[^,]*),"


def write_feature_matrix(
    vectors_df: DataFrame, words: Sequence[str], path: str, compression: str = "none"
) -> None:
    """Write sparse vectors as CSV part files, sorted by user ID, with a header in each file."""
    if KEY_HEADER in words:
        raise ValueError(
            f"The word {KEY_HEADER!r} would collide with the matrix's key column"
        )
    spark = vectors_df.sparkSession
    vectors_df = materialize(vectors_df.select("user_id", "indices", "counts"))
    n_users = vectors_df.count()
    header = _format_header([KEY_HEADER, *words])
    header_lines = split(lit(header), "\n")
    lines_df = spark.range(1, numPartitions=1).select(explode(header_lines))
    if n_users:
        # Dense lines are about 100x larger than sparse rows, so partition by the output size.
        n_files = compute_num_tasks(spark, n_users * 2 * len(words), FILE_BYTES)
        is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
        lines_df = (
            vectors_df.repartitionByRange(n_files, "user_id")
            .sortWithinPartitions("user_id")
            .select(
                is_first_in_partition.alias("opens"),
                array(_format_dense_row(len(words))).alias("own"),
            )
            .select(
                explode(
                    coalesce(when(col("opens"), concat(header_lines, "own")), "own")
                )
            )
        )
    _write_lines(lines_df, header, path, compression)
    delete_materialized(vectors_df)


def read_feature_matrix(
    spark: SparkSession, path: str, any_order: bool = False
) -> tuple[DataFrame, list[str]]:
    """Read a CSV matrix and return its sparse vectors and the words in its header.

    The key column may be in any position. Decimal values are truncated to integers. A blank or
    non-numeric cell, or a line with the wrong number of columns, fails the job that reads it.
    """
    lines_df = spark.read.schema("value string").text(path)
    header = _read_header(spark, unquote(min(lines_df.inputFiles())))
    column_names = next(csv.reader(io.StringIO(header, newline="")))
    if column_names.count(KEY_HEADER) != 1:
        raise ValueError(f"The matrix needs exactly one column named {KEY_HEADER!r}")
    key_index = column_names.index(KEY_HEADER)
    words = column_names[:key_index] + column_names[key_index + 1 :]
    if duplicates := [
        word for word, n_columns in Counter(words).items() if n_columns > 1
    ]:
        raise ValueError(f"The matrix repeats the header {duplicates[0]!r}")
    if not any_order and words != sorted(words):
        raise ValueError("The matrix's words must be in code-point order")

    line = col("value")
    user_id = substring_index(substring_index(line, ",", key_index + 1), ",", -1)
    # Append a sentinel cell to terminate the last run. Its index equals the line's column count.
    terminated_line = replace(concat(line, lit(",1,")), lit(".0,"), lit(","))
    runs = regexp_extract_all(terminated_line, lit(_ZERO_RUN_PATTERN))
    header_lines = split(lit(header), "[\r\n]")
    vectors_df = (
        lines_df.filter((line != "") & ~array_contains(header_lines, line))
        .select(_parse_integer(user_id).alias("user_id"), runs.alias("runs"))
        .select(
            "user_id",
            _extract_nonzero_cells(col("runs"), len(column_names), key_index).alias(
                "cells"
            ),
        )
        .select(
            "user_id",
            transform("cells.column", lambda i: i - (i > key_index).cast("int")).alias(
                "indices"
            ),
            col("cells.count").alias("counts"),
        )
    )
    return vectors_df, words


def _write_lines(lines_df: DataFrame, header: str, path: str, compression: str) -> None:
    """Write preformatted lines verbatim to files with a ``.csv`` extension."""
    writer = lines_df.write.options(
        maxRecordsPerFile=0, compression=compression, lineSep="\n"
    )
    if "\r" not in header and "\n\n" not in header:
        # Pick special characters absent from the data so the CSV writer leaves lines unchanged.
        sep, quote, comment, *_ = sorted({*map(chr, range(0xE000, 0xF900))} - {*header})
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        writer.options(
            sep=sep, quote=quote, escape=quote, comment=comment, **whitespace_options
        ).csv(path)
        return
    # The CSV writer would still quote carriage returns and skip empty lines. The text writer does
    # neither, but its file extension is not configurable, so rename the files afterwards.
    writer.text(path)
    for name in files.list_names(lines_df.sparkSession, path):
        if ".txt" in name:
            new_name = name.replace(".txt", ".csv")
            files.rename(lines_df.sparkSession, f"{path}/{name}", f"{path}/{new_name}")


def _format_dense_row(n_words: int) -> Column:
    indices = col("indices")

    def format_entry(count: Column, position: Column) -> Column:
        n_zeros = indices[position] - coalesce(get(indices, position - 1), lit(-1)) - 1
        return concat(repeat(lit(",0"), n_zeros), lit(","), count.cast("string"))

    last_index = coalesce(try_element_at(indices, lit(-1)), lit(-1))
    return concat(
        col("user_id").cast("string"),
        array_join(transform("counts", format_entry), ""),
        repeat(lit(",0"), n_words - 1 - last_index),
    )


def _extract_nonzero_cells(runs: Column, n_columns: int, key: int) -> Column:
    """Return the column index and value of each nonzero word cell."""

    def append_cell(cells: Column, run: Column) -> Column:
        text = substring_index(run, ",", -1)
        n_zeros = shiftright(octet_length(run) - octet_length(text), 1)
        prev_index = coalesce(try_element_at(cells, lit(-1))["column"], lit(-1))
        cell = struct(
            (prev_index + n_zeros + 1).alias("column"),
            _parse_integer(text).alias("count"),
        )
        return array_append(cells, cell)

    def is_nonzero_word_cell(cell: Column) -> Column:
        return ~cell["column"].isin(key, n_columns) & (cell["count"] != 0)

    def validate_and_filter(cells: Column) -> Column:
        error = raise_error(
            f"A matrix line does not have the header's {n_columns} cells"
        )
        has_expected_width = element_at(cells, -1)["column"] == n_columns
        return when(
            has_expected_width, F.filter(cells, is_nonzero_word_cell)
        ).otherwise(error)

    empty_cells = array().cast("array<struct<column: int, count: long>>")
    return aggregate(runs, empty_cells, append_cell, validate_and_filter)


def _parse_integer(text: Column) -> Column:
    return coalesce(
        text.try_cast("long"),
        text.try_cast("decimal(38, 18)").try_cast("long"),
        raise_error(format_string("Matrix cell '%s' is not a number", text)),
    )


def _format_header(names: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(names)
    return buffer.getvalue().removesuffix("\r\n")


def _read_header(spark: SparkSession, file: str) -> str:
    """Return the CSV header: the text before the first unquoted line break."""
    n_bytes = 2**16
    while True:
        head_bytes = files.read_head_bytes(spark, file, n_bytes)
        header = re.match(rb'(?:[^"\r\n]+|"[^"]*")*+', head_bytes).group()
        if (
            head_bytes[len(header) :].startswith((b"\r", b"\n"))
            or len(head_bytes) < n_bytes
        ):
            return header.decode("utf-8-sig")
        n_bytes *= 4

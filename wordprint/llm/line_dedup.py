"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions.

The counting stage shuffles only line hashes and produces one sorted array per host. Regardless of
host size, the array length is bounded by the mean lines per page divided by the ratio. If the
arrays are small enough, Spark broadcasts them and never shuffles the text; otherwise large hosts
are salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    lower,
    nullif,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from wordprint.llm.tables import store
from wordprint.operators.skew import salted_join
from wordprint.sources.scratch import delete_materialized

MAX_PAGE_RATIO = 0.02
MIN_PAGES = 5


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_PAGE_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove each host's boilerplate from ``text`` and add ``n_lines`` and ``n_lines_dropped``.

    A line is boilerplate if the fraction of the host's pages containing it is strictly greater
    than ``max_ratio``. It must also appear on at least ``min_pages`` pages; otherwise every line of
    a small host would qualify. Lines are split on line feeds and trimmed before comparison.

    Every row counts as a page, including duplicates and rows without text, and a line counts at
    most once per page. Blank lines are kept, and retained lines keep their order and content.
    A page whose lines are all removed is kept with empty text. Null text stays null and, like empty
    text, has zero lines. Pages with a null host are unchanged. Empty input returns no rows.
    Text is never truncated, and existing columns with the two output names are overwritten.

    If ``count_copies`` is false, a host's pages with the same lines count as one page in both the
    numerator and the denominator, so text that is only duplicated as a whole stays intact.
    """
    host = (col(host) if isinstance(host, str) else host).alias("host")
    line_hashes = array_distinct(
        transform(_split_lines(col("text")), _line_hash)
    ).alias("lines")
    page_hashes = pages.select(host, line_hashes).filter("host IS NOT NULL")
    page_hashes = store(page_hashes if count_copies else page_hashes.distinct())
    boilerplate_hashes = _find_boilerplate_hashes(page_hashes, max_ratio, min_pages)
    delete_materialized(page_hashes)

    n_lines, n_kept = (coalesce(array_size(name), lit(0)) for name in ("lines", "kept"))
    text = when(n_kept < n_lines, array_join("kept", "\n")).otherwise(col("text"))
    cleaned_row = (
        col("row")
        .withField("text", text)
        .withField("n_lines", n_lines.cast("long"))
        .withField("n_lines_dropped", (n_lines - n_kept).cast("long"))
    )
    # Pair each line with its hash. A separate hash column would be recomputed for every line once
    # Spark inlines this expression into a downstream filter.
    hashed_lines = transform(
        "lines", lambda line: struct(line.alias("text"), _line_hash(line))
    )
    kept_lines = F.filter(
        hashed_lines, lambda line: ~_in_sorted_array(line["hash"], col("boilerplate"))
    )
    kept_lines = transform(kept_lines, lambda line: line["text"])
    page_rows = pages.select(host, "text", struct("*").alias("row"))
    return (
        salted_join(page_rows, boilerplate_hashes, ["host"], "left")
        .withColumn("lines", _split_lines(col("text")))
        .withColumn("kept", kept_lines)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _find_boilerplate_hashes(
    page_hashes: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Materialize ``(host, n_rows, boilerplate)``: page count and sorted hashes of lines to drop."""
    page_counts = store(page_hashes.groupBy("host").agg(count("*").alias("n_rows")))
    repeated_lines = (
        page_hashes.select("host", explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(count("line").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    return store(
        salted_join(repeated_lines, page_counts, ["host"])
        .filter(col("n_pages") / col("n_rows") > max_ratio)
        .groupBy("host", "n_rows")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )


def _split_lines(text: Column) -> Column:
    return split(nullif(text, lit("")), "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(" \t\v\f\r"))
    return when(trimmed != "", xxhash64(trimmed)).alias("hash")


def _in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, so huge boilerplate pages stay cheap. Null never matches."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    exponents = sequence(log2(array_size(sorted_array)).cast("int"), lit(0))
    candidate = get(sorted_array, aggregate(exponents, lit(0), advance))
    return coalesce(candidate == value, lit(False))

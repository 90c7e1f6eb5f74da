"""Readers and writers for the narrow CSV files that jobs exchange with other tools.

Words round-trip unchanged, including any whitespace, quotes or line breaks, and empty strings
remain distinct from nulls.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from wordprint.sources.scratch import materialize

_CSV_DIALECT = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Set nullValue to a random sentinel; otherwise Spark reads a quoted empty string as null.
_READ_OPTIONS = {
    **_CSV_DIALECT,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": uuid4().hex,
}


@dataclass(frozen=True)
class CsvSchema:
    """A CSV file's schema, with each column as (CSV header, DataFrame column name, data type)."""

    columns: Sequence[tuple[str, str, str]]

    def write(self, rows: DataFrame, path: str) -> None:
        """Write a folder of part files, each with a header row."""
        columns = (col(name).alias(header) for header, name, _ in self.columns)
        rows.select(*columns).write.csv(path, **_WRITE_OPTIONS)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or folder, failing on a header mismatch or a malformed value."""
        return spark.read.csv(
            path,
            schema=", ".join(
                f"`{header}` {dtype}" for header, _, dtype in self.columns
            ),
            # Only string columns can contain line breaks, so numeric files stay splittable.
            multiLine=any(dtype == "string" for _, _, dtype in self.columns),
            **_READ_OPTIONS,
        ).toDF(*(name for _, name, _ in self.columns))


KEYWORD_LIST_CSV = CsvSchema([("Words", "word", "string")])
VOCABULARY_CSV = CsvSchema([("keywords", "word", "string")])
USER_TAGS_CSV = CsvSchema(
    [("FK_UserId", "user_id", "long"), ("FK_TagId", "tag_id", "long")]
)
TAG_MAP_CSV = CsvSchema([("index", "tag_index", "int"), ("FK_TagId", "tag_id", "long")])
CLUSTERS_CSV = CsvSchema(
    [
        ("Concept", "concept", "string"),
        ("Class", "cluster", "int"),
        ("UserID", "user_id", "long"),
    ]
)
WORD_REPORT_CSV = CsvSchema(
    [
        ("Word", "word", "string"),
        ("Users", "n_users", "long"),
        ("Listed", "listed", "boolean"),
    ]
)


def build_edge_list_schema(measure: str) -> CsvSchema:
    """Return the schema of an edge list with a ``weight``, ``sim`` or ``dis`` column."""
    dtype = {"weight": "long", "sim": "double", "dis": "double"}[measure]
    return CsvSchema(
        [
            ("UserID_x", "src", "long"),
            ("UserID_y", "dst", "long"),
            (measure, measure, dtype),
        ]
    )


def read_keywords(spark: SparkSession, path: str, header: str = "Words") -> DataFrame:
    """Read one column of a curated keyword list as strings, ignoring any other columns."""
    return spark.read.csv(path, multiLine=True, **_READ_OPTIONS).select(
        col(header).alias("word")
    )


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a small report as a single file, using its column names as the header."""
    CsvSchema([(name, name, dtype) for name, dtype in report_df.dtypes]).write(
        report_df.coalesce(1), path
    )


def write_scores(scores_df: DataFrame, n_classes: int, path: str) -> None:
    """Write ``(user_id, scores)`` sorted by ascending user ID, with one column per class index."""
    columns = (col("scores")[index].alias(str(index)) for index in range(n_classes))
    # Materialize first: the sort samples its input, which would otherwise run inference twice.
    materialized_df = materialize(scores_df.select("user_id", *columns))
    _build_score_schema(n_classes).write(materialized_df.orderBy("user_id"), path)


def read_scores(spark: SparkSession, n_classes: int, path: str) -> DataFrame:
    """Read a score file as ``(user_id, scores)``."""
    df = _build_score_schema(n_classes).read(spark, path)
    return df.select("user_id", array(*map(str, range(n_classes))).alias("scores"))


def _build_score_schema(n_classes: int) -> CsvSchema:
    class_columns = [(str(index), str(index), "double") for index in range(n_classes)]
    return CsvSchema([("UserID", "user_id", "long"), *class_columns])

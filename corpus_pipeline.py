"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a Spark session, the output of the previous stage, and the input data directory.
Its result is materialized as Parquet in the shared directory and read back, so losing an executor
never recomputes an earlier stage. All stages except the last preserve the input columns, whatever
their names, and every stage returns an empty result for empty input. No stage truncates texts,
regardless of their length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from wordprint.llm.decontamination import find_contamination
from wordprint.llm.line_dedup import drop_boilerplate_lines
from wordprint.llm.minhash_dedup import drop_near_duplicates
from wordprint.llm.quality import score_quality
from wordprint.llm.queries import train_quality_classifier, token_round_trip
from wordprint.llm.tables import read_corpus, store
from wordprint.sources.scratch import delete_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is treated as empty, and duplicates get the same prediction. If there are no labels,
    all documents are kept. A score equal to the threshold is accepted.
    """
    scored_df = score_quality(
        _packed(docs, "text"), train_quality_classifier(docs, sf_dir)
    )
    return scored_df.filter("predicted = 1").select("document.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from the texts and recompute ``n_chars``.

    Documents containing only boilerplate are dropped. Documents with no lines removed are returned
    unchanged, even if their text is null or empty. A line exactly at the ratio threshold is kept.
    Duplicate pages and rows count as one page and are all kept for the next stage to deduplicate.
    """
    cleaned_df = drop_boilerplate_lines(
        _packed(docs, "source", "text"), count_copies=False
    )
    is_unchanged = col("n_lines_dropped") == 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
        document = document.withField("n_chars", n_chars)
    return _unpacked(
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S")), document
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Near duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Duplicate
    rows are reduced to one. Documents without words never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an n-gram from a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    scanned_df = find_contamination(
        _packed(docs, "text"), read_corpus(spark, sf_dir, "benchmark")
    )
    return scanned_df.filter("n_hit = 0").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text.

    Null or empty text produces no tokens. Duplicate rows are encoded separately.
    """
    return token_round_trip(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs


def _packed(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Pack each row into a struct so that columns added by an operator cannot overwrite it."""
    return docs.select(*required_cols, struct("*").alias("document"))


def _unpacked(df: DataFrame, document: Column) -> DataFrame:
    return df.select(document.alias("document")).select("document.*")

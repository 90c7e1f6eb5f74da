"""Queries that run each corpus operator on its full table with production parameters.

Each query takes a Spark session and the data directory. Large outputs are reported as hashes so
that two runs can be compared row by row. Where a result can be expressed in SQL, the equivalent
DuckDB query is defined next to the function.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    unhex,
    when,
    zip_with,
)

from wordprint.llm import bpe, byte_bpe, line_dedup
from wordprint.llm.boosting import Forest
from wordprint.llm.decontamination import find_contamination
from wordprint.llm.embedding_dedup import find_near_duplicate_vectors
from wordprint.llm.filter_audit import audit_filters, flag_duplicates
from wordprint.llm.html_extraction import extract_main_text, fit_block_labeller
from wordprint.llm.language_id import fit_language_model, identify_languages
from wordprint.llm.minhash_dedup import near_duplicate_groups
from wordprint.llm.quality import fit_quality_model, score_quality
from wordprint.llm.sharding import assign_shards, shard_for_key
from wordprint.llm.substring_dedup import remove_repeated_passages
from wordprint.llm.tables import read_corpus, store
from wordprint.llm.whitening import fit_whitening, identity_error, whiten

N_SHARDS = 8
N_COMPONENTS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_main_blocks"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the documents for evaluation."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = score_quality(documents, train_quality_classifier(documents, data_dir))
    return scored.select(
        "doc_id", _is_held_out(fold=0, n_folds=5), "score", "predicted"
    )


def train_quality_classifier(documents: DataFrame, data_dir: str) -> Forest:
    """Fit the quality classifier on the training split of the labels."""
    labels = read_corpus(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~_is_held_out(fold=0, n_folds=5)))


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS place, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT place, doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS position
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM words
), judged AS (
    SELECT *,
           position + 12 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS copied
    FROM windows
), covered AS (
    SELECT place, position, word, bool_or(copied IS TRUE) OVER (
        PARTITION BY place ORDER BY position ROWS 12 PRECEDING
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (place)
GROUP BY place, doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document and summarize the remaining text."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    digest = sha2(_normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "longest_repeat")


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT place, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT item_id, words[start : start + 9] AS words
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE place IS NULL AND len(words) > 0
), document_windows AS (
    SELECT place, unnest(list_transform(
        generate_series(1, len(words) - size + 1),
        lambda start: {'start': start, 'words': words[start : start + size - 1]}
    ), max_depth := 2)
    FROM split, (SELECT DISTINCT len(words) AS size FROM item_windows)
    WHERE place IS NOT NULL
), hits AS (
    SELECT place, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT place, item_id, unnest(range(start, start + len(words))) AS position
        FROM document_windows JOIN item_windows USING (words)
    )
    GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (place)
WHERE place IS NOT NULL
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    documents = read_corpus(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard when resharded to ``N_SHARDS + 1``.

    ``size`` is the text's length in bytes plus one for a separator; null text counts as empty.
    """
    text = coalesce("text", lit(""))
    entries = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    # Materialize first: range partitioning samples its input, which would scan the texts twice.
    sharded = assign_shards(store(entries), N_SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", N_SHARDS + 1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _is_held_out(fold=2, n_folds=4)
    model = fit_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have high cosine similarity."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (similarity >= 0.85) and flag the one to keep per group."""
    documents = read_corpus(spark, data_dir, "documents")
    return near_duplicate_groups(documents, threshold=0.85).drop("text_hash")


BOILERPLATE_FREE_TEXTS_SQL = rf"""
WITH pages AS (
    SELECT row_number() OVER () AS place, doc_id, source, text,
           count(*) OVER (PARTITION BY source) AS host_pages,
           string_split(nullif(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM (
        SELECT place, source, host_pages, unnest(lines) AS line,
               generate_subscripts(lines, 1) AS position
        FROM pages
    )
), judged AS (
    SELECT place, line, position,
           count(DISTINCT place) OVER (PARTITION BY source, content) AS n_pages,
           source IS NOT NULL AND content <> '' AND n_pages >= {line_dedup.MIN_PAGES}
               AND n_pages > {line_dedup.MAX_PAGE_RATIO} * host_pages AS dropped
    FROM lines
), cleaned AS (
    SELECT place, count(*) AS n_lines, count(*) FILTER (dropped) AS n_lines_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '') AS kept
    FROM judged
    GROUP BY place
)
SELECT doc_id, source, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_lines_dropped, 0) AS n_lines_dropped
FROM pages LEFT JOIN cleaned USING (place)
"""


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across many pages of the same source."""
    cleaned = line_dedup.drop_boilerplate_lines(
        read_corpus(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return token_round_trip(read_corpus(spark, data_dir, "documents")).drop("token_ids")


def token_round_trip(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode documents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = bpe.load_tokenizer(Path(resolved_dir, TOKENIZER_FILE))
    ids_as_text = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(documents, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_byte_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and hashes of its ids and decoded bytes.

    Token ids are hashed as little-endian 32-bit integers, matching the token file format.
    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary = byte_bpe.load_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    encoded = byte_bpe.encode(read_corpus(spark, data_dir, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary, "packed_ids").select(
        "doc_id",
        expr("octet_length(packed_ids) DIV 4 AS n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite embedding's whitened coordinates, one row per leading component.

    Values are first quantized to integers and given a large offset, which would expose a fit that
    does not centre the data. ``deviation`` is the squared distance from the mean, scaled by ``n``
    squared to keep it exact; it is null on long overflow. A vector with a value outside the
    quantization range is treated as non-finite.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * 1024
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + 100_000)

    embeddings = read_corpus(spark, data_dir, "embeddings")
    points = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("point")
    )
    model = fit_whitening(points, N_COMPONENTS, "point")
    points = store(whiten(points, model, "point")).filter("whitened IS NOT NULL")
    sums = (
        points.select(posexplode("point")).groupBy("pos").agg(try_sum("col")).collect()
    )
    n = lit(model.n).cast("long")
    scaled_diffs = zip_with(
        "point",
        lit([total for _, total in sorted(sums)]).cast("array<long>"),
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        scaled_diffs, n * 0, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    variance_ratios = lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    return (
        points.withColumn("deviation", deviation)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            variance_ratios[col("place")].alias("explained"),
            lit(identity_error(points)).alias("identity_error"),
        )
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           if(len(words) < 200, 'A', '')
           || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(content, '[A-Z]')) > 2 * length(content), 'C', '')
           || if(regexp_matches(content, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '') AS failed
    FROM texts
), applied AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, filter_order[: step - 1], '') <> failed AS gone
    FROM judged, orders, generate_series(1, 5) AS steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step, count(*) FILTER (NOT gone AND NOT fails) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed,
       count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (good AND fails AND NOT gone) AS good_lost,
       count(*) FILTER (toxic AND fails AND NOT gone) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM applied
GROUP BY part, filter_order, step, letter
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that five common filters remove per source, for all 120 filter orders.

    A document fails A if it has under 200 words, B if under half of its words are distinct, C if
    over 2% of its characters are A-Z, D if it contains any of ``#$%&*|``, and E if it is an exact
    duplicate of a document with a smaller id. Null text is treated as empty. A document counts as
    good or toxic if any of its labels marks it as such.
    """
    text = col("text")
    n_words = size("words").cast("long")
    n_uppercase = octet_length(text) - octet_length(regexp_replace(text, "[A-Z]+", ""))
    filter_flags = store(
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", "source", coalesce("text", lit("")).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0))
        .select(
            "doc_id",
            "source",
            unhex(sha2(text, 256)).alias("digest"),
            (n_words < 200).alias("A"),
            (size(array_distinct("words")) < n_words / 2).alias("B"),
            (n_uppercase.cast("long") * 50 > length(text)).alias("C"),
            text.rlike("[#$%&*|]").alias("D"),
        )
    )
    label_aggs = expr("bool_or(quality = 1) AS good"), expr(
        "bool_or(toxic = 1) AS toxic"
    )
    labels = read_corpus(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    flagged = flag_duplicates(filter_flags, "digest", "E").join(
        labels, "doc_id", "left"
    )
    return audit_filters(flagged, "ABCDE", part="source", tracked=["good", "toxic"])


def _normalize_whitespace(text: Column) -> Column:
    """Collapse and trim whitespace. Literal replacement is faster than a regex character class."""
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return trim(regexp_replace(text, "  +", " "))


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids are never held out."""
    assigned_fold = crc32(col("doc_id").cast("string")) % n_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")

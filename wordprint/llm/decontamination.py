"""Benchmark contamination detection with an Aho-Corasick automaton (Aho and Corasick, 1975).

The corpus and benchmark are normalised identically: A to Z are lowercased, and words are runs of
ASCII letters, digits and non-ASCII characters. The automaton holds every window (word n-gram) of
every test item, so a document is scanned once regardless of the number of items, and the corpus is
never shuffled.
"""

import re
from collections.abc import Callable, Sequence
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wordprint.llm.tables import store
from wordprint.llm.texts import limit_arrow_batch_size
from wordprint.sources.scratch import delete_materialized

WINDOW_WORDS = 10
# In every Python worker, an automaton uses up to 100 times as much memory as its windows.
MAX_AUTOMATON_BYTES = 4 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else 32 for byte in range(256)
).lower()
_SPANS_TYPE = "array<struct<first_word: int, n_words: int, start: int, end: int>>"
_MATCHES_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to each document.

    ``benchmark`` has an ``item_id`` and ``text_columns``, such as a question and its answer. A
    window is ``window_words`` consecutive words of one such text, or the whole text if shorter.
    ``n_hit`` counts the document's words covered by a matching window. ``item_ids`` lists the
    matched items as sorted strings. ``spans`` lists the runs of matched words, each with its word
    position and its code point range ``text[start:end]`` in the original text.

    Null and empty texts have no words, in either input. Duplicate ids are listed once; an item with
    a null id matches words but is not listed. An empty benchmark matches nothing. If the windows
    exceed ``max_automaton_bytes``, they are hash-partitioned into shards of about that size and the
    corpus is scanned once per shard, with the same result.

    Texts are never truncated, duplicate rows each get a result, and an empty corpus returns no
    rows. Input columns named like the four output columns are overwritten.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    windows = store(_extract_benchmark_windows(benchmark, text_columns, window_words))
    (n_bytes,) = windows.agg(
        F.sum(octet_length(concat_ws(" ", "window", "item_id")))
    ).first()
    n_shards = ceil((n_bytes or 1) / max_automaton_bytes)
    window_shard = pmod(xxhash64("window", "item_id"), lit(n_shards))

    schema = StructType.fromDDL(_MATCHES_SCHEMA)
    scanned = documents.select(
        struct("*").alias("row"), lit(None).cast(schema).alias("found")
    )
    for shard in range(n_shards):
        automaton = spark.sparkContext.broadcast(
            _build_automaton(windows.where(window_shard == shard))
        )
        matches = _make_scan_udf(automaton, schema)(
            col("row.text").cast("binary"), "found"
        )
        previous = scanned
        scanned = scanned.withColumn("found", matches)
        if shard < n_shards - 1:
            scanned = store(scanned)
            automaton.destroy()
            delete_materialized(previous)

    row = col("row")
    for name in schema.names:
        row = row.withField(name, col("found")[name])
    return scanned.select(row.alias("row")).select("row.*")


def _extract_benchmark_windows(
    benchmark: DataFrame, text_columns: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct ``(item_id, window)`` rows, with each window's words joined by spaces."""
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda i: array_join(F.slice("words", i, window_words), " ")
    )
    texts = explode(array(*text_columns)).alias("text")
    return (
        benchmark.select(col("item_id").cast("string"), texts)
        .select(
            "item_id",
            regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
        )
        .where(size("words") > 0)
        .select("item_id", explode(windows).alias("window"))
        .distinct()
    )


def _build_automaton(windows: DataFrame) -> ahocorasick.Automaton:
    """Build an automaton that maps each window to its word count and item ids.

    Matching runs over UTF-8 bytes. Windows are padded with spaces to prevent partial-word matches.
    """
    automaton = ahocorasick.Automaton()
    for window, item_ids in (
        windows.groupBy("window").agg(collect_list("item_id")).collect()
    ):
        key = f" {window} ".encode().decode("latin-1")
        automaton.add_word(key, (window.count(" ") + 1, frozenset(item_ids)))
    automaton.make_automaton()
    return automaton


def _make_scan_udf(automaton: Broadcast, schema: StructType) -> Callable[..., Column]:
    arrow_type = to_arrow_type(schema)

    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        matcher = automaton.value
        pairs = zip(texts.fill_null(b""), previous_results.to_pylist())
        return pa.array(
            [_scan_text(matcher, text.as_py(), prev) for text, prev in pairs],
            arrow_type,
        )

    return arrow_udf(scan, schema)


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes, previous_result: dict | None
) -> dict:
    """Scan one text and merge its matches with the result from previous benchmark shards."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    result = previous_result or {
        "n_words": len(words),
        "n_hit": 0,
        "item_ids": [],
        "spans": [],
    }
    normalized = b" " + b" ".join(words) + b" "
    matches = (
        list(automaton.iter(normalized.decode("latin-1"))) if len(automaton) else []
    )
    if not matches:
        return result

    # A match ends on a space, so the number of preceding spaces is its exclusive end word index.
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    end_offsets, windows = zip(*matches)
    is_hit = np.zeros(len(words), bool)
    for stop, (n_words, _) in zip(np.searchsorted(space_offsets, end_offsets), windows):
        is_hit[stop - n_words : stop] = True
    for span in result["spans"]:
        is_hit[span["first_word"] : span["first_word"] + span["n_words"]] = True
    item_ids = set(result["item_ids"]).union(*{ids for _, ids in windows})
    return result | {
        "n_hit": is_hit.sum(),
        "item_ids": sorted(item_ids),
        "spans": _find_match_spans(text, is_hit),
    }


def _find_match_spans(text: bytes, is_hit: np.ndarray) -> list[dict]:
    """Map runs of matched words to offsets in the original text, whose words differ only in case."""
    word_spans = [
        word.span()
        for word in re.finditer(_WORD_PATTERN, text.decode(errors="replace"))
    ]
    runs = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [
        dict(
            first_word=start,
            n_words=stop - start,
            start=word_spans[start][0],
            end=word_spans[stop - 1][1],
        )
        for start, stop in runs
    ]

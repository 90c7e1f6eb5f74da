"""Exact substring deduplication by prefix doubling (after Karp, Miller and Rosenberg, 1972).

A window of words can repeat only if all shorter windows inside it do. Each level therefore tests
one window length and passes on only the *runs*: contiguous spans of a document covered by repeated
windows. The next level tests windows twice as long within those runs, until no runs remain. The
level whose window length equals the passage length determines what is removed.

At each level, documents are hash-partitioned into blocks. A block sends one fingerprint lookup per
distinct window through ``print_exchange``. This limits skew: a window shared by a third of the
corpus costs just one entry per block. Positions and texts are never shuffled to the buckets.
"""

import re
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from wordprint.functions.arrays import lengths_to_offsets, ranges
from wordprint.llm import texts
from wordprint.llm.print_exchange import (
    REQUEST_SCHEMA,
    PacketLayout,
    Route,
    min_by_group,
)
from wordprint.llm.tables import store
from wordprint.operators.unions import union_all
from wordprint.sizing import MAX_TASKS, compute_num_tasks
from wordprint.sources.scratch import delete_materialized

PASSAGE_WORDS = 13
# Nearly all shorter windows repeat somewhere, so testing them would prune nothing.
INITIAL_WINDOW_WORDS = 4
# Bytes of source text whose windows a task holds in memory at once.
BLOCK_BYTES = 3 * 2**20
BUCKET_BYTES = 8 * 2**20
# Total bytes of text processed per task, and the maximum packets sent per block or bucket.
TASK_BYTES = 24 * 2**20
FAN_OUT = 256

_SPANS_TYPE = "array<struct<first_word: int, n_words: int>>"
_CANDIDATE_SCHEMA = f"row long, doc_id long, starts array<int>, runs array<string>, removed {_SPANS_TYPE}"
_WORD_AND_SPACE_PATTERN = re.compile(r"[^ \t-\r]+[ \t-\r]*")


def remove_repeated_passages(
    documents: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    max_words: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed, removed, longest_repeat)`` for each document.

    Words are split on ASCII whitespace and compared exactly. A word is removed, along with its
    trailing whitespace, if it is part of ``passage_words`` consecutive words that also occur in the
    original text of a document with a smaller ``doc_id``. ``removed`` lists the removed word spans.
    ``longest_repeat`` is the largest window length (``passage_words``, twice that, and so on) at
    which the document shares a window with any other row, or 0; it distinguishes quoted phrases
    from copied pages. ``max_words`` stops the doubling early and affects only that column.

    Null and empty texts are returned as empty strings. Repeats within a document are kept, and rows
    with the same id are not deduplicated against each other. Null ids have no ordering, so those
    rows are excluded from comparison and returned intact. Empty input gives empty output. Passages
    are compared by 64-bit fingerprint within buckets of bounded size, so the false match rate stays
    below 1 in 10^12 at any scale. Texts are never truncated, and other columns are ignored
    regardless of their names. ``block_bytes`` and ``fan_out`` affect performance, not the result.
    """
    indexed_docs = store(
        documents.select(
            monotonically_increasing_id().alias("row"),
            col("doc_id").cast("long"),
            coalesce("text", lit("")).alias("text"),
        )
    )
    remaining = indexed_docs.where("doc_id IS NOT NULL").selectExpr(
        "row",
        "doc_id",
        "array(0) starts",
        "array(text) runs",
        f"CAST(NULL AS {_SPANS_TYPE}) removed",
    )
    level_results = [remaining.selectExpr("row", "0 AS length", "removed").limit(0)]
    level = _DedupLevel(min(INITIAL_WINDOW_WORDS, passage_words), passage_words)
    peak_tasks = 1
    while max_words is None or level.length <= max(max_words, passage_words):
        candidates = remaining.where("size(runs) > 0").drop("removed")
        (n_bytes,) = candidates.selectExpr(
            "sum(octet_length(concat_ws(' ', runs)))"
        ).first()
        if not n_bytes:
            break
        n_blocks, n_buckets, n_tasks = (
            max(
                compute_num_tasks(indexed_docs.sparkSession, n_bytes, size),
                ceil(n_bytes / size),
            )
            for size in (
                block_bytes,
                block_bytes * BUCKET_BYTES // BLOCK_BYTES,
                TASK_BYTES,
            )
        )
        # 32 bits suffice below the passage length, where a hash collision only adds a candidate.
        fingerprint_dtype = np.uint32 if level.length < passage_words else np.uint64
        route = Route.to(n_buckets, fan_out, min(n_tasks, MAX_TASKS), fingerprint_dtype)
        peak_tasks = max(peak_tasks, route.n_tasks)
        previous = remaining
        remaining = store(_find_repeated_windows(candidates, level, n_blocks, route))
        if level.length <= passage_words:
            delete_materialized(previous)
        if level.length >= passage_words:
            level_results.append(
                remaining.selectExpr("row", f"{level.length} AS length", "removed")
            )
        level = level._replace(length=level.next_length)

    n_tasks = max(peak_tasks, indexed_docs.sparkSession.sparkContext.defaultParallelism)
    repeats = (
        union_all(level_results)
        .repartition(n_tasks, "row")
        .groupBy("row")
        .agg(
            any_value("removed", True).alias("removed"),
            F.max("length").alias("longest"),
        )
    )
    return (
        indexed_docs.repartition(n_tasks, "row")
        .join(repeats, "row", "left")
        .selectExpr(
            "doc_id", "text", "nvl(removed, array()) removed", "nvl(longest, 0) longest"
        )
        .mapInArrow(
            _remove_spans,
            "doc_id long, text string, n_words long, n_removed long, "
            f"removed {_SPANS_TYPE}, longest_repeat int",
        )
    )


class _DedupLevel(NamedTuple):
    length: int
    passage_words: int

    @property
    def next_length(self) -> int:
        """Return twice the window length, capped so that ``passage_words`` is never skipped."""
        doubled = 2 * self.length
        return (
            min(doubled, self.passage_words)
            if self.length < self.passage_words
            else doubled
        )

    @property
    def removes(self) -> bool:
        return self.length == self.passage_words


def _find_repeated_windows(
    candidates: DataFrame, level: _DedupLevel, n_blocks: int, route: Route
) -> DataFrame:
    """Return the documents that have a repeated window, with the runs to test at the next level."""
    block_id = pmod(xxhash64("row"), lit(n_blocks)).cast("int")
    blocks = route.groups(candidates.withColumn("block", block_id), "block")
    requests = blocks.applyInArrow(
        lambda rows: _WindowBlock(rows, level, route).questions(), REQUEST_SCHEMA
    )
    return blocks.cogroup(route.answers(requests)).applyInArrow(
        lambda rows, responses: _WindowBlock(rows, level, route).survivors(responses),
        _CANDIDATE_SCHEMA,
    )


class _WindowBlock:
    """Candidate windows for a block of documents, ordered independently of the input row order."""

    def __init__(self, rows: pa.Table, level: _DedupLevel, route: Route) -> None:
        self.rows, self.level = rows.sort_by("row"), level
        runs = self.rows["runs"].combine_chunks()
        words = texts.split_words(runs.flatten())
        n_words = texts.list_lengths(words)
        n_windows = np.maximum(n_words - level.length + 1, 0)
        self.words = words.flatten()
        self.run_offsets = lengths_to_offsets(n_words)
        self.run_owners = texts.parent_indices(texts.list_lengths(runs))

        # Per window: start offset in ``words``, run index, and index into the unique fingerprints.
        self.places = ranges(self.run_offsets[:-1], n_windows)
        self.runs = texts.parent_indices(n_windows)
        word_hashes = texts.hash_strings(self.words)
        window_hashes = texts.hash_windows(word_hashes, level.length)[self.places]
        self.entries, self.prints = pd.factorize(
            window_hashes, size_hint=len(window_hashes)
        )

        bucket_hashes = self.prints >> 32
        if level.removes:
            # Bucket by an independent hash so that all fingerprint bits help distinguish windows.
            bucket_hashes[self.entries] = texts.hash_windows(
                word_hashes.byteswap(), level.length
            )[self.places]
        self.outbox = PacketLayout(rows["block"][0].as_py(), bucket_hashes, route)

    def questions(self) -> pa.Table:
        """Build fingerprint lookups per bucket, with minimum ``doc_id`` at the removal level."""
        return self.outbox.questions(
            self.prints, self._first_ids() if self.level.removes else None
        )

    def survivors(self, responses: pa.Table) -> pa.Table:
        """Return the documents that have repeated windows, reduced to the runs covering them."""
        row_indices = self.run_owners[self.runs]
        is_repeated = self.outbox.flags(responses, "elsewhere")
        representative_row = np.empty(len(self.prints), row_indices.dtype)
        representative_row[self.entries] = row_indices
        is_repeated[self.entries[row_indices != representative_row[self.entries]]] = (
            True
        )
        is_repeated = is_repeated[self.entries]

        n_runs, offsets, starts, n_words = self._stretches(
            is_repeated, 1, self.level.next_length
        )
        words = texts.build_list_array(
            self.words.take(ranges(offsets, n_words)), n_words
        )
        columns = {
            "row": self.rows["row"],
            "doc_id": self.rows["doc_id"],
            "starts": texts.build_list_array(starts, n_runs),
            "runs": texts.build_list_array(
                pc.binary_join(words, pa.scalar(" ", self.words.type)), n_runs
            ),
            "removed": self._removed(responses),
        }
        return pa.table(columns).filter(
            np.bincount(row_indices[is_repeated], minlength=len(n_runs)) > 0
        )

    def _removed(self, responses: pa.Table) -> pa.Array:
        """Return each document's spans shared with a smaller id, or null at non-removal levels."""
        is_duplicate = np.zeros(len(self.entries), bool)
        if self.level.removes:
            is_duplicate = self._first_ids()[self.entries] < self._window_ids()
            is_duplicate |= self.outbox.flags(responses, "earlier")[self.entries]
        n_spans, _, starts, n_words = self._stretches(
            is_duplicate, self.level.length, 0
        )
        spans = pa.StructArray.from_arrays([starts, n_words], ["first_word", "n_words"])
        spans = texts.build_list_array(spans, n_spans)
        return spans if self.level.removes else pa.nulls(len(spans), spans.type)

    def _stretches(
        self, window_mask: np.ndarray, max_step: int, min_words: int
    ) -> tuple:
        """Merge a run's selected windows into spans if they start at most ``max_step`` words apart.

        Spans shorter than ``min_words`` are dropped. Returns the span count per document and, for
        each span, its start offset in ``words``, its start offset in the document, and its number
        of words.
        """
        offsets = self.places[window_mask]
        runs = self.runs[window_mask]
        is_span_start = (np.diff(runs, prepend=-1) != 0) | (
            np.diff(offsets, prepend=0) > max_step
        )
        n_words = (
            offsets[np.roll(is_span_start, -1)]
            + self.level.length
            - offsets[is_span_start]
        )
        is_long_enough = n_words >= min_words
        offsets = offsets[is_span_start][is_long_enough]
        runs = runs[is_span_start][is_long_enough]
        run_starts = pc.list_flatten(self.rows["starts"]).to_numpy()
        starts = run_starts[runs] + offsets - self.run_offsets[runs]
        n_spans = np.bincount(self.run_owners[runs], minlength=self.rows.num_rows)
        return (
            n_spans,
            offsets,
            starts.astype(np.int32),
            n_words[is_long_enough].astype(np.int32),
        )

    def _window_ids(self) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[self.run_owners][self.runs]

    def _first_ids(self) -> np.ndarray:
        return min_by_group(self.entries, self._window_ids(), len(self.prints))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in texts.iter_row_chunks(batches, "text"):
        removed = [_merge_spans(spans) for spans in chunk["removed"].to_pylist()]
        originals = chunk["text"]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(
                    map(_strip_spans, originals.to_pylist(), removed), originals.type
                ),
                "n_words": texts.list_lengths(texts.split_words(originals)),
                "n_removed": [
                    sum(n_words for _, n_words in spans) for spans in removed
                ],
                "removed": pa.array(removed, chunk["removed"].type),
                "longest_repeat": chunk["longest"],
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge sorted spans that are adjacent or overlap, which overlapping runs can produce."""
    merged = []
    for span in spans:
        start = span["first_word"]
        stop = span["first_word"] + span["n_words"]
        if merged and start <= sum(merged[-1]):
            start, _ = merged.pop()
        merged.append((start, stop - start))
    return merged


def _strip_spans(text: str, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return text
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    for start, n_words in spans:
        words[start : start + n_words] = [""] * n_words
    return text[: _WORD_AND_SPACE_PATTERN.search(text).start()] + "".join(words)

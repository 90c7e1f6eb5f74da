"""Byte-level BPE (Radford et al., 2019), with all merging done by Spark's higher-order functions.

Each word starts as an array of bytes. A fold (``aggregate``) looks up adjacent pairs in a literal
rank map and merges every occurrence of the lowest-ranked pair, until no mergeable pair remains.
Decoding concatenates the bytes of each token.

Words are deduplicated before encoding: the most frequent are encoded once per corpus, and the rest
once per text. Arrow splits texts into words and looks up the precomputed tokens of common words.
Only the word counts used to select those words are shuffled, never the texts or tokens.
"""

import base64
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

from wordprint.functions.arrays import lengths_to_offsets
from wordprint.llm.byte_words import WordSplitter
from wordprint.llm.tables import store
from wordprint.llm.texts import (
    chunked_udf,
    flatten_bytes,
    hash_strings,
    list_lengths,
    limit_arrow_batch_size,
    build_list_array,
)
from wordprint.sources.scratch import delete_materialized

# Limits on word count and word length that keep the broadcast lookup table under 140 MB.
# They affect how often a word is encoded, never the resulting tokens.
MAX_COMMON_WORDS = 2**20
MAX_COMMON_WORD_BYTES = 24

# The fold packs each token into a long (a "cell"). The low bits hold the token id, and the high
# bits hold the rank of its merge with the next token, or _MAX_TOKENS if there is no such merge.
_ID_BITS = 20
_MAX_TOKENS = 2**_ID_BITS
_PAIRS_PER_MAP = 3
_INITIAL_ITERATIONS_EXPONENT = 5
_PARTIAL_ENCODING_SCHEMA = "known array<binary>, rare array<binary>, gaps array<int>"


@dataclass(frozen=True)
class ByteVocabulary:
    """Token bytes indexed by id, and a mapping from each mergeable id pair to the merged id.

    A token's id is also the rank of the merge that produces it.
    """

    pieces: Sequence[bytes]
    merges: Mapping[tuple[int, int], int]

    @classmethod
    def from_pieces(cls, pieces: Sequence[bytes]) -> "ByteVocabulary":
        """Recover the merges from rank-ordered tokens. Raises if BPE cannot produce every token."""
        ids = {piece: token for token, piece in enumerate(pieces)}
        if not len(ids) == len(pieces) < _MAX_TOKENS:
            raise ValueError(
                f"A vocabulary must hold under {_MAX_TOKENS:,} tokens, each once"
            )
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        merges = {
            _find_merge_pair(piece, ids): token
            for piece, token in ids.items()
            if len(piece) > 1
        }
        return cls(pieces, merges)


class _FoldedWords(NamedTuple):
    """Lookup table from words to their packed token ids, sorted by word hash."""

    hashes: np.ndarray
    words: pa.Array
    packed: pa.Array

    @classmethod
    def of(cls, words: pa.Array, ids: pa.ListArray) -> "_FoldedWords":
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        packed = _split_at_offsets(
            ids.flatten().to_numpy().astype("<u4"),
            4 * lengths_to_offsets(list_lengths(ids)),
        )
        return cls(hashes[order], words.take(order), packed.take(order))

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, or null. Compares bytes to rule out hash collisions."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        indices = np.empty(len(words), np.int64)
        indices[order] = np.searchsorted(self.hashes, hashes[order])
        indices = pa.array(indices, mask=indices == len(self.hashes))
        return self.packed.take(
            pc.if_else(pc.equal(self.words.take(indices), words), indices, None)
        )


def load_ranks(path: str | Path) -> ByteVocabulary:
    """Load a ``.tiktoken`` file of base64 tokens and their ranks, which are contiguous from 0."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
    if sorted(pieces) != list(range(len(pieces))):
        raise ValueError(f"The ranks in {path} have gaps")
    return ByteVocabulary.from_pieces([pieces[rank] for rank in range(len(pieces))])


def encode(
    documents: DataFrame,
    vocabulary: ByteVocabulary,
    text: str = "text",
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Add ``token_ids`` and ``packed_ids``, the same ids packed as little-endian 32-bit integers.

    Existing columns with those names are overwritten. The packed form matches the token file format
    and is much cheaper to process, so drop ``token_ids`` if it is not needed. No token is treated
    as special.

    A null or empty text produces no tokens, duplicate rows are preserved, and an empty input
    produces an empty output. Invalid UTF-8 is replaced with U+FFFD. When overlapping pairs tie in
    rank, the leftmost merges. Texts and words are never truncated; encoding a word takes one pass
    over its tokens per distinct merge.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    content = make_valid_utf8(coalesce(col(text), lit("")))
    splitter = WordSplitter.from_unicode()
    encode_word = build_word_encoder(vocabulary)
    counts = _count_words(documents.select(content), splitter)
    lookup_bc = spark.sparkContext.broadcast(
        _encode_common_words(counts, common_words, encode_word)
    )
    partial_udf = chunked_udf(
        lambda texts: _build_partial_encoding(splitter.split(texts), lookup_bc.value),
        _PARTIAL_ENCODING_SCHEMA,
    )

    def complete_encoding(partial: Column) -> Column:
        def fill_gaps(rare_ids: Column) -> Column:
            def append_rare_word(run: Column, rare_index: Column) -> Column:
                # Only strings can be joined in one step. Casting to string and back is lossless.
                return concat_ws(
                    "", run.cast("string"), rare_ids[rare_index].cast("string")
                )

            return concat_ws(
                "", zip_with(partial["known"], partial["gaps"], append_rare_word)
            )

        return _let(
            transform(partial["rare"], lambda word: _pack_ids(encode_word(word))),
            fill_gaps,
        )

    packed = documents.withColumn(
        "packed_ids", _let(partial_udf(content), complete_encoding).cast("binary")
    )
    # Spark cannot run a Python UDF on the fold expression, so use explode to prevent inlining.
    packed = packed.withColumn("packed_ids", explode(array("packed_ids")))
    return packed.withColumn(
        "token_ids", chunked_udf(_unpack_ids, "array<int>")("packed_ids")
    )


def decode(
    rows: DataFrame, vocabulary: ByteVocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Decode a column of id arrays or packed ids, adding or overwriting binary column ``decoded``.

    The result may not be valid UTF-8, since a token can end in the middle of a character. A null
    list decodes to null, and null or unknown ids are skipped.
    """
    limit_arrow_batch_size(rows.sparkSession)
    token_bytes = pa.array([*vocabulary.pieces, b""], pa.binary())

    def concatenate(batch: pa.Array) -> pa.Array:
        id_lists = batch if pa.types.is_list(batch.type) else _unpack_ids(batch)
        indices = id_lists.flatten().fill_null(-1).to_numpy()
        # Viewed as unsigned, negative ids are also out of range and clip to the empty last entry.
        indices = indices.view(f"u{indices.itemsize}").clip(max=len(token_bytes) - 1)
        joined = pc.binary_join(
            build_list_array(token_bytes.take(indices), list_lengths(id_lists)), b""
        )
        return pc.if_else(batch.is_valid(), joined, None)

    return rows.withColumn("decoded", chunked_udf(concatenate, "binary")(ids))


def build_word_encoder(vocabulary: ByteVocabulary) -> Callable[[Column], Column]:
    """Return a column function that encodes a binary word as token ids."""
    get_rank = _build_rank_lookup(vocabulary.merges)
    init_cells = _build_cell_initializer(vocabulary)

    def apply_merge(cells: Column, best: Column) -> Column:
        """Replace the ``best`` cells with the merged token and recompute adjacent pair ranks."""

        def updated_id(cell: Column) -> Column:
            return _if(cell == best, shiftright(best, _ID_BITS), _id(cell))

        def update_cell(cell: Column, next_cell: Column) -> Column:
            rank = coalesce(
                get_rank(updated_id(cell), updated_id(next_cell)), lit(_MAX_TOKENS)
            )
            updated = shiftleft(rank, _ID_BITS).bitwiseOR(updated_id(cell))
            return _if((cell == best) | (next_cell == best), updated, cell)

        return _zip_with_next(cells, update_cell)

    def can_merge(best: Column) -> Column:
        return best < _MAX_TOKENS << _ID_BITS

    def merge_step(cells: Column, _: Column) -> Column:
        def merge(best: Column) -> Column:
            return _if(
                can_merge(best),
                apply_merge(_drop_merged_tokens(cells, best), best),
                cells,
            )

        return _let(array_min(cells), merge)

    def run_merge_batch(cells: Column, exponent: Column) -> Column:
        """Batch merge steps, since ``aggregate`` cannot exit early and copies state every step."""
        n_steps = least(size(cells) - 1, F.pow(2, exponent).cast("int"))
        merged = aggregate(array_repeat(lit(0), n_steps), cells, merge_step)
        return _if(can_merge(array_min(cells)), merged, cells)

    def encode_word(word: Column) -> Column:
        max_exponent = greatest(
            ceil(log2(octet_length(word))), lit(_INITIAL_ITERATIONS_EXPONENT)
        )
        merged = aggregate(
            sequence(lit(_INITIAL_ITERATIONS_EXPONENT), max_exponent),
            init_cells(word),
            run_merge_batch,
        )
        return transform(merged, lambda cell: _id(cell).cast("int"))

    return encode_word


def _build_cell_initializer(vocabulary: ByteVocabulary) -> Callable[[Column], Column]:
    """Return a column function that builds a word's initial cells, one per byte.

    Single-byte pairs account for nearly half of all lookups, so they get a dedicated literal table.
    It has one row per byte, holding that byte's cell for each possible next byte, up to the highest
    one it merges with.
    """
    byte_ids = {
        piece[0]: token
        for token, piece in enumerate(vocabulary.pieces)
        if len(piece) == 1
    }
    default_cells = [_MAX_TOKENS << _ID_BITS | byte_ids[byte] for byte in range(256)]
    rows = [[] for _ in default_cells]
    for rank, piece in enumerate(vocabulary.pieces):
        if len(piece) == 2:
            left, right = piece
            rows[left] += [default_cells[left]] * (right + 1 - len(rows[left]))
            rows[left][right] = rank << _ID_BITS | byte_ids[left]
    table = _large_literal(rows, "array<array<long>>")
    defaults = _large_literal(default_cells, "array<long>")

    def init_cells(word: Column) -> Column:
        codes = transform(
            split(F.decode(word, "ISO-8859-1"), ""), lambda byte: F.ascii(byte)
        )
        return _zip_with_next(
            codes,
            lambda byte, next_byte: coalesce(
                get(table[byte], next_byte), defaults[byte]
            ),
        )

    return init_cells


def _drop_merged_tokens(cells: Column, best: Column) -> Column:
    """Drop the token after each ``best`` cell, unless that cell was itself dropped.

    Such overlaps only occur when a pair consists of two identical tokens. In that case, cells are
    paired left to right by a regex replacement on a string with one flag character per cell.
    """
    flags = transform(cells, lambda cell: when(cell == best, "x").otherwise("o"))
    paired = split(regexp_replace(concat_ws("", flags), "x.", "x-"), "")
    is_identical_pair = _id(cells[array_position(cells, best)]) == _id(best)
    return _if(
        is_identical_pair,
        _let(paired, lambda mask: F.filter(cells, lambda _, i: mask[i] != "-")),
        F.filter(cells, lambda _, i: ~get(cells, i - 1).eqNullSafe(best)),
    )


def _build_rank_lookup(
    merges: Mapping[tuple[int, int], int],
) -> Callable[[Column, Column], Column]:
    """Return a rank lookup, bucketed into small literal maps because Spark scans maps linearly."""
    buckets = [{} for _ in range(len(merges) // _PAIRS_PER_MAP | 1)]
    for (left, right), rank in merges.items():
        key = left << _ID_BITS | right
        buckets[key % len(buckets)][key] = rank
    table = _large_literal(buckets, "array<map<string, long>>").cast(
        "array<map<long, long>>"
    )
    return lambda left, right: _let(
        shiftleft(left, _ID_BITS).bitwiseOR(right),
        lambda key: table[key % len(buckets)][key],
    )


def _count_words(texts: DataFrame, splitter: WordSplitter) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = splitter.split(batch.column(0)).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), names=["word", "n"])

    return (
        texts.mapInArrow(count, "word binary, n long")
        .groupBy("word")
        .agg(expr("sum(n) n"))
    )


def _encode_common_words(
    counts: DataFrame, limit: int, fold: Callable[[Column], Column]
) -> _FoldedWords:
    """Encode up to ``limit`` of the most frequent words, selected from a histogram of counts."""
    candidates = counts.filter(
        (col("n") > 1) & (octet_length("word") <= MAX_COMMON_WORD_BYTES)
    )
    # A long count maps to fewer than 512 log-scale levels, so the histogram is safe to collect.
    levels = store(candidates.selectExpr("word", "int(8 * log2(n)) AS level"))
    histogram = sorted(levels.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    top_levels = [
        level
        for (level, _), n_words in zip(histogram, running_totals)
        if n_words <= limit
    ]
    encoded = (
        levels.filter(col("level").isin(top_levels))
        .repartition(counts.sparkSession.sparkContext.defaultParallelism)
        .select("word", fold(col("word")).alias("ids"))
        .toArrow()
    )
    delete_materialized(levels)
    return _FoldedWords.of(*(column.combine_chunks() for column in encoded.columns))


def _build_partial_encoding(
    words: pa.ListArray, lookup: _FoldedWords
) -> pa.StructArray:
    """Encode each text's common words from the lookup table, leaving gaps for the rare words.

    ``known`` holds the runs of packed ids between rare words. ``rare`` lists the text's distinct
    rare words, and ``gaps`` holds the index of the rare word that follows each run but the last.
    """
    dict_array = words.flatten().dictionary_encode()
    codes = dict_array.indices.to_numpy()
    tokens = lookup.look_up(dict_array.dictionary).take(dict_array.indices)
    data, lengths = flatten_bytes(tokens)

    # Every word has at least one token, so a length of zero indicates a lookup miss.
    misses = np.flatnonzero(lengths == 0)
    text_offsets = words.offsets.to_numpy()
    text_indices = np.searchsorted(text_offsets, misses, side="right") - 1
    distinct, inverse = np.unique(
        text_indices << 32 | codes[misses], return_inverse=True
    )
    n_gaps, n_distinct = (
        np.bincount(idx, minlength=len(words)) for idx in (text_indices, distinct >> 32)
    )
    run_offsets = lengths_to_offsets(lengths)[
        np.sort(np.concatenate([text_offsets, misses]))
    ]
    fields = {
        "known": build_list_array(_split_at_offsets(data, run_offsets), n_gaps + 1),
        "rare": build_list_array(
            dict_array.dictionary.take(distinct & 0xFFFFFFFF), n_distinct
        ),
        "gaps": build_list_array(
            (inverse - lengths_to_offsets(n_distinct)[text_indices]).astype(np.int32),
            n_gaps,
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _split_at_offsets(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values at the byte offsets in ``cuts``."""
    buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)


def _pack_ids(ids: Column) -> Column:
    def to_little_endian_hex(token: Column) -> Column:
        low, middle, high = (
            shiftright(token, shift).bitwiseAND(255) for shift in (0, 8, 16)
        )
        return lpad(
            F.hex(((low.cast("long") * 256 + middle) * 256 + high) * 256), 8, "0"
        )

    return unhex(concat_ws("", transform(ids, to_little_endian_hex)))


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, lengths = flatten_bytes(packed)
    return build_list_array(data.view("<i4"), lengths // 4)


def _zip_with_next(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the next one, and the last with null."""
    return _let(values, lambda arr: zip_with(arr, F.slice(arr, 2, size(arr)), combine))


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Like a single-branch ``when``, but cheaper inside lambdas, which Spark runs interpreted."""
    return call_function("if", condition, then, otherwise)


def _id(cell: Column) -> Column:
    return cell.bitwiseAND(_MAX_TOKENS - 1)


def _large_literal(value: list, kind: str) -> Column:
    """Build a literal from JSON, sent to the JVM in one call and parsed once by the optimizer."""
    return from_json(lit(json.dumps(value, separators=",:")), kind)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def _find_merge_pair(piece: bytes, ids: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the two token ids left after applying all lower-ranked merges to a token's bytes."""
    parts = [bytes([byte]) for byte in piece]
    while len(parts) > 2:
        ranks = [ids.get(left + right, _MAX_TOKENS) for left, right in pairwise(parts)]
        i = ranks.index(min(ranks))
        if ranks[i] > ids[piece]:
            raise ValueError(
                f"The token {piece!r} is no merge of two tokens that rank before it"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ids[parts[0]], ids[parts[1]]

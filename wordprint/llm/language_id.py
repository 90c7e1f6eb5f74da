"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each. An out-of-vocabulary (OOV) word
gets the mean score of its known n-grams, at the longest length with a match. A word or n-gram missing
from a language gets a smoothing floor. The prediction is the language with the highest total score.

The model stores every word and n-gram in the training texts. The most frequent entries (the head)
are broadcast. The remaining entries (the tail) stay in a table and are looked up with joins.
"""

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from wordprint.functions.arrays import SparseRows, lengths_to_offsets, ranges
from wordprint.llm import texts
from wordprint.llm.tables import store
from wordprint.sizing import collect_bounded
from wordprint.sources.scratch import delete_materialized
from wordprint.sources.tables import create_small_df

UNDETERMINED = "und"
# N-gram lengths in backoff order. Level 0 denotes whole words.
NGRAM_LENGTHS = (5, 4, 3, 2, 1)
# Maximum number of entries to broadcast. Does not affect results.
MAX_ENTRIES = 2_000_000
MAX_LANGUAGES = 10_000
# Pseudo-count for a word or n-gram missing from a language, relative to the largest language.
SMOOTHING_COUNT = 0.1

_BACKOFF_LEVELS = (0, *NGRAM_LENGTHS)
_ENTRY_COLUMNS = ("key", "owner", "gain")
_PREDICTION_SCHEMA = "lang_pred string, score double"
_HEAD_SCORES_SCHEMA = "n_words long, totals array<double>, rest array<struct<key: long, word: string, count: long>>"
# Multiples of this step sum exactly, so row order after a shuffle cannot affect tie-breaking.
_GAIN_QUANTIZATION_STEP = 2.0**-30


class LanguageModel(NamedTuple):
    """Word and n-gram entries for all languages, sorted by hash.

    Attributes:
        languages: Language labels, in descending order of training word count.
        keys: The hash of each head entry. Entries with the same hash are never split between head and tail.
        owners: Each entry's index into ``languages``.
        gains: Each entry's log frequency minus the smoothing floor.
        tail: The remaining entries as ``(key, owner, gain, level)``, or None if there are none.
    """

    languages: list[str]
    keys: np.ndarray
    owners: np.ndarray
    gains: np.ndarray
    tail: DataFrame | None = None

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a words-by-languages score matrix. Triggers a Spark job if the model has a tail."""
        if self.tail is not None:
            lookup_keys_df = self.tail.sparkSession.createDataFrame(
                self.missing_keys(words)
            )
            entries = (
                self.tail.join(lookup_keys_df, "key", "left_semi")
                .select(*_ENTRY_COLUMNS)
                .toArrow()
            )
            return self.head_with(entries).word_scores(words)
        unmatched = np.arange(len(words))
        scores = np.zeros((len(words), len(self.languages)))
        for level in _BACKOFF_LEVELS:
            keys, word_ids = _hash_features(words.take(unmatched), level)
            starts = np.searchsorted(self.keys, keys)
            n_entries = np.searchsorted(self.keys, keys, "right") - starts
            n_known = np.bincount(word_ids[n_entries > 0], minlength=len(unmatched))
            entries = ranges(starts, n_entries)
            word_ids = np.repeat(word_ids, n_entries)
            flat_indices = (
                unmatched[word_ids] * len(self.languages) + self.owners[entries]
            )
            np.add.at(
                scores.ravel(), flat_indices, self.gains[entries] / n_known[word_ids]
            )
            unmatched = unmatched[n_known == 0]
        return scores

    def in_head(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys, "right") > np.searchsorted(
            self.keys, keys
        )

    def missing_keys(self, words: pa.Array) -> pa.Table:
        """Return the distinct ``(place, key)`` pairs to look up in the tail; ``place`` indexes ``words``."""
        unmatched, missing = np.arange(len(words)), []
        for level in _BACKOFF_LEVELS:
            keys, word_ids = _hash_features(words.take(unmatched), level)
            is_known = self.in_head(keys)
            missing.append(
                pa.table(
                    {"place": unmatched[word_ids[~is_known]], "key": keys[~is_known]}
                )
            )
            unmatched = np.delete(unmatched, word_ids[is_known])
        return (
            pa.concat_tables(missing)
            .group_by(["place", "key"], use_threads=False)
            .aggregate([])
        )

    def head_with(self, entries: pa.Table) -> "LanguageModel":
        """Deduplicate the given tail entries and merge them with the head into a new model."""
        entries = (
            entries.group_by(_ENTRY_COLUMNS, use_threads=False)
            .aggregate([])
            .sort_by("key")
        )
        positions = np.searchsorted(self.keys, entries["key"].to_numpy())
        columns = zip((self.keys, self.owners, self.gains), _ENTRY_COLUMNS)
        merged = (
            np.insert(values, positions, entries[name].to_numpy())
            for values, name in columns
        )
        return LanguageModel(self.languages, *merged)


def fit_language_model(
    documents: DataFrame, max_entries: int = MAX_ENTRIES
) -> LanguageModel:
    """Fit word and n-gram counts on documents with a non-null ``lang``; duplicate rows are counted too.

    No entries are pruned. The head holds at most ``max_entries``, the most frequent across languages,
    which bounds the broadcast size. If there are no labelled words, the model has no languages.
    """
    word_counts_df = (
        documents.select(col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(_count_words, "lang string, word string, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    counts_df = store(
        word_counts_df.mapInArrow(
            _count_features, "lang string, key long, count long, level int"
        )
        .groupBy("lang", "level", "key")
        .agg(F.sum("count").alias("count"))
        .withColumn("n_seen", F.sum("count").over(Window.partitionBy("key")))
    )
    languages, scales_df = _compute_count_scales(counts_df)
    gain = log(col("count") * col("scale")).cast("float")
    head_df = counts_df.join(broadcast(scales_df), ["lang", "level"]).withColumn(
        "gain", gain
    )
    tail_df = None
    if counts_df.count() > max_entries:
        is_frequent = col("n_seen") > _find_head_cutoff(counts_df, max_entries)
        head_df, tail_df = head_df.filter(is_frequent), head_df.filter(
            ~is_frequent
        ).select(*_ENTRY_COLUMNS, "level")
    entries = head_df.select(*_ENTRY_COLUMNS).toArrow().sort_by("key")
    if tail_df is None:
        delete_materialized(counts_df)
    return LanguageModel(
        languages, *(column.to_numpy() for column in entries.columns), tail_df
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its confidence ``score``, using only the text.

    Words are lowercased runs of letters and combining marks. A text that is null or has no letters
    gets ``und`` and 0, as does every text if the model has no languages. Ties, such as for text in
    an unknown script, go to the language with the most training words. Empty input yields no rows.
    If the model has no tail, no shuffle is required. Otherwise each text's distinct words outside
    the head are shuffled, and ``documents`` is read a second time to join the predictions back.

    Texts are never truncated. Existing columns with these two names are overwritten, so rename
    another operator's ``score`` first.
    """
    head_broadcast = documents.sparkSession.sparkContext.broadcast(
        tuple(model._replace(tail=None))
    )

    def identify(chunk: pa.Array) -> list:
        return _identify_chunk(LanguageModel(*head_broadcast.value), chunk)

    if model.tail is None:
        return texts.with_text_features(documents, "text", identify, _PREDICTION_SCHEMA)
    predictions_df = _identify_with_tail(
        documents.select("text"), head_broadcast, model.tail
    )
    # A separate join key column lets Spark prune the text from the join unless the caller selects it.
    digest_col = f"digest_{uuid4().hex}"
    return (
        documents.withColumn(digest_col, _text_digest())
        .join(
            predictions_df.withColumnRenamed("digest", digest_col), digest_col, "left"
        )
        .withColumns(
            {name: predictions_df["verdict"][name] for name in ("lang_pred", "score")}
        )
        .drop(digest_col, predictions_df["verdict"])
    )


def _identify_chunk(model: LanguageModel, chunk: pa.Array) -> list:
    if not model.languages:
        return [pa.repeat(UNDETERMINED, len(chunk)), np.zeros(len(chunk))]
    n_tokens, token_ids, token_words = _tokenize(chunk)
    encoded_words = token_words.flatten().dictionary_encode()
    words_per_token = texts.list_lengths(token_words)
    word_scores = model.word_scores(encoded_words.dictionary)
    token_scores = _sum_selected_rows(
        word_scores, encoded_words.indices.to_numpy(), words_per_token
    )
    totals = _sum_selected_rows(token_scores, token_ids, n_tokens)
    return _scores_to_predictions(
        model.languages, totals, texts.sum_lists(words_per_token[token_ids], n_tokens)
    )


def _scores_to_predictions(
    languages: list[str], totals: np.ndarray, n_words: np.ndarray
) -> list:
    # Words in a text are far from independent, so divide by sqrt(n_words) before the softmax.
    logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
        np.maximum(n_words, 1)
    )[:, None]
    top_languages = pa.array(languages).take(totals.argmax(axis=1))
    return [
        pc.if_else(n_words > 0, top_languages, UNDETERMINED),
        (n_words > 0) / np.exp(logits).sum(axis=1),
    ]


def _text_digest() -> Column:
    """Hash the text as a join key, since ids may be null or duplicated and predictions depend only on text."""
    return unhex(sha2(coalesce("text", lit("")), 256))


def _identify_with_tail(
    documents: DataFrame, head_broadcast: Broadcast, tail_df: DataFrame
) -> DataFrame:
    """Return ``(digest, verdict)`` for each distinct text, where ``verdict`` is the prediction struct."""

    def score_with_head(chunk: pa.Array) -> list:
        return _sum_head_scores(LanguageModel(*head_broadcast.value), chunk)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = LanguageModel(*head_broadcast.value).languages
        for rows in texts.iter_row_chunks(batches, "totals"):
            totals = (
                rows["totals"].flatten().to_numpy().reshape(-1, len(languages)).copy()
            )
            lang_ids, gains = (
                field.to_numpy() for field in rows["more"].flatten().flatten()
            )
            totals[
                texts.parent_indices(texts.list_lengths(rows["more"])), lang_ids
            ] += gains
            fields = _scores_to_predictions(
                languages, totals, rows["n_words"].to_numpy()
            )
            predictions = pa.StructArray.from_arrays(fields, ["lang_pred", "score"])
            yield pa.record_batch({"digest": rows["digest"], "verdict": predictions})

    head_scores_df = store(
        texts.with_text_features(
            documents, "text", score_with_head, _HEAD_SCORES_SCHEMA
        )
        .select(_text_digest().alias("digest"), "n_words", "totals", "rest")
        .withColumn("text_id", monotonically_increasing_id())
    )
    unscored_words_df = head_scores_df.select("text_id", inline("rest"))
    tail_lookup_df = store(
        unscored_words_df.join(
            tail_df.filter("level = 0").select(*_ENTRY_COLUMNS), "key", "left"
        )
    )
    oov_counts_df = tail_lookup_df.filter("owner IS NULL")
    oov_words_df = store(oov_counts_df.select("key", "word").distinct())
    backoff_scores_df = store(
        _back_off_to_ngrams(oov_words_df, head_broadcast, tail_df.filter("level > 0"))
    )
    remaining_scores_df = (
        oov_counts_df.join(backoff_scores_df, "key")
        .select("text_id", "count", inline("gains"))
        .union(
            tail_lookup_df.filter("owner IS NOT NULL").select(
                "text_id", "count", "owner", "gain"
            )
        )
        .groupBy("text_id", "owner")
        .agg(F.sum(col("count") * col("gain")).alias("gain"))
        .groupBy("text_id")
        .agg(collect_list(struct("owner", "gain")).alias("more"))
    )
    all_scores_df = head_scores_df.drop("rest").join(
        remaining_scores_df, "text_id", "left"
    )
    predictions_df = all_scores_df.mapInArrow(
        predict, f"digest binary, verdict struct<{_PREDICTION_SCHEMA}>"
    )
    deduplicated_df = store(predictions_df.dropDuplicates(["digest"]))
    delete_materialized(head_scores_df, tail_lookup_df, oov_words_df, backoff_scores_df)
    return deduplicated_df


def _sum_head_scores(head: LanguageModel, chunk: pa.Array) -> list:
    """Return each text's word count, score totals for words in the head, and counts of the other words."""
    n_tokens, token_ids, token_words = _tokenize(chunk)
    encoded_words = token_words.flatten().dictionary_encode()
    words = encoded_words.dictionary
    word_ids = encoded_words.indices.to_numpy()
    words_per_token = texts.list_lengths(token_words)
    keys, _ = _hash_features(words, 0)
    is_known = head.in_head(keys)
    word_scores = np.zeros((len(words), len(head.languages)))
    word_scores[is_known] = head.word_scores(words.filter(is_known))
    totals = _sum_selected_rows(
        _sum_selected_rows(word_scores, word_ids, words_per_token), token_ids, n_tokens
    )

    unscored_by_token = texts.filter_lists(
        texts.build_list_array(word_ids, words_per_token), ~is_known[word_ids]
    )
    unscored_by_text = texts.concat_lists(unscored_by_token.take(token_ids), n_tokens)
    text_ids = texts.parent_indices(texts.list_lengths(unscored_by_text))
    packed_pairs, counts = np.unique(
        text_ids << 32 | unscored_by_text.flatten().to_numpy(), return_counts=True
    )
    unscored_ids = packed_pairs & 0xFFFFFFFF
    fields = [keys[unscored_ids], words.take(unscored_ids), counts]
    unscored_words = pa.StructArray.from_arrays(fields, ["key", "word", "count"])
    return [
        texts.sum_lists(words_per_token[token_ids], n_tokens),
        texts.build_list_array(
            totals.ravel(), np.full(len(chunk), len(head.languages))
        ),
        texts.build_list_array(
            unscored_words, np.bincount(packed_pairs >> 32, minlength=len(chunk))
        ),
    ]


def _back_off_to_ngrams(
    oov_words_df: DataFrame, head_broadcast: Broadcast, tail_ngrams_df: DataFrame
) -> DataFrame:
    """Return ``(key, gains)`` for each OOV ``(key, word)``, scored with n-grams from the head and tail."""

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in texts.iter_row_chunks(batches, "word"):
            missing = LanguageModel(*head_broadcast.value).missing_keys(rows["word"])
            word_keys = pc.take(rows["key"], missing["place"])
            yield from pa.table(
                {"word_key": word_keys, "key": missing["key"]}
            ).to_batches()

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in texts.iter_row_chunks(batches, "word"):
            entries = pa.table(rows["entries"].flatten().flatten(), _ENTRY_COLUMNS)
            scores = (
                LanguageModel(*head_broadcast.value)
                .head_with(entries)
                .word_scores(rows["word"])
            )
            word_ids, lang_ids = np.nonzero(scores)
            gains = (
                np.rint(scores[word_ids, lang_ids] / _GAIN_QUANTIZATION_STEP)
                * _GAIN_QUANTIZATION_STEP
            )
            lang_gains = pa.StructArray.from_arrays(
                [lang_ids.astype(np.int16), gains], ["owner", "gain"]
            )
            gains_by_word = texts.build_list_array(
                lang_gains, np.bincount(word_ids, minlength=rows.num_rows)
            )
            yield pa.record_batch({"key": rows["key"], "gains": gains_by_word})

    tail_entries_df = (
        oov_words_df.mapInArrow(emit_lookup_keys, "word_key long, key long")
        .join(tail_ngrams_df, "key")
        .groupBy("word_key")
        .agg(collect_list(struct(*_ENTRY_COLUMNS)).alias("entries"))
        .withColumnRenamed("word_key", "key")
    )
    enriched_df = oov_words_df.join(tail_entries_df, "key", "left")
    return enriched_df.mapInArrow(
        score_words, "key long, gains array<struct<owner: short, gain: double>>"
    )


def _sum_selected_rows(
    matrix: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return SparseRows(
        lengths_to_offsets(lengths), row_indices, np.ones(len(row_indices))
    ).times(matrix)


def _tokenize(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Split on whitespace first, so that the slower regex word split runs once per distinct token.

    Returns the token count of each text, the dictionary id of each token, and the words for each id.
    """
    tokens = texts.split_words(chunk)
    encoded_tokens = tokens.flatten().dictionary_encode()
    segments = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+"
    )
    has_letter = pc.match_substring_regex(segments.flatten(), r"\pL").to_numpy(
        zero_copy_only=False
    )
    words = texts.filter_lists(segments, has_letter)
    return texts.list_lengths(tokens), encoded_tokens.indices.to_numpy(), words


def _hash_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words (level 0) or their space-padded n-grams, and each hash's word index."""
    if level == 0:
        return texts.hash_strings(words).view(np.int64), np.arange(len(words))
    word_lengths = pc.utf8_length(words).to_numpy()
    joined = f" {' '.join(words.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    # Skip the padding for unigrams, since a lone space carries no information about the word.
    trim = int(level == 1)
    n_grams = np.maximum(word_lengths + 3 - level - 2 * trim, 0)
    starts = ranges(lengths_to_offsets(word_lengths + 1)[:-1] + trim, n_grams)
    # Mix in the level, since windows of different lengths can collide (e.g. "abc" and "abbc").
    keys = texts.combine_hashes(
        texts.hash_windows(code_points, level)[starts], np.uint64(level)
    )
    return keys.view(np.int64), texts.parent_indices(n_grams)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in texts.iter_row_chunks(batches, "text"):
        n_tokens, token_ids, token_words = _tokenize(rows["text"])
        labels = rows["lang"].dictionary_encode()
        lang_ids = np.repeat(labels.indices.to_numpy().astype(np.int64), n_tokens)
        packed_pairs, counts = np.unique(lang_ids << 32 | token_ids, return_counts=True)
        words = token_words.take(packed_pairs & 0xFFFFFFFF)
        pair_ids = texts.parent_indices(texts.list_lengths(words))
        languages = labels.dictionary.take(packed_pairs[pair_ids] >> 32)
        yield from _sum_counts_by_key(
            {"lang": languages, "word": words.flatten()}, counts[pair_ids]
        ).to_batches()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in texts.iter_row_chunks(batches, "word"):
        for level in _BACKOFF_LEVELS:
            keys, word_ids = _hash_features(rows["word"], level)
            sums = _sum_counts_by_key(
                {"lang": rows["lang"].take(word_ids), "key": keys},
                rows["count"].take(word_ids),
            )
            levels = pa.array(np.full(sums.num_rows, level, np.int32))
            yield from sums.append_column("level", levels).to_batches()


def _sum_counts_by_key(key_columns: dict, counts: np.ndarray | pa.Array) -> pa.Table:
    groups = pa.table({**key_columns, "count": counts}).group_by(
        list(key_columns), use_threads=False
    )
    return groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _compute_count_scales(counts_df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the languages and, per language and level, the factor that scales counts relative to the floor."""
    level_totals = collect_bounded(
        counts_df.groupBy("lang", "level").agg(F.sum("count").alias("total")),
        MAX_LANGUAGES * len(_BACKOFF_LEVELS),
        "languages and levels",
    )
    level_totals.sort(key=lambda row: (-row.total, row.lang))
    languages = [row.lang for row in level_totals if row.level == 0]
    lang_to_id = {language: index for index, language in enumerate(languages)}
    max_total_by_level = {row.level: row.total for row in reversed(level_totals)}
    return languages, create_small_df(
        counts_df.sparkSession,
        "lang string, level int, owner short, scale double",
        [
            (
                lang,
                level,
                lang_to_id[lang],
                max_total_by_level[level] / SMOOTHING_COUNT / total,
            )
            for lang, level, total in level_totals
        ],
    )


def _find_head_cutoff(counts_df: DataFrame, max_entries: int) -> int:
    """Return the highest ``n_seen`` excluded from the head. Requires more than ``max_entries`` input rows.

    The cutoff is computed from the small histogram of ``n_seen``, which avoids ranking every entry.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(desc("n_seen")))
    histogram_df = (
        counts_df.groupBy("n_seen").count().withColumn("n_entries", cumulative_count)
    )
    return (
        histogram_df.filter(col("n_entries") > max_entries)
        .agg(F.max("n_seen"))
        .first()[0]
    )

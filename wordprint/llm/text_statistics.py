"""Vectorized, language-agnostic statistics for distinguishing prose from low-quality text."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordprint.functions.arrays import lengths_to_offsets, ranges
from wordprint.llm import texts

_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "space": b" \t",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "separator": b"|/\\_=~-",
    "symbol": b"#$%&*+@^`",
    "non_ascii": bytes(range(128, 256)),
}
_WORD_CLASSES = {
    "letters_only": pc.utf8_is_alpha,
    "shouted": pc.utf8_is_upper,
    "capitalised": pc.utf8_is_title,
    "letterless": lambda words: pc.match_substring_regex(words, r"^\PL+$"),
    "short": lambda words: pc.match_substring_regex(words, r"^\pL{1,3}$"),
    "long": lambda words: pc.greater(pc.utf8_length(words), 15),
}
_NGRAM_SIZES = (1, 2, 5)

STATISTIC_NAMES = (
    "log_bytes",
    "byte_entropy",
    *(f"{name}_bytes" for name in _BYTE_CLASSES),
    "log_words",
    "word_length",
    *(f"{name}_words" for name in _WORD_CLASSES),
    *(
        f"{kind}_{length}_grams"
        for length in _NGRAM_SIZES
        for kind in ("repeated", "top")
    ),
    "log_line_length",
    "sentence_lines",
    "repeated_lines",
    "top_lines",
)


def text_statistics(documents: pa.Array) -> np.ndarray:
    """Compute a row of ``STATISTIC_NAMES`` per full text. Ratios with a zero denominator are 0."""
    columns = [
        *_byte_statistics(documents),
        *_word_statistics(documents),
        *_line_statistics(documents),
    ]
    return np.column_stack(columns).astype(np.float32)


def _byte_statistics(documents: pa.Array) -> list[np.ndarray]:
    data, n_bytes = texts.flatten_bytes(documents)
    bin_indices = np.repeat(np.arange(len(n_bytes)) * 256, n_bytes) + data
    counts = np.bincount(bin_indices, minlength=256 * len(n_bytes)).reshape(-1, 256)
    probs = _safe_ratio(counts, n_bytes[:, None])
    entropy = -(probs * np.log2(probs, out=np.zeros_like(probs), where=counts > 0)).sum(
        axis=1
    )
    class_counts = (
        counts[:, list(members)].sum(axis=1) for members in _BYTE_CLASSES.values()
    )
    return [
        np.log1p(n_bytes),
        entropy,
        *(_safe_ratio(count, n_bytes) for count in class_counts),
    ]


def _word_statistics(documents: pa.Array) -> list[np.ndarray]:
    words = texts.split_words(documents)
    n_words = texts.list_lengths(words)
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)

    columns = [np.log1p(n_words)]
    for feature_fn in (pc.utf8_length, *_WORD_CLASSES.values()):
        values = feature_fn(encoded.dictionary).to_numpy(zero_copy_only=False)
        columns.append(_safe_ratio(texts.sum_lists(values[codes], n_words), n_words))
    hashes = texts.hash_strings(encoded.dictionary)[codes]
    for length in _NGRAM_SIZES:
        n_ngrams = np.maximum(n_words - length + 1, 0)
        ngrams = texts.hash_windows(hashes, length)[
            ranges(lengths_to_offsets(n_words)[:-1], n_ngrams)
        ]
        columns += _repetition_ratios(ngrams, n_ngrams)
    return columns


def _line_statistics(documents: pa.Array) -> list[np.ndarray]:
    raw_lines = pc.split_pattern(documents, "\n")
    lines = pc.ascii_trim_whitespace(raw_lines.flatten())
    n_bytes = pc.binary_length(lines).to_numpy()
    n_lines = texts.sum_lists(n_bytes > 0, texts.list_lengths(raw_lines))
    lines = lines.filter(n_bytes > 0)
    data, n_bytes = texts.flatten_bytes(lines)
    ends_sentence = np.isin(data[np.cumsum(n_bytes) - 1], list(b'.!?"'))
    return [
        np.log1p(_safe_ratio(texts.sum_lists(n_bytes, n_lines), n_lines)),
        _safe_ratio(texts.sum_lists(ends_sentence, n_lines), n_lines),
        *_repetition_ratios(texts.hash_strings(lines), n_lines),
    ]


def _repetition_ratios(hashes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return, per list, the fraction of duplicates overall and of the most frequent value."""
    # Pack the list index into each key's high bits so that a single sort covers all lists.
    shift = np.uint64(len(lengths).bit_length())
    list_ids = texts.parent_indices(lengths).astype(np.uint64)
    keys, counts = np.unique(
        list_ids << (64 - shift) | hashes >> shift, return_counts=True
    )
    list_ids = (keys[counts > 1] >> (64 - shift)).astype(np.intp)
    repeats = counts[counts > 1] - 1
    max_repeats = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_repeats, list_ids, repeats)
    return [
        _safe_ratio(np.bincount(list_ids, repeats, len(lengths)), lengths),
        _safe_ratio(max_repeats, lengths),
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

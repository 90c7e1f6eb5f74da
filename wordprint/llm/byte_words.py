"""Vectorized pre-tokenization of Arrow string arrays for the 50k byte-level vocabularies.

Words are the matches of ``SPLIT_PATTERN``. Nearly all word boundaries fall where the character
class changes, so array comparisons find them many times faster than a regex engine.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordprint.functions.arrays import lengths_to_offsets
from wordprint.llm.texts import flatten_bytes, build_list_array

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Suffixes that the pattern matches together with a preceding apostrophe.
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class WordSplitter(NamedTuple):
    """Word splitter that stores the first code point and character class of each Unicode range."""

    firsts: np.ndarray
    kinds: np.ndarray

    @classmethod
    def from_unicode(cls) -> "WordSplitter":
        # Letters, numbers and whitespace occur only in the first four planes, excluding surrogates.
        code_points = np.r_[:0xD800, 0xE000:0x40000]
        characters = pa.array(list(map(chr, code_points.tolist())), pa.string())
        predicates = pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space
        masks = [
            predicate(characters).to_numpy(zero_copy_only=False)
            for predicate in predicates
        ]
        char_classes = np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER)
        # Arrow also treats the four information separators as whitespace, so override them.
        char_classes[0x1C:0x20] = _OTHER
        range_starts = np.flatnonzero(np.diff(char_classes, prepend=-1))
        return cls(
            code_points[range_starts], char_classes[range_starts].astype(np.uint8)
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split valid texts into words, returned as binary values that preserve every byte."""
        data, lengths = flatten_bytes(texts)
        char_classes = self._kinds(data)
        offsets = lengths_to_offsets(lengths)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # The last character of a whitespace run prefixes the next word if it is a space, and is
        # a separate word otherwise. A run at the end of a text is not split.
        is_run_end = (char_classes == _SPACE) & is_word_start[1:] & ~is_text_start[1:]
        is_prefix_space = is_run_end & (data == ord(" "))
        is_word_start[1:] &= ~is_prefix_space
        is_word_start[:-1] |= is_prefix_space
        standalone_positions = np.flatnonzero(is_run_end & ~is_prefix_space)
        while (is_continuation := data[standalone_positions] & 0xC0 == 0x80).any():
            standalone_positions -= is_continuation
        is_word_start[standalone_positions] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for offset, byte in enumerate(suffix, start=1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return build_list_array(words, np.diff(np.searchsorted(word_offsets, offsets)))

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""

        def classify(code_points: np.ndarray) -> np.ndarray:
            return self.kinds[
                np.searchsorted(self.firsts, code_points, side="right") - 1
            ]

        char_classes = np.frombuffer(
            bytearray(data).translate(classify(np.arange(256))), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = classify(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

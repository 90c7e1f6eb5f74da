"""Encoding and decoding with a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

The library is used only for normalization and pre-tokenization, which depend on its own Unicode
tables; merging and decoding are implemented here. Each task encodes distinct pieces of text once
and caches the most frequent ones for later chunks. No shuffle is required.
"""

import json
import re
from collections.abc import Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from wordprint.functions.arrays import lengths_to_offsets
from wordprint.llm import texts
from wordprint.llm.merge_trees import Merges, merge_words

MAX_CACHED_PIECES = 200_000
MAX_CACHED_PIECE_BYTES = 64
# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = frozenset([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder(NamedTuple):
    """Encodes texts as token ids.

    Attributes:
        normalizer: The tokenizer file's normalizer, or None.
        splitter: The tokenizer file's pre-tokenizer.
        added: The ids of added tokens, such as end-of-text, which are matched in the raw text.
        letters: Token ids by code point, for non-final (row 0) and word-final (row 1) characters.
        merges: The fields of a ``Merges``.
    """

    normalizer: tokenizers.normalizers.Normalizer | None
    splitter: tokenizers.pre_tokenizers.PreTokenizer
    added: dict[str, int]
    letters: np.ndarray
    merges: tuple

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached = pa.array([], pa.string())
        cached_ids = pa.array([], pa.list_(pa.int32()))
        cached_counts = np.zeros(0, np.int64)
        for chunk in (part for batch in batches for part in texts.iter_chunks(batch)):
            pieces = self.pieces(chunk)
            # Put cached pieces first so they keep their dictionary codes and new pieces follow.
            dict_array = pa.concat_arrays(
                [cached, pieces.flatten()]
            ).dictionary_encode()
            distinct = dict_array.dictionary
            codes = dict_array.indices.to_numpy()[len(cached) :]
            new_ids = map(self.encode_whole, texts.iter_chunks(distinct[len(cached) :]))
            ids = pa.concat_arrays([cached_ids, *new_ids])
            yield texts.concat_lists(ids.take(codes), texts.list_lengths(pieces))

            counts = np.bincount(codes, minlength=len(ids))
            counts[: len(cached)] += cached_counts
            is_short = pc.binary_length(distinct).to_numpy() <= MAX_CACHED_PIECE_BYTES
            top_k = np.flatnonzero(is_short)[
                np.argsort(counts[is_short])[-MAX_CACHED_PIECES:]
            ]
            cached = distinct.take(top_k)
            cached_ids = ids.take(top_k)
            cached_counts = counts[top_k]

    def pieces(self, documents: pa.Array) -> pa.ListArray:
        """Split texts at boundaries that no token can span.

        These are before a space that starts a word, and before a period or comma that ends one.
        """
        data, n_bytes = texts.flatten_bytes(documents)
        text_offsets = lengths_to_offsets(n_bytes)
        starts_word = np.ones(256, bool)
        starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self.added)]
        ] = False
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = starts_word[data[spaces + 1]]
        is_boundary[punct] = (data[punct - 1] >= ord("a")) & (
            data[punct - 1] <= ord("z")
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return texts.build_list_array(
            pieces, np.diff(np.searchsorted(offsets, text_offsets))
        )

    def encode_whole(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each string without caching, mapping added tokens directly to their ids."""
        added_tokens = sorted(self.added, key=len, reverse=True)
        pattern = re.compile(f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})")
        words, n_words, added_ids = [], [], {}
        for piece in pieces.to_pylist():
            n_before = len(words)
            for part in pattern.split(piece):
                if part in self.added:
                    # Use a single-character word as a placeholder for the added token.
                    added_ids[len(words)] = self.added[part]
                    words.append("!")
                else:
                    words += self.words(part)
            n_words.append(len(words) - n_before)

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.letters[0, code_points]
        word_ends = lengths.cumsum() - 1
        symbols[word_ends] = self.letters[1, code_points[word_ends]]
        symbols[word_ends[list(added_ids)]] = list(added_ids.values())
        ids, n_ids = merge_words(symbols, lengths, Merges(*self.merges))
        return texts.build_list_array(ids, texts.sum_lists(n_ids, n_words))

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into words with one character per byte."""
        normalized = (
            text if self.normalizer is None else self.normalizer.normalize_str(text)
        )
        return [word for word, _ in self.splitter.pre_tokenize_str(normalized)]


class Decoder(NamedTuple):
    """Decodes token ids to text, given each token's bytes and the separator between tokens."""

    spellings: pa.Array
    separator: bytes

    def decode(self, documents: pa.ListArray) -> pa.Array:
        ids = documents.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self.spellings))
        n_tokens = texts.sum_lists(is_valid, texts.list_lengths(documents))
        tokens = texts.build_list_array(self.spellings.take(ids[is_valid]), n_tokens)
        joined = pc.binary_join(tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class Tokenizer(NamedTuple):
    encoder: Encoder
    decoder: Decoder


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer file on the driver; executors receive the tokenizer by broadcast.

    Raises ``ValueError`` if the file uses unsupported features, to avoid tokenizing incorrectly.
    """
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    hf_tokenizer = tokenizers.Tokenizer.from_str(config_json)
    if unsupported := _find_unsupported_features(config):
        raise ValueError(
            f"{path} needs what is not supported: {', '.join(unsupported)}"
        )

    model = config["model"]
    alphabet = _build_byte_alphabet()
    vocab = model["vocab"]
    char_ids = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
    for row, suffix in zip(char_ids, ("", model.get("end_of_word_suffix") or "")):
        row[[ord(char) for char in alphabet]] = [
            vocab[char + suffix] for char in alphabet
        ]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = Merges.of(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    )
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    encoder = Encoder(
        hf_tokenizer.normalizer,
        hf_tokenizer.pre_tokenizer,
        added,
        char_ids,
        tuple(merges),
    )
    sample_texts = pa.array(
        ["Some words, such as e.g. these:  1 2 . . and more.", *added]
    )
    if next(encoder.encode_batches([sample_texts])) != encoder.encode_whole(
        sample_texts
    ):
        raise ValueError(f"{path} needs what is not supported: tokens of several words")

    tokens = map(hf_tokenizer.id_to_token, range(hf_tokenizer.get_vocab_size()))
    if config["decoder"] is None:
        return Tokenizer(
            encoder, Decoder(pa.array([token.encode() for token in tokens]), b" ")
        )
    token_bytes = [
        (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
    return Tokenizer(encoder, Decoder(pa.array(token_bytes), b""))


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` without truncation, padding or extra special tokens.

    A null or empty text produces no tokens. When pairs tie in rank, the leftmost merges first.
    Identical texts get identical ids, and an empty input produces an empty output.
    """
    texts.limit_arrow_batch_size(documents.sparkSession)
    encoder_bc = documents.sparkSession.sparkContext.broadcast(tuple(tokenizer.encoder))

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return Encoder(*encoder_bc.value).encode_batches(batches)

    return documents.withColumn("token_ids", token_ids(coalesce("text", lit(""))))


def decode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    If the tokenizer defines no decoder, tokens are joined with spaces. A null list decodes to an
    empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    texts.limit_arrow_batch_size(documents.sparkSession)
    decoder_bc = documents.sparkSession.sparkContext.broadcast(tuple(tokenizer.decoder))
    decode_udf = texts.chunked_udf(
        lambda ids: Decoder(*decoder_bc.value).decode(ids), "string"
    )
    return documents.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single UDF, which needs half as many Python workers.

    Existing ``token_ids`` and ``decoded`` columns are overwritten.
    """
    texts.limit_arrow_batch_size(documents.sparkSession)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        tuple(map(tuple, tokenizer))
    )
    output_cols = ["token_ids", "decoded"]

    @arrow_udf("token_ids array<int>, decoded string")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = tokenizer_bc.value
        for ids in Encoder(*encoder).encode_batches(batches):
            yield pa.StructArray.from_arrays(
                [ids, Decoder(*decoder).decode(ids)], output_cols
            )

    result = token_ids(coalesce("text", lit("")))
    return documents.withColumns({name: result[name] for name in output_cols})


def _find_unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    decoder = config["decoder"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    features = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "words that are not bytes": "ByteLevel"
        not in json.dumps(config["pre_tokenizer"]),
        "a decoder other than ByteLevel": decoder and decoder["type"] != "ByteLevel",
        **{name: model.get(name) for name in model_options},
        **{
            name: any(token[name] for token in config["added_tokens"])
            for name in token_options
        },
    }
    return [name for name, is_used in features.items() if is_used]


def _build_byte_alphabet() -> dict[str, int]:
    code_points = count(0x100)
    return {
        chr(byte if byte in _PRINTABLE_BYTES else next(code_points)): byte
        for byte in range(256)
    }

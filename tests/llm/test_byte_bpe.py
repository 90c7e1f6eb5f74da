import hashlib
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from wordprint.llm import byte_bpe
from wordprint.llm.byte_words import SPLIT_PATTERN, WordSplitter
from wordprint.llm.queries import RANK_FILE, document_byte_tokens
from wordprint.llm.tables import read_corpus
from wordprint.sources.tables import create_small_df

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
# Synthetic texts that stress pre-tokenization and BPE merging.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n\n",
        "a",
        "It's they'll 'LL  don't   x \n y\t",
        "<|endoftext|>",
    ),
    *(
        "aaaaaaa",
        "ababababa",
        "=" * 77,
        "0" * 33,
        "\x00\x01\x7f\x85\x1c a\x1cb",
        '"\\/{}[],:',
    ),
    *("naïve café Жук 漢字 \U0001f33e\U0001f33e", "a  b  c　​﻿'s"),
    *("\U00010000\U00010001 \U0010ffff", "x²³ ½Ⅷ ١٢٣", "ࡰ's \U0001e4d0's \U00011f50's"),
]


def load_vocabulary(filename: str) -> byte_bpe.ByteVocabulary:
    return byte_bpe.load_ranks(Path(os.environ["TOKENIZER_DIR"], filename))


def build_reference_encoding(
    pieces: list[bytes], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(spark, vocabulary, texts, **options) -> None:
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, enumerate(texts)), vocabulary, **options
    )
    rows = byte_bpe.decode(encoded_df, vocabulary).toArrow().to_pylist()
    reference = build_reference_encoding(vocabulary.pieces)
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(RANK_FILE)


@pytest.mark.parametrize("common_words", [0, 40, byte_bpe.MAX_COMMON_WORDS])
def test_token_ids_match_reference_for_any_number_of_precomputed_words(
    spark, vocabulary, common_words
):
    rng = Random(3)
    random_texts = ["".join(rng.choices("ab  \n'st1é漢!", k=60)) for _ in range(100)]
    assert_round_trip(
        spark, vocabulary, [*EDGE_CASE_TEXTS, *random_texts], common_words=common_words
    )


def test_word_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        byte_bpe, "hash_strings", lambda words: np.zeros(len(words), np.uint64)
    )
    word_cache = byte_bpe._FoldedWords.of(pa.array([b"ab"]), pa.array([[7, 258]]))
    actual = word_cache.look_up(pa.array([b"cd", b"ab"])).to_pylist()
    assert actual == [None, np.array([7, 258], "<u4").tobytes()]


def test_round_trip_with_multilingual_vocabulary(spark):
    assert_round_trip(
        spark, load_vocabulary("byte_bpe_multi_50k.tiktoken"), EDGE_CASE_TEXTS
    )


def test_very_long_texts_and_words_are_not_truncated(spark, vocabulary):
    long_word = "".join(Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1000))
    texts = [" ".join(prose(1, 50_000)), "x" * 100_001, long_word]
    assert_round_trip(spark, vocabulary, texts)


def test_merges_leftmost_lowest_rank_pair_first(spark):
    vocabulary = byte_bpe.ByteVocabulary.from_pieces(
        [*BYTE_TOKENS, b"bc", b"ab", b"aa", b"abc"]
    )
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, [(1, "abcab"), (2, "aaaaa")]), vocabulary
    )
    assert dict(encoded_df["doc_id", "token_ids"].collect()) == {
        1: [259, 257],
        2: [258, 258, 97],
    }


def test_character_classes_match_reference_for_all_code_points():
    splitter = WordSplitter.from_unicode()
    code_points = np.r_[:0xD800, 0xE000:0x110000]
    char_classes = splitter.kinds[
        np.searchsorted(splitter.firsts, code_points, side="right") - 1
    ]
    for char_class, pattern in enumerate((r"\p{L}", r"\p{N}", r"\s"), start=1):
        reference = build_reference_encoding(BYTE_TOKENS, pattern)
        matched = reference.decode(
            reference.encode_ordinary("".join(map(chr, code_points)))
        )
        assert matched == "".join(map(chr, code_points[char_classes == char_class]))


def test_word_splitter_matches_split_regex():
    rng = Random(0)
    characters = "'''   \n\t\x1c\x85 stremvldSé漢1²!\U0001f33e"
    texts = [
        "".join(rng.choices(characters, k=rng.randrange(12))) for _ in range(20_000)
    ]
    words = (
        WordSplitter.from_unicode().split(pa.array(["skipped", *texts])[1:]).to_pylist()
    )
    assert words == [
        list(map(str.encode, regex.findall(SPLIT_PATTERN, text))) for text in texts
    ]


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(spark):
    vocabulary = byte_bpe.ByteVocabulary.from_pieces(BYTE_TOKENS)
    rows = [(1, [0xE6, 0xBC]), (2, [97, None, -1, 256, 98]), (3, None), (4, [])]
    decoded_df = byte_bpe.decode(
        create_small_df(spark, "id int, token_ids array<int>", rows), vocabulary
    )
    assert dict(decoded_df.drop("token_ids").collect()) == {
        1: b"\xe6\xbc",
        2: b"ab",
        3: None,
        4: b"",
    }


@pytest.mark.parametrize(
    "pieces", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"a"], [*BYTE_TOKENS, b"abc", b"ab"]]
)
def test_rejects_invalid_bpe_ranks(pieces):
    with pytest.raises(ValueError):
        byte_bpe.ByteVocabulary.from_pieces(pieces)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    vocabulary = byte_bpe.ByteVocabulary.from_pieces([*BYTE_TOKENS, b"ab"])
    df = create_documents_df(spark, [(1, "ab"), (1, "ab"), (None, "ab")])
    df = with_conflicting_columns(df, "word count level packed_ids token_ids decoded")
    result_df = byte_bpe.decode(byte_bpe.encode(df, vocabulary), vocabulary)
    assert result_df.columns == df.columns
    assert (
        result_df.select("word", "token_ids", "decoded").collect()
        == [("clash", [256], b"ab")] * 3
    )
    assert byte_bpe.encode(df.limit(0), vocabulary).collect() == []


def test_report_matches_reference_without_shuffling_text(
    spark, vocabulary, medium_tables
):
    reference = build_reference_encoding(vocabulary.pieces)
    expected = []
    for row in read_corpus(spark, medium_tables, "documents").collect():
        ids = np.array(reference.encode_ordinary(row.text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids, (row.text or "").encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    report_df = document_byte_tokens(spark, medium_tables)
    assert sorted(report_df.collect()) == sorted(expected)
    assert "Exchange" not in get_executed_plan(report_df)

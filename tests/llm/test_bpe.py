import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    run_corpus_sql,
    create_documents_df,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows
from wordprint.llm import bpe
from wordprint.llm.merge_trees import MAX_SHORT_WORD_LENGTH, Merges, merge_words
from wordprint.llm.queries import TOKENIZER_FILE, document_tokens
from wordprint.sources.tables import create_small_df

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u200b",
    *"aeAΣσİß1٣½'.<漢😀\u0301\u1100\u1161ﬁ\U00010400",
    *(
        "  ",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]


def load_tokenizer_and_reference(
    filename: str,
) -> tuple[bpe.Tokenizer, tokenizers.Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    return bpe.load_tokenizer(path), tokenizers.Tokenizer.from_file(str(path))


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    return load_tokenizer_and_reference(request.param)


def reference_round_trip(
    reference: tokenizers.Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def test_short_and_long_words_merge_leftmost_lowest_rank_pair_first():
    merge_rules = [
        (0, 0, 3),
        (1, 0, 4),
        (3, 3, 5),
        (0, 1, 6),
        (4, 2, 7),
        (2, 6, 8),
        (3, 0, 9),
    ]
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merge_rules)}

    def brute_force_merge(word: list[int]) -> list[int]:
        pairs = enumerate(zip(word, word[1:]))
        if candidates := [
            (ranks[pair], index) for index, pair in pairs if pair in ranks
        ]:
            rank, index = min(candidates)
            return brute_force_merge(
                [*word[:index], merge_rules[rank][2], *word[index + 2 :]]
            )
        return word

    rng = np.random.default_rng(0)
    lengths = np.tile(np.arange(1, 2 * MAX_SHORT_WORD_LENGTH), 3)
    words = [rng.choice([0, 0, 0, 1, 2], length) for length in lengths]
    ids, n_ids = merge_words(np.concatenate(words), lengths, Merges.of(merge_rules))
    merged = [word_ids.tolist() for word_ids in np.split(ids, n_ids.cumsum()[:-1])]
    assert merged == [brute_force_merge(word.tolist()) for word in words]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_round_trip_matches_reference_for_arbitrary_text(both, texts):
    tokenizer, reference = both
    uncached, cached = tokenizer.encoder.encode_batches([pa.array(texts)] * 2)
    assert uncached == cached
    actual = zip(uncached.to_pylist(), tokenizer.decoder.decode(uncached).to_pylist())
    assert list(actual) == [reference_round_trip(reference, text) for text in texts]


def test_handles_null_empty_duplicate_and_very_long_texts(spark, both):
    tokenizer, reference = both
    texts = [None, "", " ", "Twice", "Twice", "a" * 50_000, " ".join(prose(0, 100_000))]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "token_ids decoded"
    )
    rows = sorted(bpe.decode(bpe.encode(documents_df, tokenizer), tokenizer).collect())
    assert [row[2:] for row in rows] == [
        reference_round_trip(reference, text) for text in texts
    ]
    assert bpe.encode(create_documents_df(spark, []), tokenizer).collect() == []


def test_decode_skips_or_replaces_invalid_ids(spark, both):
    tokenizer, reference = both
    id_lists = [None, [], [64, None, -1, 10**6, 65], [160]]
    tokens_df = create_small_df(
        spark, "at int, token_ids array<int>", enumerate(id_lists)
    )
    decoded_df = bpe.decode(tokens_df, tokenizer)
    expected = ["", "", reference.decode([64, 65]), reference.decode([160])]
    assert [row.decoded for row in sorted(decoded_df.collect())] == expected


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text())
    config["model"]["dropout"] = 0.1
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.load_tokenizer(path)


def test_document_tokens_match_reference_in_single_pass(spark, small_tables):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    _, reference = load_tokenizer_and_reference(TOKENIZER_FILE)
    expected = []
    for doc_id, text in to_sorted_rows(
        run_corpus_sql(small_tables, "SELECT doc_id, text FROM documents")
    ):
        ids, decoded = reference_round_trip(reference, text)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
    result_df = document_tokens(spark, small_tables)
    assert get_executed_plan(result_df).count(
        "token_ids("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    assert to_sorted_rows(result_df) == expected

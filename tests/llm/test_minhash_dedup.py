from collections import Counter
from itertools import combinations
from operator import eq
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    run_corpus_sql,
    create_documents_df,
    prose,
    min_id_per_component,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_rows
from wordprint.llm.hyperminhash import (
    compute_band_keys,
    estimate_jaccard,
    expected_collisions,
    sketch_sets,
)
from wordprint.llm.minhash_dedup import near_duplicate_groups
from wordprint.llm.queries import similar_documents


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_duplicate_groups(rows: list[tuple]) -> Counter:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]

    def is_near_duplicate(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= 85 * (
            len(left) + len(right) - n_shared
        )

    pairs = combinations(range(len(rows)), 2)
    group_ids = min_id_per_component(
        ids,
        (
            (a, b)
            for a, b in pairs
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ),
    )
    return Counter(zip(ids, map(len, shingle_sets), group_ids, map(eq, ids, group_ids)))


def random_hashes(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64)


def sketch_rows(hashes: np.ndarray) -> np.ndarray:
    return sketch_sets(hashes.ravel(), np.full(*hashes.shape))


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 3 << 56 | 0b0001_1011_0000_11 << 42
    (registers,) = sketch_rows(np.array([[3 << 56 | 1 << 55, min_hash]], np.uint64))
    assert registers[3] == (3 + 1) << 10 | 0b1011_0000_11
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize(("size", "other_size"), [(100, 100), (1500, 400)])
def test_expected_collisions_match_observed_rate(size, other_size):
    sketches = sketch_rows(random_hashes(1, 400, size))
    other_sketches = sketch_rows(random_hashes(2, 400, other_size))
    observed = np.mean(
        [((sketch == other_sketches) & (sketch > 0)).sum(axis=1) for sketch in sketches]
    )
    assert observed == pytest.approx(
        expected_collisions(size, np.array([other_size]))[0], rel=0.1
    )


@pytest.mark.parametrize("n_united", [20, 200, 4000])
def test_pairs_at_threshold_have_unbiased_estimates_and_share_bands(n_united):
    hashes = random_hashes(n_united, 500, n_united)
    n_shared = n_united * 85 // 100
    full_sketches = sketch_rows(hashes)
    subset_sketches = sketch_rows(hashes[:, :n_shared])
    estimates = [
        estimate_jaccard(
            full_sketch, n_united, subset_sketch[None], np.array([n_shared])
        )[0]
        for full_sketch, subset_sketch in zip(full_sketches, subset_sketches)
    ]
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.005)
    band_matches = compute_band_keys(full_sketches, 7) == compute_band_keys(
        subset_sketches, 7
    )
    assert (
        band_matches.mean() == pytest.approx(0.85**7, abs=0.02)
        and band_matches.any(axis=1).all()
    )


def test_matches_brute_force_on_clusters_chains_ties_and_edge_cases(spark):
    rng = Random(0)

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    # In the second cluster, only some pairs meet the threshold and the original text is absent.
    word_lists = [
        prose(1, 200),
        *(replace_random_words(prose(1, 200), 2) for _ in range(150)),
    ]
    word_lists += [
        replace_random_words(prose(2, 100), rng.choice((1, 1, 2, 3))) for _ in range(60)
    ]
    word_lists += [replace_random_words(prose(3, 50), 1) for _ in range(60)]
    word_lists += [prose(4, 400)[start : start + 100] for start in range(0, 300, 6)]
    word_lists += [
        prose(5, 24),
        prose(5, 21),
        prose(6, 24),
        prose(6, 20),
        prose(7, 11),
        prose(7, 10),
    ]
    word_lists += [
        prose(8, 100_000),
        replace_random_words(prose(8, 100_000), 50),
        *[prose(9, 30)] * 250,
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        None,
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE ",
        "hi",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[0],
        (rows[0][0], "another text"),
        (None, texts[1]),
        (None, "nameless"),
    ]

    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "node digest kept text_hash"
    )
    groups_df = near_duplicate_groups(documents_df, 0.85, block_shingles=15_000).drop(
        "text_hash"
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        rows
    )


def test_query_matches_brute_force(spark, small_tables):
    rows = to_sorted_rows(
        run_corpus_sql(small_tables, "SELECT doc_id, text FROM documents")
    )
    groups = similar_documents(spark, small_tables).collect()
    assert Counter(map(tuple, groups)) == brute_force_duplicate_groups(rows)
    assert not all(row.kept for row in groups)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []

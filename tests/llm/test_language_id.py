import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    run_corpus_sql,
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows
from wordprint.llm.language_id import (
    SMOOTHING_COUNT,
    fit_language_model,
    identify_languages,
)
from wordprint.llm.queries import document_languages
from wordprint.llm.tables import read_corpus

SAMPLES = {
    "en": "the cat is sleeping and the dog is running through the garden in the morning",
    "de": "die katze schläft und der hund läuft durch den garten in der frühe",
    "ru": "кошка спит а собака бежит",
}


@pytest.fixture(scope="module")
def training(spark):
    rows = [(1, text.title() + "!", lang) for lang, text in SAMPLES.items()]
    rows += [(2, "unlabelled", None), (None, None, "fr"), (3, "123", "es")]
    return with_conflicting_columns(
        create_documents_df(spark, rows, "lang string"), "word count level"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def char_ngrams(word: str, length: int) -> list[str]:
    if not length:
        return [word]
    padded = word if length == 1 else f" {word} "
    return [padded[start : start + length] for start in range(len(padded) - length + 1)]


def brute_force_word_scores(word: str) -> list[float]:
    for length in (0, 5, 4, 3, 2, 1):
        ngram_counts = [
            Counter(
                ngram
                for sample_word in text.split()
                for ngram in char_ngrams(sample_word, length)
            )
            for text in SAMPLES.values()
        ]
        if matches := [
            ngram
            for ngram in char_ngrams(word, length)
            if any(ngram in counts for counts in ngram_counts)
        ]:
            min_prob = SMOOTHING_COUNT / max(counts.total() for counts in ngram_counts)
            return [
                sum(
                    log(max(counts[ngram] / counts.total() / min_prob, 1))
                    for ngram in matches
                )
                / len(matches)
                for counts in ngram_counts
            ]
    return [0.0] * len(SAMPLES)


def test_word_scores_back_off_to_shorter_ngrams(model):
    words = [
        "the",
        "in",
        "gardening",
        "schlafen",
        "собаки",
        "zuq",
        "qqäqq",
        "x",
        "漢字",
    ]
    assert model.languages == list(SAMPLES)
    for word, scores in zip(words, model.word_scores(pa.array(words))):
        assert scores == pytest.approx(brute_force_word_scores(word), rel=1e-5), word


def test_predicts_language_with_highest_total_word_score(spark, model):
    texts = [
        "the hund in gardening",
        "Der cat, schlafen собаки!",
        "спит спит the",
        "qqäqq in x",
    ]
    rows = sorted(
        identify_languages(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    )
    for row in rows:
        words = re.findall(r"\w+", row.text.lower())
        likelihoods = np.exp(
            np.sum([brute_force_word_scores(word) for word in words], axis=0)
            / len(words) ** 0.5
        )
        assert row.lang_pred == list(SAMPLES)[likelihoods.argmax()]
        assert row.score == pytest.approx(
            likelihoods.max() / likelihoods.sum(), rel=1e-5
        )


def test_handles_edge_case_texts(spark, model):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 = 15 😀 \u0301", "und"),
        ("DER HUND, die-Katze", "de"),
        ("DER HUND, die-Katze", "de"),
        ("кошки", "ru"),
        ("漢字", "en"),
        ("the " * 100_000 + "hund " * 300_000, "de"),
        ("ä" * 500_000, "de"),
    ]
    documents_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    rows = sorted(
        identify_languages(
            with_conflicting_columns(documents_df, "lang score"), model
        ).collect()
    )
    assert [row.lang_pred for row in rows] == [language for _, language in cases]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[
        6
    ].score == pytest.approx(1 / 3)
    assert all(0 <= row.score <= 1 for row in rows)


def test_model_respects_max_entries(training):
    model = fit_language_model(training, max_entries=3 * 6 * 2)
    assert 0 < len(model.keys) <= 3 * 6 * 2
    assert model.word_scores(pa.array(["the"]))[0] == pytest.approx(
        brute_force_word_scores("the")
    )


@pytest.mark.parametrize("max_entries", [0, 36, 200])
def test_results_are_independent_of_broadcast_size(spark, training, model, max_entries):
    # Synthetic data: rare, shared, unseen and garbled words, with null and duplicate IDs.
    words = [
        "morning",
        "in",
        "спит",
        "gardening",
        "schlafen",
        "собаки",
        "qqäqq",
        "x",
        "漢字",
    ]
    edge_cases = [
        None,
        "",
        "12 😀",
        "hund",
        "hund",
        "the cat cat hunde hunde " * 500,
        "ä" * 50_000,
    ]
    rows = [
        (i % 3 or None, text)
        for i, text in enumerate([*words, *edge_cases, *SAMPLES.values()])
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "digest verdict score key rest"
    )
    capped_model = fit_language_model(training, max_entries)
    assert len(capped_model.keys) <= max_entries
    for word, scores in zip(words, capped_model.word_scores(pa.array(words))):
        assert scores == pytest.approx(brute_force_word_scores(word), rel=1e-5), word

    actual, expected = (
        identify_languages(documents_df, fitted_model)
        .orderBy("text", "doc_id")
        .toArrow()
        for fitted_model in (capped_model, model)
    )
    assert actual.column_names == expected.column_names
    assert actual.drop("score").to_pylist() == expected.drop("score").to_pylist()
    assert actual["score"].to_pylist() == pytest.approx(
        expected["score"].to_pylist(), abs=1e-7
    )
    assert identify_languages(documents_df.limit(0), capped_model).collect() == []


def test_ngrams_of_different_lengths_do_not_collide(model):
    # Synthetic words: "caat" must not match "cat", nor "uni" the "unni" in "running".
    words = ["qcaatq", "quniq"]
    for word, scores in zip(words, model.word_scores(pa.array(words))):
        assert scores == pytest.approx(brute_force_word_scores(word), rel=1e-5), word


def test_handles_empty_input(spark, model):
    empty_df = create_documents_df(spark, [], "lang string")
    assert identify_languages(empty_df, model).collect() == []
    result_df = identify_languages(
        create_documents_df(spark, [(1, "a")]), fit_language_model(empty_df)
    )
    assert result_df.collect() == [(1, "a", "und", 0.0)]


def test_held_out_accuracy_exceeds_threshold(spark, medium_tables):
    result_df = document_languages(spark, medium_tables)
    assert "Exchange" not in get_executed_plan(result_df)
    languages = dict(
        to_sorted_rows(
            run_corpus_sql(medium_tables, "SELECT doc_id, lang FROM documents")
        )
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id]
        for row in result_df.collect()
        if row.held_out
    ]
    assert sum(is_correct) > 0.96 * len(is_correct) > 200


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    relabel_expr = "if(crc32(string(doc_id)) % 4 = 2, 'other', lang) AS lang"
    documents_df = read_corpus(spark, small_tables, "documents").selectExpr(
        "doc_id", "text", relabel_expr
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        to_sorted_rows(document_languages(spark, str(data_dir)))
        for data_dir in (small_tables, tmp_path)
    )
    assert before == after

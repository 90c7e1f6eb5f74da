import os
from pathlib import Path

import tokenizers

import corpus_pipeline
from tests.llm.corpus import create_documents_df, prose, with_conflicting_columns
from wordprint.llm.queries import TOKENIZER_FILE
from wordprint.llm.tables import store
from wordprint.sources.tables import create_small_df

METADATA_SCHEMA = "lang string, source string, n_chars long"


def write_tables(spark, data_dir: Path, labels: list, benchmark_items: list) -> str:
    create_small_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_small_df(spark, "item_id long, text string", benchmark_items)
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    def make_text(seed: int, n_words: int = 150) -> str:
        return " ".join(prose(seed, n_words)) + "."

    # The low-quality text, footer and leaked benchmark question are synthetic.
    footer = "Visit our shop."
    question = make_text(999, 20)
    texts = {doc_id: f"{make_text(doc_id)}\n{footer}" for doc_id in range(40)}
    texts |= {
        doc_id: make_text(doc_id).upper().replace(" ", "!! ")
        for doc_id in range(40, 60)
    }
    texts |= {
        60: texts[1],
        61: f"Also {make_text(2)}",
        62: f"{make_text(62)} {question}",
        63: footer,
    }
    texts |= {64: None, 65: "", 66: make_text(66, 100_000), None: make_text(67)}
    # Document 69 shares 146 of 180 shingles with its original; document 70 shares 146 of 186.
    texts |= {
        69: f"{make_text(6)} {make_text(69, 34)}",
        70: f"{make_text(7)} {make_text(70, 40)}",
    }
    rows = [
        (doc_id, text, None, "site", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id not in range(40, 60))) for doc_id in range(67)]
    data_dir = write_tables(spark, tmp_path, labels, [(1, question)])

    documents_df = create_documents_df(
        spark, [*rows, rows[3], (68, texts[0][200:], None, None, None)], METADATA_SCHEMA
    )
    documents_df = with_conflicting_columns(
        documents_df, "document score predicted row key kept n_hit n_lines"
    )
    columns = documents_df.columns
    remaining_ids = {*texts, 68}
    dropped_ids = []
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        documents_df = store(stage(spark, documents_df, data_dir))
        rows_by_id = {row.doc_id: row for row in documents_df.collect()}
        assert documents_df.columns == columns
        dropped_ids.append(remaining_ids - rows_by_id.keys())
        remaining_ids = rows_by_id.keys()
    assert dropped_ids == [{*range(40, 60)}, {63}, {60, 61, 69}, {62}]
    assert rows_by_id[5] == (
        5,
        make_text(5),
        None,
        "site",
        len(make_text(5)),
        *["clash"] * 8,
    )
    assert rows_by_id[68].text.endswith(footer)

    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    tokenized_rows = tokenize(spark, documents_df, data_dir).collect()
    assert len(tokenized_rows) == len(rows_by_id)
    for row in tokenized_rows:
        assert (
            row.token_ids
            == reference_tokenizer.encode(rows_by_id[row.doc_id].text or "").ids
        )


def test_full_run_deduplicates_at_exactly_80_percent_similarity(spark, tmp_path):
    # Documents 0 and 1 share 80 of 100 shingles; documents 2 and 3 share 80 of 101.
    texts = [
        prose(1, 104)[:84],
        prose(1, 104),
        prose(2, 105)[:84],
        prose(2, 105),
        prose(3, 30),
    ]
    rows = [
        (doc_id, " ".join(words), None, None, 0) for doc_id, words in enumerate(texts)
    ]
    create_documents_df(spark, rows, METADATA_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    data_dir = write_tables(spark, tmp_path, [], [(1, rows[4][1])])
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    ) == [0, 2, 3]

    duplicates_df = create_documents_df(spark, rows[:1] * 2, METADATA_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[3:]:
        assert stage(spark, duplicates_df, data_dir).count() == 2


def test_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, [], METADATA_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert result_df.collect() == [] and "token_ids" in result_df.columns


def test_keeps_one_of_many_duplicates_on_same_host(spark):
    texts = [" ".join(prose(max(doc_id, 5), 30)) for doc_id in range(20)]
    rows = [
        (doc_id, text, None, "site", len(text)) for doc_id, text in enumerate(texts)
    ]
    documents_df = create_documents_df(spark, rows, METADATA_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        documents_df = store(stage(spark, documents_df, ""))
    assert sorted(documents_df.collect()) == [rows[0], *rows[6:]]

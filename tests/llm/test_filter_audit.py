from itertools import permutations
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_columns_match_sql,
    with_conflicting_columns,
    split_words,
)
from wordprint.llm.filter_audit import audit_filters, flag_duplicates, removal_intervals
from wordprint.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions
from wordprint.sources.tables import create_small_df, get_table_path


def apply_filter_permutations(documents: list[tuple], filter_names: str) -> list[tuple]:
    """Apply the filters in every order to ``(group, failed filters, good, toxic)`` tuples."""
    rows = []
    for group in {document[0] for document in documents}:
        group_docs, steps = [
            document for document in documents if document[0] == group
        ], []
        for order in map("".join, permutations(filter_names)):
            remaining = group_docs
            for step, filter_name in enumerate(order, start=1):
                removed = [
                    document for document in remaining if filter_name in document[1]
                ]
                remaining = [
                    document for document in remaining if filter_name not in document[1]
                ]
                n_redundant = sum(
                    filter_name in document[1] for document in group_docs
                ) - len(removed)
                n_unique = sum(filter_name == document[1] for document in group_docs)
                removed_per_label = (
                    sum(document[index] for document in removed) for index in (2, 3)
                )
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                    )
                )
        removed_per_filter = {
            filter_name: sum(
                row[4] for row in steps if row[1][row[2] - 1] == filter_name
            )
            for filter_name in filter_names
        }
        rows += [(*row, removed_per_filter[row[1][row[2] - 1]]) for row in steps]
    return sorted(rows)


def run_filter_report(spark, data_dir, documents, labels) -> list[tuple]:
    tables = {
        "documents": create_small_df(
            spark, "doc_id long, text string, source string", documents
        ),
        "labels": create_small_df(spark, "doc_id long, quality int, toxic int", labels),
    }
    for name, df in tables.items():
        df = with_conflicting_columns(df, "A e words digest good part mask")
        pq.write_table(df.toArrow(), get_table_path(data_dir, name))
    return sorted(filter_interactions(spark, str(data_dir)).collect())


def test_removal_intervals_match_first_failing_step_of_each_permutation():
    orders = list(permutations(range(5)))
    for mask in range(32):
        intervals = removal_intervals(mask, range(5))
        steps = sorted(
            (rank, step) for step, *bounds in intervals for rank in range(*bounds)
        )
        assert steps == [
            (rank, 1 + [mask >> bit & 1 for bit in order].index(1))
            for rank, order in enumerate(orders)
            if mask
        ]


def test_report_matches_brute_force_on_edge_case_documents(spark, tmp_path):
    rng = Random(5)
    distinct_words = [f"w{index}" for index in range(100_000)]
    texts = [
        *(None, "", " \t\n", "a|b", "É" * 9, "a " * 300, " ".join(distinct_words)),
        *("\v".join(distinct_words[:n_words]) for n_words in (199, 200)),
        *(
            " ".join(distinct_words[:100] * 2 + extra_words)
            for extra_words in ([], ["w0"], ["W0"], ["#"] * 3)
        ),
        *("A" + "\U0001f33e" * n_emoji for n_emoji in (48, 49)),
        "LOUD * " * 50,
    ]
    documents = [
        (rng.choice([None, *range(-3, 70)]), text, rng.choice(["x", "y", "", None]))
        for text in texts * 3
    ]
    documents += [*documents[:8], (100, " ".join(distinct_words[:300]), "clean")]
    label_values = (0, 1, None)
    labels = [
        (row[0], *rng.choices(label_values, k=2))
        for row in rng.choices(documents, k=50)
    ]

    def evaluate_filters(doc_id, text, source) -> tuple:
        text, words = text or "", split_words(text)
        same_text_ids = [
            row[0] for row in documents if (row[1] or "") == text and row[0] is not None
        ]
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * sum("A" <= char <= "Z" for char in text) > 2 * len(text),
            bool(set(text) & set("#$%&*|")),
            doc_id is not None and min(same_text_ids) < doc_id,
        )
        doc_labels = [
            label for label in labels if doc_id is not None and label[0] == doc_id
        ]
        failed_filters = "".join(
            name for name, failed in zip("ABCDE", failure_flags) if failed
        )
        return (
            source or "",
            failed_filters,
            *(any(label[index] == 1 for label in doc_labels) for index in (1, 2)),
        )

    expected = apply_filter_permutations(
        [evaluate_filters(*document) for document in documents], "ABCDE"
    )
    assert len(expected) == 4 * 600
    assert run_filter_report(spark, tmp_path, documents, labels) == expected


def test_report_matches_reference_sql(spark, small_tables):
    assert_columns_match_sql(
        filter_interactions(spark, small_tables), small_tables, FILTER_INTERACTIONS_SQL
    )


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert run_filter_report(spark, tmp_path, [], []) == []


@pytest.mark.parametrize("letters", ["p", "zyxw"])
def test_supports_custom_filters_with_null_flags(spark, letters):
    rng = Random(6)
    flag_cols = [*letters, "good", "toxic"]
    rows = [
        (n % 2, *rng.choices([True, False, None], k=len(flag_cols))) for n in range(300)
    ]
    schema = ", ".join(["site int", *(f"{name} boolean" for name in flag_cols)])
    df = with_conflicting_columns(
        create_small_df(spark, schema, rows), "part mask removed rank step"
    )
    filter_results = [
        (
            str(site),
            "".join(name for name, failed in zip(letters, failure_flags) if failed),
            *map(bool, (good, toxic)),
        )
        for site, *failure_flags, good, toxic in rows
    ]
    audit_df = audit_filters(df, letters, "site", ["good", "toxic"])
    assert sorted(audit_df.collect()) == apply_filter_permutations(
        filter_results, letters
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7"):
        audit_filters(spark.range(1), "abcdefgh")


def test_flags_all_but_first_row_of_large_duplicate_group(spark):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "id AS doc_id", "least(id, 2000) AS key"
    )
    assert flag_duplicates(df, "key", "first").filter("first").count() == 999

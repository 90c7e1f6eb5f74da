from collections import Counter
from random import Random

from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_columns_match_sql,
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from wordprint.llm.line_dedup import drop_boilerplate_lines, url_host
from wordprint.llm.queries import BOILERPLATE_FREE_TEXTS_SQL, boilerplate_free_texts


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    # Host "big" has eight pages: three contain "menu", and exactly 25% (the threshold) contain "tie".
    cases = [
        (1, "menu\none\n\nmenu\ntie", "big", "one\n\ntie", 5, 2),
        (2, " menu\r\ntie\r\n", "big", "tie\r\n", 3, 1),
        (None, "menu", "big", "", 1, 1),
        (4, "Menu\necho\necho\necho", "big", "Menu\necho\necho\necho", 4, 0),
        (5, None, "big", None, 0, 0),
        (6, "", "big", "", 0, 0),
        (7, "\n \n", "big", "\n \n", 3, 0),
        (7, "\n \n", "big", "\n \n", 3, 0),
        (8, "menu\nalone", "small", "menu\nalone", 2, 0),
        (9, "menu", None, "menu", 1, 0),
        (10, "menu", None, "menu", 1, 0),
    ]
    pages_df = create_documents_df(spark, [case[:3] for case in cases], "source string")
    pages_df = with_conflicting_columns(
        pages_df, "host row lines kept boilerplate slice n_rows n_lines"
    )
    cleaned_df = drop_boilerplate_lines(pages_df, max_ratio=0.25, min_pages=2)
    assert cleaned_df.columns == [*pages_df.columns, "n_lines_dropped"]
    rows = cleaned_df.select(
        "doc_id", "text", "n_lines", "n_lines_dropped", "host"
    ).collect()
    expected = [(case[0], *case[3:], "clash") for case in cases]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_handles_skewed_host_with_duplicates_and_long_pages(spark):
    long_page = "\n".join(f"line {i}\nfooter" for i in range(100_000))
    rows = [
        (doc_id, f"footer\nown {doc_id}", "https://HOT.example/a")
        for doc_id in range(600)
    ]
    rows += [
        (doc_id, "footer\ncopied", "http://hot.example") for doc_id in range(600, 900)
    ]
    rows += [(900, long_page, "http://hot.example/b"), (901, "footer", "not a url")]
    pages_df = create_documents_df(spark, rows, "url string")
    cleaned_df = drop_boilerplate_lines(pages_df, url_host(col("url")), max_ratio=0.5)
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        *(f"own {doc_id}" for doc_id in range(600)),
        *["copied"] * 300,
        long_page.replace("\nfooter", ""),
        "footer",
    ]


def test_lookup_is_exact_for_large_boilerplate_lists(spark):
    shared_lines = [f"shared {i}" for i in range(20_000)]
    rows = [
        (n_shared, "\n".join([*shared_lines[:n_shared], unique_line]), str(n_shared))
        for n_shared in (1, 2, 3, 7, 8, 9, 20_000)
        for unique_line in "ab"
    ]
    pages_df = create_documents_df(spark, rows, "source string")
    cleaned_df = drop_boilerplate_lines(pages_df, max_ratio=0.5, min_pages=2)
    assert cleaned_df.filter(
        "text IN ('a', 'b') AND n_lines_dropped = doc_id"
    ).count() == len(rows)


def test_query_matches_brute_force_line_counts(spark, tmp_path):
    rng = Random(0)
    lines = ["", " ", *(f"line {i}" for i in range(400))]
    weights = [1 / rank for rank in range(1, len(lines) + 1)]
    pages = [
        (
            rng.choice("aaaaaabbc"),
            [" " * (i % 2) + line for i, line in enumerate(page_lines)],
        )
        for page_lines in (rng.choices(lines, weights, k=6) for _ in range(900))
    ]
    pages_per_host = Counter(host for host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for host, page_lines in pages
        for line in {*map(str.strip, page_lines)}
    )

    def should_keep(host: str, line: str) -> bool:
        n_pages = pages_per_line[host, line.strip()]
        return not line.strip() or n_pages < 5 or 50 * n_pages <= pages_per_host[host]

    rows = [
        (doc_id, "\n".join(page_lines), host)
        for doc_id, (host, page_lines) in enumerate(pages)
    ]
    create_documents_df(spark, rows, "source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_lines = [
        [line for line in page_lines if should_keep(host, line)]
        for host, page_lines in pages
    ]
    assert sorted(boilerplate_free_texts(spark, str(tmp_path)).collect()) == [
        (doc_id, host, "\n".join(page_lines), 6, 6 - len(page_lines))
        for (doc_id, _, host), page_lines in zip(rows, expected_lines)
    ]


def test_handles_empty_input(spark):
    assert (
        drop_boilerplate_lines(
            create_documents_df(spark, [], "source string")
        ).collect()
        == []
    )


def test_query_matches_sql_without_python_udfs(spark, medium_tables):
    result_df = boilerplate_free_texts(spark, medium_tables)
    assert_columns_match_sql(result_df, medium_tables, BOILERPLATE_FREE_TEXTS_SQL)
    assert not result_df.filter("n_lines_dropped > 0").isEmpty()
    assert "Python" not in get_executed_plan(
        result_df
    ) and "hashpartitioning" not in get_executed_plan(result_df)


def test_duplicate_pages_count_once_when_count_copies_is_false(spark):
    texts = [*(f"own {i}" for i in range(95)), *["copied\nwhole"] * 5]
    rows = [(doc_id, f"{text}\nfooter", "site") for doc_id, text in enumerate(texts)]
    pages_df = create_documents_df(
        spark, [*rows, (100, None, "site"), (101, "", "site")], "source string"
    )
    cleaned_df = drop_boilerplate_lines(pages_df, count_copies=False)
    assert [row.text for row in sorted(cleaned_df.collect())] == [*texts, None, ""]

import duckdb
from pyspark.sql.functions import col

from flyby.llm import line_dedup, queries, queries_sql
from flyby.operators.frames import create_local_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, source string, text string"


def test_sample_documents_match_sql_without_shuffling_text(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.WITHOUT_BOILERPLATE).fetchall()
    result_df = queries.without_boilerplate(spark, sample_dir)
    assert "hashpartitioning" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)
    assert sum(row[-1] for row in expected) > 50


def test_boilerplate_ratio_is_computed_per_site(spark, large_plan):
    pages = [
        ("small", "Menu\none\n\nMenu", "one\n", 2),
        ("small", " Menu\r\n\ntwo", "\ntwo", 1),
        ("small", "Menu", "", 1),
        # A line on exactly half of the pages does not exceed max_ratio; repeats within a page count once.
        ("large", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu", 0),
        ("large", "Menu\nthree", "Menu\nthree", 0),
        ("large", None, None, 0),
        ("large", "", "", 0),
        ("lone", "Menu", "Menu", 0),
        (None, "Footer\nfour", "four", 1),
        (None, "five\nFooter", "five", 1),
    ]
    docs = with_conflicting_columns(
        create_local_table(
            spark, [(i, *page[:2]) for i, page in enumerate(pages)], SCHEMA
        )
    )
    cleaned_df = line_dedup.remove_boilerplate(docs, max_ratio=0.5, min_pages=2)
    assert cleaned_df.columns == [*docs.columns, "lines_removed"]
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        cleaned_df,
        [
            (i, site, text, *extra_values, lines_removed)
            for i, (site, _, text, lines_removed) in enumerate(pages)
        ],
    )


def test_handles_long_duplicate_pages_and_edge_case_texts(spark):
    long_text = "\n".join(f"line {number}" for number in range(60_000))
    rows = (
        [(None, "a", long_text)] * 2
        + [(1, "a", f"{long_text}\nown")]
        + [(2, "b", text) for text in EDGE_CASE_TEXTS]
    )
    cleaned_df = line_dedup.remove_boilerplate(
        create_local_table(spark, rows, SCHEMA), min_pages=3
    )
    expected = (
        [(None, "a", "", 60_000)] * 2
        + [(1, "a", "own", 60_000)]
        + [(2, "b", text, 0) for text in EDGE_CASE_TEXTS]
    )
    assert_same_rows(cleaned_df, expected)


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://WWW.Example.org:8080/a?b=//c": "www.example.org",
        "//someone@example.net#top": "example.net",
        "http://[::1]/": "[::1]",
        "no url": None,
        None: None,
    }
    urls_df = create_local_table(
        spark, [(url,) for url in expected_hosts], "url string"
    )
    assert (
        dict(
            collect_sorted_rows(
                urls_df.select("url", line_dedup.extract_host(col("url")))
            )
        )
        == expected_hosts
    )


def test_handles_empty_input(spark):
    assert (
        line_dedup.remove_boilerplate(create_local_table(spark, [], SCHEMA)).collect()
        == []
    )

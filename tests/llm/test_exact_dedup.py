import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import xxhash64

from flyby.llm import exact_dedup, queries, queries_sql
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(normalised.encode()).hexdigest(),
        )
        for normalised, group in groups.items()
        for _, doc_id in group
    ]


def test_sample_documents_match_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.EXACT_DUPLICATES).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("hashes", ["sound", "colliding"])
def test_distinct_texts_with_shared_blocks_are_not_duplicates(
    spark, large_plan, monkeypatch, hashes
):
    monkeypatch.setattr(exact_dedup, "MIN_FREQUENT_COPIES", 60)
    if hashes == "colliding":
        monkeypatch.setattr(
            exact_dedup, "_hash_of", lambda column: xxhash64(column) % 8
        )
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaab ", k=rng.randint(0, 24))) for _ in range(500)]
    texts += ["a" * length for length in range(33)] + ["copied  again and again"] * 250
    texts += [text and text[:8] for text in EDGE_CASE_TEXTS]
    result_df = exact_dedup.find_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts)), block_bytes=4
    )
    assert_same_rows(result_df.drop("identity"), reference_exact_dedup(texts))


def test_distinguishes_long_texts_differing_in_last_character(spark):
    long_prefix = "word " * 400_000
    texts = [
        long_prefix + "a",
        long_prefix + "b",
        long_prefix + "\n a",
        *EDGE_CASE_TEXTS,
    ]
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, texts), block_bytes=2**19
    )
    assert_same_rows(result_df.drop("identity"), reference_exact_dedup(texts))


def test_handles_duplicate_rows_and_null_ids(spark):
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, ["a", "a", "a", "b", "c"], [None, 7, 7, 7, None])
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 7, 3, False),
        (7, 7, 1, True),
        (7, 7, 3, True),
        (7, 7, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).collect() == []
    )

"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flyby.operators.frames import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 34 !?",
    "\0nul\0",
    "﻿marked text with wide　spaces\u0085",
    "ÉCOLE İstanbul ΟΔΟΣ straße é",
    "漢字かな交じり文 🙂👩‍👩‍👧 𝔘𝔫𝔦",
    "line one\r\nline two\n\n\nline three\n",
    "it's  they'll   go\n\n",
    "<|endoftext|> <s> </s> <unk> ▁ ▁▁a",
]
# Names the operators use for output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "id row node label site lines kept count rank Score _input _share a.b c`d".split()
)


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    doc_ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 unless ``doc_ids`` is given."""
    rows = enumerate(texts) if doc_ids is None else zip(doc_ids, texts, strict=True)
    return create_local_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

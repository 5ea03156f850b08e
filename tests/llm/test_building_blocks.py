import random
from collections import Counter
from itertools import accumulate, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, spark_partition_id, when

from flyby.llm import batches, components
from flyby.llm.columns import prefix_scan, sorted_contains
from flyby.llm.groups import lookup_join, with_group_totals
from flyby.operators.frames import create_local_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import get_physical_plan, reference_connected_components


def test_prefix_scan_and_binary_search_handle_varying_array_lengths(spark):
    arrays = [list(range(1, 3 * length, 3)) for length in range(35)]
    df = create_local_table(
        spark, [(values,) for values in arrays], "values array<int>"
    )
    matched_values = F.filter(
        sequence(lit(-1), lit(110)), lambda value: sorted_contains(col("values"), value)
    )
    assert collect_sorted_rows(
        df.select(matched_values, prefix_scan(col("values"), add))
    ) == [(a, list(accumulate(a))) for a in arrays]


def test_skewed_join_key_is_distributed_across_partitions(spark, large_plan, configure):
    configure("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 2 == 1, col("id"))
    )
    lookup_df = create_local_table(
        spark, [(None, 15_000), (1, 1)], "key bigint, size bigint"
    )
    totals_df = with_group_totals(skewed_df, ["key"], "id", size=(F.sum, lit(1)))
    for joined_df in lookup_join(skewed_df, lookup_df, ["key"], "id"), totals_df:
        rows = joined_df.withColumn("task", spark_partition_id()).toArrow().to_pylist()
        assert len(rows) == 30_000
        assert {row["size"] for row in rows if row["key"] is None} == {15_000}
        assert max(Counter(row["task"] for row in rows).values()) < 3_500


def test_small_lookup_join_avoids_shuffle(spark):
    joined_df = lookup_join(
        spark.range(100),
        create_local_table(spark, [(1, "one")], "id bigint, name string"),
        ["id"],
        "id",
    )
    assert "hashpartitioning" not in get_physical_plan(joined_df)


def test_connected_components_match_reference_on_chain_star_and_random_graphs(
    spark, large_plan, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_PORTION", 400)
    rng = random.Random(1)
    edges = [
        *pairwise(range(3000)),
        *((-1, -leaf) for leaf in range(2, 1500)),
        (2**63 - 1, -(2**63)),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(600)
    ]
    rng.shuffle(edges)
    labels = dict(
        components.connected_components(
            create_local_table(spark, edges, components.LINK_SCHEMA)
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))


@pytest.mark.parametrize("memo_bytes", [0, 1000])
def test_words_are_encoded_once_when_cache_has_capacity(monkeypatch, memo_bytes):
    monkeypatch.setattr(batches, "MEMO_BYTES", memo_bytes)
    cache_misses = []
    tokenizer = batches.CachedWordTokenizer(
        lambda words: cache_misses.extend(words) or [list(word) for word in words]
    )
    texts = [b"a b b", b"", b" b c"]
    for _ in range(2):
        data, offsets = batches.flatten_bytes(pa.array([b"skipped", *texts])[1:])
        assert tokenizer.encode(data, offsets, np.equal(data, 32)).to_pylist() == list(
            map(list, texts)
        )
    assert cache_misses == [b"a", b" b", b" c"] * (1 if memo_bytes else 2)

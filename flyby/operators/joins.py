"""Joins on keys that can be null and heavily skewed."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from flyby.operators.dedupe import first_per_key
from flyby.operators.frames import create_local_table

ROWS_PER_SALT = 50_000

# Each hash takes 8 bytes, regardless of key length.
MAX_BROADCAST_HASHES = 2_000_000

# Larger key sets use a Bloom filter of 64-bit words. Its false positive rate is under 1%, or about 50% when full.
MAX_FILTER_WORDS = 2_000_000
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key``, treating nulls as equal and keeping the key columns from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    matches: str,
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe many-to-one join, salting hot keys to spread them across tasks.

    ``lookup_df`` has one row per key, and its ``matches`` column holds the number of ``rows`` with that key. Rows with
    a hot key are salted by the hash of ``row_id``, and the lookup row is replicated for each salt. The lookup is read
    twice, so pass a materialized table. If it is small, Spark detects that from its file sizes and broadcasts it.
    """
    salt_counts = _get_salt_counts_by_hash(lookup_df, key, matches)
    lookup_df = lookup_df.drop(matches)
    if not salt_counts:
        return null_safe_join(rows, lookup_df, key, how)
    hot_keys_df = broadcast(
        create_local_table(
            rows.sparkSession, salt_counts.items(), "_hot_hash bigint, _salts int"
        )
    )
    is_hot = xxhash64(*key) == col("_hot_hash")
    num_salts = coalesce("_salts", lit(1))
    salted_df = rows.join(hot_keys_df, is_hot, "left").withColumn(
        "_salt", pmod(F.hash(*row_id), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, is_hot, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    join_inputs = (df.drop(*hot_keys_df.columns) for df in (salted_df, replicated_df))
    return null_safe_join(*join_inputs, [*key, "_salt"], how).drop("_salt")


def _get_salt_counts_by_hash(
    lookup_df: DataFrame, key: Sequence[str], matches: str
) -> dict[int, int]:
    """Return the number of salts by key hash, for keys with more rows than fit in one salt bucket.

    If there are too many hot keys to broadcast, the bucket size is increased. It remains a tiny fraction of all rows.
    """
    bucket_size, counts_df = ROWS_PER_SALT, lookup_df.select(xxhash64(*key), matches)
    while (
        len(
            hot_keys := counts_df.filter(col(matches) > bucket_size).take(
                MAX_BROADCAST_HASHES + 1
            )
        )
        > MAX_BROADCAST_HASHES
    ):
        bucket_size *= 4
    return {key_hash: math.ceil(count / bucket_size) for key_hash, count in hot_keys}


def split_by_candidate_keys(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing_df`` into rows that may share a key with ``incoming_df`` and rows that cannot.

    This is a cheap pre-filter for an exact join. The incoming key hashes, or a Bloom filter of them, are broadcast, so
    most of ``existing_df`` is never shuffled. If there are too many even for a Bloom filter, every existing row is a
    candidate. For the same ``incoming_df``, a key falls on the same side of the split in any table.
    """
    count = incoming_df.count()
    key_hash = xxhash64(*key)
    if count <= MAX_BROADCAST_HASHES:
        filter_df = incoming_df.select(key_hash.alias("_hash"))
        is_candidate = key_hash == col("_hash")
    elif count <= MAX_FILTER_WORDS * MAX_KEYS_PER_WORD:
        filter_df, is_candidate = _build_bloom_filter(
            incoming_df,
            key_hash,
            min(math.ceil(count / KEYS_PER_WORD), MAX_FILTER_WORDS),
        )
    else:
        return existing_df, existing_df.limit(0)
    filter_df = broadcast(filter_df)
    return existing_df.join(filter_df, is_candidate, "left_semi"), existing_df.join(
        filter_df, is_candidate, "left_anti"
    )


def _build_bloom_filter(
    rows: DataFrame, key_hash: Column, num_words: int
) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter table and its membership join condition. Each hash sets four bits in one word."""
    word_index = pmod(shiftright(key_hash, 24), lit(num_words))
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions),
    )
    filter_df = rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return filter_df, (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )


def find_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``, deduplicated by key.

    Keeps the first row in ``order``. Without ``order`` the choice is arbitrary, so rows that share a key should be
    exact duplicates.
    """
    candidates_df, _ = split_by_candidate_keys(
        existing_df.select(*key), incoming_df, key
    )
    deduped_df = (
        first_per_key(incoming_df, key, order)
        if order
        else incoming_df.dropDuplicates(list(key))
    )
    return null_safe_join(deduped_df, candidates_df.distinct(), key, "left_anti")


def anti_join_by_key(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is not in ``incoming_df``. Keys should be unique, or nearly so, on both sides."""
    candidates_df, unmatched_df = split_by_candidate_keys(existing_df, incoming_df, key)
    return unmatched_df.unionByName(
        null_safe_join(candidates_df, incoming_df.select(*key), key, "left_anti")
    )

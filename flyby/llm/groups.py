"""Salted aggregations and joins for skewed data, where a single key may hold a third of all rows.

Each key is salted into as many buckets as there are shuffle partitions. A key's value is replicated only to non-empty
buckets, so rare keys are not replicated unnecessarily and hot keys need not be known in advance.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from flyby.operators.frames import estimate_scan_bytes
from flyby.operators.joins import null_safe_join

_SALT_COL = "_share"

type Total = tuple[Callable[[Column], Column], Column]


def with_group_totals(
    rows: DataFrame, key: Sequence[str], salt_by: str, **aggregations: Total
) -> DataFrame:
    """Add per-key aggregates to each row, like a window aggregation but without sending a whole group to one task.

    Each aggregation pairs a function that can merge its own partial results (``sum``, ``min``, ``bit_xor``) with its
    input. ``salt_by`` is a column whose values vary within a key. Key matching is null-safe. The input is read twice.
    """
    salted = _add_salt(rows, salt_by)
    partial_aggs = salted.groupBy(*key, _SALT_COL).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    key_window = Window.partitionBy(*key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(col(name)).over(key_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return null_safe_join(salted, final_aggs, [*key, _SALT_COL]).drop(_SALT_COL)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a large DataFrame to a materialized ``lookup`` table with one row per key. The join is null-safe.

    If the lookup's files fit within the session's broadcast threshold, it is broadcast to avoid shuffling ``rows``.
    Otherwise, a salted join is used.
    """
    if _can_broadcast(lookup):
        return null_safe_join(rows, broadcast(lookup), key, how)
    salted = _add_salt(rows, salt_by)
    salted_lookup = null_safe_join(
        salted.select(*key, _SALT_COL).distinct(), lookup, key
    )
    return null_safe_join(salted, salted_lookup, [*key, _SALT_COL], how).drop(_SALT_COL)


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    num_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        _SALT_COL, pmod(xxhash64(salt_by), lit(num_buckets)).cast("int")
    )


def _can_broadcast(materialized_df: DataFrame) -> bool:
    threshold = (
        materialized_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_scan_bytes(materialized_df) <= threshold

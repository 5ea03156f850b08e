"""Deduplication to one complete row per key.

These use aggregations rather than window functions: map-side partial aggregation means that even a hot key reaches
the shuffle as one row per task. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct, xxhash64
from pyspark.sql.types import StringType


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order``, followed by any named aggregates over all of the key's rows."""
    return _one_per_key(min_by, rows, key, order, aggregates)


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order``, followed by any named aggregates over all of the key's rows."""
    return _one_per_key(max_by, rows, key, order, aggregates)


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_struct = struct(*(name for name in rows.columns if name not in key))
    # This aggregation sorts by key, which is fastest when the first eight bytes differ. String ids rarely differ that early.
    sort_prefix = (
        [xxhash64(*key)] if isinstance(rows.schema[key[0]].dataType, StringType) else []
    )
    deduplicated = rows.groupBy(*sort_prefix, *key).agg(
        agg_func(value_struct, struct(*order)).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated.select(
        *(name if name in key else f"_row.{name}" for name in rows.columns), *aggregates
    )

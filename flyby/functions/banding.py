"""Numeric bucketing and binning. Lower bounds are always inclusive."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import floor, when


def bucketize(
    value: Column, splits: Sequence[float], labels: Sequence[str | int]
) -> Column:
    """Return the value's bucket label, or null for null input. ``n`` increasing splits define ``n + 1`` buckets."""
    if len(labels) != len(splits) + 1 or any(
        low >= high for low, high in pairwise(splits)
    ):
        raise ValueError("cuts must rise strictly and be one fewer than the labels")
    label_expr = when(value.isNull(), None)
    for split, label in zip(splits, labels):
        label_expr = label_expr.when(value < split, label)
    return label_expr.otherwise(labels[-1])


def capped_bin(value: Column, width: int, cap: int) -> Column:
    """Return the lower bound of the value's bin, or null on integer overflow. Values >= ``cap`` share one bin."""
    return when(value >= cap, cap).otherwise(
        (floor(value / width) * float(width)).try_cast("int")
    )

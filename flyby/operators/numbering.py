"""Gapless row numbers over a whole table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from flyby.functions.literals import array_literal
from flyby.operators.joins import null_safe_join
from flyby.operators.ranges import MAX_RANGES, RANGE, TASK, KeyRanges


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str, offset: int = 0
) -> DataFrame:
    """Add row numbers as ``output_col``, starting at ``offset + 1`` in ascending ``order``, which must be unique.

    Each key range is numbered independently and offset by the row count of the preceding ranges. This takes a single
    shuffle, which stays balanced even when the leading sort columns are skewed.
    """
    ranges = KeyRanges.sample(df, order)
    local_row_number = row_number().over(
        Window.partitionBy(TASK, RANGE).orderBy(*order)
    )
    global_row_number = (
        _compute_range_offsets(ranges.assign(df), ranges)[col(RANGE)]
        + local_row_number
        + offset
    )
    return (
        ranges.distribute(df)
        .withColumn(output_col, global_row_number)
        .drop(TASK, RANGE)
    )


def number_selected_rows(
    selected_df: DataFrame, df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Give a small subset of ``df`` the row numbers that :func:`number_rows` would, by counting instead of sorting."""
    ranges = KeyRanges.at(selected_df, order, MAX_RANGES + 1)
    if len(ranges.splits) > MAX_RANGES:
        return null_safe_join(
            selected_df, number_rows(df.select(*order), order, output_col), order
        )
    offsets = _compute_range_offsets(ranges.assign(df.select(*order)), ranges)
    return (
        ranges.assign(selected_df)
        .withColumn(output_col, offsets[col(RANGE) + 1])
        .drop(RANGE)
    )


def _compute_range_offsets(bucketed_df: DataFrame, ranges: KeyRanges) -> Column:
    """Return an array that holds, for each range, the total row count of the preceding ranges."""
    row_counts = dict(bucketed_df.groupBy(RANGE).count().collect())
    return array_literal(
        accumulate(
            (row_counts.get(i, 0) for i in range(len(ranges.splits))), initial=0
        ),
        "bigint",
    )

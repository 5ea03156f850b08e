"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task. Here a first pass counts the
rows per value range to locate the one or two ranges that contain a quantile, and a second pass sorts only those.
A target range that is still too large for one task is subdivided first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    when,
)

from flyby.functions.literals import array_literal
from flyby.operators.frames import collect_if_small
from flyby.operators.joins import null_safe_join
from flyby.operators.ranges import RANGE, ROWS_PER_TASK, KeyRanges

MAX_BROADCAST_TARGETS = 200_000


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Sequence[float],
    group_cols: Sequence[str] = (),
    ranges: KeyRanges | None = None,
    frequency_col: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null values.

    Returns one row per non-empty group and fraction, with ``group_cols``, ``fraction``, ``quantile`` and
    ``rows_above``, the number of values strictly above the quantile. Pass ``ranges`` to reuse existing ranges of
    ``value_col``. ``frequency_col`` holds the number of values each row represents, which defaults to one.
    """
    values_df = df.select(
        *group_cols, value_col, expr(frequency_col or "1").alias("count")
    ).filter(col(value_col).isNotNull())
    ranges = ranges or KeyRanges.sample(values_df, [value_col])
    prev_max_size = math.inf
    while True:
        bucketed_df = ranges.assign(values_df)
        targets_df = _find_target_ranges(bucketed_df, fractions, group_cols)
        local_targets_df = collect_if_small(targets_df, MAX_BROADCAST_TARGETS)
        oversized = (
            (local_targets_df or targets_df)
            .filter(col("_rows") > ROWS_PER_TASK)
            .select(RANGE, "_rows")
            .collect()
        )
        # A range that stops shrinking is dominated by one value, whose rows are aggregated before the sort.
        if not oversized or max(size for _, size in oversized) > prev_max_size / 2:
            break
        ranges = ranges.zoomed(values_df, dict(oversized))
        prev_max_size = max(size for _, size in oversized)

    join_key = [*group_cols, RANGE]
    total_count = F.sum("count").alias("count")
    if local_targets_df is None:
        candidates_df = null_safe_join(
            bucketed_df.groupBy(*join_key, value_col).agg(total_count),
            targets_df,
            join_key,
        )
    else:
        candidates_df = (
            null_safe_join(bucketed_df, broadcast(local_targets_df), join_key)
            .groupBy(*targets_df.columns, value_col)
            .agg(total_count)
        )

    window = (
        Window.partitionBy(*group_cols, "fraction")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = candidates_df.withColumn(
        "_through", F.min("_before").over(window) + F.sum("count").over(window)
    )
    reaches_low, reaches_high = (
        col("_through") > round_fn("_position") for round_fn in (floor, ceil)
    )
    low, high = (
        F.min(when(condition, col(value_col)))
        for condition in (reaches_low, reaches_high)
    )
    weight = first(col("_position") - floor("_position")).cast("double")
    return ranked_df.groupBy(*group_cols, "fraction").agg(
        when(low == high, low)
        .otherwise(low * (1 - weight) + high * weight)
        .alias("quantile"),
        F.max(when(reaches_low, col("_total") - col("_through"))).alias("rows_above"),
    )


def _find_target_ranges(
    bucketed_df: DataFrame, fractions: Sequence[float], group_cols: Sequence[str]
) -> DataFrame:
    """Find the ranges containing the two values that bracket each quantile's zero-based ``_position`` in its group."""
    window = Window.partitionBy(*group_cols).orderBy(RANGE)
    running_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        bucketed_df.groupBy(*group_cols, RANGE)
        .agg(F.sum("count").alias("count"), count("*").alias("_rows"))
        .withColumns({"_before": running_count - col("count"), "_total": total_count})
        .withColumn(
            "fraction", explode(array_literal(sorted(set(fractions)), "double"))
        )
        # Use decimal arithmetic so that integer positions, such as 0.98 * 50, are exact.
        .withColumn(
            "_position", col("fraction").cast("decimal(15, 14)") * (col("_total") - 1)
        )
        .filter(
            (col("_before") <= ceil("_position"))
            & (col("_before") + col("count") > floor("_position"))
        )
        .drop("count")
    )

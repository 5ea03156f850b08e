"""Single-pass approximate aggregates that shuffle only fixed-size sketches instead of ids or values."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from flyby.operators.frames import create_local_table
from flyby.plans import star
from flyby.plans.report import TRAILING_DAYS
from flyby.schemas import DAY, KEY_MEASURES, SIZE
from flyby.settings import DEFAULTS, DateWindow

# 2^14 HyperLogLog registers give a standard error of 0.8%, so estimates are within 5% with very high probability.
SKETCH_LOG2_SIZE = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
MEDIAN_ACCURACY = 500
PROFILE_ACCURACY = 4_000

PERCENTILES = (1, 25, 50, 75, 98, 99)


def _object_sketch() -> Column:
    # Hash the ids first because the sketch ignores empty strings, which are valid ids.
    return hll_sketch_agg(
        when(col("neo_id").isNotNull(), xxhash64("neo_id")), SKETCH_LOG2_SIZE
    )


def estimate_daily_activity(
    approaches: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Return the exact approach count and approximate distinct object count and median size per day with approaches."""
    return (
        approaches.filter(window.contains(DAY))
        .groupBy(col(DAY).alias("date"))
        .agg(
            F.count("*").alias("approaches"),
            hll_sketch_estimate(_object_sketch()).alias("distinct_neos"),
            percentile_approx(SIZE, 0.5, MEDIAN_ACCURACY).alias("median_diameter_m"),
        )
    )


def estimate_quantiles(
    approaches: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return, per key measure and percentile, the exact non-null count and an observed value near that percentile."""
    [counts] = approaches.agg(*map(F.count, KEY_MEASURES)).collect()
    # Unlike percentile_approx, approxQuantile merges sketches by tree aggregation rather than in a single task.
    quantiles = approaches.approxQuantile(
        KEY_MEASURES, [pct / 100 for pct in percentiles], 1 / PROFILE_ACCURACY
    )
    rows = (
        (name, pct, count, estimate)
        for name, count, estimates in zip(KEY_MEASURES, counts, quantiles, strict=True)
        for pct, estimate in zip_longest(percentiles, estimates)
    )
    return create_local_table(
        approaches.sparkSession,
        rows,
        "column_name string, pct int, n bigint, estimate double",
    )


def estimate_rolling_objects(
    approaches: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Estimate trailing-week and cumulative distinct object counts for each day in ``window`` from daily sketches."""
    daily_sketches = (
        approaches.filter(window.contains(DAY))
        .groupBy(col(DAY).alias("date"))
        .agg(F.count("*").alias("approaches"), _object_sketch().alias("objects"))
    )
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    trailing_window = Window.orderBy("date").rowsBetween(1 - TRAILING_DAYS, 0)
    cumulative_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    merged_sketch = hll_union_agg("objects")
    return (
        star.build_calendar(approaches.sparkSession, window)
        .join(daily_sketches, "date", "left")
        .select(
            "date",
            zeroifnull(F.sum("approaches").over(trailing_window)).alias(
                "approaches_7d"
            ),
            zeroifnull(hll_sketch_estimate(merged_sketch.over(trailing_window))).alias(
                "neos_7d"
            ),
            zeroifnull(
                hll_sketch_estimate(merged_sketch.over(cumulative_window))
            ).alias("neos_to_date"),
        )
    )

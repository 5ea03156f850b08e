"""Aggregate marts. Facts are aggregated before the calendar join, which drops dates outside the calendar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, try_divide

from flyby.functions.banding import bucketize, capped_bin
from flyby.functions.numeric import percent, round_half_away
from flyby.operators.frames import merge_aggregates
from flyby.operators.quantiles import exact_quantiles
from flyby.operators.ranges import KeyRanges
from flyby.schemas import HAZARD, MISS_KM, MISS_LUNAR, SIZE, SPEED

# Size band boundaries in metres, their sortable labels, and the histogram bin settings.
SIZE_CUTS = (50, 140, 300, 1000)
SIZE_BANDS = ("1. <50 m", "2. 50-140 m", "3. 140-300 m", "4. 300-1000 m", "5. >1000 m")
BIN_WIDTH, LAST_BIN = 50, 1000

_AVERAGED_COLUMNS = (SIZE, MISS_LUNAR, SPEED)


def size_band() -> Column:
    return bucketize(col(SIZE), SIZE_CUTS, SIZE_BANDS).alias("size_band")


def approach_counts() -> tuple[Column, Column]:
    """Return the ``approaches`` and ``hazardous_count`` aggregate expressions."""
    return count("*").alias("approaches"), count_if(HAZARD).alias("hazardous_count")


def _hazardous_share(approaches: Column, hazardous: Column) -> Column:
    return percent(hazardous, approaches, 2).alias("hazardous_share_pct")


def streaming_daily_aggregates() -> list[Column]:
    """Return the daily mart aggregates that need only constant state per day, making them suitable for streaming."""
    return [
        *approach_counts(),
        _hazardous_share(*approach_counts()),
        round_half_away(avg(SIZE), 1).alias("avg_diameter_m"),
        round_half_away(F.min(MISS_KM)).alias("closest_miss_km"),
        round_half_away(F.max(SPEED)).alias("max_velocity_kmh"),
    ]


def compute_partial_aggregates(
    fact: DataFrame, by: Sequence[str] = ("date_key", "size_band", "size_bin_m")
) -> DataFrame:
    """Pre-aggregate counts, sums and min/max values for mart rollups by day, size band and bin, or a subset of them."""
    bucketed = fact.select(
        "*", size_band(), capped_bin(col(SIZE), BIN_WIDTH, LAST_BIN).alias("size_bin_m")
    )
    return bucketed.groupBy(*by).agg(
        *approach_counts(),
        *(F.sum(name).alias(f"sum_{name}") for name in _AVERAGED_COLUMNS),
        *(count(name).alias(f"count_{name}") for name in _AVERAGED_COLUMNS),
        F.min(MISS_KM).alias(MISS_KM),
        F.max(SPEED).alias(SPEED),
    )


def _rollup_counts() -> list[Column]:
    counts = [F.sum(name).alias(name) for name in ("approaches", "hazardous_count")]
    return [*counts, _hazardous_share(*counts)]


def _rollup_mean(measure: str, decimals: int) -> Column:
    return round_half_away(
        try_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}")), decimals
    )


def build_daily_mart(
    fact: DataFrame,
    calendar: DataFrame,
    partial_aggs: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Build one row per calendar day with approaches. The distinct count and the median are exact.

    Passing the fact table's precomputed :func:`compute_partial_aggregates` and ``row_count`` saves one scan each.
    """
    by_day = (partial_aggs or compute_partial_aggregates(fact, ["date_key"])).groupBy(
        "date_key"
    )
    totals = by_day.agg(
        *_rollup_counts(),
        _rollup_mean(SIZE, 1).alias("avg_diameter_m"),
        round_half_away(F.min(MISS_KM)).alias("closest_miss_km"),
        round_half_away(F.max(SPEED)).alias("max_velocity_kmh"),
    )
    distinct_counts = fact.groupBy("date_key").agg(
        count_distinct("neo_id").alias("distinct_neos")
    )
    medians = exact_quantiles(
        fact, SIZE, [0.5], ["date_key"], KeyRanges.sample(fact, [SIZE], row_count)
    )
    return (
        merge_aggregates([totals, distinct_counts, medians], ["date_key"])
        .join(calendar, "date_key")
        .select(
            "date",
            "date_key",
            "approaches",
            "distinct_neos",
            "avg_diameter_m",
            round_half_away(col("quantile"), 1).alias("median_diameter_m"),
            "hazardous_count",
            "hazardous_share_pct",
            "closest_miss_km",
            "max_velocity_kmh",
        )
    )


def build_monthly_mart(partial_aggs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one row per calendar month with approaches. Diameter is averaged over approaches, not over days."""
    by_month = partial_aggs.join(calendar, "date_key").groupBy(
        "year", "month", "month_name"
    )
    return by_month.agg(
        *_rollup_counts(), _rollup_mean(SIZE, 1).alias("avg_diameter_m")
    )


def build_size_band_mart(partial_aggs: DataFrame) -> DataFrame:
    """Build one row per non-empty size band, for comparing hazard rates across object sizes."""
    means = _rollup_mean(MISS_LUNAR, 2).alias("avg_miss_lunar"), _rollup_mean(
        SPEED, 0
    ).alias("avg_velocity_kmh")
    return partial_aggs.groupBy("size_band").agg(*_rollup_counts(), *means)


def build_size_histogram(partial_aggs: DataFrame) -> DataFrame:
    """Build one row per non-empty size bin, keyed by its lower bound."""
    return (
        partial_aggs.groupBy("size_bin_m")
        .agg(*_rollup_counts())
        .drop("hazardous_share_pct")
    )

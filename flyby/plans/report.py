"""Report KPIs, trends and shares. Window functions here run on aggregates with one row per day, month or size band."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    count_distinct,
    count_if,
    date_format,
    expr,
    inline,
    lag,
    lit,
    percentile,
    trunc,
    when,
    zeroifnull,
)

from flyby.functions.banding import bucketize
from flyby.functions.numeric import percent
from flyby.operators.frames import merge_aggregates, struct_of
from flyby.plans import marts, risk, star
from flyby.schemas import DAY, HAZARD, MISS_LUNAR, SIZE
from flyby.settings import DEFAULTS, DateWindow

TRAILING_DAYS = 7
UNFILTERED = "all"


def build_kpi_overview(
    approaches: DataFrame, risk_scores: DataFrame, anomaly_flags: DataFrame
) -> DataFrame:
    """Build one row of KPIs from all approaches, their risk scores and their anomaly flags."""
    totals = approaches.agg(
        F.count("*").alias("approaches"),
        count_distinct("neo_id").alias("distinct_neos"),
        percent(count_if(HAZARD), F.count("*")).alias("hazardous_share_pct"),
        F.min(MISS_LUNAR).alias("closest_miss_lunar"),
    )
    high_risk = risk_scores.agg(
        count_if(col("risk_score") >= risk.HIGH_RISK_THRESHOLD).alias("high_risk")
    )
    return merge_aggregates(
        [
            totals,
            high_risk,
            anomaly_flags.agg(count_if("is_anomaly").alias("anomalies")),
        ],
        (),
    )


def count_daily_approaches(
    approaches: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Return the window's calendar with a daily ``approaches`` count, zero-filled for days with no approaches."""
    counts = (
        approaches.filter(window.contains(DAY)).groupBy(col(DAY).alias("date")).count()
    )
    calendar = star.build_calendar(approaches.sparkSession, window)
    return (
        calendar.join(counts, "date", "left")
        .withColumn("approaches", zeroifnull("count"))
        .drop("count")
    )


def compute_moving_average(daily_counts: DataFrame) -> DataFrame:
    """Compute the trailing average of :func:`count_daily_approaches`. The first days use a partial window."""
    trailing = Window.orderBy("date").rowsBetween(1 - TRAILING_DAYS, 0)
    return daily_counts.select(
        "date", "approaches", avg("approaches").over(trailing).alias("moving_avg_7d")
    )


def compute_month_over_month(daily_counts: DataFrame) -> DataFrame:
    """Compute the monthly change in :func:`count_daily_approaches`; null if the previous month is missing or empty."""
    current = col("approaches")
    previous = col("previous_approaches")
    return (
        daily_counts.groupBy("year", "month")
        .agg(F.sum(current).alias("approaches"))
        .withColumn(
            "previous_approaches", lag(current).over(Window.orderBy("year", "month"))
        )
        .withColumn("change_pct", percent(current - previous, previous))
    )


def compute_hazard_shares(bands: DataFrame) -> DataFrame:
    """Compute each size band's hazard rate, the overall rate, and the band's share of all hazardous approaches."""
    approaches = col("approaches")
    hazardous = col("hazardous_count")
    total_approaches, total_hazardous = (
        F.sum(count).over(Window.partitionBy()) for count in (approaches, hazardous)
    )
    return bands.select(
        "size_band",
        approaches,
        hazardous,
        percent(hazardous, approaches).alias("band_rate_pct"),
        percent(total_hazardous, total_approaches).alias("overall_rate_pct"),
        percent(hazardous, total_hazardous).alias("share_of_hazardous_pct"),
    )


def find_volume_alerts(
    daily_counts: DataFrame, baseline_days: int = 14, factor: float = 3.0
) -> DataFrame:
    """Return days from :func:`count_daily_approaches` above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median of the preceding days, so one outlier does not distort it. The first week has none.
    """
    lookback = Window.orderBy("date").rowsBetween(-baseline_days, -1)
    approaches = col("approaches")
    baseline = col("baseline")
    has_enough_history = F.count("*").over(lookback) >= min(
        TRAILING_DAYS, baseline_days
    )
    alert = when(approaches > baseline * factor, "surge").when(
        approaches * factor < baseline, "drop"
    )
    return (
        daily_counts.withColumn(
            "baseline",
            when(has_enough_history, percentile(approaches, 0.5).over(lookback)),
        )
        .select("date", approaches, baseline, alert.alias("alert"))
        .filter(col("alert").isNotNull())
    )


def build_kpi_slices(
    approaches: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Build KPIs for every combination of month, size band and hazard class, including an ``all`` rollup for each."""
    dimensions = ("period", "size_band", "hazard")
    bucketed = approaches.filter(window.contains(DAY)).withColumns(
        {
            "period": trunc(DAY, "month"),
            "size_band": marts.size_band(),
            "hazard": col(HAZARD),
        }
    )
    totals = (
        bucketed.groupBy(*dimensions)
        .agg(
            *marts.approach_counts(),
            F.sum(SIZE).alias("size_sum"),
            F.min(MISS_LUNAR).alias(MISS_LUNAR),
        )
        .cube(*dimensions)
        .agg(
            F.sum("approaches").alias("approaches"),
            F.sum("hazardous_count").alias("hazardous_count"),
            (F.sum("size_sum") / F.sum("approaches")).alias("avg_diameter_m"),
            F.min(MISS_LUNAR).alias("closest_miss_lunar"),
        )
    )
    hazard_label = when(col("hazard"), "hazardous").when(~col("hazard"), "safe")
    return (
        merge_aggregates([totals, _count_objects_per_slice(bucketed)], dimensions)
        .withColumns(
            {"period": date_format("period", "yyyy-MM"), "hazard": hazard_label}
        )
        .fillna({**dict.fromkeys(dimensions, UNFILTERED), "distinct_neos": 0})
        .select(
            *dimensions,
            "approaches",
            "hazardous_count",
            "distinct_neos",
            "avg_diameter_m",
            "closest_miss_lunar",
        )
    )


def _count_objects_per_slice(approaches: DataFrame) -> DataFrame:
    """Compute exact distinct object counts per slice. Unlike sums, distinct counts cannot be rolled up.

    A cube would shuffle each ID for eight slices. Instead, each ID is shuffled once per month and once for the whole
    window, with a bitmask of the size band and hazard class combinations it appears in (None means all).
    """
    slices = list(enumerate(product([None, *marts.SIZE_BANDS], [None, True, False])))

    def build_bitmask(hazardous: bool) -> Column:
        masks = [
            sum(
                1 << bit
                for bit, (size, hazard) in slices
                if size in (None, label) and hazard in (None, hazardous)
            )
            for label in marts.SIZE_BANDS
        ]
        return bucketize(col(SIZE), marts.SIZE_CUTS, masks)

    counts = (
        struct_of(
            size_band=lit(size),
            hazard=lit(hazard),
            distinct_neos=expr(f"sum(getbit(met, {bit}))"),
        )
        for bit, (size, hazard) in slices
    )
    return (
        star.filter_known_objects(approaches)
        .withColumn(
            "met",
            when(col(HAZARD), build_bitmask(True)).otherwise(build_bitmask(False)),
        )
        .groupingSets([["neo_id", "period"], ["neo_id"]], "neo_id", "period")
        .agg(bit_or("met").alias("met"))
        .groupBy("period")
        .agg(array(*counts).alias("slices"))
        .select("period", inline("slices"))
        .filter(col("distinct_neos") > 0)
    )

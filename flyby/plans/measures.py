"""Evaluate the report's 23 measures over the warehouse for any number of filters at once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from flyby.functions.numeric import percent, ratio
from flyby.operators.conditions import Condition
from flyby.operators.frames import explode_records, merge_aggregates, create_local_table
from flyby.plans import marts, risk, star
from flyby.plans.report import TRAILING_DAYS, UNFILTERED
from flyby.plans.warehouse import DIM_DATE, FACT, MART_ANOMALIES, MART_RISK, Warehouse
from flyby.schemas import DAY, HAZARD, MISS_KM, MISS_LUNAR, SENTRY, SIZE, SPEED
from flyby.settings import DEFAULTS, DateWindow
from flyby.sources.scratch import materialize

MEASURES = {
    # Overview
    "approaches": "Number of approaches",
    "distinct_neos": "Number of distinct objects",
    "hazardous_count": "Approaches flagged as potentially hazardous",
    "sentry_count": "Approaches of objects on the impact watch list",
    "hazardous_share_pct": "Hazardous percentage of the selection",
    "overall_hazardous_share_pct": "Hazardous percentage with all filters removed",
    "share_of_all_hazardous_pct": "The selection's percentage of all hazardous approaches",
    "avg_diameter_m": "Mean size",
    "max_diameter_m": "Largest size",
    "closest_miss_km": "Least miss distance in kilometres",
    "closest_miss_lunar": "Least miss distance in lunar distances",
    "avg_velocity_kmh": "Mean speed",
    "max_velocity_kmh": "Highest speed",
    "moving_avg_7d": "Mean approaches per day over the week that ends on the selection's last day",
    "previous_month_approaches": "Approaches in the month before that of the selection's last day",
    "month_over_month_pct": "Change in approaches from that month to the next",
    # Risk
    "avg_risk": "Mean risk score",
    "max_risk": "Highest risk score",
    "high_risk": f"Approaches that score {risk.HIGH_RISK_THRESHOLD} or more",
    "closest_object": "Name of the known object that comes closest",
    "riskiest_object": "Name of the object with the highest score",
    # Anomalies
    "anomalies": "Approaches flagged by the forest or by a rule",
    "anomaly_pct": "Flagged percentage of the approaches examined",
}
_MEASURE_INPUT_COLUMNS = (
    *("approach_id", "neo_id", "name", DAY),
    *(SIZE, SPEED, MISS_KM, MISS_LUNAR, HAZARD, SENTRY, "risk_score", "is_anomaly"),
)


@dataclass(frozen=True)
class ReportFilter:
    """A date range and a SQL predicate on the columns of :func:`build_report_model`.

    Trend measures are anchored on the last calendar day selected by the date range or by predicates such as
    ``month = 3``, and are null if there is none. Their lookback ignores those date limits; other predicates apply.
    """

    dates: DateWindow | None = None
    where: str = "true"


def build_standard_filters(
    window: DateWindow = DEFAULTS.window,
) -> dict[str, ReportFilter]:
    """Return the unfiltered default plus one filter per option of the report's month, hazard and size selectors."""
    months = {day.replace(day=1) for day in window}
    return {
        UNFILTERED: ReportFilter(),
        **{
            f"{month:%Y-%m}": ReportFilter(DateWindow.month(month.year, month.month))
            for month in sorted(months)
        },
        "hazardous": ReportFilter(where=HAZARD),
        "safe": ReportFilter(where=f"NOT {HAZARD}"),
        **{
            label: ReportFilter(where=f"size_band = '{label}'")
            for label in marts.SIZE_BANDS
        },
    }


def build_report_model(warehouse: Warehouse) -> DataFrame:
    """Enrich the fact table with calendar columns, size band, object name, risk score and band, and anomaly flag."""
    # Broadcast the calendar: it has one row per day regardless of fact volume, and a shuffle by day would be skewed.
    joined = (
        warehouse.read(FACT)
        .join(broadcast(warehouse.read(DIM_DATE)), "date_key", "left")
        .join(
            warehouse.read(MART_RISK).select("approach_id", "name", "risk_score"),
            "approach_id",
            "left",
        )
        .join(
            warehouse.read(MART_ANOMALIES).select("approach_id", "is_anomaly"),
            "approach_id",
            "left",
        )
    )
    return (
        risk.with_bands(joined)
        .withColumn("size_band", marts.size_band())
        .fillna({"is_anomaly": False})
    )


def evaluate_measures(
    warehouse: Warehouse,
    filters: Mapping[str, ReportFilter],
    calendar: DateWindow = DEFAULTS.window,
) -> DataFrame:
    """Return one row per filter with ``report_filter`` and the :data:`MEASURES`. Trends are limited to ``calendar``."""
    anchors = _get_trend_anchors(warehouse.spark, list(filters.values()), calendar)
    periods = [_get_trend_periods(anchor_date, calendar) for anchor_date, _ in anchors]
    filter_flags = {
        f"_selected_{index}": expr(report_filter.where)
        & _in_date_range(report_filter.dates)
        for index, report_filter in enumerate(filters.values())
    }
    trend_flags = {
        f"_in_trend_{index}": condition for index, (_, condition) in enumerate(anchors)
    }

    # The totals and the distinct counts both read the joined model, so materialize the required columns once.
    observation = Observation()
    projected = (
        build_report_model(warehouse)
        .withColumns(filter_flags | trend_flags)
        .select(*_MEASURE_INPUT_COLUMNS, *filter_flags, *trend_flags)
    )
    model = materialize(
        projected.observe(observation, *marts.approach_counts()), "report"
    )

    # Rows with the same day and flags contribute to the same results. Pre-aggregate them so that only a few
    # aggregate rows are exploded per filter.
    agg_specs = _partial_aggregates()
    agg_exprs = (
        agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items()
    )
    partial_aggs = model.groupBy(DAY, *filter_flags, *trend_flags).agg(*agg_exprs)
    filter_matches = explode_records(
        {
            "filter_no": lit(index),
            "selected": col(filter_flag),
            **{
                name: col(trend_flag) & period.contains(DAY)
                for name, period in periods[index].items()
            },
        }
        for index, (filter_flag, trend_flag) in enumerate(
            zip(filter_flags, trend_flags, strict=True)
        )
    )
    totals = (
        partial_aggs.select("*", filter_matches)
        .groupBy("filter_no")
        .agg(
            *(
                agg_fn(when(col("selected"), col(name))).alias(name)
                for name, (agg_fn, _) in agg_specs.items()
            ),
            *(
                F.sum(when(col(period), col("approaches"))).alias(period)
                for period in periods[0]
            ),
        )
    )
    metadata = create_local_table(
        warehouse.spark,
        (
            (i, name, periods[i]["last_week"].days, periods[i]["month_before"].days)
            for i, name in enumerate(filters)
        ),
        "filter_no int, report_filter string, days_in_week int, days_in_month_before int",
    )
    metrics = merge_aggregates(
        [metadata, totals, _count_distinct_objects(model, list(filter_flags))],
        ["filter_no"],
    )
    count_cols = [name for name, dtype in metrics.dtypes if dtype == "bigint"]
    return (
        metrics.fillna(0, count_cols)
        .withColumns(_derived_measures(observation.get))
        .select("report_filter", *MEASURES)
    )


def _in_date_range(dates: DateWindow | None) -> Column:
    return dates.contains(DAY) if dates else lit(True)


def _get_trend_anchors(
    spark: SparkSession, filters: Sequence[ReportFilter], calendar: DateWindow
) -> list[tuple[date | None, Column]]:
    """Return each filter's last selected calendar day, and its predicate with the date terms evaluated on that day."""
    days = star.build_calendar(spark, calendar).withColumn(DAY, col("date"))
    conditions = [
        Condition(spark, report_filter.where, days.columns) for report_filter in filters
    ]
    [anchors] = days.agg(
        *(
            F.max(
                when(
                    condition.may_hold() & _in_date_range(report_filter.dates),
                    struct("date", *condition.known_parts()),
                )
            )
            for report_filter, condition in zip(filters, conditions, strict=True)
        )
    ).collect()
    return [
        (anchor[0], condition.given(anchor[1:])) if anchor else (None, lit(False))
        for anchor, condition in zip(anchors, conditions, strict=True)
    ]


def _get_trend_periods(
    anchor_date: date | None, calendar: DateWindow
) -> dict[str, DateWindow]:
    """Return the anchor's trailing week, month and previous month, clipped to the calendar; all empty if it is None."""
    anchor_date = anchor_date or calendar.start.replace(day=1) - timedelta(1)
    previous_month_end = anchor_date.replace(day=1) - timedelta(1)
    periods = {
        "last_week": DateWindow(
            anchor_date - timedelta(TRAILING_DAYS - 1), anchor_date + timedelta(1)
        ),
        "last_month": DateWindow.month(anchor_date.year, anchor_date.month),
        "month_before": DateWindow.month(
            previous_month_end.year, previous_month_end.month
        ),
    }
    return {
        name: DateWindow(max(p.start, calendar.start), min(p.end, calendar.end))
        for name, p in periods.items()
    }


def _partial_aggregates() -> dict[str, tuple[Callable[[Column], Column], Column]]:
    """Map each metric that supports partial aggregation to its aggregate function and per-row input expression."""
    score = col("risk_score")
    count_conditions = {
        "approaches": lit(True),
        "hazardous_count": col(HAZARD),
        "sentry_count": col(SENTRY),
        "examined": isnotnull("neo_id"),
        "scored": score.isNotNull(),
        "high_risk": score >= risk.HIGH_RISK_THRESHOLD,
        "anomalies": col("is_anomaly"),
    }
    return {
        **{
            name: (F.sum, condition.cast("int"))
            for name, condition in count_conditions.items()
        },
        "size_sum": (F.sum, col(SIZE)),
        "speed_sum": (F.sum, col(SPEED)),
        "risk_sum": (F.sum, score),
        "max_diameter_m": (F.max, col(SIZE)),
        "max_velocity_kmh": (F.max, col(SPEED)),
        "max_risk": (F.max, score),
        "closest_miss_km": (F.min, col(MISS_KM)),
        "closest_miss_lunar": (F.min, col(MISS_LUNAR)),
        "closest": (
            F.min,
            when(isnotnull("neo_id"), struct(MISS_KM, "approach_id", "name")),
        ),
        "riskiest": (F.min, risk.ranking_struct("name", tie_order=["approach_id"])),
    }


def _count_distinct_objects(model: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count distinct objects per filter. Each ID is shuffled once, flagged for filters any of its approaches match."""
    objects = (
        star.filter_known_objects(model)
        .groupBy("neo_id")
        .agg(*(bool_or(flag).alias(flag) for flag in flags))
    )
    counts = objects.agg(array(*map(count_if, flags)).alias("counts"))
    return counts.select(posexplode("counts").alias("filter_no", "distinct_neos"))


def _derived_measures(overall_counts: Mapping[str, int]) -> dict[str, Column]:
    total_approaches = lit(overall_counts["approaches"])
    total_hazardous = lit(overall_counts["hazardous_count"])
    hazardous = col("hazardous_count")
    previous_month_count = when(col("days_in_month_before") > 0, col("month_before"))
    return {
        "hazardous_share_pct": percent(hazardous, col("approaches")),
        "overall_hazardous_share_pct": percent(total_hazardous, total_approaches),
        "share_of_all_hazardous_pct": percent(hazardous, total_hazardous),
        "avg_diameter_m": ratio(col("size_sum"), col("approaches")),
        "avg_velocity_kmh": ratio(col("speed_sum"), col("approaches")),
        "moving_avg_7d": ratio(col("last_week"), col("days_in_week")),
        "previous_month_approaches": previous_month_count,
        "month_over_month_pct": percent(
            col("last_month") - previous_month_count, previous_month_count
        ),
        "avg_risk": ratio(col("risk_sum"), col("scored")),
        "closest_object": col("closest.name"),
        "riskiest_object": col("riskiest.name"),
        "anomaly_pct": percent(col("anomalies"), col("examined")),
    }

"""DuckDB reference SQL for :mod:`flyby.queries.warehouse`."""

from flyby.queries.common_sql import (
    DATE_KEY,
    HAZARDOUS_COUNT,
    HAZARDOUS_SHARE,
    IN_WINDOW,
    NUMBERED_APPROACHES,
    SIZE_BAND,
)

FACT_COLUMNS = f"""approach_id, neo_id, {DATE_KEY} AS date_key, close_approach_date, approach_datetime,
    relative_velocity_kmh, relative_velocity_kps, miss_distance_km, miss_distance_lunar, miss_distance_au,
    est_diameter_mean_m, is_potentially_hazardous, is_sentry_object, orbiting_body"""

_HAZARD_METRICS = (
    f"{HAZARDOUS_COUNT} AS hazardous_count, {HAZARDOUS_SHARE} AS hazardous_share_pct"
)


def dim_object_sql(approaches: str) -> str:
    return f"""
SELECT neo_id, max(name) AS name, max(absolute_magnitude_h) AS absolute_magnitude_h,
    max(est_diameter_min_m) AS est_diameter_min_m, max(est_diameter_max_m) AS est_diameter_max_m,
    max(est_diameter_mean_m) AS est_diameter_mean_m,
    max(is_sentry_object) AS is_sentry_object, max(is_potentially_hazardous) AS is_potentially_hazardous,
    max(nasa_jpl_url) AS nasa_jpl_url, count(*) AS approach_count
FROM {approaches} GROUP BY neo_id"""


def days(approaches: str) -> str:
    return f"""
SELECT close_approach_date AS date, {DATE_KEY} AS date_key, count(*) AS approaches,
    count(DISTINCT neo_id) AS distinct_neos, round(avg(est_diameter_mean_m), 1) AS avg_diameter_m,
    round(quantile_cont(est_diameter_mean_m, 0.5), 1) AS median_diameter_m, {_HAZARD_METRICS},
    round(min(miss_distance_km)) AS closest_miss_km, round(max(relative_velocity_kmh)) AS max_velocity_kmh
FROM {approaches} WHERE {IN_WINDOW} GROUP BY close_approach_date"""


def monthly_activity_sql(approaches: str) -> str:
    return f"""
SELECT year(close_approach_date)::INT AS year, month(close_approach_date)::INT AS month,
    strftime(close_approach_date, '%B') AS month_name, count(*) AS approaches, {_HAZARD_METRICS},
    round(avg(est_diameter_mean_m), 1) AS avg_diameter_m
FROM {approaches} WHERE {IN_WINDOW} GROUP BY 1, 2, 3"""


def hazard_by_size_band_sql(approaches: str) -> str:
    return f"""
SELECT {SIZE_BAND} AS size_band, count(*) AS approaches, {_HAZARD_METRICS},
    round(avg(miss_distance_lunar), 2) AS avg_miss_lunar, round(avg(relative_velocity_kmh)) AS avg_velocity_kmh
FROM {approaches} GROUP BY 1"""


def size_histogram_sql(approaches: str) -> str:
    return f"""
SELECT TRY_CAST(least(50 * floor(est_diameter_mean_m / 50), 1000) AS INT) AS size_bin_m, count(*) AS approaches,
    {HAZARDOUS_COUNT} AS hazardous_count
FROM {approaches} GROUP BY 1"""


def date_attributes_sql(dates: str) -> str:
    return f"""
SELECT * EXCLUDE (date), strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::INT AS year,
    month(date)::INT AS month, strftime(date, '%B') AS month_name, strftime(date, '%u')::INT - 1 AS weekday,
    strftime(date, '%A') AS weekday_name
FROM {dates}"""


DIM_DATE = f"""
WITH windows AS (
    SELECT profile_id, coalesce(window_start, DATE '2024-01-01') AS first_day,
        coalesce(window_end, DATE '2024-07-01') AS stop
    FROM run_settings),
days AS (SELECT profile_id, first_day + unnest(range(stop - first_day))::INT AS date FROM windows)
{date_attributes_sql("days")}"""

DIM_OBJECT = dim_object_sql("staged_approaches")

FACT_APPROACH = f"SELECT {FACT_COLUMNS} FROM {NUMBERED_APPROACHES}"

DAILY_ACTIVITY = days("staged_approaches")

MONTHLY_ACTIVITY = monthly_activity_sql("staged_approaches")

HAZARD_BY_SIZE_BAND = hazard_by_size_band_sql("staged_approaches")

SIZE_HISTOGRAM = size_histogram_sql("staged_approaches")

BUILD_WAREHOUSE = (
    "SELECT 'dim_date' AS table_name, 182::BIGINT AS row_count, NULL::BIGINT AS approaches"
    + "".join(
        f"\nUNION ALL SELECT '{table_name}', count(*), coalesce(sum({count_expr}), 0)::BIGINT FROM ({query})"
        for table_name, count_expr, query in [
            ("dim_neo", "approach_count", DIM_OBJECT),
            ("fact_close_approach", "1", FACT_APPROACH),
            ("mart_daily_neo", "approaches", DAILY_ACTIVITY),
            ("mart_hazard_summary", "approaches", HAZARD_BY_SIZE_BAND),
            ("mart_monthly_neo", "approaches", MONTHLY_ACTIVITY),
            ("mart_size_distribution", "approaches", SIZE_HISTOGRAM),
        ]
    )
)

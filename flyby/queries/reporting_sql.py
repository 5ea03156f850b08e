"""DuckDB SQL equivalents of the :mod:`flyby.queries.reporting` queries that do not use random sampling."""

from flyby.queries.common_sql import (
    CALENDAR,
    HAZARDOUS_COUNT,
    IN_WINDOW,
    OBJECT_NAMES,
    SIZE_BAND,
    scored,
)
from flyby.queries.risk_sql import RISK_RANKING, SCORE_RISK
from flyby.queries.warehouse_sql import (
    DAILY_ACTIVITY,
    DIM_OBJECT,
    FACT_APPROACH,
    HAZARD_BY_SIZE_BAND,
    MONTHLY_ACTIVITY,
    SIZE_HISTOGRAM,
    date_attributes_sql,
)

_CALENDAR_COUNTS = f"""(
    SELECT date, count(record_id) AS approaches
    FROM {CALENDAR} LEFT JOIN staged_approaches ON close_approach_date = date GROUP BY date)"""

KPI_SLICES = f"""
SELECT coalesce(month, 'all') AS period, coalesce(band, 'all') AS size_band, coalesce(class, 'all') AS hazard,
    count(*) AS approaches, {HAZARDOUS_COUNT} AS hazardous_count, count(DISTINCT neo_id) AS distinct_neos,
    avg(est_diameter_mean_m) AS avg_diameter_m, min(miss_distance_lunar) AS closest_miss_lunar
FROM (
    SELECT *, strftime(close_approach_date, '%Y-%m') AS month, {SIZE_BAND} AS band,
        if(is_potentially_hazardous, 'hazardous', 'safe') AS class
    FROM staged_approaches WHERE {IN_WINDOW})
GROUP BY CUBE (month, band, class) HAVING count(*) > 0"""

MOVING_AVERAGE_7D = f"""
SELECT *, avg(approaches) OVER (ORDER BY date ROWS 6 PRECEDING) AS moving_avg_7d FROM {_CALENDAR_COUNTS}"""

MONTH_OVER_MONTH = f"""
SELECT *, lag(approaches) OVER (ORDER BY year, month) AS previous_approaches,
    1e2 * (approaches - previous_approaches) / nullif(previous_approaches, 0) AS change_pct
FROM (
    SELECT year(date)::INT AS year, month(date)::INT AS month, sum(approaches)::BIGINT AS approaches
    FROM {_CALENDAR_COUNTS} GROUP BY 1, 2)"""

VOLUME_ALERTS = f"""
WITH days AS {_CALENDAR_COUNTS}
SELECT today.date, today.approaches, median(earlier.approaches) AS baseline,
    if(today.approaches > baseline, 'surge', 'drop') AS alert
FROM days AS today JOIN days AS earlier ON today.date - earlier.date BETWEEN 1 AND 14
GROUP BY today.date, today.approaches
HAVING count(*) >= 7 AND (today.approaches > 3 * baseline OR 3 * today.approaches < baseline)"""

HAZARD_SHARE_OF_TOTAL = f"""
SELECT size_band, approaches, hazardous_count, 1e2 * hazardous_count / approaches AS band_rate_pct,
    (SELECT 1e2 * {HAZARDOUS_COUNT} / count(*) FROM staged_approaches) AS overall_rate_pct,
    1e2 * hazardous_count / (SELECT nullif({HAZARDOUS_COUNT}, 0) FROM staged_approaches) AS share_of_hazardous_pct
FROM ({HAZARD_BY_SIZE_BAND})"""

CHART_TABLES = "\nUNION ALL ".join(
    f"SELECT '{chart}' AS chart, '{series}' AS series, {x}::VARCHAR AS x, {y}::DOUBLE AS y FROM ({mart})"
    for chart, series, x, y, mart in [
        ("size_distribution", "all", "size_bin_m", "approaches", SIZE_HISTOGRAM),
        (
            "size_distribution",
            "hazardous",
            "size_bin_m",
            "hazardous_count",
            SIZE_HISTOGRAM,
        ),
        (
            "hazard_by_size",
            "hazardous_share_pct",
            "size_band",
            "hazardous_share_pct",
            HAZARD_BY_SIZE_BAND,
        ),
        ("daily_approaches", "approaches", "date", "approaches", DAILY_ACTIVITY),
        ("daily_approaches", "hazardous", "date", "hazardous_count", DAILY_ACTIVITY),
    ]
)

SCATTER_POINTS = f"""
SELECT record_id, object_name AS name, est_diameter_mean_m, miss_distance_km, relative_velocity_kmh, risk_score,
    if(is_potentially_hazardous, 'Potentially hazardous', 'Not hazardous') AS hazard_label
FROM {scored()} JOIN {OBJECT_NAMES} USING (neo_id)"""

SCATTER_DENSITY = f"""
SELECT floor(10 * log10(est_diameter_mean_m))::INT AS size_cell,
    floor(10 * log10(miss_distance_km))::INT AS distance_cell,
    count(*) AS approaches, {HAZARDOUS_COUNT} AS hazardous_count, max(relative_velocity_kmh) AS max_velocity_kmh
FROM staged_approaches
WHERE neo_id IS NOT NULL AND est_diameter_mean_m > 0 AND miss_distance_km > 0
    AND isfinite(est_diameter_mean_m) AND isfinite(miss_distance_km)
GROUP BY 1, 2"""

EXPORT_TABLES = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        (SELECT list(column_name) FROM (DESCRIBE {query})) AS column_names,
        if(row_count <= 1000000, ['parquet', 'csv'], ['parquet']) AS formats
    FROM ({query})"""
    for table, query in {
        "dim_date": date_attributes_sql(CALENDAR),
        "dim_neo": DIM_OBJECT,
        "fact_close_approach": FACT_APPROACH,
        "mart_close_approach_risk": SCORE_RISK,
        "mart_daily_neo": DAILY_ACTIVITY,
        "mart_hazard_stats": "SELECT '' AS method, 0 AS statistic, 0 AS p_value, '' AS detail FROM range(4)",
        "mart_hazard_summary": HAZARD_BY_SIZE_BAND,
        "mart_monthly_neo": MONTHLY_ACTIVITY,
        "mart_risk_ranking": RISK_RANKING,
        "mart_size_distribution": SIZE_HISTOGRAM,
    }.items()
)

CSV_ROUND_TRIP = "SELECT * FROM staged_approaches"

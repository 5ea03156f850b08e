"""DuckDB SQL equivalents of :mod:`flyby.queries.incremental`, each written as a full recompute."""

from flyby.queries.common_sql import (
    APPROACH_COLUMNS,
    APPROACH_KEY,
    CALENDAR,
    IS_COMPLETE,
    HAZARDOUS_COUNT,
    LATEST_UPDATES,
    RULES,
    approach_join_condition,
    scored,
)
from flyby.queries.staging_sql import TYPED_RAW_APPROACHES
from flyby.queries.warehouse_sql import (
    FACT_COLUMNS,
    days,
    date_attributes_sql,
    monthly_activity_sql,
    dim_object_sql,
    hazard_by_size_band_sql,
    size_histogram_sql,
)

_NEW_APPROACHES = f"""(
    SELECT * FROM approach_updates AS u ANTI JOIN staged_approaches AS s ON {approach_join_condition("u", "s")}
    QUALIFY row_number() OVER (PARTITION BY {APPROACH_KEY} ORDER BY update_id) = 1)"""

UPSERT_APPROACHES = f"""
SELECT 'staged' AS source, record_id AS source_id, {APPROACH_COLUMNS}
FROM staged_approaches AS s ANTI JOIN approach_updates AS u ON {approach_join_condition("u", "s")}
UNION ALL SELECT 'update', update_id, {APPROACH_COLUMNS} FROM {LATEST_UPDATES}"""

RECONCILE_FACT = f"""
WITH sides AS (
    SELECT true AS is_staged, {APPROACH_COLUMNS} FROM ({UPSERT_APPROACHES})
    UNION ALL SELECT false, {APPROACH_COLUMNS} FROM staged_approaches),
copies AS (
    SELECT close_approach_date, count(*) FILTER (is_staged) AS staged, count(*) FILTER (NOT is_staged) AS facts
    FROM sides
    GROUP BY {APPROACH_KEY}, close_approach_date, relative_velocity_kmh, relative_velocity_kps, miss_distance_lunar,
        miss_distance_au, est_diameter_mean_m, is_potentially_hazardous, is_sentry_object, orbiting_body)
SELECT close_approach_date, sum(staged)::BIGINT AS staged_rows, sum(facts)::BIGINT AS fact_rows
FROM copies GROUP BY close_approach_date HAVING bool_or(staged <> facts)"""

BACKFILL_MONTH = f"""
SELECT 'staged' AS source, record_id AS source_id, {APPROACH_COLUMNS}
FROM staged_approaches WHERE strftime(close_approach_date, '%Y-%m') <> '2024-03'
UNION ALL
SELECT 'raw', row_seq, {APPROACH_COLUMNS} FROM {TYPED_RAW_APPROACHES}
WHERE {IS_COMPLETE} AND miss_distance_lunar <= 200 AND strftime(close_approach_date, '%Y-%m') = '2024-03'
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY {APPROACH_KEY})"""

REFRESH_DAILY_MART = f"""
WITH touched AS (
    SELECT close_approach_date FROM {LATEST_UPDATES}
    UNION SELECT close_approach_date
    FROM staged_approaches AS s SEMI JOIN approach_updates AS u ON {approach_join_condition("u", "s")})
SELECT *, date IN (FROM touched) AS refreshed FROM ({days(f"({UPSERT_APPROACHES})")})"""

RESCORE_AFTER_UPDATES = f"""
WITH merged AS ({UPSERT_APPROACHES})
SELECT row_number() OVER (ORDER BY risk_score DESC, source = 'update', source_id)::INT AS place,
    source, source_id, neo_id, risk_score
FROM {scored("merged")} WHERE risk_score IS NOT NULL QUALIFY place <= 100"""

APPEND_NEW_FACTS = f"""
SELECT {FACT_COLUMNS} FROM (
    SELECT *, (SELECT count(*) FROM staged_approaches)
        + row_number() OVER (ORDER BY close_approach_date, miss_distance_km, update_id) AS approach_id
    FROM {_NEW_APPROACHES})"""

MERGE_DIM_OBJECT = f"""
WITH everything AS (
    SELECT {APPROACH_COLUMNS}, false AS is_new FROM staged_approaches
    UNION ALL SELECT {APPROACH_COLUMNS}, true FROM {_NEW_APPROACHES}),
changes AS (
    SELECT neo_id AS id,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
    FROM everything GROUP BY neo_id)
SELECT * EXCLUDE (id) FROM ({dim_object_sql("everything")}) JOIN changes ON id IS NOT DISTINCT FROM neo_id"""


def _hazard_stats_sql(approaches: str) -> str:
    return f"""
WITH sizes AS (
    SELECT is_potentially_hazardous AS flag, log10(est_diameter_mean_m) AS x
    FROM {approaches} WHERE est_diameter_mean_m > 0 AND isfinite(est_diameter_mean_m)),
ranked AS (SELECT *, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS place FROM sizes)
SELECT unnest([
    round(corr(flag::INT, x), 4), sum(place) FILTER (flag) - count_if(flag) * (count_if(flag) + 1) / 2,
    round(10 ** quantile_cont(x, 0.5) FILTER (flag), 1), round(10 ** quantile_cont(x, 0.5) FILTER (NOT flag), 1)
]) AS statistic FROM ranked"""


def _tables(approaches: str) -> dict[str, tuple[str, str, str, str]]:
    """Map each warehouse table to the SQL for its rows, approach count, hazardous count and control total."""
    count_exprs = "coalesce(sum(approaches), 0)", "coalesce(sum(hazardous_count), 0)"
    anomalies_query = f"FROM {approaches} WHERE neo_id IS NOT NULL AND {RULES} <> ''"
    risk_query = f"FROM {scored(approaches)}"
    diameter_sum = "sum(est_diameter_mean_m)"
    return {
        "dim_date": (date_attributes_sql(CALENDAR), "NULL", "NULL", "sum(weekday)"),
        "dim_neo": (
            dim_object_sql(approaches),
            "coalesce(sum(approach_count), 0)",
            HAZARDOUS_COUNT,
            diameter_sum,
        ),
        "fact_close_approach": (
            f"FROM {approaches}",
            "count(*)",
            HAZARDOUS_COUNT,
            diameter_sum,
        ),
        "mart_close_approach_risk": (
            risk_query,
            "NULL",
            HAZARDOUS_COUNT,
            "sum(risk_score)",
        ),
        "mart_daily_neo": (days(approaches), *count_exprs, "sum(median_diameter_m)"),
        "mart_hazard_stats": (
            _hazard_stats_sql(approaches),
            "NULL",
            "NULL",
            "sum(statistic)",
        ),
        "mart_hazard_summary": (
            hazard_by_size_band_sql(approaches),
            *count_exprs,
            "sum(avg_miss_lunar)",
        ),
        "mart_monthly_neo": (
            monthly_activity_sql(approaches),
            *count_exprs,
            "sum(avg_diameter_m)",
        ),
        "mart_neo_anomalies": (anomalies_query, "NULL", HAZARDOUS_COUNT, diameter_sum),
        "mart_risk_ranking": (
            f"{risk_query} ORDER BY risk_score DESC LIMIT 100",
            "NULL",
            "NULL",
            "sum(risk_score)",
        ),
        "mart_size_distribution": (
            size_histogram_sql(approaches),
            *count_exprs,
            "sum(approaches)",
        ),
    }


def _output_counts_sql(approaches: str) -> str:
    tables = {
        name: spec
        for name, spec in _tables(approaches).items()
        if name != "mart_neo_anomalies"
    }
    series_marts = (
        ("mart_size_distribution",) * 2
        + ("mart_hazard_summary",)
        + ("mart_daily_neo",) * 2
    )
    non_table_outputs = {
        "chart_series": " UNION ALL ".join(
            f"SELECT 1 FROM ({tables[name][0]})" for name in series_marts
        ),
        "scatter_points": f"FROM {approaches} WHERE neo_id IS NOT NULL",
        "risk_leaderboard": f"FROM {approaches} WHERE neo_id IS NOT NULL LIMIT 12",
        "quality_report": f"FROM {approaches}",
    }
    table_outputs = [(name, True, *spec[:2]) for name, spec in tables.items()]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS output_name, {is_table} AS is_table, count(*) AS n, {total_expr}::BIGINT AS total FROM ({query})"
        for name, is_table, query, total_expr in table_outputs
        + [(name, False, query, "NULL") for name, query in non_table_outputs.items()]
    )


REFRESH_WAREHOUSE = f"WITH merged AS ({UPSERT_APPROACHES})\n" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, ({hazardous_expr})::BIGINT AS hazardous,
        coalesce({total_expr}, 0)::DOUBLE AS control_total FROM ({query})"""
    for name, (query, _, hazardous_expr, total_expr) in _tables("merged").items()
)

REPUBLISH_OUTPUTS = f"""
WITH merged AS ({UPSERT_APPROACHES})
SELECT output_name, earlier.n AS rows_before, later.n AS rows_after,
    if(later.is_table AND later.n <= 1000000, later.n, NULL) AS csv_rows,
    if(later.is_table, later.n, NULL) AS manifest_rows, later.total AS approaches
FROM ({_output_counts_sql("staged_approaches")}) AS earlier JOIN ({_output_counts_sql("merged")}) AS later USING (output_name)"""

QUERY_WAREHOUSE = f"""
WITH moments(moment) AS (VALUES ('built'), ('loaded'), ('reopened')),
stored AS (
    SELECT moment, {APPROACH_COLUMNS} FROM moments, staged_approaches
    UNION ALL SELECT moment, {APPROACH_COLUMNS} FROM moments, {_NEW_APPROACHES} WHERE moment <> 'built'),
flagged AS (
    SELECT moment AS seen_at, neo_id, close_approach_date AS day,
        bool_or(is_potentially_hazardous) OVER (PARTITION BY moment, neo_id) AS flag
    FROM stored)
SELECT moment, profile_id, count(day) AS staged_rows, count(day) AS fact_rows,
    count(DISTINCT day) FILTER (day BETWEEN '2024-01-01' AND '2024-06-30') AS active_days,
    count(DISTINCT neo_id) AS distinct_neos, count(DISTINCT neo_id) FILTER (flag) AS hazardous_neos
FROM (FROM moments, run_settings) LEFT JOIN flagged
    ON seen_at = moment AND day >= coalesce(window_start, '2024-01-01') AND day < coalesce(window_end, '2024-07-01')
GROUP BY ALL"""

OBJECT_HISTORY = """
WITH states AS (
    SELECT *, (name, est_diameter_mean_m, is_potentially_hazardous, is_sentry_object) AS state
    FROM approach_updates WHERE neo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY neo_id, fetched_at ORDER BY update_id DESC) = 1),
starts AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY neo_id ORDER BY fetched_at))
SELECT neo_id, row_number() OVER in_time AS version_no, name, est_diameter_mean_m, is_potentially_hazardous,
    is_sentry_object, fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY neo_id ORDER BY fetched_at)"""

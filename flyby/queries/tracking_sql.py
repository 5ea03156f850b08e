"""DuckDB reference SQL for :mod:`flyby.queries.tracking`."""

from flyby.queries.common_sql import DISTINCT_UPDATES

RETURN_INTERVALS = """
WITH visits AS (
    SELECT neo_id, close_approach_date AS day, min(miss_distance_km) AS km
    FROM staged_approaches WHERE neo_id IS NOT NULL GROUP BY ALL)
SELECT later.neo_id, count(*) + 1 AS visits, min(earlier.day) AS first_visit, max(later.day) AS last_visit,
    min(later.day - earlier.day)::INT AS shortest_gap_days, max(later.day - earlier.day)::INT AS longest_gap_days,
    count(*) FILTER (later.km < earlier.km) AS closer_returns
FROM visits AS later ASOF JOIN visits AS earlier ON later.neo_id = earlier.neo_id AND later.day > earlier.day
GROUP BY ALL"""

FLAGS_AS_KNOWN = """
WITH visits AS (
    SELECT neo_id, close_approach_date, count(*) AS approaches, bool_or(is_potentially_hazardous) AS flagged_now
    FROM staged_approaches WHERE neo_id IS NOT NULL GROUP BY ALL)
SELECT v.*, u.is_potentially_hazardous AS flagged_before, u.fetched_at
FROM visits AS v LEFT JOIN approach_updates AS u ON v.neo_id = u.neo_id AND u.fetched_at < v.close_approach_date
QUALIFY row_number() OVER (PARTITION BY v.neo_id, v.close_approach_date ORDER BY fetched_at DESC, update_id DESC) = 1"""


def _log_bins_sql(relation: str, month_expr: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {month_expr} AS fetch_month, '{measure}' AS measure,
            CASE WHEN {measure} > 0 AND isfinite({measure}) THEN floor(log10({measure}) * 4) END AS bin FROM {relation}"""
        for measure in (
            "est_diameter_mean_m",
            "miss_distance_lunar",
            "relative_velocity_kmh",
        )
    )


MEASURE_DRIFT = f"""
WITH binned AS (
    {_log_bins_sql("staged_approaches", "'history'")} UNION ALL {_log_bins_sql(DISTINCT_UPDATES, "strftime(fetched_at, '%Y-%m')")}),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY fetch_month, measure) AS part
    FROM (SELECT *, count(*) AS n FROM binned GROUP BY ALL))
SELECT u.fetch_month, u.measure, sum(u.n)::BIGINT AS updates, sum(if(h.n IS NULL, u.n, 0))::BIGINT AS unseen,
    1 - sum(least(u.part, coalesce(h.part, 0))) AS shift
FROM shares AS u LEFT JOIN (FROM shares WHERE fetch_month = 'history') AS h
    ON u.measure = h.measure AND u.bin IS NOT DISTINCT FROM h.bin
WHERE u.fetch_month <> 'history' GROUP BY ALL"""

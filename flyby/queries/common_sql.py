"""Shared DuckDB SQL fragments for the reference queries, kept independent of the Spark code they validate."""

APPROACH_COLUMNS = """neo_id, neo_reference_id, name, nasa_jpl_url, absolute_magnitude_h, est_diameter_min_m,
    est_diameter_max_m, est_diameter_mean_m, is_potentially_hazardous, is_sentry_object, close_approach_date,
    approach_datetime, relative_velocity_kmh, relative_velocity_kps, miss_distance_km, miss_distance_lunar,
    miss_distance_au, orbiting_body"""
APPROACH_KEY = "neo_id, approach_datetime, miss_distance_km"
APPROACH_ORDER = "close_approach_date, miss_distance_km, record_id"

IN_WINDOW = "close_approach_date >= DATE '2024-01-01' AND close_approach_date < DATE '2024-07-01'"
CALENDAR = "(SELECT DATE '2024-01-01' + i::INT AS date FROM range(182) AS t(i))"
DATE_KEY = "strftime(close_approach_date, '%Y%m%d')::INT"

HAZARDOUS_COUNT = "count(*) FILTER (is_potentially_hazardous)"
HAZARDOUS_SHARE = f"round(1e4 * {HAZARDOUS_COUNT} / count(*)) / 100"
SIZE_BAND = """CASE WHEN est_diameter_mean_m < 50 THEN '1. <50 m' WHEN est_diameter_mean_m < 140 THEN '2. 50-140 m'
    WHEN est_diameter_mean_m < 300 THEN '3. 140-300 m' WHEN est_diameter_mean_m < 1000 THEN '4. 300-1000 m'
    ELSE '5. >1000 m' END"""
RULES = """concat_ws(',', if(est_diameter_mean_m > 1000, 'very_large', NULL),
    if(miss_distance_lunar < 1, 'very_close', NULL), if(relative_velocity_kmh > 120000, 'very_fast', NULL))"""

IS_VALID_RESPONSE = "coalesce(http_status = 200 AND if(json_valid(payload), json_type(payload), '') = 'OBJECT', false)"
IS_COMPLETE = """est_diameter_mean_m IS NOT NULL AND miss_distance_km IS NOT NULL
    AND relative_velocity_kmh IS NOT NULL AND close_approach_date IS NOT NULL"""
REJECTION_REASON = f"""CASE WHEN NOT ({IS_COMPLETE}) THEN 'incomplete' WHEN NOT ({IN_WINDOW}) THEN 'outside_window'
    WHEN miss_distance_lunar IS NULL OR miss_distance_lunar > 200 THEN 'beyond_cap' END"""


def number(expr: str) -> str:
    is_numeric = f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"if({is_numeric} AND isfinite(TRY_CAST({expr} AS DOUBLE)), TRY_CAST({expr} AS DOUBLE), NULL)"


def day(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), TRY_CAST({expr} AS DATE), NULL)"


def parse_fields(raw: str) -> str:
    measures = """absolute_magnitude_h est_diameter_min_m est_diameter_max_m relative_velocity_kmh
        relative_velocity_kps miss_distance_km miss_distance_lunar miss_distance_au""".split()
    return f"""(
    SELECT *, list_avg([est_diameter_min_m, est_diameter_max_m]) AS est_diameter_mean_m
    FROM (
        SELECT * REPLACE (
            {", ".join(f"{number(name)} AS {name}" for name in measures)},
            is_potentially_hazardous IS TRUE AS is_potentially_hazardous,
            is_sentry_object IS TRUE AS is_sentry_object,
            {day("coalesce(nullif(close_approach_date, ''), feed_day)")} AS close_approach_date)
        FROM {raw}))"""


def approach_join_condition(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in APPROACH_KEY.split(", ")
    )


def with_features(approaches: str) -> str:
    """Build a subquery of known objects' approaches with ``log_size``, ``log_distance`` and ``velocity`` added.

    Non-finite feature values become null.
    """
    return f"""(
    SELECT *,
        log10(if(est_diameter_mean_m > 0 AND isfinite(est_diameter_mean_m), est_diameter_mean_m, NULL)) AS log_size,
        log10(if(miss_distance_lunar + 0.1 > 0 AND isfinite(miss_distance_lunar), miss_distance_lunar + 0.1, NULL))
            AS log_distance,
        if(isfinite(relative_velocity_kmh), relative_velocity_kmh, NULL) AS velocity
    FROM {approaches} WHERE neo_id IS NOT NULL)"""


def risk_score(
    size: str = "0.40",
    proximity: str = "0.35",
    velocity: str = "0.15",
    hazard: str = "0.10",
) -> str:
    return f"""round_even(({size} * size_factor + {proximity} * proximity_factor + {velocity} * velocity_factor
        + {hazard} * hazard_factor) * 100 * 100, 0) / 100"""


def scored(approaches: str = "staged_approaches", history: str | None = None) -> str:
    """Build a subquery of known objects' approaches with risk factors and score added.

    Min-max scaling bounds come from ``history`` if given, otherwise from ``approaches``.
    """
    bounds = ", ".join(
        f"(SELECT {agg_fn}({feature}) FROM history) AS {prefix}{index}"
        for prefix, feature in (
            ("s", "log_size"),
            ("d", "log_distance"),
            ("v", "velocity"),
        )
        for index, agg_fn in enumerate(("min", "max"))
    )
    return f"""(
    WITH history AS {with_features(history or approaches)}
    SELECT *,
        if(s0 = s1, log_size * 0, (log_size - s0) / (s1 - s0)) AS size_factor,
        if(d0 = d1, log_distance * 0, (d1 - log_distance) / (d1 - d0)) AS proximity_factor,
        if(v0 = v1, velocity * 0, (velocity - v0) / (v1 - v0)) AS velocity_factor,
        is_potentially_hazardous::DOUBLE AS hazard_factor,
        {risk_score()} AS risk_score
    FROM (SELECT *, {bounds} FROM {with_features(approaches)}))"""


OBJECT_NAMES = (
    "(SELECT neo_id, max(name) AS object_name FROM staged_approaches GROUP BY neo_id)"
)
NUMBERED_APPROACHES = f"(SELECT *, row_number() OVER (ORDER BY {APPROACH_ORDER}) AS approach_id FROM staged_approaches)"
DISTINCT_UPDATES = "(SELECT DISTINCT * FROM approach_updates)"
LATEST_UPDATES = f"""(
    SELECT * FROM approach_updates
    QUALIFY row_number() OVER (PARTITION BY {APPROACH_KEY} ORDER BY fetched_at DESC, update_id DESC) = 1)"""

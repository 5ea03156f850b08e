"""DuckDB SQL equivalents of :mod:`flyby.queries.quality`."""

from flyby.queries.common_sql import (
    APPROACH_COLUMNS,
    APPROACH_KEY,
    DISTINCT_UPDATES,
    HAZARDOUS_COUNT,
    LATEST_UPDATES,
    day,
    number,
    approach_join_condition,
)

_POSITIVE_COLUMNS = "est_diameter_min_m est_diameter_max_m est_diameter_mean_m relative_velocity_kmh miss_distance_km".split()
_NULL_CHECK_ONLY_COLUMNS = (
    "neo_id name is_potentially_hazardous is_sentry_object close_approach_date".split()
)
_MEASURE_COLUMNS = (
    """est_diameter_mean_m relative_velocity_kmh miss_distance_km miss_distance_lunar
    absolute_magnitude_h""".split()
)

# Maps each range-checked column to its check name and SQL failure condition.
_RANGE_CHECKS = {
    **dict.fromkeys(_POSITIVE_COLUMNS, ("greater_than(0)", "<= 0")),
    "miss_distance_lunar": ("greater_than_or_equal_to(0)", "< 0"),
    "absolute_magnitude_h": ("in_range(5, 40)", "NOT BETWEEN 5 AND 40"),
}
_REQUIRED_COLUMNS = [
    *_NULL_CHECK_ONLY_COLUMNS,
    *_POSITIVE_COLUMNS,
    "miss_distance_lunar",
]


def violations_sql(table: str, passthrough_columns: str) -> str:
    checks = [(name, "not_nullable", "IS NULL", "NULL") for name in _REQUIRED_COLUMNS]
    checks += [
        (name, check_name, failure_condition, name)
        for name, (check_name, failure_condition) in _RANGE_CHECKS.items()
    ]
    return "\nUNION ALL ".join(
        f"""SELECT {passthrough_columns}, '{name}' AS column_name, '{check_name}' AS check_name, {value_expr}::DOUBLE AS failure_value
        FROM {table} WHERE {name} {failure_condition}"""
        for name, check_name, failure_condition, value_expr in checks
    )


def _coercion_failures_sql(name: str) -> str:
    if name == "est_diameter_mean_m":
        return f"SELECT '{name}', false, NULL, NULL, NULL"
    value_expr = (
        number(name)
        if name in _RANGE_CHECKS
        else day(name) if name == "close_approach_date" else name
    )
    out_of_range = (
        f"{value_expr} {_RANGE_CHECKS[name][1]}" if name in _RANGE_CHECKS else "false"
    )
    return f"""SELECT '{name}' AS column_name, true AS present,
        count(*) FILTER ({name} IS NULL AND {name in _REQUIRED_COLUMNS}) AS null_failures,
        count({name}) - count({value_expr}) AS type_failures, count(*) FILTER ({out_of_range}) AS range_failures
    FROM raw_approaches"""


CONTRACT_VIOLATIONS = violations_sql("staged_approaches", "record_id")

CONTRACT_COERCION = f"""
SELECT *, present AND null_failures + type_failures + range_failures = 0 AS passed
FROM ({" UNION ALL ".join(map(_coercion_failures_sql, [*_NULL_CHECK_ONLY_COLUMNS, *_RANGE_CHECKS]))})"""

QUALITY_REPORT = f"""
WITH cells AS ({CONTRACT_VIOLATIONS}),
checks AS (
    SELECT unnest(['not_nullable', 'greater_than(0)', 'greater_than_or_equal_to(0)', 'in_range(5, 40)']) AS check_name,
        count(*) AS row_count, count(DISTINCT neo_id) AS distinct_neos,
        round(1e4 * {HAZARDOUS_COUNT} / nullif(count(*), 0)) / 1e4 AS hazardous_share,
        min(close_approach_date) AS date_min, max(close_approach_date) AS date_max
    FROM staged_approaches)
SELECT check_name, (SELECT count(*) FROM cells WHERE cells.check_name = checks.check_name) AS failures,
    if(EXISTS (FROM cells), 'fail', 'pass') AS status, * EXCLUDE (check_name)
FROM checks"""

COLUMN_PROFILE = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL) AS null_count,
        round(1e4 * null_count / greatest(count(*), 1)) / 1e4 AS null_rate,
        min({name}) AS min_value, max({name}) AS max_value
    FROM staged_approaches""" for name in _MEASURE_COLUMNS
)

UNIT_MISMATCHES = "\nUNION ALL ".join(
    f"""SELECT record_id, '{name}' AS column_name, {name} AS stated, {expected_expr} AS implied
    FROM staged_approaches WHERE abs(stated - implied) > 1e-2 * least(abs(stated), abs(implied)) + 1e-4"""
    for name, expected_expr in [
        ("miss_distance_lunar", "miss_distance_km / 384400"),
        ("miss_distance_au", "miss_distance_km / 149597870.7"),
        ("relative_velocity_kps", "relative_velocity_kmh / 3600"),
        ("est_diameter_mean_m", "list_avg([est_diameter_min_m, est_diameter_max_m])"),
    ]
)

UPDATE_CHANGES = f"""
WITH pairs AS (
    SELECT update_id, s AS old, u AS new FROM staged_approaches AS s
    JOIN {LATEST_UPDATES} AS u ON {approach_join_condition("s", "u")})
""" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(DISTINCT update_id) AS matched,
        count(DISTINCT update_id) FILTER (old.{name} <> new.{name}) AS changed,
        count(DISTINCT update_id) FILTER (old.{name} IS NULL AND new.{name} IS NOT NULL) AS filled,
        count(DISTINCT update_id) FILTER (old.{name} IS NOT NULL AND new.{name} IS NULL) AS cleared
    FROM pairs"""
    for name in APPROACH_COLUMNS.replace(",", "").split()
    if name not in APPROACH_KEY.split(", ")
)

OBJECT_CONFLICTS = """
SELECT neo_id, count(*) AS approaches, count(DISTINCT name) AS name_variants,
    min(est_diameter_mean_m) AS min_size_m, max(est_diameter_mean_m) AS max_size_m,
    count(DISTINCT is_potentially_hazardous) = 2 AS hazard_conflict,
    count(DISTINCT is_sentry_object) = 2 AS sentry_conflict
FROM staged_approaches WHERE neo_id IS NOT NULL GROUP BY neo_id
HAVING name_variants > 1 OR min_size_m < max_size_m OR hazard_conflict OR sentry_conflict"""

REVISED_APPROACHES = """
SELECT neo_id, approach_datetime, count(*) AS copies, count(DISTINCT miss_distance_km) AS distances,
    first(miss_distance_km ORDER BY record_id) AS first_miss_km,
    last(miss_distance_km ORDER BY record_id) AS last_miss_km,
    max(miss_distance_km) - min(miss_distance_km) AS spread_km
FROM staged_approaches WHERE neo_id IS NOT NULL AND approach_datetime IS NOT NULL
GROUP BY neo_id, approach_datetime HAVING distances > 1"""

DELIVERY_FRESHNESS = f"""
SELECT fetch_date, count(*) AS updates, count(*) FILTER (lag_days > 7) AS late_updates, avg(lag_days) AS avg_lag_days,
    max(lag_days)::INT AS max_lag_days,
    (SELECT max(close_approach_date) FROM approach_updates WHERE fetched_at::DATE <= fetch_date) AS newest_known_date
FROM (SELECT fetched_at::DATE AS fetch_date, fetched_at::DATE - close_approach_date AS lag_days FROM {DISTINCT_UPDATES})
GROUP BY fetch_date"""

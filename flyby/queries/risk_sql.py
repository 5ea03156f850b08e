"""DuckDB SQL equivalents of :mod:`flyby.queries.risk`."""

from flyby.queries.common_sql import (
    APPROACH_ORDER,
    NUMBERED_APPROACHES,
    OBJECT_NAMES,
    RULES,
    risk_score,
    scored,
)

_RISK_SORT_ORDER = f"risk_score DESC NULLS LAST, {APPROACH_ORDER}"

SCORE_RISK = f"""
SELECT approach_id, neo_id, object_name AS name, close_approach_date, est_diameter_mean_m, miss_distance_km,
    miss_distance_lunar, relative_velocity_kmh, is_potentially_hazardous, size_factor, proximity_factor,
    velocity_factor, hazard_factor, risk_score
FROM {scored(NUMBERED_APPROACHES)} JOIN {OBJECT_NAMES} USING (neo_id)"""

RISK_RANKING = (
    f"{SCORE_RISK} ORDER BY risk_score DESC NULLS LAST, approach_id LIMIT 100"
)

RISK_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY {_RISK_SORT_ORDER})::INT AS place, record_id, neo_id, object_name AS name, risk_score
FROM {scored()} JOIN {OBJECT_NAMES} USING (neo_id) QUALIFY place <= 12"""

RISK_SUMMARY = f"""
SELECT count(*) AS scored, count(*) - count(risk_score) AS null_scores, max(risk_score) AS max_risk,
    median(risk_score) AS median_risk
FROM {scored()}"""

RISK_BANDS = f"""
SELECT record_id, risk_score,
    1 + (risk_score >= 25)::INT + (risk_score >= 50)::INT + (risk_score >= 75)::INT AS band_order,
    ['Under 25', '25 to under 50', '50 to under 75', '75 and over'][band_order] AS risk_band
FROM {scored()}"""

OBJECT_RISK_PROFILE = f"""
SELECT neo_id, count(*) AS approaches, count(*) FILTER (risk_score >= 50) AS high_risk,
    min(miss_distance_lunar) AS closest_miss_lunar, max(risk_score) AS max_risk,
    first(record_id ORDER BY {_RISK_SORT_ORDER}) FILTER (risk_score IS NOT NULL) AS peak_record_id,
    first(close_approach_date ORDER BY {_RISK_SORT_ORDER}) FILTER (risk_score IS NOT NULL) AS peak_date
FROM {scored()} GROUP BY neo_id"""

LEADERS = f"""
WITH periods AS (
    SELECT *, unnest(['all', strftime(close_approach_date, '%Y-%m')]) AS period
    FROM {scored()} JOIN {OBJECT_NAMES} USING (neo_id)),
closest AS (SELECT DISTINCT ON (period) * FROM periods ORDER BY miss_distance_km, {APPROACH_ORDER}),
riskiest AS (SELECT DISTINCT ON (period) * FROM periods WHERE risk_score IS NOT NULL ORDER BY {_RISK_SORT_ORDER})
SELECT period, c.record_id AS closest_record_id, c.neo_id AS closest_neo_id, c.object_name AS closest_name,
    c.miss_distance_km AS closest_miss_km, r.record_id AS riskiest_record_id, r.neo_id AS riskiest_neo_id,
    r.object_name AS riskiest_name, r.risk_score AS max_risk
FROM closest AS c LEFT JOIN riskiest AS r USING (period)"""

REVIEW_QUEUE = f"""
SELECT row_number() OVER (ORDER BY {_RISK_SORT_ORDER}) AS place, record_id, neo_id, {RULES} AS rules, risk_score
FROM {scored()} WHERE rules <> ''"""

_PROFILE_SCORE = risk_score(
    "coalesce(w_size, 0.40)",
    "coalesce(w_proximity, 0.35)",
    "coalesce(w_velocity, 0.15)",
    "coalesce(w_hazard, 0.10)",
)
RISK_WEIGHT_SWEEP = f"""
WITH factors AS (SELECT * EXCLUDE (risk_score) FROM {scored()} WHERE risk_score IS NOT NULL)
SELECT profile_id, row_number() OVER (PARTITION BY profile_id ORDER BY {_RISK_SORT_ORDER})::INT AS place,
    record_id, neo_id, risk_score
FROM run_settings,
    LATERAL (SELECT *, {_PROFILE_SCORE} AS risk_score FROM factors ORDER BY {_RISK_SORT_ORDER} LIMIT 100)"""

"""DuckDB reference SQL for :mod:`flyby.queries.streams`, computing each final table as a single batch."""

from flyby.queries.common_sql import (
    APPROACH_COLUMNS,
    APPROACH_KEY,
    DISTINCT_UPDATES,
    LATEST_UPDATES,
    RULES,
    scored,
)
from flyby.queries.quality_sql import violations_sql
from flyby.queries.staging_sql import STAGE_FEED
from flyby.queries.warehouse_sql import DAILY_ACTIVITY, DIM_OBJECT

STREAM_STAGE_FEED = STAGE_FEED

STREAM_UPSERT_APPROACHES = f"SELECT update_id, {APPROACH_COLUMNS} FROM {LATEST_UPDATES}"

STREAM_DAILY_ACTIVITY = f"""
SELECT date, approaches, hazardous_count, hazardous_share_pct, avg_diameter_m, closest_miss_km, max_velocity_kmh
FROM ({DAILY_ACTIVITY})"""

STREAM_DIM_OBJECT = DIM_OBJECT

STREAM_CONTRACT_MONITOR = f"""
WITH updates AS {DISTINCT_UPDATES}
SELECT fetch_date, column_name, check_name, count(*) AS failures
FROM ({violations_sql("updates", "fetched_at::DATE AS fetch_date")}) GROUP BY ALL"""

STREAM_RULE_ALERTS = f"""
SELECT DISTINCT {APPROACH_KEY}, unnest(string_split({RULES}, ',')) AS rule_name
FROM approach_updates WHERE {RULES} <> ''"""

STREAM_RISK_SCORES = f"""
SELECT update_id, neo_id, risk_score,
    (log_size NOT BETWEEN s0 AND s1 OR log_distance NOT BETWEEN d0 AND d1 OR velocity NOT BETWEEN v0 AND v1) IS TRUE
        AS out_of_range
FROM {scored(DISTINCT_UPDATES, history="staged_approaches")}"""

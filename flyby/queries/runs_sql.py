"""DuckDB reference SQL for resumed runs, whose results must match those of fresh, uninterrupted runs."""

from flyby.queries.common_sql import IS_VALID_RESPONSE, scored
from flyby.queries.ingestion_sql import LANDED_RESPONSES
from flyby.queries.staging_sql import staged
from flyby.queries.warehouse_sql import monthly_activity_sql

_QUALIFY_EARLIEST_RESPONSE = """
    QUALIFY row_number() OVER (PARTITION BY feed_id, start_date, end_date ORDER BY fetched_at, response_id) = 1"""


def _daily_metrics_sql(responses_sql: str, window_start: str) -> str:
    in_window = f"close_approach_date - DATE '{window_start}' BETWEEN 0 AND 181"
    return f"""(
    WITH landed AS (
        FROM ({responses_sql})
        WHERE start_date - DATE '{window_start}' IN (FROM range(0, 182, 7)) AND end_date = start_date + 6),
    clean AS ({staged("landed", in_window)})
    FROM (SELECT close_approach_date AS date, count(*) AS approaches FROM clean GROUP BY 1)
    LEFT JOIN (SELECT close_approach_date AS date, max(risk_score) AS max_risk FROM {scored("clean")} GROUP BY 1)
        USING (date))"""


RESUME_RUN = monthly_activity_sql(f"({staged(LANDED_RESPONSES)})")

ADVANCE_WINDOW = f"""
SELECT date, date >= DATE '2024-01-15' AS in_window, coalesce(earlier.approaches, 0) AS previous_approaches,
    coalesce(later.approaches, 0) AS approaches, earlier.max_risk AS previous_max_risk, later.max_risk
FROM (SELECT DATE '2024-01-01' + i::INT AS date FROM range(196) AS t(i))
LEFT JOIN {_daily_metrics_sql(f"FROM feed_responses {_QUALIFY_EARLIEST_RESPONSE}", "2024-01-01")} AS earlier USING (date)
LEFT JOIN {_daily_metrics_sql(f"FROM feed_responses WHERE {IS_VALID_RESPONSE} {_QUALIFY_EARLIEST_RESPONSE}", "2024-01-15")} AS later
    USING (date)"""

"""DuckDB SQL equivalents of :mod:`flyby.queries.ingestion`."""

from flyby.queries.common_sql import IS_VALID_RESPONSE

_RESPONSES = f"""(
    SELECT *,
        if(good, coalesce(list_sum(json_array_length(body, '$.near_earth_objects.*')), 0), NULL)::BIGINT AS objects
    FROM (SELECT *, {IS_VALID_RESPONSE} AS good, if({IS_VALID_RESPONSE}, payload, NULL) AS body FROM feed_responses))"""

_REQUESTS = """(
    SELECT feed_id, start_date, start_date + 6 AS end_date
    FROM (
        SELECT feed_id, DATE '2024-01-01' + unnest(range(0, 182, 7))::INT AS start_date
        FROM (SELECT DISTINCT feed_id FROM feed_responses)))"""

LANDED_RESPONSES = f"""(
    SELECT * FROM {_REQUESTS} JOIN {_RESPONSES} USING (feed_id, start_date, end_date)
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY feed_id, start_date ORDER BY fetched_at, response_id) = 1)"""

DATE_CHUNKS = """
WITH windows AS (
    SELECT profile_id, coalesce(window_start, DATE '2024-01-01') AS first_day,
        coalesce(window_end, DATE '2024-07-01') AS stop, coalesce(chunk_days, 7) AS length
    FROM run_settings),
days AS (SELECT *, unnest(range(stop - first_day))::INT AS i FROM windows WHERE length >= 1)
SELECT profile_id, (i // length + 1)::INT AS chunk_no, min(first_day + i) AS start_date,
    max(first_day + i) AS end_date, count(*)::INT AS days
FROM days GROUP BY ALL"""

INGEST_FEED = f"""
SELECT feed_id, start_date, end_date,
    CASE WHEN good THEN 'landed' WHEN NOT good THEN 'failed' ELSE 'missing' END AS status,
    if(good, r.response_id, NULL) AS response_id, objects
FROM {_REQUESTS} LEFT JOIN {_RESPONSES} AS r USING (feed_id, start_date, end_date)
QUALIFY row_number() OVER (PARTITION BY feed_id, start_date ORDER BY good DESC, fetched_at, r.response_id) = 1"""

REFETCH_FEED = f"""
SELECT feed_id, start_date, end_date,
    first(r.response_id ORDER BY fetched_at, r.response_id) AS previous_response_id,
    last(r.response_id ORDER BY fetched_at, r.response_id) AS response_id,
    first(r.objects ORDER BY fetched_at, r.response_id) AS previous_objects,
    last(r.objects ORDER BY fetched_at, r.response_id) AS objects
FROM {_REQUESTS} JOIN {_RESPONSES} AS r USING (feed_id, start_date, end_date)
WHERE good GROUP BY feed_id, start_date, end_date"""

READ_FEED = f"""
WITH days AS (
    SELECT unnest(json_keys(body, '$.near_earth_objects')) AS feed_day,
        unnest(json_extract(body, '$.near_earth_objects.*')) AS listed
    FROM {_RESPONSES})
SELECT feed_day, count(*) AS responses, coalesce(sum(json_array_length(listed)), 0)::BIGINT AS objects,
    coalesce(sum(list_sum(json_array_length(listed, '$[*].close_approach_data'))), 0)::BIGINT AS approaches
FROM days GROUP BY feed_day"""

AUDIT_RESPONSES = f"""
SELECT response_id, feed_id,
    CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
        WHEN good THEN 'ok' ELSE 'malformed' END AS state,
    if(json_type(body, '$.element_count') IN ('BIGINT', 'UBIGINT'), body ->> '$.element_count', NULL)::BIGINT
        AS element_count,
    if(good, coalesce(len(json_keys(body, '$.near_earth_objects')), 0), NULL) AS days,
    objects, element_count = objects AS count_matches
FROM {_RESPONSES}"""

FEED_GAPS = f"""
WITH days AS (
    SELECT feed_id, DATE '2024-01-01' + unnest(range(182))::INT AS day
    FROM (SELECT DISTINCT feed_id FROM feed_responses)),
uncovered AS (
    SELECT *, day - row_number() OVER (PARTITION BY feed_id ORDER BY day)::INT AS run
    FROM days ANTI JOIN (FROM feed_responses WHERE {IS_VALID_RESPONSE}) AS r
        ON r.feed_id = days.feed_id AND day BETWEEN start_date AND end_date)
SELECT feed_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS days
FROM uncovered GROUP BY feed_id, run"""

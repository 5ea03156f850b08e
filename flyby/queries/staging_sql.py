"""DuckDB reference SQL for :mod:`flyby.queries.staging`."""

from flyby.queries.common_sql import (
    APPROACH_COLUMNS,
    APPROACH_KEY,
    IS_COMPLETE,
    IS_VALID_RESPONSE,
    IN_WINDOW,
    REJECTION_REASON,
    number,
    parse_fields,
)

FEED_ORDER = "response_id, day_pos, object_pos, approach_pos"
TYPED_RAW_APPROACHES = parse_fields("raw_approaches")


def parse_responses(responses: str) -> str:
    """Build SQL that flattens valid responses into one typed row per approach."""
    return parse_fields(f"""(
    WITH bodies AS (SELECT response_id, if({IS_VALID_RESPONSE}, payload, NULL) AS body FROM {responses}),
    days AS (
        SELECT response_id, unnest(keys) AS feed_day, unnest(range(len(keys))) AS day_pos, unnest(lists) AS list
        FROM (
            SELECT response_id, json_keys(body, '$.near_earth_objects') AS keys,
                json_extract(body, '$.near_earth_objects.*') AS lists
            FROM bodies)),
    objects AS (
        SELECT response_id, feed_day, day_pos, unnest(entries) AS o, unnest(range(len(entries)))::INT AS object_pos
        FROM (SELECT *, json_extract(list, '$[*]') AS entries FROM days)),
    approaches AS (
        SELECT * EXCLUDE (entries), unnest(entries) AS a, unnest(range(greatest(len(entries), 1)))::INT AS approach_pos
        FROM (SELECT *, json_extract(o, '$.close_approach_data[*]') AS entries FROM objects))
    SELECT response_id, feed_day, day_pos, object_pos, approach_pos,
        o ->> '$.id' AS neo_id,
        o ->> '$.neo_reference_id' AS neo_reference_id,
        o ->> '$.name' AS name,
        o ->> '$.nasa_jpl_url' AS nasa_jpl_url,
        o ->> '$.absolute_magnitude_h' AS absolute_magnitude_h,
        o ->> '$.estimated_diameter.meters.estimated_diameter_min' AS est_diameter_min_m,
        o ->> '$.estimated_diameter.meters.estimated_diameter_max' AS est_diameter_max_m,
        (o ->> '$.is_potentially_hazardous_asteroid') = 'true' AS is_potentially_hazardous,
        (o ->> '$.is_sentry_object') = 'true' AS is_sentry_object,
        a ->> '$.close_approach_date' AS close_approach_date,
        a ->> '$.close_approach_date_full' AS approach_datetime,
        a ->> '$.relative_velocity.kilometers_per_hour' AS relative_velocity_kmh,
        a ->> '$.relative_velocity.kilometers_per_second' AS relative_velocity_kps,
        a ->> '$.miss_distance.kilometers' AS miss_distance_km,
        a ->> '$.miss_distance.lunar' AS miss_distance_lunar,
        a ->> '$.miss_distance.astronomical' AS miss_distance_au,
        a ->> '$.orbiting_body' AS orbiting_body
    FROM approaches)""")


def staged(responses: str, in_window: str = IN_WINDOW) -> str:
    return f"""
SELECT {APPROACH_COLUMNS} FROM {parse_responses(responses)} WHERE {IS_COMPLETE} AND {in_window} AND miss_distance_lunar <= 200
QUALIFY row_number() OVER (PARTITION BY {APPROACH_KEY} ORDER BY {FEED_ORDER}) = 1"""


FLATTEN_FEED = f"""
SELECT response_id, feed_day, object_pos, approach_pos, {APPROACH_COLUMNS} FROM {parse_responses("feed_responses")}"""

STAGE_FEED = staged("feed_responses")

STAGING_SUMMARY = f"""
WITH judged AS (SELECT *, {REJECTION_REASON} AS reason FROM {parse_responses("feed_responses")}),
numbered AS (SELECT reason, row_number() OVER (PARTITION BY reason, {APPROACH_KEY}) AS copy FROM judged)
SELECT count(*) AS rows_raw,
    count(*) FILTER (reason IS NULL AND copy = 1) AS rows_clean,
    count(*) FILTER (reason IS NOT NULL OR copy > 1) AS rows_removed,
    count(*) FILTER (reason = 'incomplete') AS incomplete,
    count(*) FILTER (reason = 'outside_window') AS outside_window,
    count(*) FILTER (reason = 'beyond_cap') AS beyond_cap,
    count(*) FILTER (reason IS NULL AND copy > 1) AS duplicates
FROM numbered"""

PARSE_RAW_FIELDS = f"SELECT row_seq, {APPROACH_COLUMNS} FROM {TYPED_RAW_APPROACHES}"

CLEAN_APPROACHES = f"""
{PARSE_RAW_FIELDS} WHERE {REJECTION_REASON} IS NULL QUALIFY row_seq = min(row_seq) OVER (PARTITION BY {APPROACH_KEY})"""

DEDUPE_FIRST = f"""
SELECT row_seq, neo_id, approach_datetime, miss_distance_km, name, feed_day,
    max(row_seq) OVER approach AS last_row_seq, count(*) OVER approach AS copies
FROM (SELECT * REPLACE ({number("miss_distance_km")} AS miss_distance_km) FROM raw_approaches)
WINDOW approach AS (PARTITION BY {APPROACH_KEY})
QUALIFY row_seq = min(row_seq) OVER approach"""

QUARANTINE_REJECTS = f"""
WITH judged AS (SELECT *, {REJECTION_REASON} AS fault FROM {TYPED_RAW_APPROACHES}),
matched AS (SELECT *, min(row_seq) OVER (PARTITION BY fault, {APPROACH_KEY}) AS first_seq FROM judged)
SELECT row_seq, neo_id, coalesce(fault, 'duplicate') AS reason, if(fault IS NULL, first_seq, NULL) AS duplicate_of
FROM matched WHERE fault IS NOT NULL OR first_seq < row_seq"""

CLEANING_SWEEP = f"""
WITH kept AS (
    SELECT DISTINCT profile_id, {APPROACH_KEY}
    FROM run_settings JOIN {TYPED_RAW_APPROACHES}
        ON close_approach_date >= coalesce(window_start, DATE '2024-01-01')
        AND close_approach_date < coalesce(window_end, DATE '2024-07-01')
        AND miss_distance_lunar <= coalesce(max_miss_distance_lunar, 200)
    WHERE {IS_COMPLETE})
SELECT run_settings.profile_id, (SELECT count(*) FROM raw_approaches) AS rows_raw, count(kept.profile_id) AS rows_clean,
    (SELECT count(*) FROM raw_approaches) - count(kept.profile_id) AS rows_removed,
    count(DISTINCT neo_id) AS distinct_neos
FROM run_settings LEFT JOIN kept ON run_settings.profile_id = kept.profile_id
GROUP BY run_settings.profile_id"""

"""Schemas and strict JSON parsing for feed payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    isnull,
    lit,
    map_values,
    when,
    xxhash64,
)

HTTP_OK = 200

# Leaf fields are read as strings: numbers may be quoted or unquoted, and a bad value must not invalidate the response.
_APPROACH_STRUCT = """struct<
    close_approach_date: string,
    close_approach_date_full: string,
    relative_velocity: struct<kilometers_per_hour: string, kilometers_per_second: string>,
    miss_distance: struct<kilometers: string, lunar: string, astronomical: string>,
    orbiting_body: string>"""
_OBJECT_STRUCT = f"""struct<
    id: string,
    neo_reference_id: string,
    name: string,
    nasa_jpl_url: string,
    absolute_magnitude_h: string,
    estimated_diameter: struct<meters: struct<estimated_diameter_min: string, estimated_diameter_max: string>>,
    is_potentially_hazardous_asteroid: string,
    is_sentry_object: string,
    close_approach_data: array<{_APPROACH_STRUCT}>>"""

# The full schema used by staging, and a pruned schema that is cheaper to parse for validation and counts.
FEED_SCHEMA = f"near_earth_objects map<string, array<{_OBJECT_STRUCT}>>"
FEED_COUNTS_SCHEMA = """
    element_count variant,
    near_earth_objects map<string, array<struct<close_approach_data: array<struct<orbiting_body: string>>>>>"""

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_feed(responses: DataFrame, feed_schema: str = FEED_SCHEMA) -> DataFrame:
    """Parse the payload into ``feed``, which is null unless the status is 200 and the payload is one valid JSON object.

    Within a near-Earth object, a value of the wrong type becomes null. Per-day arrays that do not match the schema
    make ``feed`` null, so the response is reported rather than treated as empty.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the payload is wrapped in
    an array between two hash sentinels that it cannot forge. Both stay in position only if it is one complete value.
    """
    sentinel = xxhash64("payload").cast("string")
    sentinel_json = concat(lit('{"_seal":"'), sentinel, lit('"}'))
    envelope_json = concat(
        lit('{"items":['),
        concat_ws(",", sentinel_json, "payload", sentinel_json),
        lit("]}"),
    )

    def parse_envelope(item_schema: str) -> Column:
        schema = f"items array<struct<{item_schema}>>, error string"
        options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
        return from_json(
            when(col("http_status") == HTTP_OK, envelope_json), schema, options
        )

    header, body, trailer = (get("_envelope.items", index) for index in range(3))
    sentinels_match = (
        (array_size("_envelope.items") == 3)
        & (header["_seal"] == sentinel)
        & (trailer["_seal"] == sentinel)
    )
    # Type mismatches also count as parse errors. Allow them if the syntax is valid and the per-day arrays were parsed.
    has_only_type_errors = body["near_earth_objects"].isNotNull() & isnull(
        parse_envelope("_seal string")["error"]
    )
    is_parseable = isnull("_envelope.error") | has_only_type_errors
    parsed_df = responses.withColumn(
        "_envelope", parse_envelope(f"_seal string, {feed_schema}")
    )
    return parsed_df.withColumn(
        "feed", when(sentinels_match.eqNullSafe(True) & is_parseable, body)
    ).drop("_envelope")


def sum_array_sizes(arrays: Column) -> Column:
    """Return the total number of elements in an array of arrays, treating nulls as empty."""
    total_size = aggregate(
        arrays, lit(0).cast("bigint"), lambda acc, array: acc + size_or_zero(array)
    )
    return coalesce(total_size, lit(0))


def size_or_zero(array: Column) -> Column:
    return coalesce(array_size(array), lit(0)).cast("bigint")


def count_objects(feed: Column) -> Column:
    """Count the objects across all per-day arrays of a parsed payload."""
    return sum_array_sizes(map_values(feed["near_earth_objects"]))

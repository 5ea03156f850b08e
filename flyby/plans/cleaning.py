"""Flatten nested payloads into typed, validated and deduplicated approaches."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from flyby.functions.numeric import midpoint
from flyby.functions.parsing import parse_iso_date, parse_number
from flyby.operators.dedupe import first_per_key
from flyby.operators.frames import (
    explode_records,
    filter_without_pushdown,
    create_local_table,
    union_all,
)
from flyby.schemas import (
    APPROACH_COLUMNS,
    APPROACH_KEY,
    APPROACH_TYPES,
    DAY,
    HAZARD,
    MAGNITUDE,
    MISS_KM,
    MISS_LUNAR,
    SENTRY,
    SIZE,
    SPEED,
)
from flyby.settings import DEFAULTS, Settings
from flyby.sources.payloads import with_feed

# Rejection reasons, in evaluation order.
INCOMPLETE = "incomplete"
OUTSIDE_WINDOW = "outside_window"
BEYOND_CAP = "beyond_cap"
DUPLICATE = "duplicate"

# A row's position within its payload. Together with the response id, this defines the feed order.
PAYLOAD_POSITION = ("day_pos", "object_pos", "approach_pos")

# Source expression for each column, relative to a feed object or one of its approaches.
_FIELD_PATHS = {
    "neo_id": "object.id",
    "neo_reference_id": "object.neo_reference_id",
    "name": "object.name",
    "nasa_jpl_url": "object.nasa_jpl_url",
    MAGNITUDE: "object.absolute_magnitude_h",
    "est_diameter_min_m": "object.estimated_diameter.meters.estimated_diameter_min",
    "est_diameter_max_m": "object.estimated_diameter.meters.estimated_diameter_max",
    HAZARD: "object.is_potentially_hazardous_asteroid = 'true'",
    SENTRY: "object.is_sentry_object = 'true'",
    DAY: "approach.close_approach_date",
    "approach_datetime": "approach.close_approach_date_full",
    SPEED: "approach.relative_velocity.kilometers_per_hour",
    "relative_velocity_kps": "approach.relative_velocity.kilometers_per_second",
    MISS_KM: "approach.miss_distance.kilometers",
    MISS_LUNAR: "approach.miss_distance.lunar",
    "miss_distance_au": "approach.miss_distance.astronomical",
    "orbiting_body": "approach.orbiting_body",
}
_RAW_NUMERIC_COLUMNS = [
    name for name in _FIELD_PATHS if APPROACH_TYPES[name] == "double"
]

_SWEEP_SCHEMA = "profile_id bigint, rows_raw bigint, rows_clean bigint, rows_removed bigint, distinct_neos bigint"
_PROFILES_PER_PASS = 63


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten valid responses into one untyped row per approach. An object without approaches still yields one row.

    The input must have ``response_id`` and either ``http_status`` and ``payload`` or a parsed ``feed``.
    """
    parsed = responses if "feed" in responses.columns else with_feed(responses)
    # Use posexplode_outer first: for a plain posexplode, Spark would infer a filter that parses the payload again.
    return (
        parsed.selectExpr(
            "response_id",
            "posexplode_outer(feed.near_earth_objects) AS (day_pos, feed_day, listed)",
        )
        .selectExpr("*", "posexplode(listed) AS (object_pos, object)")
        .selectExpr(
            "*",
            "posexplode_outer(object.close_approach_data) AS (approach_pos, approach)",
        )
        .selectExpr(
            "response_id",
            "feed_day",
            "day_pos",
            "object_pos",
            "coalesce(approach_pos, 0) AS approach_pos",
            *(f"{path} AS {name}" for name, path in _FIELD_PATHS.items()),
        )
    )


def parse_fields(raw: DataFrame) -> DataFrame:
    """Parse the raw strings, derive the size and fill defaults. No rows are dropped; passthrough columns come first.

    A missing or empty date falls back to ``feed_day``, the day it was listed under. An invalid date becomes null.
    """
    typed = raw.withColumns(
        {
            **{name: parse_number(col(name)) for name in _RAW_NUMERIC_COLUMNS},
            **{flag: coalesce(flag, lit(False)) for flag in (HAZARD, SENTRY)},
            DAY: parse_iso_date(coalesce(nullif(DAY, lit("")), "feed_day")),
        }
    ).withColumn(SIZE, midpoint(col("est_diameter_min_m"), col("est_diameter_max_m")))
    return typed.select(
        *(name for name in raw.columns if name not in APPROACH_TYPES), *APPROACH_COLUMNS
    )


def rejection_reason(settings: Settings = DEFAULTS) -> Column:
    """Return the first row-level check that a typed row fails, or null if the row is valid."""
    return (
        when(_is_incomplete(), INCOMPLETE)
        .when(~settings.window.contains(DAY), OUTSIDE_WINDOW)
        .when(~_within_distance_cap(settings), BEYOND_CAP)
    )


def _is_incomplete() -> Column:
    return isnull(SIZE) | isnull(MISS_KM) | isnull(SPEED) | isnull(DAY)


def _within_distance_cap(settings: Settings) -> Column:
    return (col(MISS_LUNAR) <= settings.max_miss_distance_lunar).eqNullSafe(True)


def filter_valid(typed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the complete rows within the configured date window and distance cap."""
    return filter_without_pushdown(typed, rejection_reason(settings).isNull())


def clean(
    typed: DataFrame, order: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the first valid row per approach. Filter before deduplicating so an invalid row never displaces a valid one."""
    return first_per_key(filter_valid(typed, settings), APPROACH_KEY, order)


def clean_with_counts(
    typed: DataFrame, order: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean as in :func:`clean`, adding ``copies``, the number of input rows that each output row represents.

    Valid rows have a null ``reason``; rejected rows are collapsed into one extra row per reason. Because the counts
    are stored in a column, they need no second pass and stay exact when tasks are retried.
    """
    is_valid = col("reason").isNull()
    validated = typed.withColumn("reason", rejection_reason(settings))
    keyed = validated.withColumns(
        {name: when(is_valid, col(name)) for name in APPROACH_KEY}
    )
    return first_per_key(keyed, [*APPROACH_KEY, "reason"], order, copies=count("*"))


def cleaning_count_aggregates() -> list[Column]:
    """Return aggregates over the output of :func:`clean_with_counts` that account for every input row."""

    def count_input_rows(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("copies"))))

    reason = col("reason")
    rows_raw = count_input_rows(lit(True))
    rows_clean = count(when(reason.isNull() & (col("copies") > 0), 1))
    return [
        rows_raw.alias("rows_raw"),
        rows_clean.alias("rows_clean"),
        (rows_raw - rows_clean).alias("rows_removed"),
        *(
            count_input_rows(reason == name).alias(name)
            for name in (INCOMPLETE, OUTSIDE_WINDOW, BEYOND_CAP)
        ),
        (count_input_rows(reason.isNull()) - rows_clean).alias("duplicates"),
    ]


def deduplicate_raw(raw: DataFrame) -> DataFrame:
    """Keep the first raw row per approach, valid or not, with the approach's row count and last ``row_seq``."""
    keyed = raw.select(
        "row_seq",
        "neo_id",
        "approach_datetime",
        parse_number(col(MISS_KM)).alias(MISS_KM),
        "name",
        "feed_day",
    )
    return first_per_key(
        keyed,
        APPROACH_KEY,
        ["row_seq"],
        last_row_seq=F.max("row_seq"),
        copies=count("*"),
    )


def sweep_cleaning_profiles(
    typed: DataFrame, profiles: Mapping[int, Settings]
) -> DataFrame:
    """Count the rows and objects that cleaning would keep under each profile's date window and distance cap."""
    if not profiles:
        return create_local_table(typed.sparkSession, [], _SWEEP_SCHEMA)
    return union_all(
        _sweep_profile_batch(typed, dict(batch))
        for batch in batched(profiles.items(), _PROFILES_PER_PASS)
    )


def _sweep_profile_batch(
    typed: DataFrame, profiles: Mapping[int, Settings]
) -> DataFrame:
    """Evaluate a batch of profiles using a bitmask, so each row is shuffled once rather than once per profile."""
    bits = range(len(profiles))
    profile_mask = sum(
        when(settings.window.contains(DAY) & _within_distance_cap(settings), 1 << bit)
        .otherwise(0)
        .cast("bigint")
        for bit, settings in enumerate(profiles.values())
    )
    approaches = typed.groupBy(*APPROACH_KEY).agg(
        count("*").alias("copies"),
        bit_or(when(_is_incomplete(), 0).otherwise(profile_mask)).alias("passed"),
    )
    objects = approaches.groupBy("neo_id").agg(
        F.sum("copies").alias("copies"),
        *(expr(f"sum(getbit(passed, {bit})) AS kept_{bit}") for bit in bits),
    )
    totals = objects.selectExpr(
        "zeroifnull(sum(copies)) AS rows_raw",
        *(f"zeroifnull(sum(kept_{bit})) AS rows_{bit}" for bit in bits),
        *(f"count(if(kept_{bit} > 0, neo_id, NULL)) AS objects_{bit}" for bit in bits),
    )
    profile_counts = explode_records(
        {
            "profile_id": lit(profile_id),
            "rows_clean": col(f"rows_{bit}"),
            "distinct_neos": col(f"objects_{bit}"),
        }
        for bit, profile_id in enumerate(profiles)
    )
    return totals.select("rows_raw", profile_counts).selectExpr(
        "CAST(profile_id AS bigint)",
        "rows_raw",
        "rows_clean",
        "rows_raw - rows_clean AS rows_removed",
        "distinct_neos",
    )

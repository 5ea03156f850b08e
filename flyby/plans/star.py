"""The star schema: a date dimension, an object dimension and the close approach fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    date_add,
    date_format,
    explode,
    lit,
    month,
    weekday,
    year,
    zeroifnull,
)

from flyby.functions.dates import date_key, date_literal, day_offsets
from flyby.operators.frames import collect_if_small
from flyby.operators.joins import salted_join
from flyby.operators.numbering import number_rows
from flyby.schemas import (
    APPROACH_ORDER,
    DAY,
    HAZARD,
    MAGNITUDE,
    MISS_KM,
    MISS_LUNAR,
    SENTRY,
    SIZE,
    SPEED,
)
from flyby.settings import DateWindow

FACT_COLUMNS = (
    "approach_id",
    "neo_id",
    "date_key",
    DAY,
    "approach_datetime",
    SPEED,
    "relative_velocity_kps",
    MISS_KM,
    MISS_LUNAR,
    "miss_distance_au",
    SIZE,
    HAZARD,
    SENTRY,
    "orbiting_body",
)

# Aggregate function for each object attribute. All are associative and commutative, so partial dimensions can be
# merged. Any of an object's names is acceptable; max returns an empty name only if all of them are empty.
_OBJECT_ATTRIBUTE_AGGREGATES = {
    "name": F.max,
    MAGNITUDE: F.max,
    "est_diameter_min_m": F.max,
    "est_diameter_max_m": F.max,
    SIZE: F.max,
    SENTRY: bool_or,
    HAZARD: bool_or,
    "nasa_jpl_url": F.max,
    "approach_count": F.sum,
}

MAX_BROADCAST_IDS = 10_000


def build_calendars(windows: DataFrame) -> DataFrame:
    """Explode each ``[window_start, window_end)`` into one row per day, with date columns after the other columns."""
    start = col("window_start")
    end = col("window_end")
    days = windows.withColumn("_offset", explode(day_offsets(start, end, lit(1))))
    return _with_date_attributes(
        days.withColumn("date", date_add(start, "_offset")).drop("_offset", start, end)
    )


def build_calendar(spark: SparkSession, window: DateWindow) -> DataFrame:
    """Build the date dimension, with one row per day in the window."""
    day = date_add(date_literal(window.start), col("id").cast("int"))
    return _with_date_attributes(
        spark.range(0, window.days, numPartitions=1).select(day.alias("date"))
    )


def _with_date_attributes(days: DataFrame) -> DataFrame:
    return days.select(
        *(name for name in days.columns if name != "date"),
        date_key("date").alias("date_key"),
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        date_format("date", "MMMM").alias("month_name"),
        weekday("date").alias("weekday"),
        date_format("date", "EEEE").alias("weekday_name"),
    )


def object_dimension(approaches: DataFrame) -> DataFrame:
    """Build the object dimension, with one row per ``neo_id``. Null IDs are grouped into a single row."""
    return combine_object_dimensions(approaches.withColumn("approach_count", lit(1)))


def combine_object_dimensions(parts: DataFrame) -> DataFrame:
    """Merge partial object dimensions built from disjoint sets of approaches."""
    return parts.groupBy("neo_id").agg(
        *(
            agg_fn(name).alias(name)
            for name, agg_fn in _OBJECT_ATTRIBUTE_AGGREGATES.items()
        )
    )


def with_date_key(approaches: DataFrame) -> DataFrame:
    return approaches.withColumn("date_key", date_key(DAY))


def fact(approaches: DataFrame, after: int = 0) -> DataFrame:
    """Return :data:`FACT_COLUMNS` and the source ``record_id``, assigning consecutive IDs from ``after + 1``."""
    input_columns = [
        name for name in (*FACT_COLUMNS, "record_id") if name in approaches.columns
    ]
    numbered = number_rows(
        approaches.select(*input_columns), APPROACH_ORDER, "approach_id", after
    )
    return with_date_key(numbered).select(*FACT_COLUMNS, "record_id")


def get_max_approach_id(facts: DataFrame) -> int:
    """Return the maximum ``approach_id``, or 0 if the fact table is empty."""
    return facts.agg(zeroifnull(F.max("approach_id"))).first()[0]


def filter_known_objects(approaches: DataFrame) -> DataFrame:
    """Keep approaches with a non-null ``neo_id``. Only these are used for risk scoring and anomaly detection."""
    return approaches.filter(col("neo_id").isNotNull())


def with_names(
    rows: DataFrame, objects: DataFrame, row_id: Sequence[str] = ("approach_id",)
) -> DataFrame:
    """Join each known object's ``name`` from a stored dimension, using its approach counts to salt hot keys."""
    names = filter_known_objects(objects).select("neo_id", "name", "approach_count")
    return salted_join(
        rows.drop("name"),
        names,
        ["neo_id"],
        matches="approach_count",
        row_id=row_id,
        how="left",
    )


def look_up_names(report: DataFrame, approaches: DataFrame) -> DataFrame:
    """Add object names to a report. For a small report, build the dimension only for the objects it references."""
    collected = collect_if_small(report, MAX_BROADCAST_IDS)
    if collected is not None:
        report = collected
        approaches = approaches.join(
            broadcast(collected.select("neo_id")), "neo_id", "left_semi"
        )
    return report.drop("name").join(
        object_dimension(approaches).select("neo_id", "name"), "neo_id", "left"
    )

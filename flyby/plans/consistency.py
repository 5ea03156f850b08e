"""Cross-column and cross-row checks for conflicts that the warehouse would mask, plus update impact and freshness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
)

from flyby.functions.numeric import midpoint
from flyby.operators.dedupe import last_per_key
from flyby.operators.frames import explode_records, struct_of
from flyby.operators.joins import null_safe_join, split_by_candidate_keys
from flyby.schemas import (
    APPROACH_COLUMNS,
    APPROACH_KEY,
    DAY,
    HAZARD,
    MISS_KM,
    MISS_LUNAR,
    SENTRY,
    SIZE,
    SPEED,
)
from flyby.settings import DEFAULTS

KM_PER_LUNAR_DISTANCE = 384_400
KM_PER_ASTRONOMICAL_UNIT = 149_597_870.7
SECONDS_PER_HOUR = 3_600

# Absolute tolerance for differences caused by rounding to four decimal places.
ROUNDING_TOLERANCE = 1e-4


def find_unit_mismatches(approaches: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find values that differ by more than the relative ``tolerance`` from the row's equivalent in another unit.

    Deduplication uses kilometres and the risk score uses lunar distances, so a mismatch can affect either.
    """
    implied = {
        MISS_LUNAR: col(MISS_KM) / KM_PER_LUNAR_DISTANCE,
        "miss_distance_au": col(MISS_KM) / KM_PER_ASTRONOMICAL_UNIT,
        "relative_velocity_kps": col(SPEED) / SECONDS_PER_HOUR,
        SIZE: midpoint(col("est_diameter_min_m"), col("est_diameter_max_m")),
    }
    checks = explode_records(
        {"column_name": lit(name), "stated": col(name), "implied": x}
        for name, x in implied.items()
    )
    max_diff = least(F.abs("stated"), F.abs("implied")) * tolerance + ROUNDING_TOLERANCE
    return approaches.select("record_id", checks).filter(
        F.abs(col("stated") - col("implied")) > max_diff
    )


def find_object_conflicts(approaches: DataFrame) -> DataFrame:
    """Find objects with conflicting names, sizes or flags across their approaches."""
    object_stats = (
        approaches.filter(col("neo_id").isNotNull())
        .groupBy("neo_id")
        .agg(
            count("*").alias("approaches"),
            count_distinct("name").alias("name_variants"),
            F.min(SIZE).alias("min_size_m"),
            F.max(SIZE).alias("max_size_m"),
            (F.min(HAZARD) != F.max(HAZARD)).alias("hazard_conflict"),
            (F.min(SENTRY) != F.max(SENTRY)).alias("sentry_conflict"),
        )
    )
    return object_stats.filter(
        "name_variants > 1 OR min_size_m != max_size_m OR hazard_conflict OR sentry_conflict"
    )


def find_revised_approaches(approaches: DataFrame) -> DataFrame:
    """Find approaches stored with multiple miss distances, which deduplication treats as separate approaches."""
    approach_stats = (
        approaches.filter(
            col("neo_id").isNotNull() & col("approach_datetime").isNotNull()
        )
        .groupBy("neo_id", "approach_datetime")
        .agg(
            count("*").alias("copies"),
            count_distinct(MISS_KM).alias("distances"),
            min_by(MISS_KM, "record_id").alias("first_miss_km"),
            max_by(MISS_KM, "record_id").alias("last_miss_km"),
            (F.max(MISS_KM) - F.min(MISS_KM)).alias("spread_km"),
        )
    )
    return approach_stats.filter(col("distances") > 1)


def preview_update_changes(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize, per column, how merging the updates would change approaches that are already staged.

    Each approach's latest update is compared with all the staged rows that it would replace. Among the ``matched``
    approaches, count those where any row has a value ``changed``, a null ``filled`` or a value ``cleared``.
    """
    value_cols = [name for name in APPROACH_COLUMNS if name not in APPROACH_KEY]
    candidates, _ = split_by_candidate_keys(staged, updates, APPROACH_KEY)
    # Some existing value differs from the new one if and only if the minimum or maximum does.
    existing_stats = candidates.groupBy(*APPROACH_KEY).agg(
        *(
            struct_of(
                low=F.min(name), high=F.max(name), any_null=bool_or(isnull(name))
            ).alias(f"old_{name}")
            for name in value_cols
        )
    )
    matched = null_safe_join(
        last_per_key(updates, APPROACH_KEY, ["fetched_at", "update_id"]),
        existing_stats,
        APPROACH_KEY,
    )
    counts = (
        struct_of(
            column_name=lit(name),
            matched=count("*"),
            changed=count_if(
                (col(name) != col(f"old_{name}.low"))
                | (col(name) != col(f"old_{name}.high"))
            ),
            filled=count_if(isnotnull(name) & col(f"old_{name}.any_null")),
            cleared=count_if(isnull(name) & isnotnull(f"old_{name}.low")),
        )
        for name in value_cols
    )
    return matched.agg(array(*counts).alias("columns")).select(inline("columns"))


def compute_update_freshness(
    updates: DataFrame, late_after_days: int = DEFAULTS.chunk_days
) -> DataFrame:
    """Compute, per fetch date, the lag from approach to fetch and the latest approach date seen so far."""
    lag_days = datediff("fetch_date", DAY)
    daily_stats = (
        updates.select(
            "update_id", col("fetched_at").cast("date").alias("fetch_date"), DAY
        )
        .distinct()
        .groupBy("fetch_date")
        .agg(
            count("*").alias("updates"),
            count_if(lag_days > late_after_days).alias("late_updates"),
            avg(lag_days).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
            F.max(DAY).alias("newest_known_date"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    return daily_stats.withColumn(
        "newest_known_date",
        F.max("newest_known_date").over(Window.orderBy("fetch_date")),
    )

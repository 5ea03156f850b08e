"""Track objects and measures over time: return intervals, point-in-time flags and data drift.

Rows are pre-aggregated per object and day, or per bin, so frequent objects do not skew the window partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_format,
    datediff,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from flyby.functions.numeric import finite_log10
from flyby.operators.frames import merge_aggregates
from flyby.operators.joins import null_safe_join
from flyby.plans.star import filter_known_objects
from flyby.schemas import DAY, HAZARD, MISS_KM, MISS_LUNAR, SIZE, SPEED

# Input measures for the risk score and the isolation forest.
DRIFT_MEASURES = (SIZE, MISS_LUNAR, SPEED)
BINS_PER_DECADE = 4


def compute_return_intervals(approaches: DataFrame) -> DataFrame:
    """Compute the days between approaches and the number of closer returns for known objects seen on multiple days."""
    window_spec = Window.partitionBy("neo_id").orderBy(DAY)
    daily = (
        filter_known_objects(approaches)
        .groupBy("neo_id", DAY)
        .agg(F.min(MISS_KM).alias(MISS_KM))
    )
    intervals = daily.withColumns(
        {
            "gap": datediff(DAY, lag(DAY).over(window_spec)),
            "closer": col(MISS_KM) < lag(MISS_KM).over(window_spec),
        }
    )
    object_stats = intervals.groupBy("neo_id").agg(
        count("*").alias("visits"),
        F.min(DAY).alias("first_visit"),
        F.max(DAY).alias("last_visit"),
        F.min("gap").alias("shortest_gap_days"),
        F.max("gap").alias("longest_gap_days"),
        count_if("closer").alias("closer_returns"),
    )
    return object_stats.filter(col("visits") > 1)


def get_point_in_time_flags(approaches: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the staged hazard flag and the flag as of the start of the day, per known object and approach day.

    ``flagged_before`` and ``fetched_at`` come from the latest update fetched before that day, and are null if there is
    none. Ties on fetch time go to the highest update ID. Backtests can use these columns without look-ahead bias.
    """
    daily_approaches = filter_known_objects(approaches).groupBy("neo_id", DAY)
    staged = daily_approaches.agg(
        count("*").alias("approaches"), bool_or(HAZARD).alias("flagged_now")
    )
    daily_updates = filter_known_objects(updates).groupBy(
        "neo_id", date_add(to_date("fetched_at"), 1).alias(DAY)
    )
    latest_updates = daily_updates.agg(
        F.max(struct("fetched_at", "update_id", HAZARD)).alias("latest")
    )
    window_spec = (
        Window.partitionBy("neo_id")
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        merge_aggregates([staged, latest_updates], ["neo_id", DAY])
        .withColumn("latest", last("latest", ignorenulls=True).over(window_spec))
        .filter(isnotnull("approaches"))
        .select(
            *staged.columns,
            col("latest")[HAZARD].alias("flagged_before"),
            "latest.fetched_at"
        )
    )


def compute_drift(
    history: DataFrame, updates: DataFrame, bins_per_decade: int = BINS_PER_DECADE
) -> DataFrame:
    """Compute the drift of ``updates`` from the training data in ``history``, per fetch month and measure.

    ``shift`` is the total variation distance over logarithmic bins: the fraction of updates, from 0 to 1, that would
    have to change bins to match the history. ``unseen`` counts updates in bins absent from the history. Values without
    a finite logarithm share one bin, and redelivered updates are deduplicated.
    """

    def build_histogram(df: DataFrame, *group_by: str) -> DataFrame:
        values = df.unpivot(list(group_by), list(DRIFT_MEASURES), "measure", "value")
        bins = values.groupBy(
            *group_by,
            "measure",
            floor(finite_log10(col("value")) * bins_per_decade).alias("bin")
        )
        total = F.sum("count").over(Window.partitionBy(*group_by, "measure"))
        return bins.count().withColumn("share", col("count") / total)

    fetched = updates.select(
        "update_id",
        date_format("fetched_at", "yyyy-MM").alias("fetch_month"),
        *DRIFT_MEASURES
    )
    baseline = build_histogram(history).select(
        "measure", "bin", col("share").alias("usual")
    )
    joined = null_safe_join(
        build_histogram(fetched.distinct(), "fetch_month"),
        baseline,
        ["measure", "bin"],
        "left",
    )
    return joined.groupBy("fetch_month", "measure").agg(
        F.sum("count").alias("updates"),
        F.sum(when(isnull("usual"), col("count")).otherwise(0)).alias("unseen"),
        F.sum(greatest(col("share") - zeroifnull("usual"), lit(0.0))).alias("shift"),
    )

"""A Spark SQL report that queries the staging table and star schema through their registered views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flyby.operators.frames import create_local_table
from flyby.plans import star
from flyby.schemas import DAY
from flyby.settings import DateWindow

# `asked` has one row per window and day regardless of table size, so it is safe to broadcast.
_WINDOW_COUNTS_SQL = """
WITH staged_days AS (
    SELECT close_approach_date AS date, count(*) AS approaches FROM stg_approaches WHERE {in_any_window} GROUP BY ALL
),
facts AS (SELECT close_approach_date AS date, neo_id FROM fact_close_approach WHERE {in_any_window}),
fact_days AS (SELECT date, count(*) AS approaches FROM facts GROUP BY ALL),
day_totals AS (
    SELECT profile_id, sum(staged_days.approaches) AS staged_rows, sum(fact_days.approaches) AS fact_rows,
        count(fact_days.approaches, dim_date.date_key) AS active_days
    FROM {{asked}} LEFT JOIN staged_days USING (date) LEFT JOIN fact_days USING (date) LEFT JOIN dim_date USING (date)
    GROUP BY ALL
),
objects AS (
    SELECT /*+ BROADCAST(asked) */ neo_id, collect_set(profile_id) AS profile_ids
    FROM facts JOIN {{asked}} AS asked USING (date) WHERE neo_id IS NOT NULL GROUP BY ALL
),
object_totals AS (
    SELECT profile_id, count(*) AS distinct_neos, count_if(is_potentially_hazardous) AS hazardous_neos
    FROM (SELECT explode(profile_ids) AS profile_id, * FROM objects LEFT JOIN dim_neo USING (neo_id))
    GROUP BY ALL
)
SELECT * FROM {{profiles}} LEFT JOIN day_totals USING (profile_id) LEFT JOIN object_totals USING (profile_id)
"""


def count_by_window(
    spark: SparkSession, windows: Mapping[int, DateWindow]
) -> DataFrame:
    """Count staged rows, fact rows, active calendar days, objects and hazardous objects in each profile's window.

    All windows share the same scans, which are pruned to the files for dates in at least one window.
    """
    bounds = [
        (profile_id, window.start, window.end) for profile_id, window in windows.items()
    ]
    profiles = create_local_table(
        spark, bounds, "profile_id bigint, window_start date, window_end date"
    )
    predicates = {
        f"{DAY} >= DATE '{start}' AND {DAY} < DATE '{end}'" for _, start, end in bounds
    }
    statement = _WINDOW_COUNTS_SQL.format(
        in_any_window=" OR ".join(sorted(predicates)) or "false"
    )
    profile_dates = star.build_calendars(profiles).select("profile_id", "date")
    return spark.sql(
        statement, profiles=profiles.select("profile_id"), asked=profile_dates
    ).fillna(0)

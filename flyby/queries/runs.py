"""End-to-end pipeline runs that replay the response log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flyby.operators.frames import merge_aggregates, create_local_table
from flyby.plans.warehouse import (
    DIM_DATE,
    MART_DAILY,
    MART_MONTHLY,
    MART_RISK,
    Warehouse,
)
from flyby.schemas import DAY
from flyby.settings import DEFAULTS, DateWindow, Settings
from flyby.sources import inputs
from flyby.sources.feed import LoggedFeed
from flyby.sources.scratch import create_temp_dir
from flyby.workflow import Workflow

# Maps each run summary column (as DDL) to the step and report key that supply its value.
_SUMMARY_FIELDS = {
    "chunks bigint": ("ingest", "chunks"),
    "rows_raw bigint": ("stage", "rows_raw"),
    "rows_clean bigint": ("stage", "rows_clean"),
    "quality_status string": ("quality", "status"),
    "scored bigint": ("risk", "scored"),
    "max_risk double": ("risk", "max_risk"),
    "point_biserial_r double": ("stats", "point_biserial_r"),
    "anomalies bigint": ("anomalies", "anomalies"),
    "tables_exported bigint": ("export", "tables"),
}


def run_all(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run every step from ingestion to export and return a one-row summary."""
    source = LoggedFeed(inputs.feed_responses(spark, data_dir))
    reports = Workflow(spark, create_temp_dir(spark, "run"), settings, source).run()
    return create_local_table(
        spark,
        [[reports[step][key] for step, key in _SUMMARY_FIELDS.values()]],
        ", ".join(_SUMMARY_FIELDS),
    )


def resume_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run before the marts are built, resume from the persisted layers only, and return the monthly mart."""
    run_dir = create_temp_dir(spark, "run")
    Workflow(
        spark, run_dir, source=LoggedFeed(inputs.feed_responses(spark, data_dir))
    ).run(["ingest", "stage", "star"])
    resumed_run = Workflow(spark, run_dir)
    resumed_run.resume(["ingest", "stage", "warehouse"])
    return resumed_run.warehouse.read(MART_MONTHLY)


def advance_window(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Run without retries, then shift the date window and resume with retries enabled.

    Returns the daily approach count and maximum risk score from both runs.
    """
    run_dir = create_temp_dir(spark, "run")
    responses = inputs.feed_responses(spark, data_dir)
    initial_run = Workflow(spark, run_dir, source=LoggedFeed(responses, retries=False))
    initial_run.run()
    previous_metrics = _compute_daily_metrics(initial_run.warehouse).toDF(
        "date", "was_in_window", "previous_approaches", "previous_max_risk"
    )

    shifted_window = DateWindow(
        DEFAULTS.window.start + timedelta(days), DEFAULTS.window.end + timedelta(days)
    )
    resumed_run = Workflow(
        spark, run_dir, Settings(shifted_window), LoggedFeed(responses)
    )
    resumed_run.resume()
    return (
        merge_aggregates(
            [previous_metrics, _compute_daily_metrics(resumed_run.warehouse)], ["date"]
        )
        .fillna({"in_window": False, "previous_approaches": 0, "approaches": 0})
        .select(
            "date",
            "in_window",
            "previous_approaches",
            "approaches",
            "previous_max_risk",
            "max_risk",
        )
    )


def _compute_daily_metrics(warehouse: Warehouse) -> DataFrame:
    calendar = warehouse.read(DIM_DATE).select("date", lit(True).alias("in_window"))
    daily_max_risk = (
        warehouse.read(MART_RISK)
        .groupBy(col(DAY).alias("date"))
        .agg(F.max("risk_score").alias("max_risk"))
    )
    return merge_aggregates(
        [
            calendar,
            warehouse.read(MART_DAILY).select("date", "approaches"),
            daily_max_risk,
        ],
        ["date"],
    )

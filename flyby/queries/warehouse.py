"""Queries that build the star schema and the aggregate marts."""

from pyspark.sql import DataFrame, SparkSession

from flyby.plans import marts, star
from flyby.plans.warehouse import Warehouse, build_marts, build_star_schema
from flyby.schemas import DAY
from flyby.settings import DEFAULTS
from flyby.sources import inputs
from flyby.sources.scratch import create_temp_dir


def create_temp_warehouse(staged_df: DataFrame) -> Warehouse:
    """Create a warehouse in a temporary directory and build its star schema from the staged rows."""
    warehouse = Warehouse(
        staged_df.sparkSession, create_temp_dir(staged_df.sparkSession, "warehouse")
    )
    build_star_schema(staged_df, warehouse)
    return warehouse


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and the four aggregate marts, and return a summary of each table."""
    warehouse = create_temp_warehouse(inputs.staged_approaches(spark, data_dir))
    build_marts(warehouse)
    return warehouse.contents()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for each saved profile's date window."""
    return star.build_calendars(
        inputs.run_settings(spark, data_dir).select(
            "profile_id", "window_start", "window_end"
        )
    )


def dim_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per object, with its maximum estimates, flags and approach count."""
    return star.object_dimension(inputs.staged_approaches(spark, data_dir))


def fact_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged approach with a date key and a 1-based sequential ID ordered by date, distance and load order."""
    return star.fact(inputs.staged_approaches(spark, data_dir)).select(
        *star.FACT_COLUMNS
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approach and object counts, sizes, hazard share, min distance and max velocity per day in the window."""
    return marts.build_daily_mart(
        _build_facts_with_date_key(spark, data_dir),
        star.build_calendar(spark, DEFAULTS.window),
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approach count, hazard share and mean diameter per month in the window."""
    daily_aggregates = marts.compute_partial_aggregates(
        _build_facts_with_date_key(spark, data_dir), ["date_key"]
    )
    return marts.build_monthly_mart(
        daily_aggregates, star.build_calendar(spark, DEFAULTS.window)
    )


def hazard_by_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hazard share, mean miss distance and mean velocity per size band."""
    return marts.build_size_band_mart(
        marts.compute_partial_aggregates(
            inputs.staged_approaches(spark, data_dir), ["size_band"]
        )
    )


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and hazardous approaches per 50 m diameter bin."""
    return marts.build_size_histogram(
        marts.compute_partial_aggregates(
            inputs.staged_approaches(spark, data_dir), ["size_bin_m"]
        )
    )


def _build_facts_with_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows for the daily and monthly marts, skipping ID assignment because neither uses the IDs."""
    return star.with_date_key(
        inputs.staged_approaches(spark, data_dir).filter(DEFAULTS.window.contains(DAY))
    )

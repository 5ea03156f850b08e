"""Queries that track changes in objects and measures over time."""

from pyspark.sql import DataFrame, SparkSession

from flyby.plans import tracking
from flyby.sources import inputs


def return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For objects with multiple approach dates, compute the intervals and how often the miss distance decreased."""
    return tracking.compute_return_intervals(inputs.staged_approaches(spark, data_dir))


def flags_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each object and approach date, return the staged hazard flag and the latest one fetched before that date."""
    return tracking.get_point_in_time_flags(
        inputs.staged_approaches(spark, data_dir),
        inputs.approach_updates(spark, data_dir),
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, distance and velocity drift from the staged baseline per fetch month, to indicate when to refit."""
    return tracking.compute_drift(
        inputs.staged_approaches(spark, data_dir),
        inputs.approach_updates(spark, data_dir),
    )

"""Approximate aggregates with documented error bounds, for tables where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from flyby.plans import estimates
from flyby.sources import inputs


def approx_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's distinct object count (within 5%) and median size (within one percentile)."""
    return estimates.estimate_daily_activity(inputs.staged_approaches(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of each key measure, accurate to a tenth of a percentile."""
    return estimates.estimate_quantiles(inputs.staged_approaches(spark, data_dir))


def approx_rolling_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's rolling 7-day and window-to-date distinct object counts, within 5%."""
    return estimates.estimate_rolling_objects(inputs.staged_approaches(spark, data_dir))

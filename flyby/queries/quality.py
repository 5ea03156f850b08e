"""Queries that profile tables and validate them against the data contract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from flyby.operators.validation import (
    aggregate_failures_by_column,
    find_violations,
    with_validation_flags,
)
from flyby.plans import consistency, quality
from flyby.plans.quality import APPROACH_CONTRACT
from flyby.sources import inputs
from flyby.sources.scratch import create_temp_dir


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged table's JSON quality report and return failure counts per check with summary metrics."""
    report_dir = create_temp_dir(spark, "reports")
    quality.write_report(
        inputs.read_with_inferred_schema(spark, data_dir, "staged_approaches"),
        report_dir,
    )
    return quality.read_report(spark, report_dir).select(
        inline("checks"),
        "status",
        "row_count",
        "distinct_neos",
        "hazardous_share",
        "date_min",
        "date_max",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, null rate, minimum and maximum of each key measure."""
    profiled = inputs.staged_approaches(spark, data_dir).agg(
        quality.measure_profiles().alias("measures")
    )
    return profiled.select(inline("measures"))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged value that violates a not-null or range constraint."""
    return find_violations(
        inputs.staged_approaches(spark, data_dir), APPROACH_CONTRACT, ["record_id"]
    )


def contract_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report presence and null, cast and range failures for each required column of the untyped raw data."""
    raw = inputs.raw_approaches(spark, data_dir)
    column_failures = aggregate_failures_by_column(
        APPROACH_CONTRACT, raw.columns
    ).alias("columns")
    return (
        with_validation_flags(raw, APPROACH_CONTRACT)
        .agg(column_failures)
        .select(inline("columns"))
    )


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distances, velocities and diameters that are inconsistent with the same row's value in another unit."""
    return consistency.find_unit_mismatches(inputs.staged_approaches(spark, data_dir))


def object_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects with conflicting names, sizes or flags across their approaches."""
    return consistency.find_object_conflicts(inputs.staged_approaches(spark, data_dir))


def revised_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approaches that are duplicated because their miss distance was recomputed."""
    return consistency.find_revised_approaches(
        inputs.staged_approaches(spark, data_dir)
    )


def update_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert, counting per column the staged values that would be changed, filled or set to null."""
    staged = inputs.staged_approaches(spark, data_dir)
    return consistency.preview_update_changes(
        staged, inputs.approach_updates(spark, data_dir)
    )


def delivery_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approach-to-fetch lag and the number of late updates for each fetch date."""
    return consistency.compute_update_freshness(
        inputs.approach_updates(spark, data_dir)
    )

"""Queries that flatten, parse and clean approach records."""

from pyspark.sql import DataFrame, SparkSession

from flyby.plans import cleaning, staging
from flyby.schemas import APPROACH_COLUMNS
from flyby.settings import DEFAULTS, Settings
from flyby.sources import inputs
from flyby.sources.scratch import create_temp_dir
from flyby.sources.table import VersionedTable


def create_scratch_staged_table(source_df: DataFrame) -> VersionedTable:
    """Create a staged table in a temporary directory, with bucketing sized for the input table."""
    staged_table = staging.open_staged_table(
        source_df.sparkSession, create_temp_dir(source_df.sparkSession, "staged")
    )
    staging.configure_buckets(staged_table, source_df)
    return staged_table


def flatten_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per approach record, with its position in the payload. No records are filtered out."""
    return cleaning.parse_fields(
        cleaning.flatten_responses(inputs.feed_responses(spark, data_dir))
    ).drop("day_pos")


def stage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned, deduplicated approaches from the responses to the staged table and return its rows."""
    responses = inputs.feed_responses(spark, data_dir)
    staged_table = create_scratch_staged_table(responses)
    staging.stage(responses, staged_table)
    return staged_table.read().select(*APPROACH_COLUMNS)


def staging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of raw, clean and removed record counts, with removals broken down by reason."""
    parsed_df = staging.parse_responses(inputs.feed_responses(spark, data_dir))
    return cleaning.clean_with_counts(parsed_df, staging.FEED_ORDER).agg(
        *cleaning.cleaning_count_aggregates()
    )


def parse_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric, boolean and date fields of every raw approach row. Invalid values become null."""
    return cleaning.parse_fields(inputs.raw_approaches(spark, data_dir)).select(
        "row_seq", *APPROACH_COLUMNS
    )


def clean_approaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the complete, deduplicated raw approaches within the configured date window and distance cap."""
    return cleaning.clean(parse_raw_fields(spark, data_dir), ["row_seq"], settings)


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw approaches, returning the first record and the occurrence count for each."""
    return cleaning.deduplicate_raw(inputs.raw_approaches(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw approaches into staged and quarantine tables, and return each rejected row's reason."""
    raw_df = inputs.raw_approaches(spark, data_dir)
    quarantine_table = VersionedTable(spark, create_temp_dir(spark, "rejects"))
    staging.stage_with_quarantine(
        raw_df, create_scratch_staged_table(raw_df), quarantine_table
    )
    return quarantine_table.read().select("row_seq", "neo_id", "reason", "duplicate_of")


def cleaning_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that each saved profile's date window and distance cap would retain."""
    return cleaning.sweep_cleaning_profiles(
        parse_raw_fields(spark, data_dir), inputs.load_saved_profiles(spark, data_dir)
    )

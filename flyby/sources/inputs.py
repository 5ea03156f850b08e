"""Readers for the input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from flyby.schemas import APPROACH_SCHEMA
from flyby.settings import DEFAULTS, Settings

RESPONSE_SCHEMA = (
    "response_id bigint, feed_id bigint, start_date date, end_date date, fetched_at timestamp_ntz, "
    "http_status int, payload string"
)
SCHEMAS = {
    "feed_responses": RESPONSE_SCHEMA,
    "staged_approaches": f"record_id bigint, {APPROACH_SCHEMA}",
    "approach_updates": f"update_id bigint, fetched_at timestamp_ntz, {APPROACH_SCHEMA}",
    "run_settings": (
        "profile_id bigint, window_start date, window_end date, chunk_days int, max_miss_distance_lunar double, "
        "w_size double, w_proximity double, w_velocity double, w_hazard double, contamination double"
    ),
}


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table using the schema of its files, for jobs that must not assume the declared schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_with_declared_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per feed request, with the response status and payload."""
    return _read_with_declared_schema(spark, data_dir, "feed_responses")


def raw_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one flattened row per approach record, with values still as strings. ``row_seq`` is the feed order."""
    return read_with_inferred_schema(spark, data_dir, "raw_approaches")


def staged_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one typed row per approach. ``record_id`` is the load order."""
    return _read_with_declared_schema(spark, data_dir, "staged_approaches")


def approach_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incremental approach updates. Rows with the same ``update_id`` are exact duplicates."""
    return _read_with_declared_schema(spark, data_dir, "approach_updates")


def run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved settings profiles, filling nulls with defaults."""
    profiles_df = _read_with_declared_schema(spark, data_dir, "run_settings")
    defaults = {
        name: value
        for name, value in DEFAULTS.to_mapping().items()
        if name in profiles_df.columns
    }
    return profiles_df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def load_saved_profiles(spark: SparkSession, data_dir: str) -> dict[int, Settings]:
    """Return settings by ``profile_id``. Safe to collect: profiles are handwritten and do not grow with the data."""
    profiles = [
        row.asDict()
        for row in _read_with_declared_schema(spark, data_dir, "run_settings").collect()
    ]
    return {
        profile.pop("profile_id"): Settings.from_mapping(profile)
        for profile in profiles
    }

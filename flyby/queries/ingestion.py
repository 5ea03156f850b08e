"""Queries that fetch, ingest and audit feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flyby.functions.arrow import limit_arrow_batch_size
from flyby.functions.redaction import scrub
from flyby.operators.frames import filter_without_pushdown
from flyby.plans import ingest
from flyby.sources import inputs
from flyby.sources.archive import read_archive, write_archive
from flyby.sources.feed import REQUEST_KEY, LoggedFeed
from flyby.sources.payloads import FEED_COUNTS_SCHEMA, with_feed
from flyby.sources.scratch import create_temp_dir


def date_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each saved profile's date window into request ranges."""
    windows = inputs.run_settings(spark, data_dir).select(
        "profile_id", "window_start", "window_end", "chunk_days"
    )
    return ingest.build_request_ranges(windows)


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every feed's ranges from the response log and return the status of each: landed, failed or missing."""
    source = LoggedFeed(inputs.feed_responses(spark, data_dir))
    raw_table = ingest.open_raw_table(spark, create_temp_dir(spark, "raw"))
    ingest.ingest(source, raw_table)
    return ingest.get_request_status(source, raw_table)


def refetch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the earliest valid responses, force a refetch of the latest, and compare each range before and after."""
    responses = inputs.feed_responses(spark, data_dir)
    raw_table = ingest.open_raw_table(spark, create_temp_dir(spark, "raw"))
    ingest.ingest(LoggedFeed(responses), raw_table)
    previous = ingest.read_landed_responses(raw_table).selectExpr(
        *REQUEST_KEY,
        "response_id AS previous_response_id",
        "objects AS previous_objects",
    )
    ingest.ingest(LoggedFeed(responses, latest=True), raw_table, force=True)
    joined = ingest.read_landed_responses(raw_table).join(
        previous, list(REQUEST_KEY), "left"
    )
    return joined.select(
        *REQUEST_KEY,
        "previous_response_id",
        "response_id",
        "previous_objects",
        "objects",
    )


def redact_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact link blocks and API keys from every payload, including error bodies, and count each kind removed."""
    limit_arrow_batch_size(spark)
    scrubbed = inputs.feed_responses(spark, data_dir).withColumn(
        "scrubbed", scrub(col("payload"))
    )
    return scrubbed.select("response_id", "scrubbed.*")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the valid payloads as JSON array files, read them back, and count their contents per day."""
    responses = with_feed(inputs.feed_responses(spark, data_dir), FEED_COUNTS_SCHEMA)
    path = f"{create_temp_dir(spark, 'archive')}/payloads"
    write_archive(filter_without_pushdown(responses, col("feed").isNotNull()), path)
    return ingest.count_feed_contents_by_day(read_archive(spark, path))


def audit_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each response is valid and whether its object count matches its declared count."""
    return ingest.audit(inputs.feed_responses(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive days in the window for which a feed has no valid response."""
    return ingest.find_coverage_gaps(inputs.feed_responses(spark, data_dir))

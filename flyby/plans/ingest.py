"""Ingestion: plan requests, fetch missing ranges, and land the responses with links and API keys redacted."""

import logging
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_keys,
    posexplode,
    schema_of_variant,
    when,
)

from flyby.functions.arrow import limit_arrow_batch_size
from flyby.functions.dates import date_literal, day_offsets
from flyby.functions.redaction import scrub
from flyby.operators.frames import explode_records, union_all
from flyby.operators.joins import anti_join_by_key
from flyby.settings import DEFAULTS, DateWindow, Settings
from flyby.sources.feed import REQUEST_KEY, FeedSource
from flyby.sources.payloads import (
    HTTP_OK,
    FEED_COUNTS_SCHEMA,
    count_objects,
    size_or_zero,
    sum_array_sizes,
    with_feed,
)
from flyby.sources.scratch import temporarily_materialize
from flyby.sources.table import VersionedTable

log = logging.getLogger(__name__)

LANDED = "landed"
FAILED = "failed"
MISSING = "missing"

_WINDOW_COLUMNS = ("window_start", "window_end", "chunk_days")


def open_raw_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the landing table, with one row per response. Failures have no payload and are kept until the next run."""
    return VersionedTable(
        spark,
        path,
        f"if(status = '{LANDED}', date_format(start_date, 'yyyy-MM'), status)",
    )


def get_ingest_marker(raw: VersionedTable) -> str:
    """Return a marker that changes whenever a response lands, but not when a fetch returns only failures."""
    return max(
        (
            max(folders)
            for name, folders in raw.version().folders.items()
            if name != FAILED
        ),
        default="",
    )


def build_request_ranges(windows: DataFrame) -> DataFrame:
    """Split each row's ``[window_start, window_end)`` into inclusive date ranges of up to ``chunk_days`` days."""
    start, end, step = map(col, _WINDOW_COLUMNS)
    offset = col("_offset")
    days = least(step, datediff(end, start) - offset)
    return windows.select(
        "*", posexplode(day_offsets(start, end, step)).alias("_index", "_offset")
    ).select(
        *(name for name in windows.columns if name not in _WINDOW_COLUMNS),
        (col("_index") + 1).alias("chunk_no"),
        date_add(start, offset).alias("start_date"),
        date_add(start, offset + days - 1).alias("end_date"),
        days.alias("days"),
    )


def plan_requests(feeds: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Expand each row of ``feeds`` into one request per date range, adding ``start_date`` and ``end_date``."""
    values = (
        date_literal(settings.window.start),
        date_literal(settings.window.end),
        lit(settings.chunk_days),
    )
    windows = feeds.withColumns(dict(zip(_WINDOW_COLUMNS, values, strict=True)))
    return build_request_ranges(windows).drop("chunk_no", "days")


def ingest(
    source: FeedSource,
    raw: VersionedTable,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> dict[str, int]:
    """Fetch the ranges that have not landed yet, or all ranges with ``force``. Return range counts by status.

    Failed ranges are reported and retried on the next run. A failure never overwrites a landed response.
    """
    for index, window in enumerate(
        _split_commit_windows(settings, source.ranges_per_commit)
    ):
        _ingest_window(
            source,
            raw,
            replace(settings, window=window),
            force,
            forget={FAILED} if index == 0 else set(),
        )
    counts = dict(
        get_request_status(source, raw, settings).groupBy("status").count().collect()
    )
    summary = {
        "chunks": counts.get(LANDED, 0),
        FAILED: counts.get(FAILED, 0),
        MISSING: counts.get(MISSING, 0),
    }
    log.info(
        "%(chunks)d ranges have landed, %(failed)d failed and %(missing)d got no answer",
        summary,
    )
    return summary


def _split_commit_windows(
    settings: Settings, ranges_per_commit: int | None
) -> list[DateWindow]:
    """Split the window at range boundaries into batches that are fetched and committed independently."""
    window = settings.window
    days = settings.chunk_days * (ranges_per_commit or 0)
    boundaries = (
        [window.start + timedelta(offset) for offset in range(days, window.days, days)]
        if days > 0
        else []
    )
    return [
        DateWindow(start, end)
        for start, end in pairwise([window.start, *boundaries, window.end])
    ]


def _ingest_window(
    source: FeedSource,
    raw: VersionedTable,
    settings: Settings,
    force: bool,
    forget: set[str],
) -> None:
    """Fetch and commit one window's ranges, clearing the partitions listed in ``forget`` in the same commit."""
    requests = plan_requests(source.feeds(raw.spark), settings)
    if not raw.exists():
        raw.replace(_fetch(source, requests))
    elif force:
        months = raw.partitions_of(
            _planned_ranges(raw.spark, settings).withColumn("status", lit(LANDED))
        )
        with temporarily_materialize(_fetch(source, requests), "fetched") as fetched:
            existing = raw.read(months)
            updates = fetched.filter(col("status") == LANDED)
            failed = fetched.filter(col("status") == FAILED).join(
                existing, list(REQUEST_KEY), "left_anti"
            )
            raw.swap(
                months | forget,
                union_all(
                    [anti_join_by_key(existing, updates, REQUEST_KEY), updates, failed]
                ),
            )
    else:
        landed = raw.read().filter(col("status") == LANDED)
        raw.swap(
            forget,
            _fetch(source, requests.join(landed, list(REQUEST_KEY), "left_anti")),
        )


def _fetch(source: FeedSource, requests: DataFrame) -> DataFrame:
    """Fetch responses as raw table rows. Payloads are redacted first so no later step can store or log an API key."""
    limit_arrow_batch_size(requests.sparkSession)
    scrubbed = (
        source.fetch(requests)
        .withColumn("_scrubbed", scrub(col("payload")))
        .withColumn(
            "payload", when(col("_scrubbed.is_json"), col("_scrubbed.clean_payload"))
        )
    )
    is_valid = col("feed").isNotNull()
    return with_feed(scrubbed, FEED_COUNTS_SCHEMA).select(
        *REQUEST_KEY,
        when(is_valid, LANDED).otherwise(FAILED).alias("status"),
        "response_id",
        "fetched_at",
        "http_status",
        when(is_valid, count_objects(col("feed"))).alias("objects"),
        when(is_valid, col("payload")).alias("payload"),
    )


def get_request_status(
    source: FeedSource, raw: VersionedTable, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each planned request's status (landed, failed or missing), plus response ID and object count if landed."""
    requests = plan_requests(source.feeds(raw.spark), settings)
    return requests.join(raw.read(), list(REQUEST_KEY), "left").select(
        *REQUEST_KEY,
        coalesce("status", lit(MISSING)).alias("status"),
        when(col("status") == LANDED, col("response_id")).alias("response_id"),
        "objects",
    )


def read_landed_responses(
    raw: VersionedTable, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read landed responses for the planned ranges, excluding those from other windows or chunk sizes."""
    landed = raw.read().filter(col("status") == LANDED)
    # Broadcast the ranges (at most one per day of the window). Shuffling payloads on so few keys would cause skew.
    return landed.join(
        broadcast(_planned_ranges(raw.spark, settings)),
        ["start_date", "end_date"],
        "left_semi",
    )


def _planned_ranges(spark: SparkSession, settings: Settings) -> DataFrame:
    return plan_requests(spark.range(0, 1, numPartitions=1), settings).drop("id")


def audit(responses: DataFrame) -> DataFrame:
    """Classify each response and, if it is valid, compare its reported and actual object counts."""
    feed, status = col("feed"), col("http_status")
    state = (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(feed.isNull(), "malformed")
        .otherwise("ok")
    )
    reported_count = feed["element_count"]
    response_counts = with_feed(responses, FEED_COUNTS_SCHEMA).select(
        "response_id",
        "feed_id",
        state.alias("state"),
        when(
            schema_of_variant(reported_count) == "BIGINT", reported_count.cast("bigint")
        ).alias("element_count"),
        when(
            feed.isNotNull(), size_or_zero(map_keys(feed["near_earth_objects"]))
        ).alias("days"),
        when(feed.isNotNull(), count_objects(feed)).alias("objects"),
    )
    return response_counts.withColumn(
        "count_matches", col("element_count") == col("objects")
    )


def find_coverage_gaps(
    responses: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Return each feed's date ranges in the window that no valid response covers, regardless of what was requested."""
    start = date_literal(window.start)
    end = date_literal(window.end)
    span_start = greatest("start_date", start)
    span_end = least(date_add("end_date", 1), end)
    is_valid = col("feed").isNotNull() & (span_start < span_end)
    # An empty sentinel span at the window's end closes the last gap, even for a feed with no valid responses.
    span_and_sentinel = explode_records(
        [
            {
                "first": when(is_valid, span_start).otherwise(end),
                "stop": when(is_valid, span_end).otherwise(end),
            },
            {"first": end, "stop": end},
        ]
    )
    # The window length bounds the number of distinct spans, regardless of how many responses a feed has.
    spans = (
        with_feed(responses, FEED_COUNTS_SCHEMA)
        .select("feed_id", span_and_sentinel)
        .distinct()
    )
    preceding = (
        Window.partitionBy("feed_id")
        .orderBy("first", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("gap_start", coalesce(F.max("stop").over(preceding), start))
        .filter(col("gap_start") < col("first"))
        .selectExpr(
            "feed_id",
            "gap_start",
            "date_sub(first, 1) AS gap_end",
            "datediff(first, gap_start) AS days",
        )
    )


def count_feed_contents_by_day(feeds: DataFrame) -> DataFrame:
    """Count responses, objects and approaches for each date key in the parsed ``feed`` column."""
    days = feeds.select(explode("feed.near_earth_objects").alias("feed_day", "listed"))
    return days.groupBy("feed_day").agg(
        count("*").alias("responses"),
        F.sum(size_or_zero(col("listed"))).alias("objects"),
        F.sum(sum_array_sizes(col("listed.close_approach_data"))).alias("approaches"),
    )

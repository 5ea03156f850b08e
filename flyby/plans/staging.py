"""Staging layer: write clean approaches and quarantine rejected rows for inspection."""

import logging
import math
from collections.abc import Iterable
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from flyby.operators.frames import estimate_scan_bytes
from flyby.operators.joins import null_safe_join, salted_join
from flyby.plans import cleaning
from flyby.schemas import APPROACH_COLUMNS, APPROACH_KEY, DAY
from flyby.session import run_concurrently
from flyby.settings import DEFAULTS, DateWindow, Settings
from flyby.sources.scratch import temporarily_materialize
from flyby.sources.table import VersionedTable

log = logging.getLogger(__name__)

STAGED_VIEW = "stg_approaches"

# Lineage columns that identify a staged row. When used as tie-breakers, they sort 'staged' before 'update'.
SOURCE_COLUMNS = ("source", "source_id", "source_pos")

# Source label and sort order for rows parsed from feed responses: by response ID, then position in the payload text.
FEED_SOURCE = "feed"
FEED_ORDER = ("source_id", "source_pos")

# Target bucket size: roughly how much of an average day is rewritten to correct one row, regardless of table size.
BUCKET_BYTES = 512 * 2**20


def open_staged_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> VersionedTable:
    """Open a day-partitioned table with the :func:`with_source` schema, exposed as the view ``stg_approaches``.

    ``buckets`` subdivides each day by a hash of the approach key, so a merge scans and rewrites only the buckets that
    contain its keys. By default a table keeps its partitioning; :func:`configure_buckets` sets it for a new table.
    """
    partition_by = _partition_exprs(buckets or 1)
    if buckets is None:
        partition_by = (
            VersionedTable(spark, path).version().partition_by or partition_by
        )
    return VersionedTable(
        spark,
        path,
        *partition_by,
        view=STAGED_VIEW,
        hidden=[*SOURCE_COLUMNS, "fetched_at"],
    )


def configure_buckets(
    table: VersionedTable, source: DataFrame, window: DateWindow = DEFAULTS.window
) -> None:
    """Give a new table one bucket per ``BUCKET_BYTES`` of average daily input, estimated from the ``source`` scan."""
    if not table.exists():
        table.partition_by = _partition_exprs(
            math.ceil(estimate_scan_bytes(source) / max(window.days, 1) / BUCKET_BYTES)
        )


def _partition_exprs(buckets: int) -> list[str]:
    return (
        [DAY, f"pmod(xxhash64({', '.join(APPROACH_KEY)}), {buckets})"]
        if buckets > 1
        else [DAY]
    )


def build_commit_metadata(
    table: VersionedTable,
    days: Iterable[str],
    backfilled: Iterable[str] = (),
    merged_from: Iterable[str] | None = None,
) -> dict[str, Any]:
    """Build metadata for a commit that changes only ``days``, carrying forward the state later staging runs need.

    For a merge (an upsert that never deletes a key), ``merged_from`` lists the sources of the incoming rows.
    """
    metadata = table.version().notes
    return metadata | {
        "changed_days": sorted(days),
        "backfilled": sorted({*metadata.get("backfilled", []), *backfilled}),
        "merged_from": None if merged_from is None else sorted(merged_from),
    }


def get_bookmark(table: VersionedTable) -> dict[str, Any]:
    """Return the table's path and current version, so downstream jobs can record what they have processed."""
    return {"path": table.path, "version": table.version().number}


def changed_days(
    table: VersionedTable, bookmark: dict[str, Any] | None
) -> list[date] | None:
    """Return the days changed since ``bookmark`` (see :func:`get_bookmark`), or None if any day may have changed."""
    days = _get_metadata_values_since(table, bookmark, "changed_days")
    return None if days is None else list(map(date.fromisoformat, days))


def get_merged_sources(
    table: VersionedTable, bookmark: dict[str, Any] | None
) -> list[str] | None:
    """Return the sources of rows merged since ``bookmark``, or None if the table may have changed in other ways."""
    return _get_metadata_values_since(table, bookmark, "merged_from")


def _get_metadata_values_since(
    table: VersionedTable, bookmark: dict[str, Any] | None, note: str
) -> list[str] | None:
    if not bookmark or bookmark["path"] != table.path:
        return None
    values: set[str] = set()
    for version in range(bookmark["version"] + 1, table.version().number + 1):
        if (commit_values := table.version(version).notes.get(note)) is None:
            return None
        values.update(commit_values)
    return sorted(values)


def with_source(approaches: DataFrame, source: str, id_column: str) -> DataFrame:
    """Select four lineage columns followed by the approach columns.

    The lineage columns are ``source``, ``source_id``, ``source_pos`` (payload position) and ``fetched_at`` (the fetch
    time of an update).
    """
    has_position = set(cleaning.PAYLOAD_POSITION) <= set(approaches.columns)
    position = array(*cleaning.PAYLOAD_POSITION) if has_position else lit(None)
    fetched_at = col("fetched_at") if "fetched_at" in approaches.columns else lit(None)
    return approaches.select(
        lit(source).alias("source"),
        col(id_column).alias("source_id"),
        position.cast("array<int>").alias("source_pos"),
        fetched_at.cast("timestamp_ntz").alias("fetched_at"),
        *APPROACH_COLUMNS,
    )


def records(table: VersionedTable) -> DataFrame:
    """Read staged approaches for downstream jobs, using a struct of :data:`SOURCE_COLUMNS` as ``record_id``."""
    return table.read().select(
        struct(*SOURCE_COLUMNS).alias("record_id"), *APPROACH_COLUMNS
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse all approaches in the valid responses into typed rows with the :func:`with_source` schema."""
    return with_source(
        cleaning.parse_fields(cleaning.flatten_responses(responses)),
        FEED_SOURCE,
        "response_id",
    )


def clean_raw_approaches(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse and clean a flattened raw batch, returning rows with the :func:`with_source` schema."""
    return cleaning.clean(
        with_source(cleaning.parse_fields(raw), "raw", "row_seq"),
        ["source_id"],
        settings,
    )


def stage(
    responses: DataFrame, table: VersionedTable, settings: Settings = DEFAULTS
) -> dict[str, int]:
    """Replace all staged feed rows with the clean approaches in ``responses``. Return the kept and removed counts.

    Corrections and backfills are preserved and take precedence over feed rows. They expire only when their date falls
    out of the window.
    """
    metrics, previous = Observation(), table.version()
    counted = cleaning.clean_with_counts(
        parse_responses(responses), FEED_ORDER, settings
    )
    window = [settings.window.start.isoformat(), settings.window.end.isoformat()]
    start, end = previous.notes.get("window", window)
    backfilled = [
        day
        for day in previous.notes.get("backfilled", [])
        if window[0] <= day < window[1] or not start <= day < end
    ]
    if previous.folders:
        expired = DateWindow(*map(date.fromisoformat, (start, end))).contains(
            DAY
        ) & ~settings.window.contains(DAY)
        counted = _with_corrections(
            counted,
            table.read().filter((col("source") != FEED_SOURCE) & ~expired),
            backfilled,
        )
    else:
        counted = counted.withColumn("displaced", lit(False))
    observed = table.arranged(counted).observe(
        metrics, *cleaning.cleaning_count_aggregates()
    )
    cleaned = observed.filter(isnull("reason") & ~col("displaced")).drop(
        "reason", "copies", "displaced"
    )
    table.replace(cleaned, window=window, backfilled=backfilled)
    log.info(
        "staged %(rows_clean)d of %(rows_raw)d rows and removed %(rows_removed)d",
        metrics.get,
    )
    return metrics.get


def _with_corrections(
    counted: DataFrame, corrections: DataFrame, backfilled: list[str]
) -> DataFrame:
    """Flag superseded feed rows as ``displaced`` and append the corrections.

    Corrections get ``copies`` set to 0 so they are not counted as feed rows.
    """
    corrected_keys = (
        corrections.select(*APPROACH_KEY).distinct().withColumn("displaced", lit(True))
    )
    is_superseded = isnotnull("displaced") | col(DAY).cast("string").isin(backfilled)
    flagged = null_safe_join(counted, corrected_keys, APPROACH_KEY, "left").withColumn(
        "displaced", is_superseded
    )
    correction_rows = corrections.withColumns(
        {"copies": lit(0), "displaced": lit(False)}
    )
    return flagged.unionByName(correction_rows, allowMissingColumns=True)


def stage_with_quarantine(
    raw: DataFrame,
    table: VersionedTable,
    rejects: VersionedTable,
    settings: Settings = DEFAULTS,
) -> None:
    """Write a flattened raw batch's clean approaches to ``table``, and all other rows, unparsed, to ``rejects``.

    Each rejected row has a ``reason``. For duplicates, ``duplicate_of`` holds the ``row_seq`` of the retained row.
    """
    cleaned = table.arranged(clean_raw_approaches(raw, settings))
    run_concurrently(
        raw.sparkSession,
        [
            partial(table.replace, cleaned),
            partial(_write_rejected, raw, rejects, settings),
        ],
    )


def _write_rejected(
    raw: DataFrame, rejects: VersionedTable, settings: Settings
) -> None:
    parsed = cleaning.parse_fields(raw.withColumn("delivered", struct(*raw.columns)))
    validated = parsed.withColumn("reason", cleaning.rejection_reason(settings))
    is_valid = col("reason").isNull()
    # Include invalid rows in the counts, because the salted join below must detect every hot key.
    duplicate_keys = (
        validated.groupBy(*APPROACH_KEY)
        .agg(
            F.min(when(is_valid, col("row_seq"))).alias("kept_seq"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    with temporarily_materialize(duplicate_keys, "repeats") as duplicates:
        joined = salted_join(
            validated,
            duplicates,
            APPROACH_KEY,
            matches="copies",
            row_id=["row_seq"],
            how="left",
        )
        rejects.replace(
            joined.filter(~is_valid | (col("kept_seq") < col("row_seq"))).select(
                "delivered.*",
                coalesce("reason", lit(cleaning.DUPLICATE)).alias("reason"),
                when(is_valid, col("kept_seq")).alias("duplicate_of"),
            )
        )

"""Incrementally refresh the warehouse from the staged table.

Merges and backfills record the days they change, and each target table bookmarks the last staged version it processed.
A refresh therefore reprocesses only the changed days, is idempotent, and resumes after an interruption.
"""

from collections.abc import Collection
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flyby.operators.joins import split_by_candidate_keys
from flyby.operators.reconcile import find_mismatched_groups
from flyby.plans import anomalies, marts, risk, staging, star, stats
from flyby.plans.warehouse import (
    DIM_DATE,
    DIM_OBJECT,
    FACT,
    MART_DAILY,
    Warehouse,
    build_marts,
)
from flyby.schemas import DAY
from flyby.session import run_concurrently
from flyby.settings import DEFAULTS, DateWindow, Settings
from flyby.sources.files import CommitLog
from flyby.sources.scratch import temporarily_materialize
from flyby.sources.table import VersionedTable

ANALYSES = ("risk", "stats", "anomalies")


def refresh(
    staged: VersionedTable,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    analyses: Collection[str] = ANALYSES,
) -> None:
    """Refresh the star schema, aggregate marts and requested analysis marts, building any that are missing.

    Risk scores, statistical tests and the anomaly model depend on every row, so any change triggers a full recompute.
    """
    spark, window = warehouse.spark, settings.window
    daily_job = partial(refresh_daily_mart, staged, warehouse.table(MART_DAILY), window)
    run_concurrently(
        spark, [partial(refresh_star_schema, staged, warehouse, window), daily_job]
    )

    commit_log = CommitLog(spark, f"{warehouse.folder}/_refreshes")
    star_versions = [
        warehouse.table(name).version().number for name in (FACT, DIM_OBJECT, DIM_DATE)
    ]
    input_state = {
        "star": star_versions,
        "settings": str(settings),
        "analyses": sorted(analyses),
    }
    if (last_commit := commit_log.last_number()) and commit_log.read(
        last_commit
    ) == input_state:
        return
    jobs = {
        "risk": partial(risk.publish, warehouse, settings.weights),
        "stats": partial(stats.publish, warehouse.read(FACT), warehouse),
        "anomalies": partial(anomalies.publish, warehouse, settings.contamination),
    }
    run_concurrently(
        spark,
        [
            partial(build_marts, warehouse, skip=[MART_DAILY]),
            *(jobs[name] for name in analyses),
        ],
    )
    commit_log.write(last_commit + 1, input_state)


def rescore(
    staged: VersionedTable, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> None:
    """Refresh the star schema and rebuild both risk marts. Rank ties use source order, which refreshes preserve."""
    refresh_star_schema(staged, warehouse, settings.window)
    risk.publish(warehouse, settings.weights, tie_order=["record_id"])


def refresh_star_schema(
    staged: VersionedTable, warehouse: Warehouse, window: DateWindow = DEFAULTS.window
) -> None:
    """Overwrite the fact partitions for changed days and update the affected objects. Other days keep their IDs."""
    fact, dim_object, dim_date = map(warehouse.table, (FACT, DIM_OBJECT, DIM_DATE))
    bookmark = staging.get_bookmark(staged)
    days = staging.changed_days(staged, fact.version().notes.get("seen"))
    if dim_date.version().notes.get("window") != str(window):
        dim_date.replace(
            star.build_calendar(warehouse.spark, window), window=str(window)
        )

    # Refresh the object dimension first, because only the old fact rows show which objects have lost a row.
    dim_bookmark = dim_object.version().notes.get("seen")
    if dim_bookmark != bookmark and (
        days is None or dim_bookmark != fact.version().notes["seen"]
    ):
        dim_object.replace(star.object_dimension(staged.read()), seen=bookmark)
    elif dim_bookmark != bookmark:
        _refresh_object_dimension(staged, fact, dim_object, days, bookmark)

    if days is None:
        fact.replace(star.fact(staging.records(staged)), seen=bookmark)
    elif days or fact.version().notes["seen"] != bookmark:
        new_facts = star.fact(
            staging.records(staged).filter(col(DAY).isin(days)),
            after=star.get_max_approach_id(fact.read()),
        )
        fact.swap({day.isoformat() for day in days}, new_facts, seen=bookmark)


def _refresh_object_dimension(
    staged: VersionedTable,
    fact: VersionedTable,
    dim_object: VersionedTable,
    days: list[date],
    bookmark: dict[str, Any],
) -> None:
    old_rows, new_rows = (
        table.read().filter(col(DAY).isin(days)) for table in (fact, staged)
    )
    if (
        sources := staging.get_merged_sources(
            staged, dim_object.version().notes["seen"]
        )
    ) is None:
        changed_ids = old_rows.select("neo_id").union(new_rows.select("neo_id"))
    else:
        # A merge replaces each removed row with one for the same object, so the new rows cover all changed IDs.
        changed_ids = new_rows.filter(col("source").isin(sources)).select("neo_id")
    with temporarily_materialize(changed_ids.distinct(), "objects") as distinct_ids:
        # Both tables use the same key split, so each object is either retained or rebuilt from all its rows.
        candidates, _ = split_by_candidate_keys(staged.read(), distinct_ids, ["neo_id"])
        _, unchanged = split_by_candidate_keys(
            dim_object.read(), distinct_ids, ["neo_id"]
        )
        dim_object.replace(
            unchanged.unionByName(star.object_dimension(candidates)), seen=bookmark
        )


def find_stale_days(staged: VersionedTable, warehouse: Warehouse) -> DataFrame:
    """Return the days on which the fact and staged tables differ, with both row counts. Empty after a refresh.

    This compares rows rather than version metadata, so it also detects writes that bypassed change tracking.
    """
    return find_mismatched_groups(staged.read(), warehouse.read(FACT), [DAY]).toDF(
        DAY, "staged_rows", "fact_rows"
    )


def refresh_daily_mart(
    staged: VersionedTable, mart: VersionedTable, window: DateWindow = DEFAULTS.window
) -> list[date] | None:
    """Recompute the days that changed in the staged table since the mart's bookmark.

    Return those days, or None after a full rebuild. Days with no remaining approaches are removed from the mart.
    """
    old_metadata = mart.version().notes
    metadata = {"seen": staging.get_bookmark(staged), "window": str(window)}
    changed_days = (
        staging.changed_days(staged, old_metadata.get("seen"))
        if old_metadata.get("window") == str(window)
        else None
    )

    def aggregate_daily(approaches: DataFrame) -> DataFrame:
        facts = star.with_date_key(approaches.filter(window.contains(DAY)))
        return marts.build_daily_mart(facts, star.build_calendar(staged.spark, window))

    if changed_days is None:
        mart.replace(aggregate_daily(staged.read()), **metadata)
        return None
    if days := [day for day in changed_days if window.start <= day < window.end]:
        unchanged = mart.read().filter(~col("date").isin(days))
        mart.replace(
            unchanged.unionByName(
                aggregate_daily(staged.read().filter(col(DAY).isin(days)))
            ),
            **metadata,
        )
    return days

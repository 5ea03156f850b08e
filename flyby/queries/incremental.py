"""Incremental load queries. Each query writes a table from the staged rows and then updates it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flyby.operators.frames import merge_aggregates, create_local_table
from flyby.plans import (
    incremental,
    publication,
    refresh,
    risk,
    staging,
    star,
    window_counts,
)
from flyby.plans.warehouse import (
    DIM_OBJECT,
    FACT,
    MART_DAILY,
    MART_RANKING,
    Warehouse,
    build_star_schema,
)
from flyby.queries.staging import create_scratch_staged_table
from flyby.schemas import APPROACH_COLUMNS
from flyby.session import clone_session, run_concurrently
from flyby.settings import DEFAULTS, DateWindow, Settings
from flyby.sources import inputs
from flyby.sources.scratch import create_temp_dir
from flyby.sources.table import VersionedTable


def upsert_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest update for each approach and return the staged table."""
    staged = _write_staged_table(spark, data_dir)
    incremental.upsert(staged, inputs.approach_updates(spark, data_dir))
    return staged.read().select("source", "source_id", *APPROACH_COLUMNS)


def backfill_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3
) -> DataFrame:
    """Backfill one month from the flattened raw approaches and return the staged table."""
    staged = _write_staged_table(spark, data_dir)
    incremental.backfill(
        staged,
        inputs.raw_approaches(spark, data_dir),
        Settings(DateWindow.month(year, month)),
    )
    return staged.read().select("source", "source_id", *APPROACH_COLUMNS)


def refresh_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates and return the daily mart, with ``refreshed`` flagging the recomputed days."""
    staged = _write_staged_table(spark, data_dir)
    mart = _create_empty_warehouse(spark).table(MART_DAILY)
    refresh.refresh_daily_mart(staged, mart)
    incremental.upsert(staged, inputs.approach_updates(spark, data_dir))
    refreshed_days = refresh.refresh_daily_mart(staged, mart)
    return mart.read().withColumn(
        "refreshed",
        lit(True) if refreshed_days is None else col("date").isin(refreshed_days),
    )


def rescore_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates and return the risk ranking. A new minimum or maximum can change every score."""
    staged = _write_staged_table(spark, data_dir)
    warehouse = _create_empty_warehouse(spark)
    refresh.rescore(staged, warehouse)
    incremental.upsert(staged, inputs.approach_updates(spark, data_dir))
    refresh.rescore(staged, warehouse)
    scored = warehouse.table(MART_RANKING).read().filter(col("risk_score").isNotNull())
    ranked = risk.rank_top_n(scored, risk.RANKING_LENGTH, ["record_id"])
    return ranked.select(
        "place", "record_id.source", "record_id.source_id", "neo_id", "risk_score"
    )


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new approaches to the fact table and return them, with IDs continuing from the previous maximum."""
    fact = _create_empty_warehouse(spark).table(FACT)
    fact.replace(star.fact(inputs.staged_approaches(spark, data_dir)))
    return incremental.append_new_facts(fact, inputs.approach_updates(spark, data_dir))


def merge_dim_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new approaches into the object dimension and return it with each object's change type."""
    staged = inputs.staged_approaches(spark, data_dir)
    dimension = _create_empty_warehouse(spark).table(DIM_OBJECT)
    ledger = incremental.open_ledger_table(spark, create_temp_dir(spark, "ledger"))
    dimension.replace(star.object_dimension(staged))
    incremental.merge_new_objects(
        dimension, ledger, staged, inputs.approach_updates(spark, data_dir)
    )
    return incremental.classify_object_changes(dimension, ledger)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eleven tables, upsert the updates, refresh from the changed days, and return control totals."""
    staged = _write_staged_table(spark, data_dir)
    warehouse = _create_empty_warehouse(spark)
    refresh.refresh(staged, warehouse)
    incremental.upsert(staged, inputs.approach_updates(spark, data_dir))
    refresh.refresh(staged, warehouse)
    return warehouse.control_totals()


def reconcile_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the fact and staged tables differ after an upsert, comparing row data only."""
    staged = _write_staged_table(spark, data_dir)
    warehouse = _create_empty_warehouse(spark)
    warehouse.replace(FACT, star.fact(staging.records(staged)))
    incremental.upsert(staged, inputs.approach_updates(spark, data_dir))
    return refresh.find_stale_days(staged, warehouse)


def republish_outputs(
    spark: SparkSession, data_dir: str, csv_row_limit: int = DEFAULTS.csv_row_limit
) -> DataFrame:
    """Publish all outputs, upsert the updates, republish to the same paths, and return row counts before and after."""
    staged = _write_staged_table(spark, data_dir)
    warehouse = _create_empty_warehouse(spark)
    output_dir = create_temp_dir(spark, "outputs")

    def publish() -> DataFrame:
        refresh.refresh(staged, warehouse, analyses=["risk", "stats"])
        publication.publish(staged, warehouse, output_dir, csv_row_limit)
        return publication.count_published_rows(spark, output_dir)

    counts_before = publish().selectExpr("output_name", "row_count AS rows_before")
    incremental.upsert(staged, inputs.approach_updates(spark, data_dir))
    return merge_aggregates(
        [counts_before, publish().withColumnRenamed("row_count", "rows_after")],
        ["output_name"],
    )


def query_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query tables by name for each saved date window: after the build, after a load, and from a new session."""
    windows = {
        profile_id: settings.window
        for profile_id, settings in inputs.load_saved_profiles(spark, data_dir).items()
    }
    session = clone_session(spark)
    new_session = clone_session(spark)
    staged = _write_staged_table(session, data_dir)
    warehouse = _create_empty_warehouse(session)
    build_star_schema(inputs.staged_approaches(session, data_dir), warehouse)
    counts = {"built": window_counts.count_by_window(session, windows)}

    ledger = incremental.open_ledger_table(session, create_temp_dir(session, "ledger"))
    incremental.load_new_approaches(
        staged, warehouse, ledger, inputs.approach_updates(session, data_dir)
    )
    counts["loaded"] = window_counts.count_by_window(session, windows)

    staging.open_staged_table(new_session, staged.path).register()
    Warehouse(new_session, warehouse.folder).register()
    counts["reopened"] = window_counts.count_by_window(new_session, windows)
    results = run_concurrently(spark, [df.collect for df in counts.values()])
    rows = [
        (phase, *row)
        for phase, result in zip(counts, results, strict=True)
        for row in result
    ]
    return create_local_table(
        spark, rows, f"moment string, {counts['built'].schema.toDDL()}"
    )


def object_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each object's name, size and flags, with versions and validity periods."""
    history = VersionedTable(spark, create_temp_dir(spark, "history"))
    incremental.write_object_history(inputs.approach_updates(spark, data_dir), history)
    return history.read()


def _write_staged_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    approaches = inputs.staged_approaches(spark, data_dir)
    staged = create_scratch_staged_table(approaches)
    staged.replace(
        staged.arranged_scan(staging.with_source(approaches, "staged", "record_id"))
    )
    return staged


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_temp_dir(spark, "warehouse"))

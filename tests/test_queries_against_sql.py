"""Compare every query that has a SQL equivalent against DuckDB on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from flyby.queries import (
    anomalies,
    anomalies_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    risk,
    risk_sql,
    runs,
    runs_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
    tracking,
    tracking_sql,
    warehouse,
    warehouse_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    runs.resume_run: runs_sql.RESUME_RUN,
    runs.advance_window: runs_sql.ADVANCE_WINDOW,
    ingestion.date_chunks: ingestion_sql.DATE_CHUNKS,
    ingestion.ingest_feed: ingestion_sql.INGEST_FEED,
    ingestion.refetch_feed: ingestion_sql.REFETCH_FEED,
    ingestion.read_feed: ingestion_sql.READ_FEED,
    ingestion.audit_responses: ingestion_sql.AUDIT_RESPONSES,
    ingestion.feed_gaps: ingestion_sql.FEED_GAPS,
    staging.flatten_feed: staging_sql.FLATTEN_FEED,
    staging.stage_feed: staging_sql.STAGE_FEED,
    staging.staging_summary: staging_sql.STAGING_SUMMARY,
    staging.parse_raw_fields: staging_sql.PARSE_RAW_FIELDS,
    staging.clean_approaches: staging_sql.CLEAN_APPROACHES,
    staging.dedupe_first: staging_sql.DEDUPE_FIRST,
    staging.quarantine_rejects: staging_sql.QUARANTINE_REJECTS,
    staging.cleaning_sweep: staging_sql.CLEANING_SWEEP,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.contract_violations: quality_sql.CONTRACT_VIOLATIONS,
    quality.contract_coercion: quality_sql.CONTRACT_COERCION,
    quality.unit_mismatches: quality_sql.UNIT_MISMATCHES,
    quality.update_changes: quality_sql.UPDATE_CHANGES,
    quality.object_conflicts: quality_sql.OBJECT_CONFLICTS,
    quality.revised_approaches: quality_sql.REVISED_APPROACHES,
    quality.delivery_freshness: quality_sql.DELIVERY_FRESHNESS,
    warehouse.build_warehouse: warehouse_sql.BUILD_WAREHOUSE,
    warehouse.dim_date: warehouse_sql.DIM_DATE,
    warehouse.dim_object: warehouse_sql.DIM_OBJECT,
    warehouse.fact_approach: warehouse_sql.FACT_APPROACH,
    warehouse.daily_activity: warehouse_sql.DAILY_ACTIVITY,
    warehouse.monthly_activity: warehouse_sql.MONTHLY_ACTIVITY,
    warehouse.hazard_by_size_band: warehouse_sql.HAZARD_BY_SIZE_BAND,
    warehouse.size_histogram: warehouse_sql.SIZE_HISTOGRAM,
    risk.score_risk: risk_sql.SCORE_RISK,
    risk.risk_ranking: risk_sql.RISK_RANKING,
    risk.risk_leaderboard: risk_sql.RISK_LEADERBOARD,
    risk.risk_summary: risk_sql.RISK_SUMMARY,
    risk.risk_bands: risk_sql.RISK_BANDS,
    risk.object_risk_profile: risk_sql.OBJECT_RISK_PROFILE,
    risk.leaders: risk_sql.LEADERS,
    risk.review_queue: risk_sql.REVIEW_QUEUE,
    risk.risk_weight_sweep: risk_sql.RISK_WEIGHT_SWEEP,
    anomalies.rule_reasons: anomalies_sql.RULE_REASONS,
    anomalies.standardize_features: anomalies_sql.STANDARDIZE_FEATURES,
    reporting.kpi_slices: reporting_sql.KPI_SLICES,
    reporting.moving_average_7d: reporting_sql.MOVING_AVERAGE_7D,
    reporting.month_over_month: reporting_sql.MONTH_OVER_MONTH,
    reporting.volume_alerts: reporting_sql.VOLUME_ALERTS,
    reporting.hazard_share_of_total: reporting_sql.HAZARD_SHARE_OF_TOTAL,
    reporting.chart_tables: reporting_sql.CHART_TABLES,
    reporting.scatter_points: reporting_sql.SCATTER_POINTS,
    reporting.scatter_density: reporting_sql.SCATTER_DENSITY,
    reporting.export_tables: reporting_sql.EXPORT_TABLES,
    reporting.csv_round_trip: reporting_sql.CSV_ROUND_TRIP,
    incremental.upsert_approaches: incremental_sql.UPSERT_APPROACHES,
    incremental.backfill_month: incremental_sql.BACKFILL_MONTH,
    incremental.refresh_daily_mart: incremental_sql.REFRESH_DAILY_MART,
    incremental.rescore_after_updates: incremental_sql.RESCORE_AFTER_UPDATES,
    incremental.append_new_facts: incremental_sql.APPEND_NEW_FACTS,
    incremental.merge_dim_object: incremental_sql.MERGE_DIM_OBJECT,
    incremental.refresh_warehouse: incremental_sql.REFRESH_WAREHOUSE,
    incremental.republish_outputs: incremental_sql.REPUBLISH_OUTPUTS,
    incremental.query_warehouse: incremental_sql.QUERY_WAREHOUSE,
    incremental.object_history: incremental_sql.OBJECT_HISTORY,
    incremental.reconcile_fact: incremental_sql.RECONCILE_FACT,
    tracking.return_intervals: tracking_sql.RETURN_INTERVALS,
    tracking.flags_as_known: tracking_sql.FLAGS_AS_KNOWN,
    tracking.measure_drift: tracking_sql.MEASURE_DRIFT,
    streams.stream_stage_feed: streams_sql.STREAM_STAGE_FEED,
    streams.stream_upsert_approaches: streams_sql.STREAM_UPSERT_APPROACHES,
    streams.stream_daily_activity: streams_sql.STREAM_DAILY_ACTIVITY,
    streams.stream_dim_object: streams_sql.STREAM_DIM_OBJECT,
    streams.stream_contract_monitor: streams_sql.STREAM_CONTRACT_MONITOR,
    streams.stream_rule_alerts: streams_sql.STREAM_RULE_ALERTS,
    streams.stream_risk_scores: streams_sql.STREAM_RISK_SCORES,
}


@pytest.fixture(scope="module")
def comparison_on(spark, request):
    """Run all selected comparisons for a dataset concurrently. On tables this small, one query leaves most cores idle."""
    module_tests = (item for item in request.session.items if item.path == request.path)
    selected_queries = dict.fromkeys(
        test.callspec.params["query"] for test in module_tests
    )

    def compare(query, data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    pool = ThreadPoolExecutor(4)
    yield cache(
        lambda data_dir: {
            query: pool.submit(compare, query, data_dir) for query in selected_queries
        }
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparison_on, data_dir, query):
    comparison_on(data_dir)[query].result()

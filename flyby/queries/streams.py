"""Streaming queries. Each processes all available input and returns the sink table once the stream terminates."""

from pyspark.sql import DataFrame, SparkSession

from flyby.plans.warehouse import DIM_OBJECT, Warehouse
from flyby.queries.staging import create_scratch_staged_table
from flyby.schemas import APPROACH_COLUMNS
from flyby.sources import inputs
from flyby.sources.scratch import create_temp_dir
from flyby.sources.table import VersionedTable
from flyby.streaming import monitors, scores, tables
from flyby.streaming.batches import open_update_log


def stream_stage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the staged table from a stream of responses."""
    staged_table = create_scratch_staged_table(inputs.feed_responses(spark, data_dir))
    tables.stage_responses(
        inputs.read_stream(spark, data_dir, "feed_responses"), staged_table
    ).awaitTermination()
    return staged_table.read().select(*APPROACH_COLUMNS)


def stream_upsert_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of updates and return the latest version of each approach."""
    target_table = create_scratch_staged_table(inputs.approach_updates(spark, data_dir))
    tables.upsert_updates(
        _read_updates_stream(spark, data_dir), target_table
    ).awaitTermination()
    return target_table.read().selectExpr("source_id AS update_id", *APPROACH_COLUMNS)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily counts, hazard share and min/max metrics from a stream of staged rows."""
    daily_table = VersionedTable(spark, create_temp_dir(spark, "daily"))
    approaches = inputs.read_stream(
        tables.create_daily_activity_session(spark), data_dir, "staged_approaches"
    )
    tables.aggregate_daily_activity(approaches, daily_table).awaitTermination()
    return daily_table.read()


def stream_dim_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the object dimension from a stream of staged rows."""
    dim_table = Warehouse(spark, create_temp_dir(spark, "warehouse")).table(DIM_OBJECT)
    tables.upsert_dim_object(
        inputs.read_stream(spark, data_dir, "staged_approaches"), dim_table
    ).awaitTermination()
    return dim_table.read()


def stream_contract_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data contract violations in incoming updates by fetch date, column and check."""
    output_dir = create_temp_dir(spark, "monitor")
    failures_table = open_update_log(spark, f"{output_dir}/failures")
    counts_table = open_update_log(spark, f"{output_dir}/counts")
    monitors.monitor_contract_violations(
        _read_updates_stream(spark, data_dir), failures_table, counts_table
    ).awaitTermination()
    return counts_table.read()


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per approach and physical rule triggered by an incoming update."""
    alert_log = monitors.open_alert_log(spark, create_temp_dir(spark, "alerts"))
    monitors.emit_alerts(
        _read_updates_stream(spark, data_dir), alert_log
    ).awaitTermination()
    return alert_log.read()


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk score for each incoming update, using a scaler fitted on the staged history."""
    output_dir = create_temp_dir(spark, "risk")
    bounds_table = VersionedTable(spark, f"{output_dir}/bounds")
    scores_table = open_update_log(spark, f"{output_dir}/scores")
    scaler = scores.load_or_fit_risk_scaler(
        inputs.staged_approaches(spark, data_dir), bounds_table
    )
    scores.score_risk(
        _read_updates_stream(spark, data_dir), scaler, scores_table
    ).awaitTermination()
    return scores_table.read().drop("fetch_date")


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each incoming update, using a persisted forest model fitted on the staged history."""
    output_dir = create_temp_dir(spark, "anomalies")
    model_table = VersionedTable(spark, f"{output_dir}/model")
    scores_table = open_update_log(spark, f"{output_dir}/scores")
    model = scores.load_or_fit_anomaly_model(
        inputs.staged_approaches(spark, data_dir), model_table
    )
    scores.score_anomalies(
        _read_updates_stream(spark, data_dir), model, scores_table
    ).awaitTermination()
    return scores_table.read().drop("fetch_date")


def _read_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_stream(spark, data_dir, "approach_updates")

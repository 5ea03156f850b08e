"""Anomaly detection queries for close approaches."""

from pyspark.sql import DataFrame, SparkSession

from flyby.plans import anomalies, features
from flyby.plans.warehouse import MART_ANOMALIES
from flyby.queries.warehouse import create_temp_warehouse
from flyby.settings import DEFAULTS
from flyby.sources import inputs
from flyby.sources.scratch import create_temp_dir
from flyby.sources.table import VersionedTable


def detect_anomalies(
    spark: SparkSession, data_dir: str, contamination: float = DEFAULTS.contamination
) -> DataFrame:
    """Publish and return the approaches flagged by the isolation forest or a physical rule."""
    warehouse = create_temp_warehouse(inputs.staged_approaches(spark, data_dir))
    anomalies.publish(warehouse, contamination)
    return warehouse.read(MART_ANOMALIES)


def rule_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical rules triggered by each approach."""
    return inputs.staged_approaches(spark, data_dir).select(
        "record_id", "neo_id", features.rule_reasons()
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the isolation forest's input features: the z-scores of log size, log distance and speed."""
    staged = inputs.staged_approaches(spark, data_dir)
    return anomalies.standardize(staged, anomalies.fit_scaler(staged)).select(
        "record_id", *anomalies.Z_SCORES
    )


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the isolation forest, save it with its scaler, and return the saved tree nodes."""
    model_table = VersionedTable(spark, create_temp_dir(spark, "model"))
    anomalies.AnomalyModel.fit(inputs.staged_approaches(spark, data_dir)).save(
        model_table
    )
    return model_table.read()


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable approach's isolation forest score and whether it is among the most anomalous 2%."""
    scored = anomalies.examine(
        anomalies.filter_scorable(inputs.staged_approaches(spark, data_dir)),
        ["record_id"],
    )
    return scored.select("record_id", "anomaly_score", "iso_outlier")


def outlier_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing feature (size, distance or speed) for each isolation forest outlier."""
    return anomalies.explain_outliers(inputs.staged_approaches(spark, data_dir))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the approaches evaluated and those flagged by the rules and by the isolation forest."""
    return anomalies.summarize_anomalies(
        anomalies.examine(inputs.staged_approaches(spark, data_dir))
    )


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score threshold and outlier count for each saved profile's contamination rate."""
    rates = {
        profile_id: settings.contamination
        for profile_id, settings in inputs.load_saved_profiles(spark, data_dir).items()
    }
    return anomalies.sweep_contamination(
        inputs.staged_approaches(spark, data_dir), rates
    )

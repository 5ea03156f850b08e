"""Risk scoring and ranking queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flyby.plans import risk
from flyby.plans.warehouse import MART_RISK
from flyby.queries.warehouse import create_temp_warehouse
from flyby.settings import DEFAULTS, RiskWeights
from flyby.sources import inputs


def score_risk(
    spark: SparkSession, data_dir: str, weights: RiskWeights = DEFAULTS.weights
) -> DataFrame:
    """Publish the risk mart and the ranking from the star schema, and return the mart."""
    warehouse = create_temp_warehouse(inputs.staged_approaches(spark, data_dir))
    risk.publish(warehouse, weights)
    return warehouse.read(MART_RISK)


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 approaches by risk score, with their risk factors."""
    return risk.build_ranking(inputs.staged_approaches(spark, data_dir))


def risk_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 approaches by risk score, with their ranks and object names."""
    return risk.build_leaderboard(inputs.staged_approaches(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of scored approaches and the maximum and median risk scores."""
    return risk.summarize_scores(risk.score(inputs.staged_approaches(spark, data_dir)))


def risk_bands(
    spark: SparkSession, data_dir: str, cuts: Sequence[float] = risk.BAND_CUTS
) -> DataFrame:
    """Assign a risk band to every scored approach."""
    banded = risk.with_bands(
        risk.score(inputs.staged_approaches(spark, data_dir)), cuts
    )
    return banded.select("record_id", "risk_score", "band_order", "risk_band")


def object_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's highest-risk approach, minimum miss distance and high-risk approach count."""
    return risk.build_object_profiles(
        risk.score(inputs.staged_approaches(spark, data_dir))
    )


def leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest and the highest-risk approach, per month and overall."""
    return risk.find_top_approaches(inputs.staged_approaches(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every approach that matches a physical anomaly rule, ranked by descending risk score."""
    return risk.build_review_queue(
        risk.score(inputs.staged_approaches(spark, data_dir))
    )


def risk_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 approaches by risk score for each saved profile's weights."""
    weights = {
        profile_id: settings.weights
        for profile_id, settings in inputs.load_saved_profiles(spark, data_dir).items()
    }
    return risk.sweep_weights(inputs.staged_approaches(spark, data_dir), weights)

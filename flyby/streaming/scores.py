"""Streaming jobs that score incoming updates against a fixed snapshot of the staged history.

The scaler or model is persisted before the first run and loaded on every start, so an update's score does not depend
on when it arrives or on later changes to the history.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from flyby.operators.frames import create_local_table
from flyby.operators.scaling import MinMaxScaler
from flyby.plans import risk
from flyby.plans.anomalies import AnomalyModel, filter_scorable
from flyby.settings import DEFAULTS, RiskWeights
from flyby.sources.table import VersionedTable
from flyby.streaming.batches import append_new_keys, fetch_date, start


def load_or_fit_risk_scaler(
    history_df: DataFrame, bounds_table: VersionedTable
) -> MinMaxScaler:
    """Load the risk factor scaler, first fitting it on ``history_df`` and saving its bounds if none are saved."""
    if not bounds_table.exists():
        fitted_bounds = (
            (factor, *min_max)
            for factor, min_max in risk.fit_scaler(history_df).bounds.items()
        )
        bounds_table.replace(
            create_local_table(
                bounds_table.spark,
                fitted_bounds,
                "term string, low double, high double",
            )
        )
    return MinMaxScaler(
        {factor: (low, high) for factor, low, high in bounds_table.read().collect()}
    )


def load_or_fit_anomaly_model(
    history_df: DataFrame,
    model_table: VersionedTable,
    contamination: float = DEFAULTS.contamination,
) -> AnomalyModel:
    """Load the saved model. If there is none, first fit and calibrate one on ``history_df`` and save it."""
    if not model_table.exists():
        model = AnomalyModel.fit(history_df)
        model.calibrated(model.stored_scores(history_df), contamination).save(
            model_table
        )
    return AnomalyModel.load(model_table)


def score_risk(
    updates_df: DataFrame,
    scaler: MinMaxScaler,
    scores_table: VersionedTable,
    weights: RiskWeights = DEFAULTS.weights,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one unclipped risk score per update. ``out_of_range`` flags any factor outside the scaler's bounds."""
    out_of_range = reduce(
        or_,
        (
            scaler.outside(name, factor)
            for name, factor in risk.unscaled_factors().items()
        ),
    )
    scored_df = risk.score(updates_df, weights, scaler).select(
        "update_id",
        fetch_date(),
        "neo_id",
        "risk_score",
        out_of_range.alias("out_of_range"),
    )
    return _append_once_per_update(scored_df, scores_table, trigger_interval)


def score_anomalies(
    updates_df: DataFrame,
    model: AnomalyModel,
    scores_table: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one anomaly score per update that has all features."""
    scored_df = (
        filter_scorable(updates_df)
        .select("update_id", fetch_date(), "neo_id", model.score())
        .select(
            "*",
            lit(model.threshold).cast("double").alias("threshold"),
            model.is_outlier(),
        )
    )
    return _append_once_per_update(scored_df, scores_table, trigger_interval)


def _append_once_per_update(
    scored_df: DataFrame, scores_table: VersionedTable, trigger_interval: str | None
) -> StreamingQuery:
    scores_table.create(scored_df.schema)
    return start(
        scored_df,
        scores_table,
        lambda batch_df, _batch_id: append_new_keys(
            scores_table, batch_df, ["update_id"]
        ),
        trigger_interval,
    )

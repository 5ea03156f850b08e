"""Anomaly detection: an isolation forest finds multivariate outliers, and physical rules give interpretable reasons."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, isnull, lit, when

from flyby.functions.numeric import percent
from flyby.operators.dedupe import first_per_key
from flyby.operators.frames import explode_records, create_local_table
from flyby.operators.isolation_forest import (
    NODE_SCHEMA,
    anomaly_score,
    fit_isolation_forest,
)
from flyby.operators.joins import split_by_candidate_keys
from flyby.operators.quantiles import exact_quantiles
from flyby.operators.ranges import KeyRanges
from flyby.operators.scaling import StandardScaler
from flyby.plans import star
from flyby.plans.features import feature_columns, has_all_features, rule_reasons
from flyby.plans.warehouse import DIM_OBJECT, FACT, MART_ANOMALIES, Warehouse
from flyby.schemas import DAY, HAZARD, MISS_LUNAR, SIZE, SPEED
from flyby.settings import DEFAULTS
from flyby.sources.scratch import materialize
from flyby.sources.table import VersionedTable

log = logging.getLogger(__name__)

# Isolation forest defaults: number of trees, rows sampled per tree, and random seed.
TREES, SAMPLE_SIZE, SEED = 200, 256, 7

MAX_CONTAMINATION = 0.5
Z_SCORES = ("z_size", "z_distance", "z_velocity")

_PASSTHROUGH_COLUMNS = (DAY, SIZE, MISS_LUNAR, SPEED, HAZARD)
ANOMALY_COLUMNS = (
    "approach_id",
    "neo_id",
    "name",
    *_PASSTHROUGH_COLUMNS,
    "iso_outlier",
    "anomaly_score",
    "rules",
    "is_anomaly",
)


def _unscaled_features() -> dict[str, Column]:
    return dict(zip(Z_SCORES, feature_columns().values(), strict=True))


def validate_contamination(contamination: float) -> None:
    if not 0 < contamination <= MAX_CONTAMINATION:
        raise ValueError(
            f"contamination must be above 0 and at most {MAX_CONTAMINATION}"
        )


def filter_scorable(approaches: DataFrame) -> DataFrame:
    """Return the rows the model can score: approaches of known objects with all three features."""
    return star.filter_known_objects(approaches).filter(has_all_features())


def fit_scaler(approaches: DataFrame) -> StandardScaler:
    return StandardScaler.fit(filter_scorable(approaches), _unscaled_features())


def standardize(approaches: DataFrame, scaler: StandardScaler) -> DataFrame:
    """Return the scorable rows with the :data:`Z_SCORES` columns added."""
    return filter_scorable(approaches).withColumns(scaler.scale(_unscaled_features()))


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted model for scoring approaches: the scaler, the tree nodes and, once calibrated, the outlier threshold."""

    scaler: StandardScaler
    nodes: pa.Table
    threshold: float | None = None

    @classmethod
    def fit(
        cls,
        approaches: DataFrame,
        row_id: Sequence[Column | str] = ("record_id",),
        num_trees: int = TREES,
        sample_size: int = SAMPLE_SIZE,
        seed: int = SEED,
    ) -> AnomalyModel:
        """Fit an isolation forest on the scorable rows. The result is deterministic regardless of storage layout."""
        scaler = fit_scaler(approaches).rounded()
        nodes = fit_isolation_forest(
            standardize(approaches, scaler),
            Z_SCORES,
            row_id=row_id,
            row_count=scaler.row_count,
            trees=num_trees,
            sample_size=sample_size,
            seed=seed,
        )
        return cls(scaler, nodes.toArrow())

    def save(self, table: VersionedTable) -> None:
        """Save the model in a single commit, with the nodes as table rows and the rest as commit metadata."""
        table.replace(
            table.spark.createDataFrame(self.nodes, NODE_SCHEMA),
            row_count=self.scaler.row_count,
            means_and_deviations=dict(self.scaler.moments),
            threshold=self.threshold,
        )

    @classmethod
    def load(cls, table: VersionedTable) -> AnomalyModel:
        nodes = table.read().toArrow()
        metadata = table.version().notes
        return cls(
            StandardScaler(metadata["row_count"], metadata["means_and_deviations"]),
            nodes,
            metadata["threshold"],
        )

    def score(self) -> Column:
        """Return the ``anomaly_score`` column, which is null for rows with a missing feature."""
        return anomaly_score(self.nodes, self.scaler.scale(_unscaled_features())).alias(
            "anomaly_score"
        )

    def stored_scores(
        self, approaches: DataFrame, passthrough_cols: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Score approaches of known objects and materialize the result, since thresholding takes several passes."""
        return materialize(
            star.filter_known_objects(approaches).select(
                *passthrough_cols, self.score()
            ),
            "scores",
        )

    def thresholds(
        self, scores: DataFrame, contaminations: Sequence[float]
    ) -> dict[float, tuple[float, int]]:
        """Map each contamination rate to the exact quantile of the model's scores and the count of rows above it."""
        ranges = KeyRanges.sample(scores, ["anomaly_score"], self.scaler.row_count)
        quantiles = exact_quantiles(
            scores,
            "anomaly_score",
            [1 - rate for rate in contaminations],
            ranges=ranges,
        )
        by_fraction = {
            row.fraction: (row.quantile, row.rows_above) for row in quantiles.collect()
        }
        return {
            rate: by_fraction[1 - rate]
            for rate in contaminations
            if 1 - rate in by_fraction
        }

    def calibrated(self, scores: DataFrame, contamination: float) -> AnomalyModel:
        validate_contamination(contamination)
        threshold, _ = self.thresholds(scores, [contamination]).get(
            contamination, (None, 0)
        )
        return replace(self, threshold=threshold)

    def is_outlier(self) -> Column:
        """Return the non-null ``iso_outlier`` column: whether ``anomaly_score`` is strictly above the threshold."""
        return (
            (col("anomaly_score") > lit(self.threshold))
            .eqNullSafe(True)
            .alias("iso_outlier")
        )


def examine(
    approaches: DataFrame,
    passthrough_cols: Sequence[str] = (),
    contamination: float = DEFAULTS.contamination,
    row_id: Sequence[Column | str] = ("record_id",),
) -> DataFrame:
    """Fit an isolation forest on approaches of known objects, then score and flag each approach.

    Returns ``passthrough_cols``, ``rules``, ``anomaly_score``, ``iso_outlier`` and ``is_anomaly``. The rules also
    apply to rows that the model cannot score.
    """
    model = AnomalyModel.fit(approaches, row_id)
    scores = model.stored_scores(approaches, [*passthrough_cols, rule_reasons()])
    flagged = scores.select("*", model.calibrated(scores, contamination).is_outlier())
    return flagged.withColumn("is_anomaly", col("iso_outlier") | (col("rules") != ""))


def summarize_anomalies(scored: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`examine` into one row of total, scored and flagged counts."""
    return scored.agg(
        count("*").alias("approaches"),
        count("anomaly_score").alias("usable"),
        count_if(col("rules") != "").alias("rule_flagged"),
        count_if("iso_outlier").alias("iso_outliers"),
        count_if("is_anomaly").alias("anomalies"),
        percent(count_if("is_anomaly"), count("*"), 2).alias("anomaly_pct"),
    )


def explain_outliers(
    approaches: DataFrame, contamination: float = DEFAULTS.contamination
) -> DataFrame:
    """Attribute each isolation forest outlier to a feature, since many outliers trigger no rule.

    Each outlier is rescored with one feature at a time set to its mean. ``cause`` is the feature whose ablation gives
    the lowest anomaly score, and ``z_score`` shows the direction in which that feature deviates.
    """
    model = AnomalyModel.fit(approaches)
    scores = model.stored_scores(
        standardize(approaches, model.scaler), ["record_id", *Z_SCORES]
    )
    ablations = explode_records(
        {
            "cause": lit(feature),
            "z_score": col(ablated_col),
            **{
                name: lit(0.0) if name == ablated_col else col(name)
                for name in Z_SCORES
            },
        }
        for feature, ablated_col in zip(feature_columns(), Z_SCORES, strict=True)
    )
    outliers = scores.filter(model.calibrated(scores, contamination).is_outlier())
    rescored = outliers.select("record_id", "anomaly_score", ablations).withColumn(
        "score_without_cause",
        anomaly_score(model.nodes, {name: col(name) for name in Z_SCORES}),
    )
    return first_per_key(
        rescored.drop(*Z_SCORES), ["record_id"], ["score_without_cause", "cause"]
    )


def publish(
    warehouse: Warehouse, contamination: float = DEFAULTS.contamination
) -> dict[str, int]:
    """Detect anomalies in the fact table and overwrite the anomaly mart. Return the total and flagged row counts."""
    # Sampling by record_id gives the same forest as fitting on the staged rows. Facts appended later have only approach_id.
    row_id = ["record_id", when(isnull("record_id"), col("approach_id"))]
    scored = examine(
        warehouse.table(FACT).read(),
        ["approach_id", "neo_id", *_PASSTHROUGH_COLUMNS],
        contamination,
        row_id,
    )
    anomalies = scored.filter("is_anomaly")
    candidate_objects, _ = split_by_candidate_keys(
        warehouse.read(DIM_OBJECT), anomalies, ["neo_id"]
    )
    # A global sort reads its input twice. Shuffling first avoids running the join twice.
    enriched = (
        star.with_names(anomalies, candidate_objects)
        .select(*ANOMALY_COLUMNS)
        .hint("rebalance")
    )
    sorted_anomalies = enriched.orderBy(desc("anomaly_score"), "approach_id")
    report = {
        "approaches": scored.count(),
        "anomalies": warehouse.replace(MART_ANOMALIES, sorted_anomalies),
    }
    log.info("flagged %(anomalies)d of %(approaches)d approaches", report)
    return report


def sweep_contamination(
    approaches: DataFrame, profiles: Mapping[int, float]
) -> DataFrame:
    """Score once and return each profile's threshold and outlier count, or nulls if its contamination is invalid."""
    model = AnomalyModel.fit(approaches)
    valid_rates = [rate for rate in profiles.values() if 0 < rate <= MAX_CONTAMINATION]
    thresholds = model.thresholds(model.stored_scores(approaches), valid_rates)
    rows = [
        (key, rate, model.scaler.row_count, *thresholds.get(rate, (None, None)))
        for key, rate in profiles.items()
    ]
    schema = "profile_id bigint, contamination double, usable bigint, threshold double, iso_outliers bigint"
    return create_local_table(approaches.sparkSession, rows, schema)

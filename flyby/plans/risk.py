"""Compute risk scores from 0 to 100, and the rankings and aggregates derived from them.

Size, proximity and speed are each min-max scaled to [0, 1] over the approaches of known objects, then combined with
the hazard flag in a weighted sum. A row whose size or distance has no finite logarithm gets a null score and does not
invalidate the other rows' scores.
"""

import logging
from collections.abc import Mapping, Sequence
from itertools import batched, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc_nulls_last,
    isnull,
    lit,
    percentile,
    row_number,
    struct,
    trunc,
    when,
    zeroifnull,
)

from flyby.functions.banding import bucketize
from flyby.functions.numeric import round_half_even
from flyby.operators.frames import (
    explode_records,
    create_local_table,
    collect_top_rows,
    union_all,
)
from flyby.operators.numbering import number_selected_rows, number_rows
from flyby.operators.scaling import MinMaxScaler
from flyby.operators.top import top_k_per_score
from flyby.plans import star
from flyby.plans.features import feature_columns, fires_any_rule, rule_reasons
from flyby.plans.warehouse import DIM_OBJECT, FACT, MART_RANKING, MART_RISK, Warehouse
from flyby.schemas import APPROACH_ORDER, DAY, HAZARD, MISS_KM, MISS_LUNAR, SIZE, SPEED
from flyby.settings import DEFAULTS, RiskWeights
from flyby.sources.scratch import materialize

log = logging.getLogger(__name__)

FACTORS = ("size_factor", "proximity_factor", "velocity_factor", "hazard_factor")
_SCORED_COLUMNS = (
    DAY,
    SIZE,
    MISS_KM,
    MISS_LUNAR,
    SPEED,
    HAZARD,
    *FACTORS,
    "risk_score",
)
RISK_COLUMNS = ("approach_id", "neo_id", "name", *_SCORED_COLUMNS)
LEADERBOARD_COLUMNS = ("place", "record_id", "neo_id", "name", "risk_score")

RANKING_LENGTH = 100
LEADERBOARD_LENGTH = 12
HIGH_RISK_THRESHOLD = 50
BAND_CUTS = (25, 50, 75)

_SWEEP_SCHEMA = (
    "profile_id bigint, place int, record_id bigint, neo_id string, risk_score double"
)
_PROFILES_PER_PASS = 64


def unscaled_factors() -> dict[str, Column]:
    """Return the unscaled expression for each factor. Distance is negated because closer approaches are riskier."""
    log_size, log_distance, velocity = feature_columns().values()
    return {
        "size_factor": log_size,
        "proximity_factor": -log_distance,
        "velocity_factor": velocity,
    }


def fit_scaler(approaches: DataFrame) -> MinMaxScaler:
    return MinMaxScaler.fit(star.filter_known_objects(approaches), unscaled_factors())


def weighted_score(weights: RiskWeights) -> Column:
    """Compute the risk score from the :data:`FACTORS` columns, rounded to two decimals."""
    size, proximity, velocity, hazard = map(col, FACTORS)
    total = (
        size * weights.size
        + proximity * weights.proximity
        + velocity * weights.velocity
        + hazard * weights.hazard
    )
    return round_half_even(total * 100, 2)


def score(
    approaches: DataFrame,
    weights: RiskWeights = DEFAULTS.weights,
    scaler: MinMaxScaler | None = None,
) -> DataFrame:
    """Return the approaches of known objects with :data:`FACTORS` and ``risk_score`` added.

    If no ``scaler`` is given, one is fitted on ``approaches``.
    """
    scaler = scaler or fit_scaler(approaches)
    factors = {
        name: scaler.scale(name, expr) for name, expr in unscaled_factors().items()
    }
    return (
        star.filter_known_objects(approaches)
        .withColumns({**factors, "hazard_factor": col(HAZARD).cast("double")})
        .withColumn("risk_score", weighted_score(weights))
    )


def risk_sort_order(tie_order: Sequence[str] = APPROACH_ORDER) -> list[Column | str]:
    return [desc_nulls_last("risk_score"), *tie_order]


def rank_top_n(
    scored: DataFrame, limit: int, tie_order: Sequence[str] = APPROACH_ORDER
) -> DataFrame:
    """Return the ``limit`` highest-risk rows, with their rank in ``place``."""
    order = risk_sort_order(tie_order)
    return (
        scored.orderBy(*order)
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )


def publish(
    warehouse: Warehouse,
    weights: RiskWeights = DEFAULTS.weights,
    tie_order: Sequence[str] = ("approach_id",),
) -> dict[str, Any]:
    """Score the fact table and overwrite the risk and ranking marts. Return the row count and maximum score."""
    facts = star.filter_known_objects(warehouse.table(FACT).read())
    # Score after the join to avoid shuffling the factor columns along with the measures they are derived from.
    scored = score(
        star.with_names(facts, warehouse.read(DIM_OBJECT)), weights, fit_scaler(facts)
    )
    mart = warehouse.table(MART_RISK)
    metrics = Observation()
    observed = scored.observe(
        metrics, count("*").alias("scored"), F.max("risk_score").alias("max_risk")
    )
    mart.replace(observed.select(*RISK_COLUMNS, "record_id"))
    warehouse.table(MART_RANKING).replace(
        mart.read().orderBy(*risk_sort_order(tie_order)).limit(RANKING_LENGTH)
    )
    log.info(
        "scored %(scored)d approaches; the highest risk is %(max_risk)s", metrics.get
    )
    return metrics.get


def build_ranking(
    staged: DataFrame,
    weights: RiskWeights = DEFAULTS.weights,
    limit: int = RANKING_LENGTH,
) -> DataFrame:
    """Build the ranking mart directly from staged rows, resolving IDs and names for the top rows only."""
    top = collect_top_rows(
        score(staged, weights).select("record_id", "neo_id", *_SCORED_COLUMNS),
        risk_sort_order(),
        limit,
    )
    numbered = number_selected_rows(top, staged, APPROACH_ORDER, "approach_id")
    return (
        star.look_up_names(numbered, staged)
        .orderBy(*risk_sort_order())
        .limit(limit)
        .select(*RISK_COLUMNS)
    )


def build_leaderboard(
    staged: DataFrame,
    weights: RiskWeights = DEFAULTS.weights,
    limit: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return the highest-risk staged rows in rank order, with object names."""
    top = rank_top_n(
        score(staged, weights).select(*APPROACH_ORDER, "neo_id", "risk_score"), limit
    )
    return (
        star.look_up_names(top, staged)
        .orderBy("place")
        .limit(limit)
        .select(*LEADERBOARD_COLUMNS)
    )


def summarize_scores(scored: DataFrame) -> DataFrame:
    """Return one row with the row count, null score count, maximum score and exact median."""
    # Scores have two decimals, so the median runs over at most about 10,000 distinct values regardless of row count.
    frequencies = scored.groupBy("risk_score").count()
    return frequencies.agg(
        zeroifnull(F.sum("count")).alias("scored"),
        zeroifnull(F.sum(when(isnull("risk_score"), col("count")))).alias(
            "null_scores"
        ),
        F.max("risk_score").alias("max_risk"),
        percentile("risk_score", 0.5, col("count")).alias("median_risk"),
    )


def with_bands(scored: DataFrame, cuts: Sequence[float] = BAND_CUTS) -> DataFrame:
    """Add a 1-based ``band_order`` and a ``risk_band`` label. Both are null for a null score."""
    inner_labels = (f"{low:g} to under {high:g}" for low, high in pairwise(cuts))
    labels = [f"Under {cuts[0]:g}", *inner_labels, f"{cuts[-1]:g} and over"]
    value = col("risk_score")
    return scored.withColumns(
        {
            "band_order": bucketize(value, cuts, range(1, len(labels) + 1)),
            "risk_band": bucketize(value, cuts, labels),
        }
    )


def ranking_struct(
    *extra_columns: str, tie_order: Sequence[str] = APPROACH_ORDER
) -> Column:
    """Build a sort key struct whose minimum identifies the highest-risk row, or null if the score is null.

    The struct also holds the tie-breakers, the score and ``extra_columns``.
    """
    value = col("risk_score")
    return when(
        value.isNotNull(),
        struct((-value).alias("rank"), *tie_order, value, *extra_columns),
    )


def build_object_profiles(scored: DataFrame) -> DataFrame:
    """Return each object's total and high-risk approach counts, minimum miss distance and highest-risk approach."""
    peak = F.min(ranking_struct())
    return scored.groupBy("neo_id").agg(
        count("*").alias("approaches"),
        count_if(col("risk_score") >= HIGH_RISK_THRESHOLD).alias("high_risk"),
        F.min(MISS_LUNAR).alias("closest_miss_lunar"),
        peak["risk_score"].alias("max_risk"),
        peak["record_id"].alias("peak_record_id"),
        peak[DAY].alias("peak_date"),
    )


def find_top_approaches(
    staged: DataFrame, weights: RiskWeights = DEFAULTS.weights
) -> DataFrame:
    """Return the closest and the highest-risk approach for each month and overall (period ``all``)."""
    monthly = (
        score(staged, weights)
        .groupBy(trunc(DAY, "month").alias("month"))
        .agg(
            F.min(struct(MISS_KM, DAY, "record_id", "neo_id")).alias("closest"),
            F.min(ranking_struct("neo_id")).alias("riskiest"),
        )
    )
    periods = monthly.rollup("month").agg(
        F.min("closest").alias("closest"), F.min("riskiest").alias("riskiest")
    )
    categories = {
        "closest": (MISS_KM, "closest_miss_km"),
        "riskiest": ("risk_score", "max_risk"),
    }
    top_approaches = periods.select(
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("period"),
        explode_records(
            {
                "title": lit(category),
                "record_id": col(f"{category}.record_id"),
                "neo_id": col(f"{category}.neo_id"),
                "value": col(f"{category}.{measure}"),
            }
            for category, (measure, _) in categories.items()
        ),
    )
    aggregates = []
    for category, (_, value_alias) in categories.items():
        top_record = F.max(
            when(
                col("title") == category, struct("record_id", "neo_id", "name", "value")
            )
        )
        aggregates += [
            top_record[field].alias(f"{category}_{field}")
            for field in ("record_id", "neo_id", "name")
        ]
        aggregates.append(top_record["value"].alias(value_alias))
    return star.look_up_names(top_approaches, staged).groupBy("period").agg(*aggregates)


def build_review_queue(scored: DataFrame) -> DataFrame:
    """Return the rows that trigger a physical rule, with ``place`` ranking them by descending risk, nulls last."""
    rank = coalesce(-col("risk_score"), lit(float("inf"))).alias("rank")
    flagged = scored.filter(fires_any_rule()).select(
        rank, *APPROACH_ORDER, "neo_id", rule_reasons(), "risk_score"
    )
    queue = number_rows(
        materialize(flagged, "review"), ["rank", *APPROACH_ORDER], "place"
    )
    return queue.select("place", "record_id", "neo_id", "rules", "risk_score")


def sweep_weights(
    staged: DataFrame, profiles: Mapping[int, RiskWeights], limit: int = RANKING_LENGTH
) -> DataFrame:
    """Rank approaches under each profile's weights. Profiles share scans because they all use the same factors."""
    if not profiles:
        return create_local_table(staged.sparkSession, [], _SWEEP_SCHEMA)
    factors = score(staged)
    score_exprs = {
        profile_id: weighted_score(weights) for profile_id, weights in profiles.items()
    }
    rankings = union_all(
        top_k_per_score(factors, dict(batch), limit, APPROACH_ORDER, ["neo_id"])
        for batch in batched(score_exprs.items(), _PROFILES_PER_PASS)
    )
    return rankings.selectExpr(
        "score_id AS profile_id", "place", "record_id", "neo_id", "score AS risk_score"
    )

"""Top-k selection for multiple scores over the same table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
)

from flyby.functions.literals import array_literal
from flyby.operators.frames import filter_without_pushdown

GROUPS_PER_RANK = 8


def top_k_per_score(
    df: DataFrame,
    scores: Mapping[int, Column],
    k: int,
    tiebreakers: Sequence[str],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` rows with the highest non-null values of each score. ``tiebreakers`` must form a unique key.

    The result has ``score_id``, ``score``, ``place``, the ``tiebreakers`` and ``keep_cols``. A first pass finds a lower
    bound that at least ``k`` rows meet, so only those rows are sorted. Ties may leave many candidates, but Spark
    applies the rank limit in each task before the shuffle.
    """
    score_cols = [f"_score_{index}" for index in range(len(scores))]
    scored_df = df.select(
        *tiebreakers,
        *keep_cols,
        *(score.alias(name) for name, score in zip(score_cols, scores.values())),
    )
    lower_bounds = _compute_top_k_lower_bounds(scored_df, score_cols, k, tiebreakers)
    candidate_scores = [
        when(col(name) >= bound, col(name))
        for name, bound in zip(score_cols, lower_bounds)
    ]
    candidates_df = (
        filter_without_pushdown(scored_df, coalesce(*candidate_scores).isNotNull())
        .select(
            *tiebreakers,
            *keep_cols,
            posexplode(array(*candidate_scores)).alias("_index", "score"),
        )
        .filter(col("score").isNotNull())
    )
    rank = row_number().over(
        Window.partitionBy("_index").orderBy(desc("score"), *tiebreakers)
    )
    score_id = array_literal(scores, "bigint")[col("_index")]
    ranked_df = candidates_df.withColumn("place", rank).filter(col("place") <= k)
    return ranked_df.select(
        score_id.alias("score_id"), "score", "place", *tiebreakers, *keep_cols
    )


def _compute_top_k_lower_bounds(
    scored_df: DataFrame, score_cols: Sequence[str], k: int, row_id: Sequence[str]
) -> list[float]:
    """Return a lower bound on the k-th highest value of each score.

    The maxima of disjoint buckets come from different rows, so at least k rows meet the k-th highest maximum.
    """
    bucket = pmod(F.hash(*row_id), lit(GROUPS_PER_RANK * k))
    maxima = (
        scored_df.groupBy(bucket)
        .agg(*(F.max(name).alias(name) for name in score_cols))
        .toArrow()
    )
    sorted_maxima = (
        sorted(maxima[name].drop_null().to_pylist(), reverse=True)
        for name in score_cols
    )
    return [
        values[k - 1] if len(values) >= k else float("-inf") for values in sorted_maxima
    ]

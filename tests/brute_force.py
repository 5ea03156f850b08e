"""Brute-force reference implementations of the statistics, written directly from their definitions."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np

from flyby.schemas import MISS_LUNAR, SIZE, SPEED


def extract_features(row: dict) -> list[float | None]:
    size = row[SIZE]
    distance = row[MISS_LUNAR] + 0.1
    speed = row[SPEED]
    log_features = [
        math.log10(value) if 0 < value < math.inf else None
        for value in (size, distance)
    ]
    return [*log_features, speed if math.isfinite(speed) else None]


def get_complete_feature_vectors(
    rows: list[dict], id_column: str = "record_id"
) -> dict[int, list[float]]:
    features_by_id = {
        row[id_column]: extract_features(row)
        for row in rows
        if row["neo_id"] is not None
    }
    return {
        row_id: features
        for row_id, features in features_by_id.items()
        if None not in features
    }


def correlation_p_value(r: float, n: int) -> float:
    """Return the two-sided p-value by integrating the null density of asin(r), which is proportional to cos^(n - 3)."""
    if n == 2:
        return 1.0
    if abs(r) == 1:
        return 0.0
    angles, step = np.linspace(math.asin(abs(r)), math.pi / 2, 2_000_001, retstep=True)
    log_density = (n - 3) * np.log(np.cos(angles))
    log_scale = math.lgamma((n - 1) / 2) - math.lgamma((n - 2) / 2) - math.lgamma(0.5)
    integrand = np.exp(log_density - log_density[0])
    area = (integrand[:-1:2] + 4 * integrand[1::2] + integrand[2::2]).sum() * step / 3
    return 2 * area * math.exp(log_density[0] + log_scale)


def point_biserial_correlation(
    flagged: list[float], unflagged: list[float]
) -> tuple[float | None, float | None]:
    values = flagged + unflagged
    if not flagged or not unflagged or len(set(values)) == 1:
        return None, None
    r = float(np.corrcoef([1] * len(flagged) + [0] * len(unflagged), values)[0, 1])
    return r, correlation_p_value(r, len(values))


def mann_whitney_u(
    flagged: list[float], unflagged: list[float]
) -> tuple[float | None, float | None]:
    n1, n2 = len(flagged), len(unflagged)
    if not n1 or not n2:
        return None, None
    unflagged_array = np.array(unflagged)
    u = float(
        sum(
            (value > unflagged_array).sum() + (value == unflagged_array).sum() / 2
            for value in flagged
        )
    )
    n = n1 + n2
    deviation = abs(u - n1 * n2 / 2)
    tie_counts = Counter(flagged + unflagged).values()
    if len(tie_counts) == 1:
        return u, 1.0
    if len(tie_counts) == n and min(n1, n2) <= 8:
        null_distribution = [
            sum(ranks) - n1 * (n1 - 1) / 2 for ranks in combinations(range(n), n1)
        ]
        return u, sum(
            abs(permuted_u - n1 * n2 / 2) >= deviation
            for permuted_u in null_distribution
        ) / len(null_distribution)
    variance = (
        n1 * n2 / 12 * (n + 1 - sum(t**3 - t for t in tie_counts) / (n * (n - 1)))
    )
    return u, min(1.0, math.erfc((deviation - 0.5) / math.sqrt(2 * variance)))


def average_path_length(n: int) -> float:
    return (
        0.0
        if n == 1
        else (
            1.0
            if n == 2
            else 2 * (math.log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
        )
    )


def compute_isolation_forest_scores(
    training_data: np.ndarray, points: np.ndarray, num_trees: int = 600
) -> np.ndarray:
    """Score ``points`` with an independent isolation forest fitted on ``training_data``."""
    rng = random.Random(99)
    sample_size = min(256, len(training_data))
    path_length_sums = np.zeros(len(points))

    def accumulate_path_lengths(
        sample: np.ndarray, indices: np.ndarray, depth: int
    ) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0)).tolist()
        if not splittable_features or 2**depth >= sample_size:
            path_length_sums[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        accumulate_path_lengths(
            sample[sample[:, feature] <= threshold],
            indices[points[indices, feature] <= threshold],
            depth + 1,
        )
        accumulate_path_lengths(
            sample[sample[:, feature] > threshold],
            indices[points[indices, feature] > threshold],
            depth + 1,
        )

    for _ in range(num_trees):
        accumulate_path_lengths(
            training_data[rng.sample(range(len(training_data)), sample_size)],
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_length_sums / num_trees / average_path_length(sample_size))

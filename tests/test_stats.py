import math
import random
import statistics

import numpy as np
import pytest

from flyby.operators.frames import create_local_table
from flyby.operators.logistic import ConvergenceError, fit_logistic
from flyby.schemas import HAZARD
from tests.brute_force import (
    point_biserial_correlation,
    extract_features,
    mann_whitney_u,
)
from tests.builders import staged

SAMPLES = {
    "untied and small": ([4.0, 5.0, 6.0], [1.0, 2.0, 3.0]),
    "eight against nine": (
        [0.5 + 2 * i for i in range(8)],
        [float(i) for i in range(9)],
    ),
    "nine against nine": (
        [0.5 + 2 * i for i in range(9)],
        [float(i) for i in range(9)],
    ),
    "two against many": ([3.5, 170.5], [float(i) for i in range(400)]),
    "one tie": ([1.0, 2.0, 3.0], [3.0, 4.0]),
    "balanced": ([1.0, 4.0], [2.0, 3.0]),
    "all equal": ([0.1] * 3, [0.1] * 4),
    "two levels": ([0.7] * 5, [0.1] * 3),
    "one each": ([1.0], [2.0]),
    "no flagged": ([], [1.0, 2.0]),
    "no others": ([1.0, 2.0], []),
}


def close(expected) -> list:
    return [
        None if value is None else pytest.approx(value, rel=1e-6, abs=1e-300)
        for value in expected
    ]


def split(rows: list[dict], get_value) -> tuple[list[float], list[float]]:
    """Split the non-null values into hazardous and non-hazardous groups."""
    pairs = [(row[HAZARD], get_value(row)) for row in rows]
    return tuple(
        [value for flag, value in pairs if flag is label and value is not None]
        for label in (True, False)
    )


def expected_size_statistics(rows: list[dict]) -> list:
    groups = split(rows, lambda row: extract_features(row)[0])
    medians = [10 ** statistics.median(group) if group else None for group in groups]
    return [
        *map(len, groups),
        *point_biserial_correlation(*groups),
        *mann_whitney_u(*groups),
        *medians,
    ]


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (case, flag, value)
        for case, groups in SAMPLES.items()
        for flag, values in zip((True, False), groups)
        for value in [*values, None]
    ]
    return create_local_table(spark, rows, "case string, flag boolean, value double")


@pytest.mark.parametrize("start", [None, [2.0, 4.0], [-9.0, 3.0], [900.0, -50.0]])
def test_fit_logistic_recovers_log_odds_for_binary_feature(spark, start):
    rows = [(True, 1.0)] * 999 + [(False, 1.0)] + [(True, -1.0)] + [(False, -1.0)] * 3
    high_logit = math.log(999)
    low_logit = math.log(1 / 3)
    coefficients = fit_logistic(
        create_local_table(spark, rows, "y boolean, x double"), "y", ["x"], start
    )
    assert coefficients == pytest.approx(
        [(high_logit + low_logit) / 2, (high_logit - low_logit) / 2], abs=1e-9
    )


@pytest.mark.parametrize(
    "row_at",
    [
        pytest.param(lambda x, z, random_label: (True, x, z), id="one class"),
        pytest.param(
            lambda x, z, random_label: (random_label, x, 0.0), id="constant feature"
        ),
        pytest.param(
            lambda x, z, random_label: (random_label, x, -x), id="redundant feature"
        ),
        pytest.param(lambda x, z, random_label: (x + z > 0, x, z), id="separable"),
        pytest.param(
            lambda x, z, random_label: (
                round(x) > 0 or round(x) == 0 and random_label,
                float(round(x)),
                z,
            ),
            id="touching",
        ),
    ],
)
def test_fit_logistic_returns_none_without_unique_optimum(spark, row_at):
    rng = random.Random(3)
    rows = [
        row_at(rng.gauss(0, 1), rng.gauss(0, 1), rng.random() < 0.5) for _ in range(80)
    ]
    assert (
        fit_logistic(
            create_local_table(spark, rows, "y boolean, x double, z double"),
            "y",
            ["x", "z"],
        )
        is None
    )


def test_fit_logistic_raises_when_not_converged_within_max_steps(spark):
    df = create_local_table(
        spark,
        [(True, 1.0)] * 9 + [(False, 1.0), (True, -1.0), (False, -1.0)],
        "y boolean, x double",
    )
    with pytest.raises(ConvergenceError):
        fit_logistic(df, "y", ["x"], max_steps=2)

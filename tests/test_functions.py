import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from flyby.functions.banding import bucketize, capped_bin
from flyby.functions.numeric import (
    finite_log10,
    midpoint,
    percent,
    round_half_away,
    round_half_even,
)
from flyby.functions.parsing import parse_iso_date, parse_number
from flyby.operators.frames import create_local_table


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each row of arguments."""

    def evaluate(column_func, dtypes: str, rows) -> list:
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(dtypes.split())
        )
        df = create_local_table(
            spark, (row if isinstance(row, tuple) else (row,) for row in rows), schema
        )
        return [
            value
            for (value,) in df.select(column_func(*map(col, df.columns))).collect()
        ]

    return evaluate


def test_parse_number_accepts_decimal_strings(apply):
    texts = [
        "1",
        "-2.5",
        "+3.",
        ".5",
        " 1.5e2 ",
        "1E-3",
        "007",
        "1.7976931348623157e308",
        "4.9e-324",
        "0." + "3" * 900,
    ]
    assert apply(parse_number, "string", texts) == list(map(float, texts))


def test_parse_number_returns_null_for_invalid_input(apply):
    texts = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "1,204.5",
        "12 km",
        "1d",
        "0x1p3",
        "1\n",
        "٣",
    ]
    assert apply(parse_number, "string", texts) == [None] * len(texts)


def test_parse_iso_date_accepts_only_valid_dates(apply):
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-13-01",
        "2024-3-1",
        " 2024-03-01",
        "2024-03-01\n",
        "2024",
        "0000-01-01",
    ]
    assert apply(parse_iso_date, "string", ["2024-02-29", *invalid_dates]) == [
        date(2024, 2, 29),
        *[None] * len(invalid_dates),
    ]


def test_midpoint_ignores_null_bounds(apply):
    bounds = [(1.0, 2.0), (None, 2.0), (1.0, None), (None, None), (1e308, 1e308)]
    assert apply(midpoint, "double double", bounds) == [1.5, 2.0, 1.0, None, 1e308]


def test_finite_log10_returns_null_for_non_finite_results(apply):
    assert apply(
        finite_log10, "double", [1000.0, 0.0, -1.0, math.inf, math.nan, None]
    ) == [3.0, *[None] * 5]


def test_rounding_modes_break_ties_correctly(apply):
    ties = [0.5, 1.5, 2.5, -2.5]
    assert apply(round_half_away, "double", ties) == [1, 2, 3, -3]
    assert apply(round_half_even, "double", ties) == [0, 2, 2, -2]


def test_round_half_even_matches_numpy(apply):
    values = np.arange(5_000) / 1000
    assert (
        apply(lambda x: round_half_even(x, 2), "double", values.tolist())
        == values.round(2).tolist()
    )


def test_percent_rounds_half_up(apply):
    fractions = [(23, 160), (29, 20_000), (1, 0)]
    assert apply(
        lambda count, total: percent(count, total, 2), "bigint bigint", fractions
    ) == [14.38, 0.15, None]


def test_buckets_and_bins_have_inclusive_lower_bounds(apply):
    sizes = [-1.0, 49.9, 50.0, 1000.0, math.inf, None]
    assert apply(lambda x: bucketize(x, [50, 1000], "abc"), "double", sizes) == [
        "a",
        "a",
        "b",
        "c",
        "c",
        None,
    ]
    assert apply(lambda x: capped_bin(x, 50, 1000), "double", sizes) == [
        -50,
        0,
        50,
        1000,
        1000,
        None,
    ]


@pytest.mark.parametrize(
    "cuts, labels", [([2, 1], "abc"), ([1, 1], "abc"), ([1, 2], "ab")]
)
def test_bucketize_requires_increasing_boundaries_and_matching_label_count(
    spark, cuts, labels
):
    with pytest.raises(ValueError):
        bucketize(col("x"), cuts, labels)

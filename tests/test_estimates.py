"""Check that approximate results are within their stated error bounds of the exact results."""

from datetime import timedelta

import numpy as np
import pytest

from flyby.queries import estimates
from flyby.queries.reporting import scatter_sample
from flyby.schemas import DAY, HAZARD, KEY_MEASURES, MISS_KM, SIZE
from flyby.settings import DEFAULTS
from tests.compare import read_rows


def group_rows_by_day(data_dir: str) -> dict:
    rows_by_day = {
        DEFAULTS.window.start + timedelta(offset): []
        for offset in range(DEFAULTS.window.days)
    }
    for row in read_rows(data_dir, "staged_approaches"):
        rows_by_day.get(row[DAY], []).append(row)
    return rows_by_day


def approx_distinct_object_count(rows: list[dict]):
    exact_count = len({row["neo_id"] for row in rows} - {None})
    return pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0


def test_daily_estimates_are_within_tolerance(spark, data_dir):
    rows_by_day = {
        day: rows for day, rows in group_rows_by_day(data_dir).items() if rows
    }
    actual = estimates.approx_daily_activity(spark, data_dir).collect()
    assert sorted(row.date for row in actual) == sorted(rows_by_day)
    for day, approach_count, object_count, median in actual:
        sizes = np.array([row[SIZE] for row in rows_by_day[day]])
        assert (approach_count, object_count) == (
            len(sizes),
            approx_distinct_object_count(rows_by_day[day]),
        )
        assert median in sizes
        assert (
            max((sizes < median).sum(), (sizes > median).sum()) <= 0.51 * len(sizes) + 1
        )


def test_rolling_object_counts_are_within_tolerance(spark, data_dir):
    rows_by_day = group_rows_by_day(data_dir)
    actual = sorted(estimates.approx_rolling_objects(spark, data_dir).collect())
    assert [row.date for row in actual] == list(rows_by_day)
    cumulative_rows = []
    for day, *counts in actual:
        window_rows = [
            row
            for offset in range(7)
            for row in rows_by_day.get(day - timedelta(offset), [])
        ]
        cumulative_rows += rows_by_day[day]
        assert counts == [
            len(window_rows),
            approx_distinct_object_count(window_rows),
            approx_distinct_object_count(cumulative_rows),
        ]


def test_measure_quantiles_are_within_tolerance(spark, data_dir):
    rows = read_rows(data_dir, "staged_approaches")
    actual = sorted(estimates.approx_measure_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (name, p) for name in sorted(KEY_MEASURES) for p in (1, 25, 50, 75, 98, 99)
    ]
    for name, percentile, n, estimate in actual:
        values = np.array([row[name] for row in rows if row[name] is not None])
        assert n == len(values)
        if n == 0:
            assert estimate is None
            continue
        assert estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_scatter_sample_is_representative_of_each_hazard_class(spark, data_dir):
    rows = read_rows(data_dir, "staged_approaches")
    eligible_rows = [
        row
        for row in rows
        if row["neo_id"] is not None and row[SIZE] > 0 and row[MISS_KM] > 0
    ]
    sample = scatter_sample(spark, data_dir).collect()
    for hazardous in (True, False):
        population = {
            row["record_id"]: row for row in eligible_rows if row[HAZARD] == hazardous
        }
        class_sample = [row for row in sample if row[HAZARD] == hazardous]
        assert (
            len(class_sample)
            == len({row.record_id for row in class_sample})
            == min(2_000, len(population))
        )
        assert all(
            row.weight == len(population) / len(class_sample) for row in class_sample
        )
        for name in (SIZE, MISS_KM, "record_id"):
            assert all(
                row[name] == population[row.record_id][name] for row in class_sample
            )
            population_values, sample_values = (
                np.sort([row[name] for row in group])
                for group in (population.values(), class_sample)
            )
            ecdfs = [
                np.searchsorted(group, population_values, "right") / max(len(group), 1)
                for group in (population_values, sample_values)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max(initial=0) <= 0.06

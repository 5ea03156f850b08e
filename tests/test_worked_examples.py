"""Report tests on small datasets whose expected results can be verified by hand."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from flyby.operators.isolation_forest import (
    expected_path_length,
    anomaly_score,
    fit_isolation_forest,
)
from flyby.queries import incremental, ingestion, quality, reporting
from tests.builders import write_dataset, make_payload, make_response, staged, update
from tests.compare import collect_sorted_rows


def test_new_max_size_rescales_scores_and_updates_ranking(spark, tmp_path):
    history = [
        staged(1, km=1.0, size=10.0),
        staged(2, km=2.0, size=100.0),
        staged(3, km=3.0, size=100.0),
    ]
    updates = [
        update(1, km=3.0, size=100_000.0),
        update(0, km=4.0, size=100.0),
        update(5, neo_id=None, size=1e9),
    ]
    data_dir = write_dataset(
        tmp_path, staged_approaches=history, approach_updates=updates
    )
    # Sizes span four orders of magnitude, each worth 10 of the 40 points for size.
    assert collect_sorted_rows(incremental.rescore_after_updates(spark, data_dir)) == [
        (1, "update", 1, "A", 40.0),
        (2, "staged", 2, "A", 10.0),
        (3, "update", 0, "A", 10.0),
        (4, "staged", 1, "A", 0.0),
    ]


def test_feed_gaps_reports_date_ranges_without_valid_response(spark, tmp_path):
    successful = [
        make_response(week, make_payload({}), week=week)
        for week in range(26)
        if week not in (1, 2, 25)
    ]
    failed = [
        make_response(30, "busy", week=1, status=503),
        make_response(31, "<html>", feed_id=2),
    ]
    assert collect_sorted_rows(
        ingestion.feed_gaps(
            spark, write_dataset(tmp_path, feed_responses=successful + failed)
        )
    ) == [
        (1, date(2024, 1, 8), date(2024, 1, 21), 14),
        (1, date(2024, 6, 24), date(2024, 6, 30), 7),
        (2, date(2024, 1, 1), date(2024, 6, 30), 182),
    ]


def test_unit_mismatches_reports_inconsistent_conversions(spark, tmp_path):
    valid_fields = {
        "km": 768_800.0,
        "lunar": 2.0,
        "miss_distance_au": 768_800 / 149_597_870.7,
        "kmh": 36_000.0,
    }
    valid_fields |= {
        "relative_velocity_kps": 10.0,
        "est_diameter_min_m": 50.0,
        "est_diameter_max_m": 150.0,
        "size": 100.0,
    }
    rows = [
        staged(1, **valid_fields),
        staged(2, **valid_fields | {"lunar": 3.0}),
        staged(3, **valid_fields | {"kmh": 72_000.0}),
    ]
    mismatches_df = quality.unit_mismatches(
        spark, write_dataset(tmp_path, staged_approaches=rows)
    )
    assert collect_sorted_rows(mismatches_df) == [
        (2, "miss_distance_lunar", 3.0, 2.0),
        (3, "relative_velocity_kps", 10.0, 20.0),
    ]


def test_volume_alerts_flag_spike_and_missing_day(spark, tmp_path):
    daily_counts = dict.fromkeys(range(182), 4) | {40: 13, 70: 12, 100: 0}
    days = [
        date(2024, 1, 1) + timedelta(offset)
        for offset, count in daily_counts.items()
        for _ in range(count)
    ]
    data_dir = write_dataset(
        tmp_path,
        staged_approaches=[
            staged(record_id, day=day) for record_id, day in enumerate(days)
        ],
    )
    alerts = collect_sorted_rows(reporting.volume_alerts(spark, data_dir))
    assert [row[:3] for row in alerts] == [
        (date(2024, 2, 10), 13, 4),
        (date(2024, 4, 10), 0, 4),
    ]


def test_freshness_deduplicates_redelivered_updates(spark, tmp_path):
    late_update = update(1, day=date(2024, 2, 20))
    rows = [
        late_update,
        late_update,
        update(2, day=date(2024, 3, 3)),
        update(3, hour=24, day=date(2024, 2, 24)),
    ]
    assert collect_sorted_rows(
        quality.delivery_freshness(
            spark, write_dataset(tmp_path, approach_updates=rows)
        )
    ) == [
        (date(2024, 3, 1), 2, 1, 4.0, 10, date(2024, 3, 3)),
        (date(2024, 3, 2), 1, 0, 7.0, 7, date(2024, 3, 3)),
    ]


def test_deep_forest_scores_match_reference_traversal(spark):
    feature_cols = list("abcde")
    df = spark.range(6_000).select(
        "id",
        *((xxhash64("id", lit(name)) / 2.0**63).alias(name) for name in feature_cols),
    )
    forest = fit_isolation_forest(
        df,
        feature_cols,
        row_id=["id"],
        row_count=6_000,
        trees=4,
        sample_size=4_096,
        seed=1,
    ).toArrow()
    nodes = {(node["tree_no"], node["node_no"]): node for node in forest.to_pylist()}

    def compute_path_length(row, tree_no: int) -> float:
        node = nodes[tree_no, 1]
        while node["feature"]:
            node = nodes[
                tree_no,
                2 * node["node_no"] + (row[node["feature"]] > node["threshold"]),
            ]
        return node["depth"] + expected_path_length(node["sample_rows"])

    scored_rows = (
        df.limit(300)
        .withColumn(
            "score", anomaly_score(forest, {name: col(name) for name in feature_cols})
        )
        .collect()
    )
    path_lengths = np.array(
        [
            [compute_path_length(row, tree_no) for tree_no in range(4)]
            for row in scored_rows
        ]
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        2 ** (-path_lengths.mean(axis=1) / expected_path_length(4_096))
    )

"""Tests for the physical plan properties that keep jobs efficient on large inputs."""

import contextlib
import io
import re

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from flyby.plans.warehouse import FACT, build_marts
from flyby.queries import (
    anomalies,
    ingestion,
    quality,
    reporting,
    risk,
    staging,
    warehouse,
)
from tests.builders import make_df, staged


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)

    def explain(query) -> str:
        result_df = query(spark, sample_dir)
        with contextlib.redirect_stdout(io.StringIO()) as output:
            result_df.explain()
        return output.getvalue()

    return explain


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (staging.parse_raw_fields, 0),
        (quality.contract_violations, 0),
        (risk.risk_bands, 0),
        (anomalies.standardize_features, 0),
        (staging.clean_approaches, 1),
        (warehouse.dim_object, 1),
        (warehouse.fact_approach, 1),
        (risk.review_queue, 1),
        (risk.risk_weight_sweep, 1),
        (reporting.scatter_sample, 1),
    ],
)
def test_row_level_queries_shuffle_at_most_once_and_avoid_single_partition(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert plan.count("Exchange") == shuffles
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    assert (
        "partial_min_by" in plan_of(staging.clean_approaches).partition("Exchange")[2]
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(risk.risk_weight_sweep).partition("Exchange")[2],
    )


@pytest.mark.parametrize("query", [warehouse.daily_activity])
def test_medians_avoid_aggregates_that_buffer_entire_groups(plan_of, query):
    assert not re.search(r"percentile|median\(|collect_", plan_of(query))


@pytest.mark.parametrize(
    "query", [staging.flatten_feed, staging.staging_summary, ingestion.feed_gaps]
)
def test_payload_is_parsed_with_feed_schema_once(plan_of, query):
    assert len(re.findall(r"StructField\(near_earth_objects", plan_of(query))) == 1


def test_filters_do_not_duplicate_parsing_expressions(plan_of):
    assert (
        plan_of(staging.clean_approaches).count("RLIKE")
        == plan_of(staging.parse_raw_fields).count("RLIKE")
        == 9
    )


def test_scans_prune_columns_and_push_down_date_filters(plan_of):
    plan = plan_of(warehouse.monthly_activity)
    assert (
        "struct<est_diameter_mean_m:double,is_potentially_hazardous:boolean,close_approach_date:date>"
        in plan
    )
    assert (
        "GreaterThanOrEqual(close_approach_date,2024-01-01), LessThan(close_approach_date,2024-07-01)"
        in plan
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.fixture
def hundred_approaches(spark) -> DataFrame:
    return make_df(
        spark,
        "staged_approaches",
        [staged(n, size=n + 1.0, hazard=n % 3 == 0) for n in range(100)],
    )


def test_build_marts_scans_fact_table_at_most_five_times(
    hundred_approaches, monkeypatch
):
    temp_warehouse = warehouse.create_temp_warehouse(hundred_approaches)
    (fact_df, rows_read), original_read = (
        with_read_counter(temp_warehouse.read(FACT).coalesce(1)),
        temp_warehouse.read,
    )
    monkeypatch.setattr(
        temp_warehouse,
        "read",
        lambda name: fact_df if name == FACT else original_read(name),
    )
    build_marts(temp_warehouse)
    assert 100 <= rows_read.value <= 500

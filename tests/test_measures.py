from datetime import date

import duckdb
import pytest

from flyby import DateWindow
from flyby.plans import anomalies, measures, risk
from flyby.plans.measures import MEASURES, ReportFilter
from flyby.plans.warehouse import FACT, MART_ANOMALIES, MART_RISK
from flyby.queries import reporting, reporting_sql
from flyby.queries.anomalies import anomaly_summary
from flyby.queries.common_sql import HAZARDOUS_COUNT, scored
from flyby.queries.warehouse import create_temp_warehouse
from flyby.sources import inputs
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

# Each case: (report filter, equivalent DuckDB predicate, moving-average date bounds, current and previous month).
CASES = {
    "everything": (
        ReportFilter(),
        "true",
        ("2024-06-24", "2024-06-30"),
        ("2024-06", "2024-05"),
    ),
    "large in March": (
        ReportFilter(DateWindow.month(2024, 3), "size_band >= '4'"),
        "est_diameter_mean_m >= 300",
        ("2024-03-25", "2024-03-31"),
        ("2024-03", "2024-02"),
    ),
    "risky on the first days": (
        ReportFilter(DateWindow(date(2024, 1, 2), date(2024, 1, 4)), "band_order > 1"),
        "risk_score >= 25",
        ("2024-01-01", "2024-01-03"),
        ("2024-01", None),
    ),
    "nothing": (
        ReportFilter(where="band_order = 7"),
        "false",
        ("2024-06-24", "2024-06-30"),
        ("2024-06", "2024-05"),
    ),
}


@pytest.fixture(scope="module")
def warehouse(spark, sample_dir):
    sample_warehouse = create_temp_warehouse(
        inputs.staged_approaches(spark, sample_dir)
    )
    risk.publish(sample_warehouse)
    anomalies.publish(sample_warehouse)
    return sample_warehouse


def expected_measures(
    connection, report_filter: ReportFilter, condition: str, week: tuple, months: tuple
) -> tuple:
    dates = report_filter.dates or DateWindow(date.min, date.max)
    month_count_sql = "(SELECT count(*) FROM matching WHERE strftime(close_approach_date, '%Y-%m') = '{}')".format
    previous_month_sql = month_count_sql(months[1]) if months[1] else "NULL"
    return connection.sql(
        f"""
        WITH matching AS (FROM fact LEFT JOIN risks USING (approach_id) WHERE {condition})
        SELECT count(*), count(DISTINCT neo_id), {HAZARDOUS_COUNT}, count(*) FILTER (is_sentry_object),
            100 * avg(is_potentially_hazardous::INT), (SELECT 100 * avg(is_potentially_hazardous::INT) FROM fact),
            100 * {HAZARDOUS_COUNT} / (SELECT {HAZARDOUS_COUNT} FROM fact),
            avg(est_diameter_mean_m), max(est_diameter_mean_m), min(miss_distance_km), min(miss_distance_lunar),
            avg(relative_velocity_kmh), max(relative_velocity_kmh),
            (SELECT count(*) FROM matching WHERE close_approach_date BETWEEN '{week[0]}' AND '{week[1]}')
                / (DATE '{week[1]}' - DATE '{week[0]}' + 1),
            {previous_month_sql}, 100 * ({month_count_sql(months[0])} / nullif({previous_month_sql}, 0) - 1),
            avg(risk_score), max(risk_score), count(*) FILTER (risk_score >= 50),
            first(name ORDER BY miss_distance_km, approach_id) FILTER (neo_id IS NOT NULL),
            first(name ORDER BY risk_score DESC, approach_id) FILTER (risk_score IS NOT NULL),
            count(is_anomaly), 100 * count(is_anomaly) / nullif(count(neo_id), 0)
        FROM matching LEFT JOIN flags USING (approach_id)
        WHERE close_approach_date >= '{dates.start}' AND close_approach_date < '{dates.end}'"""
    ).fetchall()[0]


def test_all_measures_match_duckdb_for_each_filter(warehouse):
    connection = duckdb.connect()
    connection.register("fact", warehouse.read(FACT).toArrow())
    connection.register(
        "risks",
        warehouse.read(MART_RISK).select("approach_id", "name", "risk_score").toArrow(),
    )
    connection.register(
        "flags",
        warehouse.read(MART_ANOMALIES).select("approach_id", "is_anomaly").toArrow(),
    )
    result_df = measures.evaluate_measures(
        warehouse, {name: case[0] for name, case in CASES.items()}
    )
    assert result_df.columns == ["report_filter", *MEASURES] and len(MEASURES) == 23
    assert_same_rows(
        result_df,
        [(name, *expected_measures(connection, *case)) for name, case in CASES.items()],
    )


def test_equivalent_month_filters_return_same_measures(warehouse):
    march = DateWindow.month(2024, 3)
    base_predicate = (
        "name IS NOT NULL AND (size_band LIKE '3%' OR band_order IN (2, 3))"
    )
    month_predicates = [
        "month = 3",
        "Month_Name = 'March' AND year = 2024",
        "NOT (month < 3 OR date_key > 20240331)",
        "close_approach_date BETWEEN '2024-03-01' AND DATE '2024-03-31'",
    ]
    filters = {
        predicate: ReportFilter(where=f"{predicate} AND {base_predicate}")
        for predicate in month_predicates
    }
    result_df = measures.evaluate_measures(
        warehouse, filters | {"dates": ReportFilter(march, base_predicate)}
    ).drop("report_filter")
    first_row = result_df.first()
    assert first_row.moving_avg_7d > 0 and first_row.previous_month_approaches > 0
    assert_same_rows(result_df, [first_row] * 5)


def test_trend_measures_are_null_for_filters_outside_calendar(warehouse):
    month_filters = {
        str(month): ReportFilter(DateWindow.month(*month))
        for month in [(2023, 12), (2024, 7), (2025, 12)]
    }
    result_df = measures.evaluate_measures(
        warehouse, month_filters | {"no day": ReportFilter(where="weekday = 7")}
    )
    assert (
        collect_sorted_rows(
            result_df,
            "moving_avg_7d",
            "previous_month_approaches",
            "month_over_month_pct",
        )
        == [(None,) * 3] * 4
    )


def test_fact_table_is_joined_to_each_mart_once(warehouse, monkeypatch, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    captured_dfs = []
    original_materialize = measures.materialize
    monkeypatch.setattr(
        measures,
        "materialize",
        lambda df, name: captured_dfs.append(df) or original_materialize(df, name),
    )
    result_df = measures.evaluate_measures(warehouse, measures.build_standard_filters())
    plans = (
        df._jdf.queryExecution().sparkPlan().toString()
        for df in [*captured_dfs, result_df]
    )
    assert [plan.count("SortMergeJoin") for plan in plans] == [2, 0]


def test_kpi_overview_and_measure_set_match_source_data(spark, data_dir):
    totals = run_sql(
        data_dir,
        f"""SELECT count(*), count(DISTINCT neo_id), 100 * avg(is_potentially_hazardous::INT), min(miss_distance_lunar),
            (SELECT count(*) FROM {scored()} WHERE risk_score >= 50)
        FROM staged_approaches""",
    ).fetchall()[0]
    expected = [(*totals, anomaly_summary(spark, data_dir).first().anomalies)]
    overview_df = reporting.kpi_overview(spark, data_dir)
    measure_set_df = reporting.report_measure_set(spark, data_dir)
    assert_same_rows(overview_df, expected)
    assert_same_rows(
        measure_set_df.filter("report_filter = 'all'").select(overview_df.columns),
        expected,
    )

    monthly_df = measure_set_df.filter("report_filter LIKE '2024-%'")
    trend_df = monthly_df.select(
        "approaches", "previous_month_approaches", "month_over_month_pct"
    )
    assert_same_rows(
        trend_df,
        [
            row[2:]
            for row in run_sql(data_dir, reporting_sql.MONTH_OVER_MONTH).fetchall()
        ],
    )
    assert len(collect_sorted_rows(measure_set_df, "report_filter")) == 1 + 6 + 2 + 5

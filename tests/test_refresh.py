"""Tests that the warehouse stays consistent, current and queryable across upserts, loads, refreshes and failures."""

from datetime import date

import pytest

from flyby.plans import charts, export, incremental, measures, refresh, risk, staging
from flyby.plans.warehouse import DIM_OBJECT, FACT, MART_DAILY, MART_RISK, Warehouse
from flyby.schemas import DAY, HAZARD, SIZE
from tests.builders import make_df, staged, update
from tests.compare import assert_same_rows, collect_sorted_rows, count_last_commit_rows
from tests.faults import fail_at_commit

FIRST, SECOND, THIRD, FOURTH = (date(2024, 1, day) for day in range(1, 5))
HISTORY = [
    staged(1, neo_id="A", size=900.0, hazard=True),
    staged(2, neo_id="A", at="dawn", day=SECOND, size=40.0),
    staged(3, neo_id="B", day=SECOND, km=5.0, size=300.0, hazard=True),
    staged(4, neo_id=None, day=THIRD),
]
UPDATES = [
    update(10, neo_id="A", day=FOURTH, size=20.0),
    update(11, neo_id="N", day=THIRD, size=2_000.0),
]


@pytest.fixture
def table(spark, tmp_path):
    staged_table = staging.open_staged_table(spark, str(tmp_path / "staged"))
    staged_table.replace(
        staging.with_source(
            make_df(spark, "staged_approaches", HISTORY), "staged", "record_id"
        )
    )
    return staged_table


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def updates(spark):
    return make_df(spark, "approach_updates", UPDATES)


def test_refresh_matches_full_rebuild_after_two_failed_commits(
    spark, table, warehouse, updates, tmp_path
):
    refresh.refresh(table, warehouse)
    unchanged_rows = collect_sorted_rows(
        warehouse.read(FACT).filter(f"{DAY} = '{SECOND}'")
    )
    incremental.upsert(table, updates)
    for name in (FACT, MART_RISK):
        with fail_at_commit(warehouse.table(name).path):
            refresh.refresh(table, warehouse)
    refresh.refresh(table, warehouse)

    assert (
        collect_sorted_rows(spark.sql(f"SELECT * FROM {FACT} WHERE {DAY} = '{SECOND}'"))
        == unchanged_rows
    )
    assert (
        count_last_commit_rows(warehouse.table(FACT)) == 3
        and len(set(collect_sorted_rows(warehouse.read(FACT), "approach_id"))) == 5
    )
    assert collect_sorted_rows(warehouse.read(MART_DAILY), "date", "approaches") == [
        (SECOND, 2),
        (THIRD, 2),
        (FOURTH, 1),
    ]
    assert collect_sorted_rows(
        warehouse.read(DIM_OBJECT).filter("neo_id = 'A'"), SIZE, HAZARD
    ) == [(40.0, False)]
    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "fresh"))
    refresh.refresh(table, rebuilt_warehouse)
    assert_same_rows(
        warehouse.control_totals(), rebuilt_warehouse.control_totals().collect()
    )

    versions = [warehouse.table(name).version() for name in warehouse.names()]
    refresh.refresh(table, warehouse)
    assert [
        warehouse.table(name).version() for name in warehouse.names()
    ] == versions and len(versions) == 11


def test_rescore_is_visible_to_charts_measures_exports_and_sql(
    spark, table, warehouse, updates, tmp_path
):
    refresh.refresh(table, warehouse)
    incremental.upsert(table, updates)
    refresh.rescore(table, warehouse)
    assert tuple(spark.table(MART_RISK).columns) == risk.RISK_COLUMNS
    assert [
        spark.table(name).count() for name in (staging.STAGED_VIEW, FACT, MART_RISK)
    ] == [5, 5, 4]
    charts.write_figures(warehouse, str(tmp_path / "figures"))
    assert spark.read.parquet(str(tmp_path / "figures" / "scatter_points")).count() == 4
    export.export_tables(warehouse, str(tmp_path / "export"))
    assert (
        spark.read.parquet(str(tmp_path / "export" / "parquet" / MART_RISK)).count()
        == 4
    )
    measures_df = measures.evaluate_measures(
        warehouse, {"all": measures.ReportFilter()}
    )
    assert collect_sorted_rows(
        measures_df, "approaches", "max_diameter_m", "max_risk"
    ) == [(5, 2_000.0, 40.0)]


def test_load_retry_is_idempotent_and_preserves_surrogate_keys(
    spark, table, warehouse, updates, tmp_path
):
    refresh.refresh_star_schema(table, warehouse)
    original_rows = collect_sorted_rows(warehouse.read(FACT))
    ledger = incremental.open_ledger_table(spark, str(tmp_path / "ledger"))
    for target in (warehouse.table(FACT), table):
        with fail_at_commit(target.path):
            incremental.load_new_approaches(table, warehouse, ledger, updates)
    for _ in range(2):
        incremental.load_new_approaches(table, warehouse, ledger, updates)
    assert (
        collect_sorted_rows(spark.table(FACT))[:-1] == original_rows
        and spark.table(staging.STAGED_VIEW).count() == 5
    )
    assert collect_sorted_rows(spark.table(DIM_OBJECT), "neo_id", "approach_count") == [
        (None, 1),
        ("A", 2),
        ("B", 1),
        ("N", 1),
    ]


def test_sql_date_filter_prunes_partitions(spark, table, warehouse, tmp_path):
    refresh.refresh_star_schema(table, warehouse)
    for file in tmp_path.rglob(f"{DAY}=*/*.parquet"):
        if file.parent.name != f"{DAY}={SECOND}":
            # Corrupt the file so that any attempt to read it fails.
            file.write_bytes(bytes(file.stat().st_size))
    for name in (staging.STAGED_VIEW, FACT):
        assert collect_sorted_rows(
            spark.sql(f"SELECT sum({SIZE}) FROM {name} WHERE {DAY} = '{SECOND}'")
        ) == [(340.0,)]

"""Warehouse tests on four close approaches, few enough to verify every table by hand."""

from datetime import date
from pathlib import Path

import pytest

from flyby import RiskWeights
from flyby.plans import charts, export, risk
from flyby.plans import warehouse as tables
from flyby.plans.warehouse import Warehouse, build_marts, build_star_schema
from flyby.sources.csv_extract import read_csv
from tests.builders import make_df, staged
from tests.compare import collect_sorted_rows
from tests.faults import fail_at_commit

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
APPROACHES = [
    staged(10, size=30.0, km=5e6, lunar=12.0, kmh=40_000.0),
    staged(
        11,
        neo_id="B",
        name='B, "the\nbig"',
        size=200.0,
        hazard=True,
        km=8e5,
        lunar=2.0,
        kmh=90_000.0,
    ),
    staged(
        12,
        neo_id="C",
        name="(C)",
        day=SECOND,
        size=1500.0,
        hazard=True,
        km=3e5,
        lunar=0.8,
        kmh=130_000.0,
    ),
    staged(13, name=None, day=SECOND, size=30.0, km=6e6, lunar=15.0, kmh=38_000.0),
]


@pytest.fixture(scope="module")
def approaches(spark):
    return make_df(spark, "staged_approaches", APPROACHES)


@pytest.fixture(scope="module")
def warehouse(spark, approaches, tmp_path_factory):
    """Build from unrelated rows, then rebuild, so every test also checks that a rebuild leaves no stale data."""
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for df in (
        make_df(
            spark, "staged_approaches", [staged(1, neo_id="gone", day=date(2024, 5, 5))]
        ),
        approaches,
    ):
        build_star_schema(df, wh)
        build_marts(wh)
        risk.publish(wh)
    return wh


def test_marts_contain_expected_aggregates(warehouse):
    assert collect_sorted_rows(warehouse.read(tables.MART_DAILY)) == [
        (FIRST, 20240101, 2, 2, 115.0, 115.0, 1, 50.0, 800_000, 90_000),
        (SECOND, 20240102, 2, 2, 765.0, 765.0, 1, 50.0, 300_000, 130_000),
    ]
    assert collect_sorted_rows(warehouse.read(tables.MART_SIZE_BANDS)) == [
        ("1. <50 m", 2, 0, 0.0, 13.5, 39_000),
        ("3. 140-300 m", 1, 1, 100.0, 2.0, 90_000),
        ("5. >1000 m", 1, 1, 100.0, 0.8, 130_000),
    ]
    assert collect_sorted_rows(warehouse.read(tables.MART_SIZE_BINS)) == [
        (0, 2, 0),
        (200, 1, 1),
        (1000, 1, 1),
    ]
    assert collect_sorted_rows(warehouse.read(tables.MART_MONTHLY)) == [
        (2024, 1, "January", 4, 2, 50.0, 440.0)
    ]


def test_risk_marts_use_names_from_object_dimension(warehouse):
    expected = [
        (1, 'B, "the\nbig"', 62.36),
        (2, "(A)", 3.08),
        (3, "(C)", 100.0),
        (4, "(A)", 0.0),
    ]
    for name in (tables.MART_RISK, tables.MART_RANKING):
        assert tuple(warehouse.read(name).columns) == risk.RISK_COLUMNS
        assert (
            collect_sorted_rows(
                warehouse.read(name), "approach_id", "name", "risk_score"
            )
            == expected
        )


def test_risk_weights_and_band_thresholds_are_configurable(approaches):
    scored_df = risk.with_bands(
        risk.score(approaches, RiskWeights(0, 0, 0, 2)), cuts=[200]
    )
    bands = set(collect_sorted_rows(scored_df, "risk_score", "band_order", "risk_band"))
    assert bands == {(0, 1, "Under 200"), (200, 2, "200 and over")}


def test_zero_size_gets_null_score_without_affecting_other_rows(spark):
    df = make_df(
        spark,
        "staged_approaches",
        [*APPROACHES, staged(14, size=0.0), staged(15, neo_id=None, size=1e9)],
    )
    assert collect_sorted_rows(risk.score(df), "risk_score") == [
        (None,),
        (0.0,),
        (3.08,),
        (62.36,),
        (100.0,),
    ]


def test_registered_tables_are_queryable_in_new_session(spark, warehouse):
    session = spark.newSession()
    Warehouse(session, warehouse.folder).register()
    query = "SELECT weekday_name, count(*) FROM fact_close_approach JOIN dim_date USING (date_key) GROUP BY 1"
    assert collect_sorted_rows(session.sql(query)) == [("Monday", 2), ("Tuesday", 2)]


def test_figures_include_scatter_points_and_leaderboard(
    spark, warehouse, approaches, tmp_path
):
    charts.write_figures(warehouse, str(tmp_path))
    leaderboard_df, scatter_df = (
        charts.read_figure(spark, str(tmp_path), name)
        for name in ("risk_leaderboard", "scatter_points")
    )
    assert collect_sorted_rows(leaderboard_df) == collect_sorted_rows(
        risk.build_leaderboard(approaches)
    )
    assert collect_sorted_rows(scatter_df)[2:] == [
        (12, "(C)", 1500.0, 3e5, 130_000.0, 100.0, "Potentially hazardous"),
        (13, "(A)", 30.0, 6e6, 38_000.0, 0.0, "Not hazardous"),
    ]


def test_export_round_trips_and_overwrites_previous_export(spark, warehouse, tmp_path):
    with fail_at_commit(warehouse.table("unfinished").path):
        warehouse.replace("unfinished", spark.range(1))
    old_warehouse = Warehouse(spark.newSession(), str(tmp_path / "earlier"))
    for name in (tables.MART_RISK, "retired"):
        old_warehouse.replace(name, old_warehouse.spark.range(2))
    export.export_tables(old_warehouse, str(tmp_path))
    path = export.export_tables(warehouse, str(tmp_path), csv_row_limit=3)["path"]
    with fail_at_commit(str(tmp_path)):
        export.export_tables(warehouse, str(tmp_path), csv_row_limit=0)
    assert path == str(tmp_path) and not Path(path, "parquet", "retired").exists()

    manifest = export.read_manifest(spark, str(tmp_path)).collect()
    assert [entry.table_name for entry in manifest] == sorted(
        warehouse.names()
    ) and len(manifest) == 9
    for name, row_count, column_names, formats in manifest:
        table_df = warehouse.read(name)
        rows = collect_sorted_rows(table_df)
        assert (row_count, column_names) == (len(rows), table_df.columns)
        assert collect_sorted_rows(spark.read.parquet(f"{path}/parquet/{name}")) == rows
        if len(rows) <= 3:
            assert formats == ["parquet", "csv"]
            assert (
                collect_sorted_rows(
                    read_csv(spark, f"{path}/csv/{name}", table_df.schema)
                )
                == rows
            )
        else:
            assert formats == ["parquet"] and not Path(path, "csv", name).exists()

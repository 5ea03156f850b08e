"""Tests that a refresh processes only changed data and scores rows without traversing every tree."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from flyby.operators import isolation_forest
from flyby.plans import incremental, refresh, staging, star
from flyby.plans.warehouse import DIM_OBJECT, Warehouse
from flyby.schemas import SIZE
from flyby.settings import DateWindow, Settings
from tests.builders import make_df, raw, staged, update
from tests.compare import collect_sorted_rows

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def table(spark, tmp_path):
    rows = [
        staged(n, neo_id=key, day=NEW_YEAR, size=90.0)
        for n, key in enumerate([None, *"ABCDEF"])
    ]
    staged_table = staging.open_staged_table(spark, f"{tmp_path}/staged")
    staged_table.replace(
        staging.with_source(
            make_df(spark, "staged_approaches", rows), "staged", "record_id"
        )
    )
    return staged_table


@pytest.fixture
def warehouse(spark, table, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    refresh.refresh_star_schema(table, wh)
    return wh


@pytest.fixture
def updates(spark):
    return make_df(
        spark,
        "approach_updates",
        [update(n, neo_id=key, size=5.0) for n, key in enumerate([None, "A"])],
    )


def test_upsert_and_refresh_process_only_changed_objects(
    table, warehouse, updates, monkeypatch
):
    processed_ids = []

    def spy(func):
        return lambda df, *args, **kwargs: processed_ids.append(
            collect_sorted_rows(df, "neo_id")
        ) or func(df, *args, **kwargs)

    monkeypatch.setattr(incremental, "salted_join", spy(incremental.salted_join))
    monkeypatch.setattr(star, "object_dimension", spy(star.object_dimension))
    incremental.upsert(table, updates)
    refresh.refresh_star_schema(table, warehouse)
    assert processed_ids == [[(None,), ("A",)]] * 2
    sizes = collect_sorted_rows(warehouse.read(DIM_OBJECT), "neo_id", SIZE)
    assert sizes == [(None, 5.0), ("A", 5.0), *((key, 90.0) for key in "BCDEF")]


def test_refresh_drops_dimension_rows_removed_by_backfill_between_upserts(
    spark, table, warehouse, updates
):
    raw_df = make_df(spark, "raw_approaches", [raw(1, neo_id="B")])
    incremental.upsert(table, updates)
    incremental.backfill(table, raw_df, Settings(DateWindow.month(2024, 1)))
    incremental.upsert(table, updates)
    refresh.refresh_star_schema(table, warehouse)
    assert collect_sorted_rows(
        warehouse.read(DIM_OBJECT), "neo_id", "approach_count"
    ) == [(None, 1), ("A", 1), ("B", 1)]


def test_grid_lookup_scores_match_tree_traversal(spark, monkeypatch):
    points_df = spark.range(0, 500, numPartitions=1).selectExpr(
        "id", "sin(id) AS x", "CAST(id % 7 AS double) AS y"
    )
    nodes_df = isolation_forest.fit_isolation_forest(
        points_df,
        ["x", "y"],
        row_id=["id"],
        row_count=500,
        trees=30,
        sample_size=64,
        seed=1,
    )
    boundary_df = nodes_df.selectExpr(
        "-(tree_no * 1000L + node_no)", "threshold", "threshold"
    )
    df = points_df.union(boundary_df)
    forest = nodes_df.toArrow()

    def compute_scores() -> list[tuple]:
        return collect_sorted_rows(
            df.select(
                "id",
                isolation_forest.anomaly_score(
                    forest, {name: col(name) for name in "xy"}
                ),
            )
        )

    with monkeypatch.context() as patch:
        patch.setattr(isolation_forest, "_FlatTree", None)
        grid_scores = compute_scores()
    monkeypatch.setattr(isolation_forest, "MAX_GRID_CELLS", 0)
    monkeypatch.setattr(isolation_forest, "_GridTree", None)
    assert compute_scores() == grid_scores

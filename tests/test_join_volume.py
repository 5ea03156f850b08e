"""Tests that join inputs are pruned to the required rows and columns."""

from flyby.operators import joins
from flyby.plans import risk, star
from flyby.queries.warehouse import create_temp_warehouse
from tests.builders import make_df, staged
from tests.compare import collect_sorted_rows


def test_key_prefilter_prunes_most_rows_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 10)
    target_df = spark.range(10_000).selectExpr(
        "id", "CAST(nullif(id, 0) AS string) AS key"
    )
    candidate_rows, pruned_rows = map(
        collect_sorted_rows,
        joins.split_by_candidate_keys(
            target_df, target_df.filter("id < 1000"), ["key"]
        ),
    )
    assert [row_id for row_id, _ in candidate_rows[:1_000]] == list(
        range(1_000)
    ) and len(candidate_rows) < 1_100
    assert sorted(candidate_rows + pruned_rows) == collect_sorted_rows(target_df)


def test_name_join_input_excludes_score_columns(spark, monkeypatch):
    warehouse = create_temp_warehouse(
        make_df(
            spark, "staged_approaches", [staged(1, size=10.0), staged(2, size=20.0)]
        )
    )
    input_columns = []
    original_with_names = star.with_names
    monkeypatch.setattr(
        star,
        "with_names",
        lambda df, names_df: input_columns.extend(df.columns)
        or original_with_names(df, names_df),
    )
    assert risk.publish(warehouse) == {"scored": 2, "max_risk": 40.0}
    assert input_columns and not {*risk.FACTORS, "risk_score"}.intersection(
        input_columns
    )

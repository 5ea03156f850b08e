import json
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, lit

from flyby.plans import quality
from flyby.schemas import DAY, HAZARD, MAGNITUDE, SIZE, SPEED
from tests.builders import make_df, staged


@pytest.fixture
def sound(spark):
    return make_df(
        spark,
        "staged_approaches",
        [staged(1, magnitude=None, hazard=True), staged(2, name=""), staged(3)],
    )


def write_and_read_report(approaches_df, output_dir) -> dict:
    [path] = Path(quality.write_report(approaches_df, str(output_dir))["path"]).glob(
        "*.json"
    )
    return json.loads(path.read_text())


def test_valid_table_passes_and_is_profiled(sound, tmp_path):
    report = write_and_read_report(sound, tmp_path)
    assert (
        report.items()
        >= {
            "status": "pass",
            "row_count": 3,
            "distinct_neos": 1,
            "hazardous_share": 0.3333,
        }.items()
    )
    expected_profile = {
        "column_name": MAGNITUDE,
        "null_count": 1,
        "null_rate": 0.3333,
        "min_value": 22.0,
        "max_value": 22.0,
    }
    assert expected_profile in report["measures"]


def test_report_counts_all_failures_and_overwrites_previous_report(
    spark, sound, tmp_path
):
    quality.write_report(sound, str(tmp_path))
    invalid_rows = [
        *(staged(n, size=-1.0) for n in range(5)),
        staged(5, neo_id=None, low=None, kmh=0.0, magnitude=41.0),
    ]
    expected_failures = {
        "not_nullable": 2,
        "greater_than(0)": 6,
        "greater_than_or_equal_to(0)": 0,
        "in_range(5, 40)": 1,
    }
    summary = quality.write_report(
        make_df(spark, "staged_approaches", invalid_rows), str(tmp_path)
    )
    assert (summary["status"], summary["row_count"], summary["failures"]) == (
        "fail",
        6,
        expected_failures,
    )
    assert [
        report.status for report in quality.read_report(spark, str(tmp_path)).collect()
    ] == ["fail"]


def test_castable_types_pass(sound, tmp_path):
    castable_df = sound.withColumns(
        {SIZE: col(SIZE).cast("int"), SPEED: lit(" 5e4"), DAY: lit("2024-01-01")}
    )
    assert write_and_read_report(castable_df, tmp_path)["status"] == "pass"


def test_missing_and_uncastable_columns_fail_without_raising(sound, tmp_path):
    invalid_df = sound.drop("neo_id").withColumns(
        {SIZE: lit("big"), HAZARD: array(), SPEED: lit(math.nan)}
    )
    report = write_and_read_report(invalid_df, tmp_path)
    failed_columns = {
        c["column_name"]: (c["present"], c["type_failures"])
        for c in report["columns"]
        if not c["passed"]
    }
    assert report["status"] == "fail"
    assert failed_columns == {
        "neo_id": (False, None),
        SIZE: (True, 3),
        HAZARD: (True, 3),
        SPEED: (True, 3),
    }

"""Helpers for comparing results regardless of row order."""

import math
from itertools import chain
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flyby.sources.table import VersionedTable


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error cannot change the order."""
    rows = list(rows)
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[index] is not None, row[index]) for index in column_order]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual_df: DataFrame, expected) -> None:
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        fields = zip(actual_df.columns, actual_row, expected_row, strict=True)
        differences = {
            name: (value, expected_value)
            for name, value, expected_value in fields
            if not _values_match(value, expected_value)
        }
        assert (
            not differences
        ), f"(actual, expected) differ in {differences} for the row {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over views of the input tables."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(query)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())


def count_last_commit_rows(table: VersionedTable) -> int:
    """Count the rows in the files written by the table's latest commit."""
    version = table.version()
    commit_dirs = (
        directory
        for directory in chain(*version.folders.values())
        if f"={version.number:08d}-" in directory
    )
    files = (
        file
        for directory in commit_dirs
        for file in Path(table.path, directory).glob("*.parquet")
    )
    return sum(pq.read_metadata(file).num_rows for file in files)

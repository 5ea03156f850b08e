import itertools
import math
import os
from datetime import date
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flyby.operators.frames import create_local_table
from flyby.sources.csv_extract import read_csv, write_csv
from flyby.sources.editions import overwrite_on_success
from flyby.sources.files import CommitLog, exists
from flyby.sources.scratch import (
    CHECKPOINT_CONF_KEY,
    temporarily_materialize,
    create_temp_dir,
)
from flyby.sources.table import VersionedTable
from tests.compare import collect_sorted_rows, count_last_commit_rows
from tests.faults import fail_at_commit

SCHEMA = "key string, value int"
ROWS = [(None, 0), ("", 1), ("a", 2), ("a", 3), ("b/c=%d", 4)]


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "table"), "key")
    versioned_table.replace(create_local_table(spark, ROWS, SCHEMA), origin="first")
    return versioned_table


def test_table_round_trips_rows_and_commit_metadata(spark, table):
    reopened = VersionedTable(spark, table.path, "key")
    assert collect_sorted_rows(reopened.read()) == ROWS
    assert (reopened.version().number, reopened.version().notes) == (
        1,
        {"origin": "first"},
    )


@pytest.mark.parametrize("key", [None, "", "a", "b/c=%d"])
def test_single_partition_can_be_read_and_truncated(spark, table, key):
    partitions = table.partitions_of(create_local_table(spark, [(key, 0)], SCHEMA))
    assert collect_sorted_rows(table.read(partitions)) == [
        row for row in ROWS if row[0] == key
    ]
    table.swap(partitions, create_local_table(spark, [], SCHEMA))
    assert collect_sorted_rows(table.read()) == [row for row in ROWS if row[0] != key]


def test_partition_overwrite_can_read_its_target_and_preserves_other_files(table):
    snapshot_df = table.read()
    other_files = set(snapshot_df.inputFiles()) - set(table.read({"a"}).inputFiles())
    table.swap({"a"}, table.read({"a"}).withColumn("value", col("value") * 10))
    assert collect_sorted_rows(table.read({"a"})) == [("a", 20), ("a", 30)]
    assert other_files < set(table.read().inputFiles())
    assert collect_sorted_rows(snapshot_df) == ROWS
    assert [os.path.basename(directory) for directory in table.unused_folders()] == [
        "part0=a"
    ]


def test_append_keeps_existing_rows_and_replace_drops_them(spark, table):
    table.append(create_local_table(spark, [("a", 9)], SCHEMA))
    assert table.read().count() == len(ROWS) + 1
    assert table.unused_folders() == []
    table.replace(create_local_table(spark, [("z", 9)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("z", 9)]
    assert len(table.unused_folders()) == 2


def test_repeated_appends_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("flyby.sources.table.MAX_FOLDERS", 2)
    for value in (7, 8, 9):
        table.append(create_local_table(spark, [("a", value)], SCHEMA))
        assert len(table.version().folders["a"]) <= 2
    assert collect_sorted_rows(table.read({"a"}), "value") == [
        (2,),
        (3,),
        (7,),
        (8,),
        (9,),
    ]


def test_compaction_skips_large_directories_and_merges_partial_aggregates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flyby.sources.table.MAX_FOLDERS", 2)
    totals = VersionedTable(
        spark,
        str(tmp_path),
        combine=lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    totals.replace(spark.range(5_000).selectExpr("id", "1L AS n"))
    large_files = set(totals.read().inputFiles())
    for _ in range(3):
        totals.append(spark.range(1).selectExpr("id", "1L AS n"))
    assert (
        large_files < set(totals.read().inputFiles())
        and count_last_commit_rows(totals) == 1
    )
    assert collect_sorted_rows(totals.read().filter("id < 2")) == [(0, 4), (1, 1)]


def test_overwrite_on_success_does_not_move_unmanaged_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("someone else's")
    with pytest.raises(FileExistsError, match="numbers"), overwrite_on_success(
        spark, str(tmp_path)
    ) as staging_dir:
        spark.range(3).write.parquet(f"{staging_dir}/numbers")
    assert os.listdir(tmp_path / "numbers") == ["notes.txt"]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            table.read().withColumn(
                "value", expr("if(value < 4, 1, raise_error('bad row'))")
            )
        )
    with fail_at_commit(table.path):
        table.replace(create_local_table(spark, [("z", 9)], SCHEMA))
    assert collect_sorted_rows(table.read()) == ROWS


def test_table_does_not_exist_until_first_commit(spark, tmp_path):
    uncommitted_table = VersionedTable(spark, str(tmp_path))
    with fail_at_commit(uncommitted_table.path):
        uncommitted_table.replace(spark.range(3))
    assert not uncommitted_table.exists()
    with pytest.raises(FileNotFoundError):
        uncommitted_table.read()


def test_partition_overwrite_rejects_mismatched_partitioning(spark, table):
    with pytest.raises(ValueError, match="partitioned by"):
        VersionedTable(spark, table.path, "value").swap({"2"}, table.read())


def test_commit_log_finds_latest_entry_and_rejects_conflicting_write(spark, tmp_path):
    for number in range(1, 12):
        assert CommitLog(spark, str(tmp_path)).last_number() == number - 1
        CommitLog(spark, str(tmp_path)).write(number, {"text": f"é{number}"})
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(tmp_path)).write(11, {})
    assert CommitLog(spark, str(tmp_path)).read(11) == {"text": "é11"}


def test_temp_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_temp_dir(spark, "test")
    second_dir = create_temp_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir
    assert os.path.dirname(first_dir) == checkpoint_dir.rstrip("/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head.example:7077", "local-cluster[2,1,1024]"]
)
def test_temp_dir_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONF_KEY):
        create_temp_dir(session, "test")


def test_temporarily_materialize_deletes_files_on_exit(spark):
    with temporarily_materialize(spark.range(5), "test") as materialized_df:
        files = materialized_df.inputFiles()
        assert materialized_df.count() == 5
    assert files and not any(exists(spark, path) for path in files)


def test_csv_round_trips_arbitrary_strings(spark, tmp_path):
    symbols = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\0",
        "#",
        "0",
        "\N{COMET}",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        None,
        "null",
        "\\N",
        "x" * 3_000_000,
        *sorted({"".join(s) for s in itertools.product(symbols, repeat=3)}),
    ]
    original_df = create_local_table(
        spark,
        ((text, n, text) for n, text in enumerate(texts)),
        "first string, n int, last string",
    )
    write_csv(original_df, str(tmp_path / "extract"))
    assert set(
        collect_sorted_rows(
            read_csv(spark, str(tmp_path / "extract"), original_df.schema)
        )
    ) == set(collect_sorted_rows(original_df))


def test_csv_round_trips_doubles_booleans_and_dates(spark, tmp_path):
    numbers = [
        None,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -math.inf,
        math.inf,
        2e23,
    ]
    flags = [None, True, False]
    days = [
        date(2024, 2, 29),
        None,
        date(1, 1, 1),
        date(1582, 10, 10),
        date(9999, 12, 31),
    ]
    rows = zip(numbers, itertools.cycle(flags), itertools.cycle(days))
    original_df = create_local_table(spark, rows, "x double, flag boolean, day date")
    write_csv(original_df, str(tmp_path / "extract"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "extract"), original_df.schema)
    ) == collect_sorted_rows(original_df)


def test_csv_is_readable_by_duckdb(spark, tmp_path):
    rows = [
        (1, 'a "b", c'),
        (2, "two\nlines"),
        (3, "back\\slash"),
        (4, ""),
        (5, None),
        (6, " padded "),
    ]
    write_csv(
        create_local_table(spark, rows, "n int, text string").coalesce(1),
        str(tmp_path / "extract"),
    )
    relation = duckdb.read_csv(
        str(tmp_path / "extract" / "*.csv"), header=True, allow_quoted_nulls=False
    )
    assert (relation.columns, relation.fetchall()) == (["n", "text"], rows)

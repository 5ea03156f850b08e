import random
from datetime import date
from itertools import groupby

import pytest

from flyby import DateWindow, Settings
from flyby.operators import joins, ranges
from flyby.plans import consistency, incremental, refresh, staging, star
from flyby.plans.warehouse import DIM_OBJECT, Warehouse
from flyby.schemas import APPROACH_KEY, DAY, SIZE
from flyby.sources import inputs
from flyby.sources.table import VersionedTable
from tests.builders import make_df, raw, staged, update
from tests.compare import collect_sorted_rows, count_last_commit_rows
from tests.faults import fail_at_commit

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
LATE_MARCH = date(2024, 3, 31)
HISTORY = [
    staged(1, neo_id="A"),
    staged(2, neo_id=None, at=None, day=FEBRUARY),
    staged(3, neo_id=None, at=None, day=MARCH),
    staged(4, neo_id="C", day=LATE_MARCH),
]


@pytest.fixture
def history(spark):
    return make_df(spark, "staged_approaches", HISTORY)


@pytest.fixture
def table(spark, history, tmp_path):
    staged_table = staging.open_staged_table(spark, str(tmp_path / "staged"))
    staged_table.replace(staging.with_source(history, "staged", "record_id"))
    return staged_table


@pytest.fixture
def updates(spark):
    return lambda *rows: make_df(spark, "approach_updates", rows)


def collect_source_ids(table) -> list[int]:
    return [
        source_id for (source_id,) in collect_sorted_rows(table.read(), "source_id")
    ]


def get_partition_files(table, month: date) -> set[str]:
    return set(table.read({str(month)}).inputFiles())


@pytest.mark.parametrize("large", [False, True])
def test_upsert_replaces_all_duplicates_across_partitions(
    table, updates, monkeypatch, configure, large
):
    if large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    january_files = get_partition_files(table, JANUARY)
    incremental.upsert(table, updates(update(10, neo_id=None, at=None, name=None)))
    assert collect_sorted_rows(table.read(), "source_id", "name", DAY) == [
        (1, "(A)", JANUARY),
        (4, "(A)", LATE_MARCH),
        (10, None, JANUARY),
    ]
    assert january_files < get_partition_files(table, JANUARY)


def test_upsert_ignores_stale_and_duplicate_updates(table, updates):
    latest_update = update(10, hour=5)
    incremental.upsert(table, updates(latest_update, latest_update, update(9, hour=5)))
    version = table.version()
    incremental.upsert(table, updates(update(99, hour=4), update(8, hour=5)))
    incremental.upsert(table, updates(latest_update))
    assert (collect_source_ids(table), table.version()) == ([2, 3, 4, 10], version)


def test_failed_upsert_leaves_table_unchanged_and_retry_succeeds(table, updates):
    updates_df = updates(update(10), update(11, neo_id="new"))
    with fail_at_commit(table.path):
        incremental.upsert(table, updates_df)
    assert collect_source_ids(table) == [1, 2, 3, 4]
    incremental.upsert(table, updates_df)
    assert collect_source_ids(table) == [2, 3, 4, 10, 11]


def test_backfill_rewrites_only_target_month(spark, table):
    other_month_files = get_partition_files(table, JANUARY) | get_partition_files(
        table, FEBRUARY
    )
    raw_df = make_df(
        spark, "raw_approaches", [raw(20, day="2024-02-29"), raw(21, day="2024-03-15")]
    )
    for _ in range(2):
        incremental.backfill(table, raw_df, Settings(DateWindow.month(2024, 3)))
        assert collect_source_ids(table) == [1, 2, 21]
    assert other_month_files < set(table.read().inputFiles())


@pytest.mark.parametrize(
    "end, left", [(date(2024, 4, 1), [1, 2]), (LATE_MARCH, [1, 2, 4])]
)
def test_backfill_with_empty_input_clears_date_window(spark, table, end, left):
    incremental.backfill(
        table, make_df(spark, "raw_approaches", []), Settings(DateWindow(MARCH, end))
    )
    assert collect_source_ids(table) == left


def test_daily_mart_refreshes_only_changed_days(spark, table, updates, tmp_path):
    mart = VersionedTable(spark, str(tmp_path / "mart"))
    assert refresh.refresh_daily_mart(table, mart) is None
    incremental.upsert(table, updates(update(10, neo_id="C", day=MARCH, size=300.0)))
    incremental.upsert(table, updates(update(11, neo_id="A", size=7.0)))
    with fail_at_commit(mart.path):
        refresh.refresh_daily_mart(table, mart)
    assert refresh.refresh_daily_mart(table, mart) == [JANUARY, MARCH, LATE_MARCH]
    assert refresh.refresh_daily_mart(table, mart) == []
    expected = [(JANUARY, 1, 7.0), (FEBRUARY, 1, 100.0), (MARCH, 2, 200.0)]
    assert (
        collect_sorted_rows(mart.read(), "date", "approaches", "median_diameter_m")
        == expected
    )


def test_daily_mart_is_rebuilt_after_restaging_or_window_change(spark, table, tmp_path):
    mart = VersionedTable(spark, str(tmp_path / "mart"))
    refresh.refresh_daily_mart(table, mart)
    table.replace(table.read().filter("source_id > 2"))
    assert refresh.refresh_daily_mart(table, mart) is None
    assert (
        refresh.refresh_daily_mart(table, mart, DateWindow(JANUARY, LATE_MARCH)) is None
    )
    assert collect_sorted_rows(mart.read(), "date") == [(MARCH,)]


@pytest.mark.parametrize("committed", [False, True])
def test_append_new_facts_is_idempotent_and_preserves_existing_rows(
    spark, history, updates, tmp_path, committed
):
    fact = VersionedTable(spark, str(tmp_path / "fact"))
    fact.replace(star.fact(history))
    original_rows = collect_sorted_rows(fact.read())
    updates_df = updates(
        update(7), update(9, neo_id="N", size=9.0), update(8, neo_id="N", size=8.0)
    )
    with fail_at_commit(fact.path, after=committed):
        incremental.append_new_facts(fact, updates_df)
    incremental.append_new_facts(fact, updates_df)
    assert incremental.append_new_facts(fact, updates_df).isEmpty()
    assert collect_sorted_rows(fact.read())[:4] == original_rows
    assert collect_sorted_rows(fact.read(), "approach_id", "neo_id", SIZE)[4:] == [
        (5, "N", 8.0)
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_dimension_merge_does_not_double_count_approaches(
    spark, history, updates, tmp_path, committed
):
    dimension = Warehouse(spark, str(tmp_path / "warehouse")).table(DIM_OBJECT)
    ledger = incremental.open_ledger_table(spark, str(tmp_path / "ledger"))
    dimension.replace(star.object_dimension(history))
    first_batch = [update(1), update(2, at="dawn", size=500.0), update(3, neo_id="N")]
    with fail_at_commit(dimension.path, after=committed):
        incremental.merge_new_objects(dimension, ledger, history, updates(*first_batch))
    incremental.merge_new_objects(dimension, ledger, history, updates(*first_batch))
    incremental.merge_new_objects(
        dimension, ledger, history, updates(*first_batch, update(4, neo_id=None))
    )
    assert collect_sorted_rows(
        incremental.classify_object_changes(dimension, ledger),
        "neo_id",
        "approach_count",
        "change",
        SIZE,
    ) == [
        (None, 3, "updated", 100.0),
        ("A", 2, "updated", 500.0),
        ("C", 1, "unchanged", 100.0),
        ("N", 1, "inserted", 100.0),
    ]


def test_small_batch_has_low_write_amplification(spark, sample_dir, tmp_path):
    approaches_df = inputs.staged_approaches(spark, sample_dir)
    staged_table = staging.open_staged_table(spark, str(tmp_path / "staged"))
    staged_table.replace(
        staged_table.arranged(staging.with_source(approaches_df, "staged", "record_id"))
    )
    single_row_df = (
        approaches_df.filter(f"{DAY} = '2024-03-05'").orderBy("record_id").limit(1)
    )
    updates_df = single_row_df.selectExpr(
        "record_id AS update_id", "TIMESTAMP_NTZ '2024-08-01' AS fetched_at", "*"
    )
    incremental.upsert(staged_table, updates_df)
    assert 0 < count_last_commit_rows(staged_table) < approaches_df.count() / 100

    dimension = Warehouse(spark, str(tmp_path / "warehouse")).table(DIM_OBJECT)
    dimension.replace(star.object_dimension(approaches_df))
    incremental.merge_object_dimension(
        dimension, "test", approaches_df.limit(50), through=1
    )
    assert 0 < count_last_commit_rows(dimension) <= 50
    assert collect_sorted_rows(
        spark.sql("SELECT sum(approach_count) FROM dim_neo")
    ) == [(approaches_df.count() + 50,)]


def test_upsert_reads_only_buckets_of_updated_keys(spark, updates, tmp_path):
    approaches_df = make_df(
        spark,
        "staged_approaches",
        [staged(n, km=float(n), day=(JANUARY, MARCH)[n % 2]) for n in range(400)],
    )
    bucketed_table = staging.open_staged_table(spark, str(tmp_path), buckets=8)
    bucketed_table.replace(
        bucketed_table.arranged(
            staging.with_source(approaches_df, "staged", "record_id")
        )
    )
    updates_df = updates(update(1000, km=2.0, day=FEBRUARY))
    (bucket,) = (
        name.partition("/")[2] for name in bucketed_table.partitions_of(updates_df)
    )
    other_bucket_files = {
        file: file.read_bytes()
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != f"part1={bucket}"
    }

    reopened_table = staging.open_staged_table(spark, str(tmp_path))
    for file, content in other_bucket_files.items():
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(bytes(len(content)))
    incremental.upsert(reopened_table, updates_df)
    for file, content in other_bucket_files.items():
        file.write_bytes(content)
    assert count_last_commit_rows(reopened_table) < 50
    assert collect_source_ids(reopened_table) == [0, 1, *range(3, 400), 1000]


def test_update_preview_matches_upsert_for_conflicting_duplicates(
    spark, updates, tmp_path
):
    staged_rows = [
        staged(1, name="new"),
        staged(2, name="old", size=7.0),
        staged(3, name=None),
        staged(4, neo_id="B"),
    ]
    original_df = make_df(spark, "staged_approaches", staged_rows)
    updates_df = updates(
        update(8, name="stale"),
        update(9, name="new"),
        update(10, neo_id="B", name=None),
    )
    preview = {
        name: counts
        for name, *counts in consistency.preview_update_changes(
            original_df, updates_df
        ).collect()
    }
    assert (preview["name"], preview[SIZE], preview[DAY]) == (
        [2, 1, 1, 1],
        [2, 1, 0, 0],
        [2, 0, 0, 0],
    )

    staged_table = staging.open_staged_table(spark, str(tmp_path))
    staged_table.replace(staging.with_source(original_df, "staged", "record_id"))
    incremental.upsert(staged_table, updates_df)
    joined_df = original_df.alias("old").join(
        staged_table.read().alias("new"), list(APPROACH_KEY)
    )
    changes_df = joined_df.selectExpr(
        *(f"count(DISTINCT if(old.{c} <> new.{c}, source_id, NULL))" for c in preview)
    )
    assert list(changes_df.first()) == [
        changed for _, changed, _, _ in preview.values()
    ]


def test_object_history_merges_versions_across_range_boundaries(
    spark, updates, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 20)
    rng = random.Random(4)
    names = [
        name
        for _ in range(60)
        for name in [rng.choice([None, "a", "A"])] * rng.choice([1, 1, 2, 70])
    ]
    rows = [update(2 * hour + 1, hour, name=name) for hour, name in enumerate(names)]
    superseded_rows = [
        update(2 * hour, hour, name="outranked") for hour in range(0, len(names), 7)
    ]
    history_table = VersionedTable(spark, str(tmp_path))
    incremental.write_object_history(
        updates(*rows[::-1], *rows[:9], *superseded_rows, update(-1, neo_id=None)),
        history_table,
    )

    version_starts = [
        (name, next(group)["fetched_at"])
        for name, group in groupby(rows, key=lambda row: row["name"])
    ]
    version_ends = [*(start for _, start in version_starts[1:]), None]
    expected = [
        (version_no, *start, end)
        for version_no, (start, end) in enumerate(zip(version_starts, version_ends), 1)
    ]
    assert (
        collect_sorted_rows(
            history_table.read(), "version_no", "name", "valid_from", "valid_to"
        )
        == expected
    )

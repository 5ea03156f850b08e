"""Tests for the bucketed staged table layout used for large inputs."""

from datetime import date

import pytest

from flyby.operators.frames import estimate_scan_bytes
from flyby.plans import staging
from flyby.plans.incremental import upsert
from flyby.queries import incremental, incremental_sql, streams, streams_sql
from flyby.queries.staging import create_scratch_staged_table
from flyby.settings import DEFAULTS
from flyby.sources import inputs
from flyby.sources.feed import LoggedFeed
from flyby.workflow import Workflow
from tests.builders import (
    write_dataset,
    make_df,
    make_feed_object,
    make_payload,
    raw,
    make_response,
    staged,
    update,
)
from tests.compare import assert_matches_sql, count_last_commit_rows

DAYS = date(2024, 1, 1), date(2024, 3, 1)


@pytest.fixture
def bucketed_dir(spark, tmp_path, monkeypatch) -> str:
    """Write a test dataset and set the bucket size so that the staged table uses four buckets."""
    data_dir = write_dataset(
        tmp_path,
        staged_approaches=[staged(n, km=float(n), day=DAYS[n % 2]) for n in range(400)],
        approach_updates=[
            update(n, km=float(n), day=DAYS[1], size=7.0) for n in (2, 3, 999)
        ],
        raw_approaches=[raw(n, km=str(n), day="2024-03-02") for n in range(9)],
        feed_responses=[
            make_response(
                1,
                make_payload(
                    {"2024-01-01": [make_feed_object(km=str(n)) for n in range(1, 41)]}
                ),
            )
        ],
    )
    bytes_per_day = (
        estimate_scan_bytes(inputs.staged_approaches(spark, data_dir))
        / DEFAULTS.window.days
    )
    monkeypatch.setattr(staging, "BUCKET_BYTES", bytes_per_day / 3.5)
    return data_dir


def test_upsert_rewrites_only_the_affected_bucket(spark, bucketed_dir):
    approaches_df = inputs.staged_approaches(spark, bucketed_dir)
    table = create_scratch_staged_table(approaches_df)
    table.replace(
        table.arranged(staging.with_source(approaches_df, "staged", "record_id"))
    )
    assert len(table.version().folders) == 4 * len(DAYS)
    upsert(table, make_df(spark, "approach_updates", [update(1, km=2.0)]))
    assert 0 < count_last_commit_rows(table) < 80


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (incremental.upsert_approaches, incremental_sql.UPSERT_APPROACHES),
        (incremental.backfill_month, incremental_sql.BACKFILL_MONTH),
        (incremental.refresh_daily_mart, incremental_sql.REFRESH_DAILY_MART),
        (streams.stream_upsert_approaches, streams_sql.STREAM_UPSERT_APPROACHES),
    ],
    ids=["upsert", "backfill", "refresh", "stream"],
)
def test_bucketing_does_not_change_query_results(spark, bucketed_dir, query, statement):
    assert_matches_sql(query(spark, bucketed_dir), bucketed_dir, statement)


def test_workflow_rerun_reuses_initial_bucket_count(
    spark, bucketed_dir, tmp_path, monkeypatch
):
    first_run = Workflow(
        spark,
        f"{tmp_path}/run",
        source=LoggedFeed(inputs.feed_responses(spark, bucketed_dir)),
    )
    monkeypatch.setattr(staging, "BUCKET_BYTES", 8)
    first_run.run(["ingest", "stage"])
    monkeypatch.setattr(staging, "BUCKET_BYTES", 2**30)
    second_run = Workflow(spark, f"{tmp_path}/run")
    second_run.run(["stage"])
    assert second_run.staged.version().partition_by == first_run.staged.partition_by
    assert (
        len(second_run.staged.version().folders) > 1
        and second_run.staged.read().count() == 40
    )

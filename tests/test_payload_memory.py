"""Tests that Python workers process payloads in bounded batches, whatever the task size. All payloads are synthetic."""

import json

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, length

from flyby.functions.redaction import scrub
from flyby.plans import ingest
from flyby.queries import ingestion
from flyby.sources import inputs
from flyby.sources.archive import write_archive
from flyby.sources.feed import LoggedFeed
from flyby.workflow import Workflow
from tests.builders import write_dataset, make_feed_object, make_payload, make_response
from tests.compare import collect_sorted_rows

FEEDS = 40
PAYLOAD_BYTES = 200_000
PORTION_BYTES = 3 * 2**20


@pytest.fixture
def bulky_dir(spark, tmp_path, configure) -> str:
    """Write two large responses per feed, with one shuffle partition and the Arrow batch byte limit unset."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    configure("spark.sql.shuffle.partitions", 1)
    body = make_payload(
        {"2024-01-01": [make_feed_object()]}, padding="x" * PAYLOAD_BYTES
    )
    return write_dataset(
        tmp_path,
        feed_responses=[
            make_response(n, body, feed_id=n % FEEDS) for n in range(2 * FEEDS)
        ],
    )


@pytest.fixture(autouse=True)
def refuse_large_batches(monkeypatch):
    max_batch_bytes = PORTION_BYTES

    def scrub_with_size_check(payloads):
        @arrow_udf("string")
        def check_batch_size(batch: pa.Array) -> pa.Array:
            if batch.nbytes > max_batch_bytes:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            return batch

        return scrub(check_batch_size(payloads))

    monkeypatch.setattr(ingest, "scrub", scrub_with_size_check)
    monkeypatch.setattr(ingestion, "scrub", scrub_with_size_check)


def test_workflow_ingests_payloads_in_bounded_batches(spark, bulky_dir, tmp_path):
    workflow = Workflow(
        spark,
        f"{tmp_path}/run",
        source=LoggedFeed(inputs.feed_responses(spark, bulky_dir)),
    )
    assert workflow.run(["ingest"])["ingest"]["chunks"] == FEEDS


def test_archive_is_written_in_bounded_batches(spark, bulky_dir, tmp_path):
    write_archive(inputs.feed_responses(spark, bulky_dir), f"{tmp_path}/archive")
    files = list(tmp_path.glob("archive/part-*"))
    assert max(file.stat().st_size for file in files) < PORTION_BYTES
    assert sum(len(json.loads(file.read_text())) for file in files) == 2 * FEEDS


def test_forced_fetch_replaces_payloads_in_bounded_batches(spark, bulky_dir):
    actual = collect_sorted_rows(
        ingestion.refetch_feed(spark, bulky_dir),
        "previous_response_id",
        "response_id",
        "objects",
    )
    assert actual == [(n, n + FEEDS, 1) for n in range(FEEDS)]


def test_resumed_workflow_ingests_missing_payloads_in_bounded_batches(
    spark, bulky_dir, tmp_path
):
    responses_df = inputs.feed_responses(spark, bulky_dir)
    run_dir = f"{tmp_path}/run"
    Workflow(spark, run_dir, source=LoggedFeed(responses_df.filter("feed_id = 0"))).run(
        ["ingest"]
    )
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert (
        Workflow(spark, run_dir, source=LoggedFeed(responses_df)).resume(["ingest"])[
            "ingest"
        ]["chunks"]
        == FEEDS
    )


def test_payloads_are_redacted_in_bounded_batches(spark, bulky_dir):
    checks_df = ingestion.redact_payloads(spark, bulky_dir).select(
        "is_json", length("clean_payload") > PAYLOAD_BYTES
    )
    assert collect_sorted_rows(checks_df) == [(True, True)] * 2 * FEEDS

"""Tests that results are deterministic under Spark task retries."""

from flyby.plans import anomalies, staging, star
from flyby.sources import inputs
from tests.compare import collect_sorted_rows
from tests.faults import fail_first_task_attempt


def test_fact_ids_are_stable_on_retry(spark, awkward_dir):
    staged_df = inputs.staged_approaches(spark, awkward_dir)
    assert collect_sorted_rows(
        star.fact(fail_first_task_attempt(staged_df))
    ) == collect_sorted_rows(star.fact(staged_df))


def test_anomaly_scores_are_stable_on_retry(spark, awkward_dir):
    staged_df = inputs.staged_approaches(spark, awkward_dir)
    retried, baseline = (
        collect_sorted_rows(anomalies.examine(df, ["record_id"]))
        for df in (fail_first_task_attempt(staged_df), staged_df)
    )
    assert retried == baseline


def test_staged_rows_and_counts_are_stable_on_retry(spark, awkward_dir, tmp_path):
    responses_df = inputs.feed_responses(spark, awkward_dir)
    retried, baseline = (
        staging.open_staged_table(spark, str(tmp_path / name)) for name in "ab"
    )
    assert staging.stage(
        fail_first_task_attempt(responses_df), retried
    ) == staging.stage(responses_df, baseline)
    assert collect_sorted_rows(retried.read()) == collect_sorted_rows(baseline.read())

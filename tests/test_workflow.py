import json
import math
from datetime import date
from pathlib import Path

import pytest

from flyby import DateWindow, RiskWeights, Settings
from flyby.cli import API_KEY_VARIABLE, main
from flyby.plans import incremental
from flyby.plans.warehouse import FACT, MART_DAILY
from flyby.queries.common_sql import RULES, scored
from flyby.queries.ingestion_sql import LANDED_RESPONSES
from flyby.queries.quality_sql import violations_sql
from flyby.queries.runs import run_all
from flyby.queries.staging_sql import parse_responses, staged
from flyby.sources import feed
from flyby.sources.feed import LoggedFeed
from flyby.workflow import FIRST_STEP_BY_SETTING, Workflow
from tests.builders import (
    write_dataset,
    make_df,
    make_feed_object,
    make_payload,
    raw,
    make_response,
    update,
)
from tests.compare import collect_sorted_rows, run_sql
from tests.faults import fail_at_commit

OBJECTS = [
    make_feed_object("A", size=30, km="1", lunar="12"),
    make_feed_object("B", size=200, km="2", lunar="2", hazard=True),
    make_feed_object(
        "C", name=None, size=1500, km="3", lunar="0.8", hazard=True, day="2024-01-02"
    ),
    make_feed_object("far", km="4", lunar="150"),
]
RESPONSES = [make_response(1, make_payload({"2024-01-01": OBJECTS}))]
STEPS_THROUGH_WAREHOUSE = ["ingest", "stage", "warehouse"]


@pytest.fixture
def source(spark):
    return LoggedFeed(make_df(spark, "feed_responses", RESPONSES))


def test_end_to_end_run_matches_reference_sql(spark, data_dir):
    *expected, rule_anomaly_count = run_sql(
        data_dir,
        f"""WITH landed AS {LANDED_RESPONSES}, clean AS ({staged("landed")}), risks AS {scored("clean")}
        SELECT (SELECT count(*) FROM landed), (SELECT count(*) FROM {parse_responses("landed")}), (SELECT count(*) FROM clean),
            if(EXISTS ({violations_sql("clean", "1")}), 'fail', 'pass'), count(*), max(risk_score),
            (SELECT round(corr(is_potentially_hazardous::INT, log10(est_diameter_mean_m)), 4)
                FROM clean WHERE est_diameter_mean_m > 0),
            count(*) FILTER ({RULES} <> '')
        FROM risks""",
    ).fetchall()[0]
    [summary] = run_all(spark, data_dir).collect()
    assert list(summary[:7]) == expected
    assert (
        rule_anomaly_count
        <= summary.anomalies
        <= rule_anomaly_count + math.ceil(0.02 * summary.scored)
    )
    assert summary.tables_exported == 11


def test_resume_after_crash_skips_completed_steps(spark, source, tmp_path):
    baseline, crashed = (
        Workflow(spark, str(tmp_path / name), source=source)
        for name in ("smooth", "crashed")
    )
    reports = baseline.run(STEPS_THROUGH_WAREHOUSE)
    with fail_at_commit(crashed.warehouse.table(MART_DAILY).path):
        crashed.run(STEPS_THROUGH_WAREHOUSE)
    assert MART_DAILY not in crashed.warehouse.names()

    restarted = Workflow(spark, str(tmp_path / "crashed"))
    assert restarted.resume(STEPS_THROUGH_WAREHOUSE) == reports
    for table in (restarted.raw, restarted.staged, restarted.warehouse.table(FACT)):
        assert table.version().number == 1
    assert restarted.warehouse.names() == baseline.warehouse.names()
    for name in baseline.warehouse.names():
        assert collect_sorted_rows(
            restarted.warehouse.read(name)
        ) == collect_sorted_rows(baseline.warehouse.read(name))


def test_input_or_settings_change_invalidates_completed_steps(spark, source, tmp_path):
    workflow = Workflow(spark, str(tmp_path), source=source)
    workflow.run(["ingest", "stage", "quality"])
    assert FIRST_STEP_BY_SETTING.keys() == Settings().to_mapping().keys()
    for settings, expected_steps in [
        (Settings(chunk_days=3), []),
        (Settings(max_miss_distance_lunar=5), ["ingest"]),
        (
            Settings(max_miss_distance_lunar=200, contamination=0.1),
            ["ingest", "stage", "quality"],
        ),
    ]:
        assert (
            list(Workflow(spark, str(tmp_path), settings).finished()) == expected_steps
        )
    with fail_at_commit(workflow.staged.path, after=True):
        workflow.run(["stage"])
    assert list(workflow.finished()) == ["ingest"]


def test_step_stays_completed_when_concurrent_step_fails(spark, source, tmp_path):
    workflow = Workflow(spark, str(tmp_path), source=source)
    with fail_at_commit(workflow.reports_folder):
        workflow.run()
    assert list(workflow.finished()) == ["ingest", "stage", "star"]


def test_corrections_propagate_from_staged_table_to_warehouse(spark, source, tmp_path):
    workflow = Workflow(spark, str(tmp_path), source=source)
    workflow.run(["ingest", "stage", "star"])
    incremental.upsert(
        workflow.staged,
        make_df(spark, "approach_updates", [update(1, km=1.0, size=2_000.0)]),
    )
    assert list(workflow.finished()) == ["ingest", "stage"]
    assert workflow.resume(["ingest", "stage", "star"])["star"][FACT] == 4
    incremental.append_new_facts(
        workflow.warehouse.table(FACT),
        make_df(spark, "approach_updates", [update(2, kmh=2e5)]),
    )
    workflow.run(["anomalies"])
    flagged_df = spark.sql(
        "SELECT approach_id, rules FROM mart_neo_anomalies WHERE rules != ''"
    )
    assert collect_sorted_rows(flagged_df) == [
        (1, "very_large"),
        (4, "very_large,very_close"),
        (5, "very_fast"),
    ]


def test_corrections_persist_after_noop_ingestion_and_restaging(
    spark, source, tmp_path
):
    workflow = Workflow(spark, str(tmp_path), source=source)
    steps = ["ingest", "stage"]
    reports = workflow.run(steps)
    corrections = [update(7, km=1.0), update(8, neo_id="late", day=date(2024, 7, 9))]
    incremental.upsert(workflow.staged, make_df(spark, "approach_updates", corrections))
    backfill_settings = Settings(DateWindow(date(2024, 1, 2), date(2024, 1, 3)))
    incremental.backfill(
        workflow.staged,
        make_df(spark, "raw_approaches", [raw(9, neo_id="D", day=None)]),
        backfill_settings,
    )
    expected = [
        ("A", "update"),
        ("B", "feed"),
        ("D", "raw"),
        ("far", "feed"),
        ("late", "update"),
    ]

    version = workflow.staged.version()
    workflow.run(["ingest"])
    assert workflow.resume(steps) == reports and workflow.staged.version() == version
    assert workflow.run(steps, force_fetch=True) == reports
    assert collect_sorted_rows(workflow.staged.read(), "neo_id", "source") == expected

    Workflow(
        spark,
        str(tmp_path),
        Settings(DateWindow(date(2024, 1, 8), date(2024, 7, 8))),
        source,
    ).resume(steps)
    assert (
        collect_sorted_rows(workflow.staged.read(), "neo_id", "source") == expected[-1:]
    )


def test_resume_after_outage_matches_uninterrupted_run(spark, tmp_path):
    retry_response = make_response(
        3,
        make_payload({"2024-01-08": [make_feed_object("D", day="2024-01-08")]}),
        week=1,
        hour=2,
    )
    outage_log = [*RESPONSES, make_response(2, "busy", week=1, status=503)]
    outage_feed, recovered_feed = (
        LoggedFeed(make_df(spark, "feed_responses", log))
        for log in (outage_log, [*outage_log, retry_response])
    )
    steps = ["ingest", "stage", "star"]
    assert (
        Workflow(spark, str(tmp_path / "broken"), source=outage_feed).run(steps)[
            "ingest"
        ]["failed"]
        == 1
    )
    resumed, baseline = (
        Workflow(spark, str(tmp_path / name), source=recovered_feed)
        for name in ("broken", "unbroken")
    )
    assert resumed.resume(steps) == baseline.run(steps)
    assert collect_sorted_rows(resumed.warehouse.read(FACT)) == collect_sorted_rows(
        baseline.warehouse.read(FACT)
    )


def test_rerun_parses_payloads_only_for_missing_date_ranges(
    spark, source, tmp_path, monkeypatch
):
    Workflow(spark, str(tmp_path), source=source).run(["ingest"])
    parsed_dfs = []
    original_with_feed = feed.with_feed
    monkeypatch.setattr(
        feed,
        "with_feed",
        lambda df, fields: parsed_dfs.append(df) or original_with_feed(df, fields),
    )
    responses_df = make_df(
        spark,
        "feed_responses",
        [
            *RESPONSES,
            make_response(2, make_payload({}), week=1),
            make_response(3, "{}", week=40),
        ],
    )
    assert (
        Workflow(spark, str(tmp_path), source=LoggedFeed(responses_df)).run(["ingest"])[
            "ingest"
        ]["chunks"]
        == 2
    )
    assert [collect_sorted_rows(df, "response_id") for df in parsed_dfs] == [[(2,)]]


def test_workflow_rejects_invalid_arguments(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown steps: polish"):
        Workflow(spark, str(tmp_path)).run(["polish"])
    with pytest.raises(ValueError, match="feed source"):
        Workflow(spark, str(tmp_path)).run(["ingest"])
    with pytest.raises(ValueError, match="contamination"):
        Workflow(spark, str(tmp_path), Settings(contamination=0.9)).run()


def test_settings_load_from_files_and_reject_unknown_keys(tmp_path):
    assert (
        Settings.from_file(Path(__file__).parents[1] / "settings.example.yaml")
        == Settings()
    )
    (tmp_path / "some.json").write_text(
        '{"window_end": "2024-02-01", "w_size": 0, "chunk_days": null}'
    )
    expected = Settings(DateWindow(end=date(2024, 2, 1)), weights=RiskWeights(size=0))
    assert Settings.from_file(tmp_path / "some.json") == expected
    with pytest.raises(ValueError, match="unknown settings: w_colour"):
        Settings.from_mapping({"w_colour": 1})


def test_cli_applies_settings_file(spark, tmp_path, capsys):
    run_dir = str(tmp_path / "run")
    settings_path = tmp_path / "settings.yaml"
    settings_path.write_text(
        "window_end: 2024-01-15\nmax_miss_distance_lunar: 100\nw_hazard: 1\ncsv_row_limit: 3"
    )
    data_dir = write_dataset(tmp_path / "data", feed_responses=RESPONSES)

    main(["run", run_dir, "--settings", str(settings_path), "--replay", data_dir])
    reports = json.loads(capsys.readouterr().out)
    assert reports["ingest"] == {"chunks": 1, "failed": 0, "missing": 1}
    assert reports["stage"]["beyond_cap"] == 1
    assert reports["quality"]["status"] == "fail"
    assert reports["risk"] == {"scored": 3, "max_risk": 175.0}
    csv_dir = Path(reports["export"]["path"], "csv")
    assert (csv_dir / FACT).exists() and not (csv_dir / "dim_date").exists()

    main(["resume", run_dir, "--settings", str(settings_path)])
    assert json.loads(capsys.readouterr().out) == reports
    main(["status", run_dir, "--settings", str(settings_path)])
    assert json.loads(capsys.readouterr().out)["finished"] == reports
    main(["sql", run_dir, "SELECT max(date) FROM dim_date"])
    assert "2024-01-14" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options",
    [[], ["--endpoint", "https://open.example"], ["--settings", "absent.yaml"]],
)
def test_cli_exits_with_usage_error_on_missing_configuration(
    options, monkeypatch, tmp_path
):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match="2"):
        main(["run", str(tmp_path), *options])


def test_cli_reports_missing_input_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["run", str(tmp_path), "--steps", "risk"])
    assert FACT in capsys.readouterr().err

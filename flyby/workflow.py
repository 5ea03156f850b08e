"""Pipeline orchestration, from feed ingestion to export. Steps share data only through outputs in one directory."""

import logging
import time
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from flyby.plans import (
    anomalies,
    charts,
    export,
    ingest,
    publication,
    quality,
    risk,
    staging,
    stats,
)
from flyby.plans.warehouse import FACT, Warehouse, build_marts, build_star_schema
from flyby.session import run_concurrently
from flyby.settings import DEFAULTS, Settings
from flyby.sources.feed import FeedSource
from flyby.sources.files import CommitLog

log = logging.getLogger(__name__)

# Step groups in execution order. Steps read only the output of earlier groups, so those in a group run concurrently.
STEP_GROUPS = (
    ("ingest",),
    ("stage",),
    ("quality", "star"),
    ("marts", "risk", "stats", "anomalies"),
    ("charts", "export"),
)
ALL_STEPS = tuple(name for group in STEP_GROUPS for name in group)

# The warehouse stage is split into two steps so a restart does not regenerate the fact table's surrogate keys.
STEP_ALIASES = {"warehouse": ("star", "marts")}

# The earliest step whose output depends on each setting.
FIRST_STEP_BY_SETTING = {
    **dict.fromkeys(("window_start", "window_end", "chunk_days"), "ingest"),
    "max_miss_distance_lunar": "stage",
    **dict.fromkeys(("w_size", "w_proximity", "w_velocity", "w_hazard"), "risk"),
    "contamination": "anomalies",
    "csv_row_limit": "export",
}

type Results = dict[str, dict[str, Any]]


class Workflow:
    """Runs some or all pipeline steps on the data layers in ``folder``. Only ingestion requires a ``source``.

    ``staged_buckets`` is the number of key buckets per day for a new staged table. It defaults to a value based on the
    size of the landed responses; set it explicitly if the table will grow far beyond its initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        source: FeedSource | None = None,
        staged_buckets: int | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.source = source
        self.raw = ingest.open_raw_table(spark, f"{folder}/raw")
        self.staged = staging.open_staged_table(
            spark, f"{folder}/staged", staged_buckets
        )
        self.warehouse = Warehouse(spark, f"{folder}/warehouse")
        self.reports_folder = f"{folder}/{publication.REPORTS}"
        self.figures_folder = f"{folder}/{publication.FIGURES}"
        self.export_folder = f"{folder}/{publication.EXPORT}"
        self._staged_buckets = staged_buckets
        self._progress = CommitLog(spark, f"{folder}/progress")

    def run(
        self, steps: Collection[str] = ALL_STEPS, force_fetch: bool = False
    ) -> Results:
        """Run the steps in dependency order and return their reports. Failed quality checks do not abort the run."""
        requested_steps = _resolve_steps(steps)
        jobs = self._jobs(force_fetch)
        if "anomalies" in requested_steps:
            anomalies.validate_contamination(self.settings.contamination)
        input_versions = self._inputs()
        completed = self.finished()
        results = {}

        def run_step(name: str) -> None:
            start_time = time.monotonic()
            results[name] = jobs[name]()
            log.info("%s took %.1f s", name, time.monotonic() - start_time)

        for group in STEP_GROUPS:
            if steps_to_run := [name for name in group if name in requested_steps]:
                # Invalidate these steps and everything downstream before running them. Ingestion may land no new
                # data, so it invalidates downstream steps only when it writes some.
                completed = _exclude_reports(
                    completed,
                    {
                        *steps_to_run,
                        *_get_downstream_steps(set(steps_to_run) - {"ingest"}),
                    },
                )
                self._record(completed, input_versions)
                try:
                    run_concurrently(
                        self.spark, (partial(run_step, name) for name in steps_to_run)
                    )
                finally:
                    completed = self.finished() | {
                        name: results[name] for name in steps_to_run if name in results
                    }
                    input_versions |= {
                        name: version
                        for name, version in self._inputs().items()
                        if name in steps_to_run
                    }
                    self._record(completed, input_versions)
        return {name: results[name] for name in ALL_STEPS if name in requested_steps}

    def resume(self, steps: Collection[str] = ALL_STEPS) -> Results:
        """Run the requested steps that are not :meth:`finished` or are downstream of one that is not.

        If a source is set, failed and missing date ranges are retried first. Returns reports for all requested steps.
        """
        requested_steps = _resolve_steps(steps)
        ingest_report = self.finished().get("ingest")
        if "ingest" in requested_steps and (
            not ingest_report
            or self.source
            and ingest_report[ingest.FAILED] + ingest_report[ingest.MISSING]
        ):
            self.run(["ingest"])
        completed = self.finished()
        pending_steps = requested_steps - completed.keys()
        reports = completed | self.run(
            pending_steps | (requested_steps & _get_downstream_steps(pending_steps))
        )
        return {name: reports[name] for name in ALL_STEPS if name in requested_steps}

    def finished(self) -> Results:
        """Return the reports of steps whose persisted output is complete and up to date.

        Changing a setting invalidates the first step that uses it and all downstream steps. Newly landed responses
        invalidate the steps after ingestion, and a merge or backfill of the staged table invalidates those after staging.
        """
        latest_version = self._progress.last_number()
        if not latest_version:
            return {}
        entry = self._progress.read(latest_version)
        reconfigured_steps = {
            FIRST_STEP_BY_SETTING[name]
            for name, _ in self._fingerprint().items() - entry["settings"].items()
        }
        steps_with_new_data = {
            name for name, _ in self._inputs().items() - entry["inputs"].items()
        }
        return _exclude_reports(
            entry["finished"],
            reconfigured_steps
            | _get_downstream_steps(reconfigured_steps | steps_with_new_data),
        )

    def register(self) -> None:
        """Register the staged and warehouse tables as views for ``spark.sql``. Must be called once per new session."""
        self.staged.register()
        self.warehouse.register()

    def _inputs(self) -> dict[str, Any]:
        """Return version markers for the two tables that can change between steps, keyed by the step writing each."""
        return {
            "ingest": ingest.get_ingest_marker(self.raw),
            "stage": self.staged.version().number,
        }

    def _record(self, completed: Results, input_versions: dict[str, Any]) -> None:
        entry = {
            "settings": self._fingerprint(),
            "inputs": input_versions,
            "finished": completed,
        }
        self._progress.write(self._progress.last_number() + 1, entry)

    def _fingerprint(self) -> dict[str, Any]:
        values = self.settings.to_mapping()
        return {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in values.items()
        }

    def _stage(self) -> dict[str, int]:
        responses_df = ingest.read_landed_responses(self.raw, self.settings)
        if self._staged_buckets is None:
            staging.configure_buckets(
                self.staged, self.raw.read(), self.settings.window
            )
        return staging.stage(responses_df, self.staged, self.settings)

    def _jobs(self, force_fetch: bool) -> dict[str, Callable[[], dict[str, Any]]]:
        settings = self.settings
        staged_table = self.staged
        warehouse = self.warehouse
        return {
            "ingest": lambda: ingest.ingest(
                self._required_source(), self.raw, settings, force_fetch
            ),
            "stage": self._stage,
            "quality": lambda: quality.write_report(
                staged_table.read(), self.reports_folder
            ),
            "star": lambda: build_star_schema(
                staging.records(staged_table),
                warehouse,
                settings.window,
                staging.get_bookmark(staged_table),
            ),
            "marts": lambda: build_marts(warehouse),
            "risk": lambda: risk.publish(warehouse, settings.weights),
            "stats": lambda: stats.publish(warehouse.read(FACT), warehouse),
            "anomalies": lambda: anomalies.publish(warehouse, settings.contamination),
            "charts": lambda: charts.write_figures(warehouse, self.figures_folder),
            "export": lambda: export.export_tables(
                warehouse, self.export_folder, settings.csv_row_limit
            ),
        }

    def _required_source(self) -> FeedSource:
        if self.source is None:
            raise ValueError("ingestion needs a feed source")
        return self.source


def _resolve_steps(steps: Collection[str]) -> set[str]:
    names = {name for step in steps for name in STEP_ALIASES.get(step, (step,))}
    if unknown := sorted(names.difference(ALL_STEPS)):
        raise ValueError(f"unknown steps: {', '.join(unknown)}")
    return names


def _get_downstream_steps(steps: Collection[str]) -> set[str]:
    """Return the steps that may depend on the output of any of the given steps."""
    for index, group in enumerate(STEP_GROUPS):
        if any(name in group for name in steps):
            return {
                name
                for downstream_group in STEP_GROUPS[index + 1 :]
                for name in downstream_group
            }
    return set()


def _exclude_reports(reports: Results, steps: Collection[str]) -> Results:
    return {name: report for name, report in reports.items() if name not in steps}

"""Command-line interface to run, resume or inspect a workflow, or query its warehouse."""

import argparse
import json
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flyby.session import start_session
from flyby.settings import DEFAULTS, Settings
from flyby.sources import inputs
from flyby.sources.feed import FeedSource, HttpFeed, LoggedFeed
from flyby.workflow import STEP_ALIASES, ALL_STEPS, Workflow

# The API key is read from the environment because command lines show up in process lists and job histories.
API_KEY_VARIABLE = "FLYBY_API_KEY"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flyby", description="Asteroid close-approach analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    run = subparsers.add_parser("run", help="run all steps, or some")
    resume = subparsers.add_parser(
        "resume", help="run the steps that have not finished"
    )
    status = subparsers.add_parser(
        "status", help="show the settings and the reports of the finished steps"
    )
    sql = subparsers.add_parser(
        "sql", help="run a statement on the staged table and the warehouse"
    )

    for command in (run, resume, status, sql):
        command.add_argument(
            "folder",
            help="where the run keeps its tables; any path that Spark can write to",
        )
    for command in (run, resume, status):
        command.add_argument(
            "--settings",
            type=_load_settings,
            default=DEFAULTS,
            metavar="FILE",
            help="YAML or JSON",
        )
    for command in (run, resume):
        command.add_argument(
            "--steps", nargs="+", choices=[*ALL_STEPS, *STEP_ALIASES], default=ALL_STEPS
        )
        command.add_argument(
            "--buckets",
            type=int,
            help="key buckets per staged day; by default, by size",
        )
        source = command.add_mutually_exclusive_group()
        source.add_argument(
            "--endpoint",
            action="append",
            metavar="URL",
            help=f"a live feed; see ${API_KEY_VARIABLE}",
        )
        source.add_argument(
            "--replay",
            metavar="DATA_DIR",
            help="a folder with a feed_responses.parquet log",
        )
    run.add_argument(
        "--force-fetch",
        action="store_true",
        help="fetch ranges again that have landed already",
    )
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_replay_source(
    spark: SparkSession, args: argparse.Namespace
) -> FeedSource | None:
    if args.endpoint:
        return HttpFeed(args.endpoint, os.environ[API_KEY_VARIABLE])
    return (
        LoggedFeed(inputs.feed_responses(spark, args.replay)) if args.replay else None
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "endpoint", None) and API_KEY_VARIABLE not in os.environ:
        parser.error(f"--endpoint needs the key in ${API_KEY_VARIABLE}")
    if (
        args.command == "run"
        and "ingest" in args.steps
        and not (args.endpoint or args.replay)
    ):
        parser.error("the ingest step needs --endpoint or --replay")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flyby").setLevel(logging.INFO)
    try:
        _run_command(start_session(), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "sql":
        Workflow(spark, args.folder).register()
        spark.sql(args.statement).show(args.rows, truncate=False)
        return
    if args.command == "status":
        finished_steps = Workflow(spark, args.folder, args.settings).finished()
        report = {"settings": args.settings.to_mapping(), "finished": finished_steps}
    else:
        workflow = Workflow(
            spark,
            args.folder,
            args.settings,
            _get_replay_source(spark, args),
            args.buckets,
        )
        is_resume = args.command == "resume"
        report = (
            workflow.resume(args.steps)
            if is_resume
            else workflow.run(args.steps, args.force_fetch)
        )
    print(json.dumps(report, indent=2, default=str))

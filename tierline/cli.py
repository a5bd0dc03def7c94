"""The command line: set up an environment, run or undo its jobs, report on it and tidy its ledger."""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tierline.config import Config
from tierline.context import Layer, RunContext, utc_now
from tierline.ledger import audit, forecasts, reports, watermarks
from tierline.mapping import collect_mappings
from tierline.plans import preflight
from tierline.plans.environment import Environment, SetupStep
from tierline.session import build_session
from tierline.sinks.exports import FileFormat, export_files

# The models score loads in this trailing window and train on all earlier loads.
SCORING_WINDOW = timedelta(days=7)

REPORTS: dict[str, Callable[[Environment], DataFrame]] = {
    "mapping-problems": lambda env: preflight.mapping_problems(
        env.mappings.read(), env.jobs.read()
    ),
    "load-order": lambda env: preflight.mapping_waves(env.mappings.read()),
    "runs": lambda env: env.ledger.runs(),
    "summary": lambda env: reports.monthly_job_summary(
        env.ledger.runs(), env.ledger.loads(), env.jobs.read()
    ),
    "durations": lambda env: reports.duration_quantiles(env.ledger.runs()),
    "overlaps": lambda env: reports.find_concurrent_runs(env.ledger.runs()),
    "unfinished": lambda env: reports.find_unfinished_mappings(
        env.ledger.runs(), env.ledger.loads(), env.mappings.read()
    ),
    "freshness": lambda env: reports.freshness(
        env.mappings.read(), env.ledger.loads(), utc_now()
    ),
    "outages": lambda env: reports.outages(env.ledger.loads()),
    "bronze-counts": lambda env: audit.reconcile_bronze_loads(env.ledger.loads()),
    "watermarks": lambda env: watermarks.get_success_watermarks(env.ledger.loads()),
    "lineage": lambda env: reports.find_downstream_objects(env.ledger.loads()),
    "errors": lambda env: reports.summarize_recurring_errors(env.ledger.errors()),
    "volumes": lambda env: forecasts.score_volumes(
        env.ledger.loads(), utc_now() - SCORING_WINDOW
    ),
    "risks": lambda env: forecasts.score_failure_risk(
        env.ledger.loads(), utc_now() - SCORING_WINDOW
    ),
}

# Each command runs in a separate process, so tables must be registered in a persistent catalog.
_PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if a load failed."""
    arguments = _build_parser().parse_args(argv)
    config = Config.load(arguments.config)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    spark = spark or build_session(
        settings={**_PERSISTENT_CATALOG_CONF, **config.spark}
    )
    return 0 if arguments.command(spark, config, arguments) else 1


def _set_up(spark: SparkSession, config: Config, arguments: argparse.Namespace) -> bool:
    steps = set(SetupStep) - set(arguments.skip)
    config.open_environment(spark, arguments.connection).set_up(
        arguments.mapping_sheet,
        arguments.job_sheet,
        config.listed_tables(),
        steps,
        reset=arguments.reset,
    )
    return True


def _run(spark: SparkSession, config: Config, arguments: argparse.Namespace) -> bool:
    context = RunContext(
        arguments.run_id or uuid.uuid4().hex,
        config.environment,
        triggered_by=arguments.triggered_by,
    )
    runner = config.job_runner(spark, arguments.connection)
    outcomes = runner.run_job(
        arguments.job, arguments.layer, context, resume=arguments.resume
    )
    return all(outcome.result.succeeded for outcome in outcomes)


def _roll_back(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> bool:
    runner = config.job_runner(spark, arguments.connection)
    mappings = collect_mappings(
        runner.environment.mappings.read().filter("active_flag")
    )
    target_mappings = [
        mapping
        for mapping in mappings
        if mapping.target_name.lower() == arguments.table.lower()
    ]
    if not target_mappings:
        raise ValueError(f"No active mapping writes {arguments.table}")
    return runner.roll_back(
        target_mappings[0],
        arguments.to,
        RunContext(uuid.uuid4().hex, config.environment),
    ).succeeded


def _report(spark: SparkSession, config: Config, arguments: argparse.Namespace) -> bool:
    report_df = REPORTS[arguments.name](
        config.open_environment(spark, arguments.connection)
    )
    if arguments.output:
        return export_files(report_df, arguments.output, FileFormat("csv")).succeeded
    report_df.show(arguments.rows, truncate=80)
    return True


def _compact_ledger(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> bool:
    ledger = config.open_environment(spark, arguments.connection).ledger
    results = [table.compact() for table in ledger.tables if table.exists()]
    return all(result.succeeded for result in results)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tierline", description=__doc__)
    parser.add_argument("--config", required=True, help="the environment's JSON file")
    parser.add_argument(
        "--connection", help="use the control tables that this connection names"
    )
    subparsers = parser.add_subparsers(required=True)

    setup_parser = subparsers.add_parser(
        "setup", help="load the metadata sheets and create missing tables"
    )
    setup_parser.add_argument(
        "--mapping-sheet", help="CSV file that replaces the mapping table"
    )
    setup_parser.add_argument(
        "--job-sheet", help="CSV file that replaces the job table"
    )
    setup_parser.add_argument(
        "--skip",
        nargs="+",
        type=SetupStep,
        choices=list(SetupStep),
        default=[],
        help="steps to leave out",
    )
    setup_parser.add_argument(
        "--reset",
        action="store_true",
        help="empty the ledger and the gold control table",
    )
    setup_parser.set_defaults(command=_set_up)

    run_parser = subparsers.add_parser("run", help="run the active mappings of a job")
    run_parser.add_argument("job", help="the job's name")
    run_parser.add_argument("--layer", required=True, type=Layer, choices=list(Layer))
    run_parser.add_argument(
        "--run-id", help="the scheduler's id for this run; by default a new one"
    )
    run_parser.add_argument("--triggered-by", default="system")
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the mappings that this run id has loaded",
    )
    run_parser.set_defaults(command=_run)

    rollback_parser = subparsers.add_parser(
        "rollback",
        help="undo a silver table's later loads; gold follows at its next run",
    )
    rollback_parser.add_argument(
        "table", help="the silver table, as catalog.schema.table"
    )
    rollback_parser.add_argument(
        "--to",
        required=True,
        type=datetime.fromisoformat,
        help="the last instant to keep, in UTC",
    )
    rollback_parser.set_defaults(command=_roll_back)

    report_parser = subparsers.add_parser(
        "report", help="show or export a report on the mappings or the ledger"
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to show"
    )
    report_parser.add_argument(
        "--output", help="a folder to export the whole report to, as CSV"
    )
    report_parser.set_defaults(command=_report)

    compact_parser = subparsers.add_parser(
        "compact-ledger",
        help="merge the ledger's small files; run it while no job runs",
    )
    compact_parser.set_defaults(command=_compact_ledger)
    return parser

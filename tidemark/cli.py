"""Command-line interface. Each job is a subcommand whose options come from the job's parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import InputError, TidemarkError
from tidemark.jobs import history, monitoring, profiling, scoring, training, uploads
from tidemark.operators.classifiers import MarginSettings, TreeSettings
from tidemark.operators.halving import Halving
from tidemark.operators.kernel import KernelSettings
from tidemark.operators.monitoring import AlertOptions
from tidemark.operators.tuning import Grid
from tidemark.plans.catalog import discover_queries
from tidemark.runtime import build_session
from tidemark.sources.sinks import read_result, write_result
from tidemark.streaming import alerts as alert_streams
from tidemark.streaming import customers as customer_streams
from tidemark.streaming import drift as drift_streams
from tidemark.streaming import history as history_streams
from tidemark.streaming import requests as request_streams
from tidemark.streaming import verdicts as verdict_streams
from tidemark.streaming.runner import Pace


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a data directory, optionally writing its result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise InputError(
            f"There is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if output is None:
        return result
    write_result(result, output, name)
    return read_result(spark, output, name, result.schema)


COMMANDS: dict[str, Callable[..., Any]] = {
    "build-profile": profiling.build_training_profile,
    "update-profile": profiling.update_profile,
    "extend-profile": profiling.extend_profile,
    "summarize-batches": profiling.summarize_new_batches,
    "profile-span": profiling.profile_span,
    "profile-weeks": profiling.profile_weeks,
    "detect-drift": monitoring.detect_drift,
    "compare-with-reference": monitoring.compare_with_reference,
    "monitor": monitoring.monitor_batches,
    "monitor-against-training": monitoring.monitor_against_training,
    "monitor-and-notify": monitoring.monitor_and_notify,
    "dispatch-alerts": monitoring.dispatch_alerts,
    "deliver-webhooks": monitoring.deliver_webhooks,
    "repair-alert-state": monitoring.repair_alert_state,
    "ingest-uploads": uploads.ingest_uploads,
    "monitor-uploads": uploads.monitor_uploads,
    "score-uploads": uploads.score_uploads,
    "score": scoring.score_batches,
    "score-margins": scoring.score_margins,
    "score-with-drift": scoring.score_batches_with_drift,
    "score-and-monitor": scoring.score_and_monitor,
    "score-requests": scoring.score_requests,
    "shadow-requests": scoring.shadow_requests,
    "score-customer": scoring.score_customer,
    "import-model": scoring.import_model,
    "describe-model": scoring.describe_model,
    "train": training.train_churn_model,
    "train-classifier": training.train_classifier,
    "compare-classifiers": training.compare_classifiers,
    "tune": training.tune_boosted_trees,
    "tune-by-halving": training.tune_by_halving,
    "publish-model": training.publish_model,
    "retrain": training.retrain,
    "load-runs": history.load_run_history,
    "load-drift-reports": history.load_drift_reports,
    "load-alert-log": history.load_alert_log,
    "upsert-runs": history.upsert_run_history,
    "refresh-history": history.refresh_report_history,
    "inventory-reports": history.inventory_reports,
    "refresh-dashboard": history.refresh_dashboard,
    "stream-monitor": drift_streams.start_batch_monitor,
    "stream-numeric-drift": drift_streams.start_daily_numeric_drift,
    "stream-categorical-drift": drift_streams.start_daily_categorical_drift,
    "stream-daily-verdicts": verdict_streams.start_daily_verdict_stream,
    "stream-cooldown": alert_streams.start_cooldown_stream,
    "stream-scoring": request_streams.start_scoring_stream,
    "stream-high-risk": customer_streams.start_high_risk_alert_stream,
    "stream-status-trend": history_streams.start_status_trend_stream,
    "query": run_query,
}

_REQUIRED = inspect.Parameter.empty
_CLI_PARAMETER_TYPES = ("str", "str | None", "Sequence[str]", "int", "float", "bool")
_OPTION_GROUPS = (
    AlertOptions,
    Pace,
    TreeSettings,
    MarginSettings,
    KernelSettings,
    Grid,
    Halving,
)


def _iter_cli_parameters(job: Callable[..., Any]) -> Iterator[tuple[str, Any]]:
    """Yield the name and default of each job parameter that can be set from the command line."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation in _CLI_PARAMETER_TYPES or isinstance(
            parameter.default, _OPTION_GROUPS
        ):
            yield parameter.name, parameter.default


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, _OPTION_GROUPS):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        element_type = type(default[0]) if default else str
        parser.add_argument(
            flag,
            type=element_type,
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    elif default is _REQUIRED or default is None:
        parser.add_argument(flag, required=default is _REQUIRED)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Churn scoring, drift detection and alerting."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter, default in _iter_cli_parameters(job):
            _add_option(subparser, parameter, default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show its result and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    job = COMMANDS[args["command"]]

    def resolve_argument(name: str, default: Any) -> Any:
        if isinstance(default, _OPTION_GROUPS):
            return type(default)(
                **{field: args[field] for field in dataclasses.asdict(default)}
            )
        return args[name]

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tidemark {args['command']}"
    )
    try:
        result = job(
            spark,
            **{
                name: resolve_argument(name, default)
                for name, default in _iter_cli_parameters(job)
            },
        )
    except TidemarkError as exc:
        print(f"tidemark: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(truncate=80)
    else:
        result.awaitTermination()
    return 0

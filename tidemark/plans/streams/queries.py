"""Queries that read a table as a stream and return the stream's final stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.alerting.queries import SUMMARY_COLUMN_ALIASES
from tidemark.runtime import new_work_dir
from tidemark.sources.tables import table_path
from tidemark.streaming import alerts, customers, history, requests, verdicts


def stream_daily_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's daily verdict, both at the close of the day and after corrections for late data."""
    output_dir = new_work_dir(spark, "stream")
    batch_rows_path, batch_files_path = (
        table_path(data_dir, name) for name in ("batch_rows", "batch_files")
    )
    verdicts.start_daily_verdict_stream(
        spark, batch_rows_path, batch_files_path, data_dir, output_dir
    ).awaitTermination()
    return verdicts.daily_verdicts(spark, output_dir).read(verdicts.VERDICTS_SCHEMA)


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cooldown decisions for the live alert stream."""
    output_dir = new_work_dir(spark, "stream")
    alerts.start_cooldown_stream(
        spark, table_path(data_dir, "alert_lines"), output_dir
    ).awaitTermination()
    return alerts.decisions(spark, output_dir)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request once as it arrives and return the daily risk counts."""
    requests_path = table_path(data_dir, "score_requests")
    output_dir = new_work_dir(spark, "stream")
    requests.start_scoring_stream(
        spark, requests_path, data_dir, output_dir
    ).awaitTermination()
    return requests.read_daily_risk(spark, output_dir)


def stream_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily status trend, updated incrementally as report files arrive."""
    output_dir = new_work_dir(spark, "stream")
    history.start_status_trend_stream(
        spark, table_path(data_dir, "report_files"), output_dir
    ).awaitTermination()
    return history.daily_runs(spark, output_dir).read(history.DAILY_RUNS_SCHEMA)


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a customer becomes high risk in the live score stream."""
    output_dir = new_work_dir(spark, "stream")
    customers.start_high_risk_alert_stream(
        spark, table_path(data_dir, "score_log"), output_dir
    ).awaitTermination()
    return customers.high_risk_alerts(spark, output_dir)

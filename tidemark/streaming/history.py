"""Incrementally update the daily status trend as report files arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.history import status_counts
from tidemark.sources import files, reports
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.tables import stream_parquet
from tidemark.streaming.runner import CATCH_UP, Pace, start

DAILY_RUNS_SCHEMA = """
    run_day date, total_runs bigint, critical_runs bigint, warning_runs bigint, ok_runs bigint,
    triggered_alerts bigint, samples_analyzed bigint"""


def daily_runs(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, "daily_runs", ["run_day"], "run_day")


def start_status_trend_stream(
    spark: SparkSession,
    report_files: str,
    output: str,
    json_files: bool = False,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Count runs by run date, reading from a ``report_files`` table or directories of JSON files."""
    if json_files:
        files_df = files.read_whole_files(
            files.stream_reader(spark, pace.files_per_trigger), report_files, "*.json"
        )
    else:
        files_df = stream_parquet(
            spark, report_files, "report_files", pace.files_per_trigger
        )
    daily_counts_df = (
        reports.parse_runs(files_df)
        .groupBy(col("run_at").cast("date").alias("run_day"))
        .agg(
            *status_counts(),
            count_if("alert_triggered").alias("triggered_alerts"),
            F.sum("samples_analyzed").alias("samples_analyzed"),
        )
    )
    return start(
        daily_counts_df,
        lambda updates_df, _: daily_runs(spark, output).upsert(updates_df),
        output,
        pace,
    )

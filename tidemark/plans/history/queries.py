"""Queries on monitoring report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tidemark.runtime import new_work_dir
from tidemark.sources import reports
from tidemark.sources.tables import read_table, table_path

BACKLOG_INCREMENTS = 3


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_runs(read_table(spark, data_dir, "report_files"))


def _read_drift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drift_reports(read_table(spark, data_dir, "report_files"))

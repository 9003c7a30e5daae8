"""Queries on monitoring runs and their alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tidemark.runtime import new_work_dir
from tidemark.sources import reports
from tidemark.sources.tables import read_table, table_path

REPLAY_COOLDOWN_MINUTES = 30
SUMMARY_COLUMN_ALIASES = {
    "samples_analyzed": "samples",
    "high_severity": "high_count",
    "medium_severity": "medium_count",
}

_DECISION_COLUMNS = (
    "overall_status",
    "alert_triggered",
    "alert_level",
    "alert_message",
    "verdict",
)


def _get_batch_paths(data_dir: str) -> dict[str, str]:
    return {
        "data": table_path(data_dir, "batch_rows"),
        "batch_files": table_path(data_dir, "batch_files"),
        "profile": data_dir,
    }

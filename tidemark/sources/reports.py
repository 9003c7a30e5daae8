"""Read monitoring report files: combined run reports and per-feature drift reports.

Each report kind has one declared schema covering all its versions; missing keys are read as null.
A file is a valid report only if it is a complete JSON object with an ISO ``timestamp``. When keys
outside the schema are also needed, files are parsed as VARIANT values instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tidemark.functions.alerts import NO_ALERT
from tidemark.functions.documents import parse_json_object, parse_variant
from tidemark.functions.sql import literal_sql
from tidemark.functions.times import parse_local_time
from tidemark.sources import files
from tidemark.sources.history import History
from tidemark.sources.tables import read_parquet

RUN_PREFIX = "combined_monitoring_report_"
DRIFT_PREFIX = "drift_report_"
# These sections are keyed by feature or category name.
DATA_SECTIONS = ("numeric_features", "categorical_features", "proportion_shifts")

SUMMARY_COUNTERS = (
    "total_features",
    "numeric_drifted",
    "categorical_drifted",
    "high_severity",
    "medium_severity",
)
_SUMMARY_SCHEMA = f"struct<{', '.join(f'{name}: bigint' for name in SUMMARY_COUNTERS)}, samples_analyzed: bigint>"
RUN_SCHEMA = f"""struct<
    batch_id: string,
    timestamp: string,
    run_metadata: struct<
        samples_analyzed: bigint, alert_policy: string, alert_cooldown_minutes: bigint>,
    input_metadata: struct<current_data_path: string, reference_data_path: string>,
    custom_detector: struct<overall_status: string, summary: {_SUMMARY_SCHEMA}, detailed_report: string>,
    alerting: struct<
        alert_triggered: boolean, alert_level: string, alert_id: string, enabled: boolean,
        suppressed: boolean, webhook_sent: boolean, webhook_attempts: bigint,
        webhook_error: string>>"""
_FEATURE_ENTRY_SCHEMA = """struct<
    status: string, severity: string, drift_detected: boolean, psi: double,
    train_mean: double, z_score: double, ks_statistic: double, ks_p_value: double,
    ks_included_in_overall: boolean,
    max_proportion_shift: double, chi2_statistic: double, chi2_p_value: double,
    new_categories: array<string>, n_new_categories: bigint,
    missing_categories: array<string>, n_missing_categories: bigint>"""
DRIFT_SCHEMA = f"""struct<
    timestamp: string,
    overall_status: string,
    summary: {_SUMMARY_SCHEMA},
    numeric_features: map<string, {_FEATURE_ENTRY_SCHEMA}>,
    categorical_features: map<string, {_FEATURE_ENTRY_SCHEMA}>>"""
_VERDICT_FIELDS = "overall_status: string, summary: struct<high_severity: bigint, medium_severity: bigint>"
_STATUS_SCHEMA = f"struct<timestamp: string, {_VERDICT_FIELDS}, custom_detector: struct<{_VERDICT_FIELDS}>>"


def read_report_table(spark: SparkSession, location: str) -> DataFrame | None:
    """Read ``report_files`` rows from a Parquet table or monitor history, or return ``None`` if neither exists."""
    if files.has_files_with_extension(spark, location, "parquet"):
        return read_parquet(spark, location, "report_files")
    history = History(spark, location)
    return history.report_files() if history.drift_reports.exists() else None


def read_report_files(spark: SparkSession, location: str) -> DataFrame:
    """Read ``report_files`` rows from a Parquet table, monitor history, or directories of JSON files."""
    table_df = read_report_table(spark, location)
    return (
        files.read_whole_files(spark.read, location, "*.json")
        if table_df is None
        else table_df
    )


def read_report_files_including_empty(spark: SparkSession, location: str) -> DataFrame:
    """Like :func:`read_report_files`, but include zero-byte files at the cost of a second directory listing."""
    if (table_df := read_report_table(spark, location)) is not None:
        return table_df
    empty_files_df = (
        files.list_whole_files(spark, location, "*.json")
        .filter("n_bytes = 0")
        .drop("n_bytes", "uri")
    )
    return read_report_files(spark, location).unionByName(
        empty_files_df.withColumn("file_text", lit(""))
    )


def _has_report_file_name(prefix: str) -> Column:
    return col("file_name").startswith(prefix) & col("file_name").endswith(".json")


def report_kind() -> Column:
    """Classify each file as ``drift`` or ``combined`` by its ``file_name``; null for other files."""
    return when(_has_report_file_name(DRIFT_PREFIX), "drift").when(
        _has_report_file_name(RUN_PREFIX), "combined"
    )


def _parse_reports(files_df: DataFrame, prefix: str, schema: str) -> DataFrame:
    """Parse files matching ``prefix`` into ``report`` and ``reported_at`` columns, null where parsing fails."""
    matching_df = files_df.filter(_has_report_file_name(prefix))
    parsed_df = matching_df.withColumn("report", parse_json_object("file_text", schema))
    return parsed_df.withColumn(
        "reported_at", parse_local_time(col("report.timestamp"))
    )


def _report_field_or_default(path: str, default: str | int) -> Column:
    return expr(
        f"coalesce(report.{path}, {literal_sql(default)}) AS {path.rpartition('.')[2]}"
    )


def parse_runs(files_df: DataFrame) -> DataFrame:
    """Return one flattened row per valid combined report."""
    valid_df = _parse_reports(files_df, RUN_PREFIX, RUN_SCHEMA).dropna(
        subset="reported_at"
    )
    return valid_df.select(
        "file_id",
        "folder",
        "modified_at",
        col("report.batch_id").alias("run_name"),
        col("reported_at").alias("run_at"),
        _report_field_or_default("custom_detector.overall_status", "UNKNOWN"),
        "report.custom_detector.detailed_report",
        *(
            _report_field_or_default(f"custom_detector.summary.{name}", 0)
            for name in SUMMARY_COUNTERS
        ),
        _report_field_or_default("run_metadata.samples_analyzed", 0),
        "report.run_metadata.alert_policy",
        "report.run_metadata.alert_cooldown_minutes",
        "report.input_metadata.*",
        _report_field_or_default("alerting.alert_triggered", False),
        _report_field_or_default("alerting.alert_level", NO_ALERT),
        "report.alerting.alert_id",
        _report_field_or_default("alerting.enabled", True),
        _report_field_or_default("alerting.suppressed", False),
        _report_field_or_default("alerting.webhook_sent", False),
        "report.alerting.webhook_attempts",
        "report.alerting.webhook_error",
    )


def drift_reports(files_df: DataFrame) -> DataFrame:
    """Return one row per valid drift report, leaving its features nested."""
    valid_df = _parse_reports(files_df, DRIFT_PREFIX, DRIFT_SCHEMA).dropna(
        subset="reported_at"
    )
    return valid_df.select(
        "file_id",
        "folder",
        "file_name",
        "reported_at",
        _report_field_or_default("overall_status", "UNKNOWN"),
        *(
            _report_field_or_default(f"summary.{name}", 0)
            for name in (*SUMMARY_COUNTERS, "samples_analyzed")
        ),
        "report.numeric_features",
        "report.categorical_features",
    )


def find_unreadable_files(files_df: DataFrame, prefix: str) -> DataFrame:
    """Return files that match ``prefix`` but are not valid reports, with the failure reason."""
    parsed_df = _parse_reports(
        files_df, prefix, RUN_SCHEMA if prefix == RUN_PREFIX else DRIFT_SCHEMA
    )
    reason = when(col("report").isNull(), "no whole JSON report").otherwise(
        "no ISO timestamp"
    )
    return parsed_df.filter(col("reported_at").isNull()).select(
        "file_id", "folder", "file_name", "modified_at", reason.alias("reason")
    )


def with_status_columns(files_df: DataFrame) -> DataFrame:
    """Add ``is_readable`` and, for readable files, the report time, status and severity counts.

    Expects files with a known ``kind``. Any complete JSON object counts as readable, regardless of its timestamp.
    """

    def get_status_field(path: str, default: str | int) -> Column:
        field_sql = f"if(kind = 'drift', report.{path}, report.custom_detector.{path})"
        return expr(
            f"if(report IS NULL, NULL, coalesce({field_sql}, {literal_sql(default)}))"
        )

    columns = {
        "is_readable": col("report").isNotNull(),
        "reported_at": parse_local_time(col("report.timestamp")),
        "overall_status": get_status_field("overall_status", "UNKNOWN"),
        **{
            name: get_status_field(f"summary.{name}", 0)
            for name in ("high_severity", "medium_severity")
        },
    }
    return (
        files_df.withColumn("report", parse_json_object("file_text", _STATUS_SCHEMA))
        .withColumns(columns)
        .drop("report")
    )


def parse_variant_reports(files_df: DataFrame) -> DataFrame:
    """Add ``kind`` to files of both report kinds and parse their text as a VARIANT ``document``, null if malformed."""
    matching_df = files_df.withColumn("kind", report_kind()).dropna(subset="kind")
    return matching_df.withColumn("document", parse_variant("file_text")).drop(
        "file_text"
    )


def report_version() -> Column:
    """Return ``newer`` if ``document`` has its kind's most recently added key, even if null; otherwise ``older``."""
    entries_sql = "map_values(try_variant_get(document, '$.numeric_features', 'map<string, variant>'))"
    is_newer_drift = f"exists({entries_sql}, entry -> try_variant_get(entry, '$.ks_included_in_overall') IS NOT NULL)"
    is_newer_run = (
        "try_variant_get(document, '$.run_metadata.alert_cooldown_minutes') IS NOT NULL"
    )
    return expr(
        f"if(if(kind = 'drift', {is_newer_drift}, {is_newer_run}), 'newer', 'older')"
    )

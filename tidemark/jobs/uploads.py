"""Jobs for the CSV files that analysts upload. A file overwritten with different content counts as a new upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    min_by,
    right,
    size,
    substring_index,
    when,
)

from tidemark.customers import CUSTOMER_COLUMNS
from tidemark.functions.times import format_compact
from tidemark.jobs.monitoring import against_profile, examine, monitor
from tidemark.jobs.scoring import write_predictions
from tidemark.operators.monitoring import DEFAULT_OPTIONS, AlertOptions
from tidemark.operators.scoring import score_rows
from tidemark.operators.uploads import (
    Uploads,
    parse_customer_records,
    header_diagnostics,
    records_to_columns,
)
from tidemark.runtime import materialize, run_concurrently
from tidemark.sources import files
from tidemark.sources.batches import Batches, conform_to_schema, read_uploads
from tidemark.sources.history import History
from tidemark.sources.models import load_any_model
from tidemark.sources.profiles import load_profile
from tidemark.sources.sinks import insert_if_absent, read_result, write_result

RECORD_KEY = ("upload_id", "record_no")
FINISHED_UPLOADS_TABLE = "finished_uploads"
LOADED_UPLOADS_TABLE = "loaded_uploads"
QUARANTINE_TABLE = "quarantined_records"
_FINISHED_SCHEMA = """
    upload_id bigint, run_name string, overall_status string, samples bigint, high_count bigint,
    medium_count bigint, alert_level string, file_name string, error string"""


def _select_quarantined(records_df: DataFrame) -> DataFrame:
    return records_df.filter("status = 'QUARANTINED'").select(
        *RECORD_KEY, "fields", "reason"
    )


def ingest_uploads(
    spark: SparkSession, uploads: str, output: str, map_columns: bool = False
) -> DataFrame:
    """Load uploaded files into one typed customer table, quarantining malformed records.

    Previously loaded uploads are skipped by id, and only the records of new uploads are returned.
    Each run writes one numbered ``load`` partition and marks its uploads as loaded last. A retry after
    an interrupted run reuses the load number, so it overwrites any partial output.
    """
    load_id = files.count_glob_matches(
        spark, f"{output}/{LOADED_UPLOADS_TABLE}/load=*/_SUCCESS"
    )
    loaded_df = read_result(
        spark, output, LOADED_UPLOADS_TABLE, "upload_id bigint, load int"
    ).filter(col("load") < load_id)
    pending_uploads = read_uploads(spark, uploads, map_columns).without(loaded_df)
    records_df = materialize(parse_customer_records(pending_uploads))
    customers_df = records_df.filter("status = 'LOADED'").select(
        *RECORD_KEY, *CUSTOMER_COLUMNS
    )
    run_concurrently(
        spark,
        lambda: write_result(customers_df, output, f"customers/load={load_id}"),
        lambda: write_result(
            _select_quarantined(records_df),
            output,
            f"{QUARANTINE_TABLE}/load={load_id}",
        ),
    )
    write_result(
        pending_uploads.files.select("upload_id", "file_name", "uploaded_at"),
        output,
        f"{LOADED_UPLOADS_TABLE}/load={load_id}",
    )
    return records_df.drop("fields", "reason")


def score_uploads(
    spark: SparkSession,
    uploads: str,
    model: str,
    output: str,
    map_columns: bool = False,
) -> DataFrame:
    """Score the records of uploaded files and write them, with their predictions, as CSV with a header.

    Records with too many fields are quarantined. ``upload_headers`` lists each file's renamed columns
    and missing features. Model inputs for missing features default to 0.
    """
    churn_model = load_any_model(spark, model)
    all_uploads = read_uploads(spark, uploads, map_columns)
    diagnostics = header_diagnostics()
    count_columns = (
        size(column).alias(name)
        for name, column in zip(("n_renamed", "n_missing"), diagnostics.values())
    )
    records_df = materialize(
        records_to_columns(all_uploads, CUSTOMER_COLUMNS, *count_columns)
    )
    scored_df = score_rows(
        records_df.filter("status = 'LOADED'").drop("status", "fields", "reason"),
        churn_model,
    )
    headers_df = all_uploads.files.withColumns(diagnostics).select(
        "upload_id", "file_name", *diagnostics
    )
    stored_df, *_ = run_concurrently(
        spark,
        lambda: write_predictions(scored_df, output),
        lambda: write_result(_select_quarantined(records_df), output, QUARANTINE_TABLE),
        lambda: write_result(headers_df, output, "upload_headers"),
    )
    return stored_df


def monitor_uploads(
    spark: SparkSession,
    uploads: str,
    profile: str,
    history: str,
    options: AlertOptions = DEFAULT_OPTIONS,
    map_columns: bool = False,
) -> DataFrame:
    """Monitor each uploaded file as one batch, recording a malformed file's error without failing the others.

    Marking an upload as finished is the last step, and finished uploads are never reprocessed.
    """
    training_profile = load_profile(spark, profile)
    all_uploads = read_uploads(spark, uploads, map_columns)

    def read_finished_uploads() -> DataFrame:
        return read_result(spark, history, FINISHED_UPLOADS_TABLE, _FINISHED_SCHEMA)

    pending_uploads = all_uploads.without(read_finished_uploads())
    records_df = materialize(
        records_to_columns(
            pending_uploads, [*training_profile.numeric, *training_profile.categories]
        )
    )
    validation_df = materialize(_validate_uploads(pending_uploads, records_df))
    column_mapping = {
        "upload_id": "batch_id",
        "run_name": "batch_name",
        "uploaded_at": "arrived_at",
    }
    batches = Batches(
        records_df.withColumnsRenamed(column_mapping),
        conform_to_schema(
            validation_df.filter(col("error").isNull()).withColumnsRenamed(
                column_mapping
            ),
            "batch_files",
        ),
    )
    input_paths = {"current_data_path": uploads, "training_stats_path": profile}
    drift_results = against_profile(
        examine(batches, training_profile), training_profile, profile
    )
    runs_df = monitor(drift_results, History(spark, history), input_paths, options)

    results_df = validation_df.join(
        runs_df.drop("run_name"), col("upload_id") == col("batch_id"), "left"
    ).select(
        "upload_id",
        "run_name",
        coalesce("overall_status", lit("FAILED")).alias("overall_status"),
        col("samples_analyzed").alias("samples"),
        col("high_severity").alias("high_count"),
        col("medium_severity").alias("medium_count"),
        "alert_level",
        "file_name",
        "error",
    )
    insert_if_absent(results_df, history, FINISHED_UPLOADS_TABLE, ["upload_id"])
    return read_finished_uploads().join(
        all_uploads.files.select("upload_id"), "upload_id", "semi"
    )


def _validate_uploads(uploads: Uploads, records_df: DataFrame) -> DataFrame:
    """Return each upload's run name and header, and any ``error`` that prevents it from being monitored."""
    first_error = min_by(
        format_string("record %d has %s", "record_no", "reason"), "record_no"
    )
    errors_df = (
        records_df.dropna(subset="reason")
        .groupBy("upload_id")
        .agg(first_error.alias("fault"))
    )
    stem = substring_index("file_name", ".", 1)
    time_suffix = right(format_compact("uploaded_at"), lit(6))
    return (
        uploads.files.drop("file_text")
        .join(errors_df, "upload_id", "left")
        .withColumns(
            {
                "run_name": concat_ws("_", lit("ui"), stem, time_suffix),
                "error": when(array_size("header_columns") == 0, "no header").otherwise(
                    col("fault")
                ),
            }
        )
    )

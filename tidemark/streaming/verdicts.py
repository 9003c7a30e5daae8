"""Streaming drift verdicts per feed and day, with corrections for late rows.

Rows are counted in one-day event-time windows. The watermark lags the latest event time by the closing
delay, and Spark evicts a window's state once the watermark passes it, so only open days are kept in state.

Rows excluded from the windowed aggregation are handled as corrections: they are counted per micro-batch
and stored alongside the day's other counts. This covers late rows, rows with future timestamps (which
must not advance the watermark), and on-time rows whose file is read after their window has expired.
Verdicts are always computed from all stored counts for the day, so micro-batch order doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from tidemark.errors import InputError
from tidemark.functions import sql
from tidemark.functions.times import utc_date
from tidemark.operators.detector import BATCH_KEYS, count_values, grade_values
from tidemark.operators.grading import summarize_batches
from tidemark.operators.joins import join_lookup
from tidemark.operators.profile import Profile
from tidemark.runtime import materialize
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.profiles import load_profile
from tidemark.sources.sinks import read_result, write_result
from tidemark.sources.tables import (
    SCHEMAS,
    read_parquet,
    read_streamed_files,
    stream_parquet,
)
from tidemark.streaming.counters import upsert_counts
from tidemark.streaming.drift import counted_features
from tidemark.streaming.runner import CATCH_UP, Pace, start

FEED_DAY_KEYS = ("feed", "event_day")
VERDICTS_SCHEMA = """
    feed string, event_day date, n_rows bigint, n_late bigint, first_status string, final_status string,
    high_count bigint, medium_count bigint"""

# A day's counts are keyed by `part`: this sentinel for windowed counts, or the micro-batch ID for corrections.
_WINDOW_PART = -1


def daily_verdicts(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, output, "daily_verdicts", FEED_DAY_KEYS, "trunc(event_day, 'week')"
    )


def rows_set_aside(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows quarantined for having no feed or event day, with the ``reason`` for each."""
    return read_result(
        spark, output, "rows_set_aside", f"{SCHEMAS['batch_rows']}, reason string"
    )


def start_daily_verdict_stream(
    spark: SparkSession,
    data: str,
    batch_files: str,
    profile: str,
    output: str,
    closing_hours: int = 24,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Start a query that grades drift per feed and UTC day, updating verdicts as late rows arrive.

    A day closes ``closing_hours`` after it ends, and a row is late if its batch arrived at or after that time.
    ``first_status`` excludes late rows and is null if all rows are late; ``final_status`` and the counts cover all rows.
    """
    if closing_hours < 0:
        raise InputError("A day can't close before its end")
    training_profile = load_profile(spark, profile)
    features = counted_features(training_profile)
    arrivals = read_parquet(spark, batch_files, "batch_files").select(
        "batch_id", "feed", "arrived_at"
    )
    arrivals = materialize(arrivals.dropna())
    counts_table = KeyedTable(
        spark,
        output,
        "day_counts",
        [*FEED_DAY_KEYS, "part", "feature", "category"],
        "event_day",
    )

    def process_corrections(
        uris: list[str], open_days: DataFrame, micro_batch_id: int
    ) -> DataFrame:
        rows = _assign_event_windows(
            read_streamed_files(spark, data, uris, "batch_rows"),
            arrivals,
            closing_hours,
        )
        rows = join_lookup(
            rows,
            open_days.withColumn("is_open", lit(True)),
            FEED_DAY_KEYS,
            "left",
            stored=True,
        )
        excluded_rows = materialize(
            rows.filter("(fits_window AND is_open) IS NOT TRUE").drop(
                "fits_window", "is_open"
            )
        )
        quarantined_rows = excluded_rows.dropna(subset="reason").drop(
            "event_day", "is_late"
        )
        write_result(
            quarantined_rows, output, f"rows_set_aside/delivery={micro_batch_id}"
        )
        counts = count_values(
            excluded_rows.filter("reason IS NULL"),
            features,
            [*FEED_DAY_KEYS, "is_late"],
        )
        return counts.selectExpr("*", f"{micro_batch_id}L AS part")

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        micro_batch = materialize(micro_batch.distinct())
        if micro_batch.isEmpty():
            return
        window_updates = micro_batch.filter("file IS NULL").drop("file")
        open_days = window_updates.select(*FEED_DAY_KEYS).distinct()
        unmatched_files = micro_batch.dropna(subset="file").join(
            open_days, list(FEED_DAY_KEYS), "left_anti"
        )
        counts = window_updates.selectExpr(
            "*", "false AS is_late", f"{_WINDOW_PART}L AS part"
        )
        # Safe to collect: this is a subset of the micro-batch's file list, which the driver already holds.
        if uris := [
            uri for (uri,) in unmatched_files.select("file").distinct().collect()
        ]:
            counts = materialize(
                counts.unionByName(process_corrections(uris, open_days, micro_batch_id))
            )
        daily_verdicts(spark, output).upsert(
            _compute_daily_verdicts(
                upsert_counts(counts_table, counts, FEED_DAY_KEYS), training_profile
            )
        )

    input_rows = _assign_event_windows(
        stream_parquet(spark, data, "batch_rows", pace.files_per_trigger),
        arrivals,
        closing_hours,
    )
    on_time_rows = input_rows.filter("fits_window").withWatermark(
        "recorded_at", f"{closing_hours} hours"
    )
    window_counts = count_values(
        on_time_rows.withColumn("day", window("recorded_at", "1 day")),
        features,
        ["day", *FEED_DAY_KEYS],
    )
    # Also emit each row's source file and target window, to identify files with rows the aggregation excluded.
    file_windows = input_rows.selectExpr(
        "file", *(f"if(fits_window, {key}, NULL) AS {key}" for key in FEED_DAY_KEYS)
    )
    return start(
        window_counts.drop("day").unionByName(file_windows, allowMissingColumns=True),
        process_micro_batch,
        output,
        pace,
    )


def _assign_event_windows(
    source_rows: DataFrame, arrivals: DataFrame, closing_hours: int
) -> DataFrame:
    """Add each row's source ``file``, feed, event day, ``is_late``, ``fits_window`` and quarantine ``reason``, if any."""
    is_late = f"unix_seconds(arrived_at) >= ((unix_date(event_day) + 1L) * 24 + {closing_hours}) * 3600"
    routing_columns = sql.columns(
        is_late=is_late,
        fits_window=f"NOT ({is_late}) AND recorded_at <= arrived_at",
        reason="CASE WHEN feed IS NULL THEN 'unknown batch' WHEN recorded_at IS NULL THEN 'no recorded_at' END",
    )
    enriched_rows = join_lookup(
        source_rows.selectExpr("*", "_metadata.file_path AS file"),
        arrivals,
        BATCH_KEYS,
        "left",
        stored=True,
    )
    return enriched_rows.withColumn("event_day", utc_date("recorded_at")).withColumns(
        routing_columns
    )


def _compute_daily_verdicts(counts: DataFrame, profile: Profile) -> DataFrame:
    """Aggregate the partial counts and grade each feed and day twice: excluding and including late rows."""
    keys = [*FEED_DAY_KEYS, "is_final"]
    is_final = explode(expr("if(is_late, array(true), array(false, true))"))
    weighted_mean = "try_divide(sum(n_values * new_mean), sum(n_values))"
    totals = counts.withColumn("is_final", is_final).groupBy(
        *keys, "feature", "category"
    )
    totals = materialize(
        totals.agg(
            *sql.to_aliased_columns(
                n="sum(n)", n_values="sum(n_values)", new_mean=weighted_mean
            )
        )
    )
    verdict_aggregates = sql.to_aliased_columns(
        n_rows="max(samples_analyzed)",
        n_late="sum(if(is_final, samples_analyzed, -samples_analyzed))",
        first_status="max(if(is_final, NULL, overall_status))",
        final_status="max_by(overall_status, is_final)",
        high_count="max_by(high_severity, is_final)",
        medium_count="max_by(medium_severity, is_final)",
    )
    return (
        summarize_batches(grade_values(totals, profile, keys), keys)
        .groupBy(*FEED_DAY_KEYS)
        .agg(*verdict_aggregates)
    )

"""Jobs that build and update the training profile, and profile incoming batches over date ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tidemark.customers import CUSTOMER_FEATURES, Features
from tidemark.errors import InputError
from tidemark.functions.times import utc_date, utc_week_start_sql
from tidemark.operators.preparation import filter_complete_rows
from tidemark.operators.profile import Profile, build_profile, merge_profile
from tidemark.operators.summaries import (
    SUMMARY,
    describe_summaries,
    merge_summaries,
    rolling_profiles,
    summarize_numbers,
)
from tidemark.runtime import materialize
from tidemark.sources.batches import read_batches, read_training_rows
from tidemark.sources.keyed import KeyedTable
from tidemark.sources.profiles import load_profile, save_profile

_BATCH_SUMMARY_SCHEMA = f"batch_id bigint, feed string, arrived_at timestamp, {SUMMARY}"


def publish_profile(
    df: DataFrame, output: str, features: Features = CUSTOMER_FEATURES
) -> DataFrame:
    """Profile a DataFrame, save the profile to the ``output`` directory and return it as a DataFrame."""
    return _save_profile_table(build_profile(df, features), output)


def _save_profile_table(profile_df: DataFrame, output: str) -> DataFrame:
    profile_df = materialize(profile_df)
    save_profile(profile_df, output)
    return profile_df.drop("sketch")


def _load_base_profile(spark: SparkSession, profile: str, output: str) -> Profile:
    if profile.rstrip("/") == output.rstrip("/"):
        raise InputError("The merged profile needs a location of its own")
    return load_profile(spark, profile)


def build_training_profile(
    spark: SparkSession, training: str, output: str, map_columns: bool = False
) -> DataFrame:
    """Profile the complete rows of a training file."""
    complete_df = filter_complete_rows(
        read_training_rows(spark, training, map_columns, output)
    )
    return publish_profile(
        materialize(complete_df.select(*CUSTOMER_FEATURES.names)), output
    )


def update_profile(
    spark: SparkSession,
    profile: str,
    new_rows: str,
    output: str,
    map_columns: bool = False,
) -> DataFrame:
    """Merge new training rows into a stored profile and save the result to a separate path.

    The stored profile is never modified, so reruns are idempotent and do not double-count rows.
    """
    base_profile = _load_base_profile(spark, profile, output)
    complete_df = filter_complete_rows(
        read_training_rows(spark, new_rows, map_columns, output)
    )
    return _save_profile_table(merge_profile(base_profile, complete_df), output)


def extend_profile(
    spark: SparkSession, profile: str, data: str, output: str, map_columns: bool = False
) -> DataFrame:
    """Extend the baseline by merging the complete, labelled rows of incoming batches into a stored profile.

    As with ``update-profile``, the result is saved to a separate path and the original rows aren't needed.
    """
    base_profile = _load_base_profile(spark, profile, output)
    complete_df = filter_complete_rows(
        read_batches(spark, data, None, map_columns, output).rows
    )
    return _save_profile_table(merge_profile(base_profile, complete_df), output)


def _get_summary_table(spark: SparkSession, directory: str) -> KeyedTable:
    week_sql = utc_week_start_sql("arrived_at")
    return KeyedTable(
        spark,
        directory,
        "batch_summaries",
        ["batch_id", "feature"],
        week_sql,
        keys_move=True,
    )


def _read_summaries(spark: SparkSession, directory: str) -> DataFrame:
    table = _get_summary_table(spark, directory)
    if not table.exists():
        raise InputError(f"There are no summaries of batches at {directory}")
    return table.read(_BATCH_SUMMARY_SCHEMA)


def summarize_new_batches(
    spark: SparkSession,
    data: str,
    summaries: str,
    batch_files: str | None = None,
    features: Features = CUSTOMER_FEATURES,
    map_columns: bool = False,
) -> DataFrame:
    """Append a compact summary for each new batch and numeric feature, and return all stored summaries.

    Each batch is summarized only when it is first seen, so stored summaries are immutable and reruns
    are idempotent.
    """
    table = _get_summary_table(spark, summaries)
    batches = read_batches(spark, data, batch_files, map_columns, summaries)
    feature = explode(lit(list(features.numeric))).alias("feature")
    new_keys_df = materialize(
        table.unknown(batches.files.select("batch_id", "feed", "arrived_at", feature))
    )
    table.append(summarize_numbers(batches.rows, new_keys_df, features.numeric))
    return table.read(_BATCH_SUMMARY_SCHEMA)


def profile_span(
    spark: SparkSession,
    summaries: str,
    first_day: str | None = None,
    last_day: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Profile the batches that arrived in an inclusive UTC date range, for one or all feeds, using only summaries."""
    summaries_df = _read_summaries(spark, summaries)
    try:
        start_date = date.fromisoformat(first_day or str(date.min))
        end_date = date.fromisoformat(last_day or str(date.max))
    except ValueError as exc:
        raise InputError(f"Days are written like 2025-06-30: {exc}") from exc
    summaries_df = summaries_df.filter(
        utc_date("arrived_at").between(str(start_date), str(end_date))
    )
    return describe_summaries(
        merge_summaries(
            summaries_df if feed is None else summaries_df.filter(col("feed") == feed)
        )
    )


def profile_weeks(spark: SparkSession, summaries: str, weeks: int = 4) -> DataFrame:
    """Profile a rolling window of weeks as of each week's end, per feed and overall, using only batch summaries."""
    return rolling_profiles(_read_summaries(spark, summaries), weeks)

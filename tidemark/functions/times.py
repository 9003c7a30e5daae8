"""Timestamp parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, regexp_extract, trunc, when
from pyspark.sql.types import TimestampType

MICROS_PER_MINUTE = 60_000_000

_ISO_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def parse_local_time(text: Column) -> Column:
    """Parse ``2025-03-22T02:44:37[.fff]`` as a TIMESTAMP_NTZ, ignoring any UTC offset; null if invalid."""
    return regexp_extract(
        text, rf"({_ISO_TIME_PATTERN}){_OFFSET_PATTERN}?\z", 1
    ).try_cast("timestamp_ntz")


def parse_instant(text: Column) -> Column:
    """Parse ``2025-03-22T00:44:37[.fff]`` with an offset or ``Z`` as a microsecond timestamp; null if invalid."""
    return when(
        text.rlike(rf"{_ISO_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def _format_utc_sql(timestamp: str) -> str:
    """Build SQL that formats a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ'1970-01-01'))"


def _utc_date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_date(timestamp: str) -> Column:
    return expr(_utc_date_sql(timestamp))


def utc_week_start_sql(timestamp: str) -> str:
    """Build SQL for the Monday on or before a timestamp's UTC date."""
    return f"trunc({_utc_date_sql(timestamp)}, 'week')"


def local_week_start_sql(local_time: str) -> str:
    """Build SQL for the Monday on or before the local date of an ISO 8601 string or TIMESTAMP_NTZ."""
    return f"trunc(date(left(string({local_time}), 10)), 'week')"


def interpret_as_utc(local_time: str) -> Column:
    """Interpret a local time as a UTC timestamp, preserving wall-clock differences between values."""
    return expr(f"to_timestamp_ltz(string({local_time}) || 'Z')")


def calendar_date(df: DataFrame, column_name: str) -> Column:
    """Return the UTC date of a TIMESTAMP column, or cast a column of any other type directly to a date."""
    if isinstance(df.schema[column_name].dataType, TimestampType):
        return utc_date(column_name)
    return col(column_name).cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def format_utc_time(timestamp: str) -> Column:
    """Format a timestamp as ``2025-05-01T08:00:00.250000`` in UTC, omitting the fraction for whole seconds."""
    fraction = f"'.' || lpad(string(nullif(pmod(unix_micros({timestamp}), 1000000), 0)), 6, '0')"
    return expr(
        f"replace({_format_utc_sql(timestamp)}, ' ', 'T') || coalesce({fraction}, '')"
    )


def format_instant(timestamp: str) -> Column:
    """Format a timestamp like :func:`format_utc_time`, plus the UTC offset. Inverse of :func:`parse_instant`."""
    return concat(format_utc_time(timestamp), lit("+00:00"))


def format_compact(timestamp: str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` in UTC, as used in run names."""
    return expr(f"translate({_format_utc_sql(timestamp)}, ' -:', '_')")

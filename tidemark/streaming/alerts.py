"""Apply cooldown suppression to a stream of alert log lines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, when
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.alerts import suppression_reason
from tidemark.functions.times import MICROS_PER_MINUTE
from tidemark.operators.cooldown import apply_cooldown
from tidemark.sources.alert_log import logged_alerts
from tidemark.sources.sinks import read_result, write_result
from tidemark.streaming.keyed_state import (
    SLICE_COL,
    StateRule,
    running_latest_masks,
    start_stateful_stream,
    read_rate_limited_stream,
)
from tidemark.streaming.runner import CATCH_UP, Pace

DECISIONS_SCHEMA = """
    line_id bigint, fingerprint string, emitted_at timestamp, outcome string,
    suppression_reason string"""


def decisions(spark: SparkSession, output: str) -> DataFrame:
    return read_result(spark, output, "decisions", DECISIONS_SCHEMA)


def build_cooldown_rule(cooldown_minutes: int) -> StateRule:
    """Build a state rule that tracks the last sent time for each fingerprint."""
    cooldown_micros = max(cooldown_minutes * MICROS_PER_MINUTE, 1)

    def find_send_candidates(alerts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return indices of alerts newer than all preceding ones for their key; the rest are always suppressed."""
        return np.flatnonzero(running_latest_masks(alerts["emitted_at"], keys)[1])

    def update_last_sent(state: tuple | None, alerts: np.ndarray) -> tuple:
        timestamps = alerts["emitted_at"]
        (last_sent,) = state or timestamps[:1]
        while (
            next_index := timestamps.searchsorted(last_sent + cooldown_micros)
        ) < len(timestamps):
            last_sent = timestamps[next_index]
        return (int(last_sent),)

    event_dtype = np.dtype([("emitted_at", "i8")])
    state_dtype = np.dtype([("sent_at", "i8")])
    return StateRule(
        "fingerprint",
        "line_id",
        event_dtype,
        state_dtype,
        find_send_candidates,
        update_last_sent,
    )


def start_cooldown_stream(
    spark: SparkSession,
    alert_lines: str,
    output: str,
    cooldown_minutes: int = 30,
    forget_after_seconds: int = 0,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Apply the cooldown to alerts in ``line_id`` order. Decisions are final, and late alerts are suppressed.

    Last sent times are retained indefinitely, or until the fingerprint has been inactive for
    ``forget_after_seconds``. State expiry can't be enabled or disabled after the stream's first run.
    """

    def write_decisions(
        alerts_df: DataFrame, initial_states_df: DataFrame, micro_batch_id: int
    ) -> None:
        keys = ["fingerprint", SLICE_COL]
        minutes = lit(cooldown_minutes)
        suppressed = col("suppressed")
        cooldown_columns = {
            "last_sent": timestamp_micros("sent_at"),
            "cooldown_minutes": minutes,
        }
        joined_df = alerts_df.join(initial_states_df, keys, "left").withColumns(
            cooldown_columns
        )
        decisions_df = apply_cooldown(
            joined_df, keys, "line_id", in_id_order=True
        ).select(
            *alerts_df.drop(SLICE_COL).columns,
            when(suppressed, "SUPPRESSED").otherwise("SENT").alias("outcome"),
            suppression_reason(suppressed, minutes).alias("suppression_reason"),
        )
        write_result(decisions_df, output, f"decisions/delivery={micro_batch_id}")

    alert_log_df = logged_alerts(
        read_rate_limited_stream(spark, alert_lines, "alert_lines", pace)
    )
    alerts_df = alert_log_df.select("line_id", "fingerprint", "emitted_at")
    return start_stateful_stream(
        alerts_df,
        build_cooldown_rule(cooldown_minutes),
        write_decisions,
        output,
        pace,
        forget_after_seconds,
    )

"""Generate high-risk customer alerts for the retention team from a stream of live scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.risk import RISK_BANDS
from tidemark.operators.score_log import track_risk_transitions, live_customer_scores
from tidemark.sources.sinks import read_result, write_result
from tidemark.streaming.keyed_state import (
    SLICE_COL,
    StateRule,
    running_latest_masks,
    start_stateful_stream,
    read_rate_limited_stream,
)
from tidemark.streaming.runner import CATCH_UP, Pace

ALERTS_SCHEMA = """
    score_id bigint, customer_id string, scored_at timestamp, probability double,
    previous_probability double, alert_no bigint"""


def _may_change_state(scores: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return indices of in-order scores that have a new timestamp, change risk band, or are a customer's last."""
    is_latest, is_strictly_later = running_latest_masks(scores["scored_at"], keys)
    indices = np.flatnonzero(is_latest)
    changes_band = np.diff(
        scores["probability"][indices] > RISK_BANDS.high, prepend=False
    )
    return indices[
        is_strictly_later[indices]
        | changes_band
        | (np.diff(keys[indices], append=-1) != 0)
    ]


def _update_score_state(state: tuple | None, scores: np.ndarray) -> tuple:
    was_high, alert_no = False, 0
    if state:
        score_id, scored_at, probability, alert_no = state
        was_high = probability > RISK_BANDS.high
        scores = scores[
            (scores["score_id"] > score_id) & (scores["scored_at"] >= scored_at)
        ]
    if not len(scores):
        return state
    is_high = np.concatenate([[was_high], scores["probability"] > RISK_BANDS.high])
    return *scores[-1].item(), alert_no + int(
        np.count_nonzero(is_high[1:] > is_high[:-1])
    )


# Per-customer state: the current score and the sequence number of the latest alert.
CURRENT_SCORE_RULE = StateRule(
    "customer_id",
    "score_id",
    np.dtype([("score_id", "i8"), ("scored_at", "i8"), ("probability", "f8")]),
    np.dtype(
        [
            ("score_id", "i8"),
            ("scored_at", "i8"),
            ("probability", "f8"),
            ("alert_no", "i8"),
        ]
    ),
    _may_change_state,
    _update_score_state,
)


def high_risk_alerts(spark: SparkSession, output: str) -> DataFrame:
    return read_result(spark, output, "high_risk_alerts", ALERTS_SCHEMA)


def start_high_risk_alert_stream(
    spark: SparkSession,
    scores: str,
    output: str,
    forget_after_seconds: int = 0,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Log an alert whenever a customer's current live score becomes high risk. Scores must arrive in ID order.

    Customer state is retained indefinitely, or until the customer hasn't been scored for ``forget_after_seconds``.
    State expiry can't be enabled or disabled after the stream's first run.
    """

    def write_alerts(
        scores_df: DataFrame, initial_states_df: DataFrame, micro_batch_id: int
    ) -> None:
        current_scores_df = initial_states_df.withColumn(
            "scored_at", timestamp_micros("scored_at")
        )
        alerts_df = track_risk_transitions(
            scores_df, current_scores_df, ["customer_id", SLICE_COL]
        ).filter("turns_high")
        output_df = alerts_df.select(
            *current_scores_df.drop(SLICE_COL).columns, "previous_probability"
        )
        write_result(output_df, output, f"high_risk_alerts/delivery={micro_batch_id}")

    live_scores_df = live_customer_scores(
        read_rate_limited_stream(spark, scores, "score_log", pace)
    )
    return start_stateful_stream(
        live_scores_df,
        CURRENT_SCORE_RULE,
        write_alerts,
        output,
        pace,
        forget_after_seconds,
    )

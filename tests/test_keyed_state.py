"""Tests that keyed streaming state matches a sequential reference, however the synthetic events are split."""

from __future__ import annotations

import json
import random
import re
import time
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_data import START_TIME, write_stream_file
from tests.support import get_physical_plan, new_session_with_conf
from tidemark.functions.times import MICROS_PER_MINUTE
from tidemark.runtime import ROWS_PER_CHUNK
from tidemark.streaming import alerts, customers, keyed_state
from tidemark.streaming.keyed_state import StateRule, reduce_events

KEYS = st.sampled_from("aab")
SLICE_SIZES = st.integers(1, 12)


def reduced(
    rule: StateRule, slice_size: int, **columns: list
) -> list[tuple[str, np.ndarray]]:
    batches = reduce_events(iter([pa.record_batch(columns)]), rule, slice_size)
    rows = (
        row for batch in batches for row in batch.to_pylist() if row["key"] is not None
    )
    return [(row["key"], np.frombuffer(row["content"], rule.event)) for row in rows]


def compute_final_states(rule: StateRule, slice_size: int, **columns: list) -> dict:
    states = {}
    for key, events in reduced(rule, slice_size, **columns):
        states[key] = rule.advance(states.get(key), events)
    return states


def reference_states_and_alerts(scores: list[tuple]) -> tuple[dict, list[tuple]]:
    """Return each customer's final state and the alerts as ``(score_id, previous_probability, alert_no)``."""
    states, raised_alerts = {}, []
    for score_id, customer_id, scored_at, probability in scores:
        _, latest_scored_at, previous_probability, alert_no = states.get(
            customer_id, (None, scored_at, None, 0)
        )
        if scored_at >= latest_scored_at:
            if probability > 0.7 >= (previous_probability or 0):
                raised_alerts.append(
                    (score_id, previous_probability, alert_no := alert_no + 1)
                )
            states[customer_id] = (score_id, scored_at, probability, alert_no)
    return states, raised_alerts


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(KEYS, st.integers(0, 3), st.sampled_from([0.1, 0.7, 0.8, 0.9])),
        min_size=1,
    ),
    SLICE_SIZES,
)
def test_reducing_scores_preserves_final_state(events, slice_size):
    scores = [(2**60 + 7 * index, *event) for index, event in enumerate(events)]
    columns = dict(
        zip(
            ("score_id", "customer_id", "scored_at", "probability"),
            zip(*scores[::-1] * 2),
        )
    )
    assert (
        compute_final_states(customers.CURRENT_SCORE_RULE, slice_size, **columns)
        == reference_states_and_alerts(scores)[0]
    )


@settings(deadline=None)
@given(st.lists(st.tuples(KEYS, st.integers(0, 12)), min_size=1), SLICE_SIZES)
def test_reducing_alerts_preserves_final_state(events, slice_size):
    keys = [key for key, _ in events]
    timestamps = [minute * MICROS_PER_MINUTE for _, minute in events]
    last_sent = {}
    for key, emitted_at in zip(keys, timestamps):
        if (
            key not in last_sent
            or emitted_at - last_sent[key][0] >= 3 * MICROS_PER_MINUTE
        ):
            last_sent[key] = (emitted_at,)
    columns = {
        "line_id": range(len(keys)),
        "fingerprint": keys,
        "emitted_at": timestamps,
    }
    assert (
        compute_final_states(alerts.build_cooldown_rule(3), slice_size, **columns)
        == last_sent
    )


def test_hot_key_is_reduced_to_few_events_before_state_update():
    ids = np.arange(50_000)
    columns = {
        "score_id": ids,
        "customer_id": ["busy"] * len(ids),
        "scored_at": ids // 1000,
        "probability": ids * 0.0,
    }
    assert [
        len(events)
        for _, events in reduced(customers.CURRENT_SCORE_RULE, 25_000, **columns)
    ] == [26, 26]


def test_micro_batch_updates_state_only_for_its_customers(spark, tmp_path, out):
    session = new_session_with_conf(
        spark, {"spark.sql.shuffle.partitions": 2, ROWS_PER_CHUNK.key: 25}
    )
    rng = random.Random(0)
    customer_ids = [*(f"C{n}" for n in range(50)), *["busy"] * 25] * 8
    scores = [
        (
            2**60 + n**3,
            customer_id,
            START_TIME + timedelta(hours=n // 40 - rng.choice([0, 0, 3])),
            rng.random(),
        )
        for n, customer_id in enumerate([*customer_ids, *["busy", "C7"] * 20])
    ]
    score_log = [
        (score_id, "m", "live", scored_at, customer_id, 1, p, None)
        for score_id, customer_id, scored_at, p in scores
    ]
    for micro_batch in (score_log[:600], score_log[599:]):
        write_stream_file(tmp_path / "inbox", "score_log", micro_batch)
        query = customers.start_high_risk_alert_stream(
            session, str(tmp_path / "inbox"), out
        )
        query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (51, 2)
    alerts_df = customers.high_risk_alerts(session, out).select(
        "score_id", "previous_probability", "alert_no"
    )
    assert sorted(alerts_df.collect()) == reference_states_and_alerts(scores)[1]


def test_stateful_operator_receives_only_two_columns(spark, tmp_path, out, monkeypatch):
    write_stream_file(
        tmp_path / "inbox",
        "score_log",
        [(1, "m", "live", START_TIME, "C1", 1, 0.9, None)],
    )
    monkeypatch.setattr(
        keyed_state, "start", lambda stream, *_: get_physical_plan(stream)
    )
    plan = customers.start_high_risk_alert_stream(spark, str(tmp_path / "inbox"), out)
    assert re.findall(r"FlatMapGroupsInPandasWithState\s+Input \[(\d+)\]", plan) == [
        "2"
    ]


def test_handles_edge_case_keys_nulls_and_duplicates_across_restarts(
    spark, tmp_path, out
):
    session = new_session_with_conf(
        spark, {"spark.sql.shuffle.partitions": 2, ROWS_PER_CHUNK.key: 5}
    )
    # Synthetic customer IDs, some of which resemble a slice number or a prefixed key.
    customer_ids = ["", "0", "-1", "key:", "key:0", "É", " 0", None]
    events = [
        (customer_id, START_TIME, p)
        for p in (0.9, 0.0, None, 0.8, 0.9, 0.7, 1.0)
        for customer_id in customer_ids
    ]
    scores = [(score_id, *event) for score_id, event in enumerate(events)]
    score_log = [
        (score_id, "m", "live", scored_at, customer_id, 1, p, None)
        for score_id, customer_id, scored_at, p in scores
    ]
    for micro_batch in (score_log[:16] * 2, score_log[16:24], score_log[8:]):
        write_stream_file(tmp_path / "inbox", "score_log", micro_batch)
        customers.start_high_risk_alert_stream(
            session, str(tmp_path / "inbox"), out
        ).awaitTermination()
    alerts_df = customers.high_risk_alerts(session, out).select(
        "score_id", "previous_probability", "alert_no"
    )
    expected = reference_states_and_alerts(
        [score for score in scores if None not in score]
    )[1]
    assert len(expected) == 21 and sorted(alerts_df.collect()) == expected

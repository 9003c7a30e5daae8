"""Test that streams match the reference SQL or hand-computed results regardless of micro-batching and restarts."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timezone

import pytest

from tests import odd_data
from tests.support import new_session_with_conf
from tidemark.sources.tables import read_table
from tidemark.streaming import history

# Two different UTC dates that both fall on June 1 in the session time zone.
SUNDAY = datetime(2025, 6, 1, 23, 59, tzinfo=timezone.utc)
MONDAY = datetime(2025, 6, 2, tzinfo=timezone.utc)
# One batch per day. Sunday's batch matches the `by_hand` profile only after its late-arriving rows are included.
SAMPLE_ROWS = [
    {
        "row_id": n,
        "batch_id": batch_id,
        "recorded_at": recorded_at,
        "tenure": tenure,
        "contract": contract,
    }
    for n, (batch_id, recorded_at, tenure, contract) in enumerate(
        [
            (1, SUNDAY, "8", "A"),
            (2, MONDAY, "20", "B"),
            (1, SUNDAY, " 12 ", "A"),
            (2, MONDAY, "24", "C"),
            (1, SUNDAY, "30d", "A"),
            (1, SUNDAY, "16", "B"),
        ]
    )
]


@pytest.fixture(scope="module")
def session(spark):
    return new_session_with_conf(spark, {"spark.sql.shuffle.partitions": 2})


@pytest.fixture(scope="module")
def by_hand(tmp_path_factory) -> str:
    """Write a small profile and model, and return their data directory.

    Tenure has mean 10 and standard deviation 4, and contracts A and B have a 3:1 ratio.
    The model predicts 0.8 for a tenure below 12 and 0.2 otherwise.
    """
    tables = {
        "profile_numeric": [("tenure", 10.0, 4.0, 0.0, 72.0, 7.0, 10.0, 13.0)],
        "profile_categories": [
            ("contract", "A", 75, 0.75),
            ("contract", "B", 25, 0.25),
        ],
        "batch_files": [
            (batch_id, None, "web", MONDAY, ["tenure", "contract"])
            for batch_id in (1, 2, 3)
        ],
        "model_nodes": [
            (0, 1, "tenure", 12.0),
            (0, 2, None, math.log(4)),
            (0, 3, None, -math.log(4)),
        ],
    }
    return odd_data.write_data_dir(tmp_path_factory.mktemp("by_hand"), tables)


def test_processes_restored_report_file_with_old_mtime(session, tmp_path, out):
    report_dir = tmp_path / "history" / "site"
    report_dir.mkdir(parents=True)
    for name, mtime in (("new", 1.7e9), ("restored", 1.0e9)):
        report_path = report_dir / f"combined_monitoring_report_{name}.json"
        report_path.write_text('{"timestamp": "2025-03-01T10:00:00"}')
        os.utime(report_path, (mtime, mtime))
        history.start_status_trend_stream(
            session, str(report_dir.parent), out, json_files=True
        ).awaitTermination()
    assert [
        row.total_runs
        for row in history.daily_runs(session, out)
        .read(history.DAILY_RUNS_SCHEMA)
        .collect()
    ] == [2]


def assert_rows_approx_equal(actual_df, expected: list[tuple]) -> None:
    assert sorted(map(tuple, actual_df.collect())) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]

"""Tests for persisted drift counters, using synthetic rows and hand-computed totals."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pytest

from tidemark.customers import Features
from tidemark.operators.detector import count_values
from tidemark.runtime import create_single_partition_df
from tidemark.sources.keyed import KeyedTable
from tidemark.streaming.counters import merge_counts

ROWS_SCHEMA = "batch bigint, day date, fee double, plan string"


def test_merge_counts_is_idempotent_and_reads_only_affected_partitions(spark, out):
    table = KeyedTable(spark, out, "counters", ["batch"], "day", keys_move=True)

    def merge_micro_batch(micro_batch_id: int, rows: list[tuple]) -> dict[tuple, tuple]:
        df = create_single_partition_df(spark, rows, ROWS_SCHEMA)
        counts_df = count_values(df, Features(("fee",), ("plan",)), ["batch"])
        totals = merge_counts(
            table, counts_df, df.select("batch", "day").distinct(), micro_batch_id
        ).collect()
        return {
            row[:3]: (row.n, row.n_values, row.new_mean, row.new_std) for row in totals
        }

    initial_rows = [(day, date(2025, 6, day), 1e9 + 1, None) for day in range(1, 15)]
    merge_micro_batch(0, [*initial_rows, (3, date(2025, 6, 3), 1e9 + 3, "basic")])
    # Corrupt an unrelated partition so that any attempt to read it fails.
    (unrelated_file,) = Path(f"{table.path}/period=2025-06-07").glob("part-*")
    unrelated_file.write_bytes(b"no table")

    # Batch 3 receives more rows and moves to a different date partition.
    new_rows = [
        (3, date(2025, 6, 20), 1e9 + 8, None),
        (3, date(2025, 6, 20), None, "gold"),
    ]
    expected = {
        (3, "fee", None): (4, 3, 1e9 + 4, pytest.approx(math.sqrt(26 / 3))),
        (3, "plan", None): (2, 0, None, None),
        (3, "plan", "basic"): (1, 0, None, None),
        (3, "plan", "gold"): (1, 0, None, None),
    }
    assert merge_micro_batch(1, new_rows) == expected
    assert merge_micro_batch(1, new_rows) == expected
    assert table.read("batch bigint", [date(2025, 6, 3)]).isEmpty()

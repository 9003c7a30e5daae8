"""Tests for numeric drift checks on batches with known sizes, using synthetic rows."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_tables_equal, get_physical_plan, new_session_with_conf
from tidemark.operators.detector import (
    check_batches,
    check_counted_batches,
    count_categories,
)
from tidemark.runtime import ROWS_PER_CHUNK, create_single_partition_df
from tidemark.sources.profiles import load_profile

METRIC_COLUMNS = (
    "batch_id",
    "feature",
    "status",
    "n_rows",
    "n_values",
    "new_mean",
    "new_std",
    "ks_statistic",
    "severity",
)
# Batch 1 is large and batch 2 has duplicates and malformed numbers. Batch 3 has no numeric values,
# batch 4 has no rows, and batch 9 is not in the batch list.
ROWS = [(1, str(number % 7), f"{number}.25") for number in range(90)]
ROWS += [
    (2, "5", "1e3"),
    (2, "5", "1e3"),
    (2, None, "30d"),
    (2, "-0", "NaN"),
    (2, "0", "1e999"),
]
ROWS += [(3, None, ""), (None, "1", "2"), (9, "1", "2")]


def check_from_counts_and_rows(spark, data_dir, row_filter):
    df = create_single_partition_df(
        spark, ROWS, "batch_id bigint, tenure string, total_charges string"
    )
    df = df.filter(row_filter).repartition(3)
    profile = load_profile(spark, data_dir).numeric_only()
    batches_df = spark.range(1, 5).toDF("batch_id")
    from_counts_df = check_counted_batches(
        df, count_categories(df, profile), profile, batches_df
    )
    return from_counts_df.select(*METRIC_COLUMNS), check_batches(
        df, profile, batches_df, ks_test=True
    ).select(*METRIC_COLUMNS)


@pytest.mark.parametrize("listed", ["true", "batch_id = 1", "batch_id IS NULL"])
def test_chunked_and_unchunked_batches_give_same_results(spark, odd_dir, listed):
    assert_tables_equal(
        *check_from_counts_and_rows(
            new_session_with_conf(spark, {ROWS_PER_CHUNK.key: 20}), odd_dir, listed
        )
    )


def test_batches_that_fit_in_one_task_are_not_shuffled_by_value(spark, odd_dir):
    from_counts_df, _ = check_from_counts_and_rows(spark, odd_dir, "true")
    assert not re.search(
        r"hashpartitioning\(.*\bvalue#", get_physical_plan(from_counts_df)
    )

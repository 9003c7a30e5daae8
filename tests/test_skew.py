"""Test that skew-aware operators, which split oversized groups, match their standard Spark equivalents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number

from tests.support import assert_tables_equal, get_physical_plan, new_session_with_conf
from tidemark.operators import windows
from tidemark.operators.joins import join_lookup
from tidemark.operators.reshape import sorted_value_counts
from tidemark.plans.catalog import discover_queries
from tidemark.runtime import ROWS_PER_CHUNK

MICROS_PER_MINUTE = 60_000_000


@pytest.fixture
def skewed(strained):
    """Return a DataFrame where half the rows have key 0, a sixth have a null key and the rest form small groups."""
    return strained.range(1200).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 101 END AS key",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN 'É' ELSE string(hash(id) % 9) END AS name",
        "hash(id, 1) % 1000 AS x",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_skew_aware_window_matches_standard_window(skewed, keys):
    skew_window = windows.SkewAwareWindow.of(skewed, keys, ["name", "id"])
    actual = skew_window.add(
        no=windows.running_row_number(),
        upto=windows.running_sum("x"),
        peak=windows.running_max("x"),
        total=windows.group_sum("x"),
    ).add(lowest=windows.group_min("upto"))
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("name", "id")
    expected_df = skewed.withColumns(
        {
            "no": row_number().over(running_window),
            "upto": F.sum("x").over(running_window),
            "peak": F.max("x").over(running_window),
            "total": F.sum("x").over(group_window),
        }
    ).withColumn("lowest", F.min("upto").over(group_window))
    assert skew_window.is_cut
    assert_tables_equal(actual.rows, expected_df)


def test_splits_hot_key_evenly_and_leaves_small_groups_unsplit(spark):
    session = new_session_with_conf(spark, {ROWS_PER_CHUNK.key: 2000})
    df = session.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS batch", "1e9 + pow(id, 0.1) AS x"
    )
    value_counts = sorted_value_counts(df, ["x"], ["batch"])
    chunk_sizes = value_counts.piece_sizes().collect()
    chunks_per_batch = Counter(row.batch for row in chunk_sizes)
    assert max(row["count"] for row in chunk_sizes) < 2 * 2000
    assert chunks_per_batch.pop(-1) >= 10 and set(chunks_per_batch.values()) == {1}


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        ("numeric_drift", 2),
        ("numeric_drift_with_reference", 1),
        ("category_share_comparison", 2),
    ],
)
def test_value_counts_reuse_exchange_instead_of_rescanning(
    spark, odd_dir, query, scans
):
    result_df = discover_queries()[query](
        new_session_with_conf(spark, {ROWS_PER_CHUNK.key: 20}), odd_dir
    )
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan and final_plan.count("Scan parquet") == scans


def test_split_point_count_is_bounded(skewed, monkeypatch):
    monkeypatch.setattr(windows, "MAX_CUTS", 5)
    (split_points,) = windows.find_split_points(skewed, [], ["id"]).values()
    assert 2 <= len(split_points) <= 5 and split_points[-1]["id"] > 600


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(skewed, how):
    lookup_df = skewed.sparkSession.range(60).selectExpr("id AS key", "id * 2 AS fact")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_tables_equal(joined_df, skewed.join(lookup_df, "key", how))


def test_small_lookup_is_broadcast_without_shuffle(spark):
    joined_df = join_lookup(
        spark.range(1000), spark.range(10).withColumn("fact", lit(1)), ["id"]
    )
    plan = get_physical_plan(joined_df)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def reference_alert_decisions(alerts, in_id_order):
    last_sent, decisions = {}, {}
    for alert_id, key, event_time, cooldown_minutes, initial_sent_at in sorted(
        alerts, key=lambda a: a[0] if in_id_order else (a[2], a[0])
    ):
        sent_at, sent_id = last_sent.get(key, (initial_sent_at, None))
        has_cooldown = (cooldown_minutes or 0) > 0
        suppressed = (
            has_cooldown
            and sent_at is not None
            and event_time - sent_at < cooldown_minutes * MICROS_PER_MINUTE
        )
        decisions[alert_id] = (suppressed, sent_id if suppressed else None)
        if has_cooldown and not suppressed:
            last_sent[key] = (event_time, alert_id)
    return decisions

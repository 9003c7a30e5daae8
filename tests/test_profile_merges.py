"""Test merged profiles against statistics computed directly from the combined synthetic data."""

from __future__ import annotations

import numpy as np
import pytest

from tests import odd_data
from tidemark.customers import CATEGORICAL, NUMERIC, Features
from tidemark.functions.numbers import parse_number
from tidemark.jobs.profiling import publish_profile
from tidemark.operators.profile import NumericStats, Profile, merge_profile
from tidemark.plans.profiling.queries import profile_with_incoming_rows
from tidemark.runtime import materialize, create_single_partition_df
from tidemark.sources.profiles import load_profile, save_profile

FEE_FEATURES = Features(("fee",), ())


def create_fees_df(spark, values):
    return create_single_partition_df(
        spark, [(value,) for value in values], "fee double"
    )


def assert_stats_match(stats, values) -> None:
    values = np.array(values)
    expected = (values.mean(), values.std(ddof=1), values.min(), values.max())
    assert (
        stats.mean_value,
        stats.std_value,
        stats.min_value,
        stats.max_value,
    ) == pytest.approx(expected)
    for rank, quartile in zip((0.25, 0.5, 0.75), (stats.q25, stats.q50, stats.q75)):
        assert (
            (values < quartile).mean() - 0.005
            <= rank
            <= (values <= quartile).mean() + 0.005
        )


def test_merge_is_exact_for_small_samples_with_nulls(spark, out):
    publish_profile(
        create_fees_df(spark, [1.0, None, 2.0, None, 3.0]), out, FEE_FEATURES
    )
    (row,) = merge_profile(
        load_profile(spark, out), create_fees_df(spark, [4.0, 5.0, 6.0, 7.0, None])
    ).collect()
    assert (row.n_samples, row.mean_value, row.std_value**2) == pytest.approx(
        (10, 4, 28 / 6)
    )
    assert (row.min_value, row.q25, row.q50, row.q75, row.max_value) == (1, 2, 4, 6, 7)


def test_quartiles_stay_accurate_across_persisted_merges(spark, tmp_path):
    rng = np.random.default_rng(0)
    batches = [
        rng.normal(size=20_000),
        5 + rng.exponential(size=30_000),
        rng.integers(0, 4, 25_000).astype(float),
    ]
    publish_profile(create_fees_df(spark, batches[0]), f"{tmp_path}/0", FEE_FEATURES)
    for version in (1, 2):
        merged_df = merge_profile(
            load_profile(spark, f"{tmp_path}/{version - 1}"),
            create_fees_df(spark, batches[version]),
        )
        save_profile(materialize(merged_df), f"{tmp_path}/{version}")
    final_profile = load_profile(spark, f"{tmp_path}/2")
    assert_stats_match(final_profile.numeric["fee"], np.concatenate(batches))
    assert (
        final_profile.n_samples == 75_000
        and len(final_profile.sketches["fee"]) < 26_000
    )


@pytest.mark.parametrize(
    ("values", "quartiles"), [([None], (1.5, 2.0, 2.5)), ([9.0], (None, None, None))]
)
def test_merge_without_sketch_keeps_quartiles_only_if_new_values_are_null(
    spark, values, quartiles
):
    stored_profile = Profile(
        {"fee": NumericStats(2.0, 1.0, 1.0, 3.0, 1.5, 2.0, 2.5)}, {}, n_samples=3
    )
    (row,) = merge_profile(stored_profile, create_fees_df(spark, values)).collect()
    assert (row.q25, row.q50, row.q75, row.sketch) == (*quartiles, None)


def test_merges_incoming_rows_into_training_profile(spark, odd_dir):
    tables = odd_data.generate_tables()
    rows = [
        row | {name: parse_number(str(row[name])) for name in NUMERIC}
        for row in tables["subscribers"] + tables["batch_rows"]
    ]
    rows = [
        row
        for row in rows
        if all(row[name] is not None for name in (*NUMERIC, *CATEGORICAL, "churn"))
    ]
    actual = {
        (row.feature, row.category): row
        for row in profile_with_incoming_rows(spark, odd_dir).collect()
    }
    assert {row.n_samples for row in actual.values()} == {len(rows)}
    for name in NUMERIC:
        assert_stats_match(actual.pop((name, "")), [row[name] for row in rows])
    pairs = [(name, row[name]) for row in rows for name in CATEGORICAL]
    assert {pair: row.n_rows for pair, row in actual.items()} == {
        pair: pairs.count(pair) for pair in set(pairs)
    }

"""Test profiles built from stored summaries against statistics computed directly from the synthetic data."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from tests import odd_data
from tests.support import list_data_files
from tidemark.errors import InputError
from tidemark.jobs import profiling
from tidemark.sources.tables import table_path

MONDAY = datetime(2025, 5, 5, tzinfo=timezone.utc)


def assert_summary_matches(row, values: list[float]) -> None:
    values = np.array(values)
    expected_std = (
        pytest.approx(values.std(ddof=1), rel=1e-6) if len(values) > 1 else None
    )
    expected = (
        len(values),
        pytest.approx(values.mean(), rel=1e-12),
        expected_std,
        values.min(),
        values.max(),
    )
    assert (
        row.n_values,
        row.mean_value,
        row.std_value,
        row.min_value,
        row.max_value,
    ) == expected
    for rank, quartile in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)):
        assert (
            (values < quartile).mean() - 0.005
            <= rank
            <= (values <= quartile).mean() + 0.005
        )


def test_profiles_date_ranges_from_append_only_summaries(spark, tmp_path, out):
    # Each batch is (feed, days since MONDAY, charges). Covers a large mean with low variance, one value and no values.
    rng = np.random.default_rng(0)
    batches = [
        ("web", n % 21, (1e9 + n / 50 + rng.exponential(size=150)).tolist())
        for n in range(200)
    ]
    batches += [
        ("web", 6.999, (1e9 + rng.normal(size=20_000).round()).tolist()),
        ("", 7, [5.0]),
        ("", 28, []),
    ]
    batches += [("web", 63, [])]
    files = [
        (n, None, feed, MONDAY + timedelta(days=days))
        for n, (feed, days, _) in enumerate(batches)
    ]
    rows = [
        {"batch_id": n, "monthly_charges": str(x)}
        for n, (*_, values) in enumerate(batches)
        for x in values
    ]
    rows += [
        {"batch_id": 999, "monthly_charges": "1"},
        {"batch_id": 0, "monthly_charges": "NaN", "tenure": "30d"},
    ]

    with pytest.raises(InputError, match="no summaries"):
        profiling.profile_span(spark, out)
    output_files = set()
    for run_index, known_files in enumerate((files[::2], files)):
        data_dir = odd_data.write_data_dir(
            tmp_path / str(run_index), {"batch_rows": rows, "batch_files": known_files}
        )
        rows_path = table_path(data_dir, "batch_rows")
        files_path = table_path(data_dir, "batch_files")
        assert profiling.summarize_new_batches(
            spark, rows_path, out, files_path
        ).count() == 4 * len(known_files)
        assert output_files < (output_files := list_data_files(out))

    def get_charges(
        first_day: int, last_day: int, feed_filter: str | None
    ) -> list[float]:
        selected = (
            charges
            for feed, days, charges in batches
            if first_day <= days < last_day + 1 and feed_filter in (None, feed)
        )
        return [value for charges in selected for value in charges]

    weekly_profiles = sorted(profiling.profile_weeks(spark, out).collect())
    week_offsets = {
        ("all", ""): (0, 7, 14, 28),
        ("feed", ""): (7, 28),
        ("feed", "web"): (0, 7, 14),
    }
    expected_keys = [
        (*group, date(2025, 5, 5) + timedelta(days))
        for group, offsets in week_offsets.items()
        for days in offsets
    ]
    assert [row[:4] for row in weekly_profiles] == [
        (*key, "monthly_charges") for key in expected_keys
    ]
    for row in weekly_profiles:
        start_day = (row.week_start - MONDAY.date()).days
        assert_summary_matches(
            row,
            get_charges(
                start_day - 21, start_day + 6, row.feed if row.scope == "feed" else None
            ),
        )
    (range_profile,) = profiling.profile_span(
        spark, out, "2025-05-08", "2025-05-12", "web"
    ).collect()
    assert_summary_matches(range_profile, get_charges(3, 7, "web"))

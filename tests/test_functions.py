"""Tests for column functions against the standard library and closed-form results."""

from __future__ import annotations

import math
from datetime import date, datetime
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tidemark.functions import alerts, kolmogorov, sql, times
from tidemark.functions.distributions import (
    chi_square_tail,
    normal_cdf,
    with_normal_quantile,
)
from tidemark.functions.documents import parse_json_object
from tidemark.functions.numbers import parse_number_sql
from tidemark.functions.severity import SeverityLimits
from tidemark.runtime import create_single_partition_df


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_single_partition_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        " 42 ": 42,
        "+7": 7,
        "49.": 49,
        ".5": 0.5,
        "1.2e2": 120,
        "-3": -3,
        "0" * 30 + "1": 1,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "30d",
        "0x10",
        "64,90",
        "1_000",
        "7\n",
        "１２",
    ]
    actual = evaluate_expression(
        spark, "text string", [*valid, *invalid], expr(parse_number_sql("text"))
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "",
        "不明\n",
        -1e-300,
        0.1,
        math.inf,
        3,
        None,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(sql.literal_sql(value)).first()[0] == value


def test_normal_cdf_and_quantile_match_stdlib(spark):
    z = [-50.0, 1e200, *np.linspace(-9, 9, 181).tolist()]
    expected = [NormalDist().cdf(x) for x in z]
    assert evaluate_expression(spark, "z double", z, normal_cdf("z")) == pytest.approx(
        expected, abs=1e-14
    )
    p = [1e-30, 1e-12, 1 - 1e-12, *np.linspace(0.001, 0.999, 99).tolist()]
    expected = [NormalDist().inv_cdf(x) for x in p]
    quantiles_df = with_normal_quantile(
        create_single_partition_df(spark, [(x,) for x in p], "p double"), "p", "z"
    )
    assert [row.z for row in quantiles_df.collect()] == pytest.approx(
        expected, abs=1e-13
    )


def test_chi_square_tail_matches_gamma_series(spark):
    def compute_reference_tail(x, k):
        powers = (k / 2 + i for i in range(3000))
        return 1 - sum(
            math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
            for power in powers
        )

    cases = [
        (x, k) for k in (1, 2, 3, 4, 9, 30) for x in (1e-9, 0.4, 3.84, 11.0, 90.0)
    ] + [(2100.0, 2001)]
    actual = evaluate_expression(
        spark,
        "a double, b int",
        [*cases, (0.0, 2), (1.0, 0), (None, 2)],
        chi_square_tail("a", "b"),
    )
    assert actual[:-3] == pytest.approx(
        [compute_reference_tail(*case) for case in cases], abs=1e-10
    )
    assert actual[-3:] == [1.0, None, None]


def test_ks_p_values_for_sample_sizes_one_and_two():
    d = np.array([0.5, 0.75, 1.0, 0.25, 0.4, 0.8])
    n = np.array([1, 1, 1, 2, 2, 2])
    assert kolmogorov.ks_survival_function(d, n) == pytest.approx(
        [1, 0.5, 0, 1, 1 - 2 * 0.3**2, 2 * 0.2**2]
    )


@pytest.mark.parametrize("n", [3, 10, 60, 140, 141, 900])
def test_ks_p_values_match_boundary_crossing_probability(n):
    def compute_crossing_probability(d):
        """Compute the p-value by propagating the cumulative count distribution between the band's breakpoints."""
        edges = sorted(
            {
                1.0,
                *(t for i in range(n + 1) for t in (i / n - d, i / n + d) if 0 < t < 1),
            }
        )
        counts = np.arange(n + 1)
        log_factorials = np.array([math.lgamma(count + 1) for count in counts])
        probabilities = (counts == 0) * 1.0
        previous_edge = 0.0
        for edge in edges:
            rate = n * (edge - previous_edge)
            probabilities = np.convolve(
                probabilities,
                np.exp(counts * math.log(rate) - rate - log_factorials)[:40],
            )[: n + 1]
            probabilities[abs(counts / n - edge) > d - 1e-12] = 0
            previous_edge = edge
        return 1 - probabilities[n] / math.exp(n * math.log(n) - n - log_factorials[n])

    d = np.array([0.3137, 0.6181, 0.8713, 1.3579, 1.7093]) / math.sqrt(n)
    assert kolmogorov.ks_survival_function(d, np.full(5, n)) == pytest.approx(
        [compute_crossing_probability(x) for x in d], abs=1e-4
    )


def test_ks_p_values_match_asymptotic_limit_for_large_samples():
    assert kolmogorov.ks_survival_function(
        np.array([1.3581e-6, 0.2]), np.array([10**12] * 2)
    ) == pytest.approx([0.05, 0], abs=1e-5)


def test_severity_limits_at_boundary_values(spark):
    limits = SeverityLimits(0.1, 0.25)
    values = [None, 0.0999, 0.1, 0.25, 0.2501]
    assert evaluate_expression(spark, "x double", values, limits.reached_by("x")) == [
        0,
        0,
        1,
        2,
        2,
    ]
    assert evaluate_expression(spark, "x double", values, limits.exceeded_by("x")) == [
        None,
        0,
        0,
        1,
        2,
    ]
    assert evaluate_expression(
        spark,
        "x double",
        [None, 0.05, 0.01, 0.009],
        SeverityLimits(0.05, 0.01).undercut_by("x"),
    ) == [0, 0, 1, 2]


def test_instants_are_formatted_in_utc(spark):
    texts = [
        "2025-03-09T02:30:00+00:00",
        "2025-11-02T06:30:00.250000+00:00",
        "1969-12-31T23:59:59.000001+00:00",
    ]
    instants_df = create_single_partition_df(
        spark, [(text,) for text in texts], "text string"
    ).select(times.parse_instant(col("text")).alias("at"))
    formatted = instants_df.select(
        times.format_instant("at"), times.format_compact("at"), times.utc_date("at")
    ).collect()
    assert [tuple(row) for row in formatted] == [
        (texts[0], "20250309_023000", date(2025, 3, 9)),
        (texts[1], "20251102_063000", date(2025, 11, 2)),
        (texts[2], "19691231_235959", date(1969, 12, 31)),
    ]


def test_local_times_are_parsed_strictly(spark):
    texts = [
        "2025-03-09T02:30:00.5",
        "2025-02-30T00:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00\n",
        "soon",
    ]
    actual = evaluate_expression(
        spark, "text string", texts, times.parse_local_time(col("text"))
    )
    assert actual == [datetime(2025, 3, 9, 2, 30, 0, 500_000), None, None, None, None]


def test_malformed_json_is_not_partially_parsed(spark):
    # A synthetic JSON document, truncated at every position from either end.
    document = '{"a": 1, "b": {"c": "x}", "d": [2, {"a": 3}]}, "e": null}'
    fragments = [document[:end] for end in range(len(document))] + [
        document[start:] for start in range(1, len(document))
    ]
    parsed_col = parse_json_object("text", "struct<a: int, b: struct<c: string>>")
    actual = evaluate_expression(
        spark,
        "text string",
        [f" {document}\n", f"{document},{document}", *fragments],
        parsed_col,
    )
    assert actual[0].asDict(recursive=True) == {"a": 1, "b": {"c": "x}"}}
    assert actual[1:] == [None] * (len(fragments) + 1)


def test_alert_ids_match_existing_logs(spark):
    # Run name, emission time and the corresponding ID in existing alert logs.
    cases = [
        (
            "single_20260331_041659",
            "2026-03-30T22:46:59.681623+00:00",
            "ALERT-C-327a0a68db",
        ),
        (
            "batch_20260331_041700",
            "2026-03-30T22:47:00.683114+00:00",
            "ALERT-C-79759c2c30",
        ),
        (
            "ui_baseline_082518",
            "2026-04-07T02:55:18.518760+00:00",
            "ALERT-C-80a32d46d2",
        ),
        (
            "batch_20260407_084216",
            "2026-04-07T03:12:16.664617+00:00",
            "ALERT-C-85317599bd",
        ),
    ]
    alert_id_col = alerts.alert_id(lit("CRITICAL"), col("run"), col("at"))
    assert evaluate_expression(
        spark, "run string, at string, id string", cases, alert_id_col
    ) == [row[2] for row in cases]

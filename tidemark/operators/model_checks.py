"""Paired significance tests between models scored on the same customers, and prediction drift detection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, greatest, lit, sequence, when

from tidemark.functions import sql
from tidemark.functions.documents import constant_array
from tidemark.functions.risk import REPORTED_DECIMALS, RISK_BANDS
from tidemark.functions.severity import (
    DEFAULT_THRESHOLDS,
    HIGH,
    DriftThresholds,
    bin_psi_term,
    get_level_name,
)
from tidemark.operators.joins import join_lookup
from tidemark.operators.windows import group_sum, running_sum, with_window_aggregates
from tidemark.runtime import materialize, materialize_all

# The normal quantile for a two-sided test at 5%.
CRITICAL_Z = 1.96

_MODEL_PAIR_KEYS = ("model_a", "model_b")
_PROBABILITY_STEPS = 10**REPORTED_DECIMALS
_PSI_BINS = 10


def paired_auc_test(scored_df: DataFrame) -> DataFrame:
    """Run DeLong's test for every pair of models, on the customers that both scored with the same label.

    ``scored_df`` has one row per ``model_name, customer_id`` with ``probability`` and a 0/1 ``label``. A
    row's placement value is the fraction of opposite-class rows that it is correctly ranked against. The mean
    placement is the ROC-AUC, and the variances of the two models' placement differences give the standard
    error. Placements are computed from cumulative counts, which avoids a cross join of customers.
    """
    a_df, b_df = (
        scored_df.withColumnsRenamed(
            {"model_name": f"model_{s}", "probability": f"p_{s}"}
        )
        for s in "ab"
    )
    paired_df = materialize(
        a_df.join(b_df, ["customer_id", "label"])
        .filter("model_a < model_b")
        .drop("customer_id")
    )
    for side, placements_df in zip(
        "ab",
        materialize_all(
            _compute_placements(paired_df, "a"), _compute_placements(paired_df, "b")
        ),
    ):
        paired_df = join_lookup(
            paired_df, placements_df, [*_MODEL_PAIR_KEYS, "label", f"p_{side}"]
        )

    def build_auc_sql(side: str) -> str:
        return f"try_divide(sum(label * double(wins_{side})), 2D * count_if(label = 1) * count_if(label = 0))"

    def build_variance_sql(label: int) -> str:
        n_same = f"count_if(label = {label})"
        n_opposite = f"count_if(label != {label})"
        return f"try_divide(var_samp(if(label = {label}, wins_a - wins_b, NULL)), {n_same} * pow(2 * {n_opposite}, 2))"

    correct_a, correct_b = (f"(int(p_{side} > 0.5) = label)" for side in "ab")
    aggs = sql.to_aliased_columns(
        n_customers="count(*)",
        only_a_right=f"count_if({correct_a} AND NOT {correct_b})",
        only_b_right=f"count_if({correct_b} AND NOT {correct_a})",
        auc_a=build_auc_sql("a"),
        auc_b=build_auc_sql("b"),
        std_error=f"sqrt({build_variance_sql(0)} + {build_variance_sql(1)})",
    )
    is_significant = F.abs(col("auc_a") - col("auc_b")) > CRITICAL_Z * col("std_error")
    winner = when(is_significant, expr("if(auc_a > auc_b, model_a, model_b)"))
    return paired_df.groupBy(*_MODEL_PAIR_KEYS).agg(*aggs).withColumn("winner", winner)


def _compute_placements(paired_df: DataFrame, side: str) -> DataFrame:
    """Compute one side's unnormalised placement value for each model pair, label and probability.

    Each correctly ranked row of the opposite class counts as two, and each tie as one.
    """
    counts_df = paired_df.groupBy(*_MODEL_PAIR_KEYS, f"p_{side}").agg(
        *sql.to_aliased_columns(yes="sum(label)", no="sum(1 - label)")
    )
    window_aggs = {
        "no_upto": running_sum("no"),
        "yes_upto": running_sum("yes"),
        "all_yes": group_sum("yes"),
    }
    placement_sql = f"stack(2, 1, 2 * no_upto - no, 0, 2 * (all_yes - yes_upto) + yes) AS (label, wins_{side})"
    return with_window_aggregates(
        counts_df, _MODEL_PAIR_KEYS, [f"p_{side}"], **window_aggs
    ).selectExpr(*_MODEL_PAIR_KEYS, f"p_{side}", placement_sql)


def prediction_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str],
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each group's reported ``churn_probability`` distribution with the reference distribution.

    Returns the shifts in the mean and the high-risk share, the two-sample KS statistic, the population stability
    index (PSI) and their severity, which is HIGH if the reference is empty. Reported probabilities take at most
    10,001 distinct values, so each side is first aggregated to a histogram that is small for any row count.
    """
    step = expr(f"int(round(churn_probability * {_PROBABILITY_STEPS})) AS step")
    ref_counts = dict(reference_df.select(step).groupBy("step").count().collect())
    n_ref = sum(ref_counts.values())
    high_risk_step = round(RISK_BANDS.high * _PROBABILITY_STEPS)
    # For each step, the fraction of reference scores strictly below it.
    ref_cdf = [
        n / n_ref if n_ref else None
        for n in accumulate(
            (ref_counts.get(i, 0) for i in range(_PROBABILITY_STEPS + 1)), initial=0
        )
    ]
    ref_mean = (
        sum(i * n for i, n in ref_counts.items()) / n_ref / _PROBABILITY_STEPS
        if n_ref
        else None
    )

    aggs = sql.to_aliased_columns(
        n_rows="sum(count)",
        mean_probability=f"sum(step * count) / sum(count) / {_PROBABILITY_STEPS}",
        high_risk_share=f"sum(if(step > {high_risk_step}, count, 0)) / sum(count)",
        lo=f"least(min(step), {min(ref_counts, default='NULL')}) / {_PROBABILITY_STEPS}",
        hi=f"greatest(max(step), {max(ref_counts, default='NULL')}) / {_PROBABILITY_STEPS}",
        steps="sort_array(collect_list(struct(step, count AS n)))",
    )
    max_cdf_gap = "greatest(so_far.gap, (so_far.n + s.n) / n_rows - below[s.step + 1], below[s.step] - so_far.n / n_rows)"
    nearest_step = f"int(round(edge * {_PROBABILITY_STEPS}))"
    bin_edges = f"transform(sequence(0, {_PSI_BINS - 1}), i -> lo + i * ((hi - lo) / {_PSI_BINS})) || array(hi)"
    drift_columns = sql.columns(
        mean_shift=f"mean_probability - double({sql.literal_sql(ref_mean)})",
        high_risk_shift=f"high_risk_share - (1 - below[{high_risk_step + 1}])",
        ks_statistic=f"""if({n_ref} > 0, aggregate(
            steps, struct(0L AS n, 0D AS gap), (so_far, s) -> struct(so_far.n + s.n AS n, {max_cdf_gap} AS gap)).gap, NULL)""",
        own=f"""transform({bin_edges}, edge ->
            aggregate(steps, 0L, (n, s) -> n + if(s.step / {_PROBABILITY_STEPS} < edge, s.n, 0)) / n_rows) || array(1D)""",
        theirs=f"transform({bin_edges}, edge -> below[{nearest_step} + int({nearest_step} / {_PROBABILITY_STEPS} < edge)]) || array(1D)",
    )

    def add_psi_term(acc: Column, bin_index: Column) -> Column:
        return acc + bin_psi_term(
            *(
                col(side)[bin_index + 1] - col(side)[bin_index]
                for side in ("own", "theirs")
            )
        )

    psi = when(
        lit(n_ref > 0),
        aggregate(sequence(lit(0), lit(_PSI_BINS)), lit(0.0), add_psi_term),
    )
    severity_level = greatest(
        thresholds.psi.reached_by("psi"),
        thresholds.ks_statistic.reached_by("ks_statistic"),
    )
    counts_df = current_df.select(*keys, step).groupBy(*keys, "step").count()
    return (
        counts_df.groupBy(*keys)
        .agg(*aggs)
        .withColumn("below", constant_array(ref_cdf, "double"))
        .withColumns(drift_columns)
        .withColumn("psi", psi)
        .withColumn("severity", get_level_name(severity_level if n_ref else lit(HIGH)))
        .drop("lo", "hi", "steps", "below", "own", "theirs")
    )

"""Analyses of logged scores: risk bands, the call list, and model comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, struct, when

from tidemark.functions import risk
from tidemark.functions.times import utc_date, week_start
from tidemark.operators.metrics import CONFUSION_COLUMNS, METRICS, evaluate
from tidemark.operators.quantiles import count_where
from tidemark.operators.windows import (
    SkewAwareWindow,
    group_min,
    running_row_number,
    preceding_max,
    running_sum,
    with_window_aggregates,
)
from tidemark.runtime import materialize


def _is_valid_probability() -> Column:
    return col("probability").between(0, 1)


def valid_scores(
    score_log: DataFrame, *columns: str, split: str | None = None
) -> DataFrame:
    """Return deduplicated scores in [0, 1] with the given columns, optionally filtered to one split."""
    valid = score_log.filter(_is_valid_probability())
    if split:
        valid = valid.filter(col("split_name") == split)
    return valid.select("score_id", "probability", *columns).distinct()


def scores_with_outcomes(
    score_log: DataFrame, *columns: str, split: str | None = None
) -> DataFrame:
    """Return :func:`valid_scores` with ``prediction``, and ``label`` where the outcome is known."""
    return valid_scores(score_log, "churn", *columns, split=split).withColumns(
        {"label": risk.churn_label(), "prediction": risk.prediction("probability")}
    )


def risk_bands(score_log: DataFrame) -> DataFrame:
    """Return each score's label, risk bands, action and confidence; all null for an invalid probability.

    Single scoring derives the band from the exact probability and batch scoring from the rounded
    one, so a score just above a threshold can have two different bands.
    """
    exact_col = "exact"
    rounded_col = "churn_probability"
    scores = score_log.select(
        "score_id", when(_is_valid_probability(), col("probability")).alias("exact")
    )
    return (
        scores.distinct()
        .withColumn("churn_probability", risk.round_probability(exact_col))
        .select(
            "score_id",
            risk.get_prediction_label(exact_col).alias("churn_prediction"),
            rounded_col,
            risk.model_confidence(exact_col).alias("model_confidence"),
            risk.risk_level(exact_col).alias("risk_level"),
            risk.risk_level(rounded_col).alias("batch_risk_level"),
            risk.get_recommendation(exact_col, risk.RETENTION_ACTIONS).alias(
                "recommended_action"
            ),
        )
    )


def build_call_list(score_log: DataFrame) -> DataFrame:
    """Return the customers whose latest live score is high risk, ranked by descending probability."""
    latest_scores = (
        valid_scores(
            score_log.dropna(subset="customer_id"),
            "customer_id",
            "scored_at",
            split="live",
        )
        .groupBy("customer_id")
        .agg(
            F.max(struct("scored_at", "score_id", "probability")).alias("latest"),
            count("*").alias("n_scores"),
        )
        .select("customer_id", "latest.*", "n_scores")
    )
    at_risk = latest_scores.filter(col("probability") > risk.RISK_BANDS.high)
    with_sort_key = materialize(at_risk.withColumn("falling", -col("probability")))
    return with_window_aggregates(
        with_sort_key, [], ["falling", "customer_id"], call_rank=running_row_number()
    ).select(
        "customer_id", "call_rank", "score_id", "scored_at", "probability", "n_scores"
    )


def live_customer_scores(score_log: DataFrame) -> DataFrame:
    """Return valid live scores that have a customer ID and a timestamp, without deduplicating."""
    live = score_log.filter(_is_valid_probability() & (col("split_name") == "live"))
    return live.select("score_id", "customer_id", "scored_at", "probability").dropna()


def track_risk_transitions(
    scores: DataFrame, state: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Flag the scores that move a customer into high risk, processing them in ``score_id`` order.

    A score replaces the current score unless the current one has a later timestamp. ``turns_high`` is
    true if it is high risk and the replaced score wasn't. ``alert_no`` is the customer's running alert
    count. ``state`` holds the prior alert count and current score for each group of ``keys``; its rows
    are included in the result. Replayed scores do not trigger alerts.
    """
    combined = scores.unionByName(
        state.withColumnRenamed("alert_no", "earlier_alerts"), allowMissingColumns=True
    )
    threshold = risk.RISK_BANDS.high
    turns_high = expr(
        f"""probability > {threshold}D AND coalesce(score_id > known_id, true)
        AND (former IS NULL OR scored_at >= former.scored_at AND former.probability <= {threshold}D)"""
    )
    windowed = (
        SkewAwareWindow.of(combined, keys, ["score_id"])
        .add(
            former=preceding_max(struct("scored_at", "score_id", "probability")),
            known_id=group_min(expr("if(earlier_alerts IS NULL, NULL, score_id)")),
        )
        .add(
            alert_no=running_sum(coalesce("earlier_alerts", turns_high.cast("bigint")))
        )
    )
    return windowed.rows.withColumns(
        {"turns_high": turns_high, "previous_probability": col("former.probability")}
    )


def latest_test_scores(score_log: DataFrame) -> DataFrame:
    """Return each model's latest labelled test score per customer: ``model_name, customer_id, probability, label``."""
    scores = score_log.filter(
        _is_valid_probability() & (col("split_name") == "test")
    ).withColumn("label", risk.churn_label())
    latest = F.max(struct("scored_at", "score_id", "probability", "label")).alias(
        "latest"
    )
    customers = (
        scores.dropna(subset=["customer_id", "label"])
        .groupBy("model_name", "customer_id")
        .agg(latest)
    )
    return customers.select(
        "model_name", "customer_id", "latest.probability", "latest.label"
    )


def risk_by_tenure(score_log: DataFrame) -> DataFrame:
    """Aggregate live scores by model, tenure and risk band."""
    band_stats = (
        valid_scores(
            score_log.dropna(subset="tenure"), "model_name", "tenure", split="live"
        )
        .groupBy(
            "model_name", "tenure", risk.risk_level("probability").alias("risk_level")
        )
        .agg(
            count("*").alias("n_scores"),
            avg("probability").alias("mean_p"),
            F.min("probability").alias("min_p"),
            F.max("probability").alias("max_p"),
        )
    )
    tenure_window = Window.partitionBy("model_name", "tenure")
    return band_stats.withColumn(
        "band_share", col("n_scores") / F.sum("n_scores").over(tenure_window)
    )


def compare_models(score_log: DataFrame, baseline: str) -> DataFrame:
    """Return each model's test metrics and its gain over the model named ``baseline``."""
    scored = scores_with_outcomes(score_log, "model_name", split="test").dropna(
        subset="label"
    )
    model_metrics = materialize(evaluate(scored, ["model_name"]))
    baseline_row = model_metrics.filter(col("model_name") == baseline).first()

    def gain_over_baseline(metric: str) -> Column:
        return col(metric) - lit(baseline_row[metric] if baseline_row else None)

    return model_metrics.select(
        "model_name",
        *CONFUSION_COLUMNS,
        *METRICS,
        "roc_auc",
        gain_over_baseline("accuracy").alias("accuracy_gain"),
        gain_over_baseline("roc_auc").alias("auc_gain"),
    )


def weekly_accuracy(score_log: DataFrame) -> DataFrame:
    """Aggregate live scores by model and week, with evaluation metrics over the labelled scores."""
    keys = ["model_name", "week_start"]
    scored = scores_with_outcomes(
        score_log, "model_name", "scored_at", split="live"
    ).withColumn("week_start", week_start(utc_date("scored_at")))
    high_risk_share = count_where(col("probability") > risk.RISK_BANDS.high) / F.sum(
        "n"
    )
    return evaluate(scored, keys, high_risk_share.alias("high_risk_share")).select(
        *keys,
        "n_scores",
        "mean_p",
        "high_risk_share",
        "n_labelled",
        "churn_rate",
        "accuracy",
        "roc_auc",
    )

"""Binary classification metrics for any number of models, splits or periods at once.

Scored rows have ``probability``, a 0/1 ``prediction`` and a 0/1 ``label``. Rows with a null label
count as scores but are excluded from the metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from tidemark.functions.documents import constant_array
from tidemark.functions.numbers import safe_divide
from tidemark.operators.windows import (
    group_sum,
    running_row_number,
    running_sum,
    with_window_aggregates,
)

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision_score", "recall_score", "f1_score")
OVERFIT_GAP = 0.015
_SKETCH_POINTS = 2000
_SKETCH_ACCURACY = 4000


def _confusion_counts() -> list[Column]:
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in outcomes.items()
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": safe_divide(tp, tp + fp),
        "recall_score": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _with_metrics(confusion_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    n_labelled = tp + fp + fn + tn
    return confusion_df.withColumns(
        {
            "n_labelled": n_labelled,
            "churn_rate": try_divide(tp + fn, n_labelled),
            "accuracy": try_divide(tp + tn, n_labelled),
            **_class_metrics(tp, fp, fn),
        }
    )


def threshold_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion counts and ``METRICS`` for each group; an empty class scores 0."""
    return _with_metrics(scored_df.groupBy(*keys).agg(*_confusion_counts()))


def _count_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_df = scored_df.groupBy(*keys, "probability").agg(
        count("*").alias("n"), *_confusion_counts()
    )
    return counts_df.withColumns(
        {"positives": col("tp") + col("fn"), "negatives": col("fp") + col("tn")}
    )


def _roc_auc_column() -> Column:
    """Compute ROC-AUC from ascending score counts as the fraction of concordant pairs, with ties counting half."""
    concordant_pairs = col("positives") * (col("negatives_upto") - col("negatives") / 2)
    return try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def evaluate(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute :func:`threshold_metrics` plus ``n_scores``, ``mean_p`` and the exact ``roc_auc``.

    ``extra_aggs`` are additional aggregates over each distinct ``probability`` and its count ``n``.
    """
    ranked_df = with_window_aggregates(
        _count_by_score(scored_df, keys),
        keys,
        ["probability"],
        negatives_upto=running_sum("negatives"),
    )
    return _with_metrics(
        ranked_df.groupBy(*keys).agg(
            F.sum("n").alias("n_scores"),
            (F.sum(col("n") * col("probability")) / F.sum("n")).alias("mean_p"),
            *(F.sum(name).alias(name) for name in CONFUSION_COLUMNS),
            _roc_auc_column().alias("roc_auc"),
            *extra_aggs,
        )
    )


def roc_curves(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every point of each group's ROC curve, starting at the origin. Groups missing a class are omitted."""
    counts_df = _count_by_score(scored_df.filter(col("label").isNotNull()), keys)
    ranked_df = with_window_aggregates(
        counts_df.withColumn("falling", -col("probability")),
        keys,
        ["falling"],
        point_no=running_row_number(),
        true_positives=running_sum("positives"),
        false_positives=running_sum("negatives"),
        all_positives=group_sum("positives"),
        all_negatives=group_sum("negatives"),
    ).filter("all_positives > 0 AND all_negatives > 0")
    # Add the origin by duplicating the first point and scaling the copy by zero.
    scale = col("scale")
    points_df = ranked_df.withColumn(
        "scale", explode(sequence((col("point_no") > 1).cast("int"), lit(1)))
    )
    scaled_counts = {
        name: col(name) * scale
        for name in ("point_no", "true_positives", "false_positives")
    }
    return points_df.withColumns(scaled_counts).select(
        *keys,
        "point_no",
        when(scale == 1, col("probability")).alias("threshold"),
        "true_positives",
        "false_positives",
        try_divide("true_positives", "all_positives").alias("tpr"),
        try_divide("false_positives", "all_negatives").alias("fpr"),
    )


def approx_roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.001, using one quantile sketch per class instead of a sort.

    Each class is represented by 2,000 of its quantiles. The error is bounded in rank, so it
    doesn't depend on the score distribution or on ties.
    """
    percentiles = constant_array(
        [(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)], "double"
    )
    label = col("label")
    quantiles_df = (
        scored_df.filter(label.isNotNull())
        .groupBy(*keys, "label")
        .agg(
            count("*").alias("n"),
            percentile_approx("probability", percentiles, _SKETCH_ACCURACY).alias("p"),
        )
        .withColumn("probability", explode("p"))
        .groupBy(*keys, "probability")
        .agg(
            F.sum(label).alias("positives"),
            F.sum(1 - label).alias("negatives"),
            F.max(col("n") * label).alias("all_positives"),
            F.max(col("n") * (1 - label)).alias("all_negatives"),
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("probability")
    return (
        quantiles_df.withColumn(
            "negatives_upto", F.sum("negatives").over(cumulative_window)
        )
        .groupBy(*keys)
        .agg(
            F.max("all_positives").alias("positives"),
            F.max("all_negatives").alias("negatives"),
            _roc_auc_column().alias("roc_auc"),
        )
    )


def classification_report(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support for both classes, with their macro and weighted averages."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    no_churn = _class_metrics(tn, fn, fp)
    churn = _class_metrics(tp, fp, fn)
    n_no_churn, n_churn = tn + fp, tp + fn

    def build_row(name: str, churn_weight: Column | float, support: Column) -> Column:
        means = (
            (no_churn[m] * (1 - churn_weight) + churn[m] * churn_weight).alias(m)
            for m in churn
        )
        return struct(lit(name).alias("class_name"), *means, support.alias("support"))

    report_rows = array(
        build_row("No", 0.0, n_no_churn),
        build_row("Yes", 1.0, n_churn),
        build_row("macro avg", 0.5, n_no_churn + n_churn),
        build_row(
            "weighted avg", n_churn / (n_no_churn + n_churn), n_no_churn + n_churn
        ),
    )
    confusion_df = (
        scored_df.filter(col("label").isNotNull())
        .groupBy(*keys)
        .agg(*_confusion_counts())
    )
    return confusion_df.select(*keys, inline(report_rows))


def generalisation_gap(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each metric between the ``train`` and ``test`` splits in ``split_name``, and flag overfitting."""
    split = col("split_name")
    labelled_df = scored_df.filter(
        col("label").isNotNull() & split.isin("train", "test")
    )
    metrics_df = threshold_metrics(labelled_df, [*keys, "split_name"]).unpivot(
        [*keys, "split_name"],
        [col(name).alias(name.removesuffix("_score")) for name in METRICS],
        "metric",
        "value",
    )
    split_aggs = (
        F.max(when(split == name, col("value"))).alias(f"{name}_value")
        for name in ("train", "test")
    )
    gap = col("train_value") - col("test_value")
    pivoted_df = (
        metrics_df.groupBy(*keys, "metric").agg(*split_aggs).filter(gap.isNotNull())
    )
    return pivoted_df.withColumns({"gap": gap, "overfit": gap >= OVERFIT_GAP})

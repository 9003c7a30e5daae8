"""Distances between distributions: Kolmogorov-Smirnov (KS) and Wasserstein (earth mover's).

The exact operators take value counts, ``keys, feature, value, n``, and process all groups and
features in a single set of stages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from tidemark.functions import sql
from tidemark.functions.distributions import normal_cdf, with_normal_quantile
from tidemark.functions.numbers import positive_or_null, safe_divide
from tidemark.operators.profile import NumericStats
from tidemark.operators.reference_values import ReferenceValues
from tidemark.operators.reshape import (
    numeric_value_counts,
    numeric_skew_probe,
    lookup_by_feature,
)
from tidemark.operators.windows import SkewAwareWindow, group_sum, running_sum
from tidemark.runtime import spread

RANKS_PER_CHUNK = 50_000
_ROUNDING_TOLERANCE = 1e-13
_RANGE_CELLS = 4096
_CELLS_PER_DEVIATION = 400
_RESOLVED_DEVIATIONS = 5


def training_mean_and_std(
    training_stats: Mapping[str, NumericStats],
) -> tuple[Column, Column]:
    """Return the training mean and standard deviation for each row's feature."""
    return (
        lookup_by_feature(
            {name: stats.mean_value for name, stats in training_stats.items()}
        ),
        lookup_by_feature(
            {name: stats.std_value for name, stats in training_stats.items()}
        ),
    )


def ks_to_normal(
    values: SkewAwareWindow,
    training_stats: Mapping[str, NumericStats],
    with_moments: bool = False,
) -> DataFrame:
    """Compute ``n_values`` and the two-sided ``ks_statistic`` against the training normal distribution.

    The statistic is null if the training data has no variance. ``with_moments`` also computes
    ``new_mean`` and ``new_std`` in the same pass.
    """
    mean, std = training_mean_and_std(training_stats)
    cdf_diff = "greatest(upto / total - expected, expected - (upto - n) / total)"
    window_sums = {"upto": running_sum("n"), "total": group_sum("n")}
    agg_exprs = {"n_values": "sum(n)", "ks_statistic": f"max({cdf_diff})"}
    if with_moments:
        window_sums["mass"] = group_sum(expr("n * value"))
        agg_exprs |= {
            "new_mean": "max(mass / total)",
            "new_std": "sqrt(sum(n * pow(value - mass / total, 2)) / sum(n))",
        }
    return (
        values.add(**window_sums)
        .rows.withColumn("z", (col("value") - mean) / positive_or_null(std))
        .withColumn("expected", normal_cdf("z"))
        .groupBy(*values.keys)
        .agg(*sql.to_aliased_columns(**agg_exprs))
    )


def wasserstein_to_normal(
    values: SkewAwareWindow, training_stats: Mapping[str, NumericStats]
) -> DataFrame:
    """Compute the mean absolute distance between sorted values and the matching training normal quantiles.

    Also returns ``n_values``, ``new_mean`` and ``new_std``. Each occurrence of a value maps to a
    different quantile, so ties are exploded back into rows, in chunks distributed across all tasks.
    """
    mean, std = training_mean_and_std(training_stats)
    chunks_df = values.add(upto=running_sum("n"), total=group_sum("n")).rows.selectExpr(
        "*", f"explode(sequence(upto - n + 1, upto, {RANKS_PER_CHUNK})) AS start"
    )
    return (
        spread(chunks_df, *values.keys, expr(f"start div {RANKS_PER_CHUNK}"))
        .selectExpr(
            "*",
            f"explode(sequence(start, least(upto, start + {RANKS_PER_CHUNK - 1}))) AS rank",
        )
        .selectExpr("*", "(rank - 0.5D) / total AS share")
        .transform(with_normal_quantile, "share", "quantile")
        .withColumn("gap", F.abs(col("value") - mean - std * col("quantile")))
        .groupBy(*values.keys)
        .agg(
            *sql.to_aliased_columns(
                n_values="count(*)",
                wasserstein="avg(gap)",
                new_mean="avg(value)",
                new_std="stddev_pop(value)",
            )
        )
    )


def wasserstein_to_reference(
    reference_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Compute ``n_batch``, ``n_reference`` and the exact ``wasserstein`` distance for each group.

    Merging each group with the reference would cost O(groups * reference values). Instead, let Q be
    the reference quantile function, S its integral and g the fraction of reference values below x.
    A value x spanning cumulative fractions a to b of its group contributes the integral of |x - Q|:

        sum over u in (a, b) of  sign(u) * (S(u) - S(g) - x * (u - g))

    where sign(a) is -1 if g <= a, sign(b) is -1 if g >= b, and both are 1 otherwise. This needs
    one lookup by value, for g and S(g), and one by rank, for S(u). The S(u) terms of adjacent
    values cancel except where the two distributions cross, so few rank lookups remain.
    """
    group_cols = [*keys, "feature"]
    reference = ReferenceValues(reference_df, features)
    counts_df = reference.with_below(numeric_value_counts(current_df, features, keys))
    ranked = SkewAwareWindow.of(
        counts_df, group_cols, ["value"], numeric_skew_probe(current_df, features, keys)
    ).add(upto=running_sum("n"), n_batch=group_sum("n"))
    g = "(n_below / n_reference)"
    a = "((upto - n) / n_batch)"
    b = "(upto / n_batch)"
    sign_a = f"if({g} <= {a}, -1, 1)"
    sign_b = f"if({g} >= {b}, -1, 1)"
    # Move each lower bound's sign to the previous row's upper bound, if it is in the same window partition.
    bound_weights = {
        "weight_a": when(row_number().over(ranked.piece) == 1, expr(sign_a)).otherwise(
            0
        ),
        "weight_b": expr(sign_b) + lead(expr(sign_a), 1, 0).over(ranked.piece),
    }
    rank_cols = sql.to_aliased_columns(
        rank_a=f"if(weight_a = 0, 0, {a})", rank_b=f"if(weight_b = 0, 0, {b})"
    )
    known_terms = " + ".join(
        f"{sign} * (value * ({g} - {u}) - sum_below / n_reference)"
        for sign, u in ((sign_a, a), (sign_b, b))
    )
    group_and_count_cols = [*group_cols, "n_batch", "n_reference"]
    crossings_df = (
        ranked.rows_with(bound_weights)
        .groupBy(*group_and_count_cols, *bound_weights, *rank_cols)
        .agg(
            *sql.to_aliased_columns(
                known=f"sum({known_terms})", size="sum(abs(value) * n / n_batch)"
            )
        )
        .selectExpr(
            *group_and_count_cols,
            "stack(2, rank_a * n_reference, weight_a, 0D, 0D, rank_b * n_reference, weight_b, known, size)"
            " AS (rank, weight, known, size)",
        )
    )
    distance = "sum(known + weight * sum_upto_rank / n_reference)"
    return (
        reference.with_sum_upto_rank(crossings_df)
        .groupBy(*group_and_count_cols)
        .agg(
            expr(
                f"if({distance} > {sql.literal_sql(_ROUNDING_TOLERANCE)} * sum(size), {distance}, 0) AS wasserstein"
            )
        )
    )


def approx_distances(
    weighted_df: DataFrame, training_stats: Mapping[str, NumericStats]
) -> DataFrame:
    """Approximate the KS distance to the training normal and the Wasserstein distance to the reference.

    ``weighted_df`` has columns ``feature, value, current, reference``; the last two are weights.
    Values are counted in bins no wider than 1/4096 of their range or 1/400 of a training standard
    deviation, which bounds the Wasserstein error to 0.025% of the range and the KS error to 0.001.
    Only the aggregated bins are shuffled.
    """
    mean, std = training_mean_and_std(training_stats)

    def z_score(col_name: str) -> Column:
        return (col(col_name) - mean) / positive_or_null(std)

    ranges_df = weighted_df.groupBy("feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    range_position = (
        safe_divide(col("value") - col("lo"), col("hi") - col("lo")) * _RANGE_CELLS
    )
    z_limit = lit(_RESOLVED_DEVIATIONS)
    z_position = (
        greatest(least(z_score("value"), z_limit), -z_limit) * _CELLS_PER_DEVIATION
    )
    bins_df = (
        weighted_df.join(broadcast(ranges_df), "feature")
        .groupBy("feature", (floor(range_position) + floor(z_position)).alias("cell"))
        .agg(
            F.min("value").alias("first"),
            F.max("value").alias("last"),
            F.sum("current").alias("current"),
            F.sum("reference").alias("reference"),
        )
    )
    # Window partitions stay small: a feature has at most about 8,000 bins, regardless of row count.
    feature_window = Window.partitionBy("feature")
    cumulative_window = feature_window.orderBy("cell")

    def fraction_of_total(count: Column, weight_col: str) -> Column:
        return try_divide(count, F.sum(weight_col).over(feature_window))

    cdfs_df = bins_df.withColumns(
        {
            "f": fraction_of_total(F.sum("current").over(cumulative_window), "current"),
            "f_before": fraction_of_total(
                F.sum("current").over(cumulative_window) - col("current"), "current"
            ),
            "g": fraction_of_total(
                F.sum("reference").over(cumulative_window), "reference"
            ),
            "width": coalesce(lead("first").over(cumulative_window), "last")
            - col("first"),
            "z_first": z_score("first"),
            "z_last": z_score("last"),
        }
    )
    cdf_diff = greatest(
        col("f") - normal_cdf("z_last"), normal_cdf("z_first") - col("f_before")
    )
    distances_df = cdfs_df.groupBy("feature").agg(
        F.sum("current").alias("n_current"),
        F.sum("reference").alias("n_reference"),
        F.max(cdf_diff).alias("ks_statistic"),
        F.sum(F.abs(col("f") - col("g")) * col("width")).alias("wasserstein"),
    )
    return distances_df.filter("n_current > 0 AND n_reference > 0")

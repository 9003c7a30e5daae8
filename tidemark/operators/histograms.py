"""Equal-width histograms and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    rint,
    sequence,
    try_divide,
    when,
)

from tidemark.operators.distances import training_mean_and_std
from tidemark.operators.joins import join_lookup
from tidemark.operators.profile import NumericStats
from tidemark.operators.reshape import (
    feature_moments,
    unpivot_numeric,
    numeric_value_counts,
)
from tidemark.runtime import materialize

# The kernel underflows to zero in double precision beyond 39 bandwidths. Within that radius, replacing
# values within 1/512 of a bandwidth with their centroid causes at most 0.08% relative error per kernel.
_KERNEL_RADIUS = 39
_CELLS_PER_BANDWIDTH = 512


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` equal-width bins between the columns ``lo`` and ``hi``, indexed from 0.

    With ``top_bin``, values equal to ``hi`` get an extra bin; otherwise the last bin includes them.
    """

    count: int
    top_bin: bool = False

    @property
    def last(self) -> int:
        return self.count if self.top_bin else self.count - 1

    @property
    def width(self) -> Column:
        return (col("hi") - col("lo")) / self.count

    def edge(self, bin_no: Column) -> Column:
        return when(bin_no < self.count, col("lo") + bin_no * self.width).otherwise(
            col("hi")
        )

    def bin_of_value(self) -> Column:
        """Return the bin index of ``value`` by comparing it with the reported edges; division can be off by one."""
        edges = [
            f"lo + {i} * ((hi - lo) / {self.count})" for i in range(self.count)
        ] + ["hi"]
        when_clauses = " ".join(
            f"WHEN value < {edges[i + 1]} THEN {i}" for i in range(self.last)
        )
        return (
            expr(f"CASE {when_clauses} ELSE {self.last} END")
            if when_clauses
            else lit(0)
        )


def widen_empty_range(lo: Column, hi: Column) -> list[Column]:
    """Return ``lo`` and ``hi``, padded by 0.5 on each side if they are equal."""
    margin = when(lo == hi, 0.5).otherwise(0.0)
    return [(lo - margin).alias("lo"), (hi + margin).alias("hi")]


def bin_counts(
    values_df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    bins: EqualWidthBins,
    weights: Sequence[str] = ("n",),
) -> DataFrame:
    """Return one row per group in ``ranges_df`` (``keys, lo, hi``) with an array of bin sums per weight column."""
    binned_df = join_lookup(values_df, ranges_df, keys).withColumn(
        "bin_no", bins.bin_of_value()
    )

    def sum_by_bin(weight_col: str) -> Column:
        bin_sums_sql = ", ".join(
            f"sum(if(bin_no = {i}, {weight_col}, 0))" for i in range(bins.last + 1)
        )
        return expr(f"array({bin_sums_sql})").alias(weight_col)

    return binned_df.groupBy(*keys, "lo", "hi").agg(*map(sum_by_bin, weights))


def explode_bins(
    counts_df: DataFrame, bins: EqualWidthBins, weights: Sequence[str] = ("n",)
) -> DataFrame:
    """Explode :func:`bin_counts` output to one row per bin, including empty bins, with ``bin_no`` and both edges."""
    bin_no = col("bin_no")
    exploded_df = counts_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins.last)))
    )
    return exploded_df.withColumns(
        {
            "lower_edge": bins.edge(bin_no),
            "upper_edge": bins.edge(bin_no + 1),
            **{weight_col: get(weight_col, bin_no) for weight_col in weights},
        }
    )


def histogram(
    values_df: DataFrame,
    keys: Sequence[str],
    n_bins: int,
    weights: Sequence[str] = ("n",),
) -> DataFrame:
    """Bin ``value`` over each group's own range, using the same bins for all weight columns.

    Groups in which any weight column is all zero are dropped, since there is nothing to compare.
    """
    ranges_df = (
        values_df.groupBy(*keys)
        .agg(
            *widen_empty_range(F.min("value"), F.max("value")),
            array_min(array(*map(F.sum, weights))).alias("_least"),
        )
        .filter(col("_least") > 0)
        .drop("_least")
    )
    bins = EqualWidthBins(n_bins)
    return explode_bins(
        bin_counts(values_df, ranges_df, keys, bins, weights), bins, weights
    ).select(*keys, "bin_no", "lower_edge", "upper_edge", *weights)


def density_histograms(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute a histogram per group and feature, normalized to unit area so groups of any size are comparable."""
    group_cols = [*keys, "feature"]
    bins = EqualWidthBins(n_bins)
    ranges_df = feature_moments(df, features, keys).select(
        *group_cols, *widen_empty_range(col("min_value"), col("max_value"))
    )
    counts_df = bin_counts(
        numeric_value_counts(df, features, keys), ranges_df, group_cols, bins
    )
    total = aggregate("n", lit(0).cast("bigint"), lambda acc, n: acc + n)
    return explode_bins(counts_df.withColumn("total", total), bins).select(
        *group_cols,
        "bin_no",
        "lower_edge",
        col("n").alias("n_values"),
        try_divide("n", col("total") * bins.width).alias("density"),
    )


def density_curves(
    df: DataFrame, training_stats: Mapping[str, NumericStats], n_points: int = 200
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth, within 0.1% of the exact result.

    The grid covers the observed values and three training standard deviations around the training
    mean. Values are first aggregated into narrow bins, and each bin then contributes to the grid
    points within its kernel radius.
    """
    features = list(training_stats)
    mean, std = training_mean_and_std(training_stats)
    grid_start = least("min_value", mean - 3 * std)
    grids_df = materialize(
        feature_moments(df, features)
        .filter("min_value < max_value AND std_value > 0")
        .select(
            "feature",
            "n_values",
            grid_start.alias("start"),
            (
                (greatest("max_value", mean + 3 * std) - grid_start) / (n_points - 1)
            ).alias("step"),
            (col("std_value") * F.pow("n_values", -0.2)).alias("bandwidth"),
        )
    )
    broadcast_grids_df = broadcast(grids_df)
    bandwidth = col("bandwidth")
    value = col("value")
    grid_value = col("start") + col("point_no") * col("step")

    def nearest_grid_index(offset: int) -> Column:
        position = (value + offset * bandwidth - col("start")) / col("step")
        return greatest(lit(0), least(lit(n_points - 1), rint(position))).cast("int")

    bins_df = (
        unpivot_numeric(df, features)
        .join(broadcast_grids_df, "feature")
        .groupBy(
            "feature", floor((value - col("start")) / bandwidth * _CELLS_PER_BANDWIDTH)
        )
        .agg(avg(value).alias("value"), F.count("*").alias("n"))
    )
    points_in_radius = sequence(
        nearest_grid_index(-_KERNEL_RADIUS), nearest_grid_index(_KERNEL_RADIUS)
    )
    z = (grid_value - value) / bandwidth
    kernel_sums_df = (
        bins_df.join(broadcast_grids_df, "feature")
        .withColumn("point_no", explode(points_in_radius))
        .groupBy("feature", "point_no")
        .agg(F.sum(col("n") * exp(z * z * -0.5)).alias("height"))
    )
    all_points = sequence(lit(0), lit(n_points - 1))
    normalization_factor = col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    return (
        grids_df.withColumn("point_no", explode(all_points))
        .join(kernel_sums_df, ["feature", "point_no"], "left")
        .select(
            "feature",
            "point_no",
            grid_value.alias("grid_value"),
            "bandwidth",
            (coalesce("height", lit(0.0)) / normalization_factor).alias("density"),
        )
    )

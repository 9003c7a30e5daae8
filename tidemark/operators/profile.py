"""Build and merge the training profile, which holds per-feature statistics of the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from tidemark.customers import Features
from tidemark.functions.numbers import to_numbers
from tidemark.operators.quantiles import QUARTILES, describe
from tidemark.operators.reshape import (
    aggregate_features,
    category_counts,
    moments,
    lookup_by_feature,
    sorted_value_counts,
    union_all,
)
from tidemark.operators.summaries import sketch_sql
from tidemark.runtime import create_single_partition_df

MAX_LISTED_CATEGORIES = 200


class NumericStats(NamedTuple):
    """Training statistics for a numeric feature. ``std_value`` is the sample standard deviation."""

    mean_value: float
    std_value: float | None
    min_value: float
    max_value: float
    q25: float | None = None
    q50: float | None = None
    q75: float | None = None


class CategoryStats(NamedTuple):
    """A category's training row count and its proportion of the feature's non-null values."""

    n_rows: int
    proportion: float


PROFILE_COLUMNS = (
    "feature",
    "category",
    "kind",
    "n_samples",
    *NumericStats._fields,
    *CategoryStats._fields,
    "n_unique",
    "sketch",
)


@dataclass(frozen=True)
class Profile:
    """A loaded training profile.

    Up to ``MAX_LISTED_CATEGORIES`` categories are held in ``categories`` and broadcast without a size
    check. Larger sets stay in the ``category_rows`` DataFrame, and ``categories`` holds only the feature
    names. The same tests run either way. A numeric feature may have a quantile sketch in ``sketches``,
    which allows its quartiles to be estimated after a merge.
    """

    numeric: Mapping[str, NumericStats]
    categories: Mapping[str, Mapping[str, CategoryStats]]
    n_samples: int = 0
    category_rows: DataFrame | None = None
    sketches: Mapping[str, bytes] = field(default_factory=dict, repr=False)

    @property
    def n_categories(self) -> int:
        return sum(map(len, self.categories.values()))

    @property
    def is_listed(self) -> bool:
        return self.category_rows is None and self.n_categories <= MAX_LISTED_CATEGORIES

    def category_table(self, spark: SparkSession) -> DataFrame:
        """Return the category statistics as ``feature, category, n_rows, proportion``."""
        if self.category_rows is not None:
            return self.category_rows
        rows = [
            (name, level, *stats)
            for name, level_stats in self.categories.items()
            for level, stats in level_stats.items()
        ]
        return create_single_partition_df(
            spark,
            rows,
            "feature string, category string, n_rows bigint, proportion double",
        )

    def numeric_only(self) -> Profile:
        return replace(self, categories={}, category_rows=None)

    def categorical_only(self) -> Profile:
        return replace(self, numeric={}, sketches={})

    def in_order_of(self, columns: Sequence[str]) -> Profile:
        """Return a copy with numeric and categorical features each in ``columns`` order, unlisted features last."""
        positions = {name: index for index, name in enumerate(columns)}

        def sort_features(features: Mapping) -> dict:
            names = sorted(
                features, key=lambda name: (positions.get(name, len(positions)), name)
            )
            return {name: features[name] for name in names}

        return replace(
            self,
            numeric=sort_features(self.numeric),
            categories=sort_features(self.categories),
        )


def build_profile(df: DataFrame, features: Features) -> DataFrame:
    """Build the profile table, with one row per numeric feature and one per category of each categorical feature.

    Quartiles are exact. The pass that counts the rows also builds each numeric feature's ``sketch``,
    which takes about 25 KB regardless of row count and is only needed by :func:`merge_profile`.
    """
    agg_exprs = map(expr, ["count(*)", *map(sketch_sql, features.numeric)])
    n_samples, *sketches = (
        df.select(*to_numbers(df, features.numeric)).agg(*agg_exprs).first()
    )
    profile_dfs = []
    if features.numeric:
        sketch = _sketch_per_feature(dict(zip(features.numeric, sketches)))
        profile_dfs.append(
            _numeric_profile_rows(
                describe(sorted_value_counts(df, features.numeric)).withColumn(
                    "sketch", sketch
                )
            )
        )
    if features.categorical:
        profile_dfs.append(
            _category_profile_rows(category_counts(df, features.categorical))
        )
    return _assemble_profile(profile_dfs, lit(n_samples))


def merge_profile(profile: Profile, new_df: DataFrame) -> DataFrame:
    """Merge complete new rows into a stored profile and return the combined profile table.

    Moments are pooled (Chan, Golub and LeVeque 1979) and counts are summed, so the original rows aren't
    needed. Quartiles come from the merged sketches, with a rank error of at most about 0.003 after any
    number of merges. A feature without a sketch keeps its quartiles only if it has no new numeric values.
    """
    profile_dfs = []
    if profile.numeric:
        profile_dfs.append(_numeric_profile_rows(_merge_numeric_stats(profile, new_df)))
    if profile.categories:
        stored_counts_df = profile.category_table(new_df.sparkSession).selectExpr(
            "feature", "category", "n_rows AS n"
        )
        counts_df = category_counts(new_df, list(profile.categories)).unionByName(
            stored_counts_df
        )
        profile_dfs.append(
            _category_profile_rows(
                counts_df.groupBy("feature", "category").agg(F.sum("n").alias("n"))
            )
        )
    return _assemble_profile(profile_dfs, lit(profile.n_samples + new_df.count()))


def _merge_numeric_stats(profile: Profile, new_df: DataFrame) -> DataFrame:
    def get_stored_stat(statistic: str) -> Column:
        return lookup_by_feature(
            {name: getattr(stats, statistic) for name, stats in profile.numeric.items()}
        )

    def estimate_quartile(name: str) -> Column:
        estimate = expr(f"kll_sketch_get_quantile_double(sketch, {QUARTILES[name]}D)")
        return when(col("n_values") > 0, estimate).otherwise(get_stored_stat(name))

    def sum_squared_deviations(std: Column, n: Column) -> Column:
        return coalesce(std * std * greatest(n - 1, lit(0)), lit(0.0))

    # Prefer the sketch's value count, which is lower than the row count if some rows had no numeric value.
    n_stored = expr(f"coalesce(kll_sketch_get_n_double(stored), {profile.n_samples}D)")
    n_new = col("n_values")
    mean_delta = coalesce(col("mean_value") - get_stored_stat("mean_value"), lit(0.0))
    new_fraction = try_divide(n_new, n_stored + n_new)
    pooled_sum_squares = (
        sum_squared_deviations(get_stored_stat("std_value"), n_stored)
        + sum_squared_deviations(col("std_value"), n_new)
        + mean_delta * mean_delta * n_stored * new_fraction
    )
    numeric_df = new_df.select(*to_numbers(new_df, profile.numeric))
    new_stats_df = aggregate_features(
        numeric_df,
        list(profile.numeric),
        lambda f: moments(f) | {"sketch": sketch_sql(f)},
    )
    merged_df = new_stats_df.withColumn(
        "stored", _sketch_per_feature(profile.sketches)
    ).select(
        "feature",
        "n_values",
        (get_stored_stat("mean_value") + mean_delta * new_fraction).alias("mean_value"),
        sqrt(try_divide(pooled_sum_squares, n_stored + n_new - 1)).alias("std_value"),
        least("min_value", get_stored_stat("min_value")).alias("min_value"),
        greatest("max_value", get_stored_stat("max_value")).alias("max_value"),
        expr("kll_sketch_merge_double(stored, sketch) AS sketch"),
    )
    return merged_df.withColumns({name: estimate_quartile(name) for name in QUARTILES})


def _sketch_per_feature(sketches: Mapping[str, bytes]) -> Column:
    cases = (
        when(col("feature") == name, lit(sketch)) for name, sketch in sketches.items()
    )
    return coalesce(*cases, lit(None).cast("binary"))


def category_proportions(counts_df: DataFrame) -> DataFrame:
    """Drop null categories from ``feature, category, n`` and add ``proportion`` and the feature's ``n_unique``."""
    counts_df = counts_df.filter(col("category").isNotNull())
    feature_totals_df = counts_df.groupBy("feature").agg(
        F.sum("n").alias("_total"), count("*").alias("n_unique")
    )
    return (
        counts_df.join(broadcast(feature_totals_df), "feature")
        .withColumn("proportion", col("n") / col("_total"))
        .drop("_total")
    )


def _numeric_profile_rows(stats_df: DataFrame) -> DataFrame:
    return stats_df.withColumns({"kind": lit("numeric"), "category": lit("")})


def _category_profile_rows(counts_df: DataFrame) -> DataFrame:
    proportions_df = category_proportions(counts_df).withColumnRenamed("n", "n_rows")
    return proportions_df.withColumn("kind", lit("categorical"))


def _assemble_profile(profile_dfs: Sequence[DataFrame], n_samples: Column) -> DataFrame:
    combined_df = union_all(profile_dfs).withColumn(
        "n_samples", n_samples.cast("bigint")
    )
    missing_cols = {
        name: lit(None).cast("bigint" if name.startswith("n_") else "double")
        for name in set(PROFILE_COLUMNS) - set(combined_df.columns)
    }
    return combined_df.withColumns(missing_cols).select(*PROFILE_COLUMNS)

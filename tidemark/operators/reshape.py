"""Reshape features from wide to long format, since most statistics group by feature."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, inline, lead, lit, rank, row_number

from tidemark.functions import sql
from tidemark.functions.numbers import to_numbers
from tidemark.operators.windows import SkewAwareWindow, Sampler


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_datasets(
    datasets: Mapping[str, DataFrame], tag_col: str = "dataset"
) -> DataFrame:
    """Union the datasets, tagging each row with the name of its source dataset."""
    return union_all(df.withColumn(tag_col, lit(name)) for name, df in datasets.items())


def unpivot_numeric(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features to ``keys, feature, value``, dropping null and non-numeric values."""
    pairs = sql.array_sql(
        sql.struct_sql(feature=sql.literal_sql(name), value=sql.quote_identifier(name))
        for name in features
    )
    # Unlike unpivot, a generator prevents filter pushdown, which would parse each value twice.
    numeric_df = df.select(*keys, *to_numbers(df, features))
    return numeric_df.selectExpr(*keys, f"inline({pairs})").filter("value IS NOT NULL")


def stack_reference_and_current(
    reference_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Unpivot and union both DataFrames as ``feature, value`` with 0/1 weights ``reference, current``."""
    reference_long_df = unpivot_numeric(reference_df, features).selectExpr(
        "*", "1 AS reference", "0 AS current"
    )
    return reference_long_df.union(
        unpivot_numeric(current_df, features).selectExpr("*", "0", "1")
    )


def numeric_value_counts(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each numeric value as ``keys, feature, value, n``, to avoid shuffling duplicates."""
    return (
        unpivot_numeric(df, features, keys)
        .groupBy(*keys, "feature", "value")
        .agg(expr("count(*) AS n"))
    )


def numeric_skew_probe(
    df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> Sampler:
    """Return a sampler for detecting skewed groups in :func:`numeric_value_counts` without parsing every row."""
    return lambda fraction: unpivot_numeric(df.sample(fraction, seed=0), features, keys)


def sorted_value_counts(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> SkewAwareWindow:
    """Return a window over :func:`numeric_value_counts`, partitioned by keys and feature and ordered by value."""
    counts_df = numeric_value_counts(df, features, keys)
    return SkewAwareWindow.of(
        counts_df, [*keys, "feature"], ["value"], numeric_skew_probe(df, features, keys)
    )


def sorted_value_counts_for_small_groups(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], n_partitions: int
) -> SkewAwareWindow:
    """Compute :func:`sorted_value_counts` in a single shuffle, for groups that each fit in one task.

    Rows are shuffled in wide format, and duplicates are counted in the sort that the window already requires.
    """
    repartitioned_df = df.select(*keys, *to_numbers(df, features)).repartition(
        n_partitions, *keys
    )
    value_window = Window.partitionBy(*keys, "feature").orderBy("value")
    running_tie_count = (
        row_number().over(value_window) - rank().over(value_window) + 1
    ).cast("bigint")
    counts_df = (
        unpivot_numeric(repartitioned_df, features, keys)
        .withColumns(
            {"n": running_tie_count, "_next": lead("value").over(value_window)}
        )
        .filter("value IS DISTINCT FROM _next")
        .drop("_next")
    )
    return SkewAwareWindow(counts_df, [*keys, "feature"], ["value"], is_cut=False)


def texts(features: Iterable[str]) -> list[Column]:
    """Cast categorical columns to string, since categories are compared as strings."""
    return sql.to_aliased_columns(
        **{name: f"string({sql.quote_identifier(name)})" for name in features}
    )


def category_counts(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per category as ``keys, feature, category, n``, treating null as its own category."""
    # The keys must be aliased for Spark to reuse one scan across two consumers of the counts.
    return (
        df.select(*keys, *texts(features))
        .unpivot(
            [col(key).alias(key) for key in keys],
            [*map(sql.quote_identifier, features)],
            "feature",
            "category",
        )
        .groupBy(*keys, "feature", "category")
        .agg(expr("count(*) AS n"))
    )


def aggregate_features(
    df: DataFrame,
    features: Sequence[str],
    build_agg_exprs: Callable[[str], Mapping[str, str]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``keys, feature`` and the named SQL aggregates that ``build_agg_exprs`` defines for each feature.

    All features are aggregated in wide format in a single pass; only the results are unpivoted.
    """
    array_expr = sql.array_sql(
        sql.struct_sql(feature=sql.literal_sql(name), **build_agg_exprs(name))
        for name in features
    )
    return (
        df.groupBy(*keys)
        .agg(expr(f"{array_expr} AS _features"))
        .select(*keys, inline("_features"))
    )


def moments(name: str) -> dict[str, str]:
    """Return the SQL aggregate expressions that :func:`feature_moments` uses for one numeric column."""
    quoted_col = sql.quote_identifier(name)
    return {
        "n_values": f"count({quoted_col})",
        "mean_value": f"avg({quoted_col})",
        "std_value": f"stddev_samp({quoted_col})",
        "min_value": f"min({quoted_col})",
        "max_value": f"max({quoted_col})",
    }


def feature_moments(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each numeric feature per group."""
    return aggregate_features(
        df.select(*keys, *to_numbers(df, features)), features, moments, keys
    )


def lookup_by_feature(values: Mapping[str, float | None]) -> Column:
    """Look up the numeric value for each row's ``feature``, returning null for features not in ``values``."""
    cases = " ".join(
        f"WHEN {sql.literal_sql(name)} THEN {sql.literal_sql(value)}"
        for name, value in values.items()
    )
    return expr(f"double(CASE feature {cases} END)" if cases else "double(NULL)")

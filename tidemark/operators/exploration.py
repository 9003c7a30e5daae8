"""Exploratory summaries: column profiles, data quality metrics and reference vs. current comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    map_keys,
    posexplode,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tidemark.customers import Features
from tidemark.functions import sql
from tidemark.functions.documents import constant_array
from tidemark.functions.numbers import to_number, to_numbers, positive_or_null
from tidemark.functions.severity import (
    DEFAULT_THRESHOLDS,
    DriftThresholds,
    get_level_name,
)
from tidemark.operators.distances import training_mean_and_std, wasserstein_to_normal
from tidemark.operators.joins import join_lookup
from tidemark.operators.profile import NumericStats
from tidemark.operators.quantiles import QUARTILES, describe
from tidemark.operators.reshape import (
    aggregate_features,
    category_counts,
    feature_moments,
    moments,
    sorted_value_counts,
    union_all,
)
from tidemark.operators.windows import top_n_per_group
from tidemark.runtime import materialize

# Display labels for null categories in comparisons and for distance grades.
NULL_TEXT = "nan"
DISTANCE_GRADES = ("LOW", "MED", "HIGH")
DISTANCE_VERDICTS = ("LOW", "MODERATE", "HIGH")


def summarize_columns(df: DataFrame) -> DataFrame:
    """Profile each column: data type, missing and distinct counts, and summary statistics if numeric."""
    numeric_cols = Features.of(df.schema).numeric
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    distinct_count = count("*").alias("n_distinct")
    stats_dfs = []
    if numeric_cols:
        stats_dfs.append(
            describe(sorted_value_counts(df, numeric_cols), distinct_count)
        )
    if non_numeric_cols:
        counts_df = category_counts(df, non_numeric_cols).filter(
            col("category").isNotNull()
        )
        stats_dfs.append(
            counts_df.groupBy("feature").agg(
                F.sum("n").alias("n_values"), distinct_count
            )
        )
    column_stats_df = union_all(stats_dfs)

    column_types = [
        {"feature": name, "data_type": data_type} for name, data_type in df.dtypes
    ]
    columns_df = df.agg(count("*").alias("n_rows")).select(
        inline(constant_array(column_types, "struct<feature:string,data_type:string>")),
        "n_rows",
    )
    return columns_df.join(broadcast(column_stats_df), "feature", "left").select(
        col("feature").alias("column_name"),
        "data_type",
        "n_rows",
        (col("n_rows") - coalesce("n_values", lit(0))).alias("n_missing"),
        coalesce("n_distinct", lit(0)).alias("n_distinct"),
        *(NumericStats._fields if numeric_cols else ()),
    )


def approx_numeric_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact moments, quartiles (0.1% rank error) and distinct counts (about 0.6% error) in one scan."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        quoted_col = sql.quote_identifier(name)
        quartiles = f"percentile_approx({quoted_col}, {sql.array_sql(map(sql.literal_sql, QUARTILES.values()))}, 1000)"
        return {
            **moments(name),
            **{label: f"{quartiles}[{index}]" for index, label in enumerate(QUARTILES)},
            "n_distinct": f"hll_sketch_estimate(hll_sketch_agg(if({quoted_col} IS NULL, NULL, xxhash64({quoted_col})), 14))",
        }

    profile_df = aggregate_features(
        df.select(*to_numbers(df, features)), features, build_agg_exprs
    )
    return profile_df.filter(col("n_values") > 0)


def numeric_quality(
    df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Count null, blank and unparseable values per group and feature, and summarize the valid numbers."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        raw_col = sql.quote_identifier(name)
        parsed_col = sql.quote_identifier(f"_{name}")
        return {
            "n_rows": "count(*)",
            "n_null": f"count_if({raw_col} IS NULL)",
            "n_blank": f"count_if(trim({raw_col}) = '')",
            "n_numbers": f"count({parsed_col})",
            "n_unusable": f"count_if({parsed_col} IS NULL AND trim({raw_col}) != '')",
            "mean_value": f"avg({parsed_col})",
            "std_value": f"stddev_pop({parsed_col})",
            "min_value": f"min({parsed_col})",
            "max_value": f"max({parsed_col})",
        }

    parsed_df = df.withColumns({f"_{name}": to_number(df, name) for name in features})
    return aggregate_features(parsed_df, features, build_agg_exprs, keys)


def summarize_distribution_drift(
    df: DataFrame,
    training_stats: Mapping[str, NumericStats],
    keys: Sequence[str],
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the Wasserstein distance, mean shift and standard deviation ratio for each feature.

    Also normalizes these metrics within each group and adds the group's average distance and mean shift.
    """
    mean, std = training_mean_and_std(training_stats)
    metrics_df = (
        wasserstein_to_normal(
            sorted_value_counts(df, list(training_stats), keys), training_stats
        )
        .filter(col("n_values") >= 2)
        .select(
            *keys,
            "feature",
            "wasserstein",
            grade_distance("wasserstein", thresholds).alias("grade"),
            F.abs(col("new_mean") - mean).alias("mean_shift"),
            coalesce(col("new_std") / positive_or_null(std), lit(1.0)).alias(
                "std_ratio"
            ),
        )
    )
    group_window = Window.partitionBy(*keys)

    def normalize(metric: Column, min_scale: float = 0.0) -> Column:
        return try_divide(
            metric, greatest(F.max(metric).over(group_window), lit(min_scale))
        )

    return metrics_df.withColumns(
        {
            "wasserstein_norm": normalize(col("wasserstein")),
            "mean_shift_norm": normalize(col("mean_shift")),
            "std_ratio_norm": normalize(F.abs(col("std_ratio") - 1), min_scale=0.1),
            "avg_wasserstein": avg("wasserstein").over(group_window),
            "avg_mean_shift": avg("mean_shift").over(group_window),
        }
    ).withColumn(
        "verdict", grade_distance("avg_wasserstein", thresholds, DISTANCE_VERDICTS)
    )


def grade_distance(
    distance: str,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    labels: tuple[str, ...] = DISTANCE_GRADES,
) -> Column:
    """Map a Wasserstein distance, measured in the feature's own units, to a grade label."""
    return get_level_name(thresholds.wasserstein.exceeded_by(distance), labels)


def _count_display_categories(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    display_cols = sql.to_aliased_columns(
        **{
            name: f"coalesce(string({sql.quote_identifier(name)}), '{NULL_TEXT}')"
            for name in features
        }
    )
    return category_counts(df.select(*keys, *display_cols), features, keys)


def _first_category_shares(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], n: int
) -> DataFrame:
    """Map the first ``n`` categories of each group and feature to their share of the rows."""
    group_cols = [*keys, "feature"]
    counts_df = _count_display_categories(df, features, keys)
    totals_df = counts_df.groupBy(*group_cols).agg(F.sum("n").alias("n_rows"))
    counts_map_sql = "map_from_entries(collect_list(struct(category, n)) FILTER (WHERE n IS NOT NULL))"
    return (
        union_all(
            [top_n_per_group(counts_df, group_cols, ["category"], n, "_no"), totals_df]
        )
        .groupBy(*group_cols)
        .agg(*sql.to_aliased_columns(counts=counts_map_sql, n_rows="max(n_rows)"))
        .selectExpr(
            *group_cols,
            "transform_values(counts, (category, n) -> n / n_rows) AS shares",
        )
    )


def compare_category_shares(
    reference_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    n_categories: int = 8,
) -> DataFrame:
    """Compare reference and group shares for each feature's first ``n_categories`` in code-point order.

    Each of the first N categories of the union is among the first N of at least one side, so both
    sides are truncated before the join.
    """
    reference_shares_df = _first_category_shares(
        reference_df, features, (), n_categories
    ).withColumnRenamed("shares", "reference_shares")
    reference_categories = coalesce(map_keys("reference_shares"), array())
    categories = F.slice(
        sort_array(array_union(map_keys("shares"), reference_categories)),
        1,
        n_categories,
    )

    def get_share(shares_col: str) -> Column:
        return coalesce(try_element_at(shares_col, "category"), lit(0.0))

    return (
        _first_category_shares(current_df, features, keys, n_categories)
        .join(broadcast(reference_shares_df), "feature", "left")
        .select("*", posexplode(categories).alias("place", "category"))
        .select(
            *keys,
            "feature",
            (col("place") + 1).alias("category_no"),
            "category",
            get_share("reference_shares").alias("reference_share"),
            get_share("shares").alias("batch_share"),
        )
    )


def compute_snapshot(
    df: DataFrame, features: Features, keys: Sequence[str] = ()
) -> DataFrame:
    """Summarize each feature per group.

    Numeric features get ``mean`` and ``std``; categorical ones get the mode, ``top``, and its ``top_share``.
    """
    numeric_df = feature_moments(df, features.numeric, keys).select(
        *keys,
        "feature",
        lit("numeric").alias("kind"),
        col("mean_value").alias("mean"),
        col("std_value").alias("std"),
    )
    categorical_df = (
        _count_display_categories(df, features.categorical, keys)
        .groupBy(*keys, "feature")
        .agg(
            lit("categorical").alias("kind"),
            F.min(struct(-col("n"), "category"))["category"].alias("top"),
            (F.max("n") / F.sum("n")).alias("top_share"),
        )
    )
    return numeric_df.unionByName(categorical_df, allowMissingColumns=True)


def compare_snapshots(
    df: DataFrame, batches_df: DataFrame, training_df: DataFrame, features: Features
) -> DataFrame:
    """Compare each batch's snapshot with that of its reference batch, falling back to the training data."""
    stats_struct = struct("mean", "std", "top", "top_share")
    snapshots_df = materialize(compute_snapshot(df, features, ["batch_id"]))
    current_df = snapshots_df.select(
        "batch_id", "feature", "kind", stats_struct.alias("current")
    ).join(batches_df.select("batch_id", "reference_batch_id"), "batch_id")
    baselines_df = snapshots_df.select(
        col("batch_id").alias("reference_batch_id"),
        "feature",
        stats_struct.alias("baseline"),
    )
    training_snapshot_df = compute_snapshot(training_df, features).select(
        "feature", stats_struct.alias("training")
    )
    joined_df = join_lookup(
        current_df, baselines_df, ["reference_batch_id", "feature"], "left"
    ).join(broadcast(training_snapshot_df), "feature", "left")
    reference_stats = coalesce("baseline", "training")
    current_stats = col("current")
    return joined_df.select(
        "batch_id",
        "feature",
        "kind",
        when(col("baseline").isNull(), "training")
        .otherwise("batch")
        .alias("reference_kind"),
        reference_stats["mean"].alias("reference_mean"),
        reference_stats["std"].alias("reference_std"),
        current_stats["mean"].alias("current_mean"),
        current_stats["std"].alias("current_std"),
        reference_stats["top"].alias("reference_top"),
        current_stats["top"].alias("current_top"),
        reference_stats["top_share"].alias("reference_top_share"),
        current_stats["top_share"].alias("current_top_share"),
    )


def build_previews(
    reference_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    n_rows: int = 8,
) -> DataFrame:
    """Pair the raw values of each group's first ``n_rows`` with the reference's parsed numeric values.

    Both sides are ordered by ``row_id`` and matched by position.
    """
    reference_head_df = (
        reference_df.orderBy("row_id")
        .limit(n_rows)
        .select("row_id", *to_numbers(reference_df, features))
    )
    reference_rows = constant_array(
        [row[1:] for row in sorted(reference_head_df.collect())], "array<double>"
    )
    reference_row = get(reference_rows, col("preview_no") - 1)
    feature_structs = (
        struct(
            lit(name).alias("feature"),
            "row_id",
            sql.column(name).cast("string").alias("current_text"),
            get(reference_row, index).alias("reference_value"),
        )
        for index, name in enumerate(features)
    )
    preview_df = top_n_per_group(current_df, keys, ["row_id"], n_rows, "preview_no")
    return preview_df.select(*keys, "preview_no", inline(array(*feature_structs)))

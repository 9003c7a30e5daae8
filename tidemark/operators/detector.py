"""Drift detection for multiple batches against a training profile.

All tests are derived from per-batch aggregates of numeric values and categories, including categories not in
the profile. Grading takes a single scan and shuffles only partial aggregates. The KS test against the training
normal distribution also needs the distinct values, so it scans numeric and categorical columns separately.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, inline, lit

from tidemark.customers import Features
from tidemark.functions import sql
from tidemark.functions.documents import constant_array
from tidemark.functions.kolmogorov import ks_p_value
from tidemark.functions.numbers import to_number_sql
from tidemark.functions.severity import (
    DEFAULT_THRESHOLDS,
    PSI_PER_Z,
    DriftThresholds,
    z_score,
)
from tidemark.operators.categories import (
    measure_present_categories,
    add_absent_categories,
)
from tidemark.operators.distances import ks_to_normal
from tidemark.operators.grading import grade_features
from tidemark.operators.joins import MAX_SALTED_GROUPS, join_lookup, drop_null_keys
from tidemark.operators.profile import Profile
from tidemark.operators.reshape import (
    category_counts,
    sorted_value_counts,
    sorted_value_counts_for_small_groups,
    union_all,
)
from tidemark.operators.windows import SkewAwareWindow
from tidemark.runtime import ROWS_PER_CHUNK, materialize, spread

BATCH_KEYS = ("batch_id",)

_NUMERIC_MEASURES = (
    "n_values",
    "new_mean",
    "new_std",
    "ks_statistic",
    "ks_p_value",
    "binned_psi",
)
_PROFILED_FEATURE_SCHEMA = """struct<
    feature:string, feature_no:int, kind:string, train_mean:double, train_std:double, is_binary:boolean>"""


def check_batches(
    df: DataFrame,
    profile: Profile,
    batches: DataFrame | None = None,
    *,
    keys: Sequence[str] = BATCH_KEYS,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    ks_test: bool = False,
) -> DataFrame:
    """Check batches for drift, returning one graded row per batch and profiled feature.

    ``batches`` has one row per batch to check, including its ``header_columns``; other columns are
    passed through. If omitted, every batch in ``df`` is checked. With empty ``keys``, all rows form
    a single batch. Rows with a null key are dropped. ``ks_test`` populates ``ks_statistic`` and
    ``ks_p_value``, which do not affect feature severity.
    """
    header = constant_array(df.columns, "string")
    df = _prepare_batch_rows(df, profile, keys)
    if batches is None:
        batches = df.groupBy(*keys).agg(
            count("*").alias("n_rows"), header.alias("header_columns")
        )
    if not (ks_test and profile.numeric):
        counts = count_values(
            df, Features(tuple(profile.numeric), tuple(profile.categories)), keys
        )
        return grade_values(counts, profile, keys, batches, thresholds)
    counts = count_categories(df, profile, keys)
    numeric_metrics = _run_numeric_tests(
        sorted_value_counts(df, list(profile.numeric), keys), profile
    )
    if "n_rows" not in batches.columns:
        batches = batches.join(
            _compute_batch_sizes(df, counts, profile, keys), [*keys], "left"
        )
    return grade_counts(batches, counts, numeric_metrics, profile, keys, thresholds)


def check_counted_batches(
    df: DataFrame,
    counts: DataFrame,
    profile: Profile,
    batches: DataFrame,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    binned_psi: DataFrame | None = None,
) -> DataFrame:
    """Run all tests of :func:`check_batches`, reusing the stored output of :func:`count_categories`.

    The counts identify oversized batches, so only their rows are probed for skew. ``binned_psi`` optionally
    provides ``batch_id, feature, psi`` computed against the training values. If given, it replaces the
    estimated PSI, and the KS statistic also affects severity.
    """
    df = _prepare_batch_rows(df, profile, BATCH_KEYS)
    batch_sizes = materialize(_compute_batch_sizes(df, counts, profile, BATCH_KEYS))
    numeric_metrics = (
        _run_numeric_tests_by_batch(df, batch_sizes, profile)
        if profile.numeric
        else None
    )
    if binned_psi is not None:
        numeric_metrics = numeric_metrics.join(
            binned_psi.withColumnRenamed("psi", "binned_psi"),
            [*BATCH_KEYS, "feature"],
            "left",
        )
    return grade_counts(
        batches.join(batch_sizes, [*BATCH_KEYS], "left"),
        counts,
        numeric_metrics,
        profile,
        BATCH_KEYS,
        thresholds,
    )


def _prepare_batch_rows(
    df: DataFrame, profile: Profile, keys: Sequence[str]
) -> DataFrame:
    """Drop rows with null batch keys and add a null column for each missing feature."""
    missing_cols = {*profile.numeric, *profile.categories} - set(df.columns)
    return drop_null_keys(df, keys).withColumns(
        {name: lit(None).cast("string") for name in sorted(missing_cols)}
    )


def moments(col_name: str) -> dict[str, str]:
    """Return the SQL aggregates used to measure numeric drift: count, mean and population standard deviation."""
    quoted_col = sql.quote_identifier(col_name)
    return {
        "n_values": f"count({quoted_col})",
        "new_mean": f"avg({quoted_col})",
        "new_std": f"stddev_pop({quoted_col})",
    }


def count_categories(
    df: DataFrame, profile: Profile, keys: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Return ``keys, feature, category, n`` and the training ``proportion``, which is null for new or null categories."""
    if not profile.categories:
        return df.select(
            *keys,
            *sql.to_aliased_columns(
                feature="''", category="''", n="0L", proportion="0D"
            ),
        ).limit(0)
    return with_training_proportions(
        category_counts(
            _prepare_batch_rows(df, profile, keys), list(profile.categories), keys
        ),
        profile,
    )


def with_training_proportions(counts: DataFrame, profile: Profile) -> DataFrame:
    proportions = profile.category_table(counts.sparkSession).drop("n_rows")
    join_keys = ["feature", "category"]
    return (
        counts.join(broadcast(proportions), join_keys, "left")
        if profile.is_listed
        else join_lookup(counts, proportions, join_keys, "left")
    )


def _compute_batch_sizes(
    df: DataFrame, counts: DataFrame, profile: Profile, keys: Sequence[str]
) -> DataFrame:
    """Return ``keys, n_rows`` per batch. ``counts`` includes each input row once per categorical feature."""
    if profile.categories:
        return counts.groupBy(*keys).agg(
            expr(f"sum(n) div {len(profile.categories)} AS n_rows")
        )
    return df.groupBy(*keys).agg(expr("count(*) AS n_rows"))


def _run_numeric_tests_by_batch(
    df: DataFrame, batch_sizes: DataFrame, profile: Profile
) -> DataFrame:
    """Run :func:`_run_numeric_tests`, using known batch sizes to handle skew.

    A batch that fits in one task is shuffled once. Oversized batches are pre-aggregated and then split into
    chunks, which takes two shuffles of one row per distinct value. Batches outside the
    ``MAX_SALTED_GROUPS`` largest hold too small a fraction of the rows to need splitting.
    """
    spark = df.sparkSession
    features = list(profile.numeric)
    chunk_size = ROWS_PER_CHUNK.get(spark)
    oversized = (
        batch_sizes.filter(col("n_rows") > chunk_size)
        .orderBy(desc("n_rows"))
        .take(MAX_SALTED_GROUPS)
    )
    is_oversized = col("batch_id").isin([batch.batch_id for batch in oversized])

    n_rows = (batch_sizes.agg(F.sum("n_rows")).first()[0] or 0) - sum(
        batch.n_rows for batch in oversized
    )
    # Each task sorts one chunk of values or, for large inputs, as many values as a shuffle partition has rows.
    max_tasks = len(features) * int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(math.ceil(len(features) * n_rows / chunk_size), max_tasks) or 1
    windows = [
        sorted_value_counts_for_small_groups(
            df.filter(~is_oversized), features, BATCH_KEYS, num_tasks
        )
    ]
    if oversized:
        windows.append(
            sorted_value_counts(df.filter(is_oversized), features, BATCH_KEYS)
        )
    return union_all(
        _run_numeric_tests(value_counts, profile) for value_counts in windows
    )


def _run_numeric_tests(value_counts: SkewAwareWindow, profile: Profile) -> DataFrame:
    ks_results = ks_to_normal(value_counts, profile.numeric, with_moments=True)
    return ks_results.withColumn("ks_p_value", ks_p_value("ks_statistic", "n_values"))


def grade_counts(
    batches: DataFrame,
    counts: DataFrame,
    numeric_metrics: DataFrame | None,
    profile: Profile,
    keys: Sequence[str],
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Grade every feature of ``batches`` from their category counts.

    The :func:`moments` of numeric features come either from ``counts`` or, along with any other test
    results, from ``numeric_metrics``. In the latter case, ``batches`` must include ``n_rows``.
    """
    passthrough_cols = [name for name in _NUMERIC_MEASURES if name in counts.columns]
    row_count_col = "n_rows" if "n_rows" in batches.columns else "n_counted"
    metrics = union_all(
        [
            measure_present_categories(counts, keys, passthrough_cols),
            *([] if numeric_metrics is None else [numeric_metrics]),
        ]
    )
    metrics = metrics.withColumns(
        {
            name: expr("double(NULL)")
            for name in _NUMERIC_MEASURES
            if name not in metrics.columns
        }
    )
    valid_metric_exprs = {
        name: f"if(status = 'OK' AND kind = 'numeric', {name}, NULL)"
        for name in _NUMERIC_MEASURES
    }
    numeric_drift_cols = sql.columns(
        psi=f"coalesce(psi, binned_psi, {sql.literal_sql(PSI_PER_Z)} * z_score)",
        ks_included="if(n_values > 0, binned_psi IS NOT NULL AND NOT is_binary, NULL)",
    )
    features = (
        spread(batches, *keys)
        .select("*", inline(_profiled_features(profile)))
        .join(metrics, [*keys, "feature"], "left")
        .withColumns(
            sql.columns(
                status=_status_sql(batches), n_rows=f"coalesce({row_count_col}, 0)"
            )
        )
        .withColumns(sql.columns(**valid_metric_exprs))
        .withColumns(_mean_shift_columns())
        .transform(add_absent_categories, profile.category_table(batches.sparkSession))
        .withColumns(numeric_drift_cols)
    )
    return grade_features(features.drop("header_columns", "binned_psi"), thresholds)


def _status_sql(batches: DataFrame) -> str:
    is_in_header = (
        "array_position(header_columns, feature) > 0"
        if "header_columns" in batches.columns
        else "true"
    )
    return f"""CASE
        WHEN NOT {is_in_header} THEN 'MISSING'
        WHEN kind = 'numeric' AND (coalesce(n_values, 0) = 0 OR train_mean IS NULL) THEN 'NO_DATA'
        ELSE 'OK' END"""


def _mean_shift_columns() -> dict[str, Column]:
    return {
        "mean_shift": expr("new_mean - train_mean"),
        "z_score": z_score(*map(expr, ("new_mean", "train_mean", "train_std"))),
    }


def _profiled_features(profile: Profile) -> Column:
    """Return the profile's features as an array literal, indexed with numeric features first."""
    features = [
        {
            "feature": name,
            "kind": "numeric",
            "train_mean": stats.mean_value,
            "train_std": stats.std_value,
            "is_binary": (stats.min_value, stats.max_value) == (0, 1),
        }
        for name, stats in profile.numeric.items()
    ]
    features += [
        {"feature": name, "kind": "categorical"} for name in profile.categories
    ]
    indexed_features = [
        {**feature, "feature_no": index} for index, feature in enumerate(features)
    ]
    return constant_array(indexed_features, _PROFILED_FEATURE_SCHEMA)


def count_values(df: DataFrame, features: Features, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, feature, category, n`` per category, plus one such row with :func:`moments` per numeric feature.

    This is a single aggregation, so it also works on streaming DataFrames. It does not depend on a profile.
    """
    structs = [
        sql.struct_sql(
            feature=sql.literal_sql(f), category="NULL", value=to_number_sql(df, f)
        )
        for f in features.numeric
    ]
    structs += [
        sql.struct_sql(
            feature=sql.literal_sql(f), category=sql.quote_identifier(f), value="NULL"
        )
        for f in features.categorical
    ]
    typed_structs = (
        f"cast({struct} AS struct<feature: string, category: string, value: double>)"
        for struct in structs
    )
    unpivoted = df.selectExpr(*keys, f"inline({sql.array_sql(typed_structs)})")
    return unpivoted.groupBy(*keys, "feature", "category").agg(
        *sql.to_aliased_columns(n="count(*)", **moments("value"))
    )


def grade_values(
    counts: DataFrame,
    profile: Profile,
    keys: Sequence[str],
    batches: DataFrame | None = None,
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Grade :func:`count_values` output like :func:`check_batches`. ``counts`` is read twice if ``batches`` is omitted."""
    batches_to_check = counts.select(*keys).distinct() if batches is None else batches
    return grade_counts(
        batches_to_check,
        with_training_proportions(counts, profile),
        None,
        profile,
        keys,
        thresholds,
    )


def category_changes(
    counts: DataFrame, profile: Profile, keys: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Label each batch or profile category as NEW, MISSING or COMMON, with its batch and training proportions.

    ``counts`` is the output of :func:`count_categories` or a history's ``batch_categories``.
    """
    counts = materialize(counts)
    group_cols = [*keys, "feature"]
    group_sizes = counts.groupBy(*group_cols).agg(F.sum("n").alias("size"))
    proportions = profile.category_table(counts.sparkSession).drop("n_rows")
    known_categories = group_sizes.join(
        broadcast(proportions) if profile.is_listed else proportions, "feature"
    )
    known_categories = known_categories.join(
        counts.select(*group_cols, "category", "n"), [*group_cols, "category"], "left"
    ).fillna(0, "n")
    new_categories = join_lookup(
        counts.filter("proportion IS NULL"), group_sizes, group_cols
    ).select(*known_categories.columns)
    return known_categories.union(new_categories).selectExpr(
        *group_cols,
        "category",
        "CASE WHEN proportion IS NULL THEN 'NEW' WHEN n = 0 THEN 'MISSING' ELSE 'COMMON' END AS change_kind",
        "n AS n_rows",
        "n / size AS batch_share",
        "coalesce(proportion, 0) AS train_share",
        "if(n > 0, abs(n / size - proportion), NULL) AS share_shift",
    )

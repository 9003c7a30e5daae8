"""Drift detection against a reference DataFrame rather than a profile, for any schema and cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lead, least, lit, when

from tidemark.customers import Features
from tidemark.functions.severity import (
    DEFAULT_THRESHOLDS,
    DriftThresholds,
    bin_psi_term,
    z_score,
)
from tidemark.operators.categories import (
    measure_present_categories,
    add_absent_categories,
)
from tidemark.operators.distances import ks_to_normal, training_mean_and_std
from tidemark.operators.grading import grade_features
from tidemark.operators.histograms import EqualWidthBins, bin_counts, explode_bins
from tidemark.operators.joins import join_lookup, drop_null_keys
from tidemark.operators.profile import NumericStats, Profile, category_proportions
from tidemark.operators.reference_values import ReferenceValues
from tidemark.operators.reshape import (
    category_counts,
    feature_moments,
    numeric_value_counts,
    lookup_by_feature,
    sorted_value_counts,
    stack_reference_and_current,
    union_all,
)
from tidemark.runtime import materialize, run_concurrently

PSI_BINS = EqualWidthBins(10, top_bin=True)


class NumericComparison:
    """Compare the numeric features of each group in ``current`` against all of ``reference``."""

    def __init__(
        self,
        reference: DataFrame,
        current: DataFrame,
        features: Sequence[str],
        keys: Sequence[str] = (),
    ) -> None:
        self._reference = reference
        self._current = current
        self._features, self._keys = features, keys
        self._group = [*keys, "feature"]
        reference_stats, self._moments = run_concurrently(
            current.sparkSession,
            feature_moments(reference, features).collect,
            lambda: materialize(feature_moments(current, features, keys)),
        )
        self._normals = {
            row.feature: NumericStats(
                row.mean_value, row.std_value, row.min_value, row.max_value
            )
            for row in reference_stats
            if row.n_values
        }

    def mean_shifts(self) -> DataFrame:
        """Return the ``z_score`` per group and feature, which is null if either dataset has no numeric values."""
        z = z_score(col("mean_value"), *training_mean_and_std(self._normals))
        return self._moments.select(*self._group, z.alias("z_score"))

    def psi_bins(self) -> DataFrame:
        """Return per-bin population stability index (PSI) terms over the combined range of group and reference."""
        reference_stats = self._normals.items()
        missing_in_reference = [
            name for name in self._features if name not in self._normals
        ]
        is_comparable = ~col("feature").isin(missing_in_reference) & (
            col("n_values") > 0
        )
        ranges = self._moments.filter(is_comparable).select(
            *self._group,
            least(
                "min_value",
                lookup_by_feature({f: s.min_value for f, s in reference_stats}),
            ).alias("lo"),
            greatest(
                "max_value",
                lookup_by_feature({f: s.max_value for f, s in reference_stats}),
            ).alias("hi"),
        )
        bins = self._bins_per_group(ranges) if self._keys else self._shared_bins(ranges)
        group_window = Window.partitionBy(*self._group)
        proportions = (
            col(side) / F.sum(side).over(group_window)
            for side in ("current", "reference")
        )
        return bins.select(
            *self._group,
            (col("bin_no") + 1).alias("bin_no"),
            "lower_edge",
            col("reference").alias("train_count"),
            col("current").alias("batch_count"),
            bin_psi_term(*proportions).alias("psi_term"),
        ).withColumn("psi", F.sum("psi_term").over(group_window))

    def psi(self) -> DataFrame:
        """Return the binned PSI for each group and feature with numeric values in both datasets."""
        return self.psi_bins().groupBy(*self._group).agg(F.sum("psi_term").alias("psi"))

    def _shared_bins(self, ranges: DataFrame) -> DataFrame:
        sides = ("reference", "current")
        values = stack_reference_and_current(
            self._reference, self._current, self._features
        )
        return explode_bins(
            bin_counts(values, ranges, ["feature"], PSI_BINS, sides), PSI_BINS, sides
        )

    def _bins_per_group(self, ranges: DataFrame) -> DataFrame:
        """Bin with per-group edges, looking up reference counts by edge so the reference is scanned only once."""
        counts = numeric_value_counts(self._current, self._features, self._keys)
        current_bins, reference_values = run_concurrently(
            counts.sparkSession,
            lambda: bin_counts(counts, ranges, self._group, PSI_BINS),
            lambda: ReferenceValues(self._reference, self._features),
        )
        edges = explode_bins(current_bins, PSI_BINS).select(
            *self._group,
            "bin_no",
            col("lower_edge").alias("value"),
            col("n").alias("current"),
        )
        next_n_below = lead("n_below").over(
            Window.partitionBy(*self._group).orderBy("bin_no")
        )
        return reference_values.with_below(edges).withColumns(
            {
                "lower_edge": col("value"),
                "reference": coalesce(next_n_below, "n_reference") - col("n_below"),
            }
        )

    def graded(
        self, thresholds: DriftThresholds = DEFAULT_THRESHOLDS, ks_test: bool = True
    ) -> DataFrame:
        """Grade drift per group and feature. The KS statistic also affects severity, except for binary features."""

        def compute_ks() -> DataFrame:
            value_counts = sorted_value_counts(
                drop_null_keys(self._current, self._keys), self._features, self._keys
            )
            return ks_to_normal(value_counts, self._normals)

        metrics = self.mean_shifts()
        for test_result in run_concurrently(
            metrics.sparkSession, *((self.psi, compute_ks) if ks_test else (self.psi,))
        ):
            metrics = metrics.join(test_result, self._group, "left")
        binary_features = [
            f for f, s in self._normals.items() if (s.min_value, s.max_value) == (0, 1)
        ]
        is_comparable = col("z_score").isNotNull()
        is_binary = col("feature").isin(binary_features)
        metadata_cols = {
            "kind": lit("numeric"),
            "status": when(is_comparable, "OK").otherwise("NO_DATA"),
            "is_binary": is_binary,
            "ks_included": when(is_comparable, ~is_binary),
        }
        return grade_features(metrics.withColumns(metadata_cols), thresholds)


def compare_tables(
    reference: DataFrame,
    current: DataFrame,
    features: Features,
    keys: Sequence[str] = (),
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
    ks_test: bool = True,
) -> DataFrame:
    """Grade numeric and categorical drift for each group in ``current`` against ``reference``."""
    comparisons = []
    if features.numeric:
        comparisons.append(
            lambda: NumericComparison(
                reference, current, features.numeric, keys
            ).graded(thresholds, ks_test)
        )
    if features.categorical:
        comparisons.append(
            lambda: compare_categories(
                reference, current, features.categorical, keys, thresholds
            )
        )
    return union_all(run_concurrently(current.sparkSession, *comparisons))


def compare_categories(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    thresholds: DriftThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Grade categorical drift for each group in ``current`` against ``reference``.

    The status is NO_DATA if a feature is entirely null on either side.
    """
    proportions = materialize(
        category_proportions(category_counts(reference, features)).drop("n", "n_unique")
    )
    reference_features = [
        feature for (feature,) in proportions.select("feature").distinct().collect()
    ]
    counts = join_lookup(
        category_counts(current, features, keys),
        proportions,
        ["feature", "category"],
        "left",
    )
    metadata_cols = {
        "n_rows": col("n_counted"),
        "kind": lit("categorical"),
        "status": when(
            (col("n_texts") > 0) & col("feature").isin(reference_features), "OK"
        ).otherwise("NO_DATA"),
    }
    return grade_features(
        add_absent_categories(
            measure_present_categories(counts, keys).withColumns(metadata_cols),
            proportions,
        ),
        thresholds,
    )


def build_profile_from_rows(df: DataFrame, features: Features) -> Profile:
    """Build a profile from each feature's valid numeric or non-null categorical values, independently of other columns."""
    proportions = category_proportions(category_counts(df, features.categorical))
    moment_rows, category_rows, n_samples = run_concurrently(
        df.sparkSession,
        feature_moments(df, features.numeric).collect,
        lambda: materialize(
            proportions.selectExpr("feature", "category", "n AS n_rows", "proportion")
        ),
        df.count,
    )
    numeric_stats = {row.feature: NumericStats(*row[2:]) for row in moment_rows}
    return Profile(
        numeric_stats,
        {name: {} for name in features.categorical},
        n_samples,
        category_rows,
    )

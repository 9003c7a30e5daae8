"""Look up values and ranks in the numeric distributions of a reference table.

Distinct values are counted first. If the counts are small enough to broadcast, a lookup is a binary
search with no shuffle. Otherwise the lookup points are unioned with the reference and sorted once,
which, unlike a range join, never matches a point to more than one row.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, xxhash64
from pyspark.sql.types import StructType

from tidemark.operators.reshape import numeric_value_counts, lookup_by_feature
from tidemark.operators.windows import running_max, running_sum, with_window_aggregates
from tidemark.runtime import BROADCAST_BYTES, materialize

_BYTES_PER_VALUE = 40


class ReferenceValues:
    """The numeric values of a reference table. ``sizes`` holds the value count of each non-empty feature."""

    def __init__(self, df: DataFrame, features: Sequence[str]) -> None:
        self._counts = materialize(numeric_value_counts(df, features))
        feature_totals = (
            self._counts.groupBy("feature").agg(F.sum("n"), count("*")).collect()
        )
        self.sizes = {feature: size for feature, size, _ in feature_totals}
        self._without_numbers = [
            feature for feature in features if feature not in self.sizes
        ]
        self._shared = None
        n_distinct = sum(distinct_count for *_, distinct_count in feature_totals)
        if n_distinct * _BYTES_PER_VALUE <= BROADCAST_BYTES.get(df.sparkSession):
            table = self._counts.toArrow().sort_by("value")
            prefix_sums = [
                _compute_prefix_sums(table.filter(pc.field("feature") == feature))
                for feature in self.sizes
            ]
            self._shared = df.sparkSession.sparkContext.broadcast(prefix_sums)

    def with_below(self, points_df: DataFrame) -> DataFrame:
        """Add ``n_below`` and ``sum_below``, the count and sum of reference values below each ``feature, value``.

        Also adds ``n_reference``. Points whose feature has no reference values are dropped.
        """
        points_df = points_df.filter(~col("feature").isin(self._without_numbers))
        points_df = points_df.withColumn(
            "n_reference", lookup_by_feature(self.sizes).cast("bigint")
        )
        if self._shared:
            totals_df = points_df.withColumn(
                "_found", self._search("value", _totals_below_value)
            )
            return totals_df.selectExpr(
                "*", "bigint(_found.n) AS n_below", "_found.sum AS sum_below"
            ).drop("_found")
        weighted_df = self._counts.withColumnRenamed("n", "_weight")
        cumulative_df = with_window_aggregates(
            _with_tiebreaker(points_df)
            .withColumn("_weight", lit(0))
            .unionByName(weighted_df, allowMissingColumns=True),
            ["feature"],
            ["value", "_weight", "_tie"],
            n_below=running_sum("_weight"),
            sum_below=running_sum(expr("_weight * value")),
        )
        return materialize(cumulative_df.filter("_weight = 0").drop("_weight", "_tie"))

    def with_sum_upto_rank(self, points_df: DataFrame) -> DataFrame:
        """Add ``sum_upto_rank``, the sum of the ``rank`` smallest reference values. Ranks may be fractional."""
        if self._shared:
            return points_df.withColumn(
                "sum_upto_rank", self._search("rank", _totals_up_to_rank)["sum"]
            )
        prefix_sums_df = with_window_aggregates(
            self._counts,
            ["feature"],
            ["value"],
            upto=running_sum("n"),
            mass=running_sum(expr("n * value")),
        ).selectExpr(
            "feature",
            "double(upto - n) AS rank",
            "struct(upto - n AS start, value, mass - n * value AS sum) AS _step",
        )
        combined_df = _with_tiebreaker(points_df).unionByName(
            materialize(prefix_sums_df), allowMissingColumns=True
        )
        filled_df = with_window_aggregates(
            combined_df, ["feature"], ["rank", "_tie"], _on=running_max("_step")
        )
        return filled_df.filter("_tie IS NOT NULL").selectExpr(
            *points_df.columns,
            "_on.sum + (rank - _on.start) * _on.value AS sum_upto_rank"
        )

    def _search(self, column: str, search_fn: Callable) -> Column:
        broadcast_prefix_sums = self._shared

        def search_batch(index_array: pa.Array, target_array: pa.Array) -> pa.Array:
            feature_indices = index_array.to_numpy()
            targets = target_array.to_numpy()
            totals = np.zeros((2, len(target_array)))
            for index, prefix_sums in enumerate(broadcast_prefix_sums.value):
                totals[:, feature_indices == index] = search_fn(
                    targets[feature_indices == index], *prefix_sums
                )
            return pa.StructArray.from_arrays(list(totals), ["n", "sum"])

        feature_index_col = lookup_by_feature(
            {feature: index for index, feature in enumerate(self.sizes)}
        )
        return arrow_udf(search_batch, StructType.fromDDL("n double, sum double"))(
            feature_index_col, column
        )


def _with_tiebreaker(points_df: DataFrame) -> DataFrame:
    """Add a ``_tie`` hash so that a large run of tied points can be split across partitions."""
    return materialize(points_df.withColumn("_tie", xxhash64(*points_df.columns)))


def _compute_prefix_sums(counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their exclusive prefix counts and sums, each ending with the total."""
    values = counts["value"].to_numpy()
    n = counts["n"].to_numpy()
    return values, np.append(0, np.cumsum(n)), np.append(0, np.cumsum(n * values))


def _totals_below_value(
    wanted: np.ndarray, values: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> tuple:
    indices = np.searchsorted(values, wanted)
    return counts[indices], sums[indices]


def _totals_up_to_rank(
    wanted: np.ndarray, values: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> tuple:
    indices = np.searchsorted(counts[1:-1], wanted.astype(counts.dtype), side="right")
    return wanted, sums[indices] + (wanted - counts[indices]) * values[indices]

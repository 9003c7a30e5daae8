"""Multivariate drift detection based on principal component analysis (PCA) of the training data.

Univariate tests miss two things: many small shifts that add up, and features whose marginal
distributions are stable but whose correlations change. The first moves a batch's centroid along the
components. The second increases its reconstruction error, as does a category that was not seen
in training.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    stddev_samp,
)
from pyspark.sql.types import DoubleType, StructType

from tidemark.errors import InputError
from tidemark.functions import sql
from tidemark.functions.distributions import chi_square_tail
from tidemark.functions.numbers import to_number_sql
from tidemark.functions.severity import (
    DEFAULT_THRESHOLDS,
    SeverityLimits,
    get_level_name,
)
from tidemark.operators.encoding import Encoding
from tidemark.operators.sparse_inputs import (
    encoder,
    indicator_indices_by_feature,
    raw_columns,
)
from tidemark.operators.subspace import (
    BLOCK_SCHEMA,
    extract_sparse_entries,
    sum_inputs,
    leading_components,
    pack_block,
    require_matrix_fits,
)
from tidemark.runtime import materialize

# Drift must be both large and statistically significant; it gets the lower of the two severities.
CENTROID_DISTANCE_LIMITS = SeverityLimits(0.5, 1.0)
ERROR_RATIO_LIMITS = SeverityLimits(1.25, 1.5)
ERROR_Z_SCORE_LIMITS = SeverityLimits(2.0, 3.0)
# Error penalty per null or unseen category: the minimum squared change from flipping a standardised indicator.
UNSEEN_CATEGORY_ERROR = 4.0
_NEGLIGIBLE_ERROR = 1e-9
# Maximum number of intermediate products that a task holds in memory at a time.
_MAX_PRODUCTS_PER_CHUNK = 1 << 20
_SPARSE_INPUTS_SCHEMA = "array<struct<place: long, value: double>>"
_PARTIAL_SUMS_SCHEMA = "_place long, _count long, _sum double"
_LEADING_COMPONENTS_HINT = "ask for a number of leading components instead"


def _sparse_inputs(
    df: DataFrame, encoding: Encoding, means: np.ndarray, fill_values: np.ndarray
) -> Column:
    """Encode each row as a sparse array of ``place, value`` structs, where ``place`` is the input index."""
    encode = encoder(encoding, means, fill_values)

    def encode_batch(*columns: pa.Array) -> pa.Array:
        indices, values = encode(*columns)
        entries = pa.StructArray.from_arrays(
            [indices.ravel(), values.ravel()], ["place", "value"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(indices) + 1) * len(columns), entries
        )

    return arrow_udf(encode_batch, _SPARSE_INPUTS_SCHEMA)(*raw_columns(df, encoding))


def _count_unseen_categories(encoding: Encoding) -> Column:
    """Count each row's categories that are null or unseen in training, which no component captures."""
    levels = {
        feature: [sql.literal_sql(level)] for feature, level in encoding.first_levels
    }
    for feature, level in encoding.indicators:
        levels.get(feature, []).append(sql.literal_sql(level))
    is_unseen = (
        f"if(string({sql.quote_identifier(name)}) IN ({', '.join(known)}), 0, 1)"
        for name, known in levels.items()
    )
    return expr(" + ".join(is_unseen) or "0")


def _moments(df: DataFrame, encoding: Encoding) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and the means and standard deviations of the numeric features."""
    numeric_cols = [
        expr(f"coalesce(double({to_number_sql(df, name)}), 0)")
        for name in encoding.numeric
    ]
    n, *moments = df.agg(
        F.count("*"), *map(avg, numeric_cols), *map(stddev_samp, numeric_cols)
    ).first()
    if n < 2:
        raise InputError(
            "Principal components need at least two complete training rows"
        )
    return (
        n,
        np.array(moments[: len(numeric_cols)]),
        np.array(moments[len(numeric_cols) :]),
    )


def _compute_scale_factors(
    n: int, stddevs: np.ndarray, freqs: np.ndarray
) -> np.ndarray:
    """Return ``1 / std`` for each input, or 0 if it is constant. Numeric inputs, with their ``stddevs``, come first."""
    std = np.append(stddevs, np.sqrt(freqs * (1 - freqs) * n / (n - 1))[len(stddevs) :])
    return np.divide(1, std, out=np.zeros_like(std), where=std > 0)


def _sum_cross_products(
    inputs: DataFrame, n_inputs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse Gram matrix as row indices, column indices and sums, listing each co-occurring pair once."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indices, values = (
                field.reshape(len(batch), -1).T
                for field in extract_sparse_entries(batch.column(0))
            )
            cells, sums = [], []
            for i, j in combinations_with_replacement(range(len(indices)), 2):
                unique_cells, inverse = np.unique(
                    indices[i] * n_inputs + indices[j], return_inverse=True
                )
                cells.append(unique_cells)
                sums.append(np.bincount(inverse, values[i] * values[j]))
            yield pa.record_batch(
                {"cell": np.concatenate(cells), "total": np.concatenate(sums)}
            )

    totals = (
        inputs.mapInArrow(aggregate_batches, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    cells, sums = (column.to_numpy() for column in totals.columns)
    return *np.divmod(cells, n_inputs), sums


@dataclass(frozen=True)
class _QuadraticForm:
    """The quadratic form ``signs @ (x @ matrix - offset)^2 + diagonal @ x^2`` over sparse inputs ``x``."""

    matrix: np.ndarray
    offset: np.ndarray
    signs: np.ndarray
    diagonal: np.ndarray

    def of_rows(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Evaluate the form on in-memory sparse rows that all have the same number of entries."""
        squared_norms = np.einsum(
            "rf,rf,rf->r", self.diagonal.take(indices), values, values
        )
        chunk_size = max(
            1, _MAX_PRODUCTS_PER_CHUNK // max(1, indices.shape[1] * len(self.signs))
        )
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(indices), chunk_size)
        ):
            projections = (
                values[chunk, None] @ self.matrix.take(indices[chunk], axis=0)
            )[:, 0] - self.offset
            squared_norms[chunk] += projections**2 @ self.signs
        return np.maximum(squared_norms, 0)

    def __call__(self, inputs: Column | str) -> Column:
        def compute_squared_norms(rows: pa.Array) -> pa.Array:
            sizes = rows.value_lengths().to_numpy()
            squared_norms = np.zeros(len(rows))
            chunk_size = max(
                1,
                _MAX_PRODUCTS_PER_CHUNK
                // max(1, int(sizes.max(initial=0)) * len(self.signs)),
            )
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                indices, values = extract_sparse_entries(rows[chunk])
                nonempty_rows = np.flatnonzero(sizes[chunk])
                row_offsets = (np.cumsum(sizes[chunk]) - sizes[chunk])[nonempty_rows]
                projections = (
                    np.add.reduceat(self.matrix[indices] * values[:, None], row_offsets)
                    - self.offset
                )
                diagonal_terms = np.add.reduceat(
                    self.diagonal[indices] * values**2, row_offsets
                )
                squared_norms[start + nonempty_rows] = (
                    projections**2 @ self.signs + diagonal_terms
                )
            return pa.array(np.maximum(squared_norms, 0), mask=sizes == 0)

        return arrow_udf(compute_squared_norms, DoubleType())(inputs)


@dataclass(frozen=True)
class _TiedLevels:
    """Equally frequent levels of one feature.

    They correlate with other inputs only along ``basis``. Every direction in their span that is orthogonal to it
    is therefore a principal component, and all such components have the same ``variance``.
    """

    places: np.ndarray
    basis: np.ndarray
    variance: float

    @property
    def tied_components(self) -> int:
        return len(self.places) - self.basis.shape[1]


def _decompose(
    correlations: np.ndarray,
    other_indices: np.ndarray,
    wide_indices: np.ndarray,
    freqs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[_TiedLevels]]:
    """Compute the variances and axes of all principal components, leaving those among tied levels implicit.

    ``wide_indices`` are the indicators of one feature, whose correlations with each other follow from their
    relative frequencies ``freqs``. ``correlations`` are between all inputs and those at ``other_indices``.
    """
    tied_groups = []
    cross_blocks = [np.empty((0, len(other_indices)))]
    diagonal = []
    rank_one_factor = []
    for freq in np.unique(freqs[wide_indices]):
        indices = wide_indices[freqs[wide_indices] == freq]
        variance = 1 / (1 - freq) if 0 < freq < 1 else 0.0
        basis, coefficients = np.linalg.qr(
            np.column_stack([np.ones(len(indices)), correlations[indices]])
        )
        tied_groups.append(_TiedLevels(indices, basis, variance))
        cross_blocks.append(coefficients[:, 1:])
        diagonal.extend([variance] * len(coefficients))
        rank_one_factor.extend(coefficients[:, 0] * np.sqrt(freq * variance))
    cross_corr = np.vstack(cross_blocks)
    within_corr = np.diag(diagonal) - np.outer(rank_one_factor, rank_one_factor)
    variances, eigenvectors = np.linalg.eigh(
        np.block(
            [[correlations[other_indices], cross_corr.T], [cross_corr, within_corr]]
        )
    )
    axes = np.empty((len(correlations), len(eigenvectors)))
    start = len(other_indices)
    axes[other_indices] = eigenvectors[:start]
    for group in tied_groups:
        axes[group.places] = (
            group.basis @ eigenvectors[start : start + group.basis.shape[1]]
        )
        start += group.basis.shape[1]
    return (
        np.maximum(variances, 0),
        axes,
        [group for group in tied_groups if group.tied_components],
    )


@dataclass(frozen=True)
class Components:
    """The leading principal components of the standardised training inputs, with an indicator for every level.

    ``squared_distance`` is the squared Mahalanobis distance from the training centroid along these components.
    """

    encoding: Encoding
    means: np.ndarray
    count: int
    explained_variance: float
    squared_distance: _QuadraticForm
    reconstruction_error: _QuadraticForm

    @classmethod
    def fit(
        cls, df: DataFrame, encoding: Encoding, variance_ratio: float = 0.9
    ) -> "Components":
        """Fit the fewest components that explain ``variance_ratio`` of the variance.

        Components that are tied among equally frequent levels have no order, and are kept or dropped together.
        One high-cardinality feature is supported. With two, the cost is cubic in their number of levels and
        matrices larger than ``matrixBytes`` are rejected; use :meth:`fit_leading` in that case.
        """
        n_inputs = len(encoding.names)
        n_numeric = len(encoding.numeric)
        wide_indices = np.array(
            list(
                max(
                    indicator_indices_by_feature(encoding).values(), key=len, default={}
                ).values()
            ),
            int,
        )
        other_indices = np.setdiff1d(np.arange(n_inputs), wide_indices)
        require_matrix_fits(
            df.sparkSession, n_inputs, len(other_indices), _LEADING_COMPONENTS_HINT
        )

        n, means, stddevs = _moments(df, encoding)
        left, right, sums = _sum_cross_products(
            df.select(_sparse_inputs(df, encoding, means, np.zeros(n_numeric))),
            n_inputs,
        )
        freqs = (
            np.bincount(left, sums * ((left == right) & (left >= n_numeric)), n_inputs)
            / n
        )
        scales = _compute_scale_factors(n, stddevs, freqs)
        basis_sizes = np.minimum(
            np.unique(freqs[wide_indices], return_counts=True)[1],
            len(other_indices) + 1,
        )
        require_matrix_fits(
            df.sparkSession,
            n_inputs,
            len(other_indices) + int(basis_sizes.sum()),
            _LEADING_COMPONENTS_HINT,
        )

        products = np.zeros((n_inputs, len(other_indices)))
        for row, column in ((left, right), (right, left)):
            is_other = np.isin(column, other_indices)
            products[row[is_other], other_indices.searchsorted(column[is_other])] = (
                sums[is_other]
            )
        correlations = (
            (products - n * np.outer(freqs, freqs[other_indices]))
            * np.outer(scales, scales[other_indices])
            / (n - 1)
        )
        variances, axes, tied_groups = _decompose(
            correlations, other_indices, wide_indices, freqs
        )

        eigenvalues = np.append(variances, [group.variance for group in tied_groups])
        multiplicities = np.array(
            [1] * len(variances) + [group.tied_components for group in tied_groups]
        )
        order = np.argsort(-eigenvalues)
        explained = eigenvalues * multiplicities / max(1, np.count_nonzero(scales))
        is_retained = np.isin(
            np.arange(len(eigenvalues)),
            order[: np.searchsorted(np.cumsum(explained[order]), variance_ratio) + 1],
        )

        def build_quadratic_form(weights: np.ndarray) -> _QuadraticForm:
            """Build the weighted sum of squared component scores.

            For tied levels, this is their total squared norm minus that of the projection onto their basis.
            """
            selected = np.flatnonzero(weights[: len(variances)])
            blocks = [axes[:, selected] * np.sqrt(weights[selected])]
            diagonal = np.zeros(n_inputs)
            for group, weight in zip(tied_groups, weights[len(variances) :]):
                if weight:
                    blocks.append(np.zeros((n_inputs, group.basis.shape[1])))
                    blocks[-1][group.places], diagonal[group.places] = (
                        group.basis * np.sqrt(weight),
                        weight,
                    )
            matrix = np.hstack(blocks) * scales[:, None]
            is_component = np.arange(matrix.shape[1]) < len(selected)
            return _QuadraticForm(
                matrix,
                freqs @ matrix * is_component,
                np.where(is_component, 1.0, -1.0),
                diagonal * scales**2,
            )

        distance = build_quadratic_form(
            np.divide(
                is_retained,
                eigenvalues,
                out=np.zeros_like(eigenvalues),
                where=eigenvalues > 0,
            )
        )
        error = build_quadratic_form((~is_retained).astype(float))
        return cls(
            encoding,
            means,
            int(multiplicities[is_retained].sum()),
            float(explained[is_retained].sum()),
            distance,
            error,
        )

    @classmethod
    def fit_leading(
        cls, df: DataFrame, encoding: Encoding, n_components: int
    ) -> "Components":
        """Fit up to ``n_components`` leading components with nonzero variance, at a cost linear in the level count."""
        if n_components < 1:
            raise InputError("The number of leading components must be positive")
        n, means, stddevs = _moments(df, encoding)
        n_inputs = len(encoding.names)
        n_numeric = len(means)
        encode = encoder(encoding, means, np.zeros(n_numeric))

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pack_block(*encode(*batch.columns)) for batch in filter(len, batches)
            )

        blocks_df = materialize(
            df.select(*raw_columns(df, encoding)).mapInArrow(pack_batches, BLOCK_SCHEMA)
        )
        freqs = sum_inputs(blocks_df, n_inputs) * (np.arange(n_inputs) >= n_numeric) / n
        scales = _compute_scale_factors(n, stddevs, freqs)
        variances, axes = leading_components(blocks_df, n, freqs, scales, n_components)
        is_retained = variances > _NEGLIGIBLE_ERROR
        variances = variances[is_retained]
        matrix = axes[:, is_retained] * scales[:, None]

        distance = _QuadraticForm(
            matrix, freqs @ matrix, 1 / variances, np.zeros(n_inputs)
        )
        # Total squared norm minus the squared scores. For an indicator x^2 = x; the last column adds the constant term.
        error = _QuadraticForm(
            np.column_stack([matrix, np.zeros(n_inputs)]),
            np.append(freqs @ matrix, np.linalg.norm(freqs * scales)),
            np.append(-np.ones_like(variances), 1),
            (1 - 2 * freqs) * scales**2,
        )
        explained = float(variances.sum() / max(1, np.count_nonzero(scales)))
        return cls(encoding, means, len(variances), explained, distance, error)

    def errors(self, df: DataFrame) -> Column:
        """Compute each row's reconstruction error.

        Missing numeric values are imputed with the training mean, so they don't register as a shift.
        """
        encode = encoder(self.encoding, self.means, self.means)
        error_form = self.reconstruction_error

        def compute_errors(*columns: pa.Array) -> pa.Array:
            return pa.array(error_form.of_rows(*encode(*columns)))

        base_error = arrow_udf(compute_errors, DoubleType())(
            *raw_columns(df, self.encoding)
        )
        return base_error + UNSEEN_CATEGORY_ERROR * _count_unseen_categories(
            self.encoding
        )

    def partial_sums(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate each group's inputs within each Arrow batch, returning ``keys, _place, _count, _sum``.

        The :meth:`errors` are summed as an extra input at index -1, whose ``_count`` is the row count.
        """
        encode = encoder(self.encoding, self.means, self.means)
        error_form = self.reconstruction_error
        n_indices = len(self.encoding.names) + 1
        n_keys = len(keys)

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                unseen_counts, *raw_features = batch.columns[n_keys:]
                indices, values = encode(*raw_features)
                errors = (
                    error_form.of_rows(indices, values)
                    + UNSEEN_CATEGORY_ERROR * unseen_counts.to_numpy()
                )
                offsets = (
                    _first_occurrence_indices(batch.columns[:n_keys], len(batch))
                    * n_indices
                )
                cells = {
                    "cell": np.append(offsets, offsets[:, None] + 1 + indices),
                    "value": np.append(errors, values),
                }
                grouped = pa.table(cells).group_by("cell", use_threads=False)
                sums = grouped.aggregate([("value", "count"), ("value", "sum")])
                first_rows, shifted_indices = np.divmod(
                    sums["cell"].to_numpy(), n_indices
                )
                agg_cols = [
                    shifted_indices - 1,
                    sums["value_count"].to_numpy(),
                    sums["value_sum"].to_numpy(),
                ]
                yield pa.record_batch(
                    [
                        *(key.take(first_rows) for key in batch.columns[:n_keys]),
                        *agg_cols,
                    ],
                    schema.names,
                )

        schema = StructType(
            [*df.select(*keys).schema, *StructType.fromDDL(_PARTIAL_SUMS_SCHEMA)]
        )
        features_df = df.select(
            *keys,
            _count_unseen_categories(self.encoding).alias("_unseen"),
            *raw_columns(df, self.encoding),
        )
        return features_df.mapInArrow(aggregate_batches, schema)


def _first_occurrence_indices(keys: Sequence[pa.Array], n_rows: int) -> np.ndarray:
    """Return, for each row, the index of the first row with the same keys.

    Arrow can't compare nested types, so every row maps to itself if any key is nested.
    """
    first_rows = np.zeros(n_rows, np.int64)
    for key in keys:
        if pa.types.is_nested(key.type):
            return np.arange(n_rows)
        codes = pc.dictionary_encode(key, null_encoding="encode").indices.to_numpy()
        _, unique_indices, group_ids = np.unique(
            first_rows * n_rows + codes, return_index=True, return_inverse=True
        )
        first_rows = unique_indices[group_ids]
    return first_rows


def multivariate_drift(
    train_df: DataFrame,
    current_df: DataFrame,
    encoding: Encoding,
    keys: Sequence[str],
    leading: int | None = None,
) -> DataFrame:
    """Compute each group's centroid distance (Hotelling's test) and reconstruction error.

    Uses the top ``leading`` components if given, otherwise those that explain 90% of the variance.
    """
    if leading is None:
        components = Components.fit(train_df, encoding)
    else:
        components = Components.fit_leading(train_df, encoding, leading)
    baseline_error, error_stddev = (
        train_df.select(components.errors(train_df).alias("error"))
        .agg(avg("error") + _NEGLIGIBLE_ERROR, stddev_samp("error") + _NEGLIGIBLE_ERROR)
        .first()
    )

    centroid = expr(
        "transform(sums, entry -> struct(entry.place AS place, entry.value / n_rows AS value))"
    )
    group_stats_df = (
        components.partial_sums(current_df, keys)
        .groupBy(*keys, "_place")
        .agg(*sql.to_aliased_columns(_count="sum(_count)", _sum="sum(_sum)"))
        .groupBy(*keys)
        .agg(
            *sql.to_aliased_columns(
                n_rows="coalesce(min_by(_count, _place), 0)",
                error="min_by(_sum / _count, _place)",
                sums="sort_array(collect_list(if(_place < 0, NULL, struct(_place AS place, _sum AS value))))",
            )
        )
        .withColumn("squared_distance", components.squared_distance(centroid))
    )
    n_components = components.count
    error = col("error")
    metrics_df = group_stats_df.select(
        *keys,
        "n_rows",
        lit(n_components).alias("n_components"),
        lit(components.explained_variance).alias("explained_variance"),
        sqrt("squared_distance").alias("centre_distance"),
        chi_square_tail("n_rows * squared_distance", str(n_components)).alias(
            "p_value"
        ),
        error.alias("reconstruction_error"),
        (error / baseline_error).alias("error_ratio"),
        ((error - baseline_error) / error_stddev * sqrt("n_rows")).alias(
            "error_z_score"
        ),
    )
    shift_severity = least(
        CENTROID_DISTANCE_LIMITS.reached_by("centre_distance"),
        DEFAULT_THRESHOLDS.p_value.undercut_by("p_value"),
    )
    structure_severity = least(
        ERROR_RATIO_LIMITS.reached_by("error_ratio"),
        ERROR_Z_SCORE_LIMITS.reached_by("error_z_score"),
    )
    return metrics_df.withColumns(
        {
            "shift_severity": get_level_name(shift_severity),
            "structure_severity": get_level_name(structure_severity),
            "severity": get_level_name(greatest(shift_severity, structure_severity)),
        }
    )

"""Sparse feature encoding inside tasks, whose cost scales with the number of features, not of category levels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import sql
from tidemark.functions.numbers import to_number_sql
from tidemark.operators.encoding import Encoding


def indicator_indices_by_feature(encoding: Encoding) -> dict[str, dict[str, int]]:
    """Map each categorical feature's levels to their indicator indices in the input vector."""
    indices: dict[str, dict[str, int]] = {}
    for index, (feature, level) in enumerate(
        encoding.indicators, len(encoding.numeric)
    ):
        indices.setdefault(feature, {})[level] = index
    return indices


def raw_columns(df: DataFrame, encoding: Encoding) -> list[Column]:
    """Return the numeric and categorical columns that an :func:`encoder` expects."""
    numeric_exprs = [f"double({to_number_sql(df, name)})" for name in encoding.numeric]
    categorical_exprs = [
        f"string({sql.quote_identifier(name)})"
        for name in indicator_indices_by_feature(encoding)
    ]
    return [
        F.expr(expr).alias(f"_raw_{i}")
        for i, expr in enumerate(numeric_exprs + categorical_exprs)
    ]


def encoder(
    encoding: Encoding, means: np.ndarray, fill_values: np.ndarray
) -> Callable[..., tuple[np.ndarray, ...]]:
    """Build a function that encodes raw columns as one sparse index and value per feature.

    Numeric features are mean-centred and categorical features are one-hot encoded.
    """
    by_feature = indicator_indices_by_feature(encoding)
    n_numeric = len(encoding.numeric)
    level_lookups = [
        (pa.array(list(indices)), np.array(list(indices.values())))
        for indices in by_feature.values()
    ]

    def encode(*columns: pa.Array) -> tuple[np.ndarray, ...]:
        n_rows, n_features = len(columns[0]), len(columns)
        indices = np.tile(np.arange(n_features), (n_rows, 1))
        values = np.empty((n_rows, n_features))
        for i in range(n_numeric):
            values[:, i] = (
                columns[i].fill_null(float(fill_values[i])).to_numpy() - means[i]
            )
        for i, (levels, indicator_indices) in enumerate(level_lookups, n_numeric):
            level_codes = pc.index_in(columns[i], levels).fill_null(-1).to_numpy()
            indices[:, i], values[:, i] = (
                indicator_indices[level_codes],
                level_codes >= 0,
            )
        return indices, values

    return encode

"""Clean, label and split raw data for model training."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    nullif,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from tidemark.customers import CUSTOMER_FEATURES, Features
from tidemark.errors import InputError
from tidemark.functions.numbers import to_number
from tidemark.functions.risk import churn_label
from tidemark.functions.sql import quote_identifier
from tidemark.operators import sampling
from tidemark.operators.encoding import Encoding, require_numeric
from tidemark.runtime import materialize, run_concurrently


def require_features(df: DataFrame, features: Features = CUSTOMER_FEATURES) -> None:
    if missing_features := [name for name in features.names if name not in df.columns]:
        raise InputError(f"The rows lack the features {', '.join(missing_features)}")


def cast_numeric_features(
    df: DataFrame, features: Features = CUSTOMER_FEATURES
) -> DataFrame:
    """Cast numeric features to numbers, with null for invalid values. Integral columns keep their type."""
    require_features(df, features)
    cols_to_cast = [
        name
        for name in features.numeric
        if not isinstance(df.schema[name].dataType, IntegralType)
    ]
    return df.withColumns({name: to_number(df, name) for name in cols_to_cast})


def _is_complete(features: Features) -> Column:
    return expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in features.names)
    )


def filter_complete_rows(
    df: DataFrame, features: Features = CUSTOMER_FEATURES
) -> DataFrame:
    """Cast numeric features and keep rows where every feature and ``churn`` are non-null."""
    return cast_numeric_features(df, features).filter(
        _is_complete(features) & col("churn").isNotNull()
    )


def with_label(df: DataFrame) -> DataFrame:
    """Keep rows whose ``churn`` is exactly Yes or No, and replace that column with a 1/0 ``label``."""
    valid_df = df.filter(col("churn").isin("Yes", "No"))
    return valid_df.withColumn("label", churn_label()).drop("churn")


def clean_rows(df: DataFrame, features: Features = CUSTOMER_FEATURES) -> DataFrame:
    """Return ``row_id``, the features in input column order and ``label`` for complete, labelled rows."""
    feature_cols = [name for name in df.columns if name in features.names]
    return with_label(filter_complete_rows(df, features)).select(
        "row_id", *map(quote_identifier, feature_cols), "label"
    )


def class_balance(df: DataFrame, features: Features = CUSTOMER_FEATURES) -> DataFrame:
    """Count total and complete rows per ``churn`` value, and compute class weights that balance Yes and No."""
    counts_df = materialize(
        cast_numeric_features(df, features)
        .dropna(subset="churn")
        .groupBy("churn")
        .agg(
            count("*").alias("n_rows"),
            count_if(_is_complete(features)).alias("n_complete"),
        )
    )
    churn = col("churn")
    n_total, n_negative = counts_df.agg(
        F.sum("n_rows"), F.max(when(churn == "No", col("n_complete")))
    ).first()
    weight = try_divide(lit(n_negative or 0), "n_complete")
    return counts_df.select(
        churn,
        "n_rows",
        (100 * col("n_rows") / lit(n_total)).alias("percentage"),
        "n_complete",
        when(churn == "No", 1.0).when(churn == "Yes", weight).alias("class_weight"),
    )


def positive_class_weight(label_counts: Mapping[int, int]) -> float:
    """Return the ratio of negative to positive rows, given the row count per label."""
    if not (label_counts.get(0) and label_counts.get(1)):
        raise InputError("A model needs training rows of both labels")
    return label_counts[0] / label_counts[1]


@dataclass(frozen=True)
class TrainingSet:
    """Cleaned rows with their ``split_name`` and, for the training split, their ``fold``."""

    rows: DataFrame
    encoding: Encoding
    n_train: int
    n_test: int
    positive_weight: float

    @classmethod
    def of(
        cls,
        raw_df: DataFrame,
        features: Features = CUSTOMER_FEATURES,
        seed: int = sampling.SEED,
    ) -> TrainingSet:
        """Clean raw training data, learn its vocabulary and assign the train/test split and folds."""
        clean_df = materialize(clean_rows(raw_df, features))
        require_numeric(clean_df, features.numeric)
        strata, encoding = run_concurrently(
            raw_df.sparkSession,
            lambda: sampling.Strata(clean_df, seed),
            lambda: Encoding.learn(clean_df, features),
        )
        test_sizes = sampling.held_out_sizes(strata.sizes)
        train_sizes = {
            label: n - test_sizes[label] for label, n in strata.sizes.items()
        }
        positive_weight = positive_class_weight(train_sizes)
        fold_sizes = sampling.fold_sizes(train_sizes)
        split_index = strata.part(
            {label: [test_sizes[label], *fold_sizes[label]] for label in test_sizes}
        )
        split_df = clean_df.withColumn(
            "fold", nullif(split_index, lit(0)) - 1
        ).withColumn("split_name", sampling.split_name(col("fold").isNull()))
        return cls(
            split_df,
            encoding,
            sum(train_sizes.values()),
            sum(test_sizes.values()),
            positive_weight,
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("fold").isNotNull())

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("fold").isNull())

"""Columns of the customer record: an ID, 19 features and the churn label."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import BooleanType, NumericType, StringType, StructType


@dataclass(frozen=True)
class Features:
    """Numeric and categorical feature columns used for profiling and modelling."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @classmethod
    def of(cls, schema: StructType, exclude: Collection[str] = ()) -> Features:
        """Infer features from a schema: numeric types are numeric, strings and booleans are categorical."""

        def get_columns_of_type(*types: type) -> tuple[str, ...]:
            fields = (field for field in schema if field.name not in exclude)
            return tuple(
                field.name for field in fields if isinstance(field.dataType, types)
            )

        return cls(
            get_columns_of_type(NumericType),
            get_columns_of_type(StringType, BooleanType),
        )


# Feature columns, in the order they appear in a customer file.
FEATURE_COLUMNS = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
)
NUMERIC = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
CATEGORICAL = tuple(name for name in FEATURE_COLUMNS if name not in NUMERIC)
CUSTOMER_COLUMNS = ("customer_id", *FEATURE_COLUMNS, "churn")
CUSTOMER_FEATURES = Features(NUMERIC, CATEGORICAL)

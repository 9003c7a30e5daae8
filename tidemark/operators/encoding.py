"""One-hot encoding of customer columns into numeric model inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get
from pyspark.sql.types import NumericType

from tidemark.customers import CUSTOMER_FEATURES, Features
from tidemark.errors import InputError
from tidemark.functions import sql
from tidemark.functions.documents import constant_array
from tidemark.functions.numbers import to_number_sql, parse_number_sql
from tidemark.operators.reshape import category_counts


@dataclass(frozen=True)
class Encoding:
    """A model's input layout: the numeric features, then one indicator per ``(feature, level)``.

    A fitted encoding also stores ``first_levels``, the baseline levels that have no indicator.
    """

    numeric: tuple[str, ...]
    indicators: tuple[tuple[str, str], ...]
    first_levels: tuple[tuple[str, str], ...] = field(default=(), compare=False)

    @classmethod
    def learn(cls, df: DataFrame, features: Features = CUSTOMER_FEATURES) -> Encoding:
        """Fit an encoding that drops each feature's first level in code-point order.

        Every other level gets an indicator, regardless of frequency. The levels are collected to
        the driver because they form the model's input names and are saved with it.
        """
        if not features.categorical:
            return cls(features.numeric, ())
        level_rows = sorted(
            category_counts(df, features.categorical).drop("n").dropna().collect()
        )
        levels_by_feature = [
            [tuple(row) for row in level_rows if row.feature == name]
            for name in features.categorical
        ]
        indicators = tuple(pair for levels in levels_by_feature for pair in levels[1:])
        return cls(
            features.numeric,
            indicators,
            tuple(levels[0] for levels in levels_by_feature if levels),
        )

    @classmethod
    def of_inputs(
        cls, names: Iterable[str], features: Features = CUSTOMER_FEATURES
    ) -> Encoding:
        """The encoding that a model's input names, such as ``contract_Two year``, stand for."""
        numeric, indicators = [], []
        for name in names:
            prefix_matches = [
                feature
                for feature in features.categorical
                if name.startswith(f"{feature}_")
            ]
            if prefix_matches and name not in features.numeric:
                source_feature = max(prefix_matches, key=len)
                indicators.append(
                    (source_feature, name.removeprefix(f"{source_feature}_"))
                )
            else:
                numeric.append(name)
        return cls(tuple(numeric), tuple(indicators))

    @property
    def indicator_names(self) -> list[str]:
        return [f"{feature}_{level}" for feature, level in self.indicators]

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.indicator_names]

    @property
    def columns(self) -> list[str]:
        """The raw columns that the inputs are derived from."""
        return [
            *self.numeric,
            *dict.fromkeys(feature for feature, _ in self.indicators),
        ]

    def inputs(self, df: DataFrame, keep_nulls: bool = False) -> dict[str, str]:
        """Return a SQL expression for each input over raw or pre-encoded data, ignoring other columns.

        An input whose column is missing defaults to 0. Null and non-numeric values also become 0
        unless ``keep_nulls`` is set. Null and unseen categories set no indicator. Indicators
        derived from raw columns are booleans, which are the cheapest type to pass to a model.
        """
        available_cols = set(df.columns)

        def numeric_input_sql(name: str) -> str:
            if name not in available_cols:
                return "0D"
            return (
                to_number_sql(df, name)
                if keep_nulls
                else f"coalesce({to_number_sql(df, name)}, 0)"
            )

        input_exprs = {name: numeric_input_sql(name) for name in self.names}
        for name, (feature, level) in zip(self.indicator_names, self.indicators):
            if feature in available_cols:
                matches_level = f"(string({sql.quote_identifier(feature)}) <=> {sql.literal_sql(level)})"
                input_exprs[name] = (
                    f"if({matches_level}, 1, {input_exprs[name]})"
                    if name in available_cols
                    else matches_level
                )
        return input_exprs

    def missing_inputs(self, columns: Sequence[str]) -> list[str]:
        """Return the inputs that can't be derived from the given columns."""
        derivable = {
            name
            for name, pair in zip(self.indicator_names, self.indicators)
            if pair[0] in columns
        }
        return [
            name for name in self.names if name not in derivable and name not in columns
        ]

    def stages(self, df: DataFrame | None = None) -> list[Transformer]:
        """Build pipeline stages that assemble all inputs, in order, into the ``features`` vector.

        The vector is sparse when that is smaller. The stages are specific to the schema of ``df``
        if it is given; otherwise they accept raw columns of any type.
        """
        column_exprs = {}
        for index, name in enumerate(self.numeric):
            number_sql = (
                parse_number_sql(f"string({sql.quote_identifier(name)})")
                if df is None
                else to_number_sql(df, name)
            )
            column_exprs[f"_number_{index}"] = f"coalesce({number_sql}, 0)"
        input_cols, vectorizers = list(column_exprs), []
        if categorical := self.columns[len(self.numeric) :]:
            terms = (
                f"{sql.literal_sql(f'{name}=')} || string({sql.quote_identifier(name)})"
                for name in categorical
            )
            vocabulary = [f"{feature}={level}" for feature, level in self.indicators]
            # Map nulls to an out-of-vocabulary term, since filtering them out would prevent Spark codegen.
            column_exprs["_levels"] = sql.array_sql(
                f"coalesce({term}, '')" for term in terms
            )
            vectorizers.append(
                CountVectorizerModel.from_vocabulary(
                    vocabulary, "_levels", "_indicators"
                )
            )
            input_cols.append("_indicators")
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in column_exprs.items()
        )
        sql_transformer = SQLTransformer(
            statement=f"SELECT *, {select_list} FROM __THIS__"
        )
        return [
            sql_transformer,
            *vectorizers,
            VectorAssembler(inputCols=input_cols, outputCol="features"),
        ]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector built by :meth:`stages` to a raw DataFrame."""
        stages = self.stages(df)
        return (
            PipelineModel(stages)
            .transform(df)
            .drop("_levels", *stages[-1].getInputCols())
        )

    def active_names(self, input_array: Column) -> Column:
        """Return the names of the indicators that are set in an input array."""
        names = constant_array(self.indicator_names, "string")
        return F.filter(
            names, lambda _, index: get(input_array, index + len(self.numeric)) == 1
        )


def sort_in_training_order(
    names: Iterable[str], features: Features = CUSTOMER_FEATURES
) -> list[str]:
    """Sort input names in training order: numeric features, indicators by feature and level, then the rest."""
    encoding = Encoding.of_inputs(names, features)
    indicators = sorted(
        encoding.indicators,
        key=lambda pair: (features.categorical.index(pair[0]), pair[1]),
    )
    sorted_encoding = Encoding(
        tuple(name for name in features.numeric if name in encoding.numeric),
        tuple(indicators),
    )
    return sorted_encoding.names + sorted(set(encoding.numeric) - set(features.numeric))


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Validate column types before fitting, raising an ``InputError`` that lists any non-numeric columns."""
    non_numeric_cols = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric_cols:
        raise InputError(
            f"Model inputs must be numeric, but these aren't: {', '.join(non_numeric_cols)}"
        )

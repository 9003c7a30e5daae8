"""Non-tree churn models, built as MLlib pipelines that map raw customer columns to a decision value.

Numeric parsing, categorical encoding and scaling are pipeline stages, so a saved model always includes
its encoding and does not depend on the training data. Pre-encoded inputs enter the pipeline after the
VectorAssembler stage. Raw rows are scored in Arrow batches using the stages' vocabulary and weights,
because building several vectors per row costs far more than evaluating the decision function.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from os.path import commonprefix
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    element_at,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    struct,
)

from tidemark.customers import Features
from tidemark.functions import sql
from tidemark.functions.numbers import parse_number_sql
from tidemark.functions.risk import logistic
from tidemark.operators.classifiers import fit_logistic, platt_scaling
from tidemark.operators.encoding import Encoding
from tidemark.operators.kernel import (
    DEFAULT_KERNEL_SETTINGS,
    KernelSettings,
    fit_kernel_svm,
)
from tidemark.operators.sparse_inputs import encoder
from tidemark.operators.trees import Trees
from tidemark.runtime import materialize

PIPELINE_KINDS = ("logistic", "kernel_svm")

# Maximum number of dense matrix cells a task holds at a time.
_MAX_CELLS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class MarginModel:
    """A classifier that predicts churn when its decision value (margin) is positive.

    ``metadata`` holds the raw ``columns`` that the pipeline reads, and the ``odds_slope`` and
    ``odds_offset`` that convert a margin to log-odds.
    """

    pipeline: PipelineModel
    input_names: Sequence[str]
    metadata: Mapping[str, Any]

    def with_margin(self, df: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add a finite margin to raw or pre-encoded rows, replacing any existing ``output_col``.

        Missing columns and non-numeric values are treated as 0. Null and unseen categories set no indicator.
        """
        columns = self.metadata["columns"]
        if set(df.columns) & set(self.input_names) - set(columns):
            numeric = tuple(column for column in columns if column in self.input_names)
            encoding = Encoding.of_inputs(
                self.input_names, Features(numeric, tuple(columns[len(numeric) :]))
            )
            return self.with_margin_of(df, encoding.inputs(df), output_col)
        encoding, decision_fn, numeric = (
            self._encoding,
            self._margins,
            len(self._encoding.numeric),
        )
        encode = encoder(encoding, np.zeros(numeric), np.zeros(numeric))

        def score_batch(*raw_arrays: pa.Array) -> pa.Array:
            with np.errstate(over="ignore", invalid="ignore"):
                return pa.array(np.nan_to_num(decision_fn(*encode(*raw_arrays))))

        string_exprs = [
            f"string({sql.quote_identifier(column) if column in df.columns else 'NULL'})"
            for column in encoding.columns
        ]
        input_cols = map(
            expr,
            [*map(parse_number_sql, string_exprs[:numeric]), *string_exprs[numeric:]],
        )
        passthrough_cols = (
            sql.quote_identifier(column)
            for column in df.columns
            if column.lower() != output_col.lower()
        )
        return df.select(
            *passthrough_cols,
            arrow_udf(score_batch, "double")(*input_cols).alias(output_col),
        )

    def with_margin_of(
        self, df: DataFrame, input_exprs: Mapping[str, str], output_col: str = "margin"
    ) -> DataFrame:
        """Add the margin like :meth:`with_margin`, given a non-null SQL expression for each model input."""
        array_expr = sql.array_sql(
            f"double({input_exprs[input_name]})" for input_name in self.input_names
        )
        vector = array_to_vector(expr(array_expr)).alias("features")
        return _with_decision_value(
            df, PipelineModel(self._deciding_stages), [vector], output_col
        )

    def probability_of(self, values: Mapping[str, float]) -> float:
        """Return one customer's churn probability without running a Spark job. Missing inputs default to 0."""
        vector = np.array([values.get(name, 0) for name in self.input_names], float)
        with np.errstate(over="ignore", invalid="ignore"):
            margin = np.nan_to_num(
                self._margins(np.arange(len(vector))[None], vector[None])
            ).item()
        return 1 / (
            1
            + math.exp(
                min(
                    -self.metadata["odds_slope"] * margin
                    - self.metadata["odds_offset"],
                    700,
                )
            )
        )

    def probability_at(self, margin_col: str) -> Column:
        """Convert a margin column to a churn probability. The mapping is monotonically non-decreasing."""
        return logistic(
            self.metadata["odds_slope"] * col(margin_col) + self.metadata["odds_offset"]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``margin``, ``probability`` and ``prediction`` columns."""
        score_cols = {
            "probability": self.probability_at("margin"),
            "prediction": (col("margin") > 0).cast("int"),
        }
        return self.with_margin(df).withColumns(score_cols)

    @property
    def _deciding_stages(self) -> list[Transformer]:
        stages = self.pipeline.stages
        return stages[[type(stage) for stage in stages].index(VectorAssembler) + 1 :]

    @cached_property
    def _encoding(self) -> Encoding:
        """The pipeline's encoding. A feature is the common prefix of term ``feature=level`` and input ``feature_level``."""
        vectorizers = (
            stage
            for stage in self.pipeline.stages
            if isinstance(stage, CountVectorizerModel)
        )
        terms = [term for stage in vectorizers for term in stage.vocabulary]
        n_numeric = len(self.input_names) - len(terms)
        features = map(commonprefix, zip(terms, self.input_names[n_numeric:]))
        indicators = tuple(
            (feature, term[len(feature) + 1 :])
            for feature, term in zip(features, terms)
        )
        return Encoding(tuple(self.input_names[:n_numeric]), indicators)

    @cached_property
    def _margins(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A NumPy decision function over sparse rows of indices and values. Stage weights are fetched once."""
        if self.metadata["model_type"] == "logistic":
            (lr_model,) = self._deciding_stages
            weights = lr_model.coefficients.toArray()
            intercept = lr_model.intercept
            return (
                lambda indices, values: sum((weights[indices] * values).T) + intercept
            )
        scaler, svm = self._deciding_stages
        stddevs = scaler.std.toArray()
        svm_fn = svm.as_function()
        scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
        chunk_size = max(
            1, _MAX_CELLS_PER_CHUNK // max(np.shape(svm.getOrDefault("landmarks")))
        )

        def compute_margins(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            margins = np.empty(len(indices))
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(indices), chunk_size)
            ):
                dense_inputs = np.zeros((len(indices[chunk]), len(scales)))
                np.put_along_axis(dense_inputs, indices[chunk], values[chunk], axis=1)
                margins[chunk] = svm_fn(dense_inputs * scales)[:, 0]
            return margins

        return compute_margins


# Any deployable model. Each type provides ``input_names``, ``metadata`` and ``probability_of``.
ChurnModel = Trees | MarginModel


def with_churn_probability(
    df: DataFrame, model: ChurnModel, input_exprs: Mapping[str, str], output_col: str
) -> DataFrame:
    """Add any model's churn probability as ``output_col``, given a SQL expression for each model input."""
    if isinstance(model, MarginModel):
        return model.with_margin_of(df, input_exprs, output_col).withColumn(
            output_col, model.probability_at(output_col)
        )
    return df.withColumn(output_col, model.probability(input_exprs))


def _with_decision_value(
    df: DataFrame,
    pipeline: PipelineModel,
    input_cols: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add the pipeline's decision value. Stages see only ``input_cols``, which avoids column name collisions."""
    transformed_df = pipeline.transform(
        df.select(struct("*").alias("_row"), *input_cols)
    )
    raw_margin = nanvl(element_at(vector_to_array("rawPrediction"), -1), lit(0.0))
    margin = greatest(
        lit(-sys.float_info.max), least(raw_margin, lit(sys.float_info.max))
    )
    passthrough_cols = (
        col("_row")[column].alias(column)
        for column in df.columns
        if column.lower() != output_col.lower()
    )
    return transformed_df.select(*passthrough_cols, margin.alias(output_col))


def fit_logistic_pipeline(
    df: DataFrame, encoding: Encoding, n_rows: int
) -> MarginModel:
    """Fit the logistic regression baseline and prepend its encoding stages. The margin is the log-odds."""
    lr_model = fit_logistic(df, encoding, n_rows).fitted
    settings = {
        "penalty": lr_model.getRegParam(),
        "tolerance": lr_model.getTol(),
        "max_iterations": lr_model.getMaxIter(),
    }
    return _build_margin_model(encoding, [lr_model], "logistic", settings)


def fit_kernel_pipeline(
    df: DataFrame,
    encoding: Encoding,
    n_rows: int,
    settings: KernelSettings = DEFAULT_KERNEL_SETTINGS,
) -> MarginModel:
    """Fit a Gaussian-kernel SVM, prepend its encoding stages and calibrate probabilities with Platt scaling."""
    train_df = materialize(
        encoding.with_vector(df).select("row_id", "features", "label")
    )
    scaler, svm = fit_kernel_svm(train_df, n_rows, settings)
    resolved_settings = {**asdict(settings), "gamma": svm.getOrDefault("gamma")}
    model = _build_margin_model(
        encoding, [scaler, svm], "kernel_svm", resolved_settings
    )
    slope, offset = platt_scaling(model.with_margin(df))
    return replace(
        model, metadata={**model.metadata, "odds_slope": slope, "odds_offset": offset}
    )


def _build_margin_model(
    encoding: Encoding, stages: list, model_type: str, settings: Mapping[str, Any]
) -> MarginModel:
    metadata = {
        "model_type": model_type,
        "settings": settings,
        "columns": encoding.columns,
    }
    pipeline = PipelineModel([*encoding.stages(), *stages])
    return MarginModel(
        pipeline, encoding.names, {**metadata, "odds_slope": 1.0, "odds_offset": 0.0}
    )

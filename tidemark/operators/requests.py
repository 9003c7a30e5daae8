"""Parse and score single-customer requests: flat JSON bodies with raw features or pre-encoded model inputs.

Requests are processed row by row, so it is best to deduplicate retries afterwards, when rows are narrow.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    arrays_overlap,
    expr,
    map_keys,
    sort_array,
)

from tidemark.customers import CATEGORICAL, FEATURE_COLUMNS
from tidemark.functions import risk, sql
from tidemark.functions.documents import constant_array, parse_json_object
from tidemark.functions.numbers import parse_number, parse_number_sql
from tidemark.functions.severity import SEVERITIES
from tidemark.operators.encoding import Encoding
from tidemark.operators.pipelines import ChurnModel, with_churn_probability

INTEGER_FEATURES = ("senior_citizen", "tenure")

# Levels for decoding one-hot indicators, in order of precedence. The last level is the default when
# no indicator is set. Features that aren't listed decode to Yes or No.
DECODED_LEVELS = {
    "gender": ("Male", "Female"),
    "internet_service": ("Fiber optic", "No", "DSL"),
    "contract": ("Two year", "One year", "Month-to-month"),
    "payment_method": (
        "Credit card (automatic)",
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
    ),
}


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Add the maps ``body`` (string values) and ``numbers``. Both are null unless the body is a JSON object."""
    parsed_df = requests_df.withColumn(
        "body", parse_json_object("body_json", "map<string,string>")
    )
    return parsed_df.selectExpr(
        "*",
        f"transform_values(body, (key, text) -> {parse_number_sql('text')}) AS numbers",
    )


def _numeric_field_sql(key: str) -> str:
    return f"coalesce(numbers[{sql.literal_sql(key)}], 0)"


def _filter_pre_encoded(requests_df: DataFrame) -> DataFrame:
    raw_keys = constant_array(CATEGORICAL, "string")
    return parse_requests(requests_df).filter(
        ~arrays_overlap(map_keys("body"), raw_keys)
    )


def _build_input_expressions(model: ChurnModel) -> dict[str, str]:
    """Build SQL for each model input over parsed requests. A raw feature sets its indicator, overriding any encoded value."""
    encoding = Encoding.of_inputs(model.input_names)
    input_exprs = {name: _numeric_field_sql(name) for name in encoding.names}
    for name, (feature, level) in zip(encoding.indicator_names, encoding.indicators):
        input_exprs[name] = (
            f"if(body[{sql.literal_sql(feature)}] = {sql.literal_sql(level)}, 1, {input_exprs[name]})"
        )
    return input_exprs


def score_requests(requests_df: DataFrame, model: ChurnModel) -> DataFrame:
    """Score each request, or mark it REJECTED with no prediction if its body is not a JSON object.

    A single sample says nothing about a distribution, so requests are not checked for drift.
    """
    probability_col = "probability"
    scored_df = with_churn_probability(
        parse_requests(requests_df),
        model,
        _build_input_expressions(model),
        probability_col,
    )
    scored_df = scored_df.withColumn(
        probability_col, expr(f"if(body IS NULL, NULL, {probability_col})")
    )
    return scored_df.select(
        *requests_df.columns,
        expr(f"if({probability_col} IS NULL, 'REJECTED', 'SCORED') AS status"),
        probability_col,
        risk.get_prediction_label(probability_col, stay="No", churn="Yes").alias(
            "churn_label"
        ),
        risk.round_probability(probability_col).alias("churn_probability"),
        risk.risk_level(probability_col).alias("risk_level"),
        risk.model_confidence(probability_col).alias("model_confidence"),
    )


def compare_predictions(
    requests_df: DataFrame, deployed: ChurnModel, challenger: ChurnModel
) -> DataFrame:
    """Return each valid request's unrounded probability and risk band under both models, and whether its label flips.

    The models may differ in type and inputs. Each body is parsed only once.
    """
    deployed_col = "deployed_probability"
    challenger_col = "challenger_probability"
    scored_df = parse_requests(requests_df).dropna(subset="body")
    for output_col, model in ((deployed_col, deployed), (challenger_col, challenger)):
        scored_df = with_churn_probability(
            scored_df, model, _build_input_expressions(model), output_col
        )
    risk_bands = risk.risk_level(deployed_col).alias("deployed_risk"), risk.risk_level(
        challenger_col
    ).alias("challenger_risk")
    label_flips = risk.prediction(deployed_col) != risk.prediction(challenger_col)
    return scored_df.select(
        "request_id",
        deployed_col,
        challenger_col,
        *risk_bands,
        label_flips.alias("label_flips"),
    )


def band_moves(comparison_df: DataFrame) -> DataFrame:
    """Aggregate :func:`compare_predictions` by risk band pair: request count, label flips and mean probability change."""
    agg_exprs = sql.to_aliased_columns(
        n_requests="count(*)",
        n_flipped="count_if(label_flips)",
        mean_change="avg(challenger_probability - deployed_probability)",
    )
    return comparison_df.groupBy("deployed_risk", "challenger_risk").agg(*agg_exprs)


def score_single_request(body_json: str | None, model: ChurnModel) -> dict[str, Any]:
    """Score one request like :func:`score_requests`, without the latency of a Spark job."""
    try:
        body = json.loads(body_json or "", parse_float=str, parse_int=str)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return {"status": "REJECTED"}
    string_fields = {
        key: value for key, value in body.items() if isinstance(value, str)
    }
    numeric_fields = {
        key: parse_number(text) or 0 for key, text in string_fields.items()
    }
    probability = model.probability_of(
        numeric_fields
        | {
            f"{key}_{text}": 1
            for key, text in string_fields.items()
            if key in CATEGORICAL
        }
    )
    band_index = sum(probability > threshold for threshold in risk.RISK_BANDS)

    def round_half_up(value: float) -> float:
        return float(
            Decimal(repr(value)).quantize(
                Decimal(10) ** -risk.REPORTED_DECIMALS, ROUND_HALF_UP
            )
        )

    return {
        "status": "SCORED",
        "churn_label": "Yes" if probability > 0.5 else "No",
        "churn_probability": round_half_up(probability),
        "risk_level": SEVERITIES[band_index],
        "model_confidence": round_half_up(1 - abs(probability - 0.5)),
        "recommendation": risk.RECOMMENDATIONS[band_index],
    }


def align_inputs(requests_df: DataFrame, input_names: Sequence[str]) -> DataFrame:
    """Convert pre-encoded requests to arrays in ``input_names`` order, reporting missing, null and extra inputs."""
    expected_keys = constant_array(input_names, "string")
    body_keys = map_keys("body")
    non_numeric_keys = expr(
        "map_keys(map_filter(numbers, (key, value) -> value IS NULL))"
    )
    return _filter_pre_encoded(requests_df).select(
        "request_id",
        expr(
            f"cast({sql.array_sql(map(_numeric_field_sql, input_names))} AS array<double>) AS inputs"
        ),
        sort_array(array_except(expected_keys, body_keys)).alias("missing_inputs"),
        sort_array(array_intersect(expected_keys, non_numeric_keys)).alias(
            "null_inputs"
        ),
        sort_array(array_except(body_keys, expected_keys)).alias("extra_keys"),
    )


def decode_requests(requests_df: DataFrame) -> DataFrame:
    """Decode pre-encoded requests into raw customer records. The "No ... service" levels decode to No."""

    def build_decode_sql(feature: str) -> str:
        if feature in INTEGER_FEATURES:
            return f"try_cast({_numeric_field_sql(feature)} AS bigint)"
        if feature not in CATEGORICAL:
            return _numeric_field_sql(feature)
        *levels, default = DECODED_LEVELS.get(feature, ("Yes", "No"))
        cases = " ".join(
            f"WHEN {_numeric_field_sql(f'{feature}_{level}')} = 1 THEN {sql.literal_sql(level)}"
            for level in levels
        )
        return f"CASE {cases} ELSE {sql.literal_sql(default)} END"

    feature_cols = sql.to_aliased_columns(
        **{feature: build_decode_sql(feature) for feature in FEATURE_COLUMNS}
    )
    return _filter_pre_encoded(requests_df).select("request_id", *feature_cols)

"""Jobs that score customers with the deployed model."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidemark.errors import InputError, ProfileNotFoundError
from tidemark.jobs.monitoring import (
    against_profile,
    examine,
    monitor,
    store_drift_reports,
)
from tidemark.operators import requests as single
from tidemark.operators import scoring
from tidemark.operators.encoding import Encoding, sort_in_training_order
from tidemark.operators.pipelines import ChurnModel, MarginModel
from tidemark.operators.tree_dumps import ImportedTrees
from tidemark.runtime import (
    IntSetting,
    materialize,
    run_concurrently,
    create_single_partition_df,
    repartition_if_few_files,
)
from tidemark.sources.batches import Batches, read_batches
from tidemark.sources.history import History
from tidemark.sources.models import (
    load_any_model,
    load_tree_model,
    read_model_dump,
    save_model,
)
from tidemark.sources.profiles import load_profile
from tidemark.sources.sinks import read_result, write_result
from tidemark.sources.tables import read_parquet

PREDICTIONS_TABLE = "predictions"
MAX_DISPLAYED_INPUTS = 10
# Predictions above this row count are written as gzipped CSV, since each line is mostly repetitive text.
MAX_UNCOMPRESSED_CSV_ROWS = IntSetting("spark.tidemark.plainCsvRows", 1_000_000)

_RESPONSE_COLUMN_TYPES = {
    "status": "string",
    "churn_label": "string",
    "churn_probability": "double",
    "risk_level": "string",
    "model_confidence": "double",
    "recommendation": "string",
}

log = logging.getLogger(__name__)


def _validate_scoring_input(batches: Batches, data: str, model: ChurnModel) -> None:
    if batches.rows.isEmpty():
        raise InputError(f"There are no rows to score at {data}")
    if missing := Encoding.of_inputs(model.input_names).missing_inputs(
        batches.rows.columns
    ):
        log.warning(
            "The input lacks these model inputs, which are taken as 0: %s",
            ", ".join(missing),
        )


def _repartition_for_scoring(batches: Batches) -> DataFrame:
    return repartition_if_few_files(
        batches.rows, *({"row_id"} & set(batches.rows.columns))
    )


def write_predictions(
    scored_df: DataFrame, output: str, n_rows: int | None = None
) -> DataFrame:
    """Write scored rows as CSV with a header and read them back, so that the model runs only once.

    Output above ``plainCsvRows`` rows is gzipped. Pass ``n_rows`` to avoid counting the rows.
    """
    is_uncompressed = (
        scored_df.count() if n_rows is None else n_rows
    ) <= MAX_UNCOMPRESSED_CSV_ROWS.get(scored_df.sparkSession)
    write_result(
        scored_df,
        output,
        PREDICTIONS_TABLE,
        "csv",
        compression="none" if is_uncompressed else "gzip",
    )
    return read_result(
        scored_df.sparkSession, output, PREDICTIONS_TABLE, scored_df.schema, "csv"
    )


def score_batches(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    batch_files: str | None = None,
    keep_nulls: bool = False,
    map_columns: bool = False,
) -> DataFrame:
    """Score raw or pre-encoded rows and write them, with their predictions, as CSV with a header.

    By default any model type is accepted and numeric nulls are imputed with 0. ``keep_nulls`` requires
    a tree model, passes nulls through as missing values and leaves the probability unrounded.
    """
    churn_model = (
        load_tree_model(spark, model) if keep_nulls else load_any_model(spark, model)
    )
    batches = read_batches(spark, data, batch_files, map_columns, output)
    _validate_scoring_input(batches, data, churn_model)
    input_df = _repartition_for_scoring(batches)
    scored_df = (
        scoring.label_with_gaps(input_df, batches.files, churn_model)
        if keep_nulls
        else scoring.score_rows(input_df, churn_model)
    )
    return write_predictions(scored_df, output, batches.rows.count())


def score_margins(
    spark: SparkSession, data: str, model: str, output: str, map_columns: bool = False
) -> DataFrame:
    """Score raw rows with a published logistic regression or SVM model and write its unrounded predictions."""
    churn_model = load_any_model(spark, model)
    batches = read_batches(spark, data, None, map_columns, output)
    if not isinstance(churn_model, MarginModel):
        raise InputError(
            f"The model at {model} is made of trees, for which there is the command score"
        )
    _validate_scoring_input(batches, data, churn_model)
    id_columns = [
        name
        for name in ("row_id", "batch_id", "customer_id")
        if name in batches.rows.columns
    ]
    prediction_exprs = (
        "margin",
        "probability AS churn_probability",
        "prediction AS predicted_churn",
    )
    scored_df = churn_model.score(_repartition_for_scoring(batches)).selectExpr(
        *id_columns, *prediction_exprs
    )
    write_result(scored_df, output, PREDICTIONS_TABLE)
    return read_result(spark, output, PREDICTIONS_TABLE, scored_df.schema)


def score_batches_with_drift(
    spark: SparkSession,
    data: str,
    model: str,
    profile: str,
    output: str,
    batch_files: str | None = None,
    check_drift: bool = True,
    map_columns: bool = False,
) -> DataFrame:
    """Score rows and annotate each with its batch's drift status, which never blocks scoring.

    The drift columns are null if the check is disabled or there is no readable profile.
    """
    churn_model = load_any_model(spark, model)
    batches = read_batches(spark, data, batch_files, map_columns, output)
    _validate_scoring_input(batches, data, churn_model)
    scored_df = scoring.score_rows(_repartition_for_scoring(batches), churn_model)
    try:
        training_profile = load_profile(spark, profile) if check_drift else None
    except ProfileNotFoundError as exc:
        log.warning("Scoring without a drift check: %s", exc)
        training_profile = None
    if training_profile is None:
        null_drift_columns = dict.fromkeys(
            ("drift_status", "drift_warning"), lit(None).cast("string")
        )
        return write_predictions(
            scored_df.withColumns(null_drift_columns), output, batches.rows.count()
        )

    drift_results = examine(batches, training_profile)
    stored_df, _ = run_concurrently(
        spark,
        lambda: write_predictions(
            scoring.stamp_with_drift(scored_df, drift_results.batches),
            output,
            batches.rows.count(),
        ),
        lambda: store_drift_reports(drift_results, History(spark, output)),
    )
    return stored_df


def score_and_monitor(
    spark: SparkSession,
    data: str,
    model: str,
    profile: str,
    output: str,
    batch_files: str | None = None,
    map_columns: bool = False,
) -> DataFrame:
    """Monitor each batch, alerting at WARNING or above, score it and write its prediction report.

    The list of high-risk customers per batch is unbounded, so it is written to a separate table.
    """
    churn_model = load_any_model(spark, model)
    training_profile = load_profile(spark, profile)
    input_batches = read_batches(spark, data, batch_files, map_columns, output)
    batches = Batches(
        input_batches.rows, input_batches.files.withColumn("alert_on", lit("warning"))
    )
    input_paths = {
        "current_data_path": data,
        "training_stats_path": profile,
        "model_path": model,
    }

    def run_scoring() -> DataFrame:
        labelled_df = scoring.label_rows(batches.rows, churn_model)
        id_columns = [
            name
            for name in ("batch_id", "row_id", "customer_id")
            if name in labelled_df.columns
        ]
        predictions_df = labelled_df.select(
            *id_columns, "probability", "churn_prediction", "risk_level"
        )
        write_result(predictions_df, output, PREDICTIONS_TABLE)
        stored_df = read_result(spark, output, PREDICTIONS_TABLE, predictions_df.schema)
        write_result(
            stored_df.filter("risk_level = 'HIGH'").select(*id_columns, "probability"),
            output,
            "high_risk_customers",
        )
        return materialize(scoring.prediction_report(stored_df, ["batch_id"]))

    def run_monitoring() -> DataFrame:
        return monitor(
            against_profile(
                examine(batches, training_profile), training_profile, profile
            ),
            History(spark, output),
            input_paths,
        )

    runs_df, stats_df = run_concurrently(spark, run_monitoring, run_scoring)
    reports_df = (
        runs_df.select("batch_id", "overall_status", "alert_level")
        .join(stats_df, "batch_id", "left")
        .fillna(
            0, ["customers", "predicted_churn", "predicted_stay", *scoring.RISK_COUNTS]
        )
    )
    write_result(reports_df, output, "prediction_reports")
    return read_result(spark, output, "prediction_reports", reports_df.schema)


def score_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score and deduplicate a backlog of single-customer requests, writing rejected ones separately."""
    churn_model = load_any_model(spark, model)
    requests_df = read_parquet(spark, requests, "score_requests")
    scored_df = single.score_requests(
        repartition_if_few_files(requests_df, "request_id"), churn_model
    )
    is_rejected = col("status") == "REJECTED"
    responses_df = materialize(
        scored_df.withColumn(
            "body_json", when(is_rejected, col("body_json"))
        ).distinct()
    )
    write_responses(responses_df, output)
    return responses_df.drop("requested_at", "body_json", "probability")


def shadow_requests(
    spark: SparkSession, requests: str, model: str, challenger: str, output: str
) -> DataFrame:
    """Shadow-score a backlog of requests with a challenger model before it is deployed.

    Each parseable request is counted once. Both models' responses go to ``shadow_answers``, and the
    request counts per risk band transition go to ``band_moves``. Existing predictions are not modified.
    """
    deployed_model, challenger_model = (
        load_any_model(spark, path) for path in (model, challenger)
    )
    requests_df = repartition_if_few_files(
        read_parquet(spark, requests, "score_requests"), "request_id"
    )
    comparison_df = single.compare_predictions(
        requests_df, deployed_model, challenger_model
    ).distinct()
    write_result(comparison_df, output, "shadow_answers")
    stored_df = read_result(spark, output, "shadow_answers", comparison_df.schema)
    write_result(single.band_moves(stored_df), output, "band_moves")
    return stored_df


def score_customer(spark: SparkSession, customer: str, model: str) -> DataFrame:
    """Score one request, given as a JSON object of raw features or model inputs."""
    response = single.score_single_request(customer, load_any_model(spark, model))
    return spark.range(1).select(
        *(
            lit(response.get(name)).cast(dtype).alias(name)
            for name, dtype in _RESPONSE_COLUMN_TYPES.items()
        )
    )


def import_model(
    spark: SparkSession,
    dump: str,
    model: str,
    inputs: Sequence[str] = (),
    base_score: float = 0.5,
) -> DataFrame:
    """Publish externally trained boosted trees from their JSON dump and ordered input names.

    All scoring jobs can then load the ``model`` directory. Numeric nulls follow the dump's
    missing-value branches only when scoring with ``keep_nulls``.
    """
    save_model(
        spark,
        ImportedTrees.of_dump(read_model_dump(spark, dump), inputs, base_score),
        model,
    )
    return describe_model(spark, model)


def describe_model(spark: SparkSession, model: str) -> DataFrame:
    """Return a deployed model's type, size and first input names, and its saved metadata as JSON."""
    churn_model = load_any_model(spark, model)
    input_names = sort_in_training_order(churn_model.input_names)
    displayed_names = input_names[:MAX_DISPLAYED_INPUTS] + ["..."] * (
        len(input_names) > MAX_DISPLAYED_INPUTS
    )
    model_type = churn_model.metadata.get("model_type", "boosted_trees")
    tree_stats = (
        (0, None)
        if isinstance(churn_model, MarginModel)
        else (len(churn_model.trees), churn_model.depth)
    )
    return create_single_partition_df(
        spark,
        [
            (
                model_type,
                *tree_stats,
                len(input_names),
                displayed_names,
                json.dumps(churn_model.metadata),
            )
        ],
        "model_type string, n_trees bigint, max_depth int, n_features bigint, features array<string>, metadata string",
    )


def write_responses(responses_df: DataFrame, output: str, partition: str = "") -> None:
    """Write predictions and rejected requests, optionally as one partition of their tables."""
    is_rejected = col("status") == "REJECTED"
    predictions_df = responses_df.filter(~is_rejected).drop("body_json", "status")
    rejected_df = responses_df.filter(is_rejected).select(
        "request_id", "requested_at", "body_json"
    )
    run_concurrently(
        responses_df.sparkSession,
        lambda: write_result(
            predictions_df, output, f"{PREDICTIONS_TABLE}/{partition}"
        ),
        lambda: write_result(rejected_df, output, f"rejected_requests/{partition}"),
    )

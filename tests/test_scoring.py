"""Test the inputs, outputs and error handling of the scoring jobs."""

from __future__ import annotations

import csv
import gzip
import json
import math
import random
from pathlib import Path

import numpy as np
import pytest

from tests import odd_data
from tests.support import (
    assert_tables_equal,
    get_data_dir,
    read_json_lines,
    get_physical_plan,
    new_session_with_conf,
    run_reference_sql,
)
from tidemark.customers import Features
from tidemark.errors import InputError, ModelNotFoundError
from tidemark.jobs import scoring as jobs
from tidemark.jobs.profiling import publish_profile
from tidemark.jobs.uploads import score_uploads
from tidemark.operators.encoding import Encoding
from tidemark.operators.model_checks import prediction_drift
from tidemark.operators.requests import score_single_request, score_requests
from tidemark.runtime import create_single_partition_df
from tidemark.sources.models import load_tree_model
from tidemark.sources.profiles import load_profile
from tidemark.sources.tables import read_table, table_path


def read_predictions(output_dir: str) -> list[dict]:
    rows = []
    for part_path in Path(output_dir, "predictions").glob("part-*"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return sorted(rows, key=lambda row: int(row["row_id"]))


def test_scoring_preserves_input_columns_and_overwrites_on_rerun(spark, odd_dir, out):
    for _ in range(2):
        jobs.score_batches(spark, table_path(odd_dir, "batch_rows"), odd_dir, out)
    output_rows = read_predictions(out)
    input_rows = odd_data.generate_tables()["batch_rows"]
    expected = run_reference_sql(odd_dir, "score_batches").sort_by("row_id").to_pylist()
    assert len(output_rows) == len(input_rows)
    for row, input_row, expected_row in zip(output_rows, input_rows, expected):
        assert all(
            row[name] == (input_row[name] or "") for name in odd_data.CUSTOMER_COLUMNS
        )
        assert (float(row["churn_probability"]), row["recommendation"]) == (
            expected_row["churn_probability"],
            expected_row["recommendation"],
        )


def test_returned_predictions_round_trip_without_rescoring(
    spark, odd_dir, tmp_path, out
):
    customer_ids = [None, "", " a ", '"', "a,b\\", "two\r\nlines\n", "\r", "#1", "NULL"]
    rows = [
        {"row_id": n, "batch_id": 1, "customer_id": customer_id}
        for n, customer_id in enumerate(customer_ids)
    ]
    input_path = table_path(
        odd_data.write_data_dir(tmp_path, {"batch_rows": rows}), "batch_rows"
    )
    for scored_df in (
        jobs.score_batches(spark, input_path, odd_dir, f"{out}/plain"),
        jobs.score_batches_with_drift(
            spark, input_path, odd_dir, odd_dir, f"{out}/stamped"
        ),
    ):
        assert [
            row.customer_id for row in scored_df.orderBy("row_id").collect()
        ] == customer_ids
        assert "Python" not in get_physical_plan(
            scored_df
        ) and "batch_rows" not in get_physical_plan(scored_df)


def test_scoring_adds_drift_status_with_high_cardinality_profile(
    spark, odd_dir, tmp_path, out
):
    df = spark.range(50_000).selectExpr(
        "id % 70 AS tenure", "'zip ' || id AS payment_method"
    )
    publish_profile(df, f"{tmp_path}/wide", Features(("tenure",), ("payment_method",)))
    profile = load_profile(spark, f"{tmp_path}/wide")
    assert (
        profile.n_samples,
        profile.category_table(spark).filter("n_rows = 1").count(),
    ) == (50_000, 50_000)
    batches_df = df.selectExpr(
        "*", "explode(if(tenure % 2 = 0, array(1, 2), array(1))) AS batch_id"
    )
    batches_df.write.parquet(f"{tmp_path}/rows")
    scored_df = jobs.score_batches_with_drift(
        spark, f"{tmp_path}/rows", odd_dir, f"{tmp_path}/wide", out
    )
    assert sorted(scored_df.groupBy("batch_id", "drift_status").count().collect()) == [
        (1, "OK", 50_000),
        (2, "CRITICAL", 25_000),
    ]
    drift = max(
        read_json_lines(f"{out}/drift_reports"), key=lambda report: report["batch_id"]
    )["categorical_features"]
    assert (
        drift["payment_method"].items()
        >= {"n_missing_categories": 25_000, "psi": round(math.log(2), 4)}.items()
    )


def test_mapped_uploads_report_headers_and_quarantine_records_with_extra_fields(
    spark, odd_dir, tmp_path, out
):
    (tmp_path / "a.csv").write_text("customerID,SeniorCitizen,tenure\nA,1,2\nB,1,2,3\n")
    unmapped_df = score_uploads(spark, str(tmp_path / "a.csv"), odd_dir, f"{out}/plain")
    assert unmapped_df.select("customer_id", "n_renamed", "n_missing").collect() == [
        (None, 0, 18)
    ]
    mapped_df = score_uploads(
        spark, str(tmp_path / "a.csv"), odd_dir, out, map_columns=True
    )
    assert mapped_df.select("customer_id", "n_renamed", "n_missing").collect() == [
        ("A", 2, 17)
    ]
    (header,) = spark.read.parquet(f"{out}/upload_headers").collect()
    assert header.renamed_columns == {
        "customer_id": "customerID",
        "senior_citizen": "SeniorCitizen",
    }
    assert (
        header.missing_features[:2] == ["gender", "partner"]
        and "recommendation" in mapped_df.columns
    )
    assert spark.read.parquet(f"{out}/quarantined_records").first().fields == [
        "B",
        "1",
        "2",
        "3",
    ]


def test_raw_and_pre_encoded_csv_produce_same_scores(spark, odd_dir, tmp_path, caplog):
    rng = random.Random(2)
    raw = [odd_data.generate_customer(rng) | {"partner": "No"} for _ in range(30)]
    encoding = Encoding.of_inputs(odd_data.MODEL_INPUTS)
    encoded = [
        row
        | {
            f"{name}_{level}": int(row[name] == level)
            for name, level in encoding.indicators
        }
        for row in raw
    ]
    (tmp_path / "raw.csv").write_text(odd_data.to_csv_text(raw), newline="")
    columns = [
        "customer_id",
        *(name for name in reversed(odd_data.MODEL_INPUTS) if name != "partner_Yes"),
    ]
    (tmp_path / "encoded.csv").write_text(
        odd_data.to_csv_text(encoded, columns), newline=""
    )

    def score_csv(name):
        scored_df = jobs.score_batches(
            spark, str(tmp_path / f"{name}.csv"), odd_dir, str(tmp_path / name)
        )
        return scored_df.select("row_id", "customer_id", "churn_probability")

    assert_tables_equal(score_csv("encoded"), score_csv("raw"))
    assert caplog.text.count("taken as 0: partner_Yes") == 1


def test_scoring_fails_on_empty_input_or_missing_model(spark, odd_dir, tmp_path, out):
    (tmp_path / "empty.csv").write_text("tenure,gender\n")
    with pytest.raises(InputError, match="no rows"):
        jobs.score_batches(spark, str(tmp_path / "empty.csv"), odd_dir, out)
    with pytest.raises(ModelNotFoundError):
        jobs.score_requests(
            spark, table_path(odd_dir, "score_requests"), str(tmp_path), out
        )
    assert not Path(out).exists()


@pytest.mark.parametrize("check_drift", [True, False])
def test_scoring_skips_drift_check_when_disabled_or_profile_is_missing(
    spark, odd_dir, tmp_path, out, caplog, check_drift
):
    input_path = table_path(odd_dir, "batch_rows")
    profile_path = str(tmp_path) if check_drift else odd_dir
    jobs.score_batches_with_drift(
        spark, input_path, odd_dir, profile_path, out, check_drift=check_drift
    )
    output_rows = read_predictions(out)
    assert len(output_rows) == len(odd_data.generate_tables()["batch_rows"])
    assert all(
        row["risk_level"] and not row["drift_status"] and not row["drift_warning"]
        for row in output_rows
    )
    assert ("without a drift check" in caplog.text) == check_drift


def test_large_output_is_gzipped_with_same_content(spark, odd_dir, tmp_path, out):
    input_path = table_path(odd_dir, "batch_rows")
    session = new_session_with_conf(spark, {jobs.MAX_UNCOMPRESSED_CSV_ROWS.key: 10})
    uncompressed_df = jobs.score_batches_with_drift(
        spark, input_path, odd_dir, odd_dir, out, check_drift=False
    )
    compressed_df = jobs.score_batches_with_drift(
        session, input_path, odd_dir, odd_dir, f"{tmp_path}/many", check_drift=False
    )
    output_rows = []
    for part_path in tmp_path.glob("many/predictions/part-*.csv.gz"):
        with gzip.open(part_path, "rt", newline="", encoding="utf-8") as csv_file:
            output_rows += csv.DictReader(csv_file)
    assert sorted(output_rows, key=lambda row: int(row["row_id"])) == read_predictions(
        out
    )
    assert_tables_equal(compressed_df, uncompressed_df)


def test_score_and_monitor_is_idempotent(spark, odd_dir, out):
    rows_path, files_path = (
        table_path(odd_dir, name) for name in ("batch_rows", "batch_files")
    )
    for _ in range(2):
        reports = jobs.score_and_monitor(
            spark, rows_path, odd_dir, odd_dir, out, files_path
        ).collect()
    assert len(read_json_lines(f"{out}/drift_reports")) == len(reports)
    n_disabled = 1
    assert (
        len(read_json_lines(f"{out}/alert_log"))
        == sum(report.alert_level != "NONE" for report in reports) - n_disabled
    )
    predictions = spark.read.parquet(f"{out}/predictions").collect()
    assert len(predictions) == len(odd_data.generate_tables()["batch_rows"])
    assert {row.churn_prediction for row in predictions} == {"Churn", "Stay"}
    high_risk_counts = dict(
        spark.read.parquet(f"{out}/high_risk_customers")
        .groupBy("batch_id")
        .count()
        .collect()
    )
    assert high_risk_counts and all(
        high_risk_counts.get(report.batch_id, 0) == report.high_risk
        for report in reports
    )


def test_single_customer_score_matches_batch_score(spark, odd_dir):
    customer = {
        name: odd_data.generate_tables()["batch_rows"][0][name]
        for name in odd_data.CUSTOMER_COLUMNS
    }
    actual = jobs.score_customer(spark, json.dumps(customer), odd_dir).first()
    expected = (
        run_reference_sql(odd_dir, "score_batches").sort_by("row_id").to_pylist()[0]
    )
    assert all(
        actual[name] == expected[name]
        for name in ("churn_probability", "risk_level", "recommendation")
    )
    assert jobs.describe_model(spark, odd_dir).select(
        "n_features", "metadata"
    ).first() == (len(odd_data.MODEL_INPUTS), "{}")


def test_single_request_response_matches_batch_response(spark, odd_dir):
    for data_dir in (odd_dir, get_data_dir("sf0.01")):
        model = load_tree_model(spark, data_dir)
        for row in score_requests(
            read_table(spark, data_dir, "score_requests"), model
        ).collect():
            response = score_single_request(row.body_json, model)
            assert all(
                row[name] == value
                for name, value in response.items()
                if name != "recommendation"
            )


def test_rejected_requests_are_quarantined_with_their_body(spark, odd_dir, out):
    responses = jobs.score_requests(
        spark, table_path(odd_dir, "score_requests"), odd_dir, out
    ).collect()
    bodies = {
        request_id: body
        for request_id, _, body in odd_data.generate_tables()["score_requests"]
    }
    rejected_ids = sorted(
        row.request_id for row in responses if row.status == "REJECTED"
    )
    rejected_df = (
        spark.read.parquet(f"{out}/rejected_requests")
        .orderBy("request_id")
        .select("request_id", "body_json")
    )
    assert rejected_df.collect() == [
        (request_id, bodies[request_id]) for request_id in rejected_ids
    ]
    assert spark.read.parquet(f"{out}/predictions").count() == len(bodies) - len(
        rejected_ids
    )


def test_prediction_drift_matches_numpy_reference(spark):
    rng = np.random.default_rng(0)
    reference = rng.beta(2, 5, 900).round(2)
    batches = [
        reference,
        [0.0, 0.3, 0.7, 1.0],
        [0.25] * 3,
        *(rng.beta(2, b, 70).round(4) for b in (2, 4, 5)),
    ]
    rows = [
        (batch_id, float(p)) for batch_id, batch in enumerate(batches) for p in batch
    ]
    current_df = create_single_partition_df(
        spark, rows, "batch_id int, churn_probability double"
    )
    actual = (
        prediction_drift(current_df.filter("batch_id = 0"), current_df, ["batch_id"])
        .orderBy("batch_id")
        .collect()
    )
    for row, batch in zip(actual, map(np.array, batches), strict=True):
        pooled = np.append(batch, reference)
        ks_statistic = np.abs(
            (batch <= pooled[:, None]).mean(1) - (reference <= pooled[:, None]).mean(1)
        ).max()
        edges = [
            *(pooled.min() + n * (np.ptp(pooled) / 10) for n in range(10)),
            pooled.max(),
        ]
        shares = [
            np.bincount(np.digitize(sample, edges), minlength=12)[1:] / len(sample)
            for sample in (batch, reference)
        ]
        batch_shares, ref_shares = np.maximum(shares, 1e-10)
        shifts = (
            batch.mean() - reference.mean(),
            (batch > 0.7).mean() - (reference > 0.7).mean(),
        )
        assert row[4:8] == pytest.approx(
            (
                *shifts,
                ks_statistic,
                (batch_shares * np.log(batch_shares / ref_shares)).sum(),
            ),
            abs=1e-12,
        )
    assert (actual[0].ks_statistic, actual[0].psi) == (0, 0)

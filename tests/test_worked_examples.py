"""Test queries on small synthetic datasets against hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone
from statistics import NormalDist

import pytest

from tests import odd_data
from tests.support import alike
from tidemark.customers import CUSTOMER_COLUMNS, FEATURE_COLUMNS
from tidemark.functions.risk import RETENTION_ACTIONS
from tidemark.plans.catalog import discover_queries

SUNDAY = datetime(2025, 3, 9, 23, 0, tzinfo=timezone.utc)
# A single decision stump that predicts 0.8 for a tenure below 10 and 0.2 otherwise.
STUMP = [(0, 1, "tenure", 10.0), (0, 2, None, math.log(4)), (0, 3, None, -math.log(4))]
COMPLETE_ROW = dict.fromkeys(FEATURE_COLUMNS, "1") | {
    "senior_citizen": 0,
    "monthly_charges": 1.0,
    "churn": "No",
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a factory that writes input tables and returns a function to assert on a query's sorted rows."""

    def with_tables(**tables):
        data_dir = odd_data.write_data_dir(tmp_path, tables)

        def assert_query(
            query: str, expected: list[tuple], *columns: str, where: str = "true"
        ):
            result_df = (
                discover_queries()[query](spark, data_dir)
                .filter(where)
                .select(*columns or ["*"])
            )
            actual = [
                list(row.values())
                for row in result_df.orderBy(*result_df.columns).toArrow().to_pylist()
            ]
            assert alike(actual, list(map(list, expected))), actual

        return assert_query

    return with_tables


def hours(n: float) -> datetime:
    return SUNDAY + timedelta(hours=n)


def report_files(*files: tuple[str, str, dict | str]) -> list[tuple]:
    """Build report file rows from ``(folder, name, content)``; a name without a dot is treated as a run name."""
    return [
        (
            file_id,
            folder,
            name if "." in name else f"combined_monitoring_report_{name}.json",
            SUNDAY,
            text,
        )
        for file_id, (folder, name, content) in enumerate(files)
        for text in [content if isinstance(content, str) else json.dumps(content)]
    ]


def run(
    day: int, status: str | None = None, report: str | None = None, **summary
) -> dict:
    detector = {"overall_status": status, "summary": summary, "detailed_report": report}
    return {"timestamp": f"2025-03-{day:02}T08:00:00", "custom_detector": detector}


def scores(*rows: tuple) -> list[tuple]:
    """Build a score log from ``(model, split, hour, customer, probability, churn)``, duplicating the first row."""
    log = [
        (n, model, split, hours(hour), customer, 5, p, churn)
        for n, (model, split, hour, customer, p, churn) in enumerate(rows)
    ]
    return log + log[:1]


def batch(batch_id: int, **columns: list) -> list[dict]:
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return [
        odd_data.stringify_values(row)
        | {"row_id": 100 * batch_id + n, "batch_id": batch_id}
        for n, row in enumerate(rows)
    ]


def delivery(batch_id: int, header=CUSTOMER_COLUMNS, **options) -> dict:
    return {
        "batch_id": batch_id,
        "feed": "web",
        "arrived_at": hours(batch_id),
        "header_columns": header,
    } | options


def test_risk_band_boundaries(check):
    probabilities = [0.5, 0.50004, 0.7, 0.70004, 1.0, 1.1, odd_data.NAN, None]
    low, medium, high = RETENTION_ACTIONS
    check(score_log=scores(*(("m", "live", 0, "c", p, None) for p in probabilities)))(
        "risk_bands",
        [
            (0, "Stay", 0.5, 1.0, "LOW", "LOW", low),
            (1, "Churn", 0.5, 1.0, "MEDIUM", "LOW", medium),
            (2, "Churn", 0.7, 0.8, "MEDIUM", "MEDIUM", medium),
            (3, "Churn", 0.7, 0.8, "HIGH", "MEDIUM", high),
            (4, "Churn", 1.0, 0.5, "HIGH", "HIGH", high),
            *((n, *[None] * 6) for n in (5, 6, 7)),
        ],
    )


def test_model_evaluation_and_comparison(check):
    outcomes = list(zip("wxyz", ["Yes", "Yes", "No", "No"]))
    probabilities = {"boosted": [0.9, 0.5, 0.5, 0.6], "svm": [0.8, 0.7, 0.2, 0.1]}
    log = [
        (model, "test", 0, customer, p, churn)
        for model, probs in probabilities.items()
        for (customer, churn), p in zip(outcomes, probs)
    ]
    assert_query = check(
        score_log=scores(
            *log,
            ("boosted", "train", 0, "v", 0.9, "Yes"),
            ("svm", "test", 5, "w", 0.1, "yes"),
        )
    )
    assert_query(
        "compare_models",
        [
            ("boosted", 1, 1, 1, 1, *[0.5] * 4, 0.625, 0.0, 0.0),
            ("svm", 2, 0, 0, 2, *[1.0] * 5, 0.5, 0.375),
        ],
    )
    points = [
        (0, None, 0, 0, 0.0, 0.0),
        (1, 0.9, 1, 0, 0.5, 0.0),
        (2, 0.6, 1, 1, 0.5, 0.5),
        (3, 0.5, 2, 2, 1.0, 1.0),
    ]
    assert_query(
        "roc_curves",
        [("boosted", *point) for point in points],
        where="model_name = 'boosted'",
    )
    assert_query(
        "generalisation_gap",
        [
            ("boosted", name, 1.0, 0.5, 0.5, True)
            for name in ("accuracy", "f1", "precision", "recall")
        ],
    )
    classes = [
        ("No", 0.0, 0),
        ("Yes", 1.0, 1),
        ("macro avg", 0.5, 1),
        ("weighted avg", 1.0, 1),
    ]
    report = [
        ("boosted", "train", name, value, value, value, support)
        for name, value, support in classes
    ]
    assert_query("classification_report", report, where="split_name = 'train'")
    # The models' DeLong placement values differ by 0 and 0.75 for churners, and by 0.25 and 0.5 for non-churners.
    std_error = math.sqrt(0.28125 / 2 + 0.03125 / 2)
    assert_query(
        "paired_model_test", [("boosted", "svm", 4, 0, 2, 0.625, 1.0, std_error, None)]
    )
    non_empty_bins = [("test", 0, 2), ("test", 3, 1), ("test", 14, 1), ("train", 7, 1)]
    assert_query(
        "probability_histogram",
        non_empty_bins,
        "split_name",
        "bin_no",
        "n_scores",
        where="n_scores > 0 AND model_name = 'boosted'",
    )


def test_customer_risk_and_accuracy_from_live_scores(check):
    log = [
        (0, "a", 0.9, "Yes"),
        (1, "a", 0.8, "No"),
        (0, "a", 0.1, "No"),
        (1, "a", 0.7, None),
        (1, "a", 0.75, None),
    ]
    log += [
        (0, "B", 0.75, None),
        (1, "c", 0.2, None),
        (0, "c", 0.95, "No"),
        (1, None, 0.55, None),
        (9, "a", 2.0, None),
    ]
    assert_query = check(score_log=scores(*(("m", "live", *row) for row in log)))
    alerts = [
        (0, "a", SUNDAY, 0.9, None, 1),
        (4, "a", hours(1), 0.75, 0.7, 2),
        (5, "B", SUNDAY, 0.75, None, 1),
    ]
    assert_query("stream_high_risk_alerts", alerts)
    assert_query(
        "high_risk_customers",
        [("B", 1, 5, SUNDAY, 0.75, 1), ("a", 2, 4, hours(1), 0.75, 5)],
    )
    bands = [
        ("HIGH", 5, 0.83, 0.75, 0.95, 5 / 9),
        ("LOW", 2, 0.15, 0.1, 0.2, 2 / 9),
        ("MEDIUM", 2, 0.625, 0.55, 0.7, 2 / 9),
    ]
    assert_query("risk_by_tenure", [("m", 5, *band) for band in bands])
    assert_query(
        "live_accuracy_trend",
        [
            ("m", date(2025, 3, 3), 4, 0.675, 0.75, 3, 1 / 3, 2 / 3, 0.5),
            ("m", date(2025, 3, 10), 5, 0.6, 0.4, 1, 0.0, 0.0, None),
        ],
    )


def test_category_comparison_is_limited_to_first_eight_categories(check):
    training_rows = [
        {"row_id": n, "contract": level}
        for n, level in enumerate(["B", "B", None, "z"])
    ]
    assert_query = check(
        batch_rows=batch(1, contract=[*"aaabcdef", None, "y"]),
        subscribers=training_rows,
    )
    shares = [
        ("B", 0.5, 0.0),
        ("a", 0.0, 0.3),
        *((level, 0.0, 0.1) for level in "bcdef"),
        ("nan", 0.25, 0.1),
    ]
    expected = [(1, "contract", n, *share) for n, share in enumerate(shares, 1)]
    assert_query("category_share_comparison", expected, where="feature = 'contract'")


def test_maps_header_variants_to_canonical_column_names(check):
    csv_texts = [
        "customerID,Tenure,TENURE\na,1,50\nb,1,2,3\nc,50\n",
        "Tenure,tenure,Streaming_TV, gender\n1,50,x,y\n",
    ]
    check(
        csv_uploads=[(n, "f.csv", SUNDAY, text) for n, text in enumerate(csv_texts)],
        model_nodes=STUMP,
    )(
        "score_mapped_uploads",
        [
            (0, 1, "a", 1, 0.8, "HIGH", 2, 18),
            (0, 3, "c", 0, 0.2, "LOW", 2, 18),
            (1, 1, None, 0, 0.2, "LOW", 1, 17),
        ],
    )


def test_model_info_lists_inputs_in_training_order(check):
    input_names = [
        "senior_citizen",
        "total_charges",
        "gender_Male",
        *(f"partner_{c}" for c in "ABab"),
        "contract_x",
        "Age",
        "age",
    ]
    nodes = [
        (n, node, name if node == 1 else None, 0.5)
        for n, name in enumerate([*input_names, "zip"])
        for node in (3, 2, 1)
    ]
    check(model_nodes=nodes[::-1])(
        "model_info", [("boosted_trees", 11, 11, [*input_names, "..."])]
    )
    check(model_nodes=nodes[:-3])(
        "model_info", [("boosted_trees", 10, 10, input_names)]
    )


def test_snapshots_previews_and_binned_psi_against_training_data(check):
    training_rows = [
        {"row_id": n, "tenure": t, "contract": c}
        for n, (t, c) in enumerate([(0, "b"), (10, "B"), (None, None)])
    ]
    assert_query = check(
        batch_rows=batch(1, tenure=[5, 5, 10, "x"], contract=[None, None, "a", "b"])
        + batch(2, tenure=[" 3"] * 9),
        batch_files=[
            delivery(1, reference_batch_id=3),
            delivery(2, reference_batch_id=1),
            delivery(3),
        ],
        subscribers=training_rows,
    )
    tenure_std = math.sqrt(25 / 3)
    assert_query(
        "feature_snapshots",
        [
            (
                1,
                "contract",
                "categorical",
                "training",
                *[None] * 4,
                "B",
                "nan",
                1 / 3,
                0.5,
            ),
            (
                1,
                "tenure",
                "numeric",
                "training",
                5.0,
                math.sqrt(50),
                20 / 3,
                tenure_std,
                *[None] * 4,
            ),
            (
                2,
                "contract",
                "categorical",
                "batch",
                *[None] * 4,
                "nan",
                "nan",
                0.5,
                1.0,
            ),
            (
                2,
                "tenure",
                "numeric",
                "batch",
                20 / 3,
                tenure_std,
                3.0,
                0.0,
                *[None] * 4,
            ),
        ],
        where="feature IN ('tenure', 'contract')",
    )
    previews = [
        (2, n + 1, "tenure", 200 + n, " 3", train_value)
        for n, train_value in enumerate([0.0, 10.0, *[None] * 6])
    ]
    assert_query(
        "batch_previews", previews, where="batch_id = 2 AND feature = 'tenure'"
    )
    psi_terms = [
        (1, 1, 0, 1e-10 * math.log(2e-10)),
        (6, 0, 2, 2 / 3 * math.log(2e10 / 3)),
        (11, 1, 1, math.log(2 / 3) / 3),
    ]
    non_empty_filter = "batch_id = 1 AND train_count + batch_count > 0"
    assert_query(
        "binned_psi",
        psi_terms,
        "bin_no",
        "train_count",
        "batch_count",
        "psi_term",
        where=non_empty_filter,
    )


def test_distances_from_training_distributions(check):
    quartile = NormalDist().inv_cdf(0.75)
    averages = (2 - quartile / 2, 1.5, "HIGH")
    check(
        batch_rows=batch(
            1, tenure=[-1, 1], total_charges=[13, 13], monthly_charges=[1, None]
        ),
        profile_numeric=[
            (name, *mean_and_std, *[0.0] * 5)
            for name, *mean_and_std in [
                ("tenure", 0.0, 1.0),
                ("total_charges", 10.0, 2.0),
            ]
        ],
        profile_categories=[],
    )(
        "distribution_drift_analysis",
        [
            (
                1,
                "tenure",
                1 - quartile,
                "MED",
                0.0,
                1.0,
                (1 - quartile) / 3,
                0.0,
                0.0,
                *averages,
            ),
            (1, "total_charges", 3.0, "HIGH", 3.0, 0.0, 1.0, 1.0, 1.0, *averages),
        ],
    )


def test_upload_validation_type_inference_and_ingestion(check):
    csv_texts = [
        'tenure,note,b,c\r\n1,"x,\ny",2,3\r\n\r\n30d,NA,4\r\n5,6,7,8,9',
        "tenure\n",
        "tenure\n1\n",
        None,
    ]
    assert_query = check(
        csv_uploads=[(n, "f.csv", SUNDAY, text) for n, text in enumerate(csv_texts)]
    )
    validations = [
        (4, 3, 1, 1, ["b", "c", "note"], "MALFORMED"),
        (1, 0, 0, 0, [], "EMPTY"),
        (1, 1, 0, 0, [], "INCOMPLETE"),
    ]
    columns = (
        "n_columns",
        "n_records",
        "short_records",
        "long_records",
        "extra_columns",
        "verdict",
    )
    assert_query(
        "validate_csv_uploads",
        sorted([*validations, (0, 0, 0, 0, [], "EMPTY")]),
        *columns,
    )
    column_types = [
        ("tenure", 0, "text", True),
        ("note", 1, "text", False),
        ("b", 0, "integer", False),
        ("c", 1, "float", False),
    ]
    assert_query(
        "infer_upload_column_types",
        [(0, n, *row) for n, row in enumerate(column_types, 1)],
        where="upload_id = 0",
    )
    records = [
        (0, 1, "LOADED", 1.0),
        (0, 2, "LOADED", None),
        (0, 3, "QUARANTINED", None),
        (2, 1, "LOADED", 1.0),
    ]
    assert_query(
        "ingest_csv_uploads", records, "upload_id", "record_no", "status", "tenure"
    )


def test_encoded_requests_are_aligned_and_decoded(check):
    encoded = {
        "tenure": "-2.9",
        "contract_One year": 1,
        "contract_Two year": "1",
        "gender_Male": 2,
    }
    bodies = [encoded, {"tenure": "soon"}, {}, {"gender": "Male"}]
    assert_query = check(
        score_requests=[(n, SUNDAY, json.dumps(body)) for n, body in enumerate(bodies)]
        * 2,
        model_nodes=STUMP,
    )
    aligned = [
        (0, [-2.9], [], [], list(encoded)[1:]),
        (1, [0.0], [], ["tenure"], []),
        (2, [0.0], ["tenure"], [], []),
    ]
    assert_query("align_request_inputs", aligned)
    decoded = [
        (0, "Female", -2, "Two year"),
        *((n, "Female", 0, "Month-to-month") for n in (1, 2)),
    ]
    assert_query(
        "decode_encoded_requests", decoded, "request_id", "gender", "tenure", "contract"
    )


def test_training_data_summary_statistics(check):
    values = {
        "tenure": [1, 2, 4, None],
        "monthly_charges": [math.nan, 3, 3, math.inf],
        "gender": ["a", "a ", "", None],
    }
    rows = [
        dict(zip(values, row), row_id=n) for n, row in enumerate(zip(*values.values()))
    ]
    expected = [
        ("gender", "string", 4, 1, 3, *[None] * 7),
        ("monthly_charges", "double", 4, 2, 1, 3, 0, 3, 3, 3, 3, 3),
        ("tenure", "int", 4, 1, 3, 7 / 3, math.sqrt(7 / 3), 1, 4, 1.5, 2, 3),
    ]
    check(subscribers=rows)("explore_training_data", expected, where="n_missing < 4")


def test_lineitem_and_event_drift(check):
    # PSI when the distribution shifts from two equally frequent values to only one of them.
    expected_psi = math.log(2) + 1e-10 * math.log(2e-10)
    line_items = [(0, "A", 1997), (10, "R", 1997), (10, "A", 1998), (10, "A", 1998)]
    events = [(1, "a", 0), (7, "b", 10), (8, "a", 15), (8, "a", 15)]
    assert_query = check(
        lineitem=[
            (1, quantity, 1, 1, 1, flag, "O", datetime(year, 1, 1))
            for quantity, flag, year in line_items
        ],
        events=[
            (1, datetime(2024, 1, day), event_type, value)
            for day, event_type, value in events
        ],
    )
    drifted = [
        ("l_quantity", "numeric", 5 / math.sqrt(50)),
        ("l_returnflag", "categorical", 0.5),
    ]
    assert_query(
        "lineitem_period_drift",
        [(*feature, expected_psi, "HIGH") for feature in drifted],
        where="psi_severity != 'LOW'",
    )
    assert_query(
        "events_daily_drift",
        [(date(2024, 1, 8), 2, math.sqrt(2), 0, 0.5, expected_psi, "MEDIUM", "HIGH")],
    )

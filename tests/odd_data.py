"""Generate a small test dataset that covers many edge cases.

All data is synthetic, including the corrupt files, log lines and webhook URLs.
"""

from __future__ import annotations

import csv
import hashlib
import io
import json
import os
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidemark.customers import CATEGORICAL, CUSTOMER_COLUMNS, NUMERIC
from tidemark.sources.tables import SCHEMAS

START_TIME = datetime(2025, 5, 31, 21, 0, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")

CATEGORY_SHARES = {name: {"No": 0.6, "Yes": 0.4} for name in CATEGORICAL} | {
    "gender": {"Female": 0.513, "Male": 0.487},
    "internet_service": {"DSL": 0.31, "Fiber optic": 0.507, "No": 0.183},
    "contract": {"Month-to-month": 0.517, "One year": 0.263, "Two year": 0.22},
    "payment_method": {
        "Bank transfer (automatic)": 0.262,
        "Credit card (automatic)": 0.241,
        "Electronic check": 0.307,
        "Mailed check": 0.19,
    },
    "phone_service": {"Yes": 1.0},
}
MODEL_INPUTS = [
    *NUMERIC,
    *(
        f"{name}_{level}"
        for name in CATEGORICAL
        for level in sorted(CATEGORY_SHARES[name])[1:]
    ),
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "  ",
    " 42 ",
    "+7",
    "49.",
    ".5",
    "1.2e2",
    "-0",
    "-3",
    "1e999",
    "NaN",
    "inf",
    "30d",
    "0x10",
    "64,90",
    "1_000",
    "12\n",
    "\t5",
    "１２",
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "nan",
    "yes",
    "No ",
    "Ａ",
    "\U0001f600",
    "it's ${x}",
    "note " * 900,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}
_ALL_SCHEMAS = SCHEMAS | {
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "lineitem": """l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
}


def to_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Convert rows (dicts, or tuples in column order) to an Arrow table with the named table's schema."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, _ALL_SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def write_data_dir(data_dir: Path, tables: dict[str, list]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_stream_file(source_dir: Path, table_name: str, rows: list) -> None:
    """Add a Parquet file to a streaming source directory, with an mtime one second after the previous file's."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    pq.write_table(
        to_arrow_table(table_name, rows), source_dir / f"{file_index}.parquet"
    )
    os.utime(source_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index))


def to_csv_text(rows: list[dict], columns=CUSTOMER_COLUMNS, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [columns, *([row.get(name) for name in columns] for row in rows)]
    )
    return buffer.getvalue()


def generate_customer(rng: random.Random) -> dict:
    """Generate a realistic customer record. New customers on monthly contracts are the most likely to churn."""
    row = {
        name: rng.choices(list(shares), list(shares.values()))[0]
        for name, shares in CATEGORY_SHARES.items()
    }
    tenure = rng.randint(0, 72)
    monthly_charges = round(rng.uniform(20, 118), 2)
    churn_probability = (
        0.03
        + 0.55 * (tenure < 20)
        + 0.35 * (row["contract"] == "Month-to-month" and monthly_charges > 70)
    )
    return row | {
        "customer_id": f"C{rng.randrange(200):03d}",
        "senior_citizen": int(rng.random() < 0.2),
        "tenure": tenure,
        "monthly_charges": monthly_charges,
        "total_charges": f"{tenure * monthly_charges:.2f}",
        "churn": "Yes" if rng.random() < churn_probability else "No",
    }


def stringify_values(row: dict) -> dict:
    return {name: None if value is None else str(value) for name, value in row.items()}


def _generate_subscribers(rng: random.Random) -> list[dict]:
    edge_cases = [
        *({"total_charges": text} for text in EDGE_CASE_NUMBERS),
        *({"churn": label} for label in (None, "yes", "No ", "pending")),
        *({"monthly_charges": value} for value in (None, NAN, INF)),
        *({name: None} for name in ("customer_id", "gender", "tenure")),
        *({"partner": level} for level in ("yes", "nan", "it's ${x}")),
    ]
    rows = [generate_customer(rng) | overrides for overrides in edge_cases] + [
        generate_customer(rng) for _ in range(400)
    ]
    return [row | {"row_id": 7 * n} for n, row in enumerate(rows + rows[-3:])]


def _generate_batch_rows(rng: random.Random) -> list[dict]:
    def make_rows(n: int, **overrides) -> list[dict]:
        return [stringify_values(generate_customer(rng)) | overrides for _ in range(n)]

    batches = {
        1: make_rows(260),
        2: make_rows(1),
        3: [
            row | dict.fromkeys(NUMERIC, text)
            for text in EDGE_CASE_NUMBERS
            for row in make_rows(1)
        ],
        4: [
            row | {"gender": text, "contract": text}
            for text in EDGE_CASE_CATEGORIES * 2
            for row in make_rows(1)
        ]
        + make_rows(5),
        5: make_rows(
            30,
            tenure="12",
            monthly_charges="70.35",
            senior_citizen="0",
            total_charges=" ",
        ),
        6: make_rows(1) * 40,
        7: make_rows(4, dependents=None, tenure="900"),
        99: make_rows(6),
    }
    batches |= {
        batch_id: make_rows(90, senior_citizen="1") for batch_id in range(10, 16)
    }
    all_rows = [
        row | {"batch_id": batch_id}
        for batch_id, batch_rows in batches.items()
        for row in batch_rows
    ]
    return [
        row
        | {
            "row_id": 3 * n,
            "recorded_at": (
                None if n % 97 == 5 else START_TIME - timedelta(hours=rng.randrange(70))
            ),
        }
        for n, row in enumerate(all_rows)
    ]


def _generate_batch_files() -> list[tuple]:
    header = list(CUSTOMER_COLUMNS)
    url = "https://hooks.example.invalid/drift"

    def timestamp_at(minutes: float, micros: int = 0) -> datetime:
        return START_TIME + timedelta(minutes=minutes, microseconds=micros)

    return [
        (1, "daily", "web", timestamp_at(0), header, None, None, None, None, None),
        (2, "", "web", timestamp_at(1, 250_000), header, 1, "critical", True, 0, url),
        (
            3,
            None,
            "web",
            timestamp_at(1, 250_000),
            header[3:] + ["extra"],
            99,
            "warning",
            False,
            30,
            url,
        ),
        (
            4,
            "daily",
            "web",
            timestamp_at(400),
            header[::-1],
            3,
            "WARNING",
            None,
            -5,
            "",
        ),
        (
            5,
            "révision 2",
            "shop",
            timestamp_at(300),
            header,
            8,
            "warning",
            True,
            30,
            url,
        ),
        (
            6,
            "100%s",
            "shop",
            timestamp_at(200),
            header + [None],
            6,
            None,
            True,
            2**31 - 1,
            None,
        ),
        (7, "copy", "Web", timestamp_at(500), [], 404, None, True, 30, url),
        (8, "empty", "shop", timestamp_at(250), header, 1, None, True, 30, url),
        (10, "twin", "crm", timestamp_at(10), header, 1, None, True, 30, url),
        (11, "twin", "crm", timestamp_at(10), header, 1, "warning", True, 30, url),
        (12, None, "crm", timestamp_at(40, -1), header, 1, None, True, 30, url),
        (13, None, "crm", timestamp_at(40), header, 1, None, None, 30, url),
        (14, None, "crm", timestamp_at(41), header, 1, "critical", True, 30, url),
        (15, None, "crm", timestamp_at(600), header, 1, None, True, 1440, url),
    ]


def _generate_csv_uploads(rng: random.Random) -> list[tuple]:
    rows = [generate_customer(rng) for _ in range(120)]
    edge_case_rows = [
        row | {"payment_method": text, "tenure": number}
        for row, text, number in zip(
            rows,
            [
                "a,b",
                'say "hi"',
                "two\nlines",
                "two\r\nlines",
                "back\\slash\\",
                "NA",
                " NA",
                '"',
                "None",
            ],
            EDGE_CASE_NUMBERS,
        )
    ]
    csv_texts = [
        to_csv_text(rows, lineterminator="\n"),
        "\ufeff\r\n"
        + to_csv_text(rows[:40], CUSTOMER_COLUMNS[::-1], quoting=csv.QUOTE_ALL)
        + "\r\n\r\n",
        to_csv_text(edge_case_rows, ("note", *CUSTOMER_COLUMNS[2:])).rstrip(),
        'tenure,gender,tenure,Gender,\n1,Male,x,y,\n\n2\n3,Male,x,y,,too long\ntenure,gender\n""\n \n',
        "tenure,monthly_charges,total_charges,senior_citizen\n1,1.0,, +1 \n-2,3,NaN,1e0",
        "tenure\n1,2\n",
        to_csv_text(rows[:3], delimiter=";"),
        to_csv_text([]),
        "\ufeff",
        "\n\n",
        "",
        None,
    ]
    file_names = ["june.final.csv", "plain", "june.csv"]
    return [
        (n, file_names[n % 3], START_TIME + timedelta(seconds=n // 3), text)
        for n, text in enumerate(csv_texts)
    ]


def _generate_score_requests(rng: random.Random) -> list[tuple]:
    encoded_bodies = [
        {name: rng.choice([0, 1, 1.0, "1", None]) for name in MODEL_INPUTS}
        for _ in range(12)
    ]
    bodies = [
        *(generate_customer(rng) for _ in range(12)),
        *(
            body | {"tenure": text}
            for body, text in zip(encoded_bodies * 2, EDGE_CASE_NUMBERS)
        ),
        {},
        {"tenure": -2.9, "senior_citizen": 0.99, "total_charges": 1e21, "é": 1, "Z": 2},
        {"gender": "Male", "gender_Male": 0, "contract": None, "contract_Two year": 1},
        {"gender": 1, "Tenure": 5},
        [{"tenure": 5}],
        "text",
        None,
    ]
    raw_bodies = [
        *map(json.dumps, bodies),
        '{"tenure": 5',
        '{"tenure": 5} {}',
        "{'tenure': 5}",
        '{"a": 1},"b":2',
        "",
        None,
    ]
    rows = [
        (n, START_TIME + timedelta(hours=n), text) for n, text in enumerate(raw_bodies)
    ]
    return rows + rows[::5]


def _generate_score_log(rng: random.Random) -> list[tuple]:
    edge_case_scores = [
        None,
        NAN,
        -0.1,
        1.1,
        0.0,
        1.0,
        0.5,
        0.7,
        0.70004,
        0.50004,
        0.69996,
    ]
    groups = [(m, s) for m in ("boosted", "svm") for s in ("train", "test", "live")] + [
        ("Boosted", "test")
    ]
    rows = []
    for model, split in groups:
        for p in edge_case_scores + [
            round(rng.random(), 1 if model == "svm" else 4) for _ in range(80)
        ]:
            churn = rng.choice(
                [None, "yes"] + ["Yes" if rng.random() < (p or 0) else "No"] * 8
            )
            customer_id = rng.choice(
                [None, "often", "often", *(f"C{rng.randrange(500)}" for _ in range(20))]
            )
            scored_at = START_TIME + timedelta(hours=9 * rng.randrange(20))
            rows.append(
                (
                    model,
                    split,
                    scored_at,
                    customer_id,
                    rng.choice([None, 0, 1, 2]),
                    p,
                    churn,
                )
            )
    rows += [
        ("one class", split, START_TIME, None, 1, 0.25, "No")
        for split in ("train", "test", "test")
    ]
    rows += [
        ("unlabelled", "live", START_TIME, f"tied {n}", 1, 0.9, None) for n in range(40)
    ]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::9]


def _generate_report_files(rng: random.Random) -> list[tuple]:
    def make_feature_entry(**metrics) -> dict:
        severity = rng.choice(["LOW", "MEDIUM", "HIGH", "high", "odd", None])
        base_entry = {
            "severity": severity,
            "drift_detected": severity != "LOW",
            "psi": rng.choice([0, 0.3, None]),
        }
        return rng.choice(
            [base_entry | metrics] * 4 + [{"status": "MISSING", "severity": "HIGH"}]
        )

    files = []
    for n in range(130):
        folder = "history/busy" if n % 5 else f"history/site {n % 3}"
        # Includes local times that don't exist in New York, where daylight saving time began that night.
        timestamp = (
            datetime(2025, 3, 9, 1, 0) + timedelta(minutes=10 * (n // 2), days=n // 100)
        ).isoformat()
        status = rng.choice(["CRITICAL"] * 4 + ["WARNING", "OK", "ok", None])
        summary = rng.choice(
            [{"high_severity": 1, "medium_severity": None, "numeric_drifted": 2}] * 5
            + [None]
        )
        alerting = {
            "alert_triggered": n % 4 > 0,
            "alert_level": status,
            "alert_id": f"A{n % 100}",
        } | rng.choice(
            [
                {},
                {"enabled": False},
                {"suppressed": True},
                {"webhook_sent": True},
                {"webhook_error": "timed out"},
            ]
        )
        run_report = {
            "batch_id": rng.choice(["nightly", f"run {n}", None]),
            "timestamp": timestamp,
            "run_metadata": rng.choice(
                [
                    {"samples_analyzed": n, "alert_cooldown_minutes": 30, "new": [1]},
                    None,
                ]
            ),
            "input_metadata": rng.choice(
                [
                    {"current_data_path": f"{n}.csv", "reference_data_path": "old.csv"},
                    {},
                ]
            ),
            "custom_detector": {
                "overall_status": status,
                "summary": summary,
                "detailed_report": f"{folder}/drift_report_{n % 40}.json",
            },
            "alerting": alerting,
        }
        drift_report = {
            "timestamp": timestamp + ".5",
            "summary": summary,
            "numeric_features": {
                name: make_feature_entry(train_mean=1, z_score=rng.choice([-1.5, 0]))
                for name in "zyxwvu"
            },
            "categorical_features": {
                name: make_feature_entry(
                    max_proportion_shift=0.25,
                    new_categories=rng.choice([None, [None, "x"]]),
                )
                for name in ("z", "a.b", "ß")
            },
        }
        files.append(
            (
                folder,
                f"combined_monitoring_report_{n % 70}.json",
                json.dumps(run_report, indent=2),
            )
        )
        if n < 45:
            files.append(
                (
                    folder,
                    f"drift_report_{n % 30}.json",
                    json.dumps(drift_report, indent=2),
                )
            )
    valid_json = files[0][2]
    corrupt_texts = [
        None,
        "",
        "null",
        f"[{valid_json}]",
        valid_json[:-2],
        valid_json[:90],
        valid_json + valid_json,
    ]
    edge_case_timestamps = [
        "2025-02-30T00:00:00",
        "2025-03-09",
        "2025-03-09T01:00:00+00:00",
        "2025-03-09T01:00:00.1234567",
        "now",
    ]
    for name in ("combined_monitoring_report_.json", "drift_report_.json"):
        files += [
            ("history/broken", name, text)
            for text in corrupt_texts
            + [json.dumps({"timestamp": ts}) for ts in edge_case_timestamps]
        ]
        files.append(
            (f"history/only {name[0]}", name, '{"timestamp": "2025-03-01T00:00:00"}')
        )
        files.append(("history/backups", f"{name}.bak", valid_json))
    return [
        (n, folder, name, START_TIME - timedelta(hours=n % 11), text)
        for n, (folder, name, text) in enumerate(files)
    ]


def _generate_alert_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for n in range(160):
        tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -480])))
        lag_intervals = rng.choice([0, 0, 0, 0, 7, 200])
        emitted_at = START_TIME + timedelta(
            minutes=15 * (n - lag_intervals), microseconds=rng.choice([0, 0, -1])
        )
        summary = {"high_severity": 1, "high_severity_features": ["z", "a"]}
        default_payload = {"status": "CRITICAL", "batch_id": "b", "summary": summary}
        event = {
            "alert_id": f"A{rng.randrange(60, 150)}",
            "level": "CRITICAL",
            "emitted_at": emitted_at.astimezone(tz).isoformat(),
            "payload": rng.choice(
                [default_payload] * 6 + [None, {"summary": {"medium_severity": 2}}]
            ),
        }
        lines.append(
            json.dumps(
                event
                | rng.choice([{}, {"suppressed": True, "suppression_reason": "r"}])
            )
        )
    first_event = json.loads(lines[0])
    edge_cases = [
        {"alert_id": None},
        {"level": None},
        {"emitted_at": "2025-06-01T00:00:00"},
        {"emitted_at": "soon"},
    ]
    lines[50:50] = [
        None,
        "",
        lines[0][:-1],
        lines[0] * 2,
        lines[1],
        *(json.dumps(first_event | overrides) for overrides in edge_cases),
    ]
    return [(2 * n, line) for n, line in enumerate(lines)]


def _generate_alert_state() -> list[tuple]:
    last_sent_by_key = {
        "CRITICAL|CRITICAL|1|0": "2030-01-01T00:00:00+00:00",
        "CRITICAL|UNKNOWN|0|0": "never",
        "WARNING|WARNING|0|1": "2025-06-01T02:10:00+05:30",
        "CRITICAL|CRITICAL|4|0": "2025-06-01T01:00:00",
        "unused": None,
    }
    return [
        (hashlib.sha1(key.encode()).hexdigest(), last_sent)
        for key, last_sent in last_sent_by_key.items()
    ]


def _generate_model_nodes(rng: random.Random) -> list[tuple]:
    thresholds = {"tenure": 12.0, "monthly_charges": 70.35, "total_charges": 1500.0}
    nodes = [(100, 1, None, -0.25)]
    for tree_id, root_feature in enumerate(MODEL_INPUTS):
        split_features = {1: root_feature, 3: rng.choice(MODEL_INPUTS)}
        nodes += [
            (tree_id, node_id, feature, thresholds.get(feature, 0.5))
            for node_id, feature in split_features.items()
        ]
        nodes += [
            (tree_id, node_id, None, rng.uniform(-0.5, 0.5)) for node_id in (2, 6, 7)
        ]
    return rng.sample(nodes, len(nodes))


def generate_tables() -> dict[str, list]:
    rng = random.Random(7)
    values = [None, NAN, INF, *range(40)]

    def make_event(n: int) -> tuple:
        day = n % 12
        event_types = {8: [None], 9: ["view", "new", None], 10: ["view"]}.get(
            day, ["view", "click", "buy", None]
        )
        event_time = None if n == 0 else datetime(2024, 1, 1 + day, 23, 30)
        return (
            n,
            event_time,
            rng.choice(event_types),
            None if day == 8 else 500.0 if day == 9 else rng.choice(values),
        )

    def make_line_item(n: int) -> tuple:
        shipped_in_1998 = n % 2
        ship_date = (
            None
            if n == 0
            else datetime(1998, 1, 1) - timedelta(microseconds=1 - shipped_in_1998)
        )
        return_flag = rng.choice(
            ["A", "X", None] if shipped_in_1998 else ["A", "R", None]
        )
        discount, status = (None, "O") if shipped_in_1998 else (0.1, None)
        return (
            n,
            rng.choice(values),
            5.0,
            discount,
            n * (1 + shipped_in_1998),
            return_flag,
            status,
            ship_date,
        )

    return {
        "subscribers": _generate_subscribers(rng),
        "batch_rows": _generate_batch_rows(rng),
        "batch_files": _generate_batch_files(),
        "csv_uploads": _generate_csv_uploads(rng),
        "score_requests": _generate_score_requests(rng),
        "score_log": _generate_score_log(rng),
        "report_files": _generate_report_files(rng),
        "alert_lines": _generate_alert_lines(rng),
        "alert_state": _generate_alert_state(),
        "profile_numeric": [
            ("total_charges", 2500.0, 1900.0, 0.0, 8400.0, 900.0, 2000.0, 3700.0),
            ("senior_citizen", 0.2, 0.41, 0.0, 1.0, 0.0, 0.0, 0.0),
            ("tenure", 36.0, 21.0, 0.0, 72.0, 18.0, 36.0, 54.0),
            ("monthly_charges", 70.35, 0.0, 70.35, 70.35, 70.35, 70.35, 70.35),
        ],
        "profile_categories": [
            (name, level, round(1000 * share), share)
            for name, shares in CATEGORY_SHARES.items()
            for level, share in shares.items()
        ],
        "model_nodes": _generate_model_nodes(rng),
        "events": [make_event(n) for n in range(360)],
        "lineitem": [make_line_item(n) for n in range(120)],
    }

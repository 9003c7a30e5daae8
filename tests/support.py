"""Shared test helpers for data directories, DuckDB reference queries and table comparison."""

from __future__ import annotations

import contextlib
import io
import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.specification import load_sql


def get_data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the data directory."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def new_session_with_conf(
    spark: SparkSession, overrides: dict[str, Any]
) -> SparkSession:
    """Create a session that inherits the `spark.tidemark.*` settings from `spark` and applies `overrides`."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith("spark.tidemark.")
    }
    for key, value in (inherited_conf | overrides).items():
        session.conf.set(key, str(value))
    return session


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the reference SQL for a query, or one of its building blocks, on a data directory using DuckDB."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql(name)).to_arrow_table()


def read_json_lines(table_dir: str) -> list[dict]:
    """Read the records of a JSON Lines output table without Spark."""
    part_files = sorted(Path(table_dir).rglob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text(encoding="utf-8").split("\n")
        if line
    ]


def list_data_files(directory: str) -> set[tuple[Path, int]]:
    """Return the path and modification time of every data file under a directory."""
    return {(path, path.stat().st_mtime_ns) for path in Path(directory).rglob("part-*")}


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def alike(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(alike, one, other))
    return one == other


def diff_tables(actual: pa.Table, expected: pa.Table) -> list:
    """Return the differences between two tables, ignoring row order and floating-point rounding error."""
    if actual.column_names != expected.column_names or len(actual) != len(expected):
        return [(table.column_names, len(table)) for table in (actual, expected)]
    sort_columns = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[c] is None, row[c]) for c in sort_columns],
        )

    mismatches = []
    for one, other in zip(sort_rows(actual), sort_rows(expected)):
        if column_diffs := {
            c: (one[c], other[c]) for c in one if not alike(one[c], other[c])
        }:
            mismatches.append(([one[c] for c in sort_columns[:3]], column_diffs))
    return mismatches


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    mismatches = diff_tables(actual.toArrow(), expected)
    assert not mismatches, mismatches[:5]


@contextlib.contextmanager
def track_spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
    assert job_ids

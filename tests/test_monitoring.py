"""Tests for monitoring job outputs and their idempotency across reruns and restarts."""

from __future__ import annotations

import json
import os
import time
from pathlib import Path

import pyarrow.compute as pc
import pytest
from tests.support import read_json_lines
from tidemark.jobs import uploads
from tidemark.operators.detector import category_changes
from tidemark.operators.webhooks import http_post
from tidemark.sources.tables import table_path


def get_input_paths(data_dir: str) -> dict[str, str]:
    rows_path, files_path = (
        table_path(data_dir, name) for name in ("batch_rows", "batch_files")
    )
    return {"data": rows_path, "batch_files": files_path, "profile": data_dir}


def stored(output_dir: str) -> dict[str, list[str]]:
    tables = ("drift_reports", "combined_reports", "alert_log")
    return {
        name: sorted(map(json.dumps, read_json_lines(f"{output_dir}/{name}")))
        for name in tables
    }


def test_webhooks_reject_non_http_urls():
    with pytest.raises(ValueError, match="http"):
        http_post("file:///etc/hostname", b"", {}, 1)


def test_skips_processed_uploads_and_reprocesses_modified_ones(
    spark, odd_dir, tmp_path, out
):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "short.csv").write_text("tenure\n5\n")
    (upload_dir / "ragged.csv").write_text("tenure\n5\n6,7\n")
    uploads.monitor_uploads(spark, str(upload_dir), odd_dir, out)
    (upload_dir / "short.csv").write_text("tenure\n5\n6\n")
    os.utime(upload_dir / "short.csv", (0, time.time() + 60))
    (upload_dir / "later.csv").write_text("gender\nMale\nMale\nMale\n")
    results_df = uploads.monitor_uploads(spark, str(upload_dir), odd_dir, out)
    assert {
        row.file_name: (row.overall_status, row.samples, row.error)
        for row in results_df.collect()
    } == {
        "short.csv": ("CRITICAL", 2, None),
        "later.csv": ("CRITICAL", 3, None),
        "ragged.csv": ("FAILED", None, "record 2 has 2 fields under a header of 1"),
    }
    assert [len(documents) for documents in stored(out).values()] == [3, 3, 3]
    assert spark.read.parquet(f"{out}/finished_uploads").count() == 4

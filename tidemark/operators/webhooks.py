"""Post alerts to webhooks from the executors."""

import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tidemark.functions import sql
from tidemark.operators.monitoring import DEFAULT_OPTIONS, AlertOptions
from tidemark.runtime import materialize, spread

MAX_CONCURRENT_REQUESTS = 64

# Takes URL, body, headers and a timeout in seconds, and returns the HTTP status.
Transport = Callable[[str, bytes, Mapping[str, str], float], int]


def http_post(url: str, body: bytes, headers: Mapping[str, str], timeout: float) -> int:
    """Send a POST request (the default transport). URLs come from data, so only HTTP and HTTPS are allowed."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("a webhook needs an http or https URL")
    with urllib.request.urlopen(
        urllib.request.Request(url, body, dict(headers)), timeout=timeout
    ) as response:
        return response.status


def post_alerts(
    alerts: DataFrame,
    options: AlertOptions = DEFAULT_OPTIONS,
    headers: Mapping[str, str] | None = None,
    transport: Transport = http_post,
) -> DataFrame:
    """Eagerly post each row's ``body`` to its ``webhook_url``, and return the rows with their delivery status.

    Failed requests in a batch are retried together, sharing one linear backoff delay per attempt. The
    result is materialized, so reading it sends no requests. A retried task resends its rows; receivers
    can deduplicate on the ``Idempotency-Key`` header, which is the ``alert_id``.
    """
    timeout = options.webhook_timeout_seconds
    backoff_seconds = options.webhook_pause_seconds
    max_attempts = 1 + max(options.webhook_retries, 0)
    base_headers = {"Content-Type": "application/json", **(headers or {})}

    def try_post(alert: dict) -> str | None:
        request_headers = {**base_headers, "Idempotency-Key": alert["alert_id"]}
        try:
            status = transport(
                alert["webhook_url"], alert["body"].encode(), request_headers, timeout
            )
        except (OSError, HTTPException, ValueError) as exc:
            return f"{type(exc).__name__}: {exc}"
        return None if status // 100 == 2 else f"HTTP status {status}"

    def deliver_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            for batch in batches:
                pending = rows = batch.to_pylist()
                for attempt in range(1, max_attempts + 1):
                    time.sleep(backoff_seconds * (attempt - 1) if pending else 0)
                    for alert, error in zip(pending, pool.map(try_post, pending)):
                        alert.update(attempts=attempt, error=error)
                    pending = [alert for alert in pending if alert["error"]]
                attempts = pa.array([alert["attempts"] for alert in rows], pa.int32())
                errors = pa.array([alert["error"] for alert in rows], pa.string())
                yield batch.append_column("webhook_attempts", attempts).append_column(
                    "webhook_error", errors
                )

    status_schema = StructType.fromDDL("webhook_attempts int, webhook_error string")
    posted = spread(alerts, "alert_id").mapInArrow(
        deliver_batches, StructType([*alerts.schema, *status_schema])
    )
    return materialize(
        posted.drop("body").withColumn("webhook_sent", col("webhook_error").isNull())
    )


def replay_posts(
    alerts: DataFrame, responses: DataFrame, options: AlertOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Simulate :func:`post_alerts` using the responses recorded in ``webhook_replies``.

    If an attempt has several responses, the first is used; if it has none, it is a connection failure.
    A response whose latency reaches the timeout counts as timed out, regardless of its status.
    """
    max_attempts = 1 + max(options.webhook_retries, 0)
    error_sql = f"""CASE
        WHEN reply.status_code IS NULL THEN 'no connection'
        WHEN reply.latency_ms >= {1000 * options.webhook_timeout_seconds} THEN 'timed out'
        WHEN reply.status_code NOT BETWEEN 200 AND 299
            THEN concat_ws(': ', 'HTTP status ' || reply.status_code, nullif(reply.reason, '')) END"""
    outcomes = (
        responses.filter(col("attempt_no").between(1, max_attempts))
        .groupBy("batch_id", "attempt_no")
        .agg(expr("min_by(struct(status_code, reason, latency_ms), reply_id) AS reply"))
        .withColumn("error", expr(error_sql))
        .groupBy(col("batch_id").alias("source_batch_id"))
        .agg(
            *sql.to_aliased_columns(
                first_success="min(if(error IS NULL, attempt_no, NULL))",
                last_error=f"max(if(attempt_no = {max_attempts}, error, NULL))",
            )
        )
    )
    status_columns = sql.columns(
        webhook_attempts=f"coalesce(first_success, {max_attempts})",
        webhook_error="if(first_success IS NULL, coalesce(last_error, 'no connection'), NULL)",
        webhook_sent="first_success IS NOT NULL",
    )
    with_status = alerts.join(outcomes, "source_batch_id", "left").withColumns(
        status_columns
    )
    return with_status.select(*alerts.drop("body").columns, *status_columns)

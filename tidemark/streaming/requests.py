"""Score single-customer requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.risk import RISK_BANDS
from tidemark.functions.times import utc_date
from tidemark.jobs.scoring import write_responses
from tidemark.operators.requests import score_requests
from tidemark.operators.scoring import RISK_COUNTS
from tidemark.runtime import materialize, run_concurrently
from tidemark.sources.models import load_any_model
from tidemark.sources.sinks import read_result, write_result
from tidemark.sources.tables import stream_parquet
from tidemark.streaming.runner import CATCH_UP, Pace, start

_COUNTER_COLUMNS = ("n_requests", "n_rejected", *RISK_COUNTS)
_DAILY_COUNTS_SCHEMA = f"event_day date, {', '.join(f'{name} bigint' for name in _COUNTER_COLUMNS)}, sum_p double"


def read_daily_risk(spark: SparkSession, output: str) -> DataFrame:
    """Return request counts per UTC day and risk band, aggregated across all micro-batches so far."""
    mean_probability = try_divide(
        F.sum("sum_p"), F.sum("n_requests") - F.sum("n_rejected")
    )
    return (
        read_result(spark, output, "daily_counts", _DAILY_COUNTS_SCHEMA)
        .groupBy("event_day")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS),
            mean_probability.alias("mean_p"),
        )
    )


def start_scoring_stream(
    spark: SparkSession, requests: str, model: str, output: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Score requests and write responses and daily counts. Retries are deduplicated however late they arrive."""
    loaded_model = load_any_model(spark, model)
    risk_band = RISK_BANDS.exceeded_by("probability")

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        responses_df = materialize(score_requests(micro_batch_df, loaded_model))
        partition = f"delivery={micro_batch_id}"
        counts_df = responses_df.groupBy(
            utc_date("requested_at").alias("event_day")
        ).agg(
            count("*").alias("n_requests"),
            count_if(col("status") == "REJECTED").alias("n_rejected"),
            *(
                count_if(risk_band == level).alias(name)
                for name, level in RISK_COUNTS.items()
            ),
            F.sum("probability").alias("sum_p"),
        )
        run_concurrently(
            spark,
            lambda: write_responses(responses_df, output, partition),
            lambda: write_result(counts_df, output, f"daily_counts/{partition}"),
        )

    requests_df = stream_parquet(
        spark, requests, "score_requests", pace.files_per_trigger
    )
    return start(
        requests_df.dropDuplicates(["request_id"]), process_micro_batch, output, pace
    )

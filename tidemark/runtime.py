"""Spark session configuration, the checkpoint directory, and execution helpers used by operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tidemark.errors import TidemarkError, TooLargeError


@dataclass(frozen=True)
class IntSetting:
    """An integer setting read from the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split into chunks or salted.
ROWS_PER_CHUNK = IntSetting("spark.tidemark.rowsPerPiece", 100_000)
# Broadcast threshold: tables whose measured size exceeds this are shuffled instead.
BROADCAST_BYTES = IntSetting("spark.tidemark.broadcastBytes", 64 * 2**20)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Streaming state is never evicted and would outgrow the heap, so store it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The workload is many short jobs with wide plans, so planning overhead matters.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set by ``spark.checkpoint.dir``.

    If none is configured, fall back to a temporary directory in local mode and raise on a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise TidemarkError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidemark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Call :func:`materialize`, then clean up the shuffle files without waiting for garbage collection."""
    checkpointed_df = materialize(rows)
    rdd = rows._jdf.queryExecution().toRdd()
    # Walk the lineage first, as Spark only cleans up dependencies that it has already resolved.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(True)
    return checkpointed_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Call :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, allowing for executors that haven't started yet."""
    sc = spark.sparkContext
    min_partitions = (
        0
        if sc.master.startswith("local")
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(sc.defaultParallelism, min_partitions)


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    Adaptive query execution sizes partitions by bytes and would run such a step in too few tasks.
    """
    return rows.repartition(parallelism(rows.sparkSession), *keys)


def repartition_if_few_files(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`spread` only if the scan has so few partitions that most cores would be idle."""
    is_underpartitioned = 2 * scan_df.rdd.getNumPartitions() < parallelism(
        scan_df.sparkSession
    )
    return spread(scan_df, *keys) if is_underpartitioned else scan_df


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``TooLargeError`` if it exceeds ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise TooLargeError(f"{description} has more than {max_rows:,} rows")
    return collected


def create_single_partition_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Rows that the application already holds, such as a model's nodes, as one partition."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, by default all at once, and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]

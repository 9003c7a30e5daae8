from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tests.support import new_session_with_conf
from tidemark.runtime import BROADCAST_BYTES, ROWS_PER_CHUNK, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. Uses a time zone with daylight saving time, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tidemark tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Session with broadcasting disabled and a chunk size so small that a few dozen rows make an oversized group."""
    return new_session_with_conf(
        spark, {ROWS_PER_CHUNK.key: 20, BROADCAST_BYTES.key: 0}
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_data.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_data.generate_tables()
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")

import os
from pathlib import Path

import pytest

from latebell.session import build_session
from latebell.workspace import MAX_BROADCAST_SETTING
from tests.odd_tables import write_empty_tables, write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST and a half-hour offset to expose any dependence on the session time zone.
    conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that mimics large-input query plans by disabling broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added to every table."""
    return write_tables_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_data(data_root, tmp_path_factory) -> str:
    return write_empty_tables(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))

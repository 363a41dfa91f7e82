"""Helpers for creating a Spark session and running a query in an isolated session."""

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The inputs are highly compressed text that is expensive to parse, so even small partitions justify a task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with defaults tuned for the jobs. These defaults do not affect results."""
    builder = SparkSession.builder.appName("latebell").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_session_conf(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a new session with the caller's config overridden by `conf`.

    The caller's session is not modified, so queries on other threads never see `conf`.
    """
    caller_session = df.sparkSession
    new_session = df.sparkSession.newSession()
    for key, value in (
        caller_session.conf.getAll.items() - new_session.conf.getAll.items()
    ):
        # Spark rejects changes to application-level settings, which both sessions already share.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in conf.items():
        new_session.conf.set(key, value)
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{new_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        caller_session.catalog.dropGlobalTempView(view_name)

"""Schemas and readers for the Parquet tables in a data folder. Each is a file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Stored timestamps have no time zone. Declaring them as TIMESTAMP reads them as UTC in any session.
SCHEMAS = {
    "incidents": (
        "incident_id BIGINT, school_year STRING, run_type STRING, bus_no STRING, route_no STRING, reason STRING, "
        "schools STRING, occurred_on STRING, created_on STRING, boro STRING, company STRING, "
        "how_long_delayed STRING, riders STRING, delivery_no INT"
    ),
    "incident_csv": "line_id BIGINT, file_name STRING, line_no BIGINT, delivery_no INT, line_text STRING",
    "delay_lines": "line_id BIGINT, delivery_no INT, received_at TIMESTAMP, line_text STRING",
    "reason_lines": "line_id BIGINT, delivery_no INT, received_at TIMESTAMP, line_text STRING",
    "report_lines": "line_id BIGINT, comparison_id BIGINT, report_side STRING, line_text STRING",
    "metric_logs": "log_id BIGINT, log_name STRING, log_text STRING",
    "metric_samples": "sample_id BIGINT, log_name STRING, metric_id STRING, polled_at TIMESTAMP, metric_value DOUBLE",
    "report_settings": (
        "profile_name STRING, win_hours STRING, win_days STRING, am_start STRING, am_end STRING, "
        "pm_start STRING, pm_end STRING, top_n STRING, csv_sep STRING"
    ),
}


def stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Return a stream reader that accepts files of any age.

    By default Spark silently skips files over a week older than the newest, such as copies with a preserved mtime.
    """
    return spark.readStream.option("maxFileAge", "36500d").options(**options)


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data at any path with the schema of `table`."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def stream_with_schema(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Stream Parquet files as they arrive at `path`, with the schema of `table`."""
    return stream_reader(spark, **options).schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_with_schema(spark, f"{data_dir}/{table}.parquet", table)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, **options: str
) -> DataFrame:
    """Read a table as a stream without copying it."""
    # The file source rejects a direct path to a single file but accepts a glob that matches it.
    return stream_with_schema(
        spark, f"{data_dir}/{{{table}}}.parquet", table, **options
    )

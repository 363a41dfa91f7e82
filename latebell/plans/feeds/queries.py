"""Queries on the delay feed and the reason feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebell.functions.times import band_names, window_start
from latebell.jobs.feeds import export_in_time_order
from latebell.jobs.incidents import export_delay_feed, export_reason_feed
from latebell.operators.cleaning import parse_valid_records
from latebell.operators.feeds import decode_delay_lines, decode_reason_lines
from latebell.operators.lateness import lateness_profile
from latebell.settings import DAILY, SCHOOL_BANDS
from latebell.sources.tables import read_table
from latebell.workspace import new_folder


def _read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_records(read_table(spark, data_dir, "incident_csv"))


def delay_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delay events from the export files as the input feed for the average delay report."""
    feed = export_delay_feed(
        _read_export_records(spark, data_dir), new_folder(spark, "delay-feed")
    )
    return feed.select("line_id", "event_millis", "boro", "delay_minutes")


def reason_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reason events from the export files as the input feed for the ranking report."""
    feed = export_reason_feed(
        _read_export_records(spark, data_dir), new_folder(spark, "reason-feed")
    )
    return feed.select("line_id", "event_millis", "reason", "feed_line")


def delay_line_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delay feed line into a typed event, flagging malformed lines."""
    decoded = decode_delay_lines(read_table(spark, data_dir, "delay_lines"))
    return decoded.select("line_id", "valid", "event_time", "boro", "delay_minutes")


def reason_line_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each reason feed line into a typed event with its day and time band, flagging malformed lines."""
    return decode_reason_lines(read_table(spark, data_dir, "reason_lines")).select(
        "line_id",
        "valid",
        "event_time",
        window_start("event_time", DAILY).alias("event_day"),
        "reason",
        F.coalesce(*band_names("event_time", SCHOOL_BANDS)).alias("band"),
    )


def feeds_time_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both feeds sorted by event time, with each event's position in event-time order and arrival order."""
    output_dir = new_folder(spark, "ordered-feeds")
    delays, reasons = (
        export_in_time_order(
            read_table(spark, data_dir, f"{feed}_lines"), feed, f"{output_dir}/{feed}"
        )
        for feed in ("delay", "reason")
    )
    return delays.unionByName(reasons)


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order events in both feeds and the late data each window size drops with zero allowed lateness."""
    return lateness_profile(
        read_table(spark, data_dir, "delay_lines"),
        read_table(spark, data_dir, "reason_lines"),
    )

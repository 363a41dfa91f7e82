"""Queries for delay statistics by borough."""

from pyspark.sql import DataFrame, SparkSession

from latebell.functions.times import window_start
from latebell.jobs.amendments import AmendedAverages
from latebell.jobs.reports import (
    publish_average_check,
    publish_average_profiles,
    publish_average_report,
)
from latebell.operators import delay_statistics
from latebell.operators.cleaning import incident_events, parse_valid_records
from latebell.operators.clipping import sigma_clipped_means
from latebell.operators.feeds import delay_events
from latebell.operators.reports import explode_average_report
from latebell.operators.scorecard import compute_company_scores
from latebell.operators.sketches import estimate_delay_quantiles
from latebell.settings import CHECKING_ORIGIN, THIRTY_DAYS, Grid, ReportSettings
from latebell.sources.sinks import write_table
from latebell.sources.tables import read_table
from latebell.workspace import new_folder


def _read_incident_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_events(
        read_table(spark, data_dir, "incidents"), "boro", "delay_minutes"
    )


def _read_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_events(read_table(spark, data_dir, "delay_lines"))


def boro_delay_report_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 30-day average delay report directly from the raw export files."""
    events = incident_events(
        parse_valid_records(read_table(spark, data_dir, "incident_csv")),
        "boro",
        "delay_minutes",
    )
    report = publish_average_report(
        events, new_folder(spark, "average-report"), ReportSettings(THIRTY_DAYS)
    )
    return explode_average_report(report).drop("events")


def boro_delay_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 30-day averages under the checking rules: windows have a fixed origin and blank delays count as zero."""
    output_dir = new_folder(spark, "average-check")
    settings = ReportSettings(Grid.of_days(30, CHECKING_ORIGIN))
    raw_incidents = read_table(spark, data_dir, "incidents")
    report = publish_average_check(
        raw_incidents, f"{output_dir}/report", f"{output_dir}/rejected", settings
    )
    return explode_average_report(report).drop("pair_no")


def boro_delay_report_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average delay report from the delay feed for each valid settings profile."""
    profiles = read_table(spark, data_dir, "report_settings")
    reports = publish_average_profiles(
        _read_feed_delays(spark, data_dir),
        profiles,
        new_folder(spark, "average-profiles"),
    )
    return explode_average_report(reports).drop("pair_no", "events")


def boro_delay_all_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mutually consistent daily, weekly and 30-day borough averages to a single table."""
    averages = delay_statistics.averages_by_window_size(
        _read_incident_delays(spark, data_dir)
    )
    return write_table(averages, new_folder(spark, "boro-averages"))


def boro_delay_first_day_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute borough averages in weekly windows anchored to the feed's first day, with one record per week."""
    return delay_statistics.averages_from_first_day(_read_feed_delays(spark, data_dir))


def extreme_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays longer than five hours and their impact on the borough's 30-day average."""
    return delay_statistics.extreme_delays(_read_incident_delays(spark, data_dir))


def delay_report_vs_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily borough averages under the strict feed rules and the checking rules."""
    return delay_statistics.compare_feed_and_checking_rules(
        read_table(spark, data_dir, "incidents")
    )


def boro_delay_amended_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a table of daily borough averages with each delivery's new and amended incidents."""
    table = AmendedAverages(spark, new_folder(spark, "amended-averages"))
    table.refresh(read_table(spark, data_dir, "incidents"))
    return table.read()


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company per 30-day window on reporting lag and on delays versus peers by borough and reason."""
    return compute_company_scores(
        incident_events(read_table(spark, data_dir, "incidents"))
    )


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delay per borough and 30-day window."""
    return estimate_delay_quantiles(_read_feed_delays(spark, data_dir))


def boro_delay_clipped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day borough averages before and after sigma clipping, which repeats until no outliers remain."""
    events = _read_incident_delays(spark, data_dir).withColumn(
        "window_start", window_start("event_time", THIRTY_DAYS)
    )
    means = sigma_clipped_means(events, ["window_start", "boro"], "delay_minutes")
    return means.withColumnsRenamed(
        {"mean": "avg_delay", "clipped_mean": "clipped_avg"}
    )

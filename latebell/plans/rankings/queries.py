"""Queries that rank reasons and routes."""

from pyspark.sql import DataFrame, SparkSession

from latebell.jobs.reports import (
    publish_ranking_check,
    publish_ranking_profiles,
    publish_ranking_report,
)
from latebell.operators import rank_analysis
from latebell.operators.cleaning import incident_events, parse_valid_records
from latebell.operators.feeds import reason_events
from latebell.operators.sketches import find_frequent_combinations
from latebell.settings import CHECKING_ORIGIN, THIRTY_DAYS, WEEKLY, Grid, ReportSettings
from latebell.sources.sinks import write_table
from latebell.sources.tables import read_table
from latebell.workspace import new_folder


def _read_incident_events(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    return incident_events(read_table(spark, data_dir, "incidents"), *required_columns)


def _read_feed_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reason_events(read_table(spark, data_dir, "reason_lines"))


def reason_rank_report_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly ranking report directly from the raw export files."""
    events = incident_events(
        parse_valid_records(read_table(spark, data_dir, "incident_csv")), "reason"
    )
    return publish_ranking_report(
        events, new_folder(spark, "ranking-report"), ReportSettings(WEEKLY)
    ).drop("entries")


def reason_rank_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly rankings in the check report format, with a count of events outside all bands."""
    output_dir = new_folder(spark, "ranking-check")
    settings = ReportSettings(Grid.of_days(7, CHECKING_ORIGIN))
    raw_incidents = read_table(spark, data_dir, "incidents")
    report = publish_ranking_check(
        raw_incidents, f"{output_dir}/report", f"{output_dir}/rejected", settings
    )
    return report.select("window_start", "discarded", "report_line")


def reason_rank_report_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a ranking report from the reason feed for each valid settings profile."""
    profiles = read_table(spark, data_dir, "report_settings")
    reports = publish_ranking_profiles(
        _read_feed_reasons(spark, data_dir),
        profiles,
        new_folder(spark, "ranking-profiles"),
    )
    return reports.select("profile_name", "window_start", "report_line")


def top_reasons_all_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top three reasons per band for daily, weekly and 30-day windows to a single table."""
    ranked = rank_analysis.top_reasons_by_window_size(
        _read_incident_events(spark, data_dir, "reason")
    )
    return write_table(ranked, new_folder(spark, "top-reasons"))


def band_rankings_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three morning and afternoon reasons as typed arrays, along with their intersection."""
    return rank_analysis.pivot_rankings_by_band(_read_feed_reasons(spark, data_dir))


def top_routes_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three routes by incident count per week, borough and band."""
    return rank_analysis.top_routes(
        _read_incident_events(spark, data_dir, "boro", "route_no"),
        ReportSettings(WEEKLY),
    )


def top_reasons_by_lost_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reasons by total delay minutes per borough and 30-day window."""
    events = _read_incident_events(spark, data_dir, "boro", "reason", "delay_minutes")
    return rank_analysis.top_reasons_by_total_delay(events, THIRTY_DAYS)


def rank_cut_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reasons tied for third place in a daily ranking, where the report line depends on the tie-break."""
    return rank_analysis.find_cutoff_ties(_read_feed_reasons(spark, data_dir))


def rank_movement_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reasons that entered, left, rose or fell in each band's top three, week over week."""
    return rank_analysis.compute_rank_changes(
        _read_feed_reasons(spark, data_dir), ReportSettings(WEEKLY)
    )


def leading_reason_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks during which the same reason ranks first, per borough and band."""
    return rank_analysis.find_top_reason_streaks(
        _read_incident_events(spark, data_dir, "boro", "reason")
    )


def frequent_route_reasons_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the (route, reason) pairs that account for at least one in 500 incidents."""
    return find_frequent_combinations(
        _read_incident_events(spark, data_dir, "route_no", "reason"),
        ["route_no", "reason"],
    )

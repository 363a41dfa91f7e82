"""Queries that run a streaming job over a stored table and return its output.

Deliveries are replayed one at a time for jobs whose results depend on arrival order. All other
jobs stream directly from the table.
"""

from pyspark.sql import DataFrame, SparkSession

from latebell.operators.cleaning import RECORD_FIELDS
from latebell.operators.reports import explode_average_report
from latebell.sources.tables import read_table, stream_table
from latebell.streaming.combined import JoinedFeeds, RevisedReports
from latebell.streaming.delays import (
    GracePeriodAverages,
    PeakHours,
    RunningAverages,
    SlidingAverages,
)
from latebell.streaming.incidents import (
    ExportIngest,
    IncidentDeduplicator,
    RouteDisruptions,
)
from latebell.streaming.metrics import ChangePointStream
from latebell.streaming.replay import assign_deliveries_by_range, replay_deliveries
from latebell.streaming.reports import (
    AverageReportStream,
    LiveReports,
    RankingReportStream,
)
from latebell.workspace import new_folder

_BYTES_PER_BATCH = 512 * 2**30
_SAMPLES_PER_BATCH = 10**10


def _stream_in_bounded_batches(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Stream a table in size-limited micro-batches so that a long backfill commits incrementally."""
    return stream_table(
        spark, data_dir, table, maxBytesPerTrigger=str(_BYTES_PER_BATCH)
    )


def _read_archived_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).select("delivery_no", "line_text")


def _run_ranking_stream(spark: SparkSession, data_dir: str) -> RankingReportStream:
    report = RankingReportStream(spark, new_folder(spark, "ranking-stream"))
    replay_deliveries(
        _read_archived_feed(spark, data_dir, "reason_lines"),
        new_folder(spark, "replay"),
        report.job,
    )
    return report


def boro_delay_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed daily average report, excluding events that arrived after their window closed."""
    report = AverageReportStream(spark, new_folder(spark, "average-stream"))
    replay_deliveries(
        _read_archived_feed(spark, data_dir, "delay_lines"),
        new_folder(spark, "replay"),
        report.job,
    )
    return explode_average_report(report.read()).drop("events")


def reason_rank_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed daily ranking report, excluding events that arrived after their window closed."""
    return _run_ranking_stream(spark, data_dir).read()


def reason_report_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the streamed ranking lines invalidated by late events, returning the original and corrected lines."""
    return _run_ranking_stream(spark, data_dir).repair(
        read_table(spark, data_dir, "reason_lines")
    )


def live_feed_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both live reports on a processing-time trigger until they catch up, then return the published lines."""
    reports = LiveReports(spark, new_folder(spark, "live-reports"))
    feeds = (
        stream_table(spark, data_dir, table)
        for table in ("delay_lines", "reason_lines")
    )
    queries = reports.start(*feeds, every="250 milliseconds")
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return reports.read()


def boro_delay_grace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily borough averages with a one-week grace period, and a count of events that arrived after it."""
    averages = GracePeriodAverages(spark, new_folder(spark, "graceful-averages"))
    replay_deliveries(
        _read_archived_feed(spark, data_dir, "delay_lines"),
        new_folder(spark, "replay"),
        averages.job,
    )
    return averages.read()


def boro_delay_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily borough averages into a table, accepting arbitrarily late events."""
    averages = RunningAverages(spark, new_folder(spark, "running-averages"))
    averages.job(_stream_in_bounded_batches(spark, data_dir, "delay_lines")).catch_up()
    return averages.read()


def boro_delay_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's average and maximum delay over seven-day sliding windows starting every midnight."""
    averages = SlidingAverages(spark, new_folder(spark, "sliding-averages"))
    averages.job(_stream_in_bounded_batches(spark, data_dir, "delay_lines")).catch_up()
    return averages.read()


def boro_peak_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest hour and the highest hourly average delay per borough and day."""
    peaks = PeakHours(spark, new_folder(spark, "peak-hours"))
    peaks.job(_stream_in_bounded_batches(spark, data_dir, "delay_lines")).finish()
    return peaks.read()


def feeds_hourly_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the delay and reason feeds to return each hour's average delay and top reason."""
    joined = JoinedFeeds(spark, new_folder(spark, "joined-feeds"))
    joined.job(
        _stream_in_bounded_batches(spark, data_dir, "delay_lines"),
        _stream_in_bounded_batches(spark, data_dir, "reason_lines"),
    ).catch_up()
    return joined.read()


def both_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both daily reports from a single stream of raw incidents and return their entries."""
    reports = RevisedReports(spark, new_folder(spark, "revised-reports"))
    reports.job(_stream_in_bounded_batches(spark, data_dir, "incidents")).catch_up()
    return reports.read()


def incident_csv_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion stream and return the stored and quarantined record counts per export file."""
    ingest = ExportIngest(spark, new_folder(spark, "ingest"))
    ingest.job(_stream_in_bounded_batches(spark, data_dir, "incident_csv")).catch_up()
    return ingest.read()


def incident_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incident records, returning each with the delivery in which it was first seen."""
    deduplicator = IncidentDeduplicator(spark, new_folder(spark, "first-sightings"))
    archive = read_table(spark, data_dir, "incidents").select(
        "delivery_no", *RECORD_FIELDS
    )
    replay_deliveries(archive, new_folder(spark, "replay"), deduplicator.job)
    return deduplicator.read()


def route_disruption_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incidents by route with a maximum gap of 30 minutes, keeping sessions of two or more incidents."""
    disruptions = RouteDisruptions(spark, new_folder(spark, "disruptions"))
    disruptions.job(_stream_in_bounded_batches(spark, data_dir, "incidents")).catch_up()
    return disruptions.read()


def metric_change_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled samples that start a series or change its value."""
    change_points = ChangePointStream(spark, new_folder(spark, "change-points"))
    archive = assign_deliveries_by_range(
        read_table(spark, data_dir, "metric_samples"), "sample_id", _SAMPLES_PER_BATCH
    )
    replay_deliveries(archive, new_folder(spark, "replay"), change_points.job)
    return change_points.read()

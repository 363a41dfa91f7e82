"""Queries on throughput logs and polled samples."""

from pyspark.sql import DataFrame, SparkSession

from latebell.jobs.metrics import export_curves, export_series
from latebell.operators import log_parsing, series, throughput
from latebell.operators.level_shifts import detect_level_segments
from latebell.sources.tables import read_table
from latebell.workspace import new_folder


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.usable_samples(read_table(spark, data_dir, "metric_samples"))


def metric_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the throughput logs into one row per sample, skipping corrupt polls."""
    return log_parsing.parse_log_samples(
        read_table(spark, data_dir, "metric_logs")
    ).drop("parallelism", "value_field")


def metric_log_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each logged metric's change points as JSON, padding each curve to at least one minute."""
    return export_curves(
        read_table(spark, data_dir, "metric_logs"), new_folder(spark, "curves")
    )


def metric_log_field_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and last reading of each logged metric, for both plain and aggregated values."""
    return log_parsing.compute_field_means(read_table(spark, data_dir, "metric_logs"))


def metric_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues per log: corrupt and empty polls, polling gaps, clock jumps and truncation."""
    return log_parsing.summarize_log_health(read_table(spark, data_dir, "metric_logs"))


def throughput_by_parallelism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each stage's steady-state rate per subtask scales with parallelism."""
    return throughput.compute_scaling_efficiency(
        log_parsing.parse_log_samples(read_table(spark, data_dir, "metric_logs"))
    )


def vertex_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vertex with its name, monitoring duration, and input and output record totals."""
    return throughput.summarize_runs(read_table(spark, data_dir, "metric_logs"))


def metric_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each series as a single JSON record containing all of its points."""
    return export_series(
        read_table(spark, data_dir, "metric_samples"), new_folder(spark, "series")
    )


def metric_series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' arithmetic and time-weighted means, which differ when polling is irregular."""
    return series.compute_series_means(_read_samples(spark, data_dir))


def metric_warmup_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each series' warm-up zeros and measure elapsed time from its first non-zero sample."""
    return series.trim_warmup(
        _read_samples(spark, data_dir), series.SAMPLE_SERIES
    ).drop("polled_at")


def metric_curves_common_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change point curves padded to a common duration per vertex so that they can be overlaid."""
    return throughput.curves_to_common_horizon(_read_samples(spark, data_dir))


def vertex_throughput_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregularly polled subtask throughput to one-second intervals and sum it per vertex."""
    return throughput.compute_rates_per_second(_read_samples(spark, data_dir))


def vertex_in_out_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's output-to-input record ratio and the load skew across its subtasks."""
    return throughput.compute_in_out_ratios(_read_samples(spark, data_dir))


def metric_stall_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a running task's throughput dropped to zero, with their recovery times."""
    return series.stalls(_read_samples(spark, data_dir))


def metric_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at level shifts, ignoring jitter."""
    return detect_level_segments(_read_samples(spark, data_dir))

"""Queries that compare expected and actual report files."""

from pyspark.sql import DataFrame, SparkSession

from latebell.jobs.reconciliation import reconcile_reports, export_canonical_reports
from latebell.operators import reconcile
from latebell.operators.checking import cross_check
from latebell.operators.report_parsing import parse_report_pairs
from latebell.settings import DEFAULT_SETTINGS
from latebell.sources.tables import read_table
from latebell.workspace import new_folder

ROUNDING_TOLERANCE = 0.001


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.align_groups(read_table(spark, data_dir, "report_lines"))


def report_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write out all differences and return the error totals per comparison."""
    return reconcile_reports(
        read_table(spark, data_dir, "report_lines"), new_folder(spark, "reconciliation")
    )


def report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all malformed groups and all row, group, pair and value differences, ignoring rounding error."""
    return reconcile.build_findings(
        _groups(spark, data_dir), reconcile.exceeds_tolerance(ROUNDING_TOLERANCE)
    )


def report_pairs_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report files into one row per key-value pair, plus one per empty or malformed group."""
    return parse_report_pairs(read_table(spark, data_dir, "report_lines"))


def report_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row key as missing, extra or common, and count its occurrences on each side."""
    return reconcile.row_diff(
        reconcile.align_rows(read_table(spark, data_dir, "report_lines"))
    )


def report_group_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups that appear on only one side of a matched row."""
    return reconcile.group_diff(_groups(spark, data_dir))


def report_pair_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that appear on only one side of a matched group, flagging those a rank tie may explain."""
    return reconcile.pair_diff(_groups(spark, data_dir))


def report_value_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched pairs whose values differ by more than the rounding tolerance."""
    return reconcile.value_diff(
        _groups(spark, data_dir), reconcile.exceeds_tolerance(ROUNDING_TOLERANCE)
    )


def report_tie_aware_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair of rankings as identical, equivalent apart from tie-breaking, or different."""
    return reconcile.compare_rankings_with_ties(_groups(spark, data_dir))


def report_canonical_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every report row in canonical form so that reports can be compared as plain text."""
    return export_canonical_reports(
        read_table(spark, data_dir, "report_lines"),
        new_folder(spark, "canonical-reports"),
    )


def reports_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all differences between the formatted daily incident reports and their check reports."""
    return cross_check(
        read_table(spark, data_dir, "incidents"),
        DEFAULT_SETTINGS,
        reconcile.exceeds_tolerance(ROUNDING_TOLERANCE),
    )

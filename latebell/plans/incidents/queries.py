"""Queries on the incident export."""

from pyspark.sql import DataFrame, SparkSession

from latebell.jobs.amendments import CurrentIncidents
from latebell.jobs.incidents import (
    build_clean_table,
    scan_exports,
    export_rejected_records,
    validate_for_reports,
)
from latebell.operators import audits, sketches
from latebell.operators.cleaning import incident_events
from latebell.operators.linking import find_linked_groups
from latebell.settings import EXPORT_POSITIONS
from latebell.sources.tables import read_table
from latebell.workspace import new_folder


def incident_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six fields used downstream from each export record, flagging and quarantining malformed lines."""
    records = scan_exports(
        read_table(spark, data_dir, "incident_csv"),
        new_folder(spark, "malformed-lines"),
    )
    return records.select("line_id", "status", *EXPORT_POSITIONS)


def incident_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, typed incident table that all reports can share."""
    output_dir = new_folder(spark, "clean-incidents")
    return build_clean_table(
        read_table(spark, data_dir, "incidents"),
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
    )


def delay_text_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's raw delay text and the minutes parsed from it."""
    parsed_delays = audits.audit_parsed_delays(read_table(spark, data_dir, "incidents"))
    return parsed_delays.select("incident_id", "how_long_delayed", "delay_minutes")


def delay_estimated_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delays entered as an arrival time and compute the minutes from the event to that arrival."""
    return audits.estimated_arrivals(read_table(spark, data_dir, "incidents"))


def incident_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected by the delay report or the reason report, with the cause of each rejection."""
    return validate_for_reports(
        read_table(spark, data_dir, "incidents"),
        new_folder(spark, "validated-incidents"),
    )


def export_reject_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List export records the checking reports reject, by file and line, and whether their incident was accepted."""
    return export_rejected_records(
        read_table(spark, data_dir, "incident_csv"),
        new_folder(spark, "rejected-records"),
    )


def incident_quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reach each report and those dropped at each step, per delivery and company."""
    return audits.quality_funnel(read_table(spark, data_dir, "incidents"))


def delay_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delay text patterns to identify those that fail to parse or produce implausible values."""
    return audits.profile_text_patterns(read_table(spark, data_dir, "incidents"))


def label_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that cause the same borough or reason to be counted separately."""
    return audits.label_variants(read_table(spark, data_dir, "incidents"))


def incident_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into a stored table and return the latest record for each incident."""
    table = CurrentIncidents(spark, new_folder(spark, "current-incidents"))
    table.merge(read_table(spark, data_dir, "incidents"))
    return table.read()


def linked_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cascading and duplicate incidents, linked transitively by a shared bus or route within 30 minutes."""
    return find_linked_groups(incident_events(read_table(spark, data_dir, "incidents")))


def distinct_buses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buses with an incident per borough in daily, weekly and 30-day windows."""
    return sketches.estimate_distinct_buses(
        incident_events(read_table(spark, data_dir, "incidents"), "boro", "bus_no")
    )

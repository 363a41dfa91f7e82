"""Cleaning jobs that turn raw exports into tables and event feeds, quarantining invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.operators.cleaning import (
    ACCEPTED,
    CLEAN_COLUMNS,
    REPORTS,
    incident_events,
    rejects,
    report_outcomes,
    scan_records,
    with_event_time,
    with_validation_status,
)
from latebell.operators.feeds import encode_events
from latebell.settings import CHECKING_RULES, DEFAULT_RULES, DelayRules
from latebell.sources.sinks import write_lines, write_table
from latebell.workspace import prepare_lookup_table, stored


def scan_exports(lines: DataFrame, quarantine: str) -> DataFrame:
    """Parse export lines into records and write the malformed ones, with file and line number, to `quarantine`."""
    records = scan_records(lines)
    write_table(
        records.where("status = 'malformed'").select(
            "file_name", "line_no", "line_text"
        ),
        quarantine,
    )
    return records


def build_clean_table(
    raw: DataFrame, output: str, quarantine: str, rules: DelayRules = DEFAULT_RULES
) -> DataFrame:
    """Write the typed incidents to `output` and the raw rows without a valid event time to `quarantine`."""
    write_table(
        with_event_time(raw).where("event_time IS NULL").drop("event_time"), quarantine
    )
    events = incident_events(raw, rules=rules)
    return write_table(
        events.select(*(name for name in CLEAN_COLUMNS if name in events.columns)),
        output,
    )


def validate_for_reports(
    raw: DataFrame, output: str, rules: DelayRules = DEFAULT_RULES
) -> DataFrame:
    """Write the raw incidents partitioned as `report=<report>/outcome=<outcome>` and return the rejected rows."""
    return rejects(
        write_table(
            report_outcomes(raw, rules=rules),
            output,
            partition_by=["report", "outcome"],
        )
    )


def export_rejected_records(lines: DataFrame, output: str) -> DataFrame:
    """Write the export records rejected by the check reports, with file, line number, cause and raw text.

    Returns the rejected records with the `accepted_records` count for the same incident, and the first
    later delivery that contains an accepted record for it.
    """
    delivery_lines = (
        lines
        if "delivery_no" in lines.columns
        else lines.withColumn("delivery_no", F.expr("int(NULL)"))
    )
    cause_exprs = (
        f"'{name}', IF(status = 'ok', nullif({name}_verdict, '{ACCEPTED}'), status)"
        for name in REPORTS
    )
    unpivoted = with_validation_status(
        scan_records(delivery_lines), CHECKING_RULES
    ).selectExpr(
        *delivery_lines.columns,
        "incident_id",
        f"stack({len(REPORTS)}, {', '.join(cause_exprs)}) AS (report, cause)",
    )
    validated = stored(
        unpivoted.withColumn("line_text", F.expr("IF(cause IS NULL, NULL, line_text)")),
        "judged-records",
    )
    base_cols = ["line_id", "report", "cause", "file_name", "line_no", "incident_id"]
    rejected = write_table(
        validated.where("cause IS NOT NULL").select(
            *base_cols, "delivery_no", "line_text"
        ),
        output,
    )

    join_keys = ["report", "incident_id"]
    accepted = (
        validated.where("cause IS NULL")
        .join(rejected, join_keys, "left_semi")
        .groupBy(join_keys)
    )
    accepted_stats = prepare_lookup_table(
        accepted.agg(
            F.count("*").alias("records"),
            F.collect_set("delivery_no").alias("deliveries"),
        )
    )
    return rejected.join(accepted_stats, join_keys, "left").selectExpr(
        *base_cols,
        "coalesce(records, 0) AS accepted_records",
        "array_min(filter(deliveries, other -> other > delivery_no)) AS mended_delivery",
    )


def export_delay_feed(
    raw: DataFrame, output: str, rules: DelayRules = DEFAULT_RULES
) -> DataFrame:
    """Write the valid raw incidents as `millis boro minutes` lines. `rules.skip_blank` controls blank delay handling."""
    events = incident_events(raw, "boro", "delay_minutes", rules=rules)
    feed = encode_events(events, "boro", "delay_minutes")
    write_lines(feed, "feed_line", output)
    return feed


def export_reason_feed(raw: DataFrame, output: str) -> DataFrame:
    """Write the raw incidents that have a reason as `millis reason` lines."""
    feed = encode_events(incident_events(raw, "reason"), "reason")
    write_lines(feed, "feed_line", output)
    return feed

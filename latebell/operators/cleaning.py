"""Parse raw export lines and incident rows into typed events, for both batch and streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.functions.delay_text import parse_reportable_minutes, is_blank_delay
from latebell.functions.delimited import (
    has_valid_quoting,
    split_raw_fields,
    unquote_field,
)
from latebell.functions.labels import blank_to_null, feed_label
from latebell.functions.times import parse_event_time, window_start
from latebell.operators.columns import add_pushdown_barrier, with_column_computed_once
from latebell.settings import (
    DAILY,
    DEFAULT_RULES,
    EXPORT_POSITIONS,
    EXPORT_SEPARATOR,
    DelayRules,
)

# The raw fields that identify a record and are included in the output when it is rejected.
RECORD_FIELDS = (
    "incident_id",
    "occurred_on",
    "created_on",
    "boro",
    "how_long_delayed",
    "reason",
)

CLEAN_COLUMNS = (
    "incident_id",
    "event_time",
    "event_day",
    "boro",
    "reason",
    "route_no",
    "bus_no",
    "delay_minutes",
    "delivery_no",
)

REPORTS = ("delay", "reason")
ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"

_LABEL_CLEANERS = {
    "boro": feed_label,
    "reason": feed_label,
    "route_no": blank_to_null,
    "bus_no": blank_to_null,
}


def scan_records(
    lines: DataFrame, positions: Mapping[str, int] = EXPORT_POSITIONS
) -> DataFrame:
    """Split export lines and extract fields by position. If `line_no` is present, skip each file's header (line 1).

    Adds `status` and the selected fields as strings. A line that is null, incorrectly quoted or has too few
    fields is "malformed" and has null fields. All other lines are "ok", with empty fields set to null.
    """
    raw_fields = F.when(
        has_valid_quoting("line_text", EXPORT_SEPARATOR),
        split_raw_fields("line_text", EXPORT_SEPARATOR),
    )
    records = with_column_computed_once(
        lines.where("line_no != 1") if "line_no" in lines.columns else lines,
        "fields",
        raw_fields,
    )
    is_complete = f"array_size(fields) > {max(positions.values())}"
    field_exprs = [
        f"""IF({is_complete} AND fields[{position}] NOT IN ('', '""'), fields[{position}], NULL) AS {name}"""
        for name, position in positions.items()
    ]
    projected = records.selectExpr(
        *lines.columns, f"IF({is_complete}, 'ok', 'malformed') AS status", *field_exprs
    )
    return projected.withColumns({name: unquote_field(name) for name in positions})


def parse_valid_records(
    lines: DataFrame, positions: Mapping[str, int] = EXPORT_POSITIONS
) -> DataFrame:
    """Parse export lines into raw incident rows, dropping malformed lines."""
    return (
        scan_records(lines, positions)
        .where("status = 'ok'")
        .drop("status", "line_text")
    )


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add `event_time`, null where `occurred_on` is invalid."""
    return with_column_computed_once(raw, "event_time", parse_event_time("occurred_on"))


def _clean_labels(df: DataFrame) -> dict[str, Column]:
    return {
        name: clean(name)
        for name, clean in _LABEL_CLEANERS.items()
        if name in df.columns
    }


def with_clean_labels(df: DataFrame) -> DataFrame:
    """Set blank labels to null, and replace spaces with underscores in boroughs and reasons."""
    return df.withColumns(_clean_labels(df))


def incident_events(
    raw: DataFrame, *required_cols: str, rules: DelayRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned incidents that have a valid timestamp and a value in each of `required_cols`.

    Adds `event_time`, `event_day` and `delay_minutes`, cleans the labels and keeps all other columns.
    """
    filtered = raw.where(
        " AND ".join(
            f"{label} != ''" for label in _LABEL_CLEANERS if label in required_cols
        )
        or "true"
    )
    derived = {
        "event_day": window_start("event_time", DAILY),
        "delay_minutes": parse_reportable_minutes(
            "how_long_delayed", "event_time", rules
        ),
    }
    events = (
        with_event_time(filtered)
        .where("event_time IS NOT NULL")
        .withColumns({**_clean_labels(raw), **derived})
    )
    if "delay_minutes" in required_cols:
        return add_pushdown_barrier(events, "delay_minutes").where(
            "delay_minutes IS NOT NULL"
        )
    return events


def _delay_validation_status(rules: DelayRules) -> Column:
    status = F.expr(
        f"""CASE WHEN boro IS NULL OR boro = '' THEN 'boro' WHEN delay_minutes IS NULL THEN 'delay'
                 WHEN event_time IS NULL THEN 'timestamp' ELSE '{ACCEPTED}' END"""
    )
    return (
        F.when(is_blank_delay("how_long_delayed"), SKIPPED).otherwise(status)
        if rules.skip_blank
        else status
    )


def _reason_validation_status() -> Column:
    return F.expr(f"""CASE WHEN reason IS NULL OR reason = '' THEN 'reason'
                 WHEN event_time IS NULL THEN 'timestamp' ELSE '{ACCEPTED}' END""")


def with_validation_status(
    raw: DataFrame, rules: DelayRules = DEFAULT_RULES
) -> DataFrame:
    """Validate every raw incident for each report, leaving its raw fields unchanged.

    Adds `event_time`, `delay_minutes` and the status columns `delay_verdict` and `reason_verdict`. A status is
    "accepted", "skipped" (blank delay) or the name of the first failed check.
    """
    parsed = with_event_time(raw).withColumn(
        "delay_minutes",
        parse_reportable_minutes("how_long_delayed", "event_time", rules),
    )
    return parsed.withColumns(
        {
            "delay_verdict": _delay_validation_status(rules),
            "reason_verdict": _reason_validation_status(),
        }
    )


def report_outcomes(raw: DataFrame, rules: DelayRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per raw incident and `report`, with its `outcome`: accepted, skipped, or rejected with a `cause`."""
    status_structs = ", ".join(
        f"named_struct('report', '{report}', 'verdict', {report}_verdict)"
        for report in REPORTS
    )
    passed = f"verdict IN ('{ACCEPTED}', '{SKIPPED}')"
    return (
        with_validation_status(raw, rules)
        .selectExpr(f"inline(array({status_structs}))", *RECORD_FIELDS)
        .selectExpr(
            "report",
            f"IF({passed}, verdict, '{REJECTED}') AS outcome",
            f"IF({passed}, NULL, verdict) AS cause",
            *RECORD_FIELDS,
        )
    )


def rejects(outcomes: DataFrame) -> DataFrame:
    """Return the rejected rows of `report_outcomes`, with `report`, `cause` and the raw fields."""
    return outcomes.where(f"outcome = '{REJECTED}'").select(
        "report", "cause", *RECORD_FIELDS
    )

"""Data-quality views of the raw incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.functions.delay_text import (
    arrival_clock,
    is_arrival_estimate,
    parse_delay_minutes,
    text_pattern,
)
from latebell.functions.labels import normalize_label, null_to_empty
from latebell.functions.times import parse_event_time
from latebell.operators.cleaning import (
    ACCEPTED,
    SKIPPED,
    incident_events,
    with_validation_status,
)
from latebell.operators.ranking import top_n_with_total
from latebell.settings import DEFAULT_RULES, DelayRules

_FUNNEL_CONDITIONS = {
    "delay_accepted": f"delay_verdict = '{ACCEPTED}'",
    "delay_skipped": f"delay_verdict = '{SKIPPED}'",
    "bad_boro": "delay_verdict = 'boro'",
    "bad_delay": "delay_verdict = 'delay'",
    "bad_timestamp": "delay_verdict = 'timestamp'",
    "reason_accepted": f"reason_verdict = '{ACCEPTED}'",
    "reason_rejected": f"reason_verdict != '{ACCEPTED}'",
}


def audit_parsed_delays(raw: DataFrame, rules: DelayRules = DEFAULT_RULES) -> DataFrame:
    """Add the parsed `event_time` and `delay_minutes` to every incident, including rows that fail validation."""
    timestamped = raw.withColumn("event_time", parse_event_time("occurred_on"))
    return timestamped.withColumn(
        "delay_minutes", parse_delay_minutes("how_long_delayed", "event_time", rules)
    )


def estimated_arrivals(raw: DataFrame) -> DataFrame:
    """Return incidents whose delay is given as an arrival time, with that clock time and the delay in minutes."""
    estimates = audit_parsed_delays(raw.where(is_arrival_estimate("how_long_delayed")))
    arrival_time = arrival_clock("how_long_delayed").alias("arrival_clock")
    return estimates.select(
        "incident_id", "how_long_delayed", "event_time", arrival_time, "delay_minutes"
    )


def quality_funnel(raw: DataFrame, rules: DelayRules = DEFAULT_RULES) -> DataFrame:
    """Count rows by validation status for each report, per delivery and reporting company."""
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _FUNNEL_CONDITIONS.items()
    ]
    grouped = with_validation_status(raw, rules).groupBy(
        "delivery_no", null_to_empty("company").alias("company")
    )
    return grouped.agg(F.expr("count(*) AS input_rows"), *counts)


def profile_text_patterns(raw: DataFrame) -> DataFrame:
    """Return the row count, parse failure count and delay statistics for each delay text pattern."""
    # Texts repeat heavily and only arrival estimates depend on the event time, so parse each distinct input once.
    distinct_inputs = raw.groupBy(
        null_to_empty("how_long_delayed").alias("how_long_delayed"),
        F.when(is_arrival_estimate("how_long_delayed"), F.col("occurred_on")).alias(
            "occurred_on"
        ),
    ).agg(F.expr("count(*) AS uses"))
    return (
        audit_parsed_delays(distinct_inputs)
        .groupBy(text_pattern("how_long_delayed").alias("shape"))
        .agg(
            F.expr("sum(uses) AS input_rows"),
            F.expr("sum(IF(delay_minutes IS NULL, uses, 0)) AS unparsable"),
            F.expr("min(delay_minutes) AS min_minutes"),
            F.expr(
                "sum(delay_minutes * uses) / sum(IF(delay_minutes IS NULL, NULL, uses)) AS avg_minutes"
            ),
            F.expr("max(delay_minutes) AS max_minutes"),
            F.expr("min(how_long_delayed) AS example"),
        )
    )


def label_variants(raw: DataFrame) -> DataFrame:
    """Return borough and reason spelling variants that the reports treat as distinct, with the most common spelling."""
    labels = incident_events(raw).selectExpr(
        "stack(2, 'boro', boro, 'reason', reason) AS (field, label)"
    )
    counts = (
        labels.where("label IS NOT NULL")
        .groupBy("field", "label")
        .agg(F.expr("count(*) AS events"))
    )
    spellings = counts.withColumn("folded", normalize_label("label"))
    most_common = top_n_with_total(
        spellings, ["field", "folded"], "label", 1, F.expr("sum(events) AS all_events")
    )
    with_variants = most_common.where("all_events > events").selectExpr(
        "field", "folded", "label AS usual_label"
    )
    return spellings.join(with_variants, ["field", "folded"]).select(
        "field", "label", "folded", "events", "usual_label"
    )

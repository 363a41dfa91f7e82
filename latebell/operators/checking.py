"""The checking reports: a second opinion on both reports, computed from raw incidents under their own rules."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.functions.delay_text import is_blank_delay
from latebell.operators.cleaning import (
    ACCEPTED,
    RECORD_FIELDS,
    incident_events,
    with_clean_labels,
    with_verdicts,
)
from latebell.operators.ranking import in_bands
from latebell.operators.reconcile import ValueTest, aligned_groups, findings
from latebell.operators.reports import (
    DELAY_SECTION,
    average_report,
    ranking_report,
    report_entries,
)
from latebell.operators.windows import aggregate_windows
from latebell.settings import (
    CHECKING_RULES,
    DAY_MILLIS,
    Band,
    ReportLayout,
    ReportSettings,
)
from latebell.workspace import checkpointed

# A band that no line prints. It gives a window whose events all lie outside the real bands its checking line.
_ALL_DAY = Band("(all day)", 0, DAY_MILLIS)


class Check(NamedTuple):
    """A checking report, and the raw rows that it refused: each with its `cause` and its number of `copies`.

    Rows that came with a `file_name` and `line_no` keep them.
    """

    report: DataFrame
    rejected: DataFrame


def _validated(raw: DataFrame, report: str) -> DataFrame:
    """Clean every row. `rejected` holds the cause and the raw fields of one that the report refuses."""
    place = [name for name in ("file_name", "line_no") if name in raw.columns]
    evidence = (
        f"struct({report}_verdict AS cause, {', '.join([*RECORD_FIELDS, *place])})"
    )
    rejected = F.expr(f"IF({report}_verdict = '{ACCEPTED}', NULL, {evidence})")
    return with_clean_labels(
        with_verdicts(raw, CHECKING_RULES).withColumn("rejected", rejected)
    )


def _accepted_and_rejected(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rejected rows ride through the aggregation as groups of their own, so the input is read and parsed once."""
    totals = checkpointed(totals)
    rejected = totals.where("rejected IS NOT NULL").selectExpr(
        "rejected.*", "events AS copies"
    )
    return totals.where("rejected IS NULL"), rejected


def average_check(raw: DataFrame, settings: ReportSettings) -> Check:
    """The average report in the checking format, with blank delays counted as zero."""
    averages, rejected = _accepted_and_rejected(
        aggregate_windows(
            _validated(raw, "delay"),
            settings.grid,
            ["boro", "rejected"],
            avg_delay=F.avg("delay_minutes"),
        )
    )
    return Check(average_report(averages, settings, checking=True), rejected)


def ranking_check(raw: DataFrame, settings: ReportSettings) -> Check:
    """The ranking report in the checking format.

    Every window with an event gets a line, and `discarded` counts its events that lie in no band.
    """
    events = in_bands(_validated(raw, "reason"), settings.bands, keep_others=True)
    # Without their reasons, the events outside the bands form a single entry, which the line does not print.
    pooled = events.withColumn("reason", F.expr("IF(band IS NULL, NULL, reason)"))
    counts, rejected = _accepted_and_rejected(
        aggregate_windows(pooled, settings.grid, ["band", "reason", "rejected"])
    )
    discarded = F.expr(
        "coalesce(get(filter(entries, entry -> entry.band IS NULL), 0).events, 0)"
    )
    return Check(
        ranking_report(counts, settings, checking=True).withColumn(
            "discarded", discarded
        ),
        rejected,
    )


def cross_check(
    raw: DataFrame, settings: ReportSettings, differs: ValueTest
) -> DataFrame:
    """Reconcile the lines of both reports (actual) with those of their checking reports (expected).

    All four come from one aggregation of the incidents, so this shows what the two sets of rules change. The
    comparison is of the printed text, so it also catches a label that breaks a line by holding the separator.
    """
    events = incident_events(raw, rules=CHECKING_RULES).withColumn(
        "filed", ~is_blank_delay("how_long_delayed")
    )
    entries = report_entries(events, (*settings.bands, _ALL_DAY), "filed")
    filed = {
        "filed_events": F.count_if("filed"),
        "filed_delay": F.expr("avg(minutes) FILTER (WHERE filed)"),
    }
    totals = aggregate_windows(
        entries,
        settings.grid,
        ["section", "label"],
        avg_delay=F.avg("minutes"),
        **filed,
    )
    totals = checkpointed(
        totals.selectExpr(
            "*", "label AS boro", "section AS band", "label AS reason"
        ).drop("label")
    )
    delays = totals.where(F.col("section") == DELAY_SECTION)
    reasons = totals.where(F.col("section") != DELAY_SECTION)
    filed_delays = delays.where("filed_events > 0").withColumn(
        "avg_delay", F.col("filed_delay")
    )
    reports = {
        ("delay", "expected"): average_report(delays, settings, checking=True),
        ("delay", "actual"): average_report(filed_delays, settings),
        ("reason", "expected"): ranking_report(reasons, settings, checking=True),
        ("reason", "actual"): ranking_report(
            reasons.where(F.col("band") != _ALL_DAY.name), settings
        ),
    }
    lines = [
        report.selectExpr(
            f"'{name}' comparison_id",
            f"'{side}' report_side",
            "0 line_id",
            "report_line line_text",
        )
        for (name, side), report in reports.items()
    ]
    layout = ReportLayout(
        settings.separator, tuple(band.name for band in settings.bands)
    )
    groups = aligned_groups(reduce(DataFrame.unionByName, lines), layout)
    return findings(groups, differs).withColumnRenamed("comparison_id", "report")

"""Jobs that reconcile one report against another."""

from pyspark.sql import DataFrame

from latebell.operators.reconcile import (
    ValuePredicate,
    summarize_errors,
    build_findings,
    split_groups_and_unreadable,
)
from latebell.operators.report_parsing import canonicalize_lines
from latebell.settings import DEFAULT_LAYOUT, ReportLayout
from latebell.sources.sinks import write_lines, write_table
from latebell.workspace import checkpointed


def reconcile_reports(
    lines: DataFrame,
    output: str,
    layout: ReportLayout = DEFAULT_LAYOUT,
    differs: ValuePredicate | None = None,
) -> DataFrame:
    """Reconcile the two sides of each comparison and return its error totals.

    Mismatches and malformed groups are written to `<output>/findings`, and unparseable lines to
    `<output>/unreadable`. With a `differs` predicate, such as `beyond(0.001)`, only values it flags are mismatches.
    """
    groups, unreadable = split_groups_and_unreadable(lines, layout)
    write_table(unreadable, f"{output}/unreadable")
    write_table(build_findings(groups, differs), f"{output}/findings")
    return summarize_errors(groups, unreadable, differs)


def export_canonical_reports(
    lines: DataFrame, output: str, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write every report in canonical form, so that two sides can be diffed as plain text.

    Each line is prefixed with its tab-separated comparison id and side. Partitioning by comparison
    would create an unbounded number of small files.
    """
    canonical = checkpointed(canonicalize_lines(lines, layout))
    prefixed_lines = canonical.selectExpr(
        "concat_ws(char(9), comparison_id, report_side, report_line) AS line"
    )
    write_lines(prefixed_lines, "line", output)
    return canonical

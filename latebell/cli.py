"""The command line: `python -m latebell <command> ...`, or the same through `spark-submit`."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from latebell.jobs import feeds, incidents, metrics, reconciliation, reports
from latebell.operators.cleaning import REPORTS, incident_events, parse_valid_records
from latebell.operators.feeds import delay_events, reason_events
from latebell.operators.reconcile import exceeds_tolerance
from latebell.operators.throughput import summarize_runs
from latebell.plans.definitions import named_queries
from latebell.session import build_session
from latebell.settings import (
    CHECKING_ORIGIN,
    CLEAN_TABLE_POSITIONS,
    DEFAULT_LAYOUT,
    DEFAULT_LOG_LAYOUT,
    DEFAULT_SETTINGS,
    EPOCH,
    Band,
    DelayRules,
    Grid,
    LogLayout,
    ReportLayout,
    ReportSettings,
)
from latebell.sources import text_files
from latebell.sources.sinks import write_table
from latebell.sources.tables import read_with_schema
from latebell.streaming.incidents import ExportIngest
from latebell.streaming.job import StreamJob
from latebell.streaming.reports import AverageReportStream, RankingReportStream

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def _band(text: str) -> Band:
    name, _, bounds = text.partition("=")
    start, _, end = bounds.partition("-")
    return Band.between(name, start, end)


def _option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _settings(args: Arguments) -> ReportSettings:
    grid = Grid(24 * args.days if args.hours is None else args.hours, args.origin)
    with_time = args.label and args.label == "time"
    return ReportSettings(
        grid, tuple(args.bands), args.top, args.separator, args.decimals, with_time
    )


def _build_log_layout(args: Arguments) -> LogLayout:
    return LogLayout(args.id_field, (args.value_field,), args.header_end)


def _build_delay_rules(args: Arguments) -> DelayRules:
    return DelayRules(
        not args.keep_blank_delays, not args.no_arrivals, args.single_precision
    )


def _read_raw_incidents(
    spark: SparkSession, args: Arguments, numbered: bool = False
) -> DataFrame:
    if args.input_kind == "table":
        return read_with_schema(spark, args.input, "incidents")
    if args.input_kind == "multi-line-exports":
        return text_files.read_multi_line_exports(spark, args.input)
    read = text_files.read_numbered_lines if numbered else text_files.read_record_lines
    return parse_valid_records(read(spark, args.input), CLEAN_TABLE_POSITIONS)


def _events(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.input_kind == "feed":
        lines = text_files.read_lines(spark, args.input)
        return (
            delay_events(lines, args.single_precision)
            if args.report == "delay"
            else reason_events(lines)
        )
    required = ("boro", "delay_minutes") if args.report == "delay" else ("reason",)
    return incident_events(
        _read_raw_incidents(spark, args), *required, rules=_build_delay_rules(args)
    )


def _run_stream(job: StreamJob, args: Arguments) -> None:
    if args.until == "stopped":
        job.start(args.every).awaitTermination()
    elif args.until == "caught-up":
        job.catch_up()
    else:
        job.finish()


def clean(spark: SparkSession, args: Arguments) -> None:
    """Write typed incidents to OUTPUT/table and those without a valid time to OUTPUT/quarantine."""
    raw = _read_raw_incidents(spark, args)
    incidents.build_clean_table(
        raw,
        f"{args.output}/table",
        f"{args.output}/quarantine",
        _build_delay_rules(args),
    )


def feed(spark: SparkSession, args: Arguments) -> None:
    """Turn incidents into the event feed of a report."""
    if args.report == "delay":
        incidents.export_delay_feed(
            _read_raw_incidents(spark, args), args.output, _build_delay_rules(args)
        )
    else:
        incidents.export_reason_feed(_read_raw_incidents(spark, args), args.output)


def report(spark: SparkSession, args: Arguments) -> None:
    """Write a report over all history, under the given settings or under each profile of a settings table."""
    events = _events(spark, args)
    is_delay = args.report == "delay"
    if args.profiles:
        publish = (
            reports.publish_average_profiles
            if is_delay
            else reports.publish_ranking_profiles
        )
        publish(
            events,
            read_with_schema(spark, args.profiles, "report_settings"),
            args.output,
        )
    else:
        publish = (
            reports.publish_average_report
            if is_delay
            else reports.publish_ranking_report
        )
        publish(events, args.output, _settings(args))


def check(spark: SparkSession, args: Arguments) -> None:
    """Write the checking form of a report to OUTPUT/report and the rows it refuses to OUTPUT/rejected."""
    publish = (
        reports.publish_average_check
        if args.report == "delay"
        else reports.publish_ranking_check
    )
    raw = _read_raw_incidents(spark, args, numbered=True)
    publish(raw, f"{args.output}/report", f"{args.output}/rejected", _settings(args))


def rejects(spark: SparkSession, args: Arguments) -> None:
    """Write the records that the checks refuse to OUTPUT/records, and their incidents' fate to OUTPUT/worklist."""
    worklist = incidents.export_rejected_records(
        text_files.read_numbered_lines(spark, args.input), f"{args.output}/records"
    )
    write_table(worklist, f"{args.output}/worklist")


def reorder(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a stored table of feed lines as text files in the order of event time."""
    feeds.export_in_time_order(
        read_with_schema(spark, args.input, f"{args.report}_lines"),
        args.report,
        args.output,
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Follow an event feed and append a report line to OUTPUT/lines whenever a window closes."""
    lines = text_files.stream_lines(spark, args.source_format, **dict(args.source))
    setup = spark, args.output, _settings(args), args.quiet_after
    if args.report == "delay":
        _run_stream(AverageReportStream(*setup).job(lines, args.single_precision), args)
    else:
        _run_stream(RankingReportStream(*setup).job(lines), args)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of export files and append their records to OUTPUT/incidents or OUTPUT/quarantine."""
    _run_stream(
        ExportIngest(spark, args.output).job(
            text_files.stream_file_lines(spark, args.input)
        ),
        args,
    )


def reconcile(spark: SparkSession, args: Arguments) -> int:
    """Compare two reports, write every difference to OUTPUT/findings, and exit with 1 if there are errors."""
    lines = text_files.read_report_pair(spark, args.expected, args.actual)
    layout = ReportLayout(args.separator, tuple(args.markers))
    differs = None if args.tolerance is None else exceeds_tolerance(args.tolerance)
    totals = (
        reconciliation.reconcile_reports(lines, args.output, layout, differs)
        .drop("comparison_id")
        .first()
    )
    for name, count in totals.asDict().items() if totals else ():
        print(f"{name}: {count}")
    return 1 if totals and totals.errors else 0


def curves(spark: SparkSession, args: Arguments) -> None:
    """Turn throughput logs into one JSON curve per metric."""
    metrics.export_curves(
        text_files.read_logs(spark, args.input),
        args.output,
        _build_log_layout(args),
        args.horizon,
    )


def vertices(spark: SparkSession, args: Arguments) -> None:
    """Turn throughput logs into a table with one account per vertex."""
    write_table(
        summarize_runs(
            text_files.read_logs(spark, args.input), _build_log_layout(args)
        ),
        args.output,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of tables, and show its first rows or write all of them."""
    result = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(truncate=80)


def _add_report(parser: Parser) -> None:
    parser.add_argument("report", choices=REPORTS)


def _add_paths(parser: Parser) -> None:
    parser.add_argument("input", help="a file, folder or pattern")
    parser.add_argument("output", help="a folder")


def _add_input_kind(parser: Parser, *more: str) -> None:
    kinds = ["exports", "multi-line-exports", "table", *more]
    parser.add_argument(
        "--from",
        dest="input_kind",
        choices=kinds,
        default=kinds[0],
        help="what the input holds",
    )


def _add_rules(parser: Parser) -> None:
    parser.add_argument(
        "--keep-blank-delays",
        action="store_true",
        help='count empty and "0" delays as 0 minutes',
    )
    parser.add_argument(
        "--no-arrivals", action="store_true", help='treat "est 7:45am" as unparsable'
    )
    _add_precision(parser)


def _add_precision(parser: Parser) -> None:
    parser.add_argument(
        "--single-precision",
        action="store_true",
        help="narrow minutes to 32-bit floats",
    )


def _add_log_layout(parser: Parser) -> None:
    parser.add_argument(
        "--id-field",
        default=DEFAULT_LOG_LAYOUT.id_field,
        help="the field that names a metric",
    )
    parser.add_argument("--value-field", default=DEFAULT_LOG_LAYOUT.value_fields[0])
    parser.add_argument(
        "--header-end",
        default=DEFAULT_LOG_LAYOUT.header_end,
        help="a header's last character and on",
    )


def _add_settings(parser: Parser) -> None:
    parser.add_argument(
        "--days", type=int, default=1, help="window size in days (default 1)"
    )
    parser.add_argument(
        "--hours", type=int, help="window size in hours; wins over --days"
    )
    parser.add_argument(
        "--origin",
        type=date.fromisoformat,
        default=EPOCH,
        help="a day on which a window starts",
    )
    parser.add_argument(
        "--bands",
        type=_band,
        nargs="+",
        default=DEFAULT_SETTINGS.bands,
        metavar="NAME=HH:mm-HH:mm",
    )
    parser.add_argument(
        "--top", type=int, default=DEFAULT_SETTINGS.top_n, help="length of a ranking"
    )
    parser.add_argument("--separator", default=DEFAULT_SETTINGS.separator)
    parser.add_argument(
        "--decimals", type=int, help="printed digits of a mean (default all)"
    )
    parser.add_argument(
        "--label",
        choices=["day", "time"],
        help="what a line starts with (default by window size)",
    )


def _add_stream_options(parser: Parser) -> None:
    parser.add_argument(
        "--until",
        choices=["stopped", "caught-up", "end"],
        default="stopped",
        help="how long to run",
    )
    parser.add_argument(
        "--every",
        default="1 minute",
        help="time between micro-batches of an endless run",
    )


def build_parser() -> Parser:
    parser = Parser(
        prog="latebell", description="School-bus incident analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *argument_groups: Callable[[Parser], None]) -> Parser:
        own = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for add_to in argument_groups:
            add_to(own)
        return own

    command(clean, _add_paths, _add_input_kind, _add_rules)
    command(feed, _add_report, _add_paths, _add_input_kind, _add_rules)
    command(
        check, _add_report, _add_paths, _add_input_kind, _add_settings
    ).set_defaults(origin=CHECKING_ORIGIN)
    command(rejects, _add_paths)
    command(reorder, _add_report, _add_paths)
    command(vertices, _add_paths, _add_log_layout)
    command(ingest, _add_paths, _add_stream_options)

    own = command(report, _add_report, _add_paths, _add_rules, _add_settings)
    _add_input_kind(own, "feed")
    own.add_argument(
        "--profiles",
        help="a Parquet table of settings profiles, used instead of the settings above",
    )

    own = command(
        stream, _add_report, _add_settings, _add_precision, _add_stream_options
    )
    own.add_argument("output", help="a folder")
    own.add_argument(
        "--format",
        dest="source_format",
        default="text",
        help="a Spark source: text, socket or kafka",
    )
    own.add_argument(
        "--source",
        type=_option,
        nargs="+",
        required=True,
        metavar="KEY=VALUE",
        help="such as path=DIR",
    )
    own.add_argument(
        "--quiet-after",
        help='let the wall clock close windows this long after their end: "1 hour"',
    )

    own = command(reconcile)
    for name in ("expected", "actual", "output"):
        own.add_argument(name)
    own.add_argument(
        "--markers",
        nargs="*",
        default=DEFAULT_LAYOUT.markers,
        help="the fields that open a group",
    )
    own.add_argument("--separator", default=DEFAULT_LAYOUT.separator)
    own.add_argument(
        "--tolerance",
        type=float,
        help="take numbers as equal if they are at most this far apart",
    )

    own = command(curves, _add_paths, _add_log_layout)
    own.add_argument(
        "--horizon", type=float, default=60, help="least length of a curve in seconds"
    )

    own = command(query)
    own.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    own.add_argument("data_dir")
    own.add_argument("--output", help="a folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Unusable arguments or paths end it with exit code 2."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (ValueError, FileExistsError, AnalysisException) as problem:
        parser.error(str(problem))

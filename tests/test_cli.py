"""End-to-end CLI tests, from raw input to output files. All inputs, including corrupted lines, are synthetic."""

import json
import os

import pytest

from latebell.cli import main
from latebell.sources.tables import SCHEMAS
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.files import AVERAGE_LINES, EXPORT, RANKING_LINES, write_file, written_lines

pytestmark = pytest.mark.usefixtures("spark")

BOTH_REPORTS = pytest.mark.parametrize(
    ("report", "lines"), [("delay", AVERAGE_LINES), ("reason", RANKING_LINES)]
)


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def export(tmp_path) -> str:
    return write_file(tmp_path / "exports" / "first.csv", EXPORT)


@BOTH_REPORTS
def test_direct_feed_and_streaming_reports_match(export, tmp_path, report, lines):
    run("report", report, export, tmp_path / "direct")
    run("feed", report, export, tmp_path / "feed")
    run("report", report, tmp_path / "feed", tmp_path / "fed", "--from", "feed")
    run(
        "stream",
        report,
        tmp_path / "streamed",
        "--until",
        "end",
        "--source",
        f"path={tmp_path / 'feed'}",
    )
    for output in ("direct", "fed", "streamed/lines"):
        assert written_lines(tmp_path / output) == lines


def test_rerun_overwrites_report(export, tmp_path):
    run("report", "delay", export, tmp_path / "report")
    run(
        "report",
        "delay",
        export,
        tmp_path / "report",
        "--days",
        7,
        "--separator",
        "|",
        "--decimals",
        2,
    )
    weekly_lines = [
        "03-09-2015|Île|45.00",
        "27-08-2015|Harbour|37.50|Quarry|16.67|South_Isle|30.00",
    ]
    assert written_lines(tmp_path / "report") == weekly_lines


@pytest.mark.parametrize(
    ("source", "output", "days", "message"),
    [
        ("exports", "exports", 1, "is not an output folder"),
        ("exports", "exports/first.csv", 1, "is not an output folder"),
        ("nowhere", "report", 1, "Path does not exist"),
        ("exports", "report", 0, "at least one hour"),
    ],
)
def test_invalid_arguments_fail_without_modifying_input(
    export, tmp_path, capsys, source, output, days, message
):
    with pytest.raises(SystemExit, match="2"):
        run("report", "delay", tmp_path / source, tmp_path / output, "--days", days)
    assert message in capsys.readouterr().err
    assert (tmp_path / "exports" / "first.csv").read_text(encoding="utf-8") == EXPORT


def test_ranking_with_custom_bands_and_window_hours(export, tmp_path):
    bands = ["early=05:00-07:00", "all=00:00-23:59", "never=22:00-04:00"]
    run(
        "report",
        "reason",
        export,
        tmp_path / "report",
        "--hours",
        12,
        "--top",
        1,
        "--bands",
        *bands,
    )
    assert written_lines(tmp_path / "report") == [
        "01-09-2015 00:00:00,early,Heavy_Traffic,2,all,Heavy_Traffic,2,never,",
        "01-09-2015 12:00:00,early,all,Other,1,never,",
        "02-09-2015 00:00:00,early,Flat_Tire,1,all,Flat_Tire,1,never,",
        "04-09-2015 12:00:00,early,all,Other,1,never,",
    ]


def test_blank_delays_can_be_kept(export, tmp_path):
    run("feed", "delay", export, tmp_path / "strict")
    run("feed", "delay", export, tmp_path / "lenient", "--keep-blank-delays")
    extra_lines = set(written_lines(tmp_path / "lenient")) - set(
        written_lines(tmp_path / "strict")
    )
    assert extra_lines == {"1441098000000 Harbour 0.0"}


def test_multiline_exports_allow_quoted_newlines(tmp_path):
    record = ';1;;;;Other;"two\n""lines""";2015-09-01T05:00:00.0;;Quarry;;7;x'
    export = write_file(tmp_path / "in.csv", f"header\n{record}\n")
    run("report", "delay", export, tmp_path / "report", "--from", "multi-line-exports")
    assert written_lines(tmp_path / "report") == ["01-09-2015,Quarry,7.0"]


def test_writes_one_partition_per_valid_profile(spark, export, tmp_path, caplog):
    profiles = [
        ("week", None, "7", *[None] * 5, ";"),
        ("broken", "0", "7", *[None] * 5, ","),
    ]
    spark.createDataFrame(profiles, SCHEMAS["report_settings"]).write.parquet(
        str(tmp_path / "profiles")
    )
    run(
        "report",
        "delay",
        export,
        tmp_path / "reports",
        "--profiles",
        tmp_path / "profiles",
    )
    assert [path.name for path in (tmp_path / "reports").glob("profile_name=*")] == [
        "profile_name=week"
    ]
    weekly_lines = [
        "03-09-2015;Île;45.0",
        f"27-08-2015;Harbour;37.5;Quarry;{50 / 3};South_Isle;30.0",
    ]
    assert written_lines(tmp_path / "reports") == weekly_lines
    assert "profile broken is refused" in caplog.text


def test_label_format_is_configurable_regardless_of_window_size(export, tmp_path):
    run("report", "delay", export, tmp_path / "timed", "--label", "time")
    run("report", "delay", export, tmp_path / "dated", "--label", "day", "--hours", 12)
    assert written_lines(tmp_path / "timed") == [
        line.replace(",", " 00:00:00,", 1) for line in AVERAGE_LINES
    ]
    assert written_lines(tmp_path / "dated") == AVERAGE_LINES


def test_stream_supports_single_precision_minutes(tmp_path):
    source = f"path={os.path.dirname(write_file(tmp_path / 'feed' / '1', '0 a 0.1'))}"
    run(
        "stream",
        "delay",
        tmp_path / "out",
        "--until",
        "end",
        "--single-precision",
        "--source",
        source,
    )
    assert written_lines(tmp_path / "out/lines") == ["01-01-1970,a,0.10000000149011612"]


def test_check_writes_delay_report_and_rejected_records(spark, export, tmp_path):
    run("check", "delay", export, tmp_path, "--days", 30)
    assert written_lines(tmp_path / "report") == [
        f"27-08-2015,Harbour,25.0,Quarry,{50 / 3},South_Isle,30.0,Île,45.0,"
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).where(
        "endswith(file_name, 'first.csv')"
    )
    expected = [
        (6, "5", "boro", "1/0"),
        (8, "7", "delay", "1.2.3"),
        (13, "11", "timestamp", "45"),
    ]
    assert_same_rows(
        rejected_df.select("line_no", "incident_id", "cause", "how_long_delayed"),
        expected,
    )


def test_rejected_records_are_traced_to_source_lines(spark, export, tmp_path):
    write_file(
        tmp_path / "exports" / "second.csv",
        "header\n;8;;;;Other;;2015-09-02T00:00:00.000;;Quarry;;20\n",
    )
    run("rejects", tmp_path / "exports", tmp_path)
    worklist_df = spark.read.parquet(str(tmp_path / "worklist")).where(
        "report = 'reason'"
    )
    expected = [
        (9, "reason", 1),
        (10, "malformed", 0),
        (13, "timestamp", 0),
        (14, "malformed", 0),
    ]
    assert_same_rows(
        worklist_df.select("line_no", "cause", "accepted_records"), expected
    )
    records = spark.read.parquet(str(tmp_path / "records")).collect()
    assert len(records) == 9 and all(
        row.line_text == EXPORT.splitlines()[row.line_no - 1] for row in records
    )


def test_reorder_sorts_feed_by_event_time_across_part_files(spark, tmp_path):
    line_expr = "IF(id % 100 = 0, 'noise', concat(pmod(hash(id), 9000), '\tb', id, ' 1.50 extra')) AS line_text"
    lines_df = spark.range(40_000).selectExpr(
        "id AS line_id", "timestamp_seconds(-id) AS received_at", line_expr
    )
    lines_df.write.parquet(str(tmp_path / "table"))
    run("reorder", "delay", tmp_path / "table", tmp_path / "feed")
    events = [
        row.line_text.split()[:3]
        for row in reversed(lines_df.collect())
        if row.line_text != "noise"
    ]
    files = sorted((tmp_path / "feed").glob("part-*"))
    actual = [line for file in files for line in file.read_text().splitlines()]
    assert len(files) > 1 and actual == [
        " ".join(event) for event in sorted(events, key=lambda event: int(event[0]))
    ]


def test_ranking_report_reconciles_with_check_output(export, tmp_path, capsys):
    run("check", "reason", export, tmp_path / "check")
    run("report", "reason", export, tmp_path / "report")
    single_band_lines = ["02-09-2015,AM,Flat_Tire,1,,PM,", "04-09-2015,AM,,PM,Other,1,"]
    assert written_lines(tmp_path / "check/report")[1:] == single_band_lines
    assert (
        run(
            "reconcile",
            tmp_path / "check/report",
            tmp_path / "report",
            tmp_path / "diff",
        )
        == 0
    )
    assert "common_rows: 3" in capsys.readouterr().out


def test_reconcile_reports_each_mismatch_once(spark, tmp_path, capsys):
    expected = "d1,AM,a,2,b,1,,PM,c,1,\nd2,AM,a,2,b,1,PM,c,1\nd3,AM,a,2,PM,c,1\nd4,AM,a,1,PM,\n"
    write_file(
        tmp_path / "actual" / "1", 'd1,AM,superseded,1\nd2,AM,a,2,x,1,PM,c,1\n"d6\n'
    )
    write_file(
        tmp_path / "actual" / "2",
        "d1,AM,b,1,a,2,PM,c,1\nd3,AM,a,3,PM,c\nd5,AM,a,1,PM,\n",
    )
    assert (
        run(
            "reconcile",
            write_file(tmp_path / "expected", expected),
            tmp_path / "actual",
            tmp_path / "diff",
        )
        == 1
    )
    assert {"errors: 5", "common_rows: 3", "value_mismatches: 1"} <= set(
        capsys.readouterr().out.splitlines()
    )
    findings_df = spark.read.parquet(str(tmp_path / "diff/findings"))
    assert_same_rows(
        findings_df.select(
            "row_key",
            "level",
            "status",
            "group_name",
            "pair_key",
            "same_value_elsewhere",
        ),
        [
            ("d2", "pair", "missing", "AM", "b", True),
            ("d2", "pair", "extra", "AM", "x", True),
            ("d3", "value", "differs", "AM", "a", False),
            ("d3", "group", "missing", "PM", None, None),
            ("d3", "group", "malformed in actual", "PM", None, None),
            ("d4", "row", "missing", None, None, None),
            ("d5", "row", "extra", None, None, None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "diff/unreadable")).select("line_text"),
        [('"d6',)],
    )


def test_reconcile_ignores_differences_within_tolerance(spark, tmp_path, capsys):
    paths = write_file(tmp_path / "a", "d,a,1.0,b,2.0,c,3\n"), write_file(
        tmp_path / "b", "d,a,1.0004,b,2.5\n"
    )
    run("reconcile", *paths, tmp_path / "diff", "--tolerance", 0.001)
    assert {"value_mismatches: 1", "missing_pairs: 1"} <= set(
        capsys.readouterr().out.splitlines()
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "diff/findings")).select("pair_key"),
        [("b",), ("c",)],
    )


@pytest.mark.parametrize(("markers", "exit_code"), [([], 0), (["X"], 1)])
def test_reconcile_supports_custom_markers_and_separators(tmp_path, markers, exit_code):
    paths = write_file(tmp_path / "a", "d|X|X|k|1\n"), write_file(
        tmp_path / "b", "d|k|1|X|X\n"
    )
    assert (
        run(
            "reconcile",
            *paths,
            tmp_path / "diff",
            "--separator",
            "|",
            "--markers",
            *markers,
        )
        == exit_code
    )


def test_curves_skips_corrupt_polls(tmp_path):
    polls = [("[]", "99,0"), (0, "100,0"), (0, "101.0"), ('[{"id":"m","av', "101.5")]
    polls += [(5, " 102.0 "), (5, "103"), (5, "104")]
    body = "".join(
        (poll if isinstance(poll, str) else json.dumps([{"id": "m", "avg": poll}]))
        + json.dumps([timestamp])
        for poll, timestamp in polls
    )
    log_path = write_file(tmp_path / "v.json", '{"name":"v1"}' + body)
    run(
        "curves", log_path, tmp_path / "curves", "--value-field", "avg", "--horizon", 10
    )
    (curve,) = map(json.loads, written_lines(tmp_path / "curves"))
    assert (curve["vertex_name"], curve["metric_id"], curve["series_mean"]) == (
        "v1",
        "m",
        3,
    )
    assert curve["points"] == [[0, 0], [2, 5], [4, 5], [10, 5]]


def test_log_field_names_and_header_delimiter_are_configurable(spark, tmp_path):
    polls = (
        json.dumps([{"key": "numRecordsInPerSecond", "sum": 3 * n}]) + f'["{10 * n}"]'
        for n in (1, 2)
    )
    log_path = write_file(
        tmp_path / "v.0.json", '{"name":"a}[b","parallelism":2} ' + "".join(polls)
    )
    layout_args = ["--id-field", "key", "--value-field", "sum", "--header-end", "} ["]
    run("vertices", log_path, tmp_path / "vertices", *layout_args)
    run("curves", log_path, tmp_path / "curves", "--horizon", 0, *layout_args)
    vertices_df = spark.read.parquet(str(tmp_path / "vertices")).drop("started_at")
    assert_same_rows(vertices_df, [("v", "a}[b", 2, 1, 0, 10.0, 30.0, None)])
    assert json.loads(*written_lines(tmp_path / "curves"))["points"] == [
        [0, 3],
        [10, 6],
    ]


def test_clean_quarantines_invalid_timestamps(spark, export, tmp_path):
    run("clean", export, tmp_path)
    assert spark.read.parquet(str(tmp_path / "table")).count() == 10
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("occurred_on"),
        [("2015-9-4",)],
    )


def test_ingest_processes_each_file_once_regardless_of_age(spark, export, tmp_path):
    for new_files in ([], ["second.csv", "third.csv"], []):
        for name in new_files:
            os.utime(write_file(tmp_path / "exports" / name, EXPORT), (1e9, 1e9))
        run("ingest", tmp_path / "exports", tmp_path / "out", "--until", "caught-up")
    assert (
        spark.read.parquet(str(tmp_path / "out/incidents"))
        .where("delivery_no IN (0, 1)")
        .count()
        == 30
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "line_no", "cause"
    )
    assert_same_rows(
        quarantined_df, [(10, "malformed"), (13, "timestamp"), (14, "malformed")] * 3
    )


def test_named_query(spark, odd_data, tmp_path):
    run("query", "vertex_in_out_ratio", odd_data, "--output", tmp_path)
    assert_matches_definition(
        spark.read.parquet(str(tmp_path)), "vertex_in_out_ratio", odd_data
    )

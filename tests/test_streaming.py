"""Tests for streaming jobs across micro-batches, crashes and restarts, using synthetic feed lines."""

import os
import time
from collections.abc import Callable
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.conf import RuntimeConfig

from latebell.operators.cleaning import RECORD_FIELDS
from latebell.operators.reports import explode_average_report
from latebell.plans.streams.queries import live_feed_reports_stream
from latebell.settings import DAY_MILLIS, HOUR_MILLIS, Grid, ReportSettings
from latebell.sources.folders import Folder
from latebell.sources.keyed_table import KeyedTable
from latebell.sources.tables import read_table, stream_with_schema
from latebell.sources.text_files import read_lines, stream_lines
from latebell.streaming.combined import JoinedFeeds, RevisedReports
from latebell.streaming.delays import (
    GracePeriodAverages,
    PeakHours,
    RunningAverages,
    SlidingAverages,
)
from latebell.streaming.incidents import (
    ExportIngest,
    IncidentDeduplicator,
    RouteDisruptions,
)
from latebell.streaming.job import StreamJob
from latebell.streaming.metrics import ChangePointStream
from latebell.streaming.replay import assign_deliveries_by_range, replay_deliveries
from latebell.streaming.reports import (
    AverageReportStream,
    LiveReports,
    RankingReportStream,
)
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    collect_rows,
)
from tests.files import write_file, written_lines


def at(day: int, hour: float = 0) -> int:
    """Return epoch milliseconds for the given day and hour in January 1970."""
    return (day - 1) * DAY_MILLIS + int(hour * HOUR_MILLIS)


@pytest.fixture
def crashing(monkeypatch) -> Callable:
    """Return a helper that runs an action and injects a failure after its n-th write, before the commit."""

    def run_with_crash(action: Callable[[], None], after_writes: int) -> None:
        original_save = DataFrameWriter.save
        saved_paths = []

        def write_then_fail(writer: DataFrameWriter, path: str, *args: str) -> None:
            original_save(writer, path, *args)
            saved_paths.append(path)
            if len(saved_paths) == after_writes:
                raise RuntimeError("crashed on purpose")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="crashed on purpose"
        ):
            patched.setattr(DataFrameWriter, "save", write_then_fail)
            action()

    return run_with_crash


@pytest.fixture
def feed(spark, tmp_path) -> DataFrame:
    (tmp_path / "feed").mkdir()
    return stream_lines(spark, path=str(tmp_path / "feed"))


@pytest.fixture
def deliver(tmp_path) -> Callable:
    return lambda *lines: write_file(
        tmp_path / "feed" / str(time.time_ns()), "\n".join(lines)
    )


@pytest.fixture
def follow(spark, tmp_path) -> Callable:
    """Return a helper that runs a downstream consumer and returns all published lines it has received so far."""

    def consume_published_lines() -> list[str]:
        lines_df = spark.readStream.text(
            str(tmp_path / "out/lines"), recursiveFileLookup=True
        )
        StreamJob(
            lines_df, str(tmp_path / "follower"), str(tmp_path / "received")
        ).catch_up()
        return sorted(
            line
            for (line,) in collect_rows(spark.read.parquet(str(tmp_path / "received")))
        )

    return consume_published_lines


DELIVERY_BY_HASH = "pmod(xxhash64(*), 3)"
DELIVERY_BY_SAMPLE_ID = (
    "CASE WHEN sample_id < -902000000 THEN 0 WHEN sample_id < 600 THEN 1 ELSE 2 END"
)


@pytest.mark.parametrize(
    ("stream", "tables", "batch_of", "writes", "definition"),
    [
        (
            RunningAverages,
            ["delay_lines"],
            DELIVERY_BY_HASH,
            1,
            "boro_delay_upsert_stream",
        ),
        (
            SlidingAverages,
            ["delay_lines"],
            DELIVERY_BY_HASH,
            1,
            "boro_delay_sliding_stream",
        ),
        (PeakHours, ["delay_lines"], DELIVERY_BY_HASH, 0, "boro_peak_hour_stream"),
        (
            JoinedFeeds,
            ["delay_lines", "reason_lines"],
            DELIVERY_BY_HASH,
            2,
            "feeds_hourly_join_stream",
        ),
        (RevisedReports, ["incidents"], DELIVERY_BY_HASH, 3, "both_reports_stream"),
        (
            RouteDisruptions,
            ["incidents"],
            DELIVERY_BY_HASH,
            1,
            "route_disruption_stream",
        ),
        (
            IncidentDeduplicator,
            ["incidents"],
            "(delivery_no - 1) div 2",
            1,
            "incident_dedup_stream",
        ),
        (
            ExportIngest,
            ["incident_csv"],
            DELIVERY_BY_HASH,
            1,
            "incident_csv_ingest_stream",
        ),
        (
            ChangePointStream,
            ["metric_samples"],
            DELIVERY_BY_SAMPLE_ID,
            2,
            "metric_change_points_stream",
        ),
    ],
)
def test_batches_crashes_and_restarts_do_not_change_the_result(
    spark, odd_data, tmp_path, crashing, stream, tables, batch_of, writes, definition
):
    def build_job():
        sources = [
            stream_with_schema(spark, str(tmp_path / table), table) for table in tables
        ]
        return stream(spark, str(tmp_path / "out")).job(*sources)

    for batch in range(3):
        for table in tables:
            source_df = read_table(spark, odd_data, table).withColumn(
                "batch", F.expr(batch_of)
            )
            source_df.where(f"batch = {batch}").write.mode("append").parquet(
                str(tmp_path / table)
            )
        if batch == 1 and writes:
            crashing(build_job().catch_up, writes)
        build_job().catch_up()
    build_job().finish()
    assert_matches_definition(
        stream(spark, str(tmp_path / "out")).read(), definition, odd_data
    )


def test_interrupted_replay_writes_each_line_exactly_once(
    spark, odd_data, tmp_path, crashing
):
    report = AverageReportStream(spark, str(tmp_path / "out"))

    def replay() -> None:
        replay_deliveries(
            read_table(spark, odd_data, "delay_lines"),
            str(tmp_path / "work"),
            report.job,
        )

    crashing(replay, after_writes=4)
    crashing(replay, after_writes=4)
    replay()
    replay()
    assert_matches_definition(
        explode_average_report(report.read()).drop("events"),
        "boro_delay_report_stream",
        odd_data,
    )
    assert written_lines(tmp_path / "out/lines") == sorted(
        row.report_line for row in report.read().collect()
    )


def test_window_is_published_once_when_it_closes(spark, tmp_path, feed, deliver):
    def process_lines(method_name: str, *lines: str) -> list[str]:
        deliver(*lines)
        getattr(
            AverageReportStream(spark, str(tmp_path / "out")).job(feed), method_name
        )()
        return written_lines(tmp_path / "out/lines")

    assert process_lines("catch_up", f"{at(2) - 1} a 10", "noise") == []
    assert process_lines("catch_up", f"{at(2)} a 1", f"{at(1, 6)} a 20") == [
        "01-01-1970,a,15.0"
    ]
    expected = ["01-01-1970,a,15.0", "02-01-1970,a,2.0"]
    assert process_lines("finish", f"{at(1, 7)} late 99", f"{at(2, 5)} a 3") == expected
    assert process_lines("finish", f"{at(2, 6)} after_the_end 1") == expected


@pytest.mark.parametrize(
    ("stream", "line"),
    [
        (AverageReportStream, "01-01-1970,a,10.0"),
        (RankingReportStream, "01-01-1970,AM,a,1,PM,"),
    ],
)
def test_crash_after_publish_creates_no_duplicates(
    spark, tmp_path, feed, deliver, follow, monkeypatch, stream, line
):
    job = stream(spark, str(tmp_path / "out")).job(feed)
    original_move_to = Folder.move_to

    def publish_then_fail(folder: Folder, path: str) -> None:
        original_move_to(folder, path)
        if path.endswith("lines/batch=1"):
            raise RuntimeError("crashed on purpose")

    deliver(f"{at(1, 6)} a 10", f"{at(2, 6)} a 1")
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="crashed on purpose"
    ):
        patched.setattr(Folder, "move_to", publish_then_fail)
        job.catch_up()
    assert follow() == [line]
    job.catch_up()
    assert follow() == [line]
    assert sorted(entry.name for entry in (tmp_path / "out/lines").iterdir()) == [
        "batch=1"
    ]


def test_small_batch_writes_one_file_regardless_of_state_partition_count(
    spark, tmp_path, feed, deliver
):
    deliver(*(f"{at(day, 7)} rain" for day in range(1, 31)))
    RankingReportStream(spark, str(tmp_path / "out")).job(feed).catch_up()
    (part_file,) = (tmp_path / "out/lines").rglob("part-*")
    assert part_file.read_text().splitlines() == [
        f"{day:02}-01-1970,AM,rain,1,PM," for day in range(1, 30)
    ]


def test_late_incident_looks_up_only_disruptions_near_its_event_date(
    spark, tmp_path, monkeypatch
):
    original_lookup = KeyedTable.lookup
    lookup_results = []

    def record_lookup(*args, **kwargs) -> DataFrame:
        lookup_results.append(original_lookup(*args, **kwargs))
        return lookup_results[-1]

    monkeypatch.setattr(KeyedTable, "lookup", record_lookup)
    disruptions = RouteDisruptions(spark, str(tmp_path / "out"))
    input_path = str(tmp_path / "incidents")
    for event_times in (["01T23:50", "05T12:00", "10T00:10"], ["02T00:20", "09T23:40"]):
        rows = [("X1", f"2023-03-{event_time}:00.0") for event_time in event_times]
        spark.createDataFrame(rows, "route_no STRING, occurred_on STRING").write.mode(
            "append"
        ).parquet(input_path)
        disruptions.job(stream_with_schema(spark, input_path, "incidents")).catch_up()
    assert sorted(
        start.day for (start,) in collect_rows(lookup_results[-1].select("started_at"))
    ) == [1, 10]
    expected = [(datetime(2023, 3, 1, 23, 50), 2), (datetime(2023, 3, 9, 23, 40), 2)]
    assert_same_rows(disruptions.read().select("started_at", "events"), expected)


def test_replay_runs_single_query_in_isolated_session(spark, tmp_path, monkeypatch):
    lines = [(day, f"{at(day, 6)} rain") for day in (1, 2)]
    report = RankingReportStream(spark, str(tmp_path / "out"))
    original_set = RuntimeConfig.set
    calls = []
    monkeypatch.setattr(
        RuntimeConfig,
        "set",
        lambda conf, *args: calls.append((conf, args)) or original_set(conf, *args),
    )
    replay_deliveries(
        spark.createDataFrame(lines, "delivery_no INT, line_text STRING"),
        str(tmp_path),
        report.job,
    )
    assert [
        conf is spark.conf
        for conf, args in calls
        if args == ("spark.sql.shuffle.partitions", "4")
    ] == [False]
    assert (
        len(
            {
                log.parent
                for log in (tmp_path / "out/checkpoint/state").rglob("*.changelog")
            }
        )
        == 4
    )
    assert written_lines(tmp_path / "out/lines") == [
        "01-01-1970,AM,rain,1,PM,",
        "02-01-1970,AM,rain,1,PM,",
    ]


def test_samples_can_be_replayed_in_ascending_ranges(spark, odd_data, tmp_path):
    samples_df = read_table(spark, odd_data, "metric_samples")
    stream = ChangePointStream(spark, str(tmp_path / "out"))
    deliveries_df = assign_deliveries_by_range(
        samples_df, "sample_id", samples_df.count() // 2 + 1
    )
    replay_deliveries(deliveries_df, str(tmp_path), stream.job)
    assert len(list((tmp_path / "out/changes").iterdir())) == 2
    assert_matches_definition(stream.read(), "metric_change_points_stream", odd_data)


def test_file_with_old_modification_time_is_still_read(spark, tmp_path, feed, deliver):
    averages = RunningAverages(spark, str(tmp_path / "out"))
    deliver(f"{at(1)} a 1")
    averages.job(feed).catch_up()
    os.utime(deliver(f"{at(1)} a 3"), (1e9, 1e9))
    averages.job(feed).catch_up()
    assert_same_rows(averages.read(), [(datetime(1970, 1, 1), "a", 2, 2.0, None, None)])


def test_windows_close_on_boundaries_aligned_to_anchor_date(
    spark, tmp_path, feed, deliver
):
    settings = ReportSettings(Grid.of_days(7, date(1970, 1, 5)), top_n=1, separator=";")
    deliver(f"{at(4, 6)} rain", f"{at(5, 13)} fog", f"{at(12, 2)} outside_the_bands")
    RankingReportStream(spark, str(tmp_path / "out"), settings).job(feed).catch_up()
    assert written_lines(tmp_path / "out/lines") == [
        "05-01-1970;AM;PM;fog;1",
        "29-12-1969;AM;rain;1;PM;",
    ]


def test_finish_drains_rate_limited_source_before_closing_windows(
    spark, tmp_path, deliver
):
    for minutes in (1, 2, 6):
        deliver(f"{at(1)} a {minutes}")
    rate_limited_df = stream_lines(
        spark, path=str(tmp_path / "feed"), maxFilesPerTrigger="1"
    )
    AverageReportStream(spark, str(tmp_path / "out")).job(rate_limited_df).finish()
    assert written_lines(tmp_path / "out/lines") == ["01-01-1970,a,3.0"]


def test_repair_backfills_late_events_and_is_idempotent(spark, tmp_path, feed, deliver):
    report = RankingReportStream(spark, str(tmp_path / "out"))
    deliver(f"{at(1, 6)} rain", f"{at(3, 6)} rain")
    report.job(feed).catch_up()
    deliver(f"{at(1, 7)} rain", f"{at(2, 13)} fog", f"{at(2, 1)} outside_the_bands")
    report.job(feed).finish()
    lines_df = spark.read.text(str(tmp_path / "feed")).toDF("line_text")
    expected = [
        "01-01-1970,AM,rain,2,PM,",
        "02-01-1970,AM,PM,fog,1",
        "03-01-1970,AM,rain,1,PM,",
    ]
    repaired_df = report.repair(lines_df).drop("window_start")
    assert_same_rows(
        repaired_df,
        [("01-01-1970,AM,rain,1,PM,", expected[0], 1), (None, expected[1], 1)],
    )
    assert report.repair(lines_df).isEmpty()
    assert (
        sorted(row.report_line for row in report.read().collect())
        == expected
        == written_lines(tmp_path / "out/lines")
    )


def test_mid_stream_repair_skips_open_windows(spark, tmp_path, feed, deliver, follow):
    report = RankingReportStream(spark, str(tmp_path / "out"))

    def process_and_repair(*lines: str) -> list[tuple]:
        deliver(*lines)
        report.job(feed).catch_up()
        return sorted(
            collect_rows(
                report.repair(read_lines(spark, str(tmp_path / "feed"))).select(
                    "full_line"
                )
            )
        )

    assert (
        process_and_repair(f"{at(2, 6)} rain", f"{at(3, 6)} snow", f"{at(4, 6)} rain")
        == []
    )
    streamed_lines = follow()
    repaired_lines = ["01-01-1970,AM,fog,1,PM,", "02-01-1970,AM,rain,2,PM,"]
    assert process_and_repair(f"{at(1, 6)} fog", f"{at(2, 7)} rain") == [
        (line,) for line in repaired_lines
    ]
    assert follow() == [repaired_lines[0], *streamed_lines]
    assert process_and_repair(f"{at(1, 7)} fog", f"{at(4, 7)} rain", f"{at(5)} x") == [
        ("01-01-1970,AM,fog,2,PM,",)
    ]
    expected = [
        "01-01-1970,AM,fog,2,PM,",
        repaired_lines[1],
        streamed_lines[1],
        "04-01-1970,AM,rain,2,PM,",
    ]
    assert (
        sorted(row.report_line for row in report.read().collect())
        == expected
        == written_lines(tmp_path / "out/lines")
    )


def test_events_past_grace_period_are_counted_separately(
    spark, tmp_path, feed, deliver, crashing
):
    averages = GracePeriodAverages(spark, str(tmp_path / "out"))
    for lines in (
        [f"{at(1)} a 10", f"{at(9) - 1} b 1"],
        [f"{at(1)} a 20", f"{at(9)} b 1"],
    ):
        deliver(*lines)
        averages.job(feed).catch_up()
    deliver(f"{at(1)} a 99", f"{at(1)} c 99", f"{at(2)} still_open 1")
    crashing(averages.job(feed).catch_up, after_writes=1)
    averages.job(feed).catch_up()
    assert_same_rows(
        averages.read().drop("window_start"), [("a", 2, 15.0, 1), ("c", 0, None, 1)]
    )


def test_peak_hours_closes_days_as_watermark_advances(spark, tmp_path, feed, deliver):
    peaks = PeakHours(spark, str(tmp_path / "out"), lateness="1 hour")
    deliver(
        f"{at(1, 9)} a 1",
        f"{at(1, 7)} a 2",
        f"{at(1, 7.5)} a 4",
        f"{at(1, 9.5)} a 9",
        f"{at(2, 1)} a 1",
    )
    peaks.job(feed).catch_up()
    assert_same_rows(peaks.read(), [(datetime(1970, 1, 1), "a", 2, 4, 7, 2, 5.0)])


def test_redelivered_records_are_deduplicated(spark, odd_data, tmp_path):
    incidents_df = read_table(spark, odd_data, "incidents").select(*RECORD_FIELDS)
    duplicated_df = incidents_df.withColumn("delivery_no", F.explode(F.lit([1, 9])))
    stream = IncidentDeduplicator(spark, str(tmp_path / "out"))
    replay_deliveries(duplicated_df, str(tmp_path / "work"), stream.job)
    assert_same_rows(
        stream.read().groupBy("first_delivery").count(),
        [(1, incidents_df.fillna("").distinct().count())],
    )


def test_wall_clock_closes_windows_when_feed_is_idle(spark, tmp_path, feed, deliver):
    deliver(f"{at(1, 6)} a 5")
    reports = LiveReports(spark, str(tmp_path / "out"), quiet_after="1 hour")
    queries = reports.start(feed, feed, every="500 milliseconds")
    deadline = time.monotonic() + 90
    folders = [tmp_path / "out" / report / "lines" for report in ("delay", "reason")]
    try:
        while not all(
            any(part.stat().st_size for part in folder.glob("*/part-*"))
            for folder in folders
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert list(map(written_lines, folders)) == [
        ["01-01-1970,a,5.0"],
        ["01-01-1970,AM,a,1,PM,"],
    ]


def test_live_reports_publish_all_days_except_open_window(spark, odd_data):
    published = collect_rows(live_feed_reports_stream(spark, odd_data))
    open_day = max(
        run_sql_definition("reason_feed_events", odd_data)["event_day"].to_pylist()
    )
    reference_rows = collect_rows(run_sql_definition("daily_ranking_lines", odd_data))
    expected = [
        ("reason", day, line)
        for with_late, day, _, line in reference_rows
        if with_late and day < open_day
    ]
    assert_same_rows([row for row in published if row[0] == "reason"], expected)
    delay_days = sorted(
        set(run_sql_definition("delay_feed_events", odd_data)["event_day"].to_pylist())
    )
    assert (
        sorted(day for report, day, _ in published if report == "delay")
        == delay_days[:-1]
    )
    assert not spark.streams.active

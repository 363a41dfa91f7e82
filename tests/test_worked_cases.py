"""Tests that compare query output on small synthetic inputs with hand-computed results."""

import json
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone

import pytest

from latebell.plans.definitions import named_queries
from latebell.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows

DAY_MILLIS = 86_400_000
HOUR_MILLIS = 3_600_000
IN = "numRecordsInPerSecond"
OUT = "numRecordsOutPerSecond"


def second(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def day(epoch_days: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(epoch_days)


def feed(*lines: str) -> list[tuple]:
    return [
        (line_id, 1, second(line_id // 2), line) for line_id, line in enumerate(lines)
    ]


def build_log_text(header: dict, metric: str, readings: dict[float, float]) -> str:
    polls = (
        json.dumps([{"id": metric, "value": value}]) + f'["{time}"]'
        for time, value in readings.items()
    )
    return json.dumps(header) + "".join(polls)


@pytest.fixture
def run(spark, tmp_path) -> Callable:
    def run_query(query_name: str, **tables: list):
        for table, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(
                str(tmp_path / f"{table}.parquet")
            )
        return named_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_rank_cutoff_lists_all_tied_reasons_and_band_bounds_are_inclusive(run):
    morning = [
        f"{5 * HOUR_MILLIS} top",
        f"{6 * HOUR_MILLIS} top",
        f"{6 * HOUR_MILLIS} b",
        f"{6 * HOUR_MILLIS} a",
        f"{12 * HOUR_MILLIS - 60_000} Z",
    ]
    outside_bands = [
        f"{5 * HOUR_MILLIS - 1} early",
        f"{12 * HOUR_MILLIS - 59_999} between",
        f"{19 * HOUR_MILLIS + 1} late",
    ]
    afternoon = [
        f"{12 * HOUR_MILLIS} a",
        f"{13 * HOUR_MILLIS} b",
        f"{19 * HOUR_MILLIS} c",
    ]
    assert_same_rows(
        run("rank_cut_ties", reason_lines=feed(*morning, *outside_bands, *afternoon)),
        [
            (day(0), "AM", "Z", 1, 2, True),
            (day(0), "AM", "a", 1, 3, True),
            (day(0), "AM", "b", 1, 4, False),
        ],
    )


def test_rank_movement_classifies_week_over_week_changes(run):
    weeks = {0: "aaaabbbccd", 7: "bbbbaaadd", 14: "b", 28: "a"}
    lines = [
        f"{start * DAY_MILLIS + 6 * HOUR_MILLIS} {reason}"
        for start, reasons in weeks.items()
        for reason in reasons
    ]
    assert_same_rows(
        run("rank_movement_weekly", reason_lines=feed(*lines)).drop("band"),
        [
            (day(0), "a", 1, 4, None, 0, "entered"),
            (day(0), "b", 2, 3, None, 0, "entered"),
            (day(0), "c", 3, 2, None, 0, "entered"),
            (day(7), "b", 1, 4, 2, 3, "up"),
            (day(7), "a", 2, 3, 1, 4, "down"),
            (day(7), "d", 3, 2, 4, 1, "entered"),
            (day(7), "c", None, 0, 3, 2, "left"),
            (day(14), "b", 1, 1, 1, 4, "same"),
            (day(14), "a", None, 0, 2, 3, "left"),
            (day(14), "d", None, 0, 3, 2, "left"),
            (day(28), "a", 1, 1, None, 0, "entered"),
        ],
    )


def test_leading_reason_streak_spans_empty_days_and_breaks_ties_alphabetically(run):
    days = {2: "aab", 9: "ba", 10: "b", 11: "a"}
    rows = [
        {"occurred_on": f"2023-01-{n:02}T07:00:00.0", "boro": "X", "reason": r}
        for n in days
        for r in days[n]
    ]
    assert_same_rows(
        run("leading_reason_spells", incidents=rows),
        [
            ("X", "AM", date(2023, 1, 2), date(2023, 1, 9), "a", 2, 3),
            ("X", "AM", date(2023, 1, 10), date(2023, 1, 10), "b", 1, 1),
            ("X", "AM", date(2023, 1, 11), date(2023, 1, 11), "a", 1, 1),
        ],
    )


def test_event_is_late_once_max_event_time_reaches_window_end(run):
    lines = feed(
        *(f"{millis} a 1" for millis in (500, 200, 500, DAY_MILLIS, DAY_MILLIS - 1))
    )
    assert_same_rows(
        run("feed_lateness_profile", delay_lines=lines, reason_lines=feed("noise")),
        [
            ("delay", 1, day(0), 4, 2, 1, 300),
            ("delay", 1, day(1), 1, 0, 0, 0),
            ("delay", 7, day(0), 5, 2, 0, 300),
            ("delay", 30, day(0), 5, 2, 0, 300),
        ],
    )


def test_tie_verdict_requires_swap_at_lowest_count_of_full_rankings(run):
    cases = {
        "reordered": ("c,1,b,2,a,3", 0, "same"),
        "last swapped": ("a,3,b,2,x,1", 2, "tie"),
        "middle swapped": ("a,3,x,2,c,1", 2, "different"),
        "recounted": ("a,4,b,2,x,1", 2, "different"),
        "short": ("a,3,b,2", 1, "different"),
    }
    lines = [(n, 1, "expected", f"{key},AM,a,3,b,2,c,1") for n, key in enumerate(cases)]
    lines += [
        (n, 1, "actual", f"{key},AM,{cases[key][0]}")
        for n, key in enumerate(cases, start=10)
    ]
    expected = [(1, key, "AM", *outcome) for key, (_, *outcome) in cases.items()]
    assert_same_rows(run("report_tie_aware_verdict", report_lines=lines), expected)


def test_time_weighted_mean_weights_values_by_duration(run):
    points = [(100, 9.0), (0, 50.0), (0, 2.0), (10, 4.0), (20, None)]
    samples = [
        (n, "v", "m", second(time), value) for n, (time, value) in enumerate(points)
    ]
    assert_same_rows(
        run(
            "metric_series_means",
            metric_samples=[*samples, (9, "w", "m", second(0), 1.0)],
        ),
        [("v", "m", 4, 16.25, 50.0, 100.0, 3.8), ("w", "m", 1, 1.0, 1.0, 0.0, None)],
    )


def test_readings_are_forward_filled_for_five_seconds(run):
    samples = [
        (1, "v.0", "m", second(0.9), 1.0),
        (2, "v.0", "m", second(0.1), 7.0),
        (3, "v.1", "m", second(5), 10.0),
    ]
    readings = [(1, 1.0, 1.0)] * 5 + [(2, 11.0, 10.0)] + [(1, 10.0, 10.0)] * 5
    expected = [
        ("v", "m", second(time), *reading) for time, reading in enumerate(readings)
    ]
    assert_same_rows(
        run("vertex_throughput_per_second", metric_samples=samples), expected
    )


def test_efficiency_is_relative_to_the_lowest_parallelism_after_warm_up(run):
    runs = [
        (2, [0, 0, 12, 0, 18]),
        (4, [4]),
        (4, [0, 6]),
        (4, [0, 0]),
        ("1", [99]),
        (0, [99]),
    ]
    logs = [
        (
            n,
            "v",
            build_log_text(
                {"name": "Map", "parallelism": p}, IN, dict(enumerate(rates))
            ),
        )
        for n, (p, rates) in enumerate(runs)
    ]
    expected = [("Map", "in", 2, 1, 10.0, 1.0), ("Map", "in", 4, 2, 5.0, 0.5)]
    assert_same_rows(run("throughput_by_parallelism", metric_logs=logs), expected)


def test_vertex_summary_sums_subtasks_and_uses_first_non_null_name(run):
    logs = [
        (1, "v.0.json", build_log_text({"parallelism": 0}, IN, {14: 100, 10: 2})),
        (
            2,
            "v.1.json",
            build_log_text({"name": "Map", "parallelism": 2}, IN, {11: 3, 12.5: 9}),
        ),
        (
            3,
            "v.json",
            build_log_text({"name": "Other", "parallelism": 3}, OUT, {20: 5}),
        ),
        (4, "v.2.json", None),
        (5, "w", ""),
    ]
    assert_same_rows(
        run("vertex_run_summary", metric_logs=logs),
        [
            ("v", "Map", 2, 4, 1, second(10), 10.0, 12.5, 0.0),
            ("w", "missing", None, 1, 1, None, None, None, None),
        ],
    )


def test_scorecard_excludes_company_from_its_own_baseline(run):
    incidents = [
        ("A", "r", "10", ":10"),
        ("A", "r", "20", ":30"),
        ("A", "own", "9", "x"),
        (None, "r", "60", ":00"),
    ]
    incidents += [
        ("", "r", "301", ":01"),
        ("C", "r", "30", ":05"),
        ("D", None, "30", "x"),
    ]
    defaults = {"occurred_on": "1970-01-02T07:00:05.0", "boro": "X"}
    rows = [
        {
            **defaults,
            "company": name,
            "reason": reason,
            "how_long_delayed": delay,
            "created_on": f"1970-01-02T07:00{s}.0",
        }
        for name, reason, delay, s in incidents
    ]
    assert_same_rows(
        run("company_scorecard", incidents=rows).drop("window_start"),
        [
            ("A", 3, 2, 15.0, 45.0, 15.0),
            ("", 2, 1, 60.0, 20.0, -4.5),
            ("C", 1, 1, 30.0, 30.0, 0.0),
            ("D", 1, 0, None, None, None),
        ],
    )

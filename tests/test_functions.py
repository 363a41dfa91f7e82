"""Tests for column expressions against hand-computed results. All inputs, including corrupted ones, are synthetic."""

import itertools
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from latebell.functions.delay_text import (
    arrival_clock,
    parse_reportable_minutes,
    parse_delay_minutes,
    text_pattern,
)
from latebell.functions.delimited import (
    has_valid_quoting,
    join_fields,
    split_fields_sql,
)
from latebell.functions.labels import feed_label, normalize_label
from latebell.functions.sql_text import literal
from latebell.functions.strict_json import parse_strict_json
from latebell.functions.times import (
    band_names,
    parse_event_time,
    stream_window,
    window_label,
    window_start,
)
from latebell.settings import (
    DAILY,
    SCHOOL_BANDS,
    THIRTY_DAYS,
    WEEKLY,
    Band,
    DelayRules,
    Grid,
)
from tests.comparing import assert_same_rows

DELAY_MINUTES_CASES = {
    "15": 15,
    "15 min": 15,
    "10-15 min": 12.5,
    "1 HOUR": 60,
    "1 hr 30 min": 90,
    "1.5 hrs": 90,
    "1/2 hour": 30,
    "45min-1hr": 52.5,
    "20 / 30": 25,
    "20/30 min": 2 / 3,
    "1 1/2 hours": 15.5,
    "1-2 hours": 60.5,
    "15 to 20": 35,
    "10–20 min": 30,
    "1:30": 31,
    "20 min heavy traffic": 1200,
    ".5 hr": 300,
    "-5": 5,
    "1 " * 5000 + "h": 5059,
    **dict.fromkeys(["unknown", "00", "0 min", "", "0", "n/a", "٣", None], 0),
    **dict.fromkeys(["1/0", "1.2.3", "1/2/3", "1.5/2", "9" * 400], None),
    "est 8:30am": 30,
    "EST 1:05PM": 305,
    "est 7:30am": 1410,
    "12:0am at the latest": 960,
    **dict.fromkeys(
        ["est 8:30 am", "estimated 8:30am", "est 13:30pm", "est 8:60am", "est: soon"],
        None,
    ),
}


def assert_cases(spark, cases: dict, result_col) -> None:
    texts_df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    input_df = texts_df.withColumns(
        {
            "eight": F.expr("TIMESTAMP '2015-09-01 08:00:00Z'"),
            "event_time": parse_event_time("text"),
        }
    )
    assert_same_rows(input_df.select("text", result_col), cases.items())


def test_parse_delay_minutes(spark):
    assert_cases(spark, DELAY_MINUTES_CASES, parse_delay_minutes("text", "eight"))


@pytest.mark.parametrize(
    ("rules", "cases"),
    [
        (DelayRules(), {None: None, "": None, "0": None, "00": 0, "0.1": 0.1}),
        (DelayRules(skip_blank=False), {None: 0, "": 0, "0": 0}),
        (DelayRules(read_arrivals=False), {"est 8:30am": None, "est 30": 30}),
        (DelayRules(single_precision=True), {"1000.1": 1000.0999755859375}),
    ],
)
def test_parse_reportable_minutes_applies_delay_rules(spark, rules, cases):
    assert_cases(spark, cases, parse_reportable_minutes("text", "eight", rules))


def test_arrival_delay_is_floored_to_whole_seconds(spark):
    cases = {"2015-09-01T08:29:29.25": 0.5, "2015-09-01T08:30:00.001": 86399 / 60}
    cases |= {"1969-01-01T08:00:00.0": 30, "": None}
    assert_cases(spark, cases, parse_delay_minutes("'est 8:30am'", "event_time"))


def test_arrival_clock(spark):
    assert_cases(
        spark,
        {"est 12:5am": "00:05", "Est. 12:30PM now": "12:30", "est 7:45": None},
        arrival_clock("text"),
    )


def test_text_patterns_and_label_normalization(spark):
    assert_cases(
        spark,
        {"10-15 MIN": "9-9 min", "É 1.25": "É 9.9", None: ""},
        text_pattern("text"),
    )
    assert_cases(
        spark,
        {" a  b": "_a__b", "a\tb": "a\tb", "": None, None: None},
        feed_label("text"),
    )
    assert_cases(
        spark,
        {"_North_ END_": "north_end", "__": "", "Île": "Île"},
        normalize_label("text"),
    )


def test_parse_event_time(spark):
    cases = {
        "2023-03-12T02:30:00.123999": datetime(2023, 3, 12, 2, 30, 0, 123000),
        "1969-12-31T23:59:59.9999": datetime(1969, 12, 31, 23, 59, 59, 999000),
        "0001-01-01T00:00:00.5": datetime(1, 1, 1, 0, 0, 0, 500000),
        "9999-12-31T23:59:59.0": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            ["2023-02-29T00:00:00.0", "2023-01-01T24:00:00.0", "2023-01-01T00:60:00.0"]
        ),
        **dict.fromkeys(
            [
                "2023-1-01T00:00:00.0",
                "2023-01-01T00:00:00",
                "2023-01-01T00:00:00.0 ",
                None,
            ]
        ),
    }
    assert_cases(spark, cases, "event_time")


@pytest.mark.parametrize(
    ("grid", "start", "label"),
    [
        (DAILY, datetime(2015, 9, 1), "01-09-2015"),
        (WEEKLY, datetime(2015, 8, 27), "27-08-2015"),
        (THIRTY_DAYS, datetime(2015, 8, 3), "03-08-2015"),
        (Grid.of_days(30, date(2015, 10, 26)), datetime(2015, 8, 27), "27-08-2015"),
        (Grid.of_days(2, date(1969, 12, 31)), datetime(2015, 9, 1), "01-09-2015"),
        (Grid(6), datetime(2015, 9, 1, 6), "01-09-2015 06:00:00"),
    ],
)
def test_batch_and_streaming_windows_match(spark, grid, start, label):
    event_df = spark.sql("SELECT TIMESTAMP '2015-09-01 06:12:00Z' AS event_time")
    windows_df = event_df.select(
        window_start("event_time", grid).alias("start"),
        stream_window("event_time", grid),
    )
    assert_same_rows(
        windows_df.select("start", "window.start", window_label("start", grid)),
        [(start, start, label)],
    )


def test_band_boundaries_are_inclusive(spark):
    bands_by_time = {
        "04:59:59.999": [],
        "05:00:00.0": ["AM"],
        "11:59:00.0": ["AM", "noon"],
        "11:59:00.001": ["noon"],
    }
    bands_by_time |= {
        "12:00:00.0": ["PM", "noon"],
        "19:00:00.0": ["PM"],
        "19:00:00.001": [],
        "23:00:00.0": [],
    }
    bands = [
        *SCHOOL_BANDS,
        Band.between("noon", "11:00", "13:00"),
        Band.between("night", "22:00", "04:00"),
    ]
    cases = {f"2023-03-12T{time}": names for time, names in bands_by_time.items()}
    assert_cases(
        spark, cases, F.array_compact(F.array(*band_names("event_time", bands)))
    )


def reference_split(line: str, separator: str) -> list[str] | None:
    fields, rest = [], line + separator
    while rest:
        if not rest.startswith('"'):
            field, _, rest = rest.partition(separator)
        else:
            field, rest = "", rest[1:]
            while rest.startswith('""') or rest and rest[0] != '"':
                field = field + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            if not rest.startswith('"' + separator):
                return None
            rest = rest[2:]
        fields.append(field)
    return fields


@pytest.mark.parametrize("separator", [";", "|", "\t", "^"])
def test_split_fields_matches_python_reference(spark, separator):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product(f'a"{separator}', repeat=length)
    ]
    lines.append(separator.join(['"' + 'x""' * 20_000 + '"', *["y"] * 20_000]))
    fields_col = F.when(
        has_valid_quoting("text", separator),
        F.expr(split_fields_sql("text", separator)),
    )
    assert_cases(
        spark, {line: reference_split(line, separator) for line in lines}, fields_col
    )


def test_join_fields_quotes_only_when_needed(spark):
    cases = {"a b": "a b,x", "": '"",x', "a,b": '"a,b",x', 'a"b': '"a""b",x'}
    assert_cases(spark, cases, join_fields("array(text, 'x')", ","))


def test_strict_json_requires_single_complete_value(spark):
    invalid_inputs = [
        "",
        "[1]x",
        "[1][2]",
        "[1],[2]",
        "[1",
        "{}",
        "null",
        '[1]],"checksum":"0"}',
        None,
    ]
    cases = {" [1, 2] ": [1, 2], "[]": [], **dict.fromkeys(invalid_inputs)}
    assert_cases(spark, cases, parse_strict_json("text", "ARRAY<INT>"))


def test_sql_literal_preserves_special_characters(spark):
    texts = ("", "it's", "back\\slash", "${x}", "é\t\U0001f68c")
    assert_same_rows(spark.range(1).selectExpr(*map(literal, texts)), [texts])

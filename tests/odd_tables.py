"""Edge-case rows for every table. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from latebell.sources.tables import SCHEMAS

FIRST_ID = 900_000_000

TIMES = [
    *(
        None,
        "",
        "2023-02-29T07:00:00.0",
        "2023-03-01T24:00:00.0",
        "2023-03-01T07:00:60.0",
        "0000-01-01T00:00:00.0",
    ),
    *(
        "2023-3-01T07:00:00.0",
        "2023-03-01T07:00:00",
        "2023-03-01T07:00:00.1234567",
        "2023-03-01T07:00:00.0\n",
    ),
    *(
        "2023-03-01T07:00:00.0Z",
        " 2023-03-01T07:00:00.0",
        "２023-03-01T07:00:00.0",
        "2023-13-01T07:00:00.0",
    ),
    *(
        "1969-12-31T23:59:59.9999",
        "1500-03-01T06:00:00.5",
        "2023-03-12T02:30:00.0",
        "2023-11-05T01:30:00.0",
    ),
    *(
        f"2023-03-01T{time}"
        for time in ("00:00:00.0", "04:59:59.999", "05:00:00.0", "11:59:00.000999")
    ),
    *(
        f"2023-03-01T{time}"
        for time in (
            "11:59:00.001",
            "12:00:00.0",
            "19:00:00.0",
            "19:00:00.001",
            "19:30:00.001",
        )
    ),
]
DELAYS = [
    *(
        None,
        "",
        "0",
        "00",
        " ",
        "15",
        "15",
        "20 min",
        "1/0",
        "1.2.3",
        "1.5/2",
        "2-3 hrs",
        "10 - 15",
        "1:30",
        "٣ min",
    ),
    *(
        "est 7:45am",
        "EST 12:5PM",
        "est 12:00am",
        "est: soon",
        "estimated 7:45am",
        "1/2 hour",
        "5 min\nhighway",
    ),
    *(
        "9" * 400,
        "123456789012",
        "999999999-999999999",
        "10 min " + "and 1 more " * 300,
        "10-20-30",
        "3-4 h 5",
    ),
]
LABELS = [
    None,
    "",
    " ",
    "_",
    "North End",
    "North_End",
    "north end ",
    "Île",
    "\U0001f68c",
    "Ａ",
    "a,b",
    "PM",
]

FEED_LINES = [
    *(
        None,
        "",
        " ",
        "{t}",
        "{t} ",
        "{t}  {label} 5",
        " {t} {label} 5",
        "-{t} {label} 5",
        "{t}0 {label} 5",
    ),
    *(
        "{t}\t{label}\t5",
        "{t} {label}\x0b7\x0cx",
        "{t} {label} 5\textra",
        "{t} {label} 5\n",
        "{t}\r{label} 5 x y z",
    ),
    *(
        "{t} {label} " + number
        for number in (
            "NaN",
            "1e39",
            "3e38",
            "-2.5E-3",
            "5.",
            ".5",
            "+5",
            "5d",
            "9" * 39,
            "-0",
        )
    ),
    *["{t} {label} 12.5"] * 8,
]

REPORT_FIELDS = [
    "",
    "AM",
    "PM",
    "AM",
    "PM",
    '"AM"',
    "a",
    "b",
    "c",
    '"x,y"',
    '"q""q"',
    'p"q',
    "1",
    "2",
    "1.0",
    "NaN",
]
REPORT_LINE_PAIRS = [
    ("tie,AM,a,3,b,2,c,1,,PM,", "tie,AM,b,2,a,3,d,01,PM"),
    ("no tie,AM,a,3,b,2,c,1", "no tie,AM,a,3,d,2,c,1"),
    ("close,a,45,b,1e-4,c,1e999,d,1", "close,a,45.0,b,0.002,c,2e999,d, 1"),
    ('"unclosed,a,1', '"closed"early,a,1'),
    (",a,1", '"",a,2'),
    ("bare", "bare,,,"),
    (
        "long," + ",".join(f"k{n},{n}" for n in range(2000)),
        'long,"k0",0,' + ",".join(f"k{n},7" for n in range(1990)),
    ),
    (None, ""),
]

_IN = "numRecordsInPerSecond"
_OUT = "0.numRecordsOutPerSecond"
LOG_HEADERS = [
    *(
        "",
        '{"name":"Stage é","parallelism":2}',
        '{"name":"Stage é","parallelism":4}',
        '{"name":7,"parallelism":1}',
    ),
    *(
        '{"name":"a","parallelism":"2"}',
        '{"name":"a","parallelism":2.0}',
        '{"name":"a","parallelism":0}',
    ),
    *(
        '{"name":"a"}{"name":"b"}',
        '{"name":"a"',
        '{"inner":{"name":"a","parallelism":3}}',
        "{'name':'a'}",
        "{}",
    ),
]
LOG_POLLS = [
    *(
        "",
        "[]",
        " [ ] ",
        "null",
        "[null]",
        "[1]",
        '[""]',
        "[[]]",
        '{"errors":["busy"]}',
        '[{"id":"m","val',
        "[{}]",
    ),
    *(
        '[{"id":"m","value":1}]x',
        '[{"id":"m","value":1}][{"id":"m","value":2}]',
        '[{"id":"m","value":1}],[]',
    ),
    *(
        '[{"id":"m","value":1},]',
        '[{"id":"m","value":NaN}]',
        '[{"id":"m","value":1},2]',
        '{"id":"m","value":1}',
    ),
    '[{"id":5,"value":1},{"id":"5","value":"-1.5e2"},{"id":null,"value":1},{"ID":"m","value":1},{"id":"","value":0}]',
    '[{"id":"m","value":"01"},{"id":"m","value":" 1"},{"id":"m","value":1e999},{"id":"m","value":[1],"min":"2"}]',
    '[{"id":"m","Value":3,"max":4.5,"nested":{"value":9}},{"id":"m","value":true},{"id":"m","value":2.50}]',
    *(
        f'[{{"id":"{_IN}","value":"{n}"}},{{"id":"{_OUT}","value":{n * 2}}}]'
        for n in (0, 0, 0, 0, 5, 5, 5, 8, 8)
    ),
]
LOG_STAMPS = [
    '["{s}"]',
    '["{s}.5"]',
    '[" {s},000001  "]',
    '["{s}"]',
    '["{s}."]',
    '["{s}.1234567"]',
]


def _generate_incidents(rng: random.Random) -> list[dict]:
    return [
        {
            "incident_id": FIRST_ID + rng.randrange(250),
            "bus_no": rng.choice([None, "", "7", "8", "R1"]),
            "route_no": rng.choice([None, "", "R1", "r1", "R 2"]),
            "reason": rng.choice(LABELS),
            "occurred_on": rng.choice(TIMES),
            "created_on": rng.choice(TIMES[:3]),
            "boro": rng.choice(LABELS),
            "company": rng.choice([None, "", "A;B"]),
            "how_long_delayed": rng.choice(DELAYS),
            "riders": rng.choice([None, "", "3", "many", "9" * 30]),
            "delivery_no": rng.choice([1, 2, 6]),
        }
        for _ in range(700)
    ]


def _generate_incident_csv(rng: random.Random) -> list[dict]:
    lines = [
        None,
        "",
        ";" * 10,
        ";" * 11,
        '"";' * 12,
        '"open' + ";" * 12,
        '"a"b' + ";" * 12,
        'a"b\\' + ';x"' * 12,
    ]
    for row in _generate_incidents(rng)[:300]:
        columns = [
            "company",
            "incident_id",
            "",
            "",
            "",
            "reason",
            "",
            "occurred_on",
            "created_on",
            "boro",
            "",
        ]
        fields = [
            str(row.get(column) or "") for column in [*columns, "how_long_delayed"]
        ]
        fields[6] = rng.choice(["", 'say ""hi""; ' * 500])
        lines.append(
            ";".join(
                f'"{text}"' if ";" in text or rng.random() < 0.1 else text
                for text in fields
            )
        )
    rng.shuffle(lines)
    return [
        dict(
            line_id=FIRST_ID + n,
            file_name=f"odd-{n % 3}",
            line_no=n // 3 + 1,
            delivery_no=1,
            line_text=text,
        )
        for n, text in enumerate(lines)
    ]


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(500):
        delivery_no, day = rng.choice(
            [
                (1, 19_250),
                (1, 19_251),
                (2, 19_250),
                (5, 19_800),
                (6, 19_792),
                (6, 19_793),
            ]
        )
        epoch_ms = day * 86_400_000 + rng.choice(
            [0, -1, 18_000_000, 43_140_000, 43_140_001, 43_200_000, 68_400_000]
        )
        template = rng.choice(FEED_LINES)
        rows.append(
            {
                "line_id": FIRST_ID + n * 70_001,
                "delivery_no": delivery_no,
                "received_at": rng.choice(
                    [datetime(2022, 1, 1), datetime(2023, 3, 12, 2, 30)]
                ),
                "line_text": template
                and template.format(
                    t=epoch_ms, label=rng.choice(LABELS[3:]).replace(" ", "_")
                ),
            }
        )
    return rows


def _generate_report_lines(rng: random.Random) -> list[dict]:
    lines = [
        (-1, side, text)
        for pair in REPORT_LINE_PAIRS
        for side, text in zip(("expected", "actual"), pair)
    ]
    lines += [
        (-2, "Expected", "row,a,1"),
        (-3, "actual", None),
        (-4, "actual", "row,a,1"),
    ]
    for _ in range(900):
        fields = [
            f"row{rng.randrange(300)}",
            *rng.choices(REPORT_FIELDS, k=rng.randrange(12)),
        ]
        lines.append((-5, rng.choice(["expected", "actual"]), ",".join(fields)))
    return [
        {
            "line_id": FIRST_ID + n,
            "comparison_id": comparison_id,
            "report_side": side,
            "line_text": text,
        }
        for n, (comparison_id, side, text) in enumerate(lines)
    ]


def _generate_metric_logs(rng: random.Random) -> list[dict]:
    def build_log(num_polls: int) -> str:
        timestamps = (
            rng.choice(LOG_STAMPS).format(s=100 + n + rng.randrange(-2, 3))
            for n in range(num_polls)
        )
        body = "".join(rng.choice(LOG_POLLS) + timestamp for timestamp in timestamps)
        return rng.choice(LOG_HEADERS) + body + rng.choice(["", "", " ", "[{"])

    texts = [
        None,
        "",
        *LOG_HEADERS,
        *(build_log(rng.choice([1, 3, 30, 90])) for _ in range(60)),
        build_log(2500),
    ]
    texts += [
        "".join(f'[{{"id":"m","value":{n}}}]["{n * n}"]' for n in range(count))
        for count in (512, 513, 1024)
    ]
    return [
        {"log_id": FIRST_ID + n, "log_name": f"odd.{n}.json", "log_text": text}
        for n, text in enumerate(texts)
    ]


def _generate_metric_samples(rng: random.Random) -> list[dict]:
    values = [None, float("nan"), float("inf"), 0.0, 0.0, 0.0, 0.0, 5.0, 5.0, -5.0, 0.1]
    starts = {
        "odd.0.json": datetime(2023, 3, 12, 2),
        "odd.1.json": datetime(2023, 3, 12, 2),
        "": datetime(1970, 1, 1),
    }
    rows = []
    for n in range(900):
        log_name = rng.choice([*starts, f"short{rng.randrange(60)}"])
        offset = timedelta(milliseconds=250 * (n // 2 + rng.randrange(-90, 5)))
        rows.append(
            {
                "sample_id": (n - 450) * 9_001
                - FIRST_ID * (n < 450)
                + FIRST_ID * (n >= 450),
                "log_name": log_name,
                "metric_id": rng.choice([_IN, _OUT, "other"]),
                "polled_at": (
                    None
                    if n % 41 == 0
                    else starts.get(log_name, datetime(2024, 1, 1)) + offset
                ),
                "metric_value": rng.choice(values),
            }
        )
    return rows


def _generate_report_settings(rng: random.Random) -> list[dict]:
    defaults = dict(
        am_start="00:00",
        am_end="11:59",
        pm_start="11:59",
        pm_end="23:59",
        top_n="2",
        csv_sep=",",
    )
    overrides = [
        {"win_hours": "5", "csv_sep": "'\\ ${x}"},
        {"win_hours": "0048", "top_n": "9999", "csv_sep": "\t"},
        {"win_hours": "", "win_days": "1"},
        {"win_days": "9999", "am_end": "24:00"},
        {"win_days": "10000"},
        {"win_days": "2", "csv_sep": ""},
        {"win_days": "2", "top_n": "0"},
        {},
    ]
    rng.shuffle(overrides)
    return [
        {"profile_name": f"odd's/{n}", **defaults, **override}
        for n, override in enumerate(overrides)
    ]


_EDGE_CASE_GENERATORS = {
    "incidents": lambda rng: (rows := _generate_incidents(rng)) + rows[:50],
    "incident_csv": _generate_incident_csv,
    "delay_lines": _generate_feed_lines,
    "reason_lines": _generate_feed_lines,
    "report_lines": _generate_report_lines,
    "metric_logs": _generate_metric_logs,
    "metric_samples": _generate_metric_samples,
    "report_settings": _generate_report_settings,
}


def write_tables_with_edge_cases(
    source_dir: Path, target_dir: Path, seed: int = 0
) -> str:
    """Copy each table with edge-case rows appended, in random row order and split across two Parquet files."""
    rng = random.Random(seed)
    for name, generate_rows in _EDGE_CASE_GENERATORS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        table = pa.concat_tables(
            [
                source_table,
                pa.Table.from_pylist(generate_rows(rng), source_table.schema),
            ]
        )
        indices = rng.sample(range(len(table)), len(table))
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                table.take(indices[part::2]),
                target_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet").slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)

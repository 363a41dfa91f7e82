"""Fuzz the text parsers against pure-Python reference implementations, using random and corrupted synthetic input."""

import json
import math
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from latebell.functions.delay_text import parse_delay_minutes
from latebell.functions.times import parse_event_time
from latebell.operators.log_parsing import parse_log_samples
from tests.comparing import assert_same_rows


def corrupt_text(text: str, alphabet: str, rng: random.Random) -> str:
    """Return the text with up to two characters randomly inserted, replaced or removed."""
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def reference_minutes(text: str) -> float | None:
    _, *tokens = re.split(r"([0-9]+(?:[./][0-9]+)*)", text.lower())
    durations = []
    for number, suffix in zip(tokens[::2], tokens[1::2], strict=True):
        numerator, _, denominator = number.partition("/")
        if len(re.findall("[./]", number)) > 1 or float(denominator or 1) == 0:
            return None
        durations.append(
            float(numerator) / float(denominator or 1) * (60 if "h" in suffix else 1)
        )
    return sum(durations) / (
        len(durations) if durations and re.search("[-/]", text) else 1
    )


def test_parse_delay_minutes_matches_reference(spark):
    rng = random.Random(5)
    tokens = [*"0127./-: \nhHé٣", "15", "45", " - ", "min", "hr", "1234567890"]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(20_000)}
    df = spark.createDataFrame([(text,) for text in texts], "text STRING").withColumn(
        "now", F.current_timestamp()
    )
    assert_same_rows(
        df.select("text", parse_delay_minutes("text", "now")),
        [(x, reference_minutes(x)) for x in texts],
    )


def reference_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(r"9999-99-99T99:99:99\.9{1,6}", re.sub("[0-9]", "9", text)):
        return None
    try:
        return datetime(
            *map(int, re.findall("[0-9]+", text[:19])), int(text[20:23].ljust(6, "0"))
        )
    except ValueError:
        return None


def test_parse_event_time_matches_reference(spark):
    rng = random.Random(6)
    seeds = ["2024-02-29T23:59:59.9", "0001-10-31T20:00:00.000000"]
    texts = {
        corrupt_text(rng.choice(seeds), "0123456789 -+:.TZt\n٣", rng)
        for _ in range(10_000)
    }
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    assert_same_rows(
        df.select("text", parse_event_time("text")),
        [(text, reference_timestamp(text)) for text in texts],
    )


def strict_json(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def reference_samples(text: str) -> list[tuple]:
    header = re.match(r"(?s)\{.*?(?<=\})(?=\[)|\{.*|", text)[0]
    name = (strict_json(header) or {}).get("name")
    parts = re.split(r'\[" *([0-9]{1,10}(?:[.,][0-9]{1,6})?) *"\]', text[len(header) :])
    samples = []
    for poll_no, (poll, timestamp) in enumerate(
        zip(map(strict_json, parts[::2]), parts[1::2], strict=False), start=1
    ):
        if not isinstance(poll, list) or not all(
            isinstance(item, dict) for item in poll
        ):
            continue
        polled_at = datetime(1970, 1, 1) + timedelta(
            microseconds=int(Decimal(timestamp.replace(",", ".")) * 10**6)
        )
        for item_no, item in enumerate(poll, start=1):
            value = item.get("value")
            if isinstance(value, str) and value == value.strip():
                value = strict_json(value)
            if (
                isinstance(item.get("id"), str)
                and type(value) in (int, float)
                and math.isfinite(value)
            ):
                vertex_name = name if isinstance(name, str) else "missing"
                samples.append(
                    (vertex_name, poll_no, item_no, item["id"], polled_at, value)
                )
    return samples


def test_parse_log_samples_matches_reference(spark):
    rng = random.Random(7)
    seed_log = '{"name":"v"}[{"id":"1","value":"10.5"},{"id":"b","value":-200}]["17,25"][{"id":"a","value":3e10}][" 18 "]'
    texts = sorted(
        {corrupt_text(seed_log, "[]{}\",:'\\ .-+e01N/\t", rng) for _ in range(15_000)}
    )
    logs = spark.createDataFrame(
        [(text, text) for text in texts], "log_id STRING, log_text STRING"
    )
    expected = [(text, *sample) for text in texts for sample in reference_samples(text)]
    assert_same_rows(
        parse_log_samples(logs).drop("parallelism", "value_field"), expected
    )

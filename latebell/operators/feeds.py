"""Encode and decode the two event feeds: `millis boro minutes` and `millis reason`, one event per line.

Fields are separated by exactly one ASCII whitespace character, and extra fields are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.functions.numbers import DECIMAL_NUMBER
from latebell.operators.columns import with_column_computed_once

_MILLIS_AND_LABEL = r"\A\d{1,13}\s\S++"
_REASON_LINE_PATTERN = _MILLIS_AND_LABEL
_DELAY_LINE_PATTERN = rf"{_MILLIS_AND_LABEL}\s{DECIMAL_NUMBER}(?!\S)"


def _with_fields(lines: DataFrame, pattern: str) -> DataFrame:
    """Add `fields`, null unless the line matches `pattern`. Nearly all lines use plain spaces, which split much faster."""
    space_pattern = pattern.replace(r"\s", " ") + r"(?![^ ])"
    fields = rf"""CASE WHEN line_text RLIKE r'{space_pattern}' THEN split(line_text, ' ', 4)
                       WHEN line_text RLIKE r'{pattern}' THEN split(line_text, r'\s', 4) END"""
    return with_column_computed_once(lines, "fields", F.expr(fields))


def decode_delay_lines(lines: DataFrame, single_precision: bool = False) -> DataFrame:
    """Add `valid`, `event_time`, `boro` and `delay_minutes`; the last three are null for an invalid line."""
    minutes = "double(float(fields[2]))" if single_precision else "double(fields[2])"
    # A short number without an exponent always fits a 32-bit float, so only the others are cast to check for overflow.
    is_valid = """fields IS NOT NULL AND (
        octet_length(fields[2]) < 39 AND NOT contains(fields[2], 'e') AND NOT contains(fields[2], 'E')
        OR abs(float(fields[2])) < float('inf'))"""
    validated = _with_fields(lines, _DELAY_LINE_PATTERN).withColumn(
        "valid", F.expr(is_valid)
    )
    return validated.selectExpr(
        *lines.columns,
        "valid",
        "IF(valid, timestamp_millis(bigint(fields[0])), NULL) AS event_time",
        "IF(valid, fields[1], NULL) AS boro",
        f"IF(valid, {minutes}, NULL) AS delay_minutes",
    )


def decode_reason_lines(lines: DataFrame) -> DataFrame:
    """Add `valid`, `event_time` and `reason`; the last two are null for an invalid line."""
    return _with_fields(lines, _REASON_LINE_PATTERN).selectExpr(
        *lines.columns,
        "fields IS NOT NULL AS valid",
        "timestamp_millis(bigint(fields[0])) AS event_time",
        "fields[1] AS reason",
    )


def delay_events(lines: DataFrame, single_precision: bool = False) -> DataFrame:
    """Decode a delay feed, dropping invalid lines."""
    return (
        decode_delay_lines(lines, single_precision)
        .where("valid")
        .drop("valid", "line_text")
    )


def reason_events(lines: DataFrame) -> DataFrame:
    """Decode a reason feed, dropping invalid lines."""
    return decode_reason_lines(lines).where("valid").drop("valid", "line_text")


def encode_events(events: DataFrame, *fields: str) -> DataFrame:
    """Add `event_millis` and `feed_line`, which joins the event time and `fields` with spaces."""
    timestamped = events.withColumn("event_millis", F.unix_millis("event_time"))
    return timestamped.withColumn(
        "feed_line", F.concat_ws(" ", "event_millis", *fields)
    )

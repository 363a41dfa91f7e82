"""Parse throughput logs: an optional JSON header, then a JSON array of readings and a timestamp per poll.

    {"name":"Decode","parallelism":2}[{"id":"rate","value":"12.5"}]["1679623317.92"][{"id":...

The poller appends without line breaks, and a file may be truncated at any point. Parsing therefore
relies only on timestamps as delimiters, so a corrupt poll does not affect samples from other polls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.functions.numbers import is_finite_sql, json_number_sql
from latebell.functions.sql_text import identifier, let, literal
from latebell.functions.strict_json import (
    json_integer_sql,
    json_string_sql,
    parse_strict_json,
)
from latebell.functions.times import seconds_between
from latebell.operators.columns import with_column_computed_once
from latebell.settings import DEFAULT_LOG_LAYOUT, LogLayout

UNNAMED_VERTEX = "missing"
VALUE_FIELDS = ("value", "min", "max", "avg", "sum")

_TIMESTAMP_PATTERN = r'\[" *+\d{1,10}(?:[.,]\d{1,6})? *+"\]'
_UNTIL_TIMESTAMP_PATTERN = rf"[^\[]*+(?:(?!{_TIMESTAMP_PATTERN})\[[^\[]*+)*+"
_HEADER_SCHEMA = "STRUCT<name: VARIANT, parallelism: VARIANT>"
_LOG_COLUMNS = ["log_id", "vertex_name", "parallelism"]
_CHUNK_COLUMNS = ["chunk_key", "only_chunk"]
_POLLS_PER_CHUNK = 512

# The JSON objects of a poll from `_parse_polls`; null if the poll is corrupt or has no timestamp.
_ITEMS_SQL = "IF(polled_at IS NULL OR exists(elements, element -> element IS NULL), NULL, elements)"


def _parse_timestamp_sql(timestamp_sql: str) -> str:
    seconds_sql = f"""replace(trim(split_part({timestamp_sql}, '"', 2)), ',', '.')"""
    return f"IF({timestamp_sql} != '', timestamp_seconds(CAST({seconds_sql} AS DECIMAL(16, 6))), NULL)"


def parse_log_headers(
    logs: DataFrame, layout: LogLayout = DEFAULT_LOG_LAYOUT
) -> DataFrame:
    """Split each log into its header's `given_name` and `parallelism` (null if absent) and the remaining `body`."""
    header_end_sql = literal(layout.header_end)
    header_length_sql = f"""CASE WHEN NOT startswith(log_text, '{{') THEN 0
                             WHEN contains(log_text, {header_end_sql}) THEN instr(log_text, {header_end_sql}) ELSE length(log_text) END"""
    split_logs = logs.selectExpr(
        "* EXCEPT (log_text)",
        f"left(log_text, {header_length_sql}) AS header_text",
        f"coalesce(substr(log_text, {header_length_sql} + 1), '') AS body",
    )
    return with_column_computed_once(
        split_logs, "header", parse_strict_json("header_text", _HEADER_SCHEMA)
    ).selectExpr(
        "* EXCEPT (header_text, header)",
        f"{json_string_sql('header.name')} AS given_name",
        f"{json_integer_sql('header.parallelism')} AS parallelism",
    )


def _split_into_chunks(logs: DataFrame, layout: LogLayout) -> DataFrame:
    """Split each log into chunks at poll boundaries so that large logs can be parsed in parallel.

    The task that reads a log only has to scan it once to find the chunk boundaries.
    """
    chunk_pattern = rf"(?s)(?:{_UNTIL_TIMESTAMP_PATTERN}{_TIMESTAMP_PATTERN}){{{_POLLS_PER_CHUNK}}}+|.++|\A\z"
    previous_timestamp_sql = "IF(i > 0, substring_index(chunks[i - 1], '[', -1), NULL)"
    fields_sql = f"i AS chunk_no, chunk AS chunk, {previous_timestamp_sql} AS stamp_before, size(chunks) = 1 AS only_chunk"
    chunk_structs_sql = f"transform(chunks, (chunk, i) -> struct({fields_sql}))"
    indexed_chunks_sql = let(
        "chunks", f"regexp_extract_all(body, r'{chunk_pattern}', 0)", chunk_structs_sql
    )
    named_logs = parse_log_headers(logs, layout).withColumn(
        "vertex_name", F.coalesce("given_name", F.lit(UNNAMED_VERTEX))
    )
    chunks = named_logs.selectExpr(*_LOG_COLUMNS, f"inline({indexed_chunks_sql})")
    return chunks.withColumn("chunk_key", F.hash("log_id", "chunk_no", "chunk")).hint(
        "rebalance", "chunk_key"
    )


def split_polls(logs: DataFrame, layout: LogLayout = DEFAULT_LOG_LAYOUT) -> DataFrame:
    """Return one row per poll, plus a row with a null `polled_at` for each log's trailing text, even if empty."""
    texts_sql, timestamps_sql = (
        rf"regexp_extract_all(chunk, r'\G({_UNTIL_TIMESTAMP_PATTERN})({_TIMESTAMP_PATTERN}|\z)', {group})"
        for group in (1, 2)
    )
    tokenized_chunks = _split_into_chunks(logs, layout).selectExpr(
        "*", f"{texts_sql} AS texts", f"{timestamps_sql} AS stamps"
    )
    polls = tokenized_chunks.withColumn(
        "previous", F.expr("array_prepend(stamps, stamp_before)")
    ).selectExpr(
        *_LOG_COLUMNS,
        *_CHUNK_COLUMNS,
        "chunk_no",
        "posexplode(arrays_zip(texts, stamps, previous)) AS (position, poll)",
    )
    return polls.selectExpr(
        *_LOG_COLUMNS,
        *_CHUNK_COLUMNS,
        f"chunk_no * {_POLLS_PER_CHUNK} + position + 1 AS poll_no",
        "poll.texts AS poll_text",
        f"{_parse_timestamp_sql('poll.stamps')} AS polled_at",
        f"{_parse_timestamp_sql('poll.previous')} AS previous_at",
    )


def _parse_polls(logs: DataFrame, layout: LogLayout) -> DataFrame:
    """Parse each poll's JSON array into `elements`, which is null unless every element is an object or null."""
    value_fields_ddl = ", ".join(
        f"{identifier(name)}: STRING" for name in layout.value_fields
    )
    poll_schema = (
        f"ARRAY<STRUCT<{identifier(layout.id_field)}: VARIANT, {value_fields_ddl}>>"
    )
    return with_column_computed_once(
        split_polls(logs, layout),
        "elements",
        parse_strict_json("poll_text", poll_schema),
    )


def parse_log_samples(
    logs: DataFrame, layout: LogLayout = DEFAULT_LOG_LAYOUT, chunked: bool = False
) -> DataFrame:
    """Return one row per JSON object and value field, requiring a string id and a finite number (quoted or not).

    `chunked` adds the partition key `chunk_key` and the flag `only_chunk`, which marks single-chunk logs.
    """
    metadata_columns = _LOG_COLUMNS + _CHUNK_COLUMNS if chunked else _LOG_COLUMNS
    polls = _parse_polls(logs, layout)
    id_field = layout.id_field
    value_fields = layout.value_fields
    items = polls.selectExpr(
        *metadata_columns,
        "poll_no",
        "polled_at",
        f"posexplode({_ITEMS_SQL}) AS (position, item)",
    )
    stack_args_sql = ", ".join(
        f"{literal(name)}, {json_number_sql(f'item.{identifier(name)}')}"
        for name in value_fields
    )
    samples = items.selectExpr(
        *metadata_columns,
        "poll_no",
        "position + 1 AS item_no",
        f"{json_string_sql(f'item.{identifier(id_field)}')} AS metric_id",
        "polled_at",
        f"stack({len(value_fields)}, {stack_args_sql}) AS (value_field, metric_value)",
    )
    return samples.where(f"metric_id IS NOT NULL AND {is_finite_sql('metric_value')}")


def compute_field_means(
    logs: DataFrame, value_fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Compute the sample count, mean and last value per log, metric and value field."""
    return (
        parse_log_samples(logs, LogLayout(value_fields=tuple(value_fields)))
        .groupBy("log_id", "metric_id", "value_field")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("avg(metric_value) AS mean_value"),
            F.expr(
                "max_by(metric_value, shiftleft(bigint(poll_no), 32) + item_no) AS last_value"
            ),
        )
    )


def summarize_log_health(logs: DataFrame) -> DataFrame:
    """Summarize each log's corrupt and empty polls, samples, backward clock steps, longest gap and truncation."""
    is_valid_sample = f"{json_string_sql('item.id')} IS NOT NULL AND {is_finite_sql(json_number_sql('item.value'))}"
    return (
        _parse_polls(logs, DEFAULT_LOG_LAYOUT)
        .withColumn("items", F.expr(_ITEMS_SQL))
        .groupBy("log_id", "vertex_name")
        .agg(
            F.expr("count(polled_at) AS polls"),
            F.expr(
                "count_if(polled_at IS NOT NULL AND items IS NULL) AS corrupt_polls"
            ),
            F.expr("count_if(array_size(items) = 0) AS empty_polls"),
            F.expr(
                f"sum(coalesce(array_size(filter(items, item -> {is_valid_sample})), 0)) AS samples"
            ),
            F.expr("count_if(polled_at < previous_at) AS backward_steps"),
            F.max(seconds_between("previous_at", "polled_at")).alias(
                "longest_gap_seconds"
            ),
            F.expr("bool_or(polled_at IS NULL AND poll_text != '') AS cut_off"),
        )
    )

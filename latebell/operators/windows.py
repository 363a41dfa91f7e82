"""Tumbling event-time windows for batch and streaming DataFrames."""

import heapq
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.functions.times import stream_window, utc_date, window_start
from latebell.settings import DAILY, DAY_MILLIS, Grid


def aggregate_windows(
    events: DataFrame, grid: Grid, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate by `event_time` window and key, returning `window_start`, the keys, an `events` count and `measures`."""
    agg_exprs = [
        F.count("*").alias("events"),
        *(measure.alias(name) for name, measure in measures.items()),
    ]
    if not events.isStreaming:
        return events.groupBy(
            window_start("event_time", grid).alias("window_start"), *keys
        ).agg(*agg_exprs)
    windows = events.groupBy(stream_window("event_time", grid), *keys).agg(*agg_exprs)
    return windows.selectExpr(
        "window.start AS window_start", *keys, "events", *measures
    )


def explode_window_sizes(
    daily_totals: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Explode daily totals into the epoch-aligned window of each size, adding `window_days`.

    Aggregating the result computes all window sizes in one pass over the events, keeping them consistent.
    """
    exploded = daily_totals.withColumn(
        "window_days", F.explode(F.lit(list(window_days)))
    )
    return exploded.withColumn(
        "window_start",
        window_start_by_size("window_start", f"window_days * {DAY_MILLIS}L"),
    )


def window_start_by_size(
    time_col: str, size_millis: str, origin_millis: str = "0"
) -> Column:
    """Return the start of the window containing `time_col`, with size and origin given as per-row SQL expressions."""
    millis_sql = f"unix_millis({time_col})"
    return F.expr(
        f"timestamp_millis({millis_sql} - pmod({millis_sql} - {origin_millis}, {size_millis}))"
    )


def collect_day_ranges(
    df: DataFrame, time_col: str, max_ranges: int = 32
) -> list[tuple[int, int]]:
    """Return up to `max_ranges` half-open millisecond ranges covering the UTC days in the non-null `time_col`.

    Ranges are split at the largest gaps between days. Only distinct days are collected to the driver,
    so the collected size is bounded by the date range.
    """
    days = sorted(
        df.select(F.unix_millis(window_start(time_col, DAILY)))
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )
    gap_indices = [i for i in range(1, len(days)) if days[i] - days[i - 1] > DAY_MILLIS]
    boundaries = [
        0,
        *sorted(
            heapq.nlargest(
                max_ranges - 1, gap_indices, key=lambda i: days[i] - days[i - 1]
            )
        ),
        len(days),
    ]
    return [
        (days[start], days[end - 1] + DAY_MILLIS)
        for start, end in pairwise(boundaries)
        if start < end
    ]


def overlaps_sql(
    start: str, end: str, ranges: Sequence[tuple[int, int]], margin_millis: int = 0
) -> str:
    """Build a SQL predicate for whether `start` to `end` overlaps any range widened by `margin_millis`.

    The predicate can be pushed down to Parquet for data skipping.
    """
    predicates = (
        f"{end} >= timestamp_millis({low - margin_millis}) AND {start} < timestamp_millis({high + margin_millis})"
        for low, high in ranges
    )
    return " OR ".join(predicates) or "false"


def first_arrival_day(events: DataFrame) -> date | None:
    """Return the UTC event date of the first event to arrive, ordered by `received_at` and then `line_id`."""
    first_row = (
        events.orderBy("received_at", "line_id").select(utc_date("event_time")).first()
    )
    return first_row[0] if first_row else None

"""Gap-based sessionization of events.

Events in the same gap-sized time slot always share a session, so they are pre-aggregated. The per-key
window then processes at most one row per slot, regardless of how many events a hot key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebell.settings import MINUTE_MILLIS


def time_slot(gap_minutes: int) -> Column:
    return F.expr(
        f"floor(unix_millis(event_time) / {gap_minutes * MINUTE_MILLIS}) AS slot"
    )


def aggregate_slot_spans(
    events: DataFrame, keys: Sequence[str], gap_minutes: int, *measures: Column
) -> DataFrame:
    """Aggregate `measures` by key and `slot`, adding the first and last event times as `started_at` and `ended_at`."""
    bounds = [
        F.expr("min(event_time) AS started_at"),
        F.expr("max(event_time) AS ended_at"),
    ]
    return events.groupBy(*keys, time_slot(gap_minutes)).agg(*bounds, *measures)


def with_session_numbers(
    spans: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Add a per-key `session_no`, shared by spans that overlap or are linked by gaps of at most `gap_minutes`."""
    window_spec = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_count = F.expr(
        f"count_if(unix_millis(started_at) - unix_millis(reached) > {gap_minutes * MINUTE_MILLIS})"
    )
    return (
        spans.withColumn("reached", max_previous_end)
        .withColumn("session_no", boundary_count.over(window_spec))
        .drop("reached")
    )

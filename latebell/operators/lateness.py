"""Measure how far out of order a feed's events are, and how many would be dropped as late when a window closes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.operators.feeds import delay_events, reason_events
from latebell.operators.ordered import PRECEDING_ROWS_FRAME, Sequences
from latebell.operators.windows import aggregate_windows, explode_window_sizes
from latebell.settings import DAILY, DAY_MILLIS, STANDARD_WINDOW_DAYS
from latebell.workspace import checkpointed


def with_high_watermarks(events: DataFrame) -> DataFrame:
    """Add the high watermark `mark`: the maximum event time previously seen in the feed, null for its first event."""
    feeds, df = Sequences.ranged(
        checkpointed(events), ("feed",), ("received_at", "line_id")
    )
    block_summaries = feeds.summarise(df, newest="max(event_time)")
    df = feeds.inherit(
        df,
        block_summaries,
        earlier_mark=f"max(newest) {feeds.over_blocks(PRECEDING_ROWS_FRAME)}",
    )
    watermark = f"greatest(earlier_mark, max(event_time) {feeds.over_rows(PRECEDING_ROWS_FRAME)}) AS mark"
    return df.selectExpr(*events.columns, watermark)


def lateness_profile(
    delay_lines: DataFrame,
    reason_lines: DataFrame,
    window_days: Sequence[int] = STANDARD_WINDOW_DAYS,
) -> DataFrame:
    """Return total, out-of-order and late event counts and the maximum lag per feed, window size and window.

    An event is late if the watermark had already reached the end of its window when it arrived.
    """
    columns = ["line_id", "received_at", "event_time"]
    events = (
        delay_events(delay_lines)
        .selectExpr("'delay' AS feed", *columns)
        .unionByName(
            reason_events(reason_lines).selectExpr("'reason' AS feed", *columns)
        )
    )
    late_by_size = ", ".join(
        f"{days}, count_if(unix_millis(mark) div {days * DAY_MILLIS} > unix_millis(event_time) div {days * DAY_MILLIS})"
        for days in window_days
    )
    daily = aggregate_windows(
        with_high_watermarks(events),
        DAILY,
        ["feed"],
        out_of_order=F.expr("count_if(event_time < mark)"),
        late_by_size=F.expr(f"map({late_by_size})"),
        max_lag_millis=F.expr(
            "max(greatest(unix_millis(mark) - unix_millis(event_time), 0))"
        ),
    )
    return (
        explode_window_sizes(daily, window_days)
        .groupBy("feed", "window_days", "window_start")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("sum(out_of_order) AS out_of_order"),
            F.expr("sum(late_by_size[window_days]) AS late_events"),
            F.expr("max(max_lag_millis) AS max_lag_millis"),
        )
    )

"""Rewrite event feeds in event-time order so that no event is dropped as late data during a replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.operators.feeds import decode_delay_lines, decode_reason_lines
from latebell.operators.ordered import Sequences
from latebell.sources.sinks import write_lines
from latebell.workspace import stored

_DECODERS = {
    "delay": (decode_delay_lines, r"\A\S+\s\S+\s\S+"),
    "reason": (decode_reason_lines, r"\A\S+\s\S+"),
}
_ARRIVAL_ORDER_COLUMNS = ("received_at", "line_id")


def export_in_time_order(lines: DataFrame, feed: str, output: str) -> DataFrame:
    """Write the valid lines of the "delay" or "reason" feed sorted by event time, dropping unused fields.

    The output is globally sorted when its files are read in name order.
    Returns `feed, line_id, event_time` with each event's position in that order, `replay_no`, and its `arrival_no`.
    Both sorts are range-partitioned for parallelism; ties on event time are broken by arrival order.
    """
    decode, used_fields_regex = _DECODERS[feed]
    line = F.regexp_replace(
        F.regexp_extract("line_text", used_fields_regex, 0), r"\s", " "
    ).alias("line")
    events_df = (
        decode(lines)
        .where("valid")
        .select(F.lit(feed).alias("feed"), "event_time", *_ARRIVAL_ORDER_COLUMNS, line)
    )
    arrival_sequences, partitioned_df = Sequences.ranged(
        stored(events_df, "feed-events"), ("feed",), _ARRIVAL_ORDER_COLUMNS
    )
    numbered_df = stored(
        arrival_sequences.with_positions(partitioned_df, "arrival_no"), "feed-arrivals"
    )
    replay_sequences, partitioned_df = Sequences.ranged(
        numbered_df, ("feed",), ("event_time", "arrival_no")
    )
    write_lines(
        partitioned_df.sortWithinPartitions(*replay_sequences.order), "line", output
    )
    return replay_sequences.with_positions(partitioned_df, "replay_no").select(
        "feed", "line_id", "event_time", "replay_no", "arrival_no"
    )

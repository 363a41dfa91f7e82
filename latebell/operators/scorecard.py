"""Bus company scorecards: delays compared with peers for the same borough and reason, and filing latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.functions.times import parse_event_time, window_start
from latebell.operators.delay_statistics import is_plausible
from latebell.operators.ordered import ALL_ROWS_FRAME, Sequences
from latebell.settings import MINUTE_MILLIS, THIRTY_DAYS, Grid
from latebell.workspace import checkpointed

_COMPANY_KEYS = ["window_start", "company"]
_PEER_GROUP_KEYS = ["window_start", "boro", "reason"]


def compute_exact_medians(
    histogram: DataFrame, keys: Sequence[str], value_column: str, block_span: int
) -> DataFrame:
    """Compute each group's `median` from `events` counts per integer value, without sorting a group in one task."""
    sequences = Sequences.numbered(tuple(keys), (value_column,), block_span)
    rows = sequences.split(histogram)
    count_exprs = {
        "below": f"sum(n) {sequences.over_blocks()} - n",
        "total": f"sum(n) {sequences.over_blocks(ALL_ROWS_FRAME)}",
    }
    with_offsets = sequences.inherit(
        rows, sequences.summarise(rows, n="sum(events)"), **count_exprs
    )
    cumulative_counts = with_offsets.withColumn(
        "reached", F.expr(f"below + sum(events) {sequences.over_rows()}")
    )
    median_rows = cumulative_counts.where(
        "total BETWEEN 2 * (reached - events) AND 2 * reached"
    )
    return median_rows.groupBy(*keys).agg(F.avg(value_column).alias("median"))


def _compare_with_peers(delays: DataFrame) -> DataFrame:
    """Compute company and peer mean delays. Subtracting the company from its group's totals avoids a pairwise join."""
    group_totals = delays.groupBy(_PEER_GROUP_KEYS).agg(
        F.sum("events").alias("all_events"), F.sum("minutes").alias("all_minutes")
    )
    delays_with_peers = delays.join(checkpointed(group_totals), _PEER_GROUP_KEYS).where(
        "all_events > events"
    )
    return delays_with_peers.groupBy(_COMPANY_KEYS).agg(
        F.expr("sum(events) AS compared"),
        F.expr("sum(minutes) / sum(events) AS avg_delay"),
        F.expr(
            "sum(events * (all_minutes - minutes) / (all_events - events)) / sum(events) AS peer_delay"
        ),
    )


def compute_company_scores(events: DataFrame, grid: Grid = THIRTY_DAYS) -> DataFrame:
    """Compute the event count, mean delay, peer mean delay and median filing latency per window and company.

    Only plausible delays with a borough, a reason and at least one peer count towards `compared`.
    """
    event_metrics = events.select(
        window_start("event_time", grid).alias("window_start"),
        F.coalesce("company", F.lit("")).alias("company"),
        F.when(is_plausible("delay_minutes"), F.col("boro")).alias("boro"),
        "reason",
        "delay_minutes",
        (
            F.unix_millis(parse_event_time("created_on")) - F.unix_millis("event_time")
        ).alias("filing_millis"),
    )
    grouping_sets = [
        [*_COMPANY_KEYS, "boro", "reason"],
        [*_COMPANY_KEYS, "filing_millis"],
        _COMPANY_KEYS,
    ]
    aggregates = (
        "count(*) AS events",
        "sum(delay_minutes) AS minutes",
        "grouping(boro) + grouping(filing_millis) pooled",
    )
    totals = checkpointed(
        event_metrics.groupingSets(
            grouping_sets, *grouping_sets[0], "filing_millis"
        ).agg(*map(F.expr, aggregates))
    )
    delays = _compare_with_peers(
        totals.where("boro IS NOT NULL AND reason IS NOT NULL")
    )
    medians = compute_exact_medians(
        totals.where("filing_millis IS NOT NULL"),
        _COMPANY_KEYS,
        "filing_millis",
        MINUTE_MILLIS,
    )
    scores = (
        totals.where("pooled = 2")
        .join(delays, _COMPANY_KEYS, "left")
        .join(medians, _COMPANY_KEYS, "left")
    )
    return scores.fillna(0, ["compared"]).selectExpr(
        *_COMPANY_KEYS,
        "events",
        "compared",
        "avg_delay",
        "peer_delay",
        "median / 1000 AS median_filing_seconds",
    )

"""Borough delay statistics as typed columns, supplementing the formatted report lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.functions.delay_text import is_arrival_estimate, is_blank_delay
from latebell.functions.times import window_start
from latebell.operators.cleaning import incident_events
from latebell.operators.reports import collect_averages
from latebell.operators.windows import (
    aggregate_windows,
    first_arrival_day,
    explode_window_sizes,
)
from latebell.settings import (
    CHECKING_RULES,
    DAILY,
    EPOCH,
    STANDARD_WINDOW_DAYS,
    THIRTY_DAYS,
    Grid,
)
from latebell.workspace import cached, checkpointed, prepare_lookup_table

MAX_PLAUSIBLE_MINUTES = 300
MIN_PLAUSIBLE_MINUTES = 1


def is_plausible(minutes_col: str) -> Column:
    return F.expr(
        f"{minutes_col} BETWEEN {MIN_PLAUSIBLE_MINUTES} AND {MAX_PLAUSIBLE_MINUTES}"
    )


def averages_by_window_size(
    events: DataFrame, window_days: Sequence[int] = STANDARD_WINDOW_DAYS
) -> DataFrame:
    """Return the event count, total delay and mean delay per borough and window, for each window size."""
    daily = aggregate_windows(
        events, DAILY, ["boro"], total_delay=F.sum("delay_minutes")
    )
    totals = (
        explode_window_sizes(daily, window_days)
        .groupBy("window_days", "window_start", "boro")
        .agg(F.expr("sum(events) AS events"), F.expr("sum(total_delay) AS total_delay"))
    )
    return totals.selectExpr(
        "window_days",
        "window_start",
        f"timestamp_millis(unix_millis(window_start) + window_days * {DAILY.millis}L) AS window_end",
        "boro",
        "events",
        "total_delay",
        "total_delay / events AS avg_delay",
    )


def averages_from_first_day(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Return one row of borough means per window, aligning windows to midnight on the first received event's day."""
    daily = checkpointed(
        aggregate_windows(
            events,
            DAILY,
            ["boro"],
            total_delay=F.sum("delay_minutes"),
            first_in=F.min("received_at"),
        )
    )
    # Take the earliest arrival time from the daily totals, so the event lookup reads only the matching row groups.
    first_arrival_micros = daily.selectExpr(
        "coalesce(unix_micros(min(first_in)), 0)"
    ).first()[0]
    origin = first_arrival_day(
        events.where(f"received_at = timestamp_micros({first_arrival_micros})")
    )
    grid = Grid.of_days(window_days, origin or EPOCH)
    averages = daily.groupBy(
        window_start("window_start", grid).alias("window_start"), "boro"
    ).agg(
        F.expr("sum(events) AS events"),
        F.expr("sum(total_delay) / sum(events) AS avg_delay"),
    )
    return collect_averages(averages).selectExpr(
        f"int((unix_millis(window_start) - ({grid.origin_millis}L)) div {grid.millis}L) AS window_no",
        "window_start",
        "aggregate(pairs, 0L, (total, pair) -> total + pair.events) AS events",
        "pairs.boro AS boros",
        "pairs.avg_delay AS avg_delays",
    )


def extreme_delays(
    events: DataFrame,
    grid: Grid = THIRTY_DAYS,
    threshold: float = MAX_PLAUSIBLE_MINUTES,
) -> DataFrame:
    """Return events delayed over `threshold` minutes, with their borough's window mean with and without these outliers."""
    # Cache details only for outliers, so the other rows are parsed once and stay narrow.
    details = f"IF(delay_minutes > {threshold}, struct(incident_id, event_time, how_long_delayed), NULL) AS extreme"
    keys = ["window_start", "boro"]
    windowed = events.withColumn("window_start", window_start("event_time", grid))
    with cached(windowed.selectExpr(*keys, "delay_minutes", details)) as delays:
        means = delays.groupBy(*keys).agg(
            F.expr("avg(delay_minutes) AS avg_with"),
            F.expr("avg(delay_minutes) FILTER (WHERE extreme IS NULL) AS avg_without"),
        )
        outliers = delays.where("extreme IS NOT NULL").select(
            *keys, "delay_minutes", "extreme.*"
        )
        outliers_with_means = checkpointed(
            outliers.join(prepare_lookup_table(means), keys)
        )
    return outliers_with_means.select(
        "incident_id",
        "event_time",
        "window_start",
        "boro",
        "how_long_delayed",
        "delay_minutes",
        "avg_with",
        "avg_without",
    )


def compare_feed_and_checking_rules(
    raw: DataFrame, grid: Grid = DAILY, tolerance: float = 1e-6
) -> DataFrame:
    """Compare borough means under the checking rules with means that exclude blank delays and arrival estimates."""
    events = incident_events(raw, "boro", "delay_minutes", rules=CHECKING_RULES)
    in_feed = ~is_blank_delay("how_long_delayed") & ~is_arrival_estimate(
        "how_long_delayed"
    )
    means = aggregate_windows(
        events.withColumn("feed_minutes", F.when(in_feed, F.col("delay_minutes"))),
        grid,
        ["boro"],
        check_avg=F.avg("delay_minutes"),
        feed_events=F.count("feed_minutes"),
        feed_avg=F.avg("feed_minutes"),
    )
    status = f"""CASE WHEN feed_events = 0 THEN 'missing'
                      WHEN abs(check_avg - feed_avg) > {tolerance} THEN 'differs' ELSE 'same' END"""
    return means.withColumnRenamed("events", "check_events").withColumn(
        "status", F.expr(status)
    )

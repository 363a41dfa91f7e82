"""Structured rankings and their analysis over time: cutoff ties, rank changes and first-place streaks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebell.functions.times import utc_date
from latebell.operators.ordered import Sequences
from latebell.operators.ranking import (
    count_by_band,
    collect_rankings,
    get_band_ranking,
    top_n,
    top_n_with_total,
)
from latebell.operators.reports import count_reasons
from latebell.operators.windows import aggregate_windows, explode_window_sizes
from latebell.settings import (
    DAILY,
    DEFAULT_SETTINGS,
    SCHOOL_BANDS,
    STANDARD_WINDOW_DAYS,
    Band,
    Grid,
    ReportSettings,
)
from latebell.workspace import checkpointed, prepare_lookup_table

_RANKING_KEYS = ["window_start", "band"]


def top_reasons_by_window_size(
    events: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    window_days: Sequence[int] = STANDARD_WINDOW_DAYS,
) -> DataFrame:
    """Return the top reasons per window size, window and band, one row per rank, with the band's event total."""
    ranking_keys = ["window_days", *_RANKING_KEYS]
    daily_counts = count_by_band(events, DAILY, settings.bands, "reason")
    counts = (
        explode_window_sizes(daily_counts, window_days)
        .groupBy(*ranking_keys, "reason")
        .agg(F.expr("sum(events) AS events"))
    )
    ranked = top_n_with_total(
        counts,
        ranking_keys,
        "reason",
        settings.top_n,
        F.expr("sum(events) AS band_events"),
    )
    return ranked.select(*ranking_keys, "rank_no", "reason", "events", "band_events")


def top_routes(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the top routes by incident count per window, borough and band, with the number of affected routes."""
    ranking_keys = ["window_start", "boro", "band"]
    counts = count_by_band(events, settings.grid, settings.bands, "boro", "route_no")
    ranked = top_n_with_total(
        counts,
        ranking_keys,
        "route_no",
        settings.top_n,
        F.expr("count_if(events > 0) AS routes"),
    )
    return ranked.select(*ranking_keys, "rank_no", "route_no", "events", "routes")


def top_reasons_by_total_delay(
    events: DataFrame, grid: Grid, n: int = DEFAULT_SETTINGS.top_n
) -> DataFrame:
    """Return the top reasons by total delay per window and borough, with their share of the borough's delay."""
    ranking_keys = ["window_start", "boro"]
    totals = checkpointed(
        aggregate_windows(
            events, grid, ["boro", "reason"], lost_minutes=F.sum("delay_minutes")
        )
    )
    # Round the score so that floating-point summation order cannot affect tie-breaking.
    ranked = top_n_with_total(
        totals,
        ranking_keys,
        "reason",
        n,
        F.expr("sum(lost_minutes) AS all_minutes"),
        score="round(lost_minutes, 3)",
    )
    return ranked.selectExpr(
        *ranking_keys,
        "rank_no",
        "reason",
        "events",
        "lost_minutes",
        "try_divide(lost_minutes, all_minutes) AS share",
    )


def pivot_rankings_by_band(
    events: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot each window's two band rankings into the arrays `am` and `pm`, null for a band without events."""
    am_ranking, pm_ranking = (get_band_ranking(band.name) for band in settings.bands)
    rankings = collect_rankings(
        top_n(count_reasons(events, settings), _RANKING_KEYS, "reason", settings.top_n)
    )
    return rankings.withColumns({"am": am_ranking, "pm": pm_ranking}).selectExpr(
        "window_start",
        "IF(size(am) > 0, am, NULL) AS am",
        "IF(size(pm) > 0, pm, NULL) AS pm",
        "sort_array(array_intersect(am.reason, pm.reason)) AS in_both",
    )


def find_cutoff_ties(
    events: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all tied reasons for each ranking in which a tie spans the top-N cutoff."""
    n = settings.top_n
    counts = count_reasons(events, settings)
    cutoff_counts = (
        top_n(counts, _RANKING_KEYS, "reason", n + 1)
        .groupBy(*_RANKING_KEYS, "events")
        .agg(F.expr("min(rank_no) AS first_rank"), F.expr("max(rank_no) AS last_rank"))
        .where(f"first_rank <= {n} AND last_rank > {n}")
    )
    # A tie at a count of 1 can include the entire long tail of free-text reasons, so number the rows in blocks.
    tied_reasons = checkpointed(counts.join(cutoff_counts, [*_RANKING_KEYS, "events"]))
    sequences, partitioned_ties = Sequences.ranged(
        tied_reasons, tuple(_RANKING_KEYS), ("reason",)
    )
    ranked = sequences.with_positions(partitioned_ties, "place").selectExpr(
        *_RANKING_KEYS, "reason", "events", "int(first_rank + place - 1) AS rank_no"
    )
    return ranked.selectExpr("*", f"rank_no <= {n} AS reported")


def _shift_window_start(offset: int | str, grid: Grid) -> Column:
    return F.expr(
        f"timestamp_millis(unix_millis(window_start) + {offset} * {grid.millis}L)"
    )


def _rank_selected_reasons(selected_reasons: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank a few selected reasons per ranking, with no cutoff, by counting the reasons ranked at or above each.

    The selected reasons are joined to the counts as a lookup table and aggregated map-side, so a
    high-cardinality window is never sorted or shuffled to a single task.
    """
    other_counts = counts.selectExpr(
        *_RANKING_KEYS, "reason AS rival", "events AS rival_events"
    )
    rank_sql = "int(count_if(rival_events > events OR rival_events = events AND rival <= reason)) AS rank_no"
    selected_counts = prepare_lookup_table(
        counts.join(selected_reasons, [*_RANKING_KEYS, "reason"], "left_semi")
    )
    return (
        selected_counts.join(other_counts, _RANKING_KEYS)
        .groupBy(*_RANKING_KEYS, "reason", "events")
        .agg(F.expr(rank_sql))
    )


def compute_rank_changes(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """Compute the rank change of each reason in the top N of the current or immediately preceding window."""
    n, grid = settings.top_n, settings.grid
    counts = checkpointed(count_reasons(events, settings))
    selected_reasons = (
        top_n(counts, _RANKING_KEYS, "reason", n)
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .select(
            _shift_window_start("step", grid).alias("window_start"), "band", "reason"
        )
    )
    # Emit each rank twice: for its own window, and as the previous rank for the next window.
    exploded_ranks = _rank_selected_reasons(selected_reasons, counts).withColumn(
        "step", F.explode(F.lit([0, 1]))
    )
    rank_changes = exploded_ranks.groupBy(
        _shift_window_start("step", grid).alias("window_start"), "band", "reason"
    ).agg(
        F.expr("max(IF(step = 0, rank_no, NULL)) AS rank_no"),
        F.expr("max(IF(step = 0, events, 0)) AS events"),
        F.expr("max(IF(step = 1, rank_no, NULL)) AS previous_rank"),
        F.expr("max(IF(step = 1, events, 0)) AS previous_events"),
    )
    movement_sql = f"""CASE WHEN previous_rank IS NULL OR previous_rank > {n} THEN 'entered'
                        WHEN rank_no IS NULL OR rank_no > {n} THEN 'left'
                        WHEN rank_no < previous_rank THEN 'up'
                        WHEN rank_no > previous_rank THEN 'down' ELSE 'same' END"""
    return (
        rank_changes.where(f"rank_no <= {n} OR previous_rank <= {n}")
        .withColumn(
            "leader_events", F.max("events").over(Window.partitionBy(*_RANKING_KEYS))
        )
        .where("leader_events > 0")
        .drop("leader_events")
        .withColumn("movement", F.expr(movement_sql))
    )


def find_top_reason_streaks(
    events: DataFrame, bands: Sequence[Band] = SCHOOL_BANDS
) -> DataFrame:
    """Find streaks of days with the same top reason per borough and band. Days without events do not end a streak."""
    partition_keys = ["boro", "band"]
    daily_top_reasons = top_n(
        count_by_band(events, DAILY, bands, "boro", "reason"),
        ["window_start", *partition_keys],
        "reason",
        1,
    )
    # Each window partition has at most one row per day, so its size is bounded by the date range.
    day_window = Window.partitionBy(*partition_keys).orderBy("window_start")
    streaks = daily_top_reasons.withColumn(
        "last_leader", F.lag("reason").over(day_window)
    ).withColumn(
        "spell_no", F.count_if(F.expr("reason != last_leader")).over(day_window)
    )
    day = utc_date("window_start")
    totals = streaks.groupBy(*partition_keys, "spell_no", "reason").agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.expr("count(*) AS days_led"),
        F.expr("sum(events) AS events"),
    )
    return totals.select(
        *partition_keys, "first_day", "last_day", "reason", "days_led", "events"
    )

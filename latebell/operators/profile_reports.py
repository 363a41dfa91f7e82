"""Build average and ranking reports for multiple settings profiles in one pass over the events.

Events are pre-aggregated into time slices that never cross a window or band boundary of any profile.
Only these aggregates are replicated per profile, so adding a profile does not add a scan.
"""

from collections.abc import Mapping
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.functions.sql_text import literal
from latebell.functions.times import millis_of_day, window_label
from latebell.operators.ranking import collect_rankings, top_n
from latebell.operators.reports import (
    format_average_line,
    collect_averages,
    format_ranking_line,
)
from latebell.operators.windows import aggregate_windows, window_start_by_size
from latebell.settings import (
    DAILY,
    DAY_MILLIS,
    HOURLY,
    SCHOOL_BANDS,
    Grid,
    ReportSettings,
)

_PROFILE_TYPE = (
    "STRUCT<profile_name: STRING, size_millis: BIGINT, origin_millis: BIGINT, separator: STRING, top_n: INT, "
    "bands: ARRAY<STRUCT<band: STRING, band_start: INT, band_end: INT>>>"
)
_WINDOW_KEYS = ["profile_name", "size_millis", "separator", "window_start"]


def _common_grid(profiles: Mapping[str, ReportSettings]) -> Grid:
    return Grid(
        gcd(DAILY.hours, *(settings.grid.hours for settings in profiles.values()))
    )


def _explode_by_profile(
    slices: DataFrame, profiles: Mapping[str, ReportSettings]
) -> DataFrame:
    """Replicate each time slice per profile and align `window_start` to that profile's grid."""

    def profile_to_sql(name: str, settings: ReportSettings) -> str:
        bands_sql = ", ".join(
            f"({literal(band.name)}, {band.start_millis}, {band.end_millis})"
            for band in settings.bands
        )
        grid_sql = f"{settings.grid.millis}L, {settings.grid.origin_millis}L"
        return f"({literal(name)}, {grid_sql}, {literal(settings.separator)}, {settings.top_n}, array({bands_sql}))"

    profiles_sql = ", ".join(
        profile_to_sql(name, settings) for name, settings in profiles.items()
    )
    profile_slices = slices.selectExpr(
        "*", f"inline(CAST(array({profiles_sql}) AS ARRAY<{_PROFILE_TYPE}>))"
    )
    return profile_slices.withColumn(
        "window_start",
        window_start_by_size("window_start", "size_millis", "origin_millis"),
    )


def _window_label_column() -> Column:
    spans_whole_days = F.expr(f"size_millis % {DAY_MILLIS} = 0")
    return F.when(spans_whole_days, window_label("window_start", DAILY)).otherwise(
        window_label("window_start", HOURLY)
    )


def average_reports(
    events: DataFrame, profiles: Mapping[str, ReportSettings]
) -> DataFrame:
    """Build average reports from delay events as `profile_name, window_start, label, pairs, report_line`."""
    slices = aggregate_windows(
        events, _common_grid(profiles), ["boro"], total_delay=F.sum("delay_minutes")
    )
    averages = (
        _explode_by_profile(slices, profiles)
        .groupBy(*_WINDOW_KEYS, "boro")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("sum(total_delay) / sum(events) AS avg_delay"),
        )
    )
    labelled_windows = collect_averages(averages, _WINDOW_KEYS).withColumn(
        "label", _window_label_column()
    )
    return labelled_windows.select(
        "profile_name",
        "window_start",
        "label",
        "pairs",
        format_average_line("separator"),
    )


def ranking_reports(
    events: DataFrame, profiles: Mapping[str, ReportSettings]
) -> DataFrame:
    """Return `profile_name, window_start, report_line` from reason events. Every profile must have bands AM and PM."""
    bands = {band for settings in profiles.values() for band in settings.bands}
    boundaries = sorted(
        {
            boundary
            for band in bands
            for boundary in (band.start_millis, band.end_millis + 1)
        }
        | {0},
        reverse=True,
    )
    slice_start_sql = (
        "CASE "
        + " ".join(
            f"WHEN clock >= {boundary} THEN {boundary}" for boundary in boundaries
        )
        + " END"
    )
    sliced_events = events.withColumn("clock", millis_of_day("event_time")).withColumn(
        "edge", F.expr(slice_start_sql)
    )
    slices = aggregate_windows(
        sliced_events, _common_grid(profiles), ["edge", "reason"]
    )
    counts = (
        _explode_by_profile(slices, profiles)
        .selectExpr("*", "inline(bands)")
        .where("edge BETWEEN band_start AND band_end")
        .groupBy(*_WINDOW_KEYS, "top_n", "band", "reason")
        .agg(F.expr("sum(events) AS events"))
    )
    max_top_n = max((settings.top_n for settings in profiles.values()), default=1)
    ranked = top_n(counts, [*_WINDOW_KEYS, "band"], "reason", max_top_n).where(
        "rank_no <= top_n"
    )
    report_line = format_ranking_line("separator", [band.name for band in SCHOOL_BANDS])
    return (
        collect_rankings(ranked, _WINDOW_KEYS)
        .withColumn("label", _window_label_column())
        .select("profile_name", "window_start", report_line)
    )

"""Build the average and ranking reports, from per-key window aggregates to one text line per window.

Average report: `label,boro,mean,boro,mean`
Ranking report: `label,AM,reason,count,PM,reason,count`; an empty last band leaves a trailing separator.

With `checking=True`, every field ends with the separator and bands are separated by an empty field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.functions.sql_text import literal
from latebell.functions.times import band_names, window_label
from latebell.operators.ranking import count_by_band, collect_rankings, top_n
from latebell.operators.windows import aggregate_windows
from latebell.settings import Band, Grid, ReportSettings

DELAY_SECTION = "delay"


def boro_averages(events: DataFrame, grid: Grid) -> DataFrame:
    """Aggregate batch or streaming delay events into `window_start, boro, events, avg_delay`."""
    return aggregate_windows(events, grid, ["boro"], avg_delay=F.avg("delay_minutes"))


def count_reasons(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """Aggregate batch or streaming reason events into `window_start, band, reason, events`."""
    return count_by_band(events, settings.grid, settings.bands, "reason")


def build_report_entries(
    events: DataFrame, bands: Sequence[Band], *passthrough_columns: str
) -> DataFrame:
    """Explode each incident into entries for both reports so that they can share one aggregation.

    An entry has `event_time, section, label, minutes`: either a borough and its minutes in the "delay"
    section, or a reason in the section of each band that contains the incident.
    """
    sections = events.withColumn(
        "section",
        F.explode(F.array(F.lit(DELAY_SECTION), *band_names("event_time", bands))),
    )
    is_delay = f"section = '{DELAY_SECTION}'"
    value_exprs = (
        f"IF({is_delay}, boro, reason) AS label",
        f"IF({is_delay}, delay_minutes, NULL) AS minutes",
    )
    entries = sections.selectExpr(
        "event_time", "section", *value_exprs, *passthrough_columns
    )
    return entries.where(
        f"label IS NOT NULL AND (NOT {is_delay} OR minutes IS NOT NULL)"
    )


def collect_averages(
    averages: DataFrame, window_keys: Sequence[str] = ("window_start",)
) -> DataFrame:
    """Collect each window's averages into `pairs`, sorted by borough, giving one row per report line."""
    return averages.groupBy(*window_keys).agg(
        F.expr("sort_array(collect_list(struct(boro, events, avg_delay))) AS pairs")
    )


def format_average_line(
    separator_sql: str, decimals: int | None = None, checking: bool = False
) -> Column:
    """Format a `collect_averages` row with a `label` as `report_line`. The separator is a SQL expression."""
    mean_sql = (
        "string(pair.avg_delay)"
        if decimals is None
        else f"format_string('%.{decimals}f', pair.avg_delay)"
    )
    pairs_sql = f"flatten(transform(pairs, pair -> array(pair.boro, {mean_sql})))"
    return F.expr(
        f"concat_ws({separator_sql}, label, {pairs_sql}, IF({checking}, '', NULL)) AS report_line"
    )


def format_ranking_line(
    separator_sql: str, bands: Sequence[str], checking: bool = False
) -> Column:
    """Format a `collect_rankings` row with a `label` as `report_line`. The separator is a SQL expression."""
    fields = ["label"]
    for band_sql in map(literal, bands):
        band_entries_sql = f"filter(entries, entry -> entry.band = {band_sql})"
        fields += [
            band_sql,
            f"flatten(transform({band_entries_sql}, entry -> array(entry.reason, string(entry.events))))",
        ]
        if checking:
            fields.append("''")
    if not checking:
        fields.append(f"IF(size({fields[-1]}) = 0, '', NULL)")
    return F.expr(f"concat_ws({separator_sql}, {', '.join(fields)}) AS report_line")


def _window_label_column(settings: ReportSettings) -> Column:
    return window_label("window_start", settings.grid, settings.label_with_time)


def average_report(
    averages: DataFrame, settings: ReportSettings, checking: bool = False
) -> DataFrame:
    """Build the average report from `boro_averages` output as `window_start, pairs, label, report_line`."""
    labelled_windows = collect_averages(averages).withColumn(
        "label", _window_label_column(settings)
    )
    return labelled_windows.select(
        "*",
        format_average_line(literal(settings.separator), settings.decimals, checking),
    )


def explode_average_report(report: DataFrame) -> DataFrame:
    """Explode an average report to one row per window and borough; `pair_no` is the 1-based position in the line."""
    passthrough_columns = [
        name for name in report.columns if name not in ("pairs", "report_line")
    ]
    pairs = report.selectExpr(
        *passthrough_columns, "posexplode(pairs) AS (position, pair)"
    )
    return pairs.selectExpr(
        *passthrough_columns,
        "pair.boro",
        "position + 1 AS pair_no",
        "pair.events",
        "pair.avg_delay",
    )


def ranking_report(
    counts: DataFrame, settings: ReportSettings, checking: bool = False
) -> DataFrame:
    """Build the ranking report from `count_reasons` output as `window_start, entries, report_line`."""
    rankings = collect_rankings(
        top_n(counts, ["window_start", "band"], "reason", settings.top_n)
    )
    labelled_windows = rankings.withColumn("label", _window_label_column(settings))
    report_line = format_ranking_line(
        literal(settings.separator), [band.name for band in settings.bands], checking
    )
    return labelled_windows.select("window_start", "entries", report_line)

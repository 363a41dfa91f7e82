"""Event times, window starts and window labels, always in UTC."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from latebell.functions.sql_text import literal
from latebell.settings import DAY_MILLIS, HOUR_MILLIS, Band, Grid

_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{1,6}\z"
_LENGTH_THROUGH_MILLIS = len("yyyy-MM-ddTHH:mm:ss.SSS")


def parse_event_time(text: str) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss.f` as UTC, truncated to milliseconds. Other formats and invalid dates yield null."""
    timestamp_ntz = f"try_cast(left({text}, {_LENGTH_THROUGH_MILLIS}) AS TIMESTAMP_NTZ)"
    epoch_millis = (
        f"({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.001' SECOND"
    )
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_EVENT_TIME_PATTERN}' THEN timestamp_millis({epoch_millis}) END"
    )


def window_start(timestamp: str, grid: Grid) -> Column:
    """Return the start of the tumbling window in `grid` that contains `timestamp`."""
    epoch_millis = f"unix_millis({timestamp})"
    return F.expr(
        f"timestamp_millis({epoch_millis} - pmod({epoch_millis} - ({grid.origin_millis}L), {grid.millis}L))"
    )


def stream_window(timestamp: str, grid: Grid) -> Column:
    """Return the same window as `window_start`, but as a `(start, end)` struct so a watermark can close it."""
    return F.window(
        timestamp,
        f"{grid.hours} hours",
        startTime=f"{grid.origin_millis % grid.millis} milliseconds",
    )


def _utc_date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_millis({timestamp}) / {DAY_MILLIS})))"


def _millis_of_day_sql(timestamp: str) -> str:
    return f"pmod(unix_millis({timestamp}), {DAY_MILLIS})"


def utc_date(timestamp: str) -> Column:
    return F.expr(_utc_date_sql(timestamp))


def millis_of_day(timestamp: str) -> Column:
    return F.expr(_millis_of_day_sql(timestamp))


def hour_of_day(timestamp: str) -> Column:
    return F.expr(f"int({_millis_of_day_sql(timestamp)} div {HOUR_MILLIS})")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end` with microsecond precision."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def window_label(start: str, grid: Grid, with_time: bool | None = None) -> Column:
    """Format `start` as `dd-MM-yyyy`, adding `HH:mm:ss` if `with_time` (by default, if windows can start intraday)."""
    date_parts = ", ".join(
        f"{part}({_utc_date_sql(start)})" for part in ("day", "month", "year")
    )
    if grid.whole_days if with_time is None else not with_time:
        return F.expr(f"format_string('%02d-%02d-%04d', {date_parts})")
    return F.expr(
        f"format_string('%02d-%02d-%04d %02d:00:00', {date_parts}, {_millis_of_day_sql(start)} div {HOUR_MILLIS})"
    )


def band_names(timestamp: str, bands: Sequence[Band]) -> list[Column]:
    """Return one column per time band: the band's name if it contains `timestamp`, otherwise null."""
    return [
        F.expr(
            f"IF({_millis_of_day_sql(timestamp)} BETWEEN {band.start_millis} AND {band.end_millis}, {literal(band.name)}, NULL)"
        )
        for band in bands
    ]

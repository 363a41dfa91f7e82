"""User-configurable report settings: windows, time-of-day bands, ranking size and cleaning rules."""

import re
from dataclasses import dataclass
from datetime import date

MINUTE_MILLIS = 60_000
HOUR_MILLIS = 60 * MINUTE_MILLIS
DAY_MILLIS = 24 * HOUR_MILLIS
EPOCH = date(1970, 1, 1)

EXPORT_SEPARATOR = ";"

# Zero-based positions of the export record fields used by the reports.
EXPORT_POSITIONS = {
    "incident_id": 1,
    "reason": 5,
    "occurred_on": 7,
    "created_on": 8,
    "boro": 9,
    "how_long_delayed": 11,
}
CLEAN_TABLE_POSITIONS = {**EXPORT_POSITIONS, "bus_no": 3, "route_no": 4}


@dataclass(frozen=True)
class Grid:
    """Half-open tumbling windows of `hours` hours, extending in both directions from midnight UTC on `origin`."""

    hours: int
    origin: date = EPOCH

    def __post_init__(self) -> None:
        if self.hours < 1:
            raise ValueError(f"a window must last at least one hour, not {self.hours}")

    @classmethod
    def of_days(cls, days: int, origin: date = EPOCH) -> "Grid":
        return cls(24 * days, origin)

    @property
    def millis(self) -> int:
        return self.hours * HOUR_MILLIS

    @property
    def origin_millis(self) -> int:
        return (self.origin - EPOCH).days * DAY_MILLIS

    @property
    def whole_days(self) -> bool:
        return self.hours % 24 == 0


HOURLY = Grid(1)
DAILY = Grid.of_days(1)
WEEKLY = Grid.of_days(7)
THIRTY_DAYS = Grid.of_days(30)
STANDARD_WINDOW_DAYS = (1, 7, 30)

# Check reports align their windows to this date instead of the Unix epoch.
CHECKING_ORIGIN = date(2015, 8, 27)


def _parse_clock_millis(time_str: str | None) -> int:
    if not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]", time_str or ""):
        raise ValueError(f"a band bound must be written HH:mm, not {time_str!r}")
    return int(time_str[:2]) * HOUR_MILLIS + int(time_str[3:]) * MINUTE_MILLIS


@dataclass(frozen=True)
class Band:
    """A named UTC time-of-day range with inclusive bounds. It matches nothing if the start is after the end."""

    name: str
    start_millis: int
    end_millis: int

    @classmethod
    def between(cls, name: str, start: str | None, end: str | None) -> "Band":
        """Build a band from two `HH:mm` bounds."""
        return cls(name, _parse_clock_millis(start), _parse_clock_millis(end))


SCHOOL_BANDS = (
    Band.between("AM", "05:00", "11:59"),
    Band.between("PM", "12:00", "19:00"),
)


@dataclass(frozen=True)
class ReportSettings:
    """Windowing, ranking and formatting options for a report.

    decimals: number of decimal places used to format a mean; defaults to full precision.
    label_with_time: whether line labels include the time of day; by default, only if windows can start after midnight.
    """

    grid: Grid = DAILY
    bands: tuple[Band, ...] = SCHOOL_BANDS
    top_n: int = 3
    separator: str = ","
    decimals: int | None = None
    label_with_time: bool | None = None

    def __post_init__(self) -> None:
        if self.top_n < 1:
            raise ValueError(f"a ranking needs at least one place, not {self.top_n}")
        if not self.separator:
            raise ValueError("the field separator is empty")
        if not self.bands or len({band.name for band in self.bands}) < len(self.bands):
            raise ValueError(
                "a report needs at least one band, and each band its own name"
            )


@dataclass(frozen=True)
class DelayRules:
    """Cleaning rules for free-text delay values.

    skip_blank: treat null, empty or "0" as no reported delay; otherwise these count as 0 minutes.
    read_arrivals: convert arrival times such as "est 7:45am"; otherwise these are unparsable.
    single_precision: cast minutes to 32-bit floats to match feed consumers that use single precision.
    """

    skip_blank: bool = True
    read_arrivals: bool = True
    single_precision: bool = False


@dataclass(frozen=True)
class ReportLayout:
    """Report parsing options: a single-character separator and the marker fields that start a group."""

    separator: str = ","
    markers: tuple[str, ...] = ("AM", "PM")

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator == '"':
            raise ValueError(
                f"the separator must be one character other than a quote, not {self.separator!r}"
            )


@dataclass(frozen=True)
class LogLayout:
    """Throughput log parsing options: the record fields and the delimiter whose first character ends the header."""

    id_field: str = "id"
    value_fields: tuple[str, ...] = ("value",)
    header_end: str = "}["

    def __post_init__(self) -> None:
        if (
            not self.header_end
            or not self.value_fields
            or self.id_field in self.value_fields
        ):
            raise ValueError(
                "a log needs a text that ends its header, and value fields other than its id field"
            )


DEFAULT_LOG_LAYOUT = LogLayout()
DEFAULT_SETTINGS = ReportSettings()
DEFAULT_RULES = DelayRules()
CHECKING_RULES = DelayRules(skip_blank=False)
DEFAULT_LAYOUT = ReportLayout()

"""Load and validate named report settings profiles, stored as strings in a small table."""

import logging
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.sql import DataFrame, Row

from latebell.settings import Band, Grid, ReportSettings

log = logging.getLogger(__name__)

# Limits query plan size: all profiles in one pass over the events are embedded in its plan.
PROFILES_PER_PASS = 500

Profile = Mapping[str, str | None]


@dataclass(frozen=True)
class Profiles:
    """Parsed settings for valid profiles and error messages for rejected ones, keyed by profile name."""

    accepted: dict[str, ReportSettings]
    refused: dict[str, str]


def _parse_count(profile: Profile, field: str) -> int:
    text = profile.get(field)
    if not re.fullmatch(r"[0-9]{1,4}", text or "") or int(text) == 0:
        raise ValueError(f"{field} must be a number from 1 to 9999, not {text!r}")
    return int(text)


def average_settings(profile: Profile) -> ReportSettings:
    """Parse the average report settings. `win_hours` takes precedence over `win_days` if both are set."""
    if profile.get("win_hours") is not None:
        grid = Grid(_parse_count(profile, "win_hours"))
    else:
        grid = Grid.of_days(_parse_count(profile, "win_days"))
    return ReportSettings(grid, separator=profile.get("csv_sep") or "")


def ranking_settings(profile: Profile) -> ReportSettings:
    """Parse the ranking report settings: the average report settings plus the AM/PM bands and `top_n`."""
    bands = (
        Band.between("AM", profile.get("am_start"), profile.get("am_end")),
        Band.between("PM", profile.get("pm_start"), profile.get("pm_end")),
    )
    return replace(
        average_settings(profile), bands=bands, top_n=_parse_count(profile, "top_n")
    )


def _validate_profiles(
    rows: list[Row], parse: Callable[[Profile], ReportSettings]
) -> Profiles:
    profiles = Profiles({}, {})
    for row in rows:
        try:
            profiles.accepted[row.profile_name] = parse(row.asDict())
        except ValueError as error:
            log.warning("profile %s is refused: %s", row.profile_name, error)
            profiles.refused[row.profile_name] = str(error)
    return profiles


def load_profiles(
    df: DataFrame,
    parse: Callable[[Profile], ReportSettings],
    batch_size: int = PROFILES_PER_PASS,
) -> Iterator[Profiles]:
    """Validate profiles with `parse` in batches of `batch_size`. Invalid ones are logged without failing the rest."""
    rows = df.toLocalIterator()
    yield _validate_profiles(list(islice(rows, batch_size)), parse)
    while batch := list(islice(rows, batch_size)):
        yield _validate_profiles(batch, parse)

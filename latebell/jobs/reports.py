"""Jobs that publish the average and ranking reports over the full history."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from latebell.operators.checking import average_check, ranking_check
from latebell.operators.profile_reports import average_reports, ranking_reports
from latebell.operators.reports import (
    average_report,
    boro_averages,
    ranking_report,
    count_reasons,
)
from latebell.settings import DEFAULT_SETTINGS, ReportSettings
from latebell.sources.folders import Folder
from latebell.sources.profiles import (
    PROFILES_PER_PASS,
    Profiles,
    average_settings,
    load_profiles,
    ranking_settings,
)
from latebell.sources.sinks import partition_folder, write_lines, write_table
from latebell.workspace import checkpointed

ProfileReports = Callable[[DataFrame, Mapping[str, ReportSettings]], DataFrame]


def _publish(report: DataFrame, output: str) -> DataFrame:
    report = checkpointed(report)
    write_lines(report.sortWithinPartitions("window_start"), "report_line", output)
    return report


def publish_average_report(
    events: DataFrame, output: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write one line per window with the mean delay of each borough."""
    return _publish(
        average_report(boro_averages(events, settings.grid), settings), output
    )


def publish_ranking_report(
    events: DataFrame, output: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write one line per window with the top reasons in each band."""
    return _publish(ranking_report(count_reasons(events, settings), settings), output)


def publish_average_check(
    raw: DataFrame, output: str, rejected: str, settings: ReportSettings
) -> DataFrame:
    """Write the check variant of the average report to `output` and its rejected rows to `rejected`."""
    check = average_check(raw, settings)
    write_table(check.rejected, rejected)
    return _publish(check.report, output)


def publish_ranking_check(
    raw: DataFrame, output: str, rejected: str, settings: ReportSettings
) -> DataFrame:
    """Write the check variant of the ranking report to `output` and its rejected rows to `rejected`."""
    check = ranking_check(raw, settings)
    write_table(check.rejected, rejected)
    return _publish(check.report, output)


def _publish_profiles(
    events: DataFrame,
    batches: Iterable[Profiles],
    build_reports: ProfileReports,
    output: str,
) -> DataFrame:
    batches = list(batches)
    reports = reduce(
        DataFrame.unionByName,
        (checkpointed(build_reports(events, batch.accepted)) for batch in batches),
    )
    write_lines(
        reports.sortWithinPartitions("profile_name", "window_start"),
        "report_line",
        output,
        ["profile_name"],
    )
    for name in (name for batch in batches for name in batch.accepted):
        partition_folder(events.sparkSession, output, "profile_name", name).create()
    rejected_profiles = {
        name: cause for batch in batches for name, cause in batch.refused.items()
    }
    Folder(events.sparkSession, output).write_note(
        "_refused.json", json.dumps(rejected_profiles, indent=1, sort_keys=True)
    )
    return reports


def publish_average_profiles(
    events: DataFrame,
    profiles: DataFrame,
    output: str,
    per_pass: int = PROFILES_PER_PASS,
) -> DataFrame:
    """Write each valid profile's average report to `profile_name=<name>`, and rejected profiles to `_refused.json`."""
    return _publish_profiles(
        events,
        load_profiles(profiles, average_settings, per_pass),
        average_reports,
        output,
    )


def publish_ranking_profiles(
    events: DataFrame,
    profiles: DataFrame,
    output: str,
    per_pass: int = PROFILES_PER_PASS,
) -> DataFrame:
    """Write each valid profile's ranking report to `profile_name=<name>`, and rejected profiles to `_refused.json`.

    A profile with no events in its bands gets an empty partition directory.
    """
    return _publish_profiles(
        events,
        load_profiles(profiles, ranking_settings, per_pass),
        ranking_reports,
        output,
    )

"""Streaming jobs that maintain the delay and reason reports, updating a window when late events arrive.

Running aggregates live in Spark's state store. Ranking is not supported on streaming DataFrames, so each
micro-batch upserts the changed aggregates into a table and recomputes only the affected windows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebell.operators.cleaning import incident_events
from latebell.operators.feeds import delay_events, reason_events
from latebell.operators.reports import (
    average_report,
    explode_average_report,
    ranking_report,
    build_report_entries,
)
from latebell.operators.windows import aggregate_windows
from latebell.settings import DEFAULT_SETTINGS, HOURLY, Grid, ReportSettings
from latebell.sources.keyed_table import KeyedTable
from latebell.streaming.job import StreamJob, large_state_conf, store_totals

_TOTALS_SCHEMA = "window_start TIMESTAMP, section STRING, label STRING, events BIGINT, avg_delay DOUBLE"
_WINDOW_KEYS = ["window_start"]


def _totals_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/totals", _TOTALS_SCHEMA, ["window_start", "section", "label"]
    )


def _running_totals(entries: DataFrame, grid: Grid) -> DataFrame:
    return aggregate_windows(
        entries, grid, ["section", "label"], avg_delay=F.avg("minutes")
    )


def _upsert_and_read_windows(
    totals_table: KeyedTable, updates: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the updated totals and return all totals for the affected windows."""
    store_totals(totals_table, updates, batch_id)
    return totals_table.lookup(totals_table.history([batch_id]).select(*_WINDOW_KEYS))


class RevisedReports:
    """Maintains the average and ranking reports from a single stream of raw incidents."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: ReportSettings = DEFAULT_SETTINGS,
    ) -> None:
        self._output, self._settings = output, settings
        self._totals = _totals_table(spark, output)
        base_schema = "window_start TIMESTAMP, report_line STRING"
        pairs_field = (
            "pairs ARRAY<STRUCT<boro: STRING, events: BIGINT, avg_delay: DOUBLE>>"
        )
        entries_field = "entries ARRAY<STRUCT<band: STRING, rank_no: INT, reason: STRING, events: BIGINT>>"
        self._averages = KeyedTable(
            spark, f"{output}/delay", f"{base_schema}, {pairs_field}", _WINDOW_KEYS
        )
        self._rankings = KeyedTable(
            spark, f"{output}/reason", f"{base_schema}, {entries_field}", _WINDOW_KEYS
        )

    def job(self, raw_df: DataFrame) -> StreamJob:
        totals = _running_totals(
            build_report_entries(incident_events(raw_df), self._settings.bands),
            self._settings.grid,
        )
        return StreamJob(
            totals,
            self._output,
            self._revise,
            "update",
            large_state_conf(raw_df.sparkSession),
        )

    def read(self) -> DataFrame:
        """Return one row per report entry, as of the latest batch committed to both reports."""
        next_batch_id = max(self._rankings.versions(), default=-1) + 1
        delays = explode_average_report(self._averages.read(next_batch_id)).selectExpr(
            "window_start",
            "'delay' AS section",
            "pair_no AS entry_no",
            "boro AS entry_key",
            "events",
            "avg_delay",
        )
        reasons = self._rankings.read(next_batch_id).selectExpr(
            "window_start", "inline(entries) AS (section, entry_no, entry_key, events)"
        )
        return delays.unionByName(reasons, allowMissingColumns=True)

    def _revise(self, updates: DataFrame, batch_id: int) -> None:
        totals = _upsert_and_read_windows(self._totals, updates, batch_id)
        averages = totals.where("section = 'delay'").withColumnRenamed("label", "boro")
        self._averages.upsert(batch_id, average_report(averages, self._settings))
        counts = totals.where("section != 'delay'").withColumnsRenamed(
            {"section": "band", "label": "reason"}
        )
        self._rankings.upsert(batch_id, ranking_report(counts, self._settings))


class JoinedFeeds:
    """Joins the delay feed's average with the reason feed's top reason for each window.

    The feeds are unioned and aggregated in one query. This is equivalent to a full outer join on the window,
    but does not buffer events or wait for the slower feed.
    """

    def __init__(self, spark: SparkSession, output: str, grid: Grid = HOURLY) -> None:
        self._output, self._grid = output, grid
        self._totals = _totals_table(spark, output)
        schema = (
            "window_start TIMESTAMP, delay_events BIGINT, avg_delay DOUBLE, "
            "reason_events BIGINT, top_reason STRING, top_events BIGINT"
        )
        self._joined = KeyedTable(spark, f"{output}/joined", schema, _WINDOW_KEYS)

    def job(self, delay_lines: DataFrame, reason_lines: DataFrame) -> StreamJob:
        delays = delay_events(delay_lines).selectExpr(
            "event_time",
            "'delay' AS section",
            "'' AS label",
            "delay_minutes AS minutes",
        )
        reasons = reason_events(reason_lines).selectExpr(
            "event_time", "'reason' AS section", "reason AS label"
        )
        totals = _running_totals(
            delays.unionByName(reasons, allowMissingColumns=True), self._grid
        )
        return StreamJob(
            totals,
            self._output,
            self._revise,
            "update",
            large_state_conf(totals.sparkSession),
        )

    def read(self) -> DataFrame:
        return self._joined.read()

    def _revise(self, updates: DataFrame, batch_id: int) -> None:
        joined = (
            _upsert_and_read_windows(self._totals, updates, batch_id)
            .groupBy(*_WINDOW_KEYS)
            .agg(
                F.expr("sum(IF(section = 'delay', events, 0)) AS delay_events"),
                F.expr("max(avg_delay) AS avg_delay"),
                F.expr("sum(IF(section = 'reason', events, 0)) AS reason_events"),
                F.expr(
                    "min_by(label, (-events, label)) FILTER (WHERE section = 'reason') AS top_reason"
                ),
                F.expr("max(IF(section = 'reason', events, 0)) AS top_events"),
            )
        )
        self._joined.upsert(batch_id, joined)

"""Streaming average and ranking reports on line feeds. Each window is published once, when a newer event closes it.

Events for windows closed by an earlier micro-batch are dropped. Under the output directory, `lines`
contains the report as text and `windows` contains the same rows as JSON records.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latebell.operators.feeds import delay_events, reason_events
from latebell.operators.ranking import assign_bands
from latebell.operators.reports import (
    average_report,
    boro_averages,
    ranking_report,
    count_reasons,
)
from latebell.operators.windows import aggregate_windows
from latebell.settings import DEFAULT_SETTINGS, ReportSettings
from latebell.sources.folders import Folder
from latebell.sources.keyed_table import KeyedTable
from latebell.sources.sinks import (
    append_batch,
    batch_path,
    publish_text,
    overwrite_batches,
)
from latebell.streaming.job import (
    SINGLE_WATERMARK_CONF,
    EndOfInput,
    StreamJob,
    large_state_conf,
    small_state_conf,
)
from latebell.workspace import checkpointed

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _WindowReport:
    """Base class for append-mode reports, whose windows never reopen once closed.

    If `quiet_after` is set (e.g. "1 hour"), a window closes that long after its end in processing time, even if
    the feed is idle. Use it only for live feeds, as any replayed history would be dropped as late.
    """

    spark: SparkSession
    output: str
    settings: ReportSettings = DEFAULT_SETTINGS
    quiet_after: str | None = None

    def _job(
        self,
        events: DataFrame,
        key_col: str,
        aggregate: Transform,
        build_report: Transform,
        state_conf: Mapping[str, str],
    ) -> StreamJob:
        lines_dir = Folder(self.spark, f"{self.output}/lines").create()
        json_expr = "to_json(struct(unix_millis(window_start) AS start_millis, * EXCEPT (window_start)))"

        def publish(closed_windows: DataFrame, batch_id: int) -> None:
            # Write both formats in one job and commit them with one rename; a second rename publishes the text.
            report_df = build_report(closed_windows.where(f"{key_col} IS NOT NULL"))
            stacked_df = report_df.selectExpr(
                "window_start",
                f"stack(2, 'text', report_line, 'json', {json_expr}) AS (form, line)",
            )
            sorted_df = stacked_df.sortWithinPartitions("form", "window_start").drop(
                "window_start"
            )
            batch_dir = append_batch(
                sorted_df,
                f"{self.output}/windows",
                batch_id,
                "text",
                partition_by=["form"],
            )
            if (text_dir := Folder(self.spark, batch_dir.child("form=text"))).exists():
                publish_text(text_dir, batch_path(lines_dir.path, batch_id))

        if self.quiet_after:
            rate_stream = self.spark.readStream.format("rate").load()
            heartbeats = rate_stream.selectExpr(
                f"timestamp - INTERVAL {self.quiet_after} AS event_time"
            )
            events = events.unionByName(heartbeats, allowMissingColumns=True)
        end_of_input = EndOfInput(self.spark, self.output)
        conf = {**SINGLE_WATERMARK_CONF, **state_conf}
        return StreamJob(
            aggregate(end_of_input.watermarked(events, "0 seconds")),
            self.output,
            publish,
            "append",
            conf,
            end_of_input,
        )

    def _published(self, fields: str) -> DataFrame:
        """Return `window_start`, the given `fields` and `batch` for every published line."""
        windows_dir = Folder(self.spark, f"{self.output}/windows").create()
        schema = f"start_millis BIGINT, {fields}, batch BIGINT, form STRING"
        records = self.spark.read.json(windows_dir.path, schema).where("form = 'json'")
        return records.selectExpr(
            "timestamp_millis(start_millis) AS window_start",
            "* EXCEPT (start_millis, form)",
        )


class AverageReportStream(_WindowReport):
    """Reports the average delay per borough and window from a delay feed."""

    def job(self, lines: DataFrame, single_precision: bool = False) -> StreamJob:
        """Build the job. With `single_precision`, delay minutes are cast to 32-bit floats before averaging."""
        return self._job(
            delay_events(lines, single_precision).select(
                "event_time", "boro", "delay_minutes"
            ),
            "boro",
            lambda events: boro_averages(events, self.settings.grid),
            lambda averages: average_report(averages, self.settings),
            small_state_conf(self.spark),
        )

    def read(self) -> DataFrame:
        """Return the rows published so far, in the format of `average_report`."""
        pairs_field = (
            "pairs ARRAY<STRUCT<boro: STRING, events: BIGINT, avg_delay: DOUBLE>>"
        )
        return self._published(f"{pairs_field}, label STRING, report_line STRING").drop(
            "batch"
        )


class RankingReportStream(_WindowReport):
    """Reports the top reasons per band and window from a reason feed."""

    def job(self, lines: DataFrame) -> StreamJob:
        events = reason_events(lines).select("event_time", "reason")
        return self._job(
            events, "reason", self._counts, self._report, large_state_conf(self.spark)
        )

    def read(self) -> DataFrame:
        """Return `window_start, report_line` for the report so far, with any repairs applied."""
        return self._repaired(self._published("report_line STRING").drop("batch"))

    def repair(self, all_lines: DataFrame) -> DataFrame:
        """Recompute closed windows and upsert the lines affected by dropped late events. Rerunning is a no-op.

        Returns `window_start, streamed_line, full_line` and `late_events`, the window's count of dropped events
        that fall in a band. Incorrect lines are replaced in place in the text output, and missing lines are added
        under a negative batch ID. Windows the stream may still publish are skipped, so it can run concurrently.
        """
        input_ended = EndOfInput(self.spark, self.output).confirmed
        published_df = checkpointed(
            self._published("report_line STRING, events BIGINT")
        )
        counts = count_reasons(reason_events(all_lines), self.settings)
        if not input_ended:
            latest_start_millis = published_df.agg(
                F.max(F.unix_millis("window_start"))
            ).first()[0]
            counts = counts.where(
                F.unix_millis("window_start") <= F.lit(latest_start_millis)
            )
        counts = checkpointed(counts)
        repairs_table = self._repairs()
        version = len(repairs_table.versions()) + 1
        recomputed_df = ranking_report(counts, self.settings).selectExpr(
            "window_start", "report_line AS full_line"
        )
        signed_counts = counts.select("window_start", "events").union(
            published_df.selectExpr("window_start", "-events")
        )
        late_counts = signed_counts.groupBy("window_start").agg(
            F.sum("events").alias("late_events")
        )
        joined_df = (
            self._repaired(published_df.drop("events"))
            .join(recomputed_df, "window_start", "full")
            .fillna(-version, ["batch"])
        )
        comparison_df = checkpointed(
            joined_df.join(late_counts, "window_start", "left")
        )
        mismatches = comparison_df.where(
            "full_line IS NOT NULL AND NOT report_line <=> full_line"
        )
        if not mismatches.isEmpty():
            # Write the text first, so a repair interrupted before the upsert commits is retried by the next call.
            corrected_df = comparison_df.withColumn(
                "report_line", F.coalesce("full_line", "report_line")
            )
            affected_batches = corrected_df.join(
                mismatches.select("batch"), "batch", "left_semi"
            ).repartition("batch")
            overwrite_batches(
                affected_batches.sortWithinPartitions("batch", "window_start"),
                "report_line",
                f"{self.output}/lines",
            )
            repairs_table.upsert(
                version, mismatches.withColumn("report_line", F.col("full_line"))
            )
        return mismatches.selectExpr(
            "window_start", "report_line AS streamed_line", "full_line", "late_events"
        )

    def _counts(self, events: DataFrame) -> DataFrame:
        """Count reasons like `count_reasons`, adding each window's total under a null band that report lines omit."""
        banded_df = assign_bands(events, self.settings.bands)
        stacked_df = banded_df.selectExpr(
            "event_time",
            "stack(2, band, reason, NULL, left(reason, 0)) AS (band, reason)",
        )
        return aggregate_windows(stacked_df, self.settings.grid, ["band", "reason"])

    def _report(self, counts: DataFrame) -> DataFrame:
        total_expr = "filter(entries, entry -> entry.band IS NULL)[0].events AS events"
        return ranking_report(counts, self.settings).selectExpr(
            "window_start", "report_line", total_expr
        )

    def _repairs(self) -> KeyedTable:
        schema = "window_start TIMESTAMP, report_line STRING, batch BIGINT"
        return KeyedTable(
            self.spark, f"{self.output}/repairs", schema, ["window_start"]
        )

    def _repaired(self, lines: DataFrame) -> DataFrame:
        repairs = self._repairs().read().select(lines.columns)
        return lines.join(repairs, "window_start", "left_anti").unionByName(repairs)


class LiveReports:
    """Runs both reports on unbounded feeds, writing to `<output>/delay` and `<output>/reason`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: ReportSettings = DEFAULT_SETTINGS,
        quiet_after: str | None = None,
    ) -> None:
        self.averages = AverageReportStream(
            spark, f"{output}/delay", settings, quiet_after
        )
        self.rankings = RankingReportStream(
            spark, f"{output}/reason", settings, quiet_after
        )

    def start(
        self, delay_lines: DataFrame, reason_lines: DataFrame, every: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Publish closed windows once per trigger interval, until the returned queries are stopped."""
        return [
            self.averages.job(delay_lines).start(every),
            self.rankings.job(reason_lines).start(every),
        ]

    def read(self) -> DataFrame:
        """Return all lines published so far as `report, window_start, report_line`."""
        delays = self.averages.read().selectExpr(
            "'delay' AS report", "window_start", "report_line"
        )
        return delays.unionByName(
            self.rankings.read().selectExpr("'reason' AS report", "*")
        )

"""Streaming jobs for incident exports: ingestion, deduplication and route disruption sessionization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latebell.functions.labels import null_to_empty
from latebell.functions.times import window_start
from latebell.operators.cleaning import (
    CLEAN_COLUMNS,
    incident_events,
    scan_records,
    with_clean_labels,
    with_validation_status,
)
from latebell.operators.sessions import aggregate_slot_spans, with_session_numbers
from latebell.operators.windows import collect_day_ranges, overlaps_sql
from latebell.settings import CLEAN_TABLE_POSITIONS, DAILY, MINUTE_MILLIS
from latebell.sources.keyed_table import KeyedTable, filter_matching_rows
from latebell.sources.sinks import append_batch, read_batches
from latebell.sources.text_files import number_lines
from latebell.streaming.job import StreamJob
from latebell.workspace import cached


class ExportIngest:
    """Ingests export files, appending valid records to `<output>/incidents` and the rest to `<output>/quarantine`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output

    def job(self, lines: DataFrame) -> StreamJob:
        """Build the job. `lines` must have `file_name, line_no, line_text` or come from `stream_file_lines`.

        If the `delivery_no` column is missing, it defaults to the micro-batch ID.
        """
        return StreamJob(lines, self._output, self._append)

    def read(self) -> DataFrame:
        """Return per-file statistics on stored and quarantined records, computed from the written rows."""
        incidents = read_batches(
            self._spark,
            f"{self._output}/incidents",
            "file_name STRING, event_time TIMESTAMP, delay_minutes DOUBLE",
        )
        quarantined_df = read_batches(
            self._spark, f"{self._output}/quarantine", "file_name STRING, cause STRING"
        )
        return (
            incidents.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.expr("count(event_time) AS stored"),
                F.expr("count_if(cause = 'malformed') AS malformed"),
                F.expr("count_if(cause = 'timestamp') AS bad_timestamp"),
                F.expr("count(delay_minutes) AS with_delay"),
                F.expr("min(event_time) AS first_event"),
                F.expr("max(event_time) AS last_event"),
            )
        )

    def _append(self, lines: DataFrame, batch_id: int) -> None:
        numbered_df = lines if "line_no" in lines.columns else number_lines(lines)
        delivery_df = (
            numbered_df
            if "delivery_no" in lines.columns
            else numbered_df.withColumn("delivery_no", F.lit(batch_id))
        )
        parsed_df = with_clean_labels(
            with_validation_status(scan_records(delivery_df, CLEAN_TABLE_POSITIONS))
        )
        records = parsed_df.withColumn(
            "event_day", window_start("event_time", DAILY)
        ).selectExpr(
            *CLEAN_COLUMNS,
            "file_name",
            "line_no",
            "CASE WHEN status = 'malformed' THEN status WHEN event_time IS NULL THEN 'timestamp' END AS cause",
            "IF(event_time IS NULL, line_text, NULL) AS line_text",
        )
        with cached(records):
            valid_df = records.where("cause IS NULL").drop("cause", "line_text")
            append_batch(valid_df, f"{self._output}/incidents", batch_id)
            invalid_df = records.where("cause IS NOT NULL").select(
                "file_name", "line_no", "cause", "line_text"
            )
            append_batch(invalid_df, f"{self._output}/quarantine", batch_id)


class IncidentDeduplicator:
    """Appends each distinct incident record to `<output>/records` the first time it is delivered.

    Duplicates can arrive at any time, so Spark's deduplication state would grow into a second copy of the
    table, and all copies of a record would be shuffled to one task. The output table serves as the state instead:
    each batch is deduplicated and checked against the existing records with the same incident IDs.
    """

    _TEXTS = ("occurred_on", "created_on", "boro", "reason", "how_long_delayed")

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output

    def job(self, raw_df: DataFrame) -> StreamJob:
        records = raw_df.select(
            "incident_id",
            *(null_to_empty(name).alias(name) for name in self._TEXTS),
            "delivery_no",
        )
        return StreamJob(records, self._output, self._append)

    def read(self, before: int | None = None) -> DataFrame:
        text_fields = ", ".join(f"{name} STRING" for name in self._TEXTS)
        schema = f"incident_id BIGINT, {text_fields}, first_delivery INT"
        return read_batches(self._spark, f"{self._output}/records", schema, before)

    def _append(self, records: DataFrame, batch_id: int) -> None:
        existing_records = filter_matching_rows(
            self.read(before=batch_id), records.select("incident_id")
        )
        distinct_records = (
            records.unionByName(existing_records, allowMissingColumns=True)
            .groupBy("incident_id", *self._TEXTS)
            .agg(
                F.expr("min(delivery_no) AS first_delivery"),
                F.expr("count(first_delivery) AS stored"),
            )
        )
        append_batch(
            distinct_records.where("stored = 0").drop("stored"),
            f"{self._output}/records",
            batch_id,
        )


class RouteDisruptions:
    """Maintains a table of incident sessions per route, with a session gap of `gap_minutes`.

    Spark's session windows require a watermark and send all events of a hot route to one task. Instead, each batch
    is pre-aggregated into time slots and merged with the stored sessions for its routes and days, so an
    arbitrarily late event can still extend a session or merge two.
    """

    def __init__(self, spark: SparkSession, output: str, gap_minutes: int = 30) -> None:
        self._output = output
        self._gap_minutes = gap_minutes
        schema = "route_no STRING, started_at TIMESTAMP, ended_at TIMESTAMP, events BIGINT, total_delay DOUBLE"
        keys = ["route_no", "started_at"]
        self._chains = KeyedTable(
            spark, f"{output}/chains", schema, keys, sorted_by=["started_at"]
        )

    def job(self, raw_df: DataFrame) -> StreamJob:
        events = incident_events(raw_df, "route_no").select(
            "route_no", "event_time", "delay_minutes"
        )
        return StreamJob(events, self._output, self._merge)

    def read(self) -> DataFrame:
        """Return the disruptions, defined as sessions with at least two events."""
        return self._chains.read().where("events >= 2")

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.expr("count(*) AS events"),
            F.expr("sum(delay_minutes) AS total_delay"),
        ]
        with cached(
            aggregate_slot_spans(events, ["route_no"], self._gap_minutes, *agg_exprs)
        ) as new_spans:
            # A slot can end up to one gap after the day it starts on, and merge with a session one more gap away.
            margin_millis = 2 * self._gap_minutes * MINUTE_MILLIS
            overlap_filter = overlaps_sql(
                "started_at",
                "ended_at",
                collect_day_ranges(new_spans, "started_at"),
                margin_millis,
            )
            existing_sessions = self._chains.lookup(
                new_spans.select("route_no"), before=batch_id, where=overlap_filter
            )
            spans = new_spans.unionByName(
                existing_sessions, allowMissingColumns=True
            ).withColumn("is_new", F.isnotnull("slot"))
            ordered_window = Window.partitionBy("route_no", "session_no").orderBy(
                "started_at", "is_new"
            )
            session_frame = ordered_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            merged_df = with_session_numbers(
                spans, ["route_no"], self._gap_minutes
            ).withColumns(
                {
                    "ended_at": F.max("ended_at").over(session_frame),
                    "events": F.sum("events").over(session_frame),
                    "total_delay": F.sum("total_delay").over(session_frame),
                    "changed": F.max("is_new").over(session_frame),
                    "absorbed": F.row_number().over(ordered_window) > 1,
                }
            )
            # Upsert each changed session under its first span's key, and delete the stored sessions merged into it.
            changes = merged_df.where("changed AND NOT (absorbed AND is_new)")
            self._chains.upsert(batch_id, changes, delete_where="absorbed")

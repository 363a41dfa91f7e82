"""Streaming delay aggregations per borough, with alternatives to silently dropping late events."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from latebell.functions.times import hour_of_day, stream_window, window_start
from latebell.operators.feeds import delay_events
from latebell.operators.reports import boro_averages
from latebell.operators.windows import aggregate_windows
from latebell.settings import DAILY, DAY_MILLIS, HOURLY, Grid
from latebell.sources.folders import Folder
from latebell.sources.keyed_table import KeyedTable
from latebell.sources.sinks import append_batch, read_batches
from latebell.streaming.job import (
    CHAINED_WINDOWS_CONF,
    SINGLE_WATERMARK_CONF,
    EndOfInput,
    StreamJob,
    small_state_conf,
    store_totals,
)
from latebell.workspace import cached

# Exceeds the range of valid feed timestamps, so no event is late and windows close only at the end of input.
MAX_WATERMARK_DELAY = "150000 days"

_KEYS = ["window_start", "boro"]


def _build_upsert_job(totals: DataFrame, output: str, table: KeyedTable) -> StreamJob:
    return StreamJob(
        totals,
        output,
        partial(store_totals, table),
        "update",
        small_state_conf(totals.sparkSession),
    )


class RunningAverages:
    """Maintains a table of borough averages that includes open windows and accepts arbitrarily late events."""

    def __init__(self, spark: SparkSession, output: str, grid: Grid = DAILY) -> None:
        self._output, self._grid = output, grid
        schema = (
            "window_start TIMESTAMP, boro STRING, events BIGINT, avg_delay DOUBLE, "
            "first_delivery INT, last_delivery INT"
        )
        self._table = KeyedTable(spark, f"{output}/averages", schema, _KEYS)

    def job(self, lines: DataFrame) -> StreamJob:
        """Build the job. `first_delivery` and `last_delivery` are null if `lines` has no `delivery_no` column."""
        delivery_no = F.expr(
            "delivery_no" if "delivery_no" in lines.columns else "int(NULL)"
        )
        totals = aggregate_windows(
            delay_events(lines),
            self._grid,
            ["boro"],
            avg_delay=F.avg("delay_minutes"),
            first_delivery=F.min(delivery_no),
            last_delivery=F.max(delivery_no),
        )
        return _build_upsert_job(totals, self._output, self._table)

    def read(self) -> DataFrame:
        return self._table.read()


class SlidingAverages:
    """Maintains a table of borough averages over multi-day sliding windows, one starting each midnight."""

    def __init__(self, spark: SparkSession, output: str, days: int = 7) -> None:
        self._output, self._days = output, days
        schema = (
            "window_start TIMESTAMP, window_end TIMESTAMP, boro STRING, "
            "events BIGINT, avg_delay DOUBLE, max_delay DOUBLE"
        )
        self._table = KeyedTable(spark, f"{output}/averages", schema, _KEYS)

    def job(self, lines: DataFrame) -> StreamJob:
        totals = (
            delay_events(lines)
            .groupBy(F.window("event_time", f"{self._days} days", "1 day"), "boro")
            .agg(
                F.expr("count(*) AS events"),
                F.expr("avg(delay_minutes) AS avg_delay"),
                F.expr("max(delay_minutes) AS max_delay"),
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "* EXCEPT (window)",
            )
        )
        return _build_upsert_job(totals, self._output, self._table)

    def read(self) -> DataFrame:
        return self._table.read()


class PeakHours:
    """Computes each borough's daily peak hour and highest hourly average delay using chained window aggregations."""

    _SCHEMA = (
        "window_start TIMESTAMP, boro STRING, active_hours INT, events BIGINT, "
        "peak_hour INT, peak_events BIGINT, worst_hourly_avg DOUBLE"
    )

    def __init__(
        self, spark: SparkSession, output: str, lateness: str = MAX_WATERMARK_DELAY
    ) -> None:
        self._spark = spark
        self._output = output
        self._lateness = lateness

    def job(self, lines: DataFrame) -> StreamJob:
        end_of_input = EndOfInput(self._spark, self._output)
        events = end_of_input.watermarked(
            delay_events(lines).select("event_time", "boro", "delay_minutes"),
            self._lateness,
        )
        hourly_stats = (
            events.groupBy(stream_window("event_time", HOURLY), "boro")
            .agg(
                F.expr("count(*) AS events"), F.expr("avg(delay_minutes) AS avg_delay")
            )
            .withColumn("hour", hour_of_day("window.start"))
        )
        daily_stats = hourly_stats.groupBy(stream_window("window", DAILY), "boro").agg(
            F.expr("int(count(*)) AS active_hours"),
            F.expr("sum(events) AS events"),
            F.expr("max_by(hour, events * 24 - hour) AS peak_hour"),
            F.expr("max(events) AS peak_events"),
            F.expr("max(avg_delay) AS worst_hourly_avg"),
        )
        result_df = daily_stats.selectExpr(
            "window.start AS window_start", "* EXCEPT (window)"
        )
        conf = {**CHAINED_WINDOWS_CONF, **small_state_conf(self._spark)}
        return StreamJob(
            result_df,
            self._output,
            f"{self._output}/days",
            "append",
            conf,
            end_of_input,
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._SCHEMA).parquet(f"{self._output}/days")


class GracePeriodAverages:
    """Computes borough averages on an unbounded feed, keeping windows open `grace_days` longer for late events.

    Closed windows are appended to `<output>/averages`, and events that miss the grace period to `<output>/late`.
    Spark drops those silently, so a copy of the events bypasses the aggregation and the sink checks it against
    the same watermark. To derive that watermark, the sink persists the maximum event time of all earlier batches.
    """

    def __init__(
        self, spark: SparkSession, output: str, grid: Grid = DAILY, grace_days: int = 7
    ) -> None:
        self._spark = spark
        self._output = output
        self._grid = grid
        self._grace_days = grace_days
        self._newest_by_batch = Folder(spark, f"{output}/newest-event")

    def job(self, lines: DataFrame) -> StreamJob:
        events = delay_events(lines).select("event_time", "boro", "delay_minutes")
        closed_windows = boro_averages(
            events.withWatermark("event_time", f"{self._grace_days} days"), self._grid
        )
        passthrough_events = events.withColumn(
            "window_start", window_start("event_time", self._grid)
        )
        combined_df = closed_windows.unionByName(
            passthrough_events, allowMissingColumns=True
        )
        return StreamJob(
            combined_df,
            self._output,
            self._append,
            "append",
            {**SINGLE_WATERMARK_CONF, **small_state_conf(self._spark)},
        )

    def read(self) -> DataFrame:
        """Return `events`, `avg_delay` and the `dropped` late-event count for each closed window and borough."""
        key_schema = "window_start TIMESTAMP, boro STRING"
        averages = read_batches(
            self._spark,
            f"{self._output}/averages",
            f"{key_schema}, events BIGINT, avg_delay DOUBLE",
        )
        late_events = read_batches(self._spark, f"{self._output}/late", key_schema)
        dropped_counts = late_events.groupBy(*_KEYS).agg(F.expr("count(*) AS dropped"))
        return averages.join(dropped_counts, _KEYS, "full").fillna(
            0, ["events", "dropped"]
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        max_event_millis = (
            int(self._newest_by_batch.read_note(str(batch_id - 1))) if batch_id else 0
        )
        cutoff_millis = (
            max_event_millis - self._grace_days * DAY_MILLIS - self._grid.millis
        )
        observation = Observation()
        observed_df = batch_df.observe(
            observation, F.expr("max(unix_millis(event_time)) AS newest")
        )
        with cached(
            observed_df.where(
                f"event_time IS NULL OR unix_millis(window_start) <= {cutoff_millis}"
            )
        ) as output_df:
            late_events = output_df.where("event_time IS NOT NULL").select(
                *_KEYS, "event_time", "delay_minutes"
            )
            append_batch(late_events, f"{self._output}/late", batch_id)
            closed_windows = output_df.where("event_time IS NULL").select(
                *_KEYS, "events", "avg_delay"
            )
            append_batch(closed_windows, f"{self._output}/averages", batch_id)
        self._newest_by_batch.write_note(
            str(batch_id), str(max(max_event_millis, observation.get["newest"] or 0))
        )

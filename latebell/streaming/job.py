"""Run a streaming query indefinitely, over the currently available data, or to the end of a bounded input."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latebell.session import with_session_conf
from latebell.sources.folders import Folder
from latebell.sources.keyed_table import KeyedTable
from latebell.sources.sinks import consume_batch

BatchSink = Callable[[DataFrame, int], None]

# By default Spark filters late events using the previous batch's watermark, so that stateful operators can be
# chained. With a single operator, this setting drops an event as soon as any earlier batch has closed its window.
SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
CHAINED_WINDOWS_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "true"}

# On a local filesystem, Spark's default checkpoint file manager spawns several shell processes per file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

STATE_PARTITIONS_SETTING = "spark.latebell.statePartitions"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_AQE_SETTING = "spark.sql.adaptive.enabled"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SENTINEL_TIMESTAMP = "TIMESTAMP '9000-01-01 00:00:00Z'"


def small_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for small state: one row per window and borough, regardless of event volume.

    Events are partially aggregated before the shuffle, so two partitions suffice, and each adds files to every batch.
    The partition count is fixed when a stream first starts; override it with `spark.latebell.statePartitions`.
    """
    return {_SHUFFLE_PARTITIONS_SETTING: spark.conf.get(STATE_PARTITIONS_SETTING, "2")}


def large_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the off-heap RocksDB config for free-text state keys, defaulting to the session's shuffle partitions."""
    return {
        **_ROCKSDB_STATE_CONF,
        _SHUFFLE_PARTITIONS_SETTING: spark.conf.get(
            STATE_PARTITIONS_SETTING, spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        ),
    }


def store_totals(table: KeyedTable, changed: DataFrame, batch_id: int) -> None:
    """Upsert the rows changed by a stateful micro-batch."""
    if batch_id in table.versions():
        consume_batch(changed)
    else:
        table.upsert(batch_id, changed)


def _with_adaptive_execution(sink: BatchSink) -> BatchSink:
    """Wrap `sink` to enable AQE, so its shuffles and files are sized by the batch, not the state partition count.

    Spark disables adaptive query execution in a stateful stream's private session. The stateful part of a batch
    is planned before the sink is called, so it is safe to enable AQE for the duration of that call.
    """

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        conf = batch_df.sparkSession.conf
        previous_value = conf.get(_AQE_SETTING)
        conf.set(_AQE_SETTING, "true")
        try:
            sink(batch_df, batch_id)
        finally:
            conf.set(_AQE_SETTING, previous_value)

    return wrapper


class EndOfInput:
    """A control stream that closes all open windows of a query.

    The watermark only advances when a later event arrives, so the last windows of a bounded input would stay open.
    `signal` sends a sentinel event with null keys and a far-future timestamp. Its own window is never emitted.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._folder = Folder(spark, f"{output}/end-of-input").create()

    def watermarked(self, events: DataFrame, lateness: str) -> DataFrame:
        """Return `events` with a watermark delayed by `lateness`, which `signal` can advance past all events."""
        sentinels = self._folder.spark.readStream.text(self._folder.path).select(
            F.expr(f"{_SENTINEL_TIMESTAMP} AS event_time")
        )
        return events.unionByName(sentinels, allowMissingColumns=True).withWatermark(
            "event_time", lateness
        )

    def signal(self) -> None:
        self._folder.write_note("ended", "ended")

    def confirm(self) -> None:
        """Mark the final windows as emitted. The file source ignores the marker because of its leading underscore."""
        self._folder.write_note("_emitted")

    @property
    def confirmed(self) -> bool:
        return "_emitted" in self._folder.names()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to run. All run methods resume from the same checkpoint.

    `sink` is either a function called with each micro-batch of `rows` or a Parquet path to append to. The query
    runs in an isolated session, so `conf` does not affect other queries.
    """

    rows: DataFrame
    output: str
    sink: BatchSink | str
    mode: str = "append"
    conf: Mapping[str, str] = field(default_factory=dict)
    end_of_input: EndOfInput | None = None

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Run in the background until stopped, with one micro-batch per trigger interval."""
        return self._launch(True, processingTime=every)

    def catch_up(self, more_to_come: bool = False) -> None:
        """Process all available data, emit the windows it closes, and stop.

        With `more_to_come`, emitting those windows is deferred to the next run, which saves a micro-batch.
        """
        self._launch(not more_to_come, availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Process the rest of a bounded input and emit all windows. Events arriving afterwards are late.

        The input is drained first so that the end-of-input signal cannot get ahead of a rate-limited source.
        """
        self.catch_up(more_to_come=self.end_of_input is not None)
        if self.end_of_input:
            self.end_of_input.signal()
            self.catch_up()
            self.end_of_input.confirm()

    def _launch(
        self, emit_closed_windows: bool, **trigger: str | bool
    ) -> StreamingQuery:
        checkpoint_conf = (
            _LOCAL_CHECKPOINT_CONF
            if Folder(self.rows.sparkSession, self.output).is_local
            else {}
        )
        batch_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                emit_closed_windows
            ).lower()
        }
        writer = with_session_conf(
            self.rows, {**checkpoint_conf, **batch_conf, **self.conf}
        ).writeStream.trigger(**trigger)
        writer = writer.outputMode(self.mode).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        if callable(self.sink):
            return writer.foreachBatch(_with_adaptive_execution(self.sink)).start()
        return writer.start(self.sink, "parquet")

"""Streaming change detection on polled throughput samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebell.functions.times import seconds_between
from latebell.operators.ordered import Sequences
from latebell.operators.series import SAMPLE_SERIES, change_points, usable_samples
from latebell.sources.keyed_table import KeyedTable
from latebell.sources.sinks import append_batch, read_batches, read_folders
from latebell.sources.tables import SCHEMAS
from latebell.streaming.job import StreamJob


class ChangePointStream:
    """Appends each series' first sample and change points to `<output>/changes`.

    Each series must arrive in `sample_id` order. Its state is one stored sample holding its first timestamp and
    current value. Prepending that to the next batch allows reuse of the batch operator, which splits a hot series
    across tasks.
    """

    def __init__(
        self, spark: SparkSession, output: str, series: Sequences = SAMPLE_SERIES
    ) -> None:
        self._spark = spark
        self._output = output
        self._series = series
        self._state = KeyedTable(
            spark, f"{output}/series", SCHEMAS["metric_samples"], series.keys
        )

    def job(self, samples: DataFrame) -> StreamJob:
        return StreamJob(
            usable_samples(samples).drop("delivery_no"), self._output, self._append
        )

    def read(self) -> DataFrame:
        schema = f"{SCHEMAS['metric_samples']}, previous_value DOUBLE, elapsed_seconds DOUBLE"
        return read_batches(self._spark, f"{self._output}/changes", schema)

    def _append(self, samples: DataFrame, batch_id: int) -> None:
        state_df = self._state.lookup(
            samples.select(*self._series.keys), before=batch_id
        )
        combined_df = samples.selectExpr("*", "true AS is_new").unionByName(
            state_df.selectExpr("*", "false AS is_new")
        )
        new_points = change_points(combined_df, self._series).where("is_new")
        elapsed = seconds_between("started_at", "polled_at").alias("elapsed_seconds")
        changes = new_points.select(
            *samples.columns, "previous_value", elapsed, "started_at", "is_last"
        )
        batch_dir = append_batch(changes, f"{self._output}/changes", batch_id)
        written_df = read_folders(self._spark, [batch_dir.path], changes.schema)
        self._state.upsert(
            batch_id,
            written_df.where("is_last").withColumn("polled_at", F.col("started_at")),
        )

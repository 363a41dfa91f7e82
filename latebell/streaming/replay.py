"""Backfill a streaming job from an archive by replaying deliveries in their original order."""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.sources.folders import Folder
from latebell.sources.sinks import write_table
from latebell.sources.tables import stream_reader
from latebell.streaming.job import StreamJob

_DELIVERY_PREFIX = "delivery="
_STAGED = "staged"


def replay_deliveries(
    archive: DataFrame, work_path: str, job_factory: Callable[[DataFrame], StreamJob]
) -> None:
    """Run the job built by `job_factory` to completion over `archive`, with one micro-batch per `delivery_no`.

    The archive is partitioned by delivery in one parallel pass, so a delivery of any size can be read by many
    tasks. A single query processes them in order: after each micro-batch, its sink (which must be callable)
    moves the next delivery into the inbox. Calling this again with the same `work_path` resumes the replay.
    """
    spark = archive.sparkSession
    work_dir = Folder(spark, work_path)
    staging = Folder(spark, work_dir.child("waiting"))
    inbox = Folder(spark, work_dir.child("inbox")).create()
    if _STAGED not in work_dir.names():
        write_table(
            archive.selectExpr("*", "delivery_no AS delivery"),
            staging.path,
            partition_by=["delivery"],
        )
        work_dir.write_note(_STAGED)

    job = job_factory(
        stream_reader(spark)
        .schema(archive.schema)
        .parquet(inbox.path, recursiveFileLookup=True)
    )
    deliveries = [
        f"{_DELIVERY_PREFIX}{number}"
        for number in inbox.numbered(_DELIVERY_PREFIX)
        + staging.numbered(_DELIVERY_PREFIX)
    ]

    def enqueue_delivery(batch_id: int) -> None:
        if (
            batch_id < len(deliveries)
            and (
                delivery_dir := Folder(spark, staging.child(deliveries[batch_id]))
            ).exists()
        ):
            delivery_dir.move_to(inbox.child(deliveries[batch_id]))
        if batch_id == len(deliveries) - 1 and job.end_of_input:
            job.end_of_input.signal()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.sink(batch_df, batch_id)
        enqueue_delivery(batch_id + 1)

    enqueue_delivery(0)
    query = replace(job, sink=process_batch).start(every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if job.end_of_input:
        job.end_of_input.confirm()


def assign_deliveries_by_range(
    archive: DataFrame, order_col: str, rows_per_delivery: int
) -> DataFrame:
    """Add a `delivery_no` column by bucketing rows on approximate quantiles of the numeric `order_col`."""
    num_deliveries = math.ceil(archive.count() / rows_per_delivery)
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = (
        archive.approxQuantile(order_col, probabilities, 0.1 / num_deliveries)
        if probabilities
        else []
    )
    boundaries_below = F.filter(
        F.lit(boundaries).cast("array<double>"),
        lambda boundary: boundary < F.col(order_col),
    )
    return archive.withColumn("delivery_no", F.size(boundaries_below))

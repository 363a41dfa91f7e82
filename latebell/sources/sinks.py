"""Output sinks. Batch jobs replace their previous output; streams append one subfolder per micro-batch.

Nothing is ever deleted. A rerun writes to a staging folder that replaces the previous output only once
complete; the previous output is kept in the hidden folder `.<name>.replaced-<id>`. Each micro-batch is
published exactly once by an atomic rename, so a downstream stream can safely read the output folder.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from latebell.session import with_session_conf
from latebell.sources.folders import Folder

_BATCH_PREFIX = "batch="
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS.*|_refused.*|_temporary|spark-staging-.*|\w+=.*)"
)
# Concurrent writers let a task write unsorted rows, with one open file and one small row group per output partition.
# By default Spark first sorts by the partition columns; it still sorts the remaining rows once the writer limit is hit.
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(16 * 1024 * 1024),
}


def _save(writer: DataFrameWriter, target: Folder) -> None:
    existing_names = target.names()
    if not existing_names:
        writer.mode("append").save(target.path)
        return
    unexpected_names = [
        name for name in existing_names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{target.path} is not an output folder: it holds {unexpected_names[0]}"
        )
    staging = target.hidden_sibling("draft")
    writer.save(staging.path)
    target.move_to(target.hidden_sibling("replaced").path)
    staging.move_to(target.path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    output_df = with_session_conf(df, _UNSORTED_WRITE_CONF) if partition_by else df
    _save(
        output_df.write.format("parquet").partitionBy(*partition_by),
        Folder(df.sparkSession, path),
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(
    df: DataFrame, line_column: str, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write `line_column` as UTF-8 text, partitioned by the `partition_by` columns."""
    writer = (
        df.select(*partition_by, line_column)
        .write.format("text")
        .partitionBy(*partition_by)
    )
    _save(writer, Folder(df.sparkSession, path))


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON record per row."""
    writer = df.write.format("json").options(
        timeZone="UTC", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    _save(writer, Folder(df.sparkSession, path))


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{_BATCH_PREFIX}{batch_id}"


def partition_folder(spark: SparkSession, path: str, column: str, value: str) -> Folder:
    """Return the folder that Spark uses for a partition value, whether or not it exists."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return Folder(
        spark, f"{path}/{catalog_utils.getPartitionPathString(column, value)}"
    )


def consume_batch(batch_df: DataFrame) -> None:
    """Run a micro-batch written before a crash through the no-op sink. Spark's state only advances if it is rerun."""
    batch_df.write.format("noop").mode("append").save()


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> Folder:
    """Idempotently append a micro-batch to `path` and return its folder. Safe to retry after a crash."""
    folder = Folder(df.sparkSession, path).create()
    target = Folder(df.sparkSession, batch_path(path, batch_id))
    if target.exists():
        consume_batch(df)
    else:
        staging = folder.hidden_sibling("draft")
        df.write.partitionBy(*partition_by).save(staging.path, file_format)
        staging.move_to(target.path)
    return target


def publish_text(staging: Folder, target_path: str) -> None:
    """Move text files to `target_path` with sequential names, so that a revised file can reuse the same name."""
    for index, name in enumerate(
        sorted(name for name in staging.names() if name.startswith("part-"))
    ):
        if name != (new_name := f"part-{index:05}.txt"):
            Folder(staging.spark, staging.child(name)).move_to(staging.child(new_name))
    staging.move_to(target_path)


def overwrite_batches(df: DataFrame, line_column: str, path: str) -> None:
    """Overwrite each `batch` partition present in `df` with the text in `line_column`.

    Revised files keep their names, so a stream reading `path` does not reprocess them as new data.
    """
    folder = Folder(df.sparkSession, path).create()
    staging = folder.hidden_sibling("draft")
    backup = folder.hidden_sibling("replaced").create()
    write_lines(df, line_column, staging.path, partition_by=["batch"])
    for batch_id in staging.numbered(_BATCH_PREFIX):
        target = Folder(df.sparkSession, batch_path(path, batch_id))
        if target.exists():
            target.move_to(batch_path(backup.path, batch_id))
        publish_text(
            Folder(df.sparkSession, batch_path(staging.path, batch_id)), target.path
        )


def read_batches(
    spark: SparkSession, path: str, schema: str, before: int | None = None
) -> DataFrame:
    """Read the Parquet micro-batches under `path`, optionally only those with a batch ID less than `before`."""
    batch_ids = [
        number
        for number in Folder(spark, path).numbered(_BATCH_PREFIX)
        if before is None or number < before
    ]
    return read_folders(
        spark, [batch_path(path, batch_id) for batch_id in batch_ids], schema
    )


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders. With no paths, return a relation Spark knows is empty, so it can optimize away joins."""
    reader = spark.read.schema(schema)
    return (
        reader.parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).where("false")
    )

"""Helpers for materializing intermediate results so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_SETTING = "spark.latebell.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured shared directory, which all executors can access.

    If none is configured, only a local-mode session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="latebell-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpointed`, but write compressed Parquet. Use for large results where each reader needs a subset."""
    path = new_folder(rows.sparkSession, prefix)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def prepare_lookup_table(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Checkpoint `rows` as a lookup table and add a broadcast hint if its measured size is within the threshold.

    Larger tables use a sort-merge join, which shuffles both sides and lets AQE split skewed partitions.
    The threshold is `max_bytes`, falling back to the session's `spark.latebell.maxBroadcastBytes`, then 64 MB.
    """
    if max_bytes is None:
        max_bytes = int(
            rows.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
        )
    lookup_df = checkpointed(rows)
    size_bytes = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return (
        lookup_df.hint("broadcast")
        if size_bytes <= max_bytes
        else lookup_df.hint("merge")
    )

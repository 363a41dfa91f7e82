"""Test that results are unchanged after task retries or the loss of an executor's shuffle output and cached data."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from latebell.llm.exact_dedup import exact_duplicates
from latebell.llm.mixing import cyclic_weights, mixing_plan
from latebell.llm.near_dedup import near_duplicates
from latebell.llm.rows import read_corpus_table
from latebell.llm.substring_dedup import remove_repeats
from latebell.llm.warc import read_records, write_archives
from latebell.workspace import new_folder
from tests.comparing import assert_same_rows, collect_rows


def archived(pages: DataFrame) -> DataFrame:
    path = new_folder(pages.sparkSession, "warc")
    return read_records(write_archives(pages, path, file_bytes=20_000), path)


OPERATORS = {
    "exact": ("documents", lambda docs: exact_duplicates(docs, block_chars=1 << 14)),
    "near": ("documents", near_duplicates),
    "substring": ("documents", lambda docs: remove_repeats(docs).drop("removed")),
    "mixing": ("documents", lambda docs: mixing_plan(docs, cyclic_weights())),
    "archives": ("pages", archived),
}


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has yielded all its batches."""

    def inject_failure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)


def drop_shuffles_and_caches(spark: SparkSession) -> None:
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_task_retries_and_executor_loss(
    spark, corpus_dir, name
):
    table, operator = OPERATORS[name]
    df = read_corpus_table(spark, str(corpus_dir), table)
    expected = collect_rows(operator(df))
    actual = operator(fail_first_task_attempt(df))
    assert_same_rows(actual, expected)
    drop_shuffles_and_caches(spark)
    assert_same_rows(actual, expected)

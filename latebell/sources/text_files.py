"""Read raw text files into DataFrames with the same structure as the stored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latebell.settings import EXPORT_POSITIONS, EXPORT_SEPARATOR
from latebell.sources.tables import stream_reader
from latebell.workspace import prepare_lookup_table

_SPLIT_KEYS = ["file_name", "split_start"]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` and a global `line_id`, ordered by file name and line, to freshly scanned lines.

    The first pass counts the lines in each file split, and the second applies the resulting offsets. The
    text is not shuffled, and a large file is read by as many tasks as it has splits.
    """
    indexed_lines = lines.withColumn("scan_id", F.monotonically_increasing_id())
    split_counts = indexed_lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("scan_id").alias("first_id"), F.count("*").alias("lines")
    )
    split_offsets = prepare_lookup_table(
        split_counts.withColumns(
            {
                "through_file": F.sum("lines").over(
                    Window.partitionBy("file_name").orderBy("split_start")
                ),
                "through_all": F.sum("lines").over(Window.orderBy(*_SPLIT_KEYS)),
            }
        )
    )
    lines_left = """CASE WHEN scan_id - first_id BETWEEN 0 AND lines - 1 THEN first_id + lines - 1 - scan_id
                         ELSE raise_error('the input was split differently on its second scan') END"""
    return indexed_lines.join(split_offsets, _SPLIT_KEYS, "left").selectExpr(
        f"through_all - {lines_left} AS line_id",
        "file_name",
        f"through_file - {lines_left} AS line_no",
        "line_text",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under `path` as `line_text`. Use when line order does not matter."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line_text")


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` as `line_text` in a single scan, skipping blank lines and each file's header.

    Only the CSV reader can skip headers. Disabling quoting and using a separator that never occurs keeps lines intact.
    """
    return spark.read.csv(
        path,
        "line_text STRING",
        sep="\uffff\ufffe",
        quote="",
        header=True,
        recursiveFileLookup=True,
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under `path` as `line_id, file_name, line_no, line_text`."""
    return number_lines(
        _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    )


def stream_file_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from files as they arrive under `path`. Use `number_lines` to number each micro-batch's lines."""
    return _with_file_metadata(
        stream_reader(spark, **options).text(path, recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, source_format: str = "text", **options: str
) -> DataFrame:
    """Stream `line_text` from any source with a `value` column: `text`, `socket` or `kafka`."""
    return (
        stream_reader(spark, **options)
        .format(source_format)
        .load()
        .selectExpr("string(value) AS line_text")
    )


def read_report_pair(
    spark: SparkSession, expected_path: str, actual_path: str, comparison_id: int = 1
) -> DataFrame:
    """Read two report files or folders as one comparison: `line_id, comparison_id, report_side, line_text`."""

    def read_side(side: str, path: str) -> DataFrame:
        return read_numbered_lines(spark, path).select(
            "line_id",
            F.lit(comparison_id).cast("bigint").alias("comparison_id"),
            F.lit(side).alias("report_side"),
            "line_text",
        )

    return read_side("expected", expected_path).unionByName(
        read_side("actual", actual_path)
    )


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read each throughput log under `path` as one row, using the file path as its `log_id`."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path AS log_id",
        "_metadata.file_name AS log_name",
        "value AS log_text",
    )


def read_multi_line_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read raw incidents from export files whose quoted fields may contain line breaks.

    This is not the default because such files are not splittable and an unclosed quote consumes subsequent lines.
    """
    field_names = {position: name for name, position in EXPORT_POSITIONS.items()}
    schema = ", ".join(
        f"{field_names.get(position, f'unused_{position}')} STRING"
        for position in range(max(field_names) + 1)
    )
    records = spark.read.csv(
        path,
        schema,
        sep=EXPORT_SEPARATOR,
        header=True,
        escape='"',
        multiLine=True,
        recursiveFileLookup=True,
    )
    return records.select(*EXPORT_POSITIONS)

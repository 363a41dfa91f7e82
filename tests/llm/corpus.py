"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebell.llm.definitions import get_sql_definition
from tests.comparing import assert_same_rows

ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tthree",
    "one two\nthree",
    "ÉCOLE école\xa0x\u2003y \x1c\x85 z",
    "日本語のテキスト 😀😀 \x00 nul",
    "12 345 !!! ...",
    "echo " * 300,
]
# Names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = "kept size count copies block bucket name value tokens verdict row template rank query payload turn".split()


def words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING")
    )


def assert_matches_sql(query: Callable, spark: SparkSession, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(get_sql_definition(query.__name__)).to_arrow_table()
    actual = query(spark, str(data_dir)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

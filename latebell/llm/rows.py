"""Shared helpers for corpus operators: reading tables, joining group aggregates and deduplicating by id."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latebell.workspace import checkpointed, prepare_lookup_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `pages` (`page_id, url, html`) or `embeddings` (`vec_id, embedding`) from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_group_totals(
    df: DataFrame, keys: list[str], *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Join each group's `aggregates` onto its rows, keeping groups that satisfy `having`. Groups may be of any size.

    Aggregates are combined before the shuffle and then checkpointed: Spark splits skewed join keys across several
    tasks, but not when one side comes directly from an aggregation on those keys.
    """
    return df.join(checkpointed(df.groupBy(keys).agg(*aggregates).where(having)), keys)


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Drop rows with a null id, and keep the greatest row by `order_columns` for each id.

    The duplicate check reads only the ids, so full rows are not shuffled when there are no duplicates.
    """
    non_null = df.where(F.col(id_column).isNotNull())
    if non_null.groupBy(id_column).count().where("count > 1").isEmpty():
        return non_null
    max_row = F.max_by(F.struct("*"), F.struct(*order_columns))
    return non_null.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return `doc_id, text` with one row per id, replacing null text with an empty string."""
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )
    return deduplicate_by_id(texts, "doc_id", "text")


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Deduplicate `docs` by id and drop the rows that `keep_flags` (`doc_id, kept`) rejects, preserving all columns."""
    dropped_ids = prepare_lookup_table(keep_flags.where("NOT kept").select("doc_id"))
    return deduplicate_by_id(docs, "doc_id", "text").join(
        dropped_ids, "doc_id", "left_anti"
    )

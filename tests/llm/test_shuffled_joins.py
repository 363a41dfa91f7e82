"""Tests that the shuffle join plans used for large inputs give the same results as broadcast joins."""

import pytest

import corpus_pipeline
from latebell.llm import queries
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import assert_matches_sql

QUERIES_WITH_SQL = [
    queries.near_duplicate_components,
    queries.exact_duplicate_groups,
    queries.archived_pages,
    queries.repeated_passages_removed,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_without_broadcast_joins(spark_at_scale, corpus_dir, query):
    assert_matches_sql(query, spark_at_scale, corpus_dir)


@pytest.mark.parametrize(
    "query", [queries.page_main_texts, queries.nearest_embeddings, corpus_pipeline.run]
)
def test_results_are_independent_of_join_strategy_partitioning_and_batch_size(
    spark, spark_at_scale, data_root, query
):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(
        query(spark_at_scale, data_dir), collect_rows(query(spark, data_dir))
    )

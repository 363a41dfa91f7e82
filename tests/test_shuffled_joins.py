"""Test that queries with size-based broadcasts return the same rows when the lookup table is too large to broadcast."""

import pytest

from latebell.plans.definitions import named_queries
from latebell.workspace import prepare_lookup_table
from tests.comparing import assert_matches_definition

QUERIES_WITH_LOOKUPS = [
    "boro_delay_amended_refresh",
    "export_reject_worklist",
    "extreme_delay_audit",
    "metric_curves_common_horizon",
    "rank_movement_weekly",
]


def test_session_config_controls_broadcast_threshold(spark, spark_at_scale):
    for session, join_strategy in (
        (spark, "BroadcastHashJoin"),
        (spark_at_scale, "SortMergeJoin"),
    ):
        joined = session.range(1000).join(prepare_lookup_table(session.range(50)), "id")
        assert join_strategy in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_without_broadcasts_matches_sql_definition(
    spark_at_scale, odd_data, name
):
    assert_matches_definition(
        named_queries()[name](spark_at_scale, odd_data), name, odd_data
    )

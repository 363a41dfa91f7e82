"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from latebell.jobs.reconciliation import reconcile_reports
from latebell.operators.checking import cross_check
from latebell.operators.cleaning import incident_events, parse_valid_records
from latebell.operators.feeds import reason_events
from latebell.operators.lateness import lateness_profile
from latebell.operators.rank_analysis import (
    find_cutoff_ties,
    top_reasons_by_window_size,
)
from latebell.operators.reconcile import exceeds_tolerance
from latebell.operators.reports import boro_averages
from latebell.operators.scorecard import compute_company_scores
from latebell.operators.sketches import find_frequent_combinations
from latebell.operators.windows import collect_day_ranges, overlaps_sql
from latebell.plans.definitions import named_queries
from latebell.session import with_session_conf
from latebell.settings import DAILY, DAY_MILLIS, DEFAULT_SETTINGS
from latebell.sources.tables import read_table
from latebell.sources.text_files import read_record_lines
from latebell.workspace import prepare_lookup_table
from tests.files import EXPORT, write_file


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df: DataFrame) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def test_averages_prune_columns_parse_once_and_shuffle_once(
    spark, odd_data, final_plan
):
    events = incident_events(
        read_table(spark, odd_data, "incidents"), "boro", "delay_minutes"
    )
    plan = final_plan(boro_averages(events, DAILY))
    assert (
        "ReadSchema: struct<occurred_on:string,boro:string,how_long_delayed:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(boro)" in plan
    assert plan.count("as timestamp_ntz") == plan.count("regexp_extract_all") == 1
    assert (
        plan.count("Exchange") == 1 and "partial_avg" in plan and "Python" not in plan
    )


@pytest.mark.parametrize(
    "name",
    ["top_routes_by_band", "top_reasons_by_lost_minutes", "band_rankings_joined"],
)
def test_rankings_apply_partial_top_k_before_shuffle(spark, odd_data, final_plan, name):
    assert "row_number(), 3, Partial" in final_plan(
        named_queries()[name](spark, odd_data)
    )


def test_rankings_for_all_window_sizes_share_one_scan(spark, odd_data, final_plan):
    plan = final_plan(
        top_reasons_by_window_size(
            incident_events(read_table(spark, odd_data, "incidents"), "reason")
        )
    )
    assert "row_number(), 3, Partial" in plan and plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["report_pairs_scan", "report_group_diff", "report_pair_diff", "report_value_diff"],
)
def test_report_diffs_shuffle_once(spark, odd_data, final_plan, name):
    assert final_plan(named_queries()[name](spark, odd_data)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "top_routes_by_band",
        "label_variant_audit",
        "metric_warmup_trim",
        "metric_stall_spells",
    ],
)
def test_both_sides_of_a_self_join_share_one_scan(spark, odd_data, final_plan, name):
    assert final_plan(named_queries()[name](spark, odd_data)).count("FileScan") == 1


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, final_plan, max_bytes, join
):
    assert join in final_plan(
        spark.range(1000).join(prepare_lookup_table(spark.range(50), max_bytes), "id")
    )


def test_rank_movement_uses_broadcast_join_with_auto_broadcast_disabled(
    spark, odd_data, final_plan
):
    session = with_session_conf(
        spark.range(0), {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ).sparkSession
    plan = final_plan(named_queries()["rank_movement_weekly"](session, odd_data))
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1


@pytest.mark.parametrize(
    ("days", "most", "ranges"),
    [
        ([], 3, []),
        ([9, -1, 0, 0, 2], 5, [(-1, 1), (2, 3), (9, 10)]),
        ([9, -1, 0, 2], 2, [(-1, 3), (9, 10)]),
    ],
)
def test_affected_days_are_merged_into_ranges_and_pushed_down(
    spark, odd_data, final_plan, days, most, ranges
):
    times = spark.createDataFrame(
        [(day * DAY_MILLIS + 5,) for day in days], "millis BIGINT"
    )
    day_ranges = collect_day_ranges(
        times.selectExpr("timestamp_millis(millis) AS moment"), "moment", most
    )
    assert day_ranges == [
        (start * DAY_MILLIS, end * DAY_MILLIS) for start, end in ranges
    ]
    lines = read_table(spark, odd_data, "delay_lines").where(
        overlaps_sql("received_at", "received_at", day_ranges)
    )
    assert ("PushedFilters: [Or(" if days else "LocalTableScan") in final_plan(lines)


def test_report_scans_raw_exports_once_without_joins(spark, tmp_path, final_plan):
    raw = parse_valid_records(
        read_record_lines(spark, write_file(tmp_path / "export.csv", EXPORT))
    )
    plan = final_plan(
        boro_averages(incident_events(raw, "boro", "delay_minutes"), DAILY)
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1 and "Join" not in plan


def test_log_chunks_are_rebalanced_by_size(spark, odd_data, final_plan):
    plan = final_plan(named_queries()["metric_log_scan"](spark, odd_data))
    assert "REBALANCE" in plan and "REPARTITION" not in plan


def test_log_samples_are_not_shuffled_by_timestamp(spark, odd_data, capsys):
    named_queries()["vertex_run_summary"](spark, odd_data).explain()
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", capsys.readouterr().out)
    )
    assert [keys for keys in shuffle_keys if "metric_id" in keys] == [
        "log_id, metric_id",
        "log_id, metric_id, block",
    ]


def test_delay_model_inference_does_not_shuffle(spark, odd_data, final_plan):
    assert "Exchange" not in final_plan(
        named_queries()["missing_delay_model"](spark, odd_data)
    )


MULTI_STEP_JOBS = {
    "reconcile": ("report_lines", reconcile_reports),
    "cross-check": (
        "incidents",
        lambda raw, _: cross_check(raw, DEFAULT_SETTINGS, exceeds_tolerance(0)),
    ),
    "lateness": (
        "delay_lines",
        lambda lines, _: lateness_profile(lines, lines.limit(0)),
    ),
    "ties": ("reason_lines", lambda lines, _: find_cutoff_ties(reason_events(lines))),
    "frequent": (
        "incidents",
        lambda raw, _: find_frequent_combinations(raw, ["route_no", "reason"]),
    ),
    "scorecard": (
        "incidents",
        lambda raw, _: compute_company_scores(incident_events(raw)),
    ),
}


@pytest.mark.parametrize("name", MULTI_STEP_JOBS)
def test_multi_step_job_reads_each_row_once(spark, odd_data, tmp_path, name):
    table, job = MULTI_STEP_JOBS[name]
    df = read_table(spark, odd_data, table)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema), str(tmp_path)).toArrow()
    assert rows_read.value == df.count()

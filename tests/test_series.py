"""Test that ordered series operators return the same result however a series is partitioned into blocks."""

import pytest
from pyspark.sql import functions as F

from latebell.operators import series, throughput
from latebell.operators.log_parsing import parse_log_samples
from latebell.operators.ordered import BLOCK_COLUMN, Sequences
from latebell.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_matches_definition, assert_same_rows

OPERATORS = {
    "metric_series_points": series.whole_series,
    "metric_stall_spells": series.stalls,
    "metric_curves_common_horizon": throughput.curves_to_common_horizon,
    "metric_warmup_trim": lambda samples, sequences: series.trim_warmup(
        samples, sequences
    ).drop("polled_at"),
}


def with_block_span(span: int, sequences: Sequences) -> Sequences:
    return Sequences.numbered(sequences.keys, sequences.order, span)


def build_log_text(readings) -> str:
    return "".join(
        f'[{{"id":"{throughput.INBOUND_METRIC}","value":{rate}}}]["{second}"]'
        for second, rate in readings
    )


@pytest.mark.parametrize("span", [1, 7, 10**12])
@pytest.mark.parametrize("name", OPERATORS)
def test_sample_results_are_independent_of_block_size(spark, odd_data, name, span):
    samples = series.usable_samples(read_table(spark, odd_data, "metric_samples"))
    assert_matches_definition(
        OPERATORS[name](samples, with_block_span(span, series.SAMPLE_SERIES)),
        name,
        odd_data,
    )


def test_range_partitioning_limits_block_count_for_sparse_ids(spark, odd_data):
    default_spec = series.SAMPLE_SERIES
    samples = series.usable_samples(read_table(spark, odd_data, "metric_samples"))
    sparse_samples = samples.withColumn("sample_id", F.xxhash64("sample_id"))
    range_spec, partitioned = Sequences.ranged(
        sparse_samples, default_spec.keys, default_spec.order
    )
    assert partitioned.select(BLOCK_COLUMN).distinct().count() <= 4
    assert_same_rows(
        series.stalls(partitioned, range_spec),
        series.stalls(sparse_samples, default_spec),
    )


def test_log_results_are_independent_of_block_size(spark, odd_data):
    samples = parse_log_samples(read_table(spark, odd_data, "metric_logs"))
    small_blocks = with_block_span(3, series.LOG_SERIES)
    assert_same_rows(
        series.compute_steady_rates(samples, small_blocks),
        series.compute_steady_rates(samples, series.LOG_SERIES),
    )
    curves = series.pad_to_horizon(
        series.change_points(samples, small_blocks, keep_last=True), 60_000_000
    )
    points = curves.select(
        *small_blocks.keys,
        "point_no",
        "elapsed_seconds",
        "metric_value",
        "padded",
        "series_mean",
    )
    assert_matches_definition(points, "metric_log_series_export", odd_data)


# Each case pairs input logs, as (log_id, [(second, rate), ...]), with the expected
# (silent_logs, span_seconds, records_in) for their vertex.
VERTEX_CASES = {
    "short log out of order": (
        [(1, [(70, 9), (0, 1), (10, 5), (10, 2), (65, 0)])],
        (0, 70.0, 120.0),
    ),
    "clock reset": (
        [(1, [(2 * n, 1) for n in range(512)] + [(2 * n + 1, 3) for n in range(9)])],
        (0, 1022.0, 1040.0),
    ),
    "clock stuck": (
        [(1, [(7, 0)] + [(5, 1100 - n) for n in range(1100)])],
        (0, 2.0, 2.0),
    ),
    # Both logs share an ID and merge into one series of 1,204 records, which is counted once per log.
    "two logs of one id": (
        [(1, [(2 * n, 1) for n in range(600)]), (1, [(1, 5), (9, 3)])],
        (0, 1198.0, 2408.0),
    ),
    "null id, null text": (
        [(None, [(0, 1), (9, 1)]), (1, None), (2, []), (3, [(1, 4), (3, 4)])],
        (3, 2.0, 8.0),
    ),
}


@pytest.mark.parametrize("case", VERTEX_CASES)
def test_record_totals_are_independent_of_chunk_boundaries(spark_at_scale, case):
    logs, expected = VERTEX_CASES[case]
    rows = [
        (log_id, "v", None if readings is None else build_log_text(readings))
        for log_id, readings in logs
    ]
    summary = throughput.summarize_runs(
        spark_at_scale.createDataFrame(rows, SCHEMAS["metric_logs"])
    )
    assert_same_rows(
        summary.select("silent_logs", "span_seconds", "records_in"), [expected]
    )


def test_shuffle_input_has_one_row_per_short_series_or_stuck_clock_chunk(
    spark, monkeypatch
):
    original_split, split_inputs = Sequences.split, []
    monkeypatch.setattr(
        Sequences,
        "split",
        lambda self, df: split_inputs.append(df) or original_split(self, df),
    )
    logs = [
        (1, "v", build_log_text((second, 1) for second in range(500))),
        (2, "v", build_log_text([(5, 1)] * 1100)),
    ]
    throughput.summarize_runs(spark.createDataFrame(logs, SCHEMAS["metric_logs"]))
    assert_same_rows(split_inputs[0].groupBy("log_id").count(), [(1, 1), (2, 3)])

"""Test that sketch estimates stay within their error bounds on inputs large enough to force approximation."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from latebell.operators.sketches import (
    estimate_delay_quantiles,
    estimate_distinct_buses,
    find_frequent_combinations,
)
from latebell.plans.delays.queries import delay_quantiles_approx
from latebell.plans.incidents.queries import distinct_buses_approx
from latebell.plans.rankings.queries import frequent_route_reasons_approx
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    start_of_window,
)


@pytest.fixture(scope="module")
def many_events(spark):
    return spark.range(0, 90_000, numPartitions=6).selectExpr(
        "timestamp_seconds(id * 10) AS event_time",
        "IF(id % 1000 = 0, 'quiet', 'busy') AS boro",
        "double(pmod(xxhash64(id), 100000)) / 7 - 50 AS delay_minutes",
        "string(pmod(xxhash64(id, 1), 40000)) AS bus_no",
        """string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN id % 350
                       WHEN id > 89700 THEN -2 ELSE id END) AS route_no""",
        "'rain' AS reason",
    )


def assert_quantiles(result, events) -> None:
    groups = defaultdict(list)
    for time, boro, minutes in collect_rows(
        events.select(["event_time", "boro", "delay_minutes"])
    ):
        groups[start_of_window(time, 30), boro].append(minutes)
    assert_same_rows(
        result.select("window_start", "boro", "events"),
        [(*key, len(xs)) for key, xs in groups.items()],
    )
    for window_start, boro, _, *estimates in collect_rows(result):
        delays = np.array(groups[window_start, boro])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays
            assert (delays < estimate).mean() <= quantile + 0.005 and (
                delays <= estimate
            ).mean() >= quantile - 0.005


def assert_distinct_buses(result, events) -> None:
    groups = defaultdict(list)
    for time, boro, bus in collect_rows(
        events.select(["event_time", "boro", "bus_no"])
    ):
        for window_days in (1, 7, 30) if boro and bus else ():
            groups[window_days, start_of_window(time, window_days), boro].append(bus)
    assert_same_rows(
        result.drop("buses"), [(*key, len(buses)) for key, buses in groups.items()]
    )
    for *key, _, estimate in collect_rows(result):
        assert (
            1
            <= estimate
            == pytest.approx(len(set(groups[tuple(key)])), rel=0.05, abs=1)
        )


def assert_frequent_combinations(result, events) -> None:
    counts = Counter(
        pair
        for pair in collect_rows(events.select(["route_no", "reason"]))
        if None not in pair
    )
    total = counts.total()
    assert_same_rows(
        result,
        [
            (*pair, count, total)
            for pair, count in counts.items()
            if count * 500 >= total
        ],
    )


def test_quantile_estimates_are_within_error_bounds(spark, odd_data, many_events):
    assert_quantiles(estimate_delay_quantiles(many_events), many_events)
    assert_quantiles(
        delay_quantiles_approx(spark, odd_data),
        run_sql_definition("delay_feed_events", odd_data),
    )


def test_distinct_bus_estimates_are_within_error_bounds(spark, odd_data, many_events):
    assert_distinct_buses(estimate_distinct_buses(many_events), many_events)
    assert_distinct_buses(
        distinct_buses_approx(spark, odd_data),
        run_sql_definition("incident_clean_table", odd_data),
    )


def test_frequent_combinations_match_exact_counts(spark, odd_data, many_events):
    assert_frequent_combinations(
        find_frequent_combinations(many_events, ["route_no", "reason"]), many_events
    )
    assert_frequent_combinations(
        find_frequent_combinations(
            many_events, ["route_no", "reason"], sketches_per_merge=1
        ),
        many_events,
    )
    assert_frequent_combinations(
        frequent_route_reasons_approx(spark, odd_data),
        run_sql_definition("incident_clean_table", odd_data),
    )

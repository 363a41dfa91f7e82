"""Test the iterative operators against brute-force reference implementations."""

import itertools
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from statistics import fmean, pstdev

from latebell.operators.clipping import sigma_clipped_means
from latebell.operators.components import connected_components
from latebell.operators.level_shifts import detect_level_segments
from latebell.operators.linking import find_linked_groups
from latebell.operators.ordered import Sequences
from latebell.plans.delays.queries import boro_delay_clipped_mean
from latebell.plans.incidents.queries import linked_incident_groups
from latebell.plans.metrics.queries import metric_level_shifts
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    start_of_window,
)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def reference_sigma_clip(values: list[float]) -> tuple:
    retained = values
    for iteration in itertools.count():
        mean, threshold = fmean(retained), 3 * pstdev(retained) + 1e-6
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if inliers == retained:
            return len(values), fmean(values), len(retained), mean, iteration
        retained = inliers


def test_sigma_clipping_matches_reference(spark):
    rng = random.Random(1)
    groups = {
        "single": [7.0],
        "constant": [0.1] * 30,
        "exactly three deviations out": [0.0] * 9 + [10.0],
        "calm": [1.0, 2.0, 3.0],
        "nested outliers": [float(rng.randrange(20, 25)) for _ in range(200)]
        + [-40.0, 1e3, 1e12, 1e12],
    }
    df = spark.createDataFrame(
        [(name, x) for name in groups for x in groups[name]], "name STRING, x DOUBLE"
    )
    expected = [
        (name, *reference_sigma_clip(values)) for name, values in groups.items()
    ]
    assert_same_rows(sigma_clipped_means(df, ["name"], "x"), expected)


def test_clipped_borough_means_match_reference(spark, odd_data):
    events = collect_rows(
        run_sql_definition("incident_clean_table", odd_data).select(
            ["event_time", "boro", "delay_minutes"]
        )
    )
    groups = group_by_key(
        ((start_of_window(time, 30), boro), x)
        for time, boro, x in events
        if boro and x is not None
    )
    expected = [(*key, *reference_sigma_clip(values)) for key, values in groups.items()]
    assert_same_rows(boro_delay_clipped_mean(spark, odd_data), expected)


def reference_segments(points: list[tuple[int, float]]) -> list[tuple]:
    ids, values = zip(*sorted(points), strict=True)
    sums, squares = (
        list(itertools.accumulate((Fraction(x) ** power for x in values), initial=0))
        for power in (1, 2)
    )

    def cost(start: int, end: int) -> Fraction:
        return (
            squares[end]
            - squares[start]
            - (sums[end] - sums[start]) ** 2 / (end - start)
        )

    def split_segment(start: int, end: int) -> list[tuple[int, int]]:
        gains = {
            split: cost(start, end) - cost(start, split) - cost(split, end)
            for split in range(start + 5, end - 4)
        }
        best_gain = max(gains.values(), default=0)
        if best_gain <= Fraction("0.0501") * cost(0, len(values)):
            return [(start, end)]
        split = min(
            split
            for split, gain in gains.items()
            if gain >= best_gain * (1 - Fraction("1e-9"))
        )
        return split_segment(start, split) + split_segment(split, end)

    return [
        (segment_no, ids[start], ids[end - 1], end - start, fmean(values[start:end]))
        for segment_no, (start, end) in enumerate(
            split_segment(0, len(values)), start=1
        )
    ]


def test_level_segments_match_reference(spark):
    rng = random.Random(2)
    levels = {
        "single": [3.0],
        "too short": [0.0] * 4 + [9.0] * 5,
        "just long enough": [0.0] * 5 + [9.0] * 5,
        "constant": [0.1] * 40,
        "tied cuts": [0.0] * 6 + [5.0] * 4 + [0.0] * 6,
        "far from zero": [
            1e9 + x + rng.gauss(0, 0.3)
            for x in (0, 8, 2, 12)
            for _ in range(rng.randrange(9, 30))
        ],
    }
    points = {
        name: [(3 * n - 20, x) for n, x in enumerate(values)]
        for name, values in levels.items()
    }
    rows = [(name, *point) for name in points for point in points[name]]
    samples = spark.createDataFrame(
        rng.sample(rows, len(rows)),
        "name STRING, sample_id BIGINT, metric_value DOUBLE",
    )
    actual = detect_level_segments(
        samples, Sequences.numbered(("name",), ("sample_id",), 16)
    )
    assert_same_rows(
        actual,
        [
            (name, *segment)
            for name in points
            for segment in reference_segments(points[name])
        ],
    )


def test_metric_level_shifts_match_reference(spark, odd_data):
    samples = run_sql_definition("usable_samples", odd_data).select(
        ["log_name", "metric_id", "sample_id", "metric_value"]
    )
    series = group_by_key((row[:2], row[2:]) for row in collect_rows(samples))
    expected = [
        (*key, *segment)
        for key, points in series.items()
        for segment in reference_segments(points)
    ]
    assert_same_rows(metric_level_shifts(spark, odd_data), expected)


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_match_reference(spark):
    rng = random.Random(3)
    chain = list(itertools.pairwise(range(300)))
    star = [(1500, leaf) for leaf in range(1400, 1600)]
    random_edges = [
        (rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)
    ]
    edges = [
        *chain,
        *star,
        *random_edges,
        *random_edges[:9],
        (2**62, 2**62 + 1),
        (7000, 7000),
    ]
    labels = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    actual = group_by_key((component, node) for node, component in collect_rows(labels))
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def test_plan_size_estimates_do_not_compound_across_iterations(spark, capsys):
    labels = connected_components(spark.range(20).selectExpr("id AS a", "id + 1 AS b"))
    labels.explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))?", capsys.readouterr().out)
    assert max(int(exponent or 0) for exponent in exponents) < 40
    assert_same_rows(labels.groupBy("component").count().select("count"), [(21,)])


def test_sessions_span_time_buckets_and_end_when_gap_is_exceeded(spark):
    gap, far_past = 30 * 60_000, -(10**13) * 5
    rows = [
        (9, 1, "B", None),
        (8, 1 + gap, "B", None),
        (7, 1 + 2 * gap, "B", "R"),
        (6, 2 + 3 * gap, "B", None),
    ]
    rows += [
        (5, 2 * gap, None, "R"),
        (5, 2 * gap, None, "R"),
        (4, gap, None, "B"),
        (3, far_past, None, None),
    ]
    events = spark.createDataFrame(
        rows, "incident_id BIGINT, millis BIGINT, bus_no STRING, route_no STRING"
    )
    groups = {
        (5, 7, 8, 9): (1, 1 + 2 * gap),
        (6,): (2 + 3 * gap,) * 2,
        (4,): (gap, gap),
        (3,): (far_past, far_past),
    }
    expected = [
        (
            member,
            min(ids),
            len(ids),
            *(
                datetime(1970, 1, 1) + timedelta(milliseconds=millis)
                for millis in time_range
            ),
        )
        for ids, time_range in groups.items()
        for member in ids
    ]
    assert_same_rows(
        find_linked_groups(
            events.selectExpr("*", "timestamp_millis(millis) AS event_time")
        ),
        expected,
    )


def test_linked_incident_groups_match_reference(spark, odd_data):
    events = run_sql_definition("incident_clean_table", odd_data).to_pylist()

    def are_linked(left: dict, right: dict) -> bool:
        within_gap = abs(left["event_time"] - right["event_time"]) <= timedelta(
            minutes=30
        )
        return (
            left is right
            or within_gap
            and any(
                left[key] and left[key] == right[key] for key in ("bus_no", "route_no")
            )
        )

    pairs = itertools.combinations_with_replacement(events, 2)
    times_by_id = group_by_key(
        (event["incident_id"], event["event_time"]) for event in events
    )
    expected = []
    for group in reference_components(
        {(a["incident_id"], b["incident_id"]) for a, b in pairs if are_linked(a, b)}
    ):
        event_times = [time for member in group for time in times_by_id[member]]
        expected += [
            (member, min(group), len(group), min(event_times), max(event_times))
            for member in group
        ]
    assert_same_rows(linked_incident_groups(spark, odd_data), expected)

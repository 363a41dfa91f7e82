"""Detect change points in the mean of metric series using binary segmentation.

A segment's cost is its sum of squared deviations. Splitting `n` samples after the first `k` reduces the cost by
`n * d**2 / (k * (n - k))`, where `d` is the sum of those `k` deviations, so running sums give every split's gain.
Each iteration splits all active segments at once, and a series with no splits left is excluded from later iterations.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.operators.ordered import PRECEDING_ROWS_FRAME, Sequences
from latebell.operators.series import SAMPLE_SERIES
from latebell.workspace import checkpointed, prepare_lookup_table

# Gains within this relative tolerance of the maximum are ties, broken by earliest position.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ChangePointRule:
    """Thresholds for accepting a split.

    A split must leave at least `min_samples` on each side and gain more than `min_gain_share` of the series' cost.
    A series therefore has fewer than `1 / min_gain_share` splits, regardless of its length.
    """

    min_samples: int = 5
    min_gain_share: float = 0.0501


DEFAULT_CHANGE_POINT_RULE = ChangePointRule()


def _with_running_sums(samples: DataFrame, series: Sequences) -> DataFrame:
    """Add each sample's 1-based `position` and `running`, the cumulative sum of `deviation`."""
    df = series.split(samples)
    block_summaries = series.summarise(df, samples="count(*)", total="sum(deviation)")
    df = series.inherit(
        df,
        block_summaries,
        samples_before=f"coalesce(sum(samples) {series.over_blocks(PRECEDING_ROWS_FRAME)}, 0)",
        total_before=f"coalesce(sum(total) {series.over_blocks(PRECEDING_ROWS_FRAME)}, 0)",
    )
    return df.selectExpr(
        *series.keys,
        "sample_id",
        "metric_value",
        f"samples_before + row_number() {series.over_rows()} AS position",
        f"total_before + sum(deviation) {series.over_rows()} AS running",
    )


def _find_best_splits(
    points: DataFrame, segments: DataFrame, keys: list[str], min_samples: int
) -> DataFrame:
    """Return the segments whose best gain exceeds `min_gain`, each with its split point `cut`.

    `cut` and the segment bounds `low` and `high` are (position, running) structs.
    """
    left_size = "(position - low.position)"
    size = "double(high.position - low.position)"
    deviation = (
        f"running - low.running - {left_size} / {size} * (high.running - low.running)"
    )
    gain = f"{size} * pow({deviation}, 2) / {left_size} / (high.position - position)"

    def get_candidate_splits(segment_bounds: DataFrame) -> DataFrame:
        in_bounds = f"position BETWEEN low.position + {min_samples} AND high.position - {min_samples}"
        return points.join(prepare_lookup_table(segment_bounds), keys).where(in_bounds)

    best_gains = (
        get_candidate_splits(segments)
        .groupBy(segments.columns)
        .agg(F.expr(f"max({gain}) AS best_gain"))
    )
    split_position = (
        f"min(IF({gain} >= best_gain * (1 - {_TIE_TOLERANCE}), position, NULL))"
    )
    running_sum = f"min_by(running, IF({gain} >= best_gain * (1 - {_TIE_TOLERANCE}), position, NULL))"
    split_point = F.expr(
        f"named_struct('position', {split_position}, 'running', {running_sum}) AS cut"
    )
    return (
        get_candidate_splits(best_gains.where("best_gain > min_gain"))
        .groupBy(segments.columns)
        .agg(split_point)
    )


def detect_level_segments(
    samples: DataFrame,
    series: Sequences = SAMPLE_SERIES,
    rule: ChangePointRule = DEFAULT_CHANGE_POINT_RULE,
) -> DataFrame:
    """Return one row per constant-level segment of each series, with its first and last sample ids, length and mean."""
    keys = list(series.keys)
    series_stats = prepare_lookup_table(
        samples.groupBy(*keys).agg(
            F.expr("avg(metric_value) AS mean"),
            F.expr(
                f"{rule.min_gain_share}D * var_pop(metric_value) * count(*) AS min_gain"
            ),
            F.expr("min(metric_value) < max(metric_value) AS varies"),
        )
    )
    # Checkpoint after the join; otherwise its partitioning would keep each series in one task for the running sums too.
    centred = samples.join(series_stats, keys).selectExpr(
        *keys, "sample_id", "metric_value", "metric_value - mean deviation"
    )
    points = checkpointed(_with_running_sums(checkpointed(centred), series))
    series_ends = points.groupBy(*keys).agg(
        F.expr(
            "named_struct('position', max(position), 'running', max_by(running, position)) AS high"
        )
    )
    segments = series_ends.join(series_stats.where("varies"), keys).selectExpr(
        *keys, "min_gain", "named_struct('position', 0L, 'running', 0D) AS low", "high"
    )
    splits_by_depth, active_points = [], points
    while True:
        splits_by_depth.append(
            checkpointed(
                _find_best_splits(active_points, segments, keys, rule.min_samples)
            )
        )
        if splits_by_depth[-1].isEmpty():
            break
        active_points = checkpointed(
            active_points.join(splits_by_depth[-1], keys, "left_semi")
        )
        child_segments = (
            "inline(array(struct(low, cut AS high), struct(cut AS low, high)))"
        )
        segments = splits_by_depth[-1].selectExpr(*keys, "min_gain", child_segments)

    change_points = (
        reduce(DataFrame.unionByName, splits_by_depth)
        .groupBy(*keys)
        .agg(F.expr("collect_list(cut.position) AS cuts"))
    )
    segment_no = F.expr(
        "1 + coalesce(array_size(filter(cuts, cut -> cut < position)), 0) AS segment_no"
    )
    return (
        points.join(prepare_lookup_table(change_points), keys, "left")
        .groupBy(*keys, segment_no)
        .agg(
            F.expr("min(sample_id) AS first_sample_id"),
            F.expr("max(sample_id) AS last_sample_id"),
            F.expr("count(*) AS samples"),
            F.expr("avg(metric_value) AS mean_value"),
        )
    )
